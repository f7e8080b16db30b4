"""Groups of establishments at the same site: connected components over shared phones and addresses.

Two establishments are linked when raw rows of each carry the same phone or
the same (building, street, zipcode). The links form a bipartite graph of
establishments and link keys; components are found by min-label propagation
with pointer jumping, all as DataFrame joins and aggregations:

1. each key takes the least label of its establishments;
2. each establishment takes the least label of its keys (and its own);
3. the establishment that an old label names takes the least new label of all
   that carried it, so a whole group moves at once;
4. each label is replaced by the label of the establishment it names, which
   keeps the rounds few even along chains.

The loop runs until no label changes; each round is pinned with a reliable
checkpoint so lineage stays short and a lost executor recomputes one round.
Labels start as the establishment's own id, so a component ends labelled
with its smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.functions.expressions import has_digit
from inspectra.session import ensure_checkpoint_dir


def site_links(export: DataFrame) -> DataFrame:
    """Distinct (camis, key) pairs: a trimmed phone with a digit, or a full lower-cased address."""
    phone = F.trim(F.col("phone"))
    phones = export.where(phone.isNotNull() & (phone != "") & has_digit(phone)).select(
        "camis", F.concat(F.lit("phone:"), phone).alias("key")
    )
    parts = [F.lower(F.trim(F.col(c))) for c in ("building", "street", "zipcode")]
    addresses = export.where(
        F.col("building").isNotNull() & F.col("street").isNotNull() & F.col("zipcode").isNotNull()
    ).select("camis", F.concat(F.lit("address:"), F.to_json(F.array(*parts))).alias("key"))
    return phones.unionByName(addresses).where(F.col("camis").isNotNull()).distinct()


def connected_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Component label (least node id) of every node; ``links`` holds (camis, key) pairs."""
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    labels = nodes.select("camis", F.col("camis").alias("label")).distinct().checkpoint(eager=True)
    while True:
        key_label = links.join(labels, "camis").groupBy("key").agg(F.min("label").alias("key_label"))
        via_keys = links.join(key_label, "key").groupBy("camis").agg(F.min("key_label").alias("via"))
        stepped = labels.join(via_keys, "camis", "left").select(
            "camis", F.col("label").alias("old"), F.least("label", F.coalesce("via", "label")).alias("label")
        )
        hooks = stepped.groupBy(F.col("old").alias("camis")).agg(F.min("label").alias("hook"))
        stepped = stepped.join(hooks, "camis", "left").select(
            "camis", "old", F.least("label", F.coalesce("hook", "label")).alias("label")
        )
        parent = stepped.select(F.col("camis").alias("label"), F.col("label").alias("grand"))
        jumped = stepped.join(parent, "label", "left").select(
            "camis", "old", F.least("label", F.coalesce("grand", "label")).alias("label")
        )
        new_labels = jumped.checkpoint(eager=True)
        changed = new_labels.where(F.col("label") != F.col("old")).limit(1).count()
        labels = new_labels.select("camis", "label")
        if changed == 0:
            return labels


def same_site_groups(export: DataFrame) -> DataFrame:
    """Every establishment with its group id (least camis of its group) and the group's size."""
    ensure_checkpoint_dir(export.sparkSession)
    nodes = export.where(F.col("camis").isNotNull()).select("camis").distinct()
    # Every round reads the links, so they are computed once and pinned.
    links = site_links(export).checkpoint(eager=True)
    labels = connected_groups(nodes, links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("camis", F.col("label").alias("group_id"), "group_size")
