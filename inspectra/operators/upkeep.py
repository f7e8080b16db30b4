"""Keeping copies and results up to date with the change feed, without starting over.

Only row keys that an event decides can change, and only establishments with such a
key can get another outcome. Both jobs therefore recompute just those.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra import schema as S
from inspectra.functions.expressions import proportion
from inspectra.operators import feed, history
from inspectra.operators.rates import OUTCOMES

_PAYLOAD = tuple(c for c in S.CLEANED_COLUMNS if c not in feed.KEY)


def deciding_rows(events: DataFrame) -> DataFrame:
    """The deciding event of each row key; an event delivered with differing rows counts as it arrived first."""
    return feed.deciding_events(feed.standardize_events(feed.earliest_arrivals(events)))


def _same(left: DataFrame, right: DataFrame, keys: tuple[str, ...]):
    return reduce(and_, (left[k].eqNullSafe(right[k]) for k in keys))


def merge_changes(violations: DataFrame, events: DataFrame) -> DataFrame:
    """Row keys whose rows the feed changes, with the number of rows before and the one row after.

    Replacing all rows of the listed keys by the rows given here turns the cleaned
    violations into the merged table.
    """
    decided = deciding_rows(events).select(*feed.KEY, F.when(F.col("op") == "upsert", F.struct(*_PAYLOAD)).alias("after"))
    before = violations.groupBy(*feed.KEY).agg(F.count(F.lit(1)).alias("rows_before"), F.min(F.struct(*_PAYLOAD)).alias("before"))
    both = decided.join(before, _same(decided, before, feed.KEY), "left").select(
        *[decided[k] for k in feed.KEY], "after", "before", F.coalesce("rows_before", F.lit(0)).alias("rows_before")
    )
    untouched = (F.col("rows_before") == 1) & F.col("before").eqNullSafe(F.col("after"))
    absent = (F.col("rows_before") == 0) & F.col("after").isNull()
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    row = [F.col(f"after.{c}").alias(c) for c in ("borough", "score", "critical_flag", "council_district", "census_tract")]
    return both.where(~untouched & ~absent).select(*feed.KEY, change.alias("change"), "rows_before", *row)


def rates_after_feed(violations: DataFrame, events: DataFrame) -> DataFrame:
    """Every rate before and after the feed, and how it moved.

    Outcomes before are computed once. Those of establishments that the feed
    touches are taken out of the later counts and replaced by new ones.
    """
    decided = deciding_rows(events)
    touched = decided.select("camis").distinct().withColumn("touched", F.lit(True))
    before = history.outcome_table(violations)
    marked = before.join(touched, _same(before, touched, ("camis",)), "left")
    kept = marked.select(*S.GEO_COLUMNS, *OUTCOMES, F.lit(1).alias("b"), F.when(F.col("touched"), 0).otherwise(1).alias("a"))
    own = violations.join(touched, _same(violations, touched, ("camis",)), "left_semi")
    again = history.outcome_table(feed.merge_decided(own, decided))
    rows = kept.unionByName(again.select(*S.GEO_COLUMNS, *OUTCOMES, F.lit(0).alias("b"), F.lit(1).alias("a")))

    places = [F.struct(F.lit("all").alias("geo_level"), F.lit(None).cast("string").alias("geo_value"))]
    places += [F.struct(F.lit(c).alias("geo_level"), F.col(c).alias("geo_value")) for c in S.GEO_COLUMNS]
    stacked = rows.select("a", "b", *OUTCOMES, F.explode(F.array(*places)).alias("g")).select("*", "g.*")
    stacked = stacked.where("geo_level = 'all' or geo_value is not null")
    sums = stacked.groupBy("geo_level", "geo_value").agg(
        F.sum("b").alias("total_before"),
        F.sum("a").alias("total_after"),
        *[F.sum(F.when(F.col(o), F.col(side)).otherwise(0)).alias(f"{o}_{side}") for o in OUTCOMES for side in "ba"],
    )
    per_outcome = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(f"{o}_b").alias("b"), F.col(f"{o}_a").alias("a")) for o in OUTCOMES])
    share_before, share_after = proportion("o.b", "total_before"), proportion("o.a", "total_after")
    return sums.select("*", F.explode(per_outcome).alias("o")).select(
        F.col("o.outcome").alias("outcome"),
        "geo_level",
        "geo_value",
        "total_before",
        F.col("o.b").alias("n_before"),
        share_before.alias("proportion_before"),
        "total_after",
        F.col("o.a").alias("n_after"),
        share_after.alias("proportion_after"),
        (share_after - share_before).alias("change"),
    )
