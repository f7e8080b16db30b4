"""Connected components of an undirected graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) of every node that has an edge.

    ``edges`` has the columns a and b. Stars grow in turns: first every node passes
    its smallest neighbour to its larger neighbours, then to its smaller ones, until
    every edge leads to a root. Long chains shrink by a factor each turn. Minima are
    formed before the shuffle; in the joins a hub's edges, two numbers each, share one
    key, which adaptive execution splits once it is large.
    """
    now = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        last, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = stored(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stored(small.union(least).distinct())
