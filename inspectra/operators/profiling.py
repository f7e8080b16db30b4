"""Profiling of the raw export: counts, repeated rows and value frequencies.

Frequencies of all eight working columns come from one scan: the columns are
unpivoted to (column_name, value) pairs and counted in a single aggregation
whose partial step runs map-side. Top-k lists use a row-number filter, which
Spark turns into a partial top-k before the shuffle.

Most whole rows occur once. Hashes tell which ones surely do, so only the others,
and not the whole export, are shuffled with all their columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspectra import schema as S
from inspectra.functions.expressions import row_key
from inspectra.functions.key_masks import with_membership


def with_recurrence(df: DataFrame, key: Column) -> DataFrame:
    """Adds ``recurs``: false only for rows whose ``key`` no other row has."""
    again = df.withColumn("_hash", key).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return with_membership(df, key, again, "recurs")


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Occurrences of every distinct whole row (null equal to null), largest first.

    Rows that surely occur once follow all others as they are, neither shuffled nor sorted.
    A hash of the row breaks ties among the others and lets the range partitioner spread them evenly.
    """
    cols = df.columns
    rows = with_recurrence(df, F.xxhash64(*cols))
    counted = rows.where("recurs").groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    single = rows.where("not recurs").select(*cols, F.lit(1).cast("long").alias("n"))
    return counted.orderBy(F.col("n").desc(), F.xxhash64(*cols)).union(single)


def value_counts(df: DataFrame, cols: tuple[str, ...] = S.STAGE1_COLUMNS) -> DataFrame:
    """Rows per (column_name, value) for each of ``cols``; null is a value of its own."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    exploded = df.select(F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )


def top_values(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent values per column, ties by value ascending with null first."""
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc_nulls_first())
    ranked = counts.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)
    return ranked.select("column_name", "rank", "value", "n")


def null_score_by_flag(df: DataFrame) -> DataFrame:
    """Rows without a score per critical flag as stored."""
    return df.where(F.col("score").isNull()).groupBy("critical_flag").agg(F.count(F.lit(1)).alias("n"))


def duplicate_group_count(df: DataFrame) -> DataFrame:
    """Number of distinct whole rows that occur at least twice."""
    rows = with_recurrence(df, F.xxhash64(*df.columns)).where("recurs")
    groups = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.count_if(F.col("n") >= 2).alias("n"))


def profile(df: DataFrame, cols: tuple[str, ...] = S.STAGE1_COLUMNS, k: int = 20) -> DataFrame:
    """All profile sections as (section, column_name, value, n)."""
    counts = value_counts(df, cols)
    rows = counts.where(F.col("column_name") == cols[0]).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    none = F.lit(None).cast("string")
    sections = [
        rows.select(
            F.lit("rows").alias("section"), none.alias("column_name"), none.alias("value"), F.col("n").cast("long")
        ),
        duplicate_group_count(df).select(
            F.lit("duplicate_groups").alias("section"), none.alias("column_name"), none.alias("value"), "n"
        ),
        top_values(counts, k).select(F.lit("top_values").alias("section"), "column_name", "value", "n"),
        null_score_by_flag(df).select(
            F.lit("null_score_by_flag").alias("section"),
            F.lit("critical_flag").alias("column_name"),
            F.col("critical_flag").alias("value"),
            "n",
        ),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def row_key_collisions(df: DataFrame) -> DataFrame:
    """Text row keys (fields joined by spaces, null as ``null``) shared by distinct rows."""
    cols = df.columns
    rows = with_recurrence(df, F.xxhash64(row_key(*cols))).where("recurs")
    distinct_rows = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    keyed = distinct_rows.select(row_key(*cols).alias("row_key"), "n")
    per_key = keyed.groupBy("row_key").agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("n").alias("n"))
    return per_key.where(F.col("distinct_rows") >= 2)
