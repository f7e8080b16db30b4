"""Totally ordered outputs: numbered history and the preview.

A global row number must not come from a window without partitions, which
would move every row into one task. ``number_rows`` sorts with a range
shuffle, pins the sorted partitions with a reliable checkpoint, counts rows
per partition (one small row per partition), and adds each partition's
offset to the position inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspectra.session import ensure_checkpoint_dir

HISTORY_ORDER = (
    "camis",
    "inspection_date",
    "violation_code",
    "score",
    "borough",
    "critical_flag",
    "council_district",
    "census_tract",
)


def _order(cols: tuple[str, ...]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def number_rows(df: DataFrame, order: list[Column], seq_col: str = "seq") -> DataFrame:
    """All rows with a 1-based position in ``order``, gap-free, computed without a single-task window."""
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition: a table the partition count bounds.
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_mono").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_offset"))
    numbered = sorted_rows.join(F.broadcast(offsets), "_part")
    seq = F.col("_offset") + (F.col("_mono") - F.col("_first")) + 1
    return numbered.select(seq.cast("long").alias(seq_col), *df.columns)


def sorted_history(violations: DataFrame) -> DataFrame:
    """Cleaned violations numbered in reading order: establishment, date, code, then the rest."""
    return number_rows(violations, _order(HISTORY_ORDER))


def preview_rows(violations: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` cleaned violations in reading order, ranked 1 to ``k``."""
    top = violations.orderBy(*_order(HISTORY_ORDER)).limit(k)
    # At most k rows remain, so a window over all of them is a one-task step by design.
    w = Window.orderBy(*_order(HISTORY_ORDER))
    return top.select(F.row_number().over(w).alias("rank"), *violations.columns)
