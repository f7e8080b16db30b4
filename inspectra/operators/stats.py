"""Score statistics over violation rows.

Everything is computed from a score histogram (one row per distinct score),
built with a map-side partial aggregation. The exact median, the lower-rank
median (zero-based position floor(n/2) - 1), the mode, the mean and both
deviations then come from that small table, so no task ever holds the raw
column and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions.expressions import leading_digit


def score_histogram(df: DataFrame, score_col: str = "score") -> DataFrame:
    """Rows per score value, null included; ``cumulative_n`` counts non-null scores up to this one."""
    hist = df.groupBy(F.col(score_col).alias("score")).agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct score: the window runs over a table the score domain bounds.
    w = Window.orderBy(F.col("score").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(F.when(F.col("score").isNotNull(), F.col("n"))).over(w)
    return hist.select("score", "n", F.when(F.col("score").isNotNull(), running).alias("cumulative_n"))


def _value_at(position) -> F.Column:
    """Least score whose running count reaches ``position`` (1-based)."""
    return F.min(F.when(F.col("cum") >= position, F.col("score")))


def score_summary(df: DataFrame, score_col: str = "score") -> DataFrame:
    """n, mean, median, lower-rank median, mode, population and leading-digit deviations.

    ``median_lower_rank`` is the value at zero-based position ``floor(n/2) - 1``
    of the sorted scores (null for n < 2). ``stddev_leading_digit`` is the
    older first-digit variant: each non-negative score's first digit measured
    against the true mean.
    """
    hist = (
        df.where(F.col(score_col).isNotNull())
        .groupBy(F.col(score_col).alias("score"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    whole = Window.partitionBy()
    ordered = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.select(
        "score",
        "c",
        F.sum("c").over(ordered).alias("cum"),
        F.sum("c").over(whole).alias("total"),
        (F.sum(F.col("c") * F.col("score")).over(whole) / F.sum("c").over(whole)).alias("mean"),
    )
    n = F.max("total")
    mean = F.max("mean")
    pa = F.floor((F.col("total") + 1) / 2)
    pb = F.floor(F.col("total") / 2) + 1
    lower = F.floor(F.col("total") / 2)
    sq = F.col("c") * F.pow(F.col("score") - F.col("mean"), 2)
    d = leading_digit(F.col("score"))
    nonneg = F.col("score") >= 0
    summary = hist.agg(
        n.alias("n"),
        mean.alias("mean"),
        ((_value_at(pa) + _value_at(pb)) / 2.0).alias("median"),
        F.when(n >= 2, _value_at(lower)).cast("double").alias("median_lower_rank"),
        F.min_by(F.col("score"), F.struct(-F.col("c"), F.col("score"))).alias("mode"),
        F.sqrt(F.sum(sq) / n).alias("stddev_pop"),
        F.sqrt(
            F.sum(F.when(nonneg, F.col("c") * F.pow(d - F.col("mean"), 2))) / F.sum(F.when(nonneg, F.col("c")))
        ).alias("stddev_leading_digit"),
    )
    return summary.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.col("mean").cast("double"),
        F.col("median").cast("double"),
        "median_lower_rank",
        F.col("mode").cast("int"),
        F.col("stddev_pop").cast("double"),
        F.col("stddev_leading_digit").cast("double"),
    )
