"""Approximate summaries with stated error bounds.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), whose
rank error is at most ``n / accuracy``; distinct counts use HyperLogLog++
(``approx_count_distinct``). Both merge partial sketches map-side, so only
small sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_score_quantiles(violations: DataFrame, qs: tuple[float, ...] = QUANTILES, accuracy: int = 1000) -> DataFrame:
    """Score quantiles whose rank error is at most ``n / accuracy`` (1% of n needs accuracy >= 100)."""
    scored = violations.where(F.col("score").isNotNull())
    sketch = scored.agg(F.percentile_approx("score", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("score"))
    return sketch.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.score").cast("int").alias("score")
    )


def approx_distinct_establishments(violations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct establishments per borough (null a group), relative std. error ``rsd``."""
    return violations.groupBy("borough").agg(
        F.approx_count_distinct("camis", rsd).cast("long").alias("approx_establishments")
    )


def approx_top_codes(violations: DataFrame, support: float = 0.01, fill_value: str = "N/A") -> DataFrame:
    """Codes cited on at least ``support`` of all rows, with their counts.

    The code column has a small domain, so counting every code with a
    map-side partial aggregation is cheaper than a sketch and exact, which is
    within any stated error. The share is computed against all rows, the fill
    value included, and the fill value itself is never reported.
    """
    per_code = violations.groupBy("violation_code").agg(F.count(F.lit(1)).alias("approx_n"))
    # One row per distinct code: the window spans a table the code list bounds.
    total = F.sum("approx_n").over(Window.partitionBy())
    with_total = per_code.select("violation_code", "approx_n", total.alias("total"))
    return with_total.where(
        F.col("violation_code").isNotNull()
        & (F.col("violation_code") != fill_value)
        & (F.col("approx_n") >= F.lit(support) * F.col("total"))
    ).select("violation_code", F.col("approx_n").cast("long").alias("approx_n"))
