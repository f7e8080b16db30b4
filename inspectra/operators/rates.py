"""Worsened and repeat shares of the outcome table, overall and per geography.

Every rate is flagged outcome rows over outcome rows. The per-geography
tables leave out null keys and groups without a flagged row, since a
ranking of shares has no use for them; :func:`rates_long` with ``keep_empty=True`` keeps them. All levels are
computed in one aggregation over a stacked copy of the outcome table: the
partial aggregation collapses the stack map-side, so one shuffle serves
every level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions.expressions import proportion
from inspectra.schema import GEO_COLUMNS

OUTCOMES = ("worsened", "repeated")


def overall_rate(outcome: DataFrame, flag: str) -> DataFrame:
    """One row: total outcome rows, flagged rows and their share (null when there are no rows)."""
    agg = outcome.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col(flag)).alias("n"))
    return agg.select("total", "n", proportion("n", "total").alias("proportion"))


def rate_by(outcome: DataFrame, flag: str, key: str) -> DataFrame:
    """Share per value of ``key``; null keys and groups without a flagged row are left out."""
    agg = (
        outcome.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col(flag)).alias("n"))
    )
    return agg.where(F.col("n") > 0).select(key, "total", "n", proportion("n", "total").alias("proportion"))


def rates_long(
    outcome: DataFrame,
    levels: tuple[str, ...] = ("all", *GEO_COLUMNS),
    keep_empty: bool = False,
    min_total: int = 1,
) -> DataFrame:
    """Both outcomes at every level as (outcome, geo_level, geo_value, total, n, proportion).

    Level ``all`` has one row with a null ``geo_value``. For the geography
    levels, ``keep_empty=False`` drops null values and groups with ``n = 0``;
    ``keep_empty=True`` keeps both, subject to ``total >= min_total``.
    """
    stack = F.array(
        *[
            F.struct(
                F.lit(level).alias("geo_level"),
                (F.lit(None).cast("string") if level == "all" else F.col(level)).alias("geo_value"),
            )
            for level in levels
        ]
    )
    stacked = outcome.select(F.explode(stack).alias("g"), *OUTCOMES)
    counts = stacked.groupBy(F.col("g.geo_level").alias("geo_level"), F.col("g.geo_value").alias("geo_value")).agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(F.col(o)).alias(o) for o in OUTCOMES]
    )
    per_outcome = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("n")) for o in OUTCOMES])
    long = counts.select("geo_level", "geo_value", "total", F.explode(per_outcome).alias("o")).select(
        F.col("o.outcome").alias("outcome"),
        "geo_level",
        "geo_value",
        "total",
        F.col("o.n").alias("n"),
        proportion("o.n", "total").alias("proportion"),
    )
    if keep_empty:
        return long.where(F.col("total") >= min_total)
    return long.where((F.col("geo_level") == "all") | (F.col("geo_value").isNotNull() & (F.col("n") > 0)))


def rate_rankings(outcome: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` districts and tracts with the lowest and highest share, per outcome.

    Ties are broken by the geography value, ascending, in both directions.
    Both rankings share one partitioning of the (small) per-geography rates,
    so the rates are computed once and shuffled once.
    """
    rates = rates_long(outcome, levels=("council_district", "census_tract"))
    by_group = Window.partitionBy("outcome", "geo_level")
    low = F.row_number().over(by_group.orderBy(F.col("proportion").asc(), F.col("geo_value").asc()))
    high = F.row_number().over(by_group.orderBy(F.col("proportion").desc(), F.col("geo_value").asc()))
    ranked = rates.select("*", low.alias("low"), high.alias("high")).where((F.col("low") <= k) | (F.col("high") <= k))
    both = F.array(
        F.struct(F.lit("lowest").alias("direction"), F.col("low").alias("rank")),
        F.struct(F.lit("highest").alias("direction"), F.col("high").alias("rank")),
    )
    exploded = ranked.select("*", F.explode(both).alias("d")).where(F.col("d.rank") <= k)
    return exploded.select(
        "outcome",
        "geo_level",
        F.col("d.direction").alias("direction"),
        F.col("d.rank").cast("int").alias("rank"),
        "geo_value",
        "total",
        "n",
        "proportion",
    )


def shares_by(outcome: DataFrame, keys: list[str], drop_null_keys: bool = True) -> DataFrame:
    """Worsened and repeated counts and shares per group of ``keys``, zero counts kept."""
    src = outcome
    if drop_null_keys:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    agg = src.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("worsened").alias("worsened_n"),
        F.count_if("repeated").alias("repeated_n"),
    )
    return agg.select(
        *keys,
        "total",
        "worsened_n",
        "repeated_n",
        proportion("worsened_n", "total").alias("worsened_share"),
        proportion("repeated_n", "total").alias("repeated_share"),
    )


def tract_rates_by_borough(outcome: DataFrame) -> DataFrame:
    """Shares per (borough, census tract), so equal tract numbers in two boroughs stay apart."""
    return shares_by(outcome, ["borough", "census_tract"])
