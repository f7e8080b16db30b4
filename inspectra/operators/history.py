"""Inspection histories, the critical cohort and the outcome table.

An *inspection* is all cleaned rows of one establishment on one date. The
*cohort* is the establishments whose earliest inspection has a ``CRITICAL``
row. For each of them the outcome table answers two questions per geography:
did the mean inspection score end above the first score (*worsened*), and was
one of the first critical violations cited again (*repeated*).

Plan shape, chosen for skewed data (one establishment can hold a large share
of all rows, with many identical rows per visit):

1. The first cleaning removes exact copies with a grouping whose partial
   step runs map-side, so copies collapse before they are shuffled.
2. Rows are shuffled by visit, (establishment, date): a hot establishment
   spreads over its visits. Counting distinct rows and collapsing each visit
   to one row of facts reuse this partitioning.
3. Only the visit-level facts, one row per inspection, are shuffled by
   establishment. The per-establishment windows and the per-geography
   outcome grouping reuse that partitioning; a window partition holds one
   establishment's inspections, which the calendar bounds. No join is needed.

Lists that the outputs must show with repeats (flags, first codes) are kept
as (value, count) entries inside the plan and expanded only for output.
Only counts and lists are aggregated, so both groupings run as hash
aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspectra.schema import CRITICAL, GEO_COLUMNS
from inspectra.operators.cleaning import dated

_REP_FIELDS = ("score", "borough", "council_district", "census_tract")


def code_groups(violations: DataFrame) -> DataFrame:
    """Dated cleaned rows, partitioned by visit and counted per distinct row.

    Rows move to their visit's partition, (camis, inspection_date), so even an
    establishment holding a large share of all rows spreads over its visits.
    Cleaned violations hold no exact raw copies, so a visit's rows are bounded
    by its distinct codes. The count then runs inside those partitions as a
    code-generated hash aggregation, with no second shuffle.
    """
    keys = ("camis", "inspection_date", "violation_code", "critical_flag", *_REP_FIELDS)
    by_visit = dated(violations).repartition("camis", "inspection_date")
    return by_visit.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def inspection_facts(violations: DataFrame) -> DataFrame:
    """One row per (camis, inspection_date) with the representative score and geography.

    The representative row is the one with the least (violation_code, score,
    borough, council_district, census_tract), nulls first. ``entries`` holds
    one (violation_code, critical_flag, score, geography, n) element per
    distinct row of the visit, so its size is bounded by the visit's distinct
    rows, not by how often a row repeats.
    """
    groups = code_groups(violations)
    entry = F.struct("violation_code", *_REP_FIELDS, "critical_flag", "n")
    per_visit = groups.groupBy("camis", "inspection_date").agg(F.collect_list(entry).alias("entries"))
    rep = F.array_min(F.transform("entries", lambda e: F.struct(e["violation_code"], *[e[c] for c in _REP_FIELDS])))
    n_rows = F.aggregate("entries", F.lit(0).cast("long"), lambda acc, e: acc + e["n"])
    n_critical = F.aggregate(
        "entries",
        F.lit(0).cast("long"),
        lambda acc, e: acc + F.when(e["critical_flag"] == F.lit(CRITICAL), e["n"]).otherwise(F.lit(0)),
    )
    with_rep = per_visit.select("camis", "inspection_date", "entries", rep.alias("rep"))
    return with_rep.select(
        "camis",
        "inspection_date",
        *[F.col(f"rep.{c}").alias(c) for c in _REP_FIELDS],
        n_rows.alias("n_rows"),
        n_critical.alias("n_critical"),
        "entries",
    )


def expand(entries: Column, field: str) -> Column:
    """The ``field`` of every entry repeated ``n`` times, sorted ascending with nulls first."""
    return F.sort_array(F.flatten(F.transform(entries, lambda e: F.array_repeat(e[field], e["n"].cast("int")))))


def inspections(violations: DataFrame) -> DataFrame:
    """Inspections with the list of flags of all their rows (repeats kept, sorted)."""
    facts = inspection_facts(violations)
    return facts.select(
        "camis",
        "inspection_date",
        *_REP_FIELDS,
        expand(F.col("entries"), "critical_flag").alias("flags"),
        "n_rows",
    )


def _whole_history() -> Window:
    return (
        Window.partitionBy("camis")
        .orderBy("inspection_date")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def histories(violations: DataFrame) -> DataFrame:
    """Inspection facts with, on every row, the establishment's first inspection and history totals."""
    w = _whole_history()
    facts = inspection_facts(violations)
    return facts.select(
        "*",
        F.first("inspection_date").over(w).alias("first_date"),
        F.first("n_critical").over(w).alias("first_n_critical"),
        F.first("score").over(w).alias("first_score"),
        F.avg("score").over(w).alias("avg_score"),
        F.first("entries").over(w).alias("first_entries"),
    )


def _is_critical(e: Column) -> Column:
    return e["critical_flag"] == F.lit(CRITICAL)


def _sum_n(entries: Column) -> Column:
    return F.aggregate(entries, F.lit(0).cast("long"), lambda acc, e: acc + e["n"])


def cohort_histories(violations: DataFrame) -> DataFrame:
    """Histories of cohort establishments, with per-inspection match counts.

    ``first_set`` holds the distinct first critical codes. A row matches when
    its code is in that set and its inspection has a critical row; ``matches``
    counts such rows per inspection and ``total_matches`` per establishment.
    ``strict_matches`` counts only critical rows on later dates.
    """
    hist = histories(violations).where(F.col("first_n_critical") > 0)
    first_critical = F.filter(F.col("first_entries"), _is_critical)
    first_set = F.array_distinct(F.transform(first_critical, lambda e: e["violation_code"]))
    hist = hist.select(
        "*",
        first_set.alias("first_set"),
        _sum_n(first_critical).alias("n_initial"),
        expand(first_critical, "violation_code").alias("first_codes"),
    )

    def in_set(e: Column) -> Column:
        return F.array_contains(F.col("first_set"), e["violation_code"])

    matches = F.when(F.col("n_critical") > 0, _sum_n(F.filter(F.col("entries"), in_set))).otherwise(F.lit(0))
    strict = F.when(
        F.col("inspection_date") > F.col("first_date"),
        _sum_n(F.filter(F.col("entries"), lambda e: _is_critical(e) & in_set(e))),
    ).otherwise(F.lit(0))
    hist = hist.select("*", matches.cast("long").alias("matches"), strict.cast("long").alias("strict_matches"))
    per_camis = Window.partitionBy("camis")
    return hist.select(
        "*",
        F.sum("matches").over(per_camis).alias("total_matches"),
        F.sum("strict_matches").over(per_camis).alias("total_strict"),
    )


def outcome_detail(violations: DataFrame) -> DataFrame:
    """One row per distinct (cohort camis, inspection geography) with every per-establishment measure."""
    hist = cohort_histories(violations)
    grouped = hist.groupBy("camis", *GEO_COLUMNS).agg(
        F.min("first_date").alias("first_date"),
        F.min("first_score").alias("first_score"),
        F.min("avg_score").alias("avg_score"),
        F.min(F.col("total_matches") - F.col("n_initial")).alias("repeats"),
        F.min("total_strict").alias("strict_repeats"),
        F.max(F.col("matches") > 0).alias("has_match"),
    )
    diff = F.col("avg_score") - F.col("first_score")
    return grouped.select(
        "camis",
        *GEO_COLUMNS,
        "first_date",
        F.col("first_score").cast("int").alias("first_score"),
        "avg_score",
        diff.alias("diff"),
        F.col("repeats").cast("long").alias("repeats"),
        F.col("strict_repeats").cast("long").alias("strict_repeats"),
        "has_match",
        F.coalesce(diff > 0, F.lit(False)).alias("worsened"),
        ((F.col("repeats") > 0) & F.col("has_match")).alias("repeated"),
    )


def outcome_table(violations: DataFrame) -> DataFrame:
    """The outcome table: score change and repeat count per cohort establishment and geography."""
    return outcome_detail(violations).select(
        "camis",
        *GEO_COLUMNS,
        "first_score",
        "avg_score",
        "diff",
        "repeats",
        "worsened",
        "repeated",
    )


def critical_cohort(violations: DataFrame) -> DataFrame:
    """All inspections of cohort establishments, with the flags of the earliest one."""
    w = _whole_history()
    facts = inspection_facts(violations).withColumn("flags", expand(F.col("entries"), "critical_flag"))
    with_first = facts.select(
        "camis",
        "inspection_date",
        *_REP_FIELDS,
        "flags",
        F.first("flags").over(w).alias("first_flags"),
        F.first("n_critical").over(w).alias("first_n_critical"),
    )
    return with_first.where(F.col("first_n_critical") > 0).drop("first_n_critical")


def score_change(violations: DataFrame) -> DataFrame:
    return outcome_detail(violations).select("camis", *GEO_COLUMNS, "avg_score", "first_score", "diff")


def first_critical_codes(violations: DataFrame) -> DataFrame:
    """Per cohort establishment: first date and the codes cited as critical on it (repeats kept)."""
    hist = cohort_histories(violations)
    return hist.where(F.col("inspection_date") == F.col("first_date")).select(
        "camis", "first_date", "first_codes", F.col("n_initial").cast("int").alias("n_initial")
    )


def matching_violations(violations: DataFrame) -> DataFrame:
    """Cohort rows whose code is a first critical code, on inspections with a critical row.

    One output row per cleaned row: an entry that stands for ``n`` identical
    rows is expanded back to ``n`` rows.
    """
    hist = cohort_histories(violations).where(F.col("n_critical") > 0)
    hits = hist.select(
        "camis",
        "inspection_date",
        *GEO_COLUMNS,
        "first_codes",
        "n_initial",
        F.explode(F.filter("entries", lambda e: F.array_contains(F.col("first_set"), e["violation_code"]))).alias("e"),
    )
    rows = hits.select("*", F.explode(F.array_repeat(F.lit(1), F.col("e.n").cast("int"))).alias("_copy"))
    return rows.select(
        "camis",
        "inspection_date",
        *GEO_COLUMNS,
        F.col("e.violation_code").alias("violation_code"),
        "first_codes",
        F.col("n_initial").cast("int").alias("n_initial"),
    )


def repeat_counts(violations: DataFrame) -> DataFrame:
    return outcome_detail(violations).select("camis", *GEO_COLUMNS, "repeats", "has_match")


def repeat_counts_strict(violations: DataFrame) -> DataFrame:
    return outcome_detail(violations).select("camis", *GEO_COLUMNS, "strict_repeats")


def repeat_offenders(violations: DataFrame) -> DataFrame:
    rc = repeat_counts(violations)
    return rc.where((F.col("repeats") > 0) & F.col("has_match")).select("camis", *GEO_COLUMNS, "repeats")


def repeat_intervals(violations: DataFrame) -> DataFrame:
    """Per cohort establishment: days from the first inspection to the first later critical repeat.

    A repeat here is a later inspection with a critical row citing one of the
    first critical codes; establishments without one have null dates and days.
    """
    hist = cohort_histories(violations)
    per_camis = hist.groupBy("camis").agg(
        F.min("first_date").alias("first_date"),
        F.min(F.when(F.col("strict_matches") > 0, F.col("inspection_date"))).alias("first_repeat_date"),
        F.count(F.lit(1)).alias("n_inspections"),
    )
    return per_camis.select(
        "camis",
        "first_date",
        "first_repeat_date",
        F.date_diff("first_repeat_date", "first_date").alias("days_to_repeat"),
        "n_inspections",
    )
