"""Further analyses of inspections: grades, cuisines, codes, spacing and trends.

Raw-export analyses first collapse rows to one row per inspection with a
grouping whose partial step runs map-side, so repeated rows of one visit
never travel as a group. Per-establishment windows only run on the collapsed
inspections, whose number per establishment the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions.expressions import digits_only, parse_us_date, proportion, upper_text
from inspectra.operators import history
from inspectra.operators.cleaning import dated
from inspectra.schema import CRITICAL, GEO_COLUMNS, UNINSPECTED_DATE

# Letter grades of an inspection, best first.
LETTER_GRADES = ("A", "B", "C")


def conflicting_scores(violations: DataFrame) -> DataFrame:
    """Inspections whose rows carry two or more distinct non-null scores."""
    facts = history.inspection_facts(violations)
    scores = F.filter(F.transform("entries", lambda e: e["score"]), lambda x: x.isNotNull())
    per_visit = facts.select(
        "camis",
        "inspection_date",
        F.array_min(scores).alias("min_score"),
        F.array_max(scores).alias("max_score"),
        F.size(F.array_distinct(scores)).cast("long").alias("n_scores"),
        "n_rows",
    )
    return per_visit.where(F.col("n_scores") >= 2)


def moved_establishments(violations: DataFrame) -> DataFrame:
    """Establishments whose inspections show two or more geographies (null equal to null)."""
    facts = history.inspection_facts(violations)
    per_camis = facts.groupBy("camis").agg(
        F.size(F.collect_set(F.struct(*GEO_COLUMNS))).cast("long").alias("n_geos"),
        F.min("inspection_date").alias("first_date"),
        F.max("inspection_date").alias("last_date"),
    )
    return per_camis.where(F.col("n_geos") >= 2)


def monthly_inspection_counts(violations: DataFrame) -> DataFrame:
    """Inspections, establishments, mean score and critical inspections per borough and month."""
    facts = history.inspection_facts(violations).withColumn("month", F.trunc("inspection_date", "month"))
    return facts.groupBy("borough", "month").agg(
        F.count(F.lit(1)).alias("n_inspections"),
        F.count_distinct("camis").alias("n_establishments"),
        F.avg("score").alias("mean_score"),
        F.count_if(F.col("n_critical") > 0).alias("n_critical"),
    )


def inspection_gaps(violations: DataFrame) -> DataFrame:
    """Per establishment: inspections, first and last date, mean and largest gap in days."""
    facts = history.inspection_facts(violations)
    w = Window.partitionBy("camis").orderBy("inspection_date")
    gap = F.date_diff("inspection_date", F.lag("inspection_date").over(w))
    gaps = facts.select("camis", "inspection_date", gap.alias("gap"))
    per_camis = gaps.groupBy("camis").agg(
        F.count(F.lit(1)).alias("n_inspections"),
        F.min("inspection_date").alias("first_date"),
        F.max("inspection_date").alias("last_date"),
        F.max("gap").alias("max_gap_days"),
    )
    span = F.date_diff("last_date", "first_date")
    return per_camis.select(
        "camis",
        "n_inspections",
        "first_date",
        "last_date",
        F.when(F.col("n_inspections") > 1, span / (F.col("n_inspections") - 1)).cast("double").alias("mean_gap_days"),
        F.col("max_gap_days").cast("int"),
    )


def latest_inspection(violations: DataFrame) -> DataFrame:
    """Per establishment, its most recent inspection with score, geography and critical status."""
    facts = history.inspection_facts(violations)
    latest = facts.groupBy("camis").agg(
        F.max_by(
            F.struct("inspection_date", "score", *GEO_COLUMNS, (F.col("n_critical") > 0).alias("has_critical")),
            "inspection_date",
        ).alias("l"),
        F.count(F.lit(1)).alias("n_inspections"),
    )
    return latest.select(
        "camis",
        "l.inspection_date",
        "l.score",
        *[f"l.{c}" for c in GEO_COLUMNS],
        "l.has_critical",
        "n_inspections",
    )


def score_slope(violations: DataFrame) -> DataFrame:
    """Least-squares trend of inspection score over time, in points per year, per establishment."""
    facts = history.inspection_facts(violations).where(F.col("score").isNotNull())
    x = F.unix_date("inspection_date").cast("double")
    y = F.col("score").cast("double")
    per_camis = facts.groupBy("camis").agg(
        F.count(F.lit(1)).alias("n_inspections"),
        F.count_distinct("inspection_date").alias("n_dates"),
        F.covar_pop(x, y).alias("cov"),
        F.var_pop(x).alias("var"),
        F.avg(y).alias("mean_score"),
    )
    return per_camis.where(F.col("n_dates") >= 2).select(
        "camis",
        "n_inspections",
        (F.col("cov") / F.col("var") * F.lit(365.25)).alias("slope_per_year"),
        "mean_score",
    )


def grade_distribution_by_borough(export: DataFrame) -> DataFrame:
    """Share of graded inspections at each letter grade per borough; repeated rows count once."""
    graded = (
        export.where(F.col("grade").isNotNull())
        .select(upper_text("boro").alias("borough"), "camis", "inspection_date", "grade")
        .distinct()
    )
    counts = graded.groupBy("borough", "grade").agg(F.count(F.lit(1)).alias("n"))
    per_borough = Window.partitionBy("borough")
    return counts.select("borough", "grade", "n", proportion(F.col("n"), F.sum("n").over(per_borough)).alias("share"))


def _real_date(export_col: str = "inspection_date"):
    return parse_us_date(F.col(export_col))


def cuisine_score_trend(export: DataFrame) -> DataFrame:
    """Mean inspection score per cuisine and year; an inspection's score is its smallest row score."""
    t = F.trim(F.col("score"))
    rows = export.where(
        ~F.col("inspection_date").eqNullSafe(UNINSPECTED_DATE) & _real_date().isNotNull() & digits_only(t)
    ).select(
        "camis", _real_date().alias("d"), t.try_cast("long").alias("s"), F.col("cuisine_description").alias("cuisine")
    )
    visits = rows.groupBy("camis", "d").agg(
        F.min("s").alias("score"), F.collect_set(F.struct("cuisine")).alias("cuisines")
    )
    per_cuisine = visits.select("camis", "d", "score", F.explode("cuisines").alias("c")).select(
        F.col("c.cuisine").alias("cuisine"), F.year("d").alias("year"), "score"
    )
    return per_cuisine.groupBy("cuisine", "year").agg(
        F.count(F.lit(1)).alias("n_inspections"), F.avg("score").alias("mean_score")
    )


def code_frequency_by_borough(violations: DataFrame, fill_value: str = "N/A") -> DataFrame:
    """Rows and inspections citing each code per borough, and the share of the borough's inspections."""
    per_visit_code = dated(violations).groupBy("borough", "camis", "inspection_date", "violation_code").agg(
        F.count(F.lit(1)).alias("c")
    )
    visits = per_visit_code.select("borough", "camis", "inspection_date").distinct()
    denominators = visits.groupBy("borough").agg(F.count(F.lit(1)).alias("borough_inspections"))
    per_code = (
        per_visit_code.where(~F.col("violation_code").eqNullSafe(fill_value))
        .groupBy("borough", "violation_code")
        .agg(F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_inspections"))
    )
    joined = per_code.join(denominators, per_code["borough"].eqNullSafe(denominators["borough"]))
    return joined.select(
        per_code["borough"],
        "violation_code",
        "n_rows",
        "n_inspections",
        proportion("n_inspections", "borough_inspections").alias("share"),
    )


def graded_inspections(export: DataFrame) -> DataFrame:
    """(camis, date, grade) per inspection with a real date and an A, B or C grade (the best if several)."""
    g = upper_text("grade")
    # Letters map to their rank so the per-visit minimum is a hash aggregation.
    letters = F.array(*[F.lit(x) for x in LETTER_GRADES])
    rank = F.array_position(letters, g)
    return (
        export.where(_real_date().isNotNull() & g.isin(*LETTER_GRADES))
        .groupBy("camis", _real_date().alias("d"))
        .agg(F.min(rank).alias("grade_rank"))
        .select("camis", "d", F.element_at(letters, F.col("grade_rank").cast("int")).alias("grade"))
    )


def grade_transitions(export: DataFrame) -> DataFrame:
    """Counts of moves between letter grades at consecutive graded inspections of one establishment."""
    graded = graded_inspections(export)
    w = Window.partitionBy("camis").orderBy("d")
    pairs = graded.select(F.col("grade").alias("from_grade"), F.lead("grade").over(w).alias("to_grade"))
    moves = pairs.where(F.col("to_grade").isNotNull())
    return moves.groupBy("from_grade", "to_grade").agg(F.count(F.lit(1)).alias("n"))


def grade_cohort_rates(violations: DataFrame, export: DataFrame) -> DataFrame:
    """Worsened and repeat shares of outcome rows by the grade of the establishment's first graded inspection.

    Establishments never graded form the null group.
    """
    first_grade = graded_inspections(export).groupBy("camis").agg(F.min_by("grade", "d").alias("first_grade"))
    outcome = history.outcome_table(violations).join(first_grade, "camis", "left")
    return _shares(outcome, ["first_grade"])


def critical_share_by_type(export: DataFrame) -> DataFrame:
    """Share of inspections with a critical row, per inspection type as stored."""
    rows = export.where(F.col("inspection_date").isNotNull() & (F.col("inspection_date") != UNINSPECTED_DATE))
    visits = rows.groupBy("camis", "inspection_date", "inspection_type").agg(
        F.max(F.coalesce(upper_text("critical_flag") == CRITICAL, F.lit(False))).alias("critical")
    )
    per_type = visits.groupBy("inspection_type").agg(
        F.count(F.lit(1)).alias("n_inspections"), F.count_if("critical").alias("n_critical")
    )
    share = proportion("n_critical", "n_inspections")
    return per_type.select("inspection_type", "n_inspections", "n_critical", share.alias("share"))


def establishment_cuisine(export: DataFrame) -> DataFrame:
    """Each establishment's cuisine: the non-null value on most of its rows, ties by smallest text."""
    per_pair = (
        export.where(F.col("cuisine_description").isNotNull())
        .groupBy("camis", "cuisine_description")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return per_pair.groupBy("camis").agg(
        F.min_by("cuisine_description", F.struct(-F.col("c"), F.col("cuisine_description"))).alias("cuisine")
    )


def first_inspection_type_rates(violations: DataFrame, export: DataFrame) -> DataFrame:
    """Worsened and repeat shares of outcome rows by the type of the establishment's first inspection.

    The type is read from the raw rows of the first inspection day (dates
    parsed as in the cleaning); when they disagree, the smallest text wins,
    and an inspection without a type forms the null group.
    """
    day = parse_us_date(F.trim(F.col("inspection_date")))
    visit_types = (
        export.where(day.isNotNull())
        .groupBy("camis", day.alias("first_date"))
        .agg(F.min("inspection_type").alias("first_inspection_type"))
    )
    detail = history.outcome_detail(violations)
    with_type = detail.join(visit_types, ["camis", "first_date"], "left")
    return _shares(with_type, ["first_inspection_type"])


def _shares(df: DataFrame, keys: list[str]) -> DataFrame:
    agg = df.groupBy(*keys).agg(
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


def worsened_by_cuisine(violations: DataFrame, export: DataFrame) -> DataFrame:
    """Worsened and repeat shares of outcome rows per establishment cuisine (null a group)."""
    outcome = history.outcome_table(violations)
    with_cuisine = outcome.join(establishment_cuisine(export), "camis", "left")
    return _shares(with_cuisine, ["cuisine"])


def cohort_by_first_year(violations: DataFrame) -> DataFrame:
    """Worsened and repeat shares of outcome rows by the year of the first inspection."""
    detail = history.outcome_detail(violations).withColumn("first_year", F.year("first_date"))
    return _shares(detail, ["first_year"])


def _cited_and_again(violations: DataFrame) -> DataFrame:
    """(camis, violation_code, again) for every distinct first critical code of a cohort establishment."""
    hist = history.cohort_histories(violations)
    cited = hist.where(F.col("inspection_date") == F.col("first_date")).select(
        "camis", F.explode("first_set").alias("violation_code"), F.lit(False).alias("again")
    )
    later = hist.where(F.col("inspection_date") > F.col("first_date")).select(
        "camis",
        "first_set",
        F.explode(F.filter("entries", lambda e: e["critical_flag"] == F.lit(CRITICAL))).alias("e"),
    )
    again = later.where(F.array_contains("first_set", F.col("e.violation_code"))).select(
        "camis", F.col("e.violation_code").alias("violation_code"), F.lit(True).alias("again")
    )
    # Both sides come from the establishment-partitioned history, so the grouping needs no join.
    return cited.unionByName(again).groupBy("camis", "violation_code").agg(
        F.min(F.when(~F.col("again"), F.lit(1))).isNotNull().alias("is_cited"), F.max("again").alias("again")
    ).where("is_cited").drop("is_cited")


def repeat_code_shares(violations: DataFrame) -> DataFrame:
    """Per code: cohort establishments first cited with it as critical, and those cited critically again later."""
    per_code = _cited_and_again(violations).groupBy("violation_code").agg(
        F.count(F.lit(1)).alias("cited"), F.count_if("again").alias("again")
    )
    return per_code.select("violation_code", "cited", "again", proportion("again", "cited").alias("share"))


def repeat_category_shares(violations: DataFrame, codes: DataFrame) -> DataFrame:
    """Per code-list category: cohort establishments first cited critically with a code of it,
    and those cited critically again later with such a code.

    The code list is small and fixed, so the planner broadcasts it by size.
    """
    with_category = _cited_and_again(violations).join(
        codes.select("violation_code", "category"), "violation_code", "left"
    )
    per_camis = with_category.groupBy("category", "camis").agg(F.max("again").alias("again"))
    per_category = per_camis.groupBy("category").agg(
        F.count(F.lit(1)).alias("cited"), F.count_if("again").alias("again")
    )
    return per_category.select("category", "cited", "again", proportion("again", "cited").alias("share"))
