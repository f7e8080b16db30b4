"""What happens to establishments over time: repeats, recovery, moves, successors and re-inspections.

Every analysis first collapses rows to inspections, or to one row per site and day,
so the ordered windows below run over at most one row per calendar day and never
over the raw rows of a busy establishment or address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions.expressions import digits_only, parse_us_date
from inspectra.operators import history
from inspectra.operators.cleaning import dated
from inspectra.schema import CRITICAL, FILL_VALUES, GEO_COLUMNS, UNINSPECTED_DATE

INITIAL = " / Initial Inspection"
REINSPECTION = " / Re-inspection"


def repeat_survival(violations: DataFrame) -> DataFrame:
    """Share of cohort establishments that have not yet repeated a first critical violation, by days and borough.

    Kaplan-Meier curves: an establishment seen for only a short time counts as
    being at risk for that time and no longer. One row per borough of the first
    inspection (null is a group) and number of days after which one repeats.
    """
    hist = history.cohort_histories(violations)
    is_first = F.col("inspection_date") == F.col("first_date")
    followed = hist.groupBy("camis").agg(
        F.max(F.when(is_first, F.col("borough"))).alias("borough"),
        F.min("first_date").alias("first_date"),
        F.max("inspection_date").alias("last_date"),
        F.min(F.when(F.col("strict_matches") > 0, F.col("inspection_date"))).alias("repeat_date"),
    )
    days = F.date_diff(F.coalesce("repeat_date", "last_date"), "first_date")
    by_time = followed.groupBy("borough", days.alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.count("repeat_date").alias("repeats")
    )
    later = Window.partitionBy("borough").orderBy(F.desc("days"))
    at_risk = by_time.withColumn("at_risk", F.sum("n").over(later)).where(F.col("repeats") > 0)
    earlier = Window.partitionBy("borough").orderBy("days")
    surviving = F.product(1 - F.col("repeats") / F.col("at_risk")).over(earlier)
    return at_risk.select("borough", "days", "at_risk", "repeats", surviving.alias("surviving"))


def site_predecessors(violations: DataFrame, export: DataFrame) -> DataFrame:
    """Establishments that took over the site of an earlier one, and how many critical codes both were cited for.

    A site is an address of the raw export. The predecessor is the establishment
    there whose last inspection was the latest one before the successor's first.
    """
    critical_code = F.when(F.col("critical_flag") == CRITICAL, F.col("violation_code"))
    known = dated(violations).groupBy("camis").agg(
        F.min("inspection_date").alias("first_date"),
        F.max("inspection_date").alias("last_date"),
        F.collect_set(critical_code).alias("codes"),
    )
    address = [F.upper(F.trim(F.col(c))).alias(c) for c in ("building", "street", "zipcode")]
    sites = export.select(F.trim("camis").alias("camis"), *address).dropna().distinct()
    at_site = sites.join(known.select("camis", "first_date", "last_date"), "camis")

    site = ["building", "street", "zipcode"]
    ends = at_site.groupBy(*site, F.col("last_date").alias("day")).agg(F.min("camis").alias("ended"))
    begins = at_site.select(*site, F.col("first_date").alias("day"), F.lit(None).cast("string").alias("ended"))
    days = ends.unionByName(begins).groupBy(*site, "day").agg(F.min("ended").alias("ended"))
    before = Window.partitionBy(*site).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    ended = F.when(F.col("ended").isNotNull(), F.struct((-F.unix_date("day")).alias("age"), F.col("ended").alias("camis")))
    latest = days.select(*site, F.col("day").alias("first_date"), F.last(ended, ignorenulls=True).over(before).alias("latest"))
    found = at_site.join(latest.where("latest is not null"), [*site, "first_date"])
    one = found.groupBy("camis", "first_date").agg(F.min("latest").alias("latest"))

    mine = known.select("camis", F.col("codes").alias("own_codes"))
    other = known.select(F.col("camis").alias("predecessor"), "last_date", "codes")
    pairs = one.withColumn("predecessor", F.col("latest.camis")).join(mine, "camis").join(other, "predecessor")
    return pairs.select(
        "camis",
        "predecessor",
        "first_date",
        F.date_diff("first_date", "last_date").alias("gap_days"),
        F.size(F.array_intersect("own_codes", "codes")).cast("long").alias("shared_codes"),
    )


def geography_periods(violations: DataFrame) -> DataFrame:
    """Where each establishment was, as dated periods without gaps; a return to an earlier place is a new period."""
    by_date = Window.partitionBy("camis").orderBy("inspection_date")
    facts = history.inspection_facts(violations).select("camis", "inspection_date", *GEO_COLUMNS)
    moved = F.row_number().over(by_date) == 1
    for c in GEO_COLUMNS:
        moved = moved | ~F.col(c).eqNullSafe(F.lag(c).over(by_date))
    numbered = facts.withColumn("moved", moved.cast("int")).withColumn("period", F.sum("moved").over(by_date).cast("int"))
    periods = numbered.groupBy("camis", "period").agg(
        *[F.min_by(c, "inspection_date").alias(c) for c in GEO_COLUMNS],
        F.min("inspection_date").alias("valid_from"),
        F.count(F.lit(1)).alias("n_inspections"),
    )
    until = F.lead("valid_from").over(Window.partitionBy("camis").orderBy("period"))
    return periods.select("camis", "period", *GEO_COLUMNS, "valid_from", until.alias("valid_to"), "n_inspections")


def codes_cited_together(violations: DataFrame) -> DataFrame:
    """Pairs of violation codes cited at one inspection, with how much more often than chance that happens (lift).

    A code counts once per inspection. An inspection's own code list is short, so
    its pairs are formed from that list and no join of rows is needed.
    """
    cited = dated(violations).where(F.col("violation_code") != FILL_VALUES["violation_code"])
    visits = cited.groupBy("camis", "inspection_date").agg(F.collect_set("violation_code").alias("codes"))
    # A code paired with itself counts its inspections.
    first = visits.select("codes", F.explode("codes").alias("code_a"))
    pairs = first.select("code_a", F.explode(F.filter("codes", lambda c: c >= F.col("code_a"))).alias("code_b"))
    counts = pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("n_both"))
    own = counts.where("code_a = code_b")
    n_a = own.select("code_a", F.col("n_both").alias("n_a"))
    n_b = own.select("code_b", F.col("n_both").alias("n_b"))
    total = visits.agg(F.count(F.lit(1)).alias("total"))
    both = counts.where("code_a != code_b").join(n_a, "code_a").join(n_b, "code_b").crossJoin(F.broadcast(total))
    lift = F.col("n_both").cast("double") * F.col("total") / (F.col("n_a").cast("double") * F.col("n_b"))
    return both.select("code_a", "code_b", "n_both", "n_a", "n_b", lift.alias("lift"))


def scored_visits(export: DataFrame) -> DataFrame:
    """Raw inspections with a score: camis, date, least score, inspection type and borough."""
    day = F.when(F.col("inspection_date") != UNINSPECTED_DATE, parse_us_date("inspection_date"))
    score = F.trim("score")
    visits = export.select("*", day.alias("day")).where("day is not null").groupBy("camis", "day").agg(
        F.min(F.when(digits_only(score), score.try_cast("long"))).alias("score"),
        F.min("inspection_type").alias("inspection_type"),
        F.min(F.upper(F.trim("boro"))).alias("borough"),
    )
    return visits.where("score is not null")


def reinspection_change(export: DataFrame) -> DataFrame:
    """Score changes from an initial inspection to the re-inspection of the same programme right after it.

    Per programme and borough: pairs, how many scored lower (better) or higher
    (worse) the second time, and the mean change.
    """
    by_day = Window.partitionBy("camis").orderBy("day")
    visits = scored_visits(export).select(
        "borough",
        "inspection_type",
        F.lead("inspection_type").over(by_day).alias("next_type"),
        (F.lead("score").over(by_day) - F.col("score")).alias("change"),
    )
    initial = visits.where(F.col("inspection_type").endswith(INITIAL))
    programme = F.expr(f"left(inspection_type, length(inspection_type) - {len(INITIAL)})")
    pairs = initial.withColumn("programme", programme).where(F.col("next_type") == F.concat("programme", F.lit(REINSPECTION)))
    return pairs.groupBy("programme", "borough").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("change") < 0).alias("n_better"),
        F.count_if(F.col("change") > 0).alias("n_worse"),
        F.avg("change").alias("mean_change"),
    )
