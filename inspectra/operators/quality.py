"""Data-quality checks of the raw export and the cleaned violations.

Rule checks are column expressions evaluated in one pass; counts per rule
come from a single aggregation, and the quarantine carries, per failing row,
the list of rules it breaks. Lookups against the code list join a fixed,
small table, which the planner broadcasts by its measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.functions.expressions import digits_only, parse_us_date, upper_text

# Exact boroughs and flags the export is meant to carry.
BOROUGHS = ("Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island")
FLAGS = ("Critical", "Not Critical", "Not Applicable")

# Letter grade bands of the inspection score: A up to 13, B up to 27, C above.
GRADE_BANDS = (("A", 0, 13), ("B", 14, 27), ("C", 28, None))


def _known_codes(codes: DataFrame) -> DataFrame:
    return codes.select(F.col("violation_code").alias("_known_code")).distinct()


def rule_columns(export: DataFrame, codes: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """The export joined to the code list, and one boolean column per rule (true = broken)."""
    joined = export.join(_known_codes(codes), export["violation_code"] == F.col("_known_code"), "left")
    good_date = parse_us_date(F.col("inspection_date"))
    record = parse_us_date(F.col("record_date"))
    rules = {
        "camis_format": F.coalesce(~F.col("camis").rlike(r"^[0-9]{8}\z"), F.lit(True)),
        "boro_value": F.coalesce(~F.col("boro").isin(*BOROUGHS), F.lit(True)),
        "date_format": good_date.isNull(),
        "date_future": F.coalesce(good_date > record, F.lit(False)),
        "score_format": F.col("score").isNotNull() & ~F.coalesce(digits_only(F.col("score")), F.lit(False)),
        "flag_value": F.coalesce(~F.col("critical_flag").isin(*FLAGS), F.lit(True)),
        "code_unknown": F.col("violation_code").isNotNull() & F.col("_known_code").isNull(),
        "geo_missing": F.col("council_district").isNull() | F.col("census_tract").isNull(),
    }
    return joined, rules


def rule_counts(export: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows breaking each rule; all eight rules are listed, zero included."""
    joined, rules = rule_columns(export, codes)
    counts = joined.agg(*[F.count_if(c).alias(name) for name, c in rules.items()])
    pairs = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("n")) for name in rules])
    return counts.select(F.explode(pairs).alias("p")).select("p.rule", F.col("p.n").cast("long").alias("n"))


def quarantine(export: DataFrame, codes: DataFrame) -> DataFrame:
    """Export rows that break at least one rule, with the names of the rules they break."""
    joined, rules = rule_columns(export, codes)
    broken = F.filter(
        F.array(*[F.when(c, F.lit(name)) for name, c in rules.items()]), lambda x: x.isNotNull()
    )
    return joined.select(*export.columns, broken.alias("broken_rules")).where(F.size("broken_rules") > 0)


RULES = (
    "camis_format",
    "boro_value",
    "date_format",
    "date_future",
    "score_format",
    "flag_value",
    "code_unknown",
    "geo_missing",
)


def counts_from_quarantine(quarantined: DataFrame) -> DataFrame:
    """Rows breaking each rule, from a quarantine table; every rule is listed, zero included."""
    per_rule = quarantined.select(F.explode("broken_rules").alias("rule")).groupBy("rule").agg(
        F.count(F.lit(1)).alias("n")
    )
    zeros = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(0).cast("long").alias("n")) for r in RULES])
    listed = per_rule.sparkSession.range(1).select(F.explode(zeros).alias("z")).select("z.rule", "z.n")
    return listed.unionByName(per_rule).groupBy("rule").agg(F.sum("n").cast("long").alias("n"))


def expected_grade(score: Column) -> Column:
    out = None
    for letter, lo, hi in GRADE_BANDS:
        cond = score >= lo if hi is None else score.between(lo, hi)
        out = F.when(cond, F.lit(letter)) if out is None else out.when(cond, F.lit(letter))
    return out


def grade_band_mismatch(export: DataFrame) -> DataFrame:
    """Rows whose letter grade contradicts the score band, counted per (grade, expected grade)."""
    t = F.trim(F.col("score"))
    rows = export.where(F.col("grade").isin("A", "B", "C") & t.rlike(r"^[0-9]+\z")).select(
        "grade", expected_grade(t.try_cast("long")).alias("expected_grade")
    )
    return (
        rows.where(F.col("grade") != F.col("expected_grade"))
        .groupBy("grade", "expected_grade")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def bad_dates(stage1: DataFrame) -> DataFrame:
    """Date texts of first-cleaned rows that give no date, as stored, with row counts."""
    bad = stage1.where(parse_us_date(F.trim(F.col("inspection_date"))).isNull())
    return bad.groupBy(F.col("inspection_date").alias("date_text")).agg(F.count(F.lit(1)).alias("n"))


def duplicates_after_fill(violations: DataFrame) -> DataFrame:
    """Groups of identical cleaned rows (null equal to null) occurring more than once."""
    return violations.groupBy(*violations.columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def unknown_codes(violations: DataFrame, codes: DataFrame, fill_value: str = "N/A") -> DataFrame:
    """Codes of the cleaned rows, other than the fill value, missing from the code list."""
    per_code = (
        violations.where(F.col("violation_code").isNotNull() & (F.col("violation_code") != fill_value))
        .groupBy("violation_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_code.join(codes.select("violation_code"), "violation_code", "left_anti")


def flag_code_mismatch(export: DataFrame, codes: DataFrame) -> DataFrame:
    """Raw rows whose flag differs from the code list's flag for their code (trimmed, any case)."""
    per_pair = (
        export.where(F.col("violation_code").isNotNull())
        .groupBy("violation_code", "critical_flag")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    expected = codes.select("violation_code", F.col("critical_flag").alias("expected_flag"))
    joined = per_pair.join(expected, "violation_code")
    differs = ~upper_text("critical_flag").eqNullSafe(upper_text("expected_flag"))
    return joined.where(differs).select("violation_code", "critical_flag", "expected_flag", "n")
