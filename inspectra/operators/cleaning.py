"""The two cleaning stages that turn the raw export into cleaned violations.

First cleaning (text in, text out): keep the eight working columns, drop
"not yet inspected" placeholders and rows without geography, remove exact
repeats, then fill a missing code and score. The order matters: the fill runs
after the de-duplication, so it can make two kept rows equal again, and both
stay.

Second cleaning: trim text, turn empty text into null, upper-case borough and
flag, and parse score and date into typed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra import schema as S
from inspectra.functions import expressions as E
from inspectra.session import ensure_checkpoint_dir


def drop_uninspected(df: DataFrame, date_col: str = "inspection_date") -> DataFrame:
    """Drop rows dated with the placeholder; a null date is kept (null-safe compare)."""
    return df.where(~F.col(date_col).eqNullSafe(S.UNINSPECTED_DATE))


def require_geography(df: DataFrame, cols: tuple[str, ...] = ("council_district", "census_tract")) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def clean_export(export: DataFrame, fill: dict[str, str] | None = None) -> DataFrame:
    """First-cleaned stage: eight text columns, placeholders and unlocated rows gone, repeats removed, filled.

    The de-duplication groups equal rows with a map-side partial aggregation,
    so groups of copies shrink before they are shuffled.
    """
    kept = export.select(*S.STAGE1_COLUMNS)
    kept = require_geography(drop_uninspected(kept))
    return kept.distinct().fillna(fill or S.FILL_VALUES)


def standardize(stage1: DataFrame) -> DataFrame:
    """Cleaned violations from first-cleaned rows: typed, trimmed, normalised; one row per input row."""
    return stage1.select(
        E.clean_text("camis").alias("camis"),
        E.upper_text("boro").alias("borough"),
        E.parse_int_text("score").alias("score"),
        E.clean_text("violation_code").alias("violation_code"),
        E.upper_text("critical_flag").alias("critical_flag"),
        E.clean_text("council_district").alias("council_district"),
        E.clean_text("census_tract").alias("census_tract"),
        E.parse_us_date(F.trim(F.col("inspection_date"))).alias("inspection_date"),
    )


def cleaned_violations(export: DataFrame) -> DataFrame:
    """Both cleaning stages in one lazy plan (no stored intermediate)."""
    return standardize(clean_export(export))


def violations_as_scored(export: DataFrame) -> DataFrame:
    """Cleaned violations whose missing scores stay null instead of counting as 0."""
    return standardize(clean_export(export, {"violation_code": S.FILL_VALUES["violation_code"]}))


def dated(violations: DataFrame) -> DataFrame:
    """Cleaned violations that have an inspection date; histories use only these."""
    return violations.where(F.col("inspection_date").isNotNull())


def row_fates(export: DataFrame, violations: DataFrame, cohort: DataFrame) -> DataFrame:
    """Raw rows per borough and fate: where cleaning dropped them, or what they fed.

    ``violations`` are the cleaned violations of ``export``; ``cohort`` has the ``camis`` of
    every establishment that the study follows. Cleaning keeps one of several equal rows,
    so those repeated are the rows it did not drop, less the violations. No whole row is shuffled.
    """
    dropped = F.when(F.col("inspection_date") == S.UNINSPECTED_DATE, "not_inspected").when(
        F.col("council_district").isNull() | F.col("census_tract").isNull(), "no_geography"
    )
    raw = export.select(E.upper_text("boro").alias("borough"), F.coalesce(dropped, F.lit("repeated")).alias("fate"))
    raw = raw.groupBy("borough", "fate").agg(F.count("*").alias("n"))
    followed = cohort.select(F.col("camis").alias("cohort_camis")).distinct()
    kept = violations.groupBy("camis", "borough", F.col("inspection_date").isNull().alias("undated")).agg(F.count("*").alias("rows"))
    joined = kept.join(followed, F.col("camis") == F.col("cohort_camis"), "left")
    fate = F.when(F.col("undated"), "no_date").when(F.col("cohort_camis").isNotNull(), "cohort").otherwise("other")
    first = F.struct(fate.alias("fate"), F.col("rows").alias("n"))
    not_repeated = F.struct(F.lit("repeated").alias("fate"), (-F.col("rows")).alias("n"))
    fed = joined.select("borough", F.explode(F.array(first, not_repeated)).alias("x")).select("borough", "x.*")
    return raw.union(fed).groupBy("borough", "fate").agg(F.sum("n").alias("n")).where("n > 0")


def with_row_ids(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Give every row a unique 64-bit id and pin it with a reliable checkpoint.

    ``monotonically_increasing_id`` depends on partitioning, so the ids are
    materialised once; every later use of the result sees the same ids, and a
    lost executor recomputes nothing from scratch.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.select(F.monotonically_increasing_id().alias(id_col), *df.columns).checkpoint(eager=True)
