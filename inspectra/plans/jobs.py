"""Runnable jobs: each takes a session and the folder holding the published tables.

A job reads the tables it needs with their declared schemas, runs the library
functions and returns a lazy DataFrame; the caller decides when to act. Jobs
whose definition includes stored stages or sinks write them under the shared
work folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.functions.expressions import parse_int_text
from inspectra.operators import (
    analyses,
    cleaning,
    feed,
    followup,
    history,
    linkage,
    models,
    odds,
    ordering,
    profiling,
    quality,
    rates,
    shrinkage,
    sketches,
    stats,
    upkeep,
)
from inspectra.plans import feed_merge, pipeline, views
from inspectra.session import fresh_path, stored
from inspectra.sources import csv_io, csv_lines, ingest
from inspectra.sources.tables import read_csv_lines, read_export, read_feed, read_violation_codes, table_path
from inspectra.streaming import feed_stream


def cleaned_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned violations every analysis reads: the stored cleaned stage, typed.

    Both cleaning stages are written once per session and source folder (see
    ``pipeline.stored_stages``); every analysis then starts from the stored
    rows, so the de-duplicating shuffle of the first cleaning runs once, not
    once per analysis.
    """
    stages = pipeline.stored_stages(spark, data_dir)
    return pipeline.read_cleaned(spark, stages.cleaned_violations)


def derived_cleaned_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rows as one lazy plan from the raw Parquet export, without storing a stage."""
    return cleaning.cleaned_violations(read_export(spark, data_dir))


def stored_cleaned_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned violations read back from their stored CSV stage with the declared schema."""
    return cleaned_violations(spark, data_dir)


# ---- landing, profiling and cleaning ---------------------------------------------------------


def ingest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export landed unchanged as a 27-column text table."""
    target = ingest.land_export(read_export(spark, data_dir), fresh_path(spark, "landed_export"))
    return ingest.read_landed(spark, target)


def export_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of raw rows."""
    return profiling.row_count(read_export(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw row with how often it occurs, largest first."""
    return profiling.duplicate_rows(read_export(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every value (null included) of the eight working columns."""
    return profiling.value_counts(read_export(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent values of each working column."""
    return profiling.top_values(profiling.value_counts(read_export(spark, data_dir)))


def null_score_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows without a score per critical flag as stored."""
    return profiling.null_score_by_flag(read_export(spark, data_dir))


def profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """All profile sections in one table: rows, repeated-row groups, top values, missing scores."""
    return profiling.profile(read_export(spark, data_dir))


def row_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-joined text row keys that stand for more than one distinct raw row."""
    return profiling.row_key_collisions(read_export(spark, data_dir))


def clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """First cleaning, stored as a headerless CSV folder and read back by position."""
    path = pipeline.write_first_cleaned(read_export(spark, data_dir), fresh_path(spark, "first_cleaned"))
    return pipeline.read_first_cleaned(spark, path)


def standardize_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second cleaning of the stored first stage, stored with a header and read back typed."""
    stage1 = pipeline.read_first_cleaned(spark, pipeline.stored_stages(spark, data_dir).first_cleaned)
    path = pipeline.write_cleaned(stage1, fresh_path(spark, "cleaned_violations"))
    return pipeline.read_cleaned(spark, path)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics over the stored first-cleaned stage, read by column position."""
    stage1 = pipeline.read_first_cleaned(spark, pipeline.stored_stages(spark, data_dir).first_cleaned)
    return stats.score_summary(stage1.select(parse_int_text("score").alias("score")))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per score with running counts."""
    return stats.score_histogram(cleaned_violations(spark, data_dir))


def stage_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned violations, derived from the raw export, as CSV and read them back typed."""
    path = csv_io.write_with_header(derived_cleaned_violations(spark, data_dir), fresh_path(spark, "round_trip"))
    return pipeline.read_cleaned(spark, path)


# ---- histories and outcomes ------------------------------------------------------------------


def inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per establishment and date with representative score, geography and flags."""
    return history.inspections(cleaned_violations(spark, data_dir))


def critical_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """All inspections of establishments whose first inspection was critical."""
    return history.critical_cohort(cleaned_violations(spark, data_dir))


def outcome_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome table over the stored cleaned-violations stage."""
    return history.outcome_table(stored_cleaned_violations(spark, data_dir))


def score_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """First score, mean inspection score and their difference per establishment and geography."""
    return history.score_change(cleaned_violations(spark, data_dir))


def first_critical_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes cited as critical at each cohort establishment's first inspection."""
    return history.first_critical_codes(cleaned_violations(spark, data_dir))


def matching_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort rows citing a first critical code on a day with a critical row."""
    return history.matching_violations(cleaned_violations(spark, data_dir))


def repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats of the first critical violations per establishment and geography."""
    return history.repeat_counts(cleaned_violations(spark, data_dir))


def repeat_counts_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats counted only as later critical citations."""
    return history.repeat_counts_strict(cleaned_violations(spark, data_dir))


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishments and geographies with at least one repeat."""
    return history.repeat_offenders(cleaned_violations(spark, data_dir))


def repeat_interval_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the first inspection to the first later critical repeat."""
    return history.repeat_intervals(cleaned_violations(spark, data_dir))


# ---- rates -----------------------------------------------------------------------------------


def _outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.outcome_table(cleaned_violations(spark, data_dir))



def worsened_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of outcome rows whose mean score ended above the first score."""
    return rates.overall_rate(_outcome(spark, data_dir), "worsened")


def worsened_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worsened share per borough with at least one worsened row."""
    return rates.rate_by(_outcome(spark, data_dir), "worsened", "borough")


def worsened_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worsened share per council district with at least one worsened row."""
    return rates.rate_by(_outcome(spark, data_dir), "worsened", "council_district")


def worsened_by_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worsened share per census tract number with at least one worsened row."""
    return rates.rate_by(_outcome(spark, data_dir), "worsened", "census_tract")


def repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of outcome rows that repeated a first critical violation."""
    return rates.overall_rate(_outcome(spark, data_dir), "repeated")


def repeat_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat share per borough with at least one repeated row."""
    return rates.rate_by(_outcome(spark, data_dir), "repeated", "borough")


def repeat_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat share per council district with at least one repeated row."""
    return rates.rate_by(_outcome(spark, data_dir), "repeated", "council_district")


def repeat_by_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat share per census tract number with at least one repeated row."""
    return rates.rate_by(_outcome(spark, data_dir), "repeated", "census_tract")


def rate_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 lowest and highest districts and tracts for both outcomes."""
    return rates.rate_rankings(_outcome(spark, data_dir))


def rates_keep_empty(spark: SparkSession, data_dir: str, min_total: int = 1) -> DataFrame:
    """Shares per geography with empty and null groups kept."""
    return rates.rates_long(
        _outcome(spark, data_dir),
        levels=("borough", "council_district", "census_tract"),
        keep_empty=True,
        min_total=min_total,
    )


def tract_rates_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares per tract within its borough."""
    return rates.tract_rates_by_borough(_outcome(spark, data_dir))


def all_rates(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Raw export to every rate in one run, storing both cleaning stages under ``target``.

    A stage that is already there is never replaced: the run is refused.
    """
    return pipeline.run_all_rates(spark, read_export(spark, data_dir), target or fresh_path(spark, "all_rates"))


def study_run(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The whole study in order, every result stored under ``target``; returns the fate of the raw rows.

    Stores the landed export, its profile, both cleaning stages, the score statistics and
    all rates, and refuses to replace any of them.
    """
    target = target or fresh_path(spark, "study")
    export = ingest.read_landed(spark, ingest.land_export(read_export(spark, data_dir), f"{target}/export"))
    profiling.profile(export).write.parquet(f"{target}/profile")
    stages = pipeline.write_stages(spark, export, target)
    scores = pipeline.read_first_cleaned(spark, stages.first_cleaned).select(parse_int_text("score").alias("score"))
    stats.score_summary(scores).write.parquet(f"{target}/score_summary")
    violations = pipeline.read_cleaned(spark, stages.cleaned_violations)
    outcomes = stored(history.outcome_table(violations), "outcomes")
    rates.rates_long(outcomes).write.parquet(f"{target}/rates")
    return cleaning.row_fates(export, violations, outcomes)


def rates_from_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every rate of the snapshot that arrived as CSV text.

    Stores the quarantined lines, the records and both cleaning stages under ``target``,
    and refuses to replace any of them.
    """
    target = target or fresh_path(spark, "rates_from_csv")
    return pipeline.run_all_rates(spark, parse_export_csv(spark, data_dir, target), target)


def shrunk_tract_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tract shares shrunk toward the overall share by a fitted beta-binomial prior."""
    tracts = rates_keep_empty(spark, data_dir).where(
        (F.col("outcome") == "worsened") & (F.col("geo_level") == "census_tract") & F.col("geo_value").isNotNull()
    )
    shrunk = shrinkage.shrunk_rates(tracts.withColumnRenamed("geo_value", "census_tract"), "census_tract")
    return shrunk.select("census_tract", "total", "n", "raw_share", "shrunk_share", "a", "b")


# ---- establishment analyses --------------------------------------------------------------------


def conflicting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections whose rows carry different scores."""
    return analyses.conflicting_scores(cleaned_violations(spark, data_dir))


def moved_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishments seen at more than one geography."""
    return analyses.moved_establishments(cleaned_violations(spark, data_dir))


def monthly_inspection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections, establishments, mean score and critical inspections per borough and month."""
    return analyses.monthly_inspection_counts(cleaned_violations(spark, data_dir))


def inspection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections and spacing in days per establishment."""
    return analyses.inspection_gaps(cleaned_violations(spark, data_dir))


def latest_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent inspection per establishment."""
    return analyses.latest_inspection(cleaned_violations(spark, data_dir))


def score_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares score trend per establishment, points per year."""
    return analyses.score_slope(cleaned_violations(spark, data_dir))


def grade_distribution_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of graded inspections at each grade per borough."""
    return analyses.grade_distribution_by_borough(read_export(spark, data_dir))


def cuisine_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean inspection score per cuisine and year."""
    return analyses.cuisine_score_trend(read_export(spark, data_dir))


def code_frequency_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and inspections citing each code per borough."""
    return analyses.code_frequency_by_borough(cleaned_violations(spark, data_dir))


def grade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between grades at consecutive graded inspections."""
    return analyses.grade_transitions(read_export(spark, data_dir))


def critical_share_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of critical inspections per inspection type."""
    return analyses.critical_share_by_type(read_export(spark, data_dir))


def worsened_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares per establishment cuisine."""
    return analyses.worsened_by_cuisine(cleaned_violations(spark, data_dir), read_export(spark, data_dir))


def grade_cohort_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worsened and repeat shares by the grade of each establishment's first graded inspection."""
    return analyses.grade_cohort_rates(cleaned_violations(spark, data_dir), read_export(spark, data_dir))


def inspection_type_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worsened and repeat shares by the type of each cohort establishment's first inspection."""
    return analyses.first_inspection_type_rates(cleaned_violations(spark, data_dir), read_export(spark, data_dir))


def cohort_by_first_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares by year of the first inspection."""
    return analyses.cohort_by_first_year(cleaned_violations(spark, data_dir))


def repeat_code_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code, cohort establishments first cited with it and cited again."""
    return analyses.repeat_code_shares(cleaned_violations(spark, data_dir))


def repeat_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code-list category, cohort establishments first cited critically with it and cited again later."""
    return analyses.repeat_category_shares(cleaned_violations(spark, data_dir), read_violation_codes(spark, data_dir))


def sorted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned violations numbered in reading order."""
    return ordering.sorted_history(cleaned_violations(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 cleaned violations in reading order."""
    return ordering.preview_rows(cleaned_violations(spark, data_dir))


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned violations with a unique, stable 64-bit id."""
    return cleaning.with_row_ids(cleaned_violations(spark, data_dir))


# ---- what happens later ------------------------------------------------------------------------


def repeat_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long cohort establishments go without repeating a first critical violation, per borough."""
    return followup.repeat_survival(cleaned_violations(spark, data_dir))


def site_predecessors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishments that took over an earlier one's site, with the critical codes both were cited for."""
    return followup.site_predecessors(cleaned_violations(spark, data_dir), read_export(spark, data_dir))


def repeat_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which traits go with a repeat, the number of inspections accounted for."""
    return odds.repeat_odds(odds.repeat_observations(cleaned_violations(spark, data_dir), read_export(spark, data_dir)))


def geography_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each establishment was at any time."""
    return followup.geography_periods(cleaned_violations(spark, data_dir))


def codes_cited_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of codes found at the same inspections."""
    return followup.codes_cited_together(cleaned_violations(spark, data_dir))


def recovery_by_borough_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cohort establishments later pass an inspection, answered in SQL over the named views."""
    views.register_views(spark, data_dir, "study_", cleaned_violations(spark, data_dir))
    return spark.sql(views.RECOVERY_BY_BOROUGH_YEAR.format(prefix="study_"))


def reinspection_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether scores improve from an initial inspection to its re-inspection."""
    return followup.reinspection_change(read_export(spark, data_dir))


# ---- quality -----------------------------------------------------------------------------------


def validate_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each of eight format rules; the failing rows are stored as a quarantine.

    The export is scanned once to store the quarantine (each failing row with
    the rules it breaks); the counts are then taken from that smaller table.
    """
    path = fresh_path(spark, "export_quarantine")
    quality.quarantine(read_export(spark, data_dir), read_violation_codes(spark, data_dir)).write.mode(
        "errorifexists"
    ).parquet(path)
    return quality.counts_from_quarantine(spark.read.parquet(path))


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows that break a format rule, with the rules they break."""
    return quality.quarantine(read_export(spark, data_dir), read_violation_codes(spark, data_dir))


def grade_band_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter grades that contradict the score band."""
    return quality.grade_band_mismatch(read_export(spark, data_dir))


def bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date texts that survive cleaning but give no date."""
    return quality.bad_dates(cleaning.clean_export(read_export(spark, data_dir)))


def duplicates_after_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical cleaned rows that fill or case folding made equal."""
    return quality.duplicates_after_fill(cleaned_violations(spark, data_dir))


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned codes missing from the code list."""
    return quality.unknown_codes(cleaned_violations(spark, data_dir), read_violation_codes(spark, data_dir))


def flag_code_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flags that disagree with the code list."""
    return quality.flag_code_mismatch(read_export(spark, data_dir), read_violation_codes(spark, data_dir))


# ---- the earlier CSV snapshot ------------------------------------------------------------------


def _checked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_csv_lines(spark, data_dir)
    bad = csv_lines.header_problems(lines).limit(5).collect()
    if bad:
        raise ValueError(f"unexpected CSV header in {[r['file_name'] for r in bad]}")
    return lines


def parse_export_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Parse the snapshot's lines into a records table, keeping bad lines in a quarantine.

    Lines are classified once and stored partitioned by kind; the
    ``quoting`` and ``field_count`` partitions are the quarantine, and the
    records table is parsed from the ``record`` partition. Both are stored
    under ``target``.
    """
    lines = _checked_lines(spark, data_dir)
    root = target or fresh_path(spark, "parsed_snapshot")
    classified = csv_lines.classify_lines(lines).where(F.col("kind").isin("record", "quoting", "field_count"))
    classified.select("file_name", "line_number", "line", "text", "kind").write.mode("errorifexists").partitionBy(
        "kind"
    ).parquet(f"{root}/lines")
    stored = spark.read.parquet(f"{root}/lines")
    csv_lines.parse_texts(stored.where(F.col("kind") == "record")).write.mode("errorifexists").parquet(
        f"{root}/records"
    )
    return spark.read.parquet(f"{root}/records")


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined lines with the reason."""
    return csv_lines.malformed_lines(read_csv_lines(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishments added, removed or present in both snapshots, with row counts."""
    before = csv_lines.parse_records(read_csv_lines(spark, data_dir))
    return feed.snapshot_diff(before, read_export(spark, data_dir))


# ---- the change feed ---------------------------------------------------------------------------


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed events per operation and lateness bucket."""
    return feed.feed_lateness(read_feed(spark, data_dir))


def apply_feed_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The cleaned violations after the whole feed, stored with the applied events under ``target``, a new folder."""
    target = target or fresh_path(spark, "merged_violations")
    feed_merge.merge_feed(cleaned_violations(spark, data_dir), read_feed(spark, data_dir), target)
    return feed_merge.merged_tables(spark, target)[0]


def merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys of the cleaned violations that the feed adds, changes or removes."""
    return upkeep.merge_changes(cleaned_violations(spark, data_dir), read_feed(spark, data_dir))


def rates_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rate before and after the feed."""
    return upkeep.rates_after_feed(cleaned_violations(spark, data_dir), read_feed(spark, data_dir))


def feed_applied_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events applied, superseded and rejected by each daily merge of the feed."""
    return feed.applied_versions(read_feed(spark, data_dir))


# Each stream job keeps its progress and output in the folder ``state``. Called again with
# it, the job goes on where it stopped; without one it starts afresh.


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_stream.read_feed_stream(spark, table_path(data_dir, "export_feed"))


def stream_feed_ingest(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Distinct feed events at their earliest arrival, from a stream."""
    state = state or fresh_path(spark, "feed_events")
    feed_stream.ingest_arrivals(_feed_stream(spark, data_dir), state)
    return feed_stream.distinct_events(spark, state)


def stream_daily_counts(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Upserts and deletes per borough and inspection day from the feed stream.

    Events that came too late are left out; ``late_feed_events`` reports them from the same state.
    """
    return feed_stream.daily_counts(stream_feed_ingest(spark, data_dir, state))


def late_feed_events(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Feed events the daily counts leave out because they arrived too late."""
    return feed_stream.late_events(stream_feed_ingest(spark, data_dir, state))


def stream_hourly_arrivals(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Events and deletes per arrival hour."""
    return feed_stream.hourly_arrivals(stream_feed_ingest(spark, data_dir, state))


def stream_feed_state(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Latest state of every row key from the stream."""
    state = state or fresh_path(spark, "feed_state")
    feed_stream.update_state(_feed_stream(spark, data_dir), state)
    return feed_stream.current_state(spark, state)


def stream_repeat_alerts(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Feed events that cite a cohort establishment's first critical code again."""
    state = state or fresh_path(spark, "repeat_alerts")
    codes = fresh_path(spark, "first_codes")
    history.first_critical_codes(cleaned_violations(spark, data_dir)).write.parquet(codes)  # every micro-batch reads them
    feed_stream.raise_alerts(_feed_stream(spark, data_dir), spark.read.parquet(codes), state)
    return feed_stream.raised_alerts(spark, state)


# ---- sketches, groups and models ---------------------------------------------------------------


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score quantiles within 1% rank error."""
    return sketches.approx_score_quantiles(cleaned_violations(spark, data_dir))


def approx_distinct_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct establishments per borough."""
    return sketches.approx_distinct_establishments(cleaned_violations(spark, data_dir))


def approx_top_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes on at least 1% of cleaned rows with their counts."""
    return sketches.approx_top_codes(cleaned_violations(spark, data_dir))


def same_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishments linked through shared phones or addresses."""
    return linkage.same_site_groups(read_export(spark, data_dir))


def worsen_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a cohort establishment worsens, from first-inspection features."""
    return models.worsen_classifier(cleaned_violations(spark, data_dir))


def score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted score of each establishment's next inspection."""
    return models.score_forecast(cleaning.violations_as_scored(read_export(spark, data_dir)))
