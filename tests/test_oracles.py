"""Every job with a DuckDB statement must return the same rows as that statement."""

import pytest

from inspectra.operators import (
    analyses_sql,
    cleaning_sql,
    feed_sql,
    followup_sql,
    history_sql,
    ordering_sql,
    profiling_sql,
    quality_sql,
    rates_sql,
)
from inspectra.sources import csv_lines_sql
from inspectra.plans import jobs
from oracle import assert_same, duck, sf_dir

CASES = {
    "ingest_export": profiling_sql.INGEST_EXPORT_SQL,
    "profile_export": profiling_sql.PROFILE_EXPORT_SQL,
    "clean_export": cleaning_sql.CLEAN_EXPORT_SQL,
    "score_summary": cleaning_sql.SCORE_SUMMARY_SQL,
    "standardize_violations": cleaning_sql.CLEANED_VIOLATIONS_SQL,
    "outcome_table": history_sql.OUTCOME_TABLE_SQL,
    "all_rates": rates_sql.ALL_RATES_SQL,
    "parse_export_csv": csv_lines_sql.PARSE_EXPORT_CSV_SQL,
    "apply_feed_merge": feed_sql.APPLY_FEED_MERGE_SQL,
    "stream_feed_ingest": feed_sql.STREAM_FEED_INGEST_SQL,
    "inspections": history_sql.INSPECTIONS_SQL,
    "critical_cohort": history_sql.CRITICAL_COHORT_SQL,
    "score_change": history_sql.SCORE_CHANGE_SQL,
    "first_critical_codes": history_sql.FIRST_CRITICAL_CODES_SQL,
    "matching_violations": history_sql.MATCHING_VIOLATIONS_SQL,
    "repeat_counts": history_sql.REPEAT_COUNTS_SQL,
    "repeat_counts_strict": history_sql.REPEAT_COUNTS_STRICT_SQL,
    "repeat_offenders": history_sql.REPEAT_OFFENDERS_SQL,
    "conflicting_scores": analyses_sql.CONFLICTING_SCORES_SQL,
    "moved_establishments": analyses_sql.MOVED_ESTABLISHMENTS_SQL,
    "sorted_history": ordering_sql.SORTED_HISTORY_SQL,
    "export_row_count": profiling_sql.EXPORT_ROW_COUNT_SQL,
    "duplicate_rows": profiling_sql.DUPLICATE_ROWS_SQL,
    "value_counts": profiling_sql.VALUE_COUNTS_SQL,
    "top_values": profiling_sql.TOP_VALUES_SQL,
    "null_score_by_flag": profiling_sql.NULL_SCORE_BY_FLAG_SQL,
    "row_key_collisions": profiling_sql.ROW_KEY_COLLISIONS_SQL,
    "preview_rows": ordering_sql.PREVIEW_ROWS_SQL,
    "score_histogram": cleaning_sql.SCORE_HISTOGRAM_SQL,
    "validate_export": quality_sql.VALIDATE_EXPORT_SQL,
    "grade_band_mismatch": quality_sql.GRADE_BAND_MISMATCH_SQL,
    "bad_dates": quality_sql.BAD_DATES_SQL,
    "duplicates_after_fill": quality_sql.DUPLICATES_AFTER_FILL_SQL,
    "csv_malformed_lines": csv_lines_sql.CSV_MALFORMED_LINES_SQL,
    "unknown_codes": quality_sql.UNKNOWN_CODES_SQL,
    "flag_code_mismatch": quality_sql.FLAG_CODE_MISMATCH_SQL,
    "snapshot_diff": csv_lines_sql.SNAPSHOT_DIFF_SQL,
    "stage_csv_round_trip": cleaning_sql.CLEANED_VIOLATIONS_SQL,
    "feed_lateness": feed_sql.FEED_LATENESS_SQL,
    "worsened_rate": rates_sql.WORSENED_RATE_SQL,
    "worsened_by_borough": rates_sql.WORSENED_BY_BOROUGH_SQL,
    "worsened_by_district": rates_sql.WORSENED_BY_DISTRICT_SQL,
    "worsened_by_tract": rates_sql.WORSENED_BY_TRACT_SQL,
    "repeat_rate": rates_sql.REPEAT_RATE_SQL,
    "repeat_by_borough": rates_sql.REPEAT_BY_BOROUGH_SQL,
    "repeat_by_district": rates_sql.REPEAT_BY_DISTRICT_SQL,
    "repeat_by_tract": rates_sql.REPEAT_BY_TRACT_SQL,
    "rate_rankings": rates_sql.RATE_RANKINGS_SQL,
    "rates_keep_empty": rates_sql.RATES_KEEP_EMPTY_SQL,
    "tract_rates_by_borough": rates_sql.TRACT_RATES_BY_BOROUGH_SQL,
    "stream_daily_counts": feed_sql.STREAM_DAILY_COUNTS_SQL,
    "stream_feed_state": feed_sql.STREAM_FEED_STATE_SQL,
    "stream_repeat_alerts": feed_sql.STREAM_REPEAT_ALERTS_SQL,
    "stream_hourly_arrivals": feed_sql.STREAM_HOURLY_ARRIVALS_SQL,
    "score_slope": analyses_sql.SCORE_SLOPE_SQL,
    "grade_distribution_by_borough": analyses_sql.GRADE_DISTRIBUTION_BY_BOROUGH_SQL,
    "monthly_inspection_counts": analyses_sql.MONTHLY_INSPECTION_COUNTS_SQL,
    "cuisine_score_trend": analyses_sql.CUISINE_SCORE_TREND_SQL,
    "code_frequency_by_borough": analyses_sql.CODE_FREQUENCY_BY_BOROUGH_SQL,
    "grade_transitions": analyses_sql.GRADE_TRANSITIONS_SQL,
    "inspection_gaps": analyses_sql.INSPECTION_GAPS_SQL,
    "latest_inspection": analyses_sql.LATEST_INSPECTION_SQL,
    "worsened_by_cuisine": analyses_sql.WORSENED_BY_CUISINE_SQL,
    "cohort_by_first_year": analyses_sql.COHORT_BY_FIRST_YEAR_SQL,
    "repeat_code_shares": analyses_sql.REPEAT_CODE_SHARES_SQL,
    "critical_share_by_type": analyses_sql.CRITICAL_SHARE_BY_TYPE_SQL,
    "export_quarantine": quality_sql.EXPORT_QUARANTINE_SQL,
    "late_feed_events": feed_sql.LATE_FEED_EVENTS_SQL,
    "repeat_interval_days": history_sql.REPEAT_INTERVAL_DAYS_SQL,
    "repeat_category_shares": analyses_sql.REPEAT_CATEGORY_SHARES_SQL,
    "grade_cohort_rates": analyses_sql.GRADE_COHORT_RATES_SQL,
    "inspection_type_outcomes": analyses_sql.FIRST_INSPECTION_TYPE_RATES_SQL,
    "repeat_survival": followup_sql.REPEAT_SURVIVAL_SQL,
    "site_predecessors": followup_sql.SITE_PREDECESSORS_SQL,
    "rates_after_feed": followup_sql.RATES_AFTER_FEED_SQL,
    "merge_changes": followup_sql.MERGE_CHANGES_SQL,
    "geography_periods": followup_sql.GEOGRAPHY_PERIODS_SQL,
    "codes_cited_together": followup_sql.CODES_CITED_TOGETHER_SQL,
    "recovery_by_borough_year": followup_sql.RECOVERY_BY_BOROUGH_YEAR_SQL,
    "reinspection_change": followup_sql.REINSPECTION_CHANGE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    data_dir = sf_dir(folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, duck(data_dir), CASES[name])
