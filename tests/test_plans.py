"""Plan shape: the outcome table needs two exchanges and no join; no job uses a Python UDF."""

import re

import pytest

from inspectra.operators import history, rates
from inspectra.plans import jobs
from oracle import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(df) -> list[str]:
    return re.findall(r"Exchange (hashpartitioning\([^)]*\))", _plan(df))


def test_outcome_table_shuffles_rows_by_visit_and_visits_by_establishment(spark):
    stored = jobs.outcome_table(spark, sf_dir("sf0.001"))
    parts = _exchanges(stored)
    assert len(parts) == 2, _plan(stored)
    assert any("inspection_date" in p for p in parts)
    assert any("inspection_date" not in p and "camis" in p for p in parts)
    from_raw = history.repeat_counts(jobs.derived_cleaned_violations(spark, sf_dir("sf0.001")))
    assert len(_exchanges(from_raw)) == 3, _plan(from_raw)
    for df in (stored, from_raw):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "Join" not in plan
        assert "SortAggregate" not in plan


@pytest.mark.parametrize(
    "name",
    ["all_rates", "profile_export", "validate_export", "parse_export_csv", "inspections", "cuisine_score_trend"],
)
def test_no_python_udfs(spark, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_visit_level_jobs_shuffle_once(spark):
    for name in ("inspections", "conflicting_scores"):
        df = getattr(jobs, name)(spark, sf_dir("sf0.001"))
        assert len(re.findall(r"Exchange", _plan(df))) == 1, name


def test_scan_prunes_columns(spark):
    outcome = history.outcome_table(jobs.derived_cleaned_violations(spark, sf_dir("sf0.001")))
    plan = _plan(rates.overall_rate(outcome, "worsened"))
    schemas = re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)
    assert schemas
    for cols in schemas:
        assert "dba" not in cols and "location" not in cols and "violation_description" not in cols
