"""Small hand-made tables that pin the cleaning, cohort and repeat rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inspectra import schema as S
from inspectra.operators import cleaning, history, rates, stats

# Made up for the test: ten raw export rows covering each cleaning rule.
CLEANING_ROWS = [
    ("1", "Bronx", "10", "01/10/2022", "04L", "Critical", "01", "000100"),
    ("1", "Bronx", "10", "01/10/2022", "04L", "Critical", "01", "000100"),
    ("2", "Queens", None, "01/01/1900", None, "Not Applicable", "02", "000200"),
    ("3", "Queens", "9", "02/01/2022", "10F", "Not Critical", None, "000200"),
    ("4", "Queens", "9", "02/01/2022", "10F", "Not Critical", "02", None),
    ("5", "Brooklyn", None, "03/07/2022", None, "Not Applicable", "03", "000300"),
    ("5", "Brooklyn", "0", "03/07/2022", None, "Not Applicable", "03", "000300"),
    ("6", " staten island ", "13", "12/31/2021", "06C", " Not Critical ", "04", "000400"),
    ("7", "Bronx", "20", None, "02G", "Critical", "01", "000100"),
    ("8", "Bronx", "abc", "3/7/2022", "02G", "Critical", "01", "000100"),
]

# Made up for the test: seventeen cleaned violation rows of seven establishments.
HISTORY_ROWS = [
    ("1", "BRONX", 10, "04L", "CRITICAL", "01", "000100", "2022-01-10"),
    ("1", "BRONX", 10, "10F", "NOT CRITICAL", "01", "000100", "2022-01-10"),
    ("1", "BRONX", 30, "04L", "CRITICAL", "01", "000100", "2023-01-05"),
    ("2", "BRONX", 28, "02G", "CRITICAL", "01", "000200", "2022-02-01"),
    ("2", "BRONX", 12, "02G", "NOT CRITICAL", "01", "000200", "2022-09-01"),
    ("3", "QUEENS", 13, "06C", "CRITICAL", "02", "000100", "2022-03-01"),
    ("4", "QUEENS", 0, "N/A", "NOT APPLICABLE", "02", "000300", "2022-04-01"),
    ("4", "QUEENS", 105, "04L", "CRITICAL", "02", "000300", "2022-10-01"),
    ("5", "BROOKLYN", 12, "02B", "CRITICAL", "03", "000400", "2022-05-01"),
    ("5", "BROOKLYN", 18, "02B", "NOT CRITICAL", "03", "000400", "2022-05-01"),
    ("6", "MANHATTAN", 7, "04N", "CRITICAL", "04", "000500", "2022-06-01"),
    ("6", "MANHATTAN", 21, "04N", "NOT CRITICAL", "05", "000600", "2023-06-01"),
    ("6", "MANHATTAN", 21, "06D", "CRITICAL", "05", "000600", "2023-06-01"),
    ("7", "BRONX", 8, "04M", "CRITICAL", "01", "000100", "2022-07-01"),
    ("7", "BRONX", 11, "04M", "CRITICAL", "01", "000100", "2022-12-01"),
    ("7", "BRONX", 5, "10F", "NOT CRITICAL", "06", "000700", "2023-07-01"),
    ("7", "BRONX", 5, "10B", "NOT CRITICAL", "06", "000700", "2023-07-01"),
]


def _raw(spark):
    df = spark.createDataFrame(CLEANING_ROWS, S.STAGE1_SCHEMA)
    extra = [F.lit(None).cast("string").alias(c) for c in S.EXPORT_COLUMNS if c not in S.STAGE1_COLUMNS]
    return df.select(*S.STAGE1_COLUMNS, *extra).select(*S.EXPORT_COLUMNS)


def _violations(spark):
    rows = [r[:7] + (dt.date.fromisoformat(r[7]),) for r in HISTORY_ROWS]
    return spark.createDataFrame(rows, S.CLEANED_SCHEMA)


def test_cleaning_rules(spark):
    out = cleaning.cleaned_violations(_raw(spark)).collect()
    by_id = {}
    for r in out:
        by_id.setdefault(r["camis"], []).append(r)
    assert sorted(by_id) == ["1", "5", "6", "7", "8"]
    assert len(by_id["1"]) == 1 and by_id["1"][0]["inspection_date"] == dt.date(2022, 1, 10)
    assert len(by_id["5"]) == 2
    assert all(r["score"] == 0 and r["violation_code"] == "N/A" for r in by_id["5"])
    six = by_id["6"][0]
    assert (six["borough"], six["critical_flag"], six["inspection_date"]) == (
        "STATEN ISLAND",
        "NOT CRITICAL",
        dt.date(2021, 12, 31),
    )
    assert by_id["7"][0]["inspection_date"] is None
    assert by_id["8"][0]["score"] is None and by_id["8"][0]["inspection_date"] is None
    assert len(out) == 6


def test_outcome_table_rules(spark):
    out = history.outcome_detail(_violations(spark)).collect()
    got = {(r["camis"], r["council_district"]): r for r in out}
    expected = {
        ("1", "01"): (10, 20.0, 10.0, 1, 1, True, True),
        ("2", "01"): (28, 20.0, -8.0, 0, 0, False, False),
        ("3", "02"): (13, 13.0, 0.0, 0, 0, False, False),
        ("5", "03"): (12, 12.0, 0.0, 1, 0, False, True),
        ("6", "04"): (7, 14.0, 7.0, 1, 0, True, True),
        ("6", "05"): (7, 14.0, 7.0, 1, 0, True, True),
        ("7", "01"): (8, 8.0, 0.0, 1, 1, False, True),
        ("7", "06"): (8, 8.0, 0.0, 1, 1, False, False),
    }
    assert set(got) == set(expected)
    for key, (first, mean, diff, repeats, strict, worsened, repeated) in expected.items():
        r = got[key]
        assert (r["first_score"], r["avg_score"], r["diff"]) == (first, mean, diff), key
        assert (r["repeats"], r["strict_repeats"]) == (repeats, strict), key
        assert (r["worsened"], r["repeated"]) == (worsened, repeated), key


def test_rates_on_history_table(spark):
    outcome = history.outcome_table(_violations(spark))
    assert rates.overall_rate(outcome, "worsened").first()[:2] == (8, 3)
    assert rates.overall_rate(outcome, "repeated").first()[:2] == (8, 5)
    worse = {r["borough"]: (r["total"], r["n"]) for r in rates.rate_by(outcome, "worsened", "borough").collect()}
    assert worse == {"BRONX": (4, 1), "MANHATTAN": (2, 2)}
    rep = {r["borough"]: (r["total"], r["n"]) for r in rates.rate_by(outcome, "repeated", "borough").collect()}
    assert rep == {"BRONX": (4, 2), "BROOKLYN": (1, 1), "MANHATTAN": (2, 2)}
    kept = rates.rates_long(outcome, levels=("borough",), keep_empty=True).where("outcome = 'worsened'")
    assert sum(r["total"] for r in kept.collect()) == 8


def test_score_statistics(spark):
    s = stats.score_summary(_violations(spark)).first()
    assert s["n"] == 17
    assert s["mean"] == pytest.approx(18.588235, abs=1e-6)
    assert s["median"] == 12.0
    assert s["median_lower_rank"] == 11.0
    assert s["mode"] == 5
    assert s["stddev_pop"] == pytest.approx(22.986080, abs=1e-6)
    assert s["stddev_leading_digit"] == pytest.approx(16.277864, abs=1e-6)


def test_score_statistics_small_inputs(spark):
    one = spark.createDataFrame([(7,)], "score int")
    s = stats.score_summary(one).first()
    assert (s["n"], s["median"], s["median_lower_rank"], s["mode"]) == (1, 7.0, None, 7)
    none = spark.createDataFrame([], "score int")
    s = stats.score_summary(none).first()
    assert s["n"] == 0 and s["mean"] is None and s["median"] is None


def test_matching_rows_expand_repeats(spark):
    rows = _violations(spark)
    doubled = rows.unionByName(rows.where("camis = '1' and violation_code = '04L'"))
    m = history.matching_violations(doubled).where("camis = '1'").collect()
    assert len(m) == 4
    assert all(r["first_codes"] == ["04L", "04L"] and r["n_initial"] == 2 for r in m)
