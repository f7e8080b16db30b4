"""Small hand-made histories with the rows that the follow-up analyses must give."""

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest

from inspectra import schema as S
from inspectra.operators import feed, followup, history, odds, rates, upkeep
from inspectra.plans import views


def day(n):
    return dt.date(2020, 1, 1) + dt.timedelta(n)


def cleaned(spark, rows):
    """Rows of (camis, day number, code, flag, borough, score), with one district and tract."""
    full = [(c, b, s, v, f, "01", "000100" if b else None, day(d)) for c, d, v, f, b, s in rows]
    return spark.createDataFrame(full, S.CLEANED_SCHEMA).select(*S.CLEANED_COLUMNS)


def export(spark, rows):
    empty = dict.fromkeys(S.EXPORT_COLUMNS)
    return spark.createDataFrame([tuple({**empty, **r}.values()) for r in rows], S.EXPORT_SCHEMA)


def test_survival_reaches_zero_and_counts_short_histories(spark):
    rows = [(c, 0, "A", "CRITICAL", "Q", 5) for c in "abcd"] + [("e", 0, "A", "CRITICAL", None, 5)]
    rows += [("a", 10, "A", "CRITICAL", "Q", 5), ("b", 30, "A", "CRITICAL", "Q", 5), ("c", 20, "B", "CRITICAL", "Q", 5)]
    rows += [("b", 20, "A", "NOT CRITICAL", "Q", 5), ("a", 10, "A", "CRITICAL", "Q", 5)]
    got = [tuple(r) for r in followup.repeat_survival(cleaned(spark, rows)).orderBy("days").collect()]
    assert got == [("Q", 10, 3, 1, pytest.approx(2 / 3)), ("Q", 30, 1, 1, 0.0)]


def test_predecessor_at_a_busy_site(spark):
    n = 3000
    rows = [(f"{i:05d}", i, "A", "CRITICAL", "Q", 5) for i in range(n)] + [("x", n, "A", "CRITICAL", "Q", 5), ("x", n + 9, "B", "CRITICAL", "Q", 5)]
    rows += [("00000", 0, "B", "CRITICAL", "Q", 5), ("y", 0, "A", "NOT CRITICAL", "Q", 5), ("z", 1, "A", "CRITICAL", "Q", 5)]
    site = {"building": "1 ", "street": "Main St", "zipcode": "10001"}
    raw = [{"camis": r[0], **site} for r in rows] * 2 + [{"camis": "far", **site, "zipcode": None}]
    raw += [{"camis": "00007", "building": "2", "street": "x", "zipcode": "1"}, {"camis": "z", "building": "2", "street": "X ", "zipcode": "1"}]
    got = {r["camis"]: tuple(r)[1:] for r in followup.site_predecessors(cleaned(spark, rows), export(spark, raw)).collect()}
    assert len(got) == n + 1  # all but the two of the first day
    assert got["00001"] == ("00000", day(1), 1, 1)  # of two that ended that day, the smaller name
    assert got["z"] == ("00000", day(1), 1, 1)
    assert got["00002"] == ("00001", day(2), 1, 1)
    assert got["x"] == (f"{n - 1:05d}", day(n), 1, 1)


def observations(spark, rows):
    return spark.createDataFrame(rows, "camis string, borough string, first_score double, n_initial double, log_inspections double, repeated int")


def test_odds_are_the_maximum_likelihood(spark):
    rng = random.Random(2)
    rows = []
    for i in range(1500):
        b, s, k, m = rng.choice("QQQBM"), float(rng.randint(0, 40)), float(rng.randint(1, 4)), math.log(rng.randint(1, 9))
        chance = 1 / (1 + math.exp(-(-2 + 0.8 * (b == "B") + 0.03 * s + 0.2 * k + 0.6 * m)))
        rows.append((str(i), b, s, k, m, int(rng.random() < chance)))
    got = {r["term"]: r for r in odds.repeat_odds(observations(spark, rows)).collect()}
    terms = ["intercept", "borough=B", "borough=M", "first_score", "n_initial", "log_inspections"]
    assert set(got) == set(terms)
    x = np.array([[1, b == "B", b == "M", s, k, m] for _, b, s, k, m, _ in rows], float)
    y = np.array([r[-1] for r in rows])
    p = 1 / (1 + np.exp(-x @ np.array([got[t]["coefficient"] for t in terms])))
    assert np.abs(x.T @ (y - p)).max() < 1e-5  # the likelihood has no slope left
    errors = np.sqrt(np.diag(np.linalg.inv((x * (p * (1 - p))[:, None]).T @ x)))
    assert [got[t]["std_error"] for t in terms] == pytest.approx(errors.tolist())
    assert got["first_score"]["odds_ratio"] == pytest.approx(math.exp(got["first_score"]["coefficient"]))


@pytest.mark.parametrize("case", ["separated", "one borough never repeats", "dependent", "all repeat", "none"])
def test_odds_without_a_finite_maximum(spark, case):
    rng = random.Random(3)
    rows = [[str(i), rng.choice("QB"), float(rng.randint(0, 30)), float(rng.randint(1, 3)), rng.random(), i % 2] for i in range(200)]
    for r in rows:
        if case == "separated":
            r[5] = int(r[2] > 15)
        elif case == "one borough never repeats":
            r[5] = r[5] if r[1] == "Q" else 0
        elif case == "dependent":
            r[4] = 2 * r[2] - r[3]
        elif case == "all repeat":
            r[5] = 1
    got = odds.repeat_odds(observations(spark, [] if case == "none" else rows)).collect()
    assert {"intercept", "first_score"} <= {r["term"] for r in got}
    assert all(r["coefficient"] is None and r["std_error"] is None and r["odds_ratio"] is None for r in got)


def events(spark, rows):
    """Events of (id, hour, op, camis, day number, code, flag, score)."""
    full = [
        (i, dt.datetime(2024, 4, 1, h), op, c, None, "q", f"{day(d):%m/%d/%Y}", "Cycle / Initial Inspection", v, f, s, "01", "000100")
        for i, h, op, c, d, v, f, s in rows
    ]
    return spark.createDataFrame(full, S.FEED_SCHEMA)


def test_changes_and_rates_after_a_feed(spark):
    rows = [("a", 0, "A", "CRITICAL", "Q", 5)] * 2 + [("a", 9, "A", "CRITICAL", "Q", 7), ("b", 0, "A", "CRITICAL", "Q", 5), ("c", 0, "A", "CRITICAL", "Q", 5)]
    before = cleaned(spark, rows)
    changes = events(
        spark,
        [
            (1, 1, "upsert", "a", 0, "A", "Critical", "5"),  # one row in place of two
            (2, 2, "upsert", "b", 0, "A", "Critical", "5"),  # as it was
            (3, 3, "delete", "c", 0, "A", "Critical", None),
            (4, 4, "upsert", "b", 5, "A", "Critical", "20"),
            (4, 5, "upsert", "b", 5, "A", "Critical", "30"),  # delivered again with another score
            (5, 6, "delete", "d", 0, "A", "Critical", None),
        ],
    )
    log = upkeep.merge_changes(before, changes).collect()
    assert {(r["camis"], r["inspection_date"], r["change"], r["rows_before"], r["score"]) for r in log} == {
        ("a", day(0), "changed", 2, 5),
        ("b", day(5), "added", 0, 20),
        ("c", day(0), "removed", 1, None),
    }
    after = feed.merge_decided(before, upkeep.deciding_rows(changes))
    keys = {tuple(r[k] for k in feed.KEY) for r in log}
    kept = Counter(r for r in before.collect() if tuple(r[k] for k in feed.KEY) not in keys)
    assert kept + Counter(tuple(r[c] for c in S.CLEANED_COLUMNS) for r in log if r["change"] != "removed") == Counter(after.collect())

    got = {(r["outcome"], r["geo_level"], r["geo_value"]): r for r in upkeep.rates_after_feed(before, changes).collect()}
    for side, table in (("before", before), ("after", after)):
        for r in rates.rates_long(history.outcome_table(table), keep_empty=True).collect():
            mine = got[r["outcome"], r["geo_level"], r["geo_value"]]
            assert (mine[f"total_{side}"], mine[f"n_{side}"], mine[f"proportion_{side}"]) == (r["total"], r["n"], r["proportion"])
    assert got["worsened", "all", None]["change"] == pytest.approx(1 - 1 / 3)
    assert {r["change"] for r in upkeep.rates_after_feed(before, changes.limit(0)).collect()} == {0.0}


def test_periods_with_a_return_and_unknown_places(spark):
    places = ["Q", "Q", "B", "Q", None, None]
    rows = [("a", 10 * i, "A", "CRITICAL", b, 5) for i, b in enumerate(places)] * 2
    got = followup.geography_periods(cleaned(spark, rows)).orderBy("period").collect()
    assert [(r["period"], r["borough"], r["valid_from"], r["valid_to"], r["n_inspections"]) for r in got] == [
        (1, "Q", day(0), day(20), 2),
        (2, "B", day(20), day(30), 1),
        (3, "Q", day(30), day(40), 1),
        (4, None, day(40), None, 2),
    ]


def test_codes_together_count_inspections(spark):
    rows = [("a", 0, c, "CRITICAL", "Q", 5) for c in "ABBBC"] + [("a", 1, "A", "CRITICAL", "Q", 5), ("b", 1, "N/A", "CRITICAL", "Q", 5)]
    rows += [("b", 0, "A", "CRITICAL", "Q", 5), ("b", 0, "B", "CRITICAL", "Q", 5)]
    got = {tuple(r) for r in followup.codes_cited_together(cleaned(spark, rows)).collect()}
    assert got == {("A", "B", 2, 3, 2, 1.0), ("A", "C", 1, 3, 1, 1.0), ("B", "C", 1, 2, 1, 1.5)}


def test_recovery_of_an_establishment_that_moved(spark):
    rows = [("a", 0, "A", "CRITICAL", "Q", 5), ("a", 5, "A", "CRITICAL", "B", 5), ("a", 9, "A", None, "B", 5), ("b", 0, "A", "CRITICAL", "Q", 5)]
    rows += [("c", 0, "A", "CRITICAL", "Q", 5), ("c", 20, "A", "NOT CRITICAL", "Q", 5)]
    history.critical_cohort(cleaned(spark, rows)).createOrReplaceTempView("small_critical_cohort")
    got = spark.sql(views.RECOVERY_BY_BOROUGH_YEAR.format(prefix="small_")).collect()
    assert [tuple(r) for r in got] == [("Q", 2020, 3, 2, 2, 1.0, 14.5)]


def test_reinspection_belongs_to_its_programme(spark):
    def visit(camis, n, kind, score):
        return {"camis": camis, "inspection_date": f"{day(n):%m/%d/%Y}", "inspection_type": kind, "score": score, "boro": " queens"}

    rows = [visit("a", 0, "Cycle / Initial Inspection", "20"), visit("a", 9, "Cycle / Re-inspection", "5 ")]
    rows += [visit("a", 5, "Other / Initial Inspection", None)]  # without a score it does not come between
    rows += [visit("b", 0, "Cycle / Initial Inspection", "20"), visit("b", 5, "Other / Initial Inspection", "9"), visit("b", 9, "Cycle / Re-inspection", "5")]
    got = followup.reinspection_change(export(spark, rows * 2)).collect()
    assert [tuple(r) for r in got] == [("Cycle", "QUEENS", 1, 1, 0, -15.0)]
