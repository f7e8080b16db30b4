"""Jobs with no exact SQL statement, checked against brute force, exact values or held-out data."""

import os
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from inspectra import schema as S
from inspectra.operators import cleaning, linkage, models, shrinkage, sketches
from inspectra.plans import jobs
from inspectra.sources import csv_io
from inspectra.sources.tables import read_export
from oracle import sf_dir


@pytest.fixture(scope="module")
def violations(spark):
    return cleaning.cleaned_violations(read_export(spark, sf_dir("sf0.01"))).cache()


def test_quantiles_within_rank_error(violations):
    scores = sorted(r[0] for r in violations.where("score is not null").select("score").collect())
    n = len(scores)
    for r in sketches.approx_score_quantiles(violations).collect():
        first = scores.index(r["score"]) + 1
        last = n - scores[::-1].index(r["score"])
        target = r["q"] * n
        nearest = min(max(target, first), last)
        assert abs(nearest - target) <= 0.01 * n


def test_distinct_establishments_within_five_percent(violations):
    exact = {r[0]: r[1] for r in violations.groupBy("borough").agg(F.count_distinct("camis")).collect()}
    approx = {r[0]: r[1] for r in sketches.approx_distinct_establishments(violations).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v + 1e-9


def test_top_codes_support(violations):
    rows = violations.select("violation_code").collect()
    n = len(rows)
    counts = Counter(r[0] for r in rows)
    got = {r["violation_code"]: r["approx_n"] for r in sketches.approx_top_codes(violations).collect()}
    for code, c in counts.items():
        if code == "N/A":
            assert code not in got
        elif c >= 0.01 * n:
            assert abs(got[code] - c) <= 0.005 * n
        elif c < 0.005 * n:
            assert code not in got


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for camis, key in pairs:
        find(camis)
        if key in by_key:
            a, b = find(camis), find(by_key[key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_key[key] = camis
    return {c: find(c) for c in parent}


def test_site_groups_follow_chains(spark):
    # Made up for the test: a chain a-b-c through two phones and one address, and a loner.
    rows = [
        ("00000003", "1", "Main St", "10001", "212 555 0001"),
        ("00000002", "9", "Side St", "10002", "212 555 0001"),
        ("00000002", "5", "Elm St", "10003", None),
        ("00000001", "5", " ELM ST ", "10003", "__________"),
        ("00000004", "7", "Oak St", "10004", ""),
        ("00000005", None, "Oak St", "10004", None),
    ]
    df = spark.createDataFrame(rows, "camis string, building string, street string, zipcode string, phone string")
    out = {r["camis"]: (r["group_id"], r["group_size"]) for r in linkage.same_site_groups(df).collect()}
    assert out["00000003"] == ("00000001", 3)
    assert out["00000002"] == ("00000001", 3)
    assert out["00000001"] == ("00000001", 3)
    assert out["00000004"] == ("00000004", 1)
    assert out["00000005"] == ("00000005", 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_site_groups_match_union_find(spark, folder):
    export = read_export(spark, sf_dir(folder))
    pairs = [(r[0], r[1]) for r in linkage.site_links(export).collect()]
    expected = _components(pairs)
    out = linkage.same_site_groups(export).collect()
    got = {r["camis"]: r["group_id"] for r in out}
    for camis, root in expected.items():
        assert got[camis] == root
    sizes_got = {r["camis"]: r["group_size"] for r in out}
    members = Counter(got.values())
    assert all(sizes_got[c] == members[g] for c, g in got.items())
    assert set(got) == {r[0] for r in export.where("camis is not null").select("camis").distinct().collect()}
    sizes = Counter(expected.values())
    assert any(v > 1 for v in sizes.values())


def test_beta_binomial_fit_on_overdispersed_groups(spark):
    rng = np.random.default_rng(7)
    totals = rng.integers(1, 40, size=300)
    p = rng.beta(2.0, 6.0, size=300)
    ns = rng.binomial(totals, p)
    rows = [(f"t{i}", int(t), int(n)) for i, (t, n) in enumerate(zip(totals, ns))]
    df = spark.createDataFrame(rows, "tract string, total long, n long")
    out = shrinkage.shrunk_rates(df, "tract").collect()
    a, b = out[0]["a"], out[0]["b"]
    assert a is not None and 0.5 < a < 8 and 1.5 < b < 25
    prior = a / (a + b)
    for r in out:
        lo, hi = sorted([r["raw_share"], prior])
        assert lo - 1e-12 <= r["shrunk_share"] <= hi + 1e-12


def test_beta_binomial_without_overdispersion_pools(spark):
    rng = np.random.default_rng(3)
    totals = rng.integers(5, 40, size=200)
    ns = rng.binomial(totals, 0.3)
    rows = [(f"t{i}", int(t), int(n)) for i, (t, n) in enumerate(zip(totals, ns))]
    df = spark.createDataFrame(rows, "tract string, total long, n long")
    out = shrinkage.shrunk_rates(df, "tract").collect()
    pooled = ns.sum() / totals.sum()
    if out[0]["a"] is None:
        assert all(r["shrunk_share"] == pytest.approx(pooled) for r in out)


def test_worsen_classifier_beats_chance_on_held_out(spark, violations):
    scored = models.worsen_classifier(violations)
    held = scored.where("held_out and worsened is not null").select("worsened", "p_worsened").collect()
    pos = [r[1] for r in held if r[0]]
    neg = [r[1] for r in held if not r[0]]
    assert pos and neg
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) > 0.55
    assert scored.count() == scored.select("camis").distinct().count()
    once = violations.where("inspection_date is not null").groupBy("camis").agg(F.count_distinct("inspection_date").alias("n"))
    assert scored.join(once, "camis").where("(n = 1) != (worsened is null)").count() == 0
    assert scored.where("p_worsened is null").count() == 0


def test_score_forecast_beats_the_mean_on_held_out(spark):
    violations = cleaning.violations_as_scored(read_export(spark, sf_dir("sf0.01"))).cache()
    assert violations.where("score is null").count() > 0
    model = models.fit_score_model(violations)
    test = models.history_features(violations).where("held_out")
    pred = model.transform(test).select("score", "prediction").collect()
    y = np.array([r[0] for r in pred])
    p = np.array([r[1] for r in pred])
    train_mean = models.history_features(violations).where("not held_out").agg(F.avg("score")).first()[0]
    assert np.sqrt(np.mean((y - p) ** 2)) < np.sqrt(np.mean((y - train_mean) ** 2))
    out = models.score_forecast(violations)
    assert out.where("predicted_score < 0").count() == 0


def test_row_ids_are_unique_and_stable(spark, violations):
    with_ids = cleaning.with_row_ids(violations)
    assert with_ids.select("row_id").distinct().count() == violations.count()
    left = with_ids.select("row_id", "camis")
    right = with_ids.select("row_id", F.col("camis").alias("camis2"))
    joined = left.join(right, "row_id")
    assert joined.count() == violations.count()
    assert joined.where("camis <> camis2").count() == 0


def test_csv_sinks_keep_text_and_refuse_overwrite(spark):
    # Made up for the test: leading zeros, quotes, commas, Unicode, a line break, empty text and padding.
    rows = [("00012", ' "Big" Deli,\nInc ', None, "Ż", "0", "", "007", "000100")]
    df = spark.createDataFrame(rows, S.STAGE1_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "stage")
    csv_io.write_headerless(df, path)
    back = csv_io.read_csv(spark, path, S.STAGE1_SCHEMA, header=False).collect()[0]
    assert tuple(back) == rows[0]
    with pytest.raises(Exception):
        csv_io.write_headerless(df, path)


def test_ingest_keeps_every_row(spark):
    data_dir = sf_dir("sf0.01")
    landed = jobs.ingest_export(spark, data_dir)
    raw = read_export(spark, data_dir)
    assert landed.exceptAll(raw).count() == 0 and raw.exceptAll(landed).count() == 0


def test_landing_a_csv_export_keeps_every_value(spark):
    from inspectra.sources import ingest

    export = read_export(spark, sf_dir("sf0.001"))
    headers = [c.upper().replace("_", " ") for c in S.EXPORT_COLUMNS]
    folder = tempfile.mkdtemp(prefix="csv-export-")
    csv_io.write_with_header(export.toDF(*headers), os.path.join(folder, "export"))
    target = ingest.land_csv_export(spark, os.path.join(folder, "export"), os.path.join(folder, "landed"))
    landed = ingest.read_landed(spark, target)
    assert landed.exceptAll(export).count() == 0 and export.exceptAll(landed).count() == 0
    csv_io.write_with_header(export.toDF(*reversed(headers)), os.path.join(folder, "misnamed"))
    with pytest.raises(ValueError):
        ingest.land_csv_export(spark, os.path.join(folder, "misnamed"), os.path.join(folder, "refused"))


def test_beta_binomial_underdispersed_is_unbounded(spark):
    # Made-up tracts whose counts sit as close to the pooled share as whole numbers allow.
    rows = [(f"t{i}", t, round(0.25 * t)) for i, t in enumerate(range(4, 60))]
    df = spark.createDataFrame(rows, "tract string, total long, n long")
    out = shrinkage.shrunk_rates(df, "tract").collect()
    pooled = sum(r[2] for r in rows) / sum(r[1] for r in rows)
    assert all(r["a"] is None and r["b"] is None for r in out)
    assert all(r["shrunk_share"] == pytest.approx(pooled) for r in out)


def test_sketches_on_rows_with_nulls_and_repeats(spark):
    odd = cleaning.cleaned_violations(read_export(spark, sf_dir("odd")))
    scores = sorted(r[0] for r in odd.where("score is not null").select("score").collect())
    n = len(scores)
    for r in sketches.approx_score_quantiles(odd).collect():
        first = scores.index(r["score"]) + 1
        last = n - scores[::-1].index(r["score"])
        target = r["q"] * n
        assert abs(min(max(target, first), last) - target) <= 0.01 * n
    exact = {r[0]: r[1] for r in odd.groupBy("borough").agg(F.count_distinct("camis")).collect()}
    approx = {r[0]: r[1] for r in sketches.approx_distinct_establishments(odd).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_score_forecast_collapses_the_visits_once(spark, monkeypatch):
    collapse, calls = models.history.inspection_facts, []
    monkeypatch.setattr(models.history, "inspection_facts", lambda violations: calls.append(1) or collapse(violations))
    export = read_export(spark, sf_dir("sf0.001"))
    assert models.score_forecast(cleaning.violations_as_scored(export)).count() > 0
    assert len(calls) == 1
