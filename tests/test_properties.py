"""Properties: results do not depend on row order or partitioning; laws of the outputs hold."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inspectra.operators import cleaning, history, profiling, rates
from inspectra.sources import csv_lines
from inspectra.sources.tables import read_export
from oracle import sf_dir, spark_rows


def test_outcome_independent_of_partitioning(spark):
    raw = read_export(spark, sf_dir("sf0.01"))
    base = spark_rows(history.outcome_table(cleaning.cleaned_violations(raw)))
    shuffled = raw.repartition(13, F.rand(seed=5)).sortWithinPartitions(F.rand(seed=9))
    assert spark_rows(history.outcome_table(cleaning.cleaned_violations(shuffled.coalesce(3)))) == base


def test_rate_laws(spark):
    outcome = history.outcome_table(cleaning.cleaned_violations(read_export(spark, sf_dir("sf0.01"))))
    assert outcome.where("repeats < 0").count() == 0
    long = rates.rates_long(outcome, keep_empty=True).collect()
    total_all = {r["outcome"]: r["total"] for r in long if r["geo_level"] == "all"}
    for level in ("borough", "council_district", "census_tract"):
        for outcome_name in ("worsened", "repeated"):
            totals = [r["total"] for r in long if r["geo_level"] == level and r["outcome"] == outcome_name]
            assert sum(totals) == total_all[outcome_name]
    assert all(0 <= r["proportion"] <= 1 for r in long)


_field = st.one_of(
    st.text(alphabet='ab ,"Ż', max_size=6),
    st.none(),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(_field, min_size=27, max_size=27), min_size=1, max_size=5))
def test_well_formed_lines_round_trip(spark, rows):
    # Made-up rows, written with Python's csv module and parsed back by the line reader.
    header = ",".join(c.upper() for c in csv_lines.S.EXPORT_COLUMNS)
    texts = [header]
    for r in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(["" if v is None else v for v in r])
        texts.append(buf.getvalue())
    df = spark.createDataFrame(
        [("f.csv", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_number long, line string"
    )
    parsed = sorted(csv_lines.parse_records(df).collect(), key=lambda r: r["line_number"])
    assert len(parsed) == len(rows)
    for got, want in zip(parsed, rows):
        expected = [None if v in (None, "") else v for v in want]
        assert list(got[2:]) == expected


def test_malformed_lines_are_quarantined(spark):
    # Made-up lines: a cut line, an unbalanced quote, a stray quote, an extra field, a blank line.
    good = ",".join(["x"] * 27)
    lines = [
        "\ufeffCAMIS,DBA\r",
        good + "\r",
        ",".join(["x"] * 5),
        '"open,' + ",".join(["x"] * 26),
        'a"b,' + ",".join(["x"] * 26),
        good + ",extra",
        "",
        '"q, with comma","doubled ""q""",' + ",".join(["x"] * 25),
    ]
    df = spark.createDataFrame(
        [("f.csv", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_number long, line string"
    )
    bad = {r["line_number"]: r["reason"] for r in csv_lines.malformed_lines(df).collect()}
    assert bad == {3: "field_count", 4: "quoting", 5: "quoting", 6: "field_count"}
    recs = {r["line_number"]: r for r in csv_lines.parse_records(df).collect()}
    assert set(recs) == {2, 8}
    assert recs[8]["camis"] == "q, with comma" and recs[8]["dba"] == 'doubled "q"'
    assert recs[2]["location"] == "x"
    assert csv_lines.header_problems(df).count() == 1


def test_rule_counts_agree_with_the_quarantine(spark):
    from inspectra.operators import quality
    from inspectra.sources.tables import read_violation_codes

    data_dir = sf_dir("odd")
    export, codes = read_export(spark, data_dir), read_violation_codes(spark, data_dir)
    direct = {r["rule"]: r["n"] for r in quality.rule_counts(export, codes).collect()}
    via = {r["rule"]: r["n"] for r in quality.counts_from_quarantine(quality.quarantine(export, codes)).collect()}
    assert direct == via
    assert set(direct) == set(quality.RULES)


_date_texts = st.one_of(
    st.builds(
        lambda m, d, y: f"{m:02d}/{d:02d}/{y:04d}",
        st.integers(0, 13),
        st.integers(0, 32),
        st.integers(1, 9999),
    ),
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", st.integers(1, 12), st.integers(1, 9), st.integers(1990, 2030)),
    st.text(alphabet="0123456789/- ", max_size=12),
)


def _python_date(text):
    import datetime as dt
    import re

    if text is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        return None
    m, d, y = int(text[:2]), int(text[3:5]), int(text[6:])
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


@settings(max_examples=10, deadline=None)
@given(st.lists(_date_texts, min_size=1, max_size=40))
def test_date_parsing_matches_the_calendar(spark, texts):
    from inspectra.functions.expressions import parse_us_date

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_us_date("t")).collect()]
    assert got == [_python_date(t) for t in texts]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789-. na/", max_size=12)), min_size=1, max_size=40))
def test_integer_parsing(spark, texts):
    import re

    from inspectra.functions.expressions import parse_int_text

    def expected(t):
        if t is None:
            return None
        s = t.strip(" ")
        if not re.fullmatch(r"-?[0-9]+", s):
            return None
        v = int(s)
        return v if -(2**31) <= v < 2**31 else None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_int_text("t")).collect()]
    assert got == [expected(t) for t in texts]


def test_only_rows_that_may_recur_are_grouped_whole(spark):
    rows = [(str(i), None if i % 3 else "x") for i in range(2000)] + [("7", None)] * 2 + [("a b", "c"), ("a", "b c")]
    df = spark.createDataFrame(rows, "a string, b string")
    marked = profiling.with_recurrence(df, F.xxhash64("a", "b")).groupBy("recurs").count()
    counts = {r["recurs"]: r["count"] for r in marked.collect()}
    assert sum(counts.values()) == len(rows) and 3 <= counts[True] < 100
    counted = [tuple(r) for r in profiling.duplicate_rows(df).collect()]
    assert counted[0] == ("7", None, 3) and {n for *_, n in counted[1:]} == {1} and len(counted) == len(rows) - 2
    assert [tuple(r) for r in profiling.row_key_collisions(df).collect()] == [("a b c", 2, 2)]
