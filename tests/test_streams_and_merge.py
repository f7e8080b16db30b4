"""Feed streams survive restarts and redeliveries; the merged table resumes without double work."""

import os
import tempfile

import pytest

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from inspectra import schema as S
from inspectra.operators import cleaning, feed, history
from inspectra.plans import jobs
from inspectra.plans.feed_merge import merge_feed, merged_tables
from inspectra.sources.tables import read_export, read_feed
from inspectra.streaming import feed_stream
from oracle import duck, spark_rows, duck_rows, sf_dir
from inspectra.operators import feed_sql


def _landing(spark, data_dir, parts):
    """Write the feed into ``parts`` files cut by event_id, as a landing folder that fills over time."""
    land = tempfile.mkdtemp(prefix="landing-")
    events = read_feed(spark, data_dir).withColumn("_part", F.pmod(F.xxhash64("event_id", "received_at"), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = os.path.join(land, f"part-{i:03d}")
        events.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return land, paths


def _link_all(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(folder, f"{os.path.basename(p)}-{f}"))


def _stream(spark, source):
    return feed_stream.read_feed_stream(spark, source, max_files_per_trigger=1)


def _forget_last_commit(state):
    """As after a stop between writing a batch and recording it: the batch is processed again."""
    commits = os.path.join(state, "checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_resumes_and_drops_redeliveries(spark, folder):
    data_dir = sf_dir(folder)
    _, paths = _landing(spark, data_dir, 4)
    source, state = tempfile.mkdtemp(prefix="feed-source-"), tempfile.mkdtemp(prefix="feed-events-")
    _link_all(paths[:2], source)
    feed_stream.ingest_arrivals(_stream(spark, source), state)
    partial = feed_stream.distinct_events(spark, state).count()
    _forget_last_commit(state)
    _link_all(paths[2:], source)
    feed_stream.ingest_arrivals(_stream(spark, source), state)
    feed_stream.ingest_arrivals(_stream(spark, source), state)
    want = duck_rows(duck(data_dir), feed_sql.STREAM_FEED_INGEST_SQL)
    assert partial < sum(want.values())
    assert spark_rows(feed_stream.distinct_events(spark, state)) == want
    arrivals = spark.read.parquet(f"{state}/arrivals")
    assert arrivals.count() == read_feed(spark, data_dir).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_state_ignores_arrival_order_and_repeated_batches(spark, folder):
    data_dir = sf_dir(folder)
    _, paths = _landing(spark, data_dir, 3)
    source, state = tempfile.mkdtemp(prefix="feed-source-"), tempfile.mkdtemp(prefix="feed-state-")
    _link_all(paths[2:], source)
    feed_stream.update_state(_stream(spark, source), state)
    _forget_last_commit(state)
    _link_all(paths[:2], source)
    feed_stream.update_state(_stream(spark, source), state)
    assert spark_rows(feed_stream.current_state(spark, state)) == duck_rows(duck(data_dir), feed_sql.STREAM_FEED_STATE_SQL)


def test_alerts_are_emitted_once_across_restarts(spark):
    data_dir = sf_dir("sf0.01")
    _, paths = _landing(spark, data_dir, 2)
    source, state = tempfile.mkdtemp(prefix="feed-source-"), tempfile.mkdtemp(prefix="alerts-")
    first = history.first_critical_codes(cleaning.cleaned_violations(read_export(spark, data_dir)))
    _link_all(paths[:1], source)
    feed_stream.raise_alerts(_stream(spark, source), first, state)
    _forget_last_commit(state)
    _link_all(paths[1:], source)
    feed_stream.raise_alerts(_stream(spark, source), first, state)
    alerts = feed_stream.raised_alerts(spark, state)
    assert alerts.count() == alerts.select("event_id").distinct().count()
    assert spark_rows(alerts) == duck_rows(duck(data_dir), feed_sql.STREAM_REPEAT_ALERTS_SQL)


def test_stream_jobs_run_twice_on_one_state(spark):
    data_dir, folder = sf_dir("sf0.001"), tempfile.mkdtemp(prefix="jobs-")
    for name in ("stream_feed_ingest", "stream_feed_state", "stream_repeat_alerts"):
        once, twice = (spark_rows(getattr(jobs, name)(spark, data_dir, f"{folder}/{name}")) for _ in range(2))
        assert once == twice


def test_a_stream_without_files_gives_no_events(spark):
    source, state = tempfile.mkdtemp(prefix="feed-source-"), tempfile.mkdtemp(prefix="feed-events-")
    feed_stream.ingest_arrivals(_stream(spark, source), state)
    assert feed_stream.distinct_events(spark, state).count() == 0


def test_daily_counts_do_not_depend_on_batching(spark):
    data_dir = sf_dir("sf0.01")
    events = feed.earliest_arrivals(read_feed(spark, data_dir))
    one = spark_rows(feed_stream.daily_counts(events))
    assert one == duck_rows(duck(data_dir), feed_sql.STREAM_DAILY_COUNTS_SQL)
    late = feed_stream.late_events(events).count()
    counted = sum(r[2] + r[3] for r in one.elements())
    parsed = feed_stream._with_lateness(events, feed_stream.LATE_AFTER_DAYS).count()
    assert counted + late == parsed


def _merge_in_turn(spark, violations, feeds):
    applied = None
    for events in feeds:
        target = tempfile.mkdtemp(prefix="merged-") + "/run"
        merge_feed(violations, events, target, applied)
        violations, applied = merged_tables(spark, target)
    return violations, applied


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_is_idempotent_and_resumable(spark, folder):
    data_dir = sf_dir(folder)
    target = cleaning.cleaned_violations(read_export(spark, data_dir))
    events = read_feed(spark, data_dir)
    once = spark_rows(feed.apply_feed(target, events))
    assert once == duck_rows(duck(data_dir), feed_sql.APPLY_FEED_MERGE_SQL)

    early = events.where(F.pmod(F.col("event_id"), F.lit(2)) == 0)
    merged, applied = _merge_in_turn(spark, target, [early, events, events])
    assert spark_rows(merged) == once
    assert applied.count() == events.select("event_id").distinct().count()


def test_merge_ignores_an_older_event_arriving_late(spark):
    schema = S.FEED_SCHEMA
    base = spark.createDataFrame(
        [("1", "BRONX", 10, "04L", "CRITICAL", "01", "000100", None)], S.CLEANED_SCHEMA
    ).withColumn("inspection_date", F.to_date(F.lit("2024-05-01")))
    # Made up for the test: a newer upsert, then an older delete of the same row key.
    newer = spark.createDataFrame(
        [(20, None, "upsert", "1", None, "Bronx", "05/01/2024", None, "04L", "Critical", "30", "01", "000100")], schema
    )
    older = spark.createDataFrame(
        [(10, None, "delete", "1", None, "Bronx", "05/01/2024", None, "04L", "Critical", None, "01", "000100")], schema
    )
    rows = _merge_in_turn(spark, base, [newer, older])[0].collect()
    assert len(rows) == 1 and rows[0]["score"] == 30


def test_an_unusable_event_never_blocks_an_older_one(spark):
    # Made up for the test: event 20 lacks its district, so event 15 decides in any order of arrival.
    def event(number, district, score):
        row = (number, None, "upsert", "1", None, "Bronx", "05/01/2024", None, "04L", "Critical", score, district, "000100")
        return spark.createDataFrame([row], S.FEED_SCHEMA)

    for order in ([event(20, None, "40"), event(15, "01", "30")], [event(15, "01", "30"), event(20, None, "40")]):
        merged, _ = _merge_in_turn(spark, spark.createDataFrame([], S.CLEANED_SCHEMA), order)
        assert [r["score"] for r in merged.collect()] == [30]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_applied_versions_count_every_event_once(spark, folder):
    data_dir = sf_dir(folder)
    events = read_feed(spark, data_dir)
    got = spark_rows(feed.applied_versions(events))
    assert got == duck_rows(duck(data_dir), feed_sql.FEED_APPLIED_VERSIONS_SQL)
    assert sum(sum(r[2:]) for r in got.elements()) == events.select("event_id").distinct().count()


def test_a_merge_that_stopped_is_repeated_from_the_same_input(spark):
    data_dir = sf_dir("sf0.001")
    target = cleaning.cleaned_violations(read_export(spark, data_dir))
    events = read_feed(spark, data_dir)
    folder = tempfile.mkdtemp(prefix="merged-")
    spark.range(1).write.parquet(f"{folder}/first/violations")  # made up for the test: stands in the way
    with pytest.raises(AnalysisException):
        merge_feed(target, events, f"{folder}/first")
    merge_feed(target, events, f"{folder}/second")
    merged, _ = merged_tables(spark, f"{folder}/second")
    assert spark_rows(merged) == duck_rows(duck(data_dir), feed_sql.APPLY_FEED_MERGE_SQL)
