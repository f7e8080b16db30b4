"""Structured Streaming jobs over the change feed.

The feed is read as a file stream with a declared schema. Each job keeps its
output and its checkpoint under one folder that the caller names. Started again on
that folder, it takes up only new files, so no event is lost or counted twice.
Results depend neither on the order of arrival nor on how the stream is cut into
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from inspectra import schema as S
from inspectra.functions.expressions import parse_us_date, upper_text, utc_date
from inspectra.operators.feed import earliest_arrivals

STATE_KEY = ("camis", "inspection_date", "violation_code")

# An event is too late to count when it arrives more than this many days after
# the end (24:00 UTC) of its inspection day.
LATE_AFTER_DAYS = 30


def _stream_path(source: str) -> str:
    """A path the file stream source accepts for a single file as well as a folder.

    The file source needs a folder or a glob; bracketing the last character
    turns a plain path into a glob that matches exactly that path.
    """
    if any(ch in source for ch in "*?[{"):
        return source
    source = source.rstrip("/")
    return f"{source[:-1]}[{source[-1]}]"


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(S.FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(source))


def _run(writer: DataStreamWriter, folder: str) -> None:
    """Process all files that are there, then stop."""
    writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()


# ---- distinct events -------------------------------------------------------------------------


def ingest_arrivals(feed: DataFrame, folder: str) -> None:
    """Append the feed stream to the table of arrivals under ``folder``."""
    _run(feed.writeStream.format("parquet").option("path", f"{folder}/arrivals"), folder)


def distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event_id among the arrivals, with its columns unchanged and its earliest ``received_at``."""
    return earliest_arrivals(spark.read.schema(S.FEED_SCHEMA).parquet(f"{folder}/arrivals")).select(*S.FEED_COLUMNS)


def daily_counts(events: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Upserts and deletes per (borough, inspection day), leaving out unparseable and too-late events."""
    counted = _with_lateness(events, late_after_days).where(~F.col("too_late"))
    return counted.groupBy("borough", "inspection_date").agg(
        F.count_if(F.col("op") == "upsert").alias("n_upserts"),
        F.count_if(F.col("op") == "delete").alias("n_deletes"),
    )


def late_events(events: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """The events left out of the daily counts as too late, with how late they were.

    ``lag_days`` counts calendar days from the inspection day to the UTC date of arrival.
    """
    late = _with_lateness(events, late_after_days).where(F.col("too_late"))
    return late.withColumn("lag_days", F.date_diff(utc_date("received_at"), F.col("inspection_date")))


def _with_lateness(events: DataFrame, late_after_days: int) -> DataFrame:
    day = parse_us_date(F.trim(F.col("inspection_date")))
    parsed = events.select(
        "event_id",
        "received_at",
        "op",
        upper_text("boro").alias("borough"),
        day.alias("inspection_date"),
    ).where(F.col("inspection_date").isNotNull())
    # Compared in microseconds since the epoch, so the session time zone plays no part.
    deadline = (F.unix_date("inspection_date") + 1 + late_after_days).cast("long") * F.lit(86_400_000_000)
    return parsed.withColumn("too_late", F.unix_micros("received_at") > deadline)


def hourly_arrivals(events: DataFrame) -> DataFrame:
    """Events and deletes per one-hour window of (earliest) arrival time."""
    return events.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("op") == "delete").alias("n_deletes")
    ).select(F.col("w.start").alias("window_start"), "n_events", "n_deletes")


# ---- latest state per row key ----------------------------------------------------------------

_STATE_PAYLOAD = ("event_id", "op", "boro", "critical_flag", "score")


def decide_by_key(events: DataFrame) -> DataFrame:
    """Per row key (camis, inspection date text, code), the event with the largest event_id."""
    per_key = events.groupBy(*STATE_KEY).agg(F.max_by(F.struct(*_STATE_PAYLOAD), "event_id").alias("e"))
    return per_key.select(*STATE_KEY, *[F.col(f"e.{c}").alias(c) for c in _STATE_PAYLOAD])


def update_state(feed: DataFrame, folder: str) -> None:
    """Append the keys that each batch of the feed stream changes, with their deciding events.

    The stream's own state holds the deciding event of every key. A batch that is
    repeated after a stop appends the same rows again, which changes nothing.
    """

    def append(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("append").parquet(f"{folder}/changes")

    _run(decide_by_key(feed).writeStream.outputMode("update").foreachBatch(append), folder)


def current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose deciding event is an upsert, with that event's values as stored."""
    decided = decide_by_key(spark.read.parquet(f"{folder}/changes"))
    return decided.where(F.col("op") == "upsert").select(*STATE_KEY, "event_id", "boro", "critical_flag", "score")


# ---- repeat alerts ---------------------------------------------------------------------------


def repeat_alerts(events: DataFrame, first_codes: DataFrame) -> DataFrame:
    """Upserts that cite a cohort establishment critically again for one of its first critical codes."""
    day = parse_us_date(F.trim(F.col("inspection_date")))
    upserts = events.where(
        (F.col("op") == "upsert") & (upper_text("critical_flag") == S.CRITICAL)
    ).select("event_id", "camis", day.alias("inspection_date"), "violation_code")
    firsts = first_codes.select("camis", "first_date", "first_codes")
    joined = upserts.join(firsts, "camis")
    hits = joined.where(
        F.array_contains("first_codes", F.col("violation_code")) & (F.col("inspection_date") > F.col("first_date"))
    )
    return hits.select("event_id", "camis", "inspection_date", "violation_code")


def raise_alerts(feed: DataFrame, first_codes: DataFrame, folder: str) -> None:
    """Append the alerts of the feed stream, each once however often its event arrives."""
    alerts = repeat_alerts(feed, first_codes).dropDuplicates(["event_id"])
    _run(alerts.writeStream.format("parquet").option("path", f"{folder}/alerts"), folder)


def raised_alerts(spark: SparkSession, folder: str) -> DataFrame:
    schema = "event_id bigint, camis string, inspection_date date, violation_code string"
    return spark.read.schema(schema).parquet(f"{folder}/alerts")
