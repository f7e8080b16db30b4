"""The change feed after the snapshot: arrival lateness, merging into the cleaned table, snapshot diff.

Events are identified by ``event_id``; a redelivery repeats the event with the
same or a later ``received_at``. Row keys are (camis, inspection_date,
violation_code), and for each key the event with the largest ``event_id``
decides, whatever the arrival order.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspectra import schema as S
from inspectra.functions.expressions import clean_text, parse_int_text, parse_us_date, upper_text, utc_date

KEY = ("camis", "inspection_date", "violation_code")

# One row per event merged into the cleaned violations.
APPLIED_SCHEMA = "event_id bigint, camis string, inspection_date date, violation_code string, usable boolean"

# Lateness buckets in whole days: (label, largest lag in the bucket).
LAG_BUCKETS = (("0-1", 1), ("2-7", 7), ("8-30", 30), ("31-365", 365), (">365", None))


def earliest_arrivals(feed: DataFrame) -> DataFrame:
    """One row per event_id with the event's columns and its earliest ``received_at``."""
    others = [c for c in feed.columns if c not in ("event_id", "received_at")]
    per_event = feed.groupBy("event_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by(F.struct(*others), "received_at").alias("e"),
    )
    return per_event.select("event_id", "received_at", *[F.col(f"e.{c}").alias(c) for c in others])


def lag_bucket(lag: Column) -> Column:
    out = None
    for label, top in LAG_BUCKETS:
        cond = F.lit(True) if top is None else lag <= top
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def feed_lateness(feed: DataFrame) -> DataFrame:
    """Events per (op, lateness bucket) and the largest lag, in days from inspection to arrival."""
    events = earliest_arrivals(feed.select("event_id", "received_at", "op", "inspection_date"))
    lag = F.date_diff(utc_date("received_at"), parse_us_date(F.trim(F.col("inspection_date"))))
    with_lag = events.select("op", lag.alias("lag_days")).where(F.col("lag_days").isNotNull())
    return with_lag.groupBy("op", lag_bucket(F.col("lag_days")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.max("lag_days").cast("int").alias("max_lag_days")
    )


def standardize_events(feed: DataFrame) -> DataFrame:
    """Feed events with the cleaned-violations columns, standardised like the export."""
    return feed.select(
        "event_id",
        "received_at",
        "op",
        clean_text("camis").alias("camis"),
        upper_text("boro").alias("borough"),
        parse_int_text(F.coalesce(F.col("score"), F.lit(S.FILL_VALUES["score"]))).alias("score"),
        clean_text(F.coalesce(F.col("violation_code"), F.lit(S.FILL_VALUES["violation_code"]))).alias("violation_code"),
        upper_text("critical_flag").alias("critical_flag"),
        clean_text("council_district").alias("council_district"),
        clean_text("census_tract").alias("census_tract"),
        parse_us_date(F.trim(F.col("inspection_date"))).alias("inspection_date"),
    )


def is_usable() -> Column:
    """False for standardised upserts that lack a date, district or tract."""
    complete = F.col("inspection_date").isNotNull() & F.col("council_district").isNotNull() & F.col("census_tract").isNotNull()
    return ~F.col("op").eqNullSafe("upsert") | complete


def deciding_events(events: DataFrame) -> DataFrame:
    """Per row key, the usable standardised event with the largest event_id."""
    usable = events.where(is_usable())
    payload = [c for c in usable.columns if c not in KEY]
    per_key = usable.groupBy(*KEY).agg(F.max_by(F.struct(*payload), "event_id").alias("e"))
    return per_key.select(*KEY, *[F.col(f"e.{c}").alias(c) for c in payload])


def unapplied_events(feed: DataFrame, applied: DataFrame) -> DataFrame:
    """The standardised feed events whose ids are not among the ``applied`` ones."""
    return standardize_events(feed).join(applied.select("event_id"), "event_id", "left_anti")


def applied_events(events: DataFrame) -> DataFrame:
    """What is remembered of standardised events once they are merged, each once."""
    return events.select("event_id", *KEY, is_usable().alias("usable")).dropDuplicates(["event_id"])


def newer_decisions(events: DataFrame, applied: DataFrame) -> DataFrame:
    """Deciding events, without those whose row key was already decided by a later event."""
    last = applied.where("usable").groupBy(*KEY).agg(F.max("event_id").alias("last_id"))
    decided = deciding_events(events)
    same_key = reduce(and_, (decided[k].eqNullSafe(last[k]) for k in KEY))
    return decided.join(last, same_key & (last["last_id"] > decided["event_id"]), "left_anti")


def merge_decided(target: DataFrame, decided: DataFrame) -> DataFrame:
    """Apply already-decided events: drop every target row of a decided key, add one row per upsert.

    The anti-join shuffles on the key; AQE splits a key that holds very many
    target rows, so one hot key does not land in a single task.
    """
    keys = decided.select(*[F.col(k).alias(f"_k_{k}") for k in KEY])
    cond = None
    for k in KEY:
        c = target[k].eqNullSafe(keys[f"_k_{k}"])
        cond = c if cond is None else cond & c
    kept = target.join(keys, cond, "left_anti")
    added = decided.where(F.col("op") == "upsert").select(*S.CLEANED_COLUMNS)
    return kept.select(*S.CLEANED_COLUMNS).unionByName(added)


def apply_feed(target: DataFrame, feed: DataFrame) -> DataFrame:
    """The cleaned violations brought up to date with the feed (upserts and deletes by row key).

    Applying the same feed twice gives the same table, and arrival order does not matter.
    """
    return merge_decided(target, deciding_events(standardize_events(feed)))


def applied_versions(feed: DataFrame) -> DataFrame:
    """Applied, superseded and rejected events of a table that is merged once per UTC day of arrival.

    Within a day only the usable event with the largest event_id of a row key is
    applied, and only if no earlier day brought a larger one. Events are counted per
    key and day first, so a key with very many events never fills one task.
    """
    events = standardize_events(earliest_arrivals(feed)).withColumn("arrival_date", utc_date("received_at"))
    per_day = events.groupBy(*KEY, "arrival_date").agg(
        F.max(F.when(is_usable(), F.col("event_id"))).alias("last_id"),
        F.count_if(is_usable()).alias("n_usable"),
        F.count_if(~is_usable()).alias("n_rejected"),
    )
    before = Window.partitionBy(*KEY).orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, -1)
    is_last = F.col("last_id") > F.coalesce(F.max("last_id").over(before), F.col("last_id") - 1)
    applied = per_day.withColumn("n_applied", F.coalesce(is_last.cast("long"), F.lit(0)))
    by_version = applied.groupBy("arrival_date").agg(
        F.sum("n_applied").alias("n_applied"),
        F.sum(F.col("n_usable") - F.col("n_applied")).alias("n_superseded"),
        F.sum("n_rejected").alias("n_rejected"),
    )
    version = F.row_number().over(Window.orderBy("arrival_date")).alias("version")  # one row per day
    return by_version.select(version, "arrival_date", "n_applied", "n_superseded", "n_rejected")


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per establishment: rows in the earlier and the later snapshot, and whether it was added or removed.

    Both sides are counted in one aggregation over their union, so no join is needed.
    """
    tagged = before.select("camis", F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
        after.select("camis", F.lit(0).alias("b"), F.lit(1).alias("a"))
    )
    per_camis = tagged.groupBy("camis").agg(
        F.sum("b").cast("long").alias("rows_before"), F.sum("a").cast("long").alias("rows_after")
    )
    status = (
        F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("both")
    )
    return per_camis.select("camis", status.alias("status"), "rows_before", "rows_after")
