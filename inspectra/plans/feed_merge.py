"""Merging the change feed into the cleaned violations, run after run.

Each run reads the tables of the run before, and writes two new ones under a
folder that the caller names: ``violations``, the merged table, and
``applied_events``, one row per event merged so far. Nothing is overwritten, so a
run that stops half-way is repeated into another folder from the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inspectra import schema as S
from inspectra.operators import feed


def merge_feed(violations: DataFrame, events: DataFrame, target: str, applied: DataFrame | None = None) -> None:
    """Apply the ``events`` that are not among the ``applied`` ones and store both new tables under ``target``."""
    spark = violations.sparkSession
    done = applied if applied is not None else spark.createDataFrame([], feed.APPLIED_SCHEMA)
    fresh = feed.unapplied_events(events, done)
    feed.applied_events(fresh).unionByName(done).write.parquet(f"{target}/applied_events")
    feed.merge_decided(violations, feed.newer_decisions(fresh, done)).write.parquet(f"{target}/violations")


def merged_tables(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame]:
    """The violations and the applied events that a run stored under ``target``."""
    violations = spark.read.schema(S.CLEANED_SCHEMA).parquet(f"{target}/violations")
    return violations, spark.read.schema(feed.APPLIED_SCHEMA).parquet(f"{target}/applied_events")
