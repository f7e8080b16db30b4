"""Readers for the published tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inspectra import schema as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export snapshot: 27 text columns, one row per cited violation."""
    return spark.read.schema(S.EXPORT_SCHEMA).parquet(table_path(data_dir, "inspection_export"))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed after the snapshot, as a bounded table."""
    return spark.read.schema(S.FEED_SCHEMA).parquet(table_path(data_dir, "export_feed"))


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines of the earlier CSV snapshot."""
    return spark.read.schema(S.CSV_LINES_SCHEMA).parquet(table_path(data_dir, "export_csv_lines"))


def read_violation_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code list: one row per violation code, with its usual flag."""
    return spark.read.schema(S.VIOLATION_CODES_SCHEMA).parquet(table_path(data_dir, "violation_codes"))
