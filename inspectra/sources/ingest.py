"""Landing the raw export in cluster storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from inspectra import schema as S
from inspectra.sources import csv_io


def land_export(export: DataFrame, target: str) -> str:
    """Write the export unchanged, as 27 text columns, to a new Parquet folder.

    Nothing is trimmed, re-cased or parsed; repeated rows stay repeated. The
    write fails if ``target`` exists.
    """
    export.select(*[export[c].cast("string").alias(c) for c in S.EXPORT_COLUMNS]).write.mode(
        "errorifexists"
    ).parquet(target)
    return target


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(S.EXPORT_SCHEMA).parquet(target)


def land_csv_export(spark: SparkSession, source: str, target: str) -> str:
    """Land an export that arrives as CSV files with a header, keeping all text as is.

    Headers may be written as ``INSPECTION DATE`` or ``inspection_date``. Fails if they
    do not name the export's columns in order, or differ between files.
    """
    names = spark.read.option("header", "true").csv(source).columns
    if [n.strip().lower().replace(" ", "_") for n in names] != list(S.EXPORT_COLUMNS):
        raise ValueError(f"{source} does not have the export's columns: {names}")
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = csv_io.read_csv(spark, source, schema, header=True, check_names=True)
    return land_export(raw.toDF(*S.EXPORT_COLUMNS), target)
