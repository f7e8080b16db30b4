"""CSV stage sinks and readers that lose nothing.

Spark's CSV defaults misread doubled quotes and trim spaces on write, so
every sink and reader here sets ``escape='"'`` and keeps surrounding spaces.
Sinks refuse to write over an existing target. Line breaks inside quoted fields
are kept, so each file is read by one task; sinks bound the rows of a file.
Null is an empty field, empty text a quoted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_EMPTY_TEXT = "\x01"  # stands for a quoted empty field while reading

_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "maxRecordsPerFile": "1000000",
}

_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
    "multiLine": "true",
    "emptyValue": _EMPTY_TEXT,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, header: bool) -> str:
    """Write ``df`` as a CSV folder; fails if ``path`` already exists."""
    df.write.mode("errorifexists").options(**_WRITE_OPTIONS).option("header", str(header).lower()).csv(path)
    return path


def read_csv(
    spark: SparkSession, path: str, schema: StructType, header: bool, check_names: bool = False
) -> DataFrame:
    """Read CSV files with a declared schema; columns bind by position.

    With ``check_names`` a header that names other columns is an error.
    """
    reader = spark.read.options(**_READ_OPTIONS).option("header", str(header).lower())
    rows = reader.option("enforceSchema", str(not check_names).lower()).schema(schema).csv(path)
    text = [f.name for f in schema if isinstance(f.dataType, StringType)]
    return rows.withColumns({c: F.when(F.col(f"`{c}`") == _EMPTY_TEXT, "").otherwise(F.col(f"`{c}`")) for c in text})


def write_headerless(df: DataFrame, path: str) -> str:
    return write_csv(df, path, header=False)


def write_with_header(df: DataFrame, path: str) -> str:
    return write_csv(df, path, header=True)
