"""Declared schemas for every stage of the inspection pipeline.

Nothing is inferred: the raw export, the change feed, the code list and both
cleaned stages each have a fixed ``StructType`` so that scans never sample the
data and so that text such as ``"007"`` keeps its leading zeros.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 columns of the health department export, in file order, named as the
# export header lower-cased with spaces replaced by underscores.
EXPORT_COLUMNS: tuple[str, ...] = (
    "camis",
    "dba",
    "boro",
    "building",
    "street",
    "zipcode",
    "phone",
    "cuisine_description",
    "inspection_date",
    "action",
    "violation_code",
    "violation_description",
    "critical_flag",
    "score",
    "grade",
    "grade_date",
    "record_date",
    "inspection_type",
    "latitude",
    "longitude",
    "community_board",
    "council_district",
    "census_tract",
    "bin",
    "bbl",
    "nta",
    "location",
)

EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS])

# The eight working columns kept by the first cleaning, in the order the
# first-cleaned stage is written (a headerless CSV, read back by position).
STAGE1_COLUMNS: tuple[str, ...] = (
    "camis",
    "boro",
    "score",
    "inspection_date",
    "violation_code",
    "critical_flag",
    "council_district",
    "census_tract",
)

STAGE1_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in STAGE1_COLUMNS])

# The cleaned violations every analysis reads; the date column comes last.
CLEANED_SCHEMA = T.StructType(
    [
        T.StructField("camis", T.StringType(), True),
        T.StructField("borough", T.StringType(), True),
        T.StructField("score", T.IntegerType(), True),
        T.StructField("violation_code", T.StringType(), True),
        T.StructField("critical_flag", T.StringType(), True),
        T.StructField("council_district", T.StringType(), True),
        T.StructField("census_tract", T.StringType(), True),
        T.StructField("inspection_date", T.DateType(), True),
    ]
)
CLEANED_COLUMNS: tuple[str, ...] = tuple(f.name for f in CLEANED_SCHEMA.fields)

# The three geography levels of the rates, grouped independently.
GEO_COLUMNS: tuple[str, ...] = ("borough", "council_district", "census_tract")

FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("camis", T.StringType(), True),
        T.StructField("dba", T.StringType(), True),
        T.StructField("boro", T.StringType(), True),
        T.StructField("inspection_date", T.StringType(), True),
        T.StructField("inspection_type", T.StringType(), True),
        T.StructField("violation_code", T.StringType(), True),
        T.StructField("critical_flag", T.StringType(), True),
        T.StructField("score", T.StringType(), True),
        T.StructField("council_district", T.StringType(), True),
        T.StructField("census_tract", T.StringType(), True),
    ]
)
FEED_COLUMNS: tuple[str, ...] = tuple(f.name for f in FEED_SCHEMA.fields)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_number", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

VIOLATION_CODES_SCHEMA = T.StructType(
    [
        T.StructField("violation_code", T.StringType(), True),
        T.StructField("critical_flag", T.StringType(), True),
        T.StructField("points", T.IntegerType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
    ]
)

# Standardised flag values.
CRITICAL = "CRITICAL"

# Placeholder date of establishments that were never inspected.
UNINSPECTED_DATE = "01/01/1900"

# Fill values of the first cleaning: a missing code and a missing score.
FILL_VALUES = {"violation_code": "N/A", "score": "0"}
