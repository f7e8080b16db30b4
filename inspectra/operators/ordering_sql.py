"""DuckDB statements of the ordered outputs, used to check the Spark jobs."""

from inspectra.operators.cleaning_sql import CLEANED_CTES

_ORDER = (
    "camis NULLS FIRST, inspection_date NULLS FIRST, violation_code NULLS FIRST, score NULLS FIRST, "
    "borough NULLS FIRST, critical_flag NULLS FIRST, council_district NULLS FIRST, census_tract NULLS FIRST"
)
_COLS = "camis, borough, score, violation_code, critical_flag, council_district, census_tract, inspection_date"

SORTED_HISTORY_SQL = CLEANED_CTES + f"\nSELECT row_number() OVER (ORDER BY {_ORDER}) AS seq, {_COLS} FROM cleaned"

PREVIEW_ROWS_SQL = (
    CLEANED_CTES
    + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {_ORDER}) AS INTEGER) AS rank, {_COLS} FROM cleaned
) x WHERE rank <= 20"""
)
