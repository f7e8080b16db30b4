"""DuckDB statements of the profiling jobs, used to check the Spark jobs."""

from inspectra.schema import EXPORT_COLUMNS, STAGE1_COLUMNS

_ALL = ", ".join(EXPORT_COLUMNS)

EXPORT_ROW_COUNT_SQL = "SELECT count(*) AS n FROM inspection_export"

DUPLICATE_ROWS_SQL = f"SELECT {_ALL}, count(*) AS n FROM inspection_export GROUP BY ALL"

_PAIRS = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM inspection_export" for c in STAGE1_COLUMNS
)

VALUE_COUNTS_SQL = f"""
WITH pairs AS (
  {_PAIRS}
)
SELECT column_name, value, count(*) AS n FROM pairs GROUP BY column_name, value"""

TOP_VALUES_SQL = f"""
WITH pairs AS (
  {_PAIRS}
),
counts AS (SELECT column_name, value, count(*) AS n FROM pairs GROUP BY column_name, value),
ranked AS (
  SELECT column_name,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS FIRST) AS INTEGER) AS rank,
         value, n
  FROM counts
)
SELECT column_name, rank, value, n FROM ranked WHERE rank <= 20"""

NULL_SCORE_BY_FLAG_SQL = """
SELECT critical_flag, count(*) AS n FROM inspection_export WHERE score IS NULL GROUP BY critical_flag"""

PROFILE_EXPORT_SQL = f"""
WITH pairs AS (
  {_PAIRS}
),
counts AS (SELECT column_name, value, count(*) AS n FROM pairs GROUP BY column_name, value),
ranked AS (
  SELECT column_name, value, n,
         row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS FIRST) AS rank
  FROM counts
),
groups AS (SELECT {_ALL}, count(*) AS c FROM inspection_export GROUP BY ALL)
SELECT 'rows' AS section, NULL::VARCHAR AS column_name, NULL::VARCHAR AS value, count(*) AS n FROM inspection_export
UNION ALL
SELECT 'duplicate_groups', NULL, NULL, count(*) FILTER (WHERE c >= 2) FROM groups
UNION ALL
SELECT 'top_values', column_name, value, n FROM ranked WHERE rank <= 20
UNION ALL
SELECT 'null_score_by_flag', 'critical_flag', critical_flag, count(*) FROM inspection_export
WHERE score IS NULL GROUP BY critical_flag"""

ROW_KEY_COLLISIONS_SQL = f"""
WITH distinct_rows AS (SELECT {_ALL}, count(*) AS n FROM inspection_export GROUP BY ALL),
keyed AS (
  SELECT array_to_string([{", ".join(f"coalesce({c}, 'null')" for c in EXPORT_COLUMNS)}], ' ') AS row_key, n
  FROM distinct_rows
)
SELECT row_key, count(*) AS distinct_rows, sum(n)::BIGINT AS n FROM keyed GROUP BY row_key HAVING count(*) >= 2"""

INGEST_EXPORT_SQL = f"SELECT {_ALL} FROM inspection_export"
