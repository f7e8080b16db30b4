"""DuckDB statements of the CSV-line reader, used to check the Spark jobs."""

from inspectra.schema import EXPORT_COLUMNS

_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'

LINES_CTE = f"""
lines AS (
  SELECT file_name, line_number, line,
         CASE WHEN line_number = 1 AND starts_with(regexp_replace(line, '\\r$', ''), chr(65279))
              THEN substr(regexp_replace(line, '\\r$', ''), 2)
              ELSE regexp_replace(line, '\\r$', '') END AS text
  FROM export_csv_lines
),
classified AS (
  SELECT *,
         regexp_full_match(text, '{_FIELD}(?:,{_FIELD})*') AS quoting_ok,
         regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^",]*)', 1) AS fields
  FROM lines
),
kinds AS (
  SELECT *,
         CASE WHEN line_number = 1 THEN 'header'
              WHEN trim(text) = '' THEN 'blank'
              WHEN NOT quoting_ok THEN 'quoting'
              WHEN len(fields) <> {len(EXPORT_COLUMNS)} THEN 'field_count'
              ELSE 'record' END AS kind
  FROM classified
)"""


def _field(i: int) -> str:
    raw = f"fields[{i + 1}]"
    inner = f"replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"')"
    unq = f"CASE WHEN starts_with({raw}, '\"') THEN {inner} ELSE {raw} END"
    return f"nullif({unq}, '')"


PARSE_EXPORT_CSV_SQL = (
    "WITH"
    + LINES_CTE
    + "\nSELECT file_name, line_number, "
    + ", ".join(f"{_field(i)} AS {c}" for i, c in enumerate(EXPORT_COLUMNS))
    + "\nFROM kinds WHERE kind = 'record'"
)

CSV_MALFORMED_LINES_SQL = (
    "WITH"
    + LINES_CTE
    + "\nSELECT file_name, line_number, line, kind AS reason FROM kinds WHERE kind IN ('quoting', 'field_count')"
)

SNAPSHOT_DIFF_SQL = (
    "WITH"
    + LINES_CTE
    + f""",
before AS (SELECT {_field(0)} AS camis FROM kinds WHERE kind = 'record'),
t AS (
  SELECT camis, 1 AS b, 0 AS a FROM before
  UNION ALL SELECT camis, 0, 1 FROM inspection_export
),
c AS (SELECT camis, sum(b)::BIGINT AS rows_before, sum(a)::BIGINT AS rows_after FROM t GROUP BY camis)
SELECT camis,
       CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'both' END AS status,
       rows_before, rows_after
FROM c"""
)
