"""DuckDB statements of the data-quality checks, used to check the Spark jobs."""

from inspectra.operators.cleaning_sql import CLEANED_CTES, FIRST_CLEANED_CTE
from inspectra.schema import EXPORT_COLUMNS

_GOOD_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
)

VALIDATE_EXPORT_SQL = f"""
WITH e AS (
  SELECT x.*, {_GOOD_DATE.format(c="x.inspection_date")} AS good_date,
         {_GOOD_DATE.format(c="x.record_date")} AS rec_date,
         (x.violation_code IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM violation_codes v WHERE v.violation_code = x.violation_code)) AS unknown
  FROM inspection_export x
),
flags AS (
  SELECT coalesce(NOT regexp_full_match(camis, '[0-9]{{8}}'), true) AS camis_format,
         coalesce(boro NOT IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island'), true) AS boro_value,
         good_date IS NULL AS date_format,
         coalesce(good_date > rec_date, false) AS date_future,
         (score IS NOT NULL AND NOT coalesce(regexp_full_match(score, '[0-9]+'), false)) AS score_format,
         coalesce(critical_flag NOT IN ('Critical', 'Not Critical', 'Not Applicable'), true) AS flag_value,
         unknown AS code_unknown,
         (council_district IS NULL OR census_tract IS NULL) AS geo_missing
  FROM e
)
SELECT 'camis_format' AS rule, count(*) FILTER (WHERE camis_format) AS n FROM flags
UNION ALL SELECT 'boro_value', count(*) FILTER (WHERE boro_value) FROM flags
UNION ALL SELECT 'date_format', count(*) FILTER (WHERE date_format) FROM flags
UNION ALL SELECT 'date_future', count(*) FILTER (WHERE date_future) FROM flags
UNION ALL SELECT 'score_format', count(*) FILTER (WHERE score_format) FROM flags
UNION ALL SELECT 'flag_value', count(*) FILTER (WHERE flag_value) FROM flags
UNION ALL SELECT 'code_unknown', count(*) FILTER (WHERE code_unknown) FROM flags
UNION ALL SELECT 'geo_missing', count(*) FILTER (WHERE geo_missing) FROM flags"""

_RULES = (
    "camis_format", "boro_value", "date_format", "date_future", "score_format", "flag_value", "code_unknown",
    "geo_missing",
)

EXPORT_QUARANTINE_SQL = (
    VALIDATE_EXPORT_SQL.split("\nSELECT 'camis_format'")[0].replace(
        "flags AS (\n  SELECT coalesce", "flags AS (\n  SELECT e.*, coalesce"
    )
    + """,
tagged AS (
  SELECT *, list_filter(["""
    + ", ".join(f"CASE WHEN {r} THEN '{r}' END" for r in _RULES)
    + """], lambda x: x IS NOT NULL) AS broken_rules
  FROM flags
)
SELECT """
    + ", ".join(EXPORT_COLUMNS)
    + """, broken_rules FROM tagged WHERE len(broken_rules) > 0"""
)

GRADE_BAND_MISMATCH_SQL = """
WITH g AS (
  SELECT grade, CAST(trim(score) AS BIGINT) AS s FROM inspection_export
  WHERE grade IN ('A', 'B', 'C') AND regexp_full_match(trim(score), '[0-9]+')
),
e AS (SELECT grade, CASE WHEN s <= 13 THEN 'A' WHEN s <= 27 THEN 'B' ELSE 'C' END AS expected_grade FROM g)
SELECT grade, expected_grade, count(*) AS n FROM e WHERE grade <> expected_grade GROUP BY grade, expected_grade"""

BAD_DATES_SQL = (
    "WITH"
    + FIRST_CLEANED_CTE
    + f"""
SELECT inspection_date AS date_text, count(*) AS n FROM first_cleaned
WHERE ({_GOOD_DATE.format(c="trim(inspection_date)")}) IS NULL
GROUP BY inspection_date"""
)

DUPLICATES_AFTER_FILL_SQL = (
    CLEANED_CTES
    + """
SELECT camis, borough, score, violation_code, critical_flag, council_district, census_tract, inspection_date,
       count(*) AS n
FROM cleaned GROUP BY ALL HAVING count(*) > 1"""
)

UNKNOWN_CODES_SQL = (
    CLEANED_CTES
    + """
SELECT violation_code, count(*) AS n FROM cleaned
WHERE violation_code IS NOT NULL AND violation_code <> 'N/A'
  AND violation_code NOT IN (SELECT violation_code FROM violation_codes)
GROUP BY violation_code"""
)

FLAG_CODE_MISMATCH_SQL = """
SELECT x.violation_code, x.critical_flag, v.critical_flag AS expected_flag, count(*) AS n
FROM inspection_export x JOIN violation_codes v ON v.violation_code = x.violation_code
WHERE upper(nullif(trim(x.critical_flag), '')) IS DISTINCT FROM upper(nullif(trim(v.critical_flag), ''))
GROUP BY x.violation_code, x.critical_flag, v.critical_flag"""
