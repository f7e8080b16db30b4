"""DuckDB statements of the rates, used to check the Spark jobs."""

from inspectra.operators.history_sql import HISTORY_CTES
from inspectra.sources.csv_lines_sql import PARSE_EXPORT_CSV_SQL


def _overall(flag: str) -> str:
    return (
        HISTORY_CTES
        + f"""
SELECT count(*) AS total, count(*) FILTER (WHERE {flag}) AS n,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {flag}))::DOUBLE / count(*) END AS proportion
FROM outcome_flags"""
    )


def _by(flag: str, key: str) -> str:
    return (
        HISTORY_CTES
        + f"""
SELECT {key}, count(*) AS total, count(*) FILTER (WHERE {flag}) AS n,
       (count(*) FILTER (WHERE {flag}))::DOUBLE / count(*) AS proportion
FROM outcome_flags WHERE {key} IS NOT NULL
GROUP BY {key} HAVING count(*) FILTER (WHERE {flag}) > 0"""
    )


WORSENED_RATE_SQL = _overall("worsened")
REPEAT_RATE_SQL = _overall("repeated")
WORSENED_BY_BOROUGH_SQL = _by("worsened", "borough")
WORSENED_BY_DISTRICT_SQL = _by("worsened", "council_district")
WORSENED_BY_TRACT_SQL = _by("worsened", "census_tract")
REPEAT_BY_BOROUGH_SQL = _by("repeated", "borough")
REPEAT_BY_DISTRICT_SQL = _by("repeated", "council_district")
REPEAT_BY_TRACT_SQL = _by("repeated", "census_tract")

_LONG_CTE = """,
stacked AS (
  SELECT 'all' AS geo_level, NULL::VARCHAR AS geo_value, worsened, repeated FROM outcome_flags
  UNION ALL SELECT 'borough', borough, worsened, repeated FROM outcome_flags
  UNION ALL SELECT 'council_district', council_district, worsened, repeated FROM outcome_flags
  UNION ALL SELECT 'census_tract', census_tract, worsened, repeated FROM outcome_flags
),
counts AS (
  SELECT geo_level, geo_value, count(*) AS total,
         count(*) FILTER (WHERE worsened) AS w, count(*) FILTER (WHERE repeated) AS r
  FROM stacked GROUP BY geo_level, geo_value
),
long AS (
  SELECT 'worsened' AS outcome, geo_level, geo_value, total, w AS n, w::DOUBLE / total AS proportion FROM counts
  UNION ALL
  SELECT 'repeated', geo_level, geo_value, total, r, r::DOUBLE / total FROM counts
)"""

ALL_RATES_SQL = (
    HISTORY_CTES
    + _LONG_CTE
    + """
SELECT outcome, geo_level, geo_value, total, n, proportion FROM long
WHERE geo_level = 'all' OR (geo_value IS NOT NULL AND n > 0)"""
)

RATES_FROM_CSV_SQL = f"WITH inspection_export AS ({PARSE_EXPORT_CSV_SQL}) SELECT * FROM ({ALL_RATES_SQL})"

RATES_KEEP_EMPTY_SQL = (
    HISTORY_CTES
    + _LONG_CTE
    + """
SELECT outcome, geo_level, geo_value, total, n, proportion FROM long
WHERE geo_level <> 'all' AND total >= 1"""
)

RATE_RANKINGS_SQL = (
    HISTORY_CTES
    + _LONG_CTE
    + """,
eligible AS (
  SELECT * FROM long
  WHERE geo_level IN ('council_district', 'census_tract') AND geo_value IS NOT NULL AND n > 0
),
ranked AS (
  SELECT outcome, geo_level, 'lowest' AS direction,
         CAST(row_number() OVER (PARTITION BY outcome, geo_level ORDER BY proportion ASC, geo_value ASC)
              AS INTEGER) AS rank,
         geo_value, total, n, proportion FROM eligible
  UNION ALL
  SELECT outcome, geo_level, 'highest',
         CAST(row_number() OVER (PARTITION BY outcome, geo_level ORDER BY proportion DESC, geo_value ASC) AS INTEGER),
         geo_value, total, n, proportion FROM eligible
)
SELECT * FROM ranked WHERE rank <= 20"""
)

TRACT_RATES_BY_BOROUGH_SQL = (
    HISTORY_CTES
    + """
SELECT borough, census_tract, count(*) AS total,
       count(*) FILTER (WHERE worsened) AS worsened_n, count(*) FILTER (WHERE repeated) AS repeated_n,
       (count(*) FILTER (WHERE worsened))::DOUBLE / count(*) AS worsened_share,
       (count(*) FILTER (WHERE repeated))::DOUBLE / count(*) AS repeated_share
FROM outcome_flags WHERE borough IS NOT NULL AND census_tract IS NOT NULL
GROUP BY borough, census_tract"""
)
