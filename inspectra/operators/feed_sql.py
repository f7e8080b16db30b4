"""DuckDB statements of the feed jobs, batch and streaming, used to check the Spark jobs."""

from inspectra.operators.cleaning_sql import CLEANED_CTES
from inspectra.operators.history_sql import HISTORY_CTES

_GOOD_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
)

EVENTS_CTE = """
events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM export_feed) x
  WHERE rn = 1
)"""

STREAM_FEED_INGEST_SQL = "WITH" + EVENTS_CTE + "\nSELECT * FROM events"

FEED_LATENESS_SQL = (
    "WITH"
    + EVENTS_CTE
    + f""",
l AS (
  SELECT op,
         CAST(CAST(timezone('UTC', received_at) AS DATE) - {_GOOD_DATE.format(c="trim(inspection_date)")} AS INTEGER)
           AS lag
  FROM events
)
SELECT op,
       CASE WHEN lag <= 1 THEN '0-1' WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30'
            WHEN lag <= 365 THEN '31-365' ELSE '>365' END AS bucket,
       count(*) AS n, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l WHERE lag IS NOT NULL GROUP BY ALL"""
)

STREAM_DAILY_COUNTS_SQL = (
    "WITH"
    + EVENTS_CTE
    + f""",
p AS (
  SELECT op, upper(nullif(trim(boro), '')) AS borough,
         {_GOOD_DATE.format(c="trim(inspection_date)")} AS inspection_date, received_at
  FROM events
)
SELECT borough, inspection_date, count(*) FILTER (WHERE op = 'upsert') AS n_upserts,
       count(*) FILTER (WHERE op = 'delete') AS n_deletes
FROM p
WHERE inspection_date IS NOT NULL
  AND epoch_us(received_at) <= (CAST(inspection_date - DATE '1970-01-01' AS BIGINT) + 31) * 86400000000
GROUP BY borough, inspection_date"""
)

LATE_FEED_EVENTS_SQL = (
    "WITH"
    + EVENTS_CTE
    + f""",
p AS (
  SELECT event_id, received_at, op, upper(nullif(trim(boro), '')) AS borough,
         {_GOOD_DATE.format(c="trim(inspection_date)")} AS inspection_date
  FROM events
)
SELECT event_id, received_at, op, borough, inspection_date, true AS too_late,
       CAST(CAST(timezone('UTC', received_at) AS DATE) - inspection_date AS INTEGER) AS lag_days
FROM p
WHERE inspection_date IS NOT NULL
  AND epoch_us(received_at) > (CAST(inspection_date - DATE '1970-01-01' AS BIGINT) + 31) * 86400000000"""
)

STREAM_HOURLY_ARRIVALS_SQL = (
    "WITH"
    + EVENTS_CTE
    + """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS window_start, count(*) AS n_events,
       count(*) FILTER (WHERE op = 'delete') AS n_deletes
FROM events GROUP BY 1"""
)

STREAM_FEED_STATE_SQL = """
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY camis, inspection_date, violation_code ORDER BY event_id DESC) AS rn
    FROM export_feed) x
  WHERE rn = 1
)
SELECT camis, inspection_date, violation_code, event_id, boro, critical_flag, score FROM d WHERE op = 'upsert'"""

STREAM_REPEAT_ALERTS_SQL = (
    HISTORY_CTES
    + f""",
e AS (
  SELECT DISTINCT event_id, camis, {_GOOD_DATE.format(c="trim(inspection_date)")} AS inspection_date, violation_code
  FROM export_feed
  WHERE op = 'upsert' AND upper(nullif(trim(critical_flag), '')) = 'CRITICAL'
)
SELECT e.event_id, e.camis, e.inspection_date, e.violation_code
FROM e JOIN cohort c ON c.camis = e.camis
WHERE e.inspection_date > c.first_date
  AND EXISTS (SELECT 1 FROM first_rows fr WHERE fr.camis = e.camis AND fr.violation_code = e.violation_code)"""
)

_STANDARD_EVENT = f"""  SELECT event_id, received_at, op,
         nullif(trim(camis), '') AS camis,
         upper(nullif(trim(boro), '')) AS borough,
         CASE WHEN regexp_full_match(trim(coalesce(score, '0')), '-?[0-9]+')
              THEN try_cast(trim(coalesce(score, '0')) AS INTEGER) END AS score,
         nullif(trim(coalesce(violation_code, 'N/A')), '') AS violation_code,
         upper(nullif(trim(critical_flag), '')) AS critical_flag,
         nullif(trim(council_district), '') AS council_district,
         nullif(trim(census_tract), '') AS census_tract,
         {_GOOD_DATE.format(c="trim(inspection_date)")} AS inspection_date"""

APPLY_FEED_MERGE_SQL = (
    CLEANED_CTES
    + f""",
ev AS (
{_STANDARD_EVENT}
  FROM export_feed
),
usable AS (
  SELECT * FROM ev
  WHERE NOT (op = 'upsert' AND (inspection_date IS NULL OR council_district IS NULL OR census_tract IS NULL))
),
decided AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY camis, inspection_date, violation_code ORDER BY event_id DESC) AS rn
    FROM usable) x
  WHERE rn = 1
)
SELECT c.camis, c.borough, c.score, c.violation_code, c.critical_flag, c.council_district, c.census_tract,
       c.inspection_date
FROM cleaned c
WHERE NOT EXISTS (
  SELECT 1 FROM decided d
  WHERE d.camis IS NOT DISTINCT FROM c.camis AND d.inspection_date IS NOT DISTINCT FROM c.inspection_date
    AND d.violation_code IS NOT DISTINCT FROM c.violation_code)
UNION ALL
SELECT camis, borough, score, violation_code, critical_flag, council_district, census_tract, inspection_date
FROM decided WHERE op = 'upsert'"""
)

FEED_APPLIED_VERSIONS_SQL = f"""
WITH ev AS (
{_STANDARD_EVENT}
  FROM export_feed
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
judged AS (
  SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
         op IS DISTINCT FROM 'upsert'
           OR (inspection_date IS NOT NULL AND council_district IS NOT NULL AND census_tract IS NOT NULL) AS usable
  FROM ev
),
latest AS (
  SELECT *, max(CASE WHEN usable THEN event_id END) OVER (
           PARTITION BY camis, inspection_date, violation_code ORDER BY arrival_date
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_id
  FROM judged
)
SELECT CAST(row_number() OVER (ORDER BY arrival_date) AS INTEGER) AS version, arrival_date,
       count(*) FILTER (usable AND event_id = last_id) AS n_applied,
       count(*) FILTER (usable AND event_id < last_id) AS n_superseded,
       count(*) FILTER (NOT usable) AS n_rejected
FROM latest
GROUP BY arrival_date"""
