"""DuckDB statements of the follow-up analyses and feed upkeep, used to check the Spark jobs.

They compare rows with rows, as the definitions read, where the Spark jobs use
ordered windows and recompute only what the feed touches.
"""

from inspectra.operators.cleaning_sql import CLEANED_CTES
from inspectra.operators.feed_sql import APPLY_FEED_MERGE_SQL
from inspectra.operators.history_sql import HISTORY_CTES

REPEAT_SURVIVAL_SQL = (
    HISTORY_CTES
    + """,
later AS (
  SELECT d.camis, min(d.inspection_date) AS repeat_date FROM d JOIN cohort c ON c.camis = d.camis
  WHERE d.inspection_date > c.first_date AND d.critical_flag = 'CRITICAL'
    AND EXISTS (SELECT 1 FROM first_rows fr WHERE fr.camis = d.camis AND fr.violation_code = d.violation_code)
  GROUP BY d.camis
),
followed AS (
  SELECT r.borough, l.repeat_date IS NOT NULL AS repeated,
         CAST(coalesce(l.repeat_date, (SELECT max(v.inspection_date) FROM visit v WHERE v.camis = c.camis)) - c.first_date
              AS INTEGER) AS days
  FROM cohort c
  JOIN rep r ON r.camis = c.camis AND r.inspection_date = c.first_date
  LEFT JOIN later l ON l.camis = c.camis
),
steps AS (
  SELECT s.borough, s.days, count(*) FILTER (f.days >= s.days) AS at_risk,
         count(*) FILTER (f.repeated AND f.days = s.days) AS repeats
  FROM (SELECT DISTINCT borough, days FROM followed WHERE repeated) s
  JOIN followed f ON f.borough IS NOT DISTINCT FROM s.borough
  GROUP BY s.borough, s.days
)
SELECT borough, days, at_risk, repeats,
       product(1 - repeats / at_risk) OVER (PARTITION BY borough ORDER BY days) AS surviving
FROM steps"""
)

SITE_PREDECESSORS_SQL = (
    CLEANED_CTES
    + """,
span AS (
  SELECT camis, min(inspection_date) AS first_date, max(inspection_date) AS last_date
  FROM cleaned WHERE inspection_date IS NOT NULL GROUP BY camis
),
site AS (
  SELECT DISTINCT trim(camis) AS camis, upper(trim(building)) AS b, upper(trim(street)) AS s, upper(trim(zipcode)) AS z
  FROM inspection_export WHERE building IS NOT NULL AND street IS NOT NULL AND zipcode IS NOT NULL
),
pair AS (
  SELECT DISTINCT x.camis, y.camis AS predecessor, sx.first_date, sy.last_date
  FROM site x JOIN site y ON x.b = y.b AND x.s = y.s AND x.z = y.z
  JOIN span sx ON sx.camis = x.camis JOIN span sy ON sy.camis = y.camis
  WHERE sy.last_date < sx.first_date
),
chosen AS (
  SELECT * FROM pair QUALIFY row_number() OVER (PARTITION BY camis ORDER BY last_date DESC, predecessor) = 1
)
SELECT camis, predecessor, first_date, CAST(first_date - last_date AS INTEGER) AS gap_days,
       (SELECT count(DISTINCT a.violation_code) FROM cleaned a JOIN cleaned b ON a.violation_code = b.violation_code
        WHERE a.camis = chosen.camis AND b.camis = chosen.predecessor
          AND a.critical_flag = 'CRITICAL' AND b.critical_flag = 'CRITICAL'
          AND a.inspection_date IS NOT NULL AND b.inspection_date IS NOT NULL) AS shared_codes
FROM chosen"""
)

GEOGRAPHY_PERIODS_SQL = (
    HISTORY_CTES
    + """,
place AS (SELECT *, row(borough, council_district, census_tract)::VARCHAR AS geo FROM rep),
run AS (
  SELECT *, row_number() OVER (PARTITION BY camis ORDER BY inspection_date)
            - row_number() OVER (PARTITION BY camis, geo ORDER BY inspection_date) AS run
  FROM place
),
period AS (
  SELECT camis, any_value(borough) AS borough, any_value(council_district) AS council_district,
         any_value(census_tract) AS census_tract, min(inspection_date) AS valid_from, count(*) AS n
  FROM run GROUP BY camis, geo, run
)
SELECT camis, CAST(row_number() OVER w AS INTEGER) AS period, borough, council_district, census_tract, valid_from,
       lead(valid_from) OVER w AS valid_to, n AS n_inspections
FROM period WINDOW w AS (PARTITION BY camis ORDER BY valid_from)"""
)

CODES_CITED_TOGETHER_SQL = (
    CLEANED_CTES
    + """,
cited AS (
  SELECT DISTINCT camis, inspection_date, violation_code AS code FROM cleaned
  WHERE inspection_date IS NOT NULL AND violation_code <> 'N/A'
),
single AS (SELECT code, count(*) AS n FROM cited GROUP BY code),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT camis, inspection_date FROM cited) x),
pairs AS (
  SELECT a.code AS code_a, b.code AS code_b, count(*) AS n_both
  FROM cited a JOIN cited b ON a.camis IS NOT DISTINCT FROM b.camis AND a.inspection_date = b.inspection_date
  WHERE a.code < b.code GROUP BY a.code, b.code
)
SELECT code_a, code_b, n_both, a.n AS n_a, b.n AS n_b, n_both::DOUBLE * total.n / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN single a ON a.code = code_a JOIN single b ON b.code = code_b, total"""
)

RECOVERY_BY_BOROUGH_YEAR_SQL = (
    HISTORY_CTES
    + """,
followed AS (
  SELECT r.borough, c.first_date,
         (SELECT count(*) FROM visit v WHERE v.camis = c.camis) AS n,
         (SELECT min(v.inspection_date) FROM visit v
          WHERE v.camis = c.camis AND v.inspection_date > c.first_date AND v.has_crit IS NOT TRUE) - c.first_date AS days
  FROM cohort c JOIN rep r ON r.camis = c.camis AND r.inspection_date = c.first_date
)
SELECT borough, CAST(year(first_date) AS INTEGER) AS first_year, count(*) AS establishments,
       count(*) FILTER (n > 1) AS seen_again, count(days) AS recovered,
       CASE WHEN count(*) FILTER (n > 1) > 0 THEN count(days) / count(*) FILTER (n > 1) END AS share,
       median(days)::DOUBLE AS median_days
FROM followed GROUP BY borough, year(first_date)"""
)

REINSPECTION_CHANGE_SQL = """
WITH r AS (
  SELECT camis, inspection_type, upper(trim(boro)) AS boro,
         CASE WHEN regexp_full_match(inspection_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND inspection_date <> '01/01/1900'
              THEN CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE) END AS d,
         CASE WHEN regexp_full_match(trim(score), '[0-9]+') THEN CAST(trim(score) AS BIGINT) END AS s
  FROM inspection_export
),
visit AS (
  SELECT camis, d, min(s) AS s, min(inspection_type) AS t, min(boro) AS boro
  FROM r WHERE d IS NOT NULL GROUP BY camis, d HAVING min(s) IS NOT NULL
),
pair AS (
  SELECT a.boro, b.s - a.s AS change, regexp_replace(a.t, ' / Initial Inspection$', '') AS programme
  FROM visit a JOIN visit b ON a.camis IS NOT DISTINCT FROM b.camis AND b.d > a.d
  WHERE a.t LIKE '% / Initial Inspection' AND b.t = regexp_replace(a.t, ' / Initial Inspection$', ' / Re-inspection')
    AND NOT EXISTS (SELECT 1 FROM visit m WHERE m.camis IS NOT DISTINCT FROM a.camis AND m.d > a.d AND m.d < b.d)
)
SELECT programme, boro AS borough, count(*) AS n_pairs, count(*) FILTER (change < 0) AS n_better,
       count(*) FILTER (change > 0) AS n_worse, avg(change) AS mean_change
FROM pair GROUP BY programme, boro"""

# The merged table, where an event delivered with differing rows counts as it arrived first.
_MERGED = APPLY_FEED_MERGE_SQL.replace(
    "FROM export_feed",
    "FROM (SELECT * FROM export_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1) f",
)

MERGE_CHANGES_SQL = f"""{CLEANED_CTES},
merged AS ({_MERGED}),
line AS (
  SELECT camis, inspection_date, violation_code, borough, score, critical_flag, council_district, census_tract,
         sum(b) AS b, sum(a) AS a
  FROM (SELECT *, 1 AS b, 0 AS a FROM cleaned UNION ALL BY NAME SELECT *, 0 AS b, 1 AS a FROM merged) x
  GROUP BY ALL
)
SELECT camis, inspection_date, violation_code,
       CASE WHEN sum(b) = 0 THEN 'added' WHEN sum(a) = 0 THEN 'removed' ELSE 'changed' END AS change,
       CAST(sum(b) AS BIGINT) AS rows_before,
       max(borough) FILTER (a > 0) AS borough, max(score) FILTER (a > 0) AS score,
       max(critical_flag) FILTER (a > 0) AS critical_flag,
       max(council_district) FILTER (a > 0) AS council_district, max(census_tract) FILTER (a > 0) AS census_tract
FROM line GROUP BY camis, inspection_date, violation_code
HAVING bool_or(a <> b)"""

_OUTCOME_STEPS = HISTORY_CTES.removeprefix(CLEANED_CTES)
_LEVELS = " UNION ALL ".join(
    f"SELECT '{level}' AS geo_level, {value} AS geo_value, side, worsened, repeated FROM either"
    for level, value in [("all", "NULL::VARCHAR"), *((c, c) for c in ("borough", "council_district", "census_tract"))]
)

RATES_AFTER_FEED_SQL = f"""
WITH before_feed AS ({HISTORY_CTES} SELECT * FROM outcome_flags),
after_feed AS (
  WITH merged AS ({_MERGED}){_OUTCOME_STEPS.replace("FROM cleaned", "FROM merged")}
  SELECT * FROM outcome_flags
),
either AS (
  SELECT 'b' AS side, borough, council_district, census_tract, worsened, repeated FROM before_feed
  UNION ALL SELECT 'a', borough, council_district, census_tract, worsened, repeated FROM after_feed
),
stacked AS ({_LEVELS}),
counts AS (
  SELECT outcome, geo_level, geo_value,
         count(*) FILTER (side = 'b') AS tb, count(*) FILTER (side = 'b' AND flag) AS nb,
         count(*) FILTER (side = 'a') AS ta, count(*) FILTER (side = 'a' AND flag) AS na
  FROM (SELECT 'worsened' AS outcome, *, worsened AS flag FROM stacked
        UNION ALL SELECT 'repeated', *, repeated FROM stacked) x
  WHERE geo_level = 'all' OR geo_value IS NOT NULL
  GROUP BY outcome, geo_level, geo_value
)
SELECT outcome, geo_level, geo_value, tb AS total_before, nb AS n_before, nb / nullif(tb, 0) AS proportion_before,
       ta AS total_after, na AS n_after, na / nullif(ta, 0) AS proportion_after,
       na / nullif(ta, 0) - nb / nullif(tb, 0) AS change
FROM counts"""
