"""DuckDB statements of the histories and the outcome table, used to check the Spark jobs.

Written with joins and ``EXISTS`` straight from the definitions, independent
of the window-based Spark plan they check.
"""

from inspectra.operators.cleaning_sql import CLEANED_CTES

HISTORY_CTES = (
    CLEANED_CTES
    + """,
d AS (SELECT * FROM cleaned WHERE inspection_date IS NOT NULL),
rep AS (
  SELECT camis, inspection_date, score, borough, council_district, census_tract FROM (
    SELECT *, row_number() OVER (PARTITION BY camis, inspection_date
      ORDER BY violation_code NULLS FIRST, score NULLS FIRST, borough NULLS FIRST,
               council_district NULLS FIRST, census_tract NULLS FIRST) AS rn
    FROM d) x
  WHERE rn = 1
),
visit AS (
  SELECT camis, inspection_date, count(*) AS n_rows,
         list(critical_flag ORDER BY critical_flag NULLS FIRST) AS flags,
         bool_or(critical_flag = 'CRITICAL') AS has_crit
  FROM d GROUP BY camis, inspection_date
),
first_visit AS (SELECT camis, min(inspection_date) AS first_date FROM d GROUP BY camis),
cohort AS (
  SELECT f.camis, f.first_date FROM first_visit f
  JOIN visit v ON v.camis = f.camis AND v.inspection_date = f.first_date
  WHERE v.has_crit
),
first_rows AS (
  SELECT d.camis, d.violation_code FROM d
  JOIN cohort c ON d.camis = c.camis AND d.inspection_date = c.first_date
  WHERE d.critical_flag = 'CRITICAL'
),
n_initial AS (SELECT camis, count(*) AS n_initial FROM first_rows GROUP BY camis),
matched AS (
  SELECT d.camis, d.inspection_date, d.violation_code FROM d
  JOIN visit v ON v.camis = d.camis AND v.inspection_date = d.inspection_date
  WHERE v.has_crit
    AND EXISTS (SELECT 1 FROM first_rows fr WHERE fr.camis = d.camis AND fr.violation_code = d.violation_code)
),
match_count AS (SELECT camis, count(*) AS n FROM matched GROUP BY camis),
match_geo AS (
  SELECT DISTINCT r.camis, r.borough, r.council_district, r.census_tract
  FROM (SELECT DISTINCT camis, inspection_date FROM matched) m
  JOIN rep r ON r.camis = m.camis AND r.inspection_date = m.inspection_date
),
first_score AS (
  SELECT c.camis, r.score AS first_score FROM cohort c
  JOIN rep r ON r.camis = c.camis AND r.inspection_date = c.first_date
),
avg_score AS (
  SELECT r.camis, avg(r.score) AS avg_score FROM rep r
  WHERE r.camis IN (SELECT camis FROM cohort) GROUP BY r.camis
),
geos AS (
  SELECT DISTINCT r.camis, r.borough, r.council_district, r.census_tract FROM rep r
  WHERE r.camis IN (SELECT camis FROM cohort)
),
strict_count AS (
  SELECT d.camis, count(*) AS n FROM d JOIN cohort c ON c.camis = d.camis
  WHERE d.inspection_date > c.first_date AND d.critical_flag = 'CRITICAL'
    AND EXISTS (SELECT 1 FROM first_rows fr WHERE fr.camis = d.camis AND fr.violation_code = d.violation_code)
  GROUP BY d.camis
),
outcome AS (
  SELECT g.camis, g.borough, g.council_district, g.census_tract,
         fs.first_score, a.avg_score, a.avg_score - fs.first_score AS diff,
         coalesce(mc.n, 0) - ni.n_initial AS repeats,
         coalesce(sc.n, 0) AS strict_repeats,
         EXISTS (SELECT 1 FROM match_geo mg WHERE mg.camis = g.camis
                 AND mg.borough IS NOT DISTINCT FROM g.borough
                 AND mg.council_district IS NOT DISTINCT FROM g.council_district
                 AND mg.census_tract IS NOT DISTINCT FROM g.census_tract) AS has_match
  FROM geos g
  JOIN first_score fs ON fs.camis = g.camis
  JOIN avg_score a ON a.camis = g.camis
  JOIN n_initial ni ON ni.camis = g.camis
  LEFT JOIN match_count mc ON mc.camis = g.camis
  LEFT JOIN strict_count sc ON sc.camis = g.camis
),
outcome_flags AS (
  SELECT *, coalesce(diff > 0, false) AS worsened, (repeats > 0 AND has_match) AS repeated FROM outcome
)"""
)

INSPECTIONS_SQL = (
    HISTORY_CTES
    + """
SELECT r.camis, r.inspection_date, r.score, r.borough, r.council_district, r.census_tract,
       v.flags, v.n_rows
FROM rep r JOIN visit v ON v.camis = r.camis AND v.inspection_date = r.inspection_date"""
)

STUDY_RUN_SQL = (
    HISTORY_CTES
    + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY camis, boro, score, inspection_date, violation_code,
                               critical_flag, council_district, census_tract) AS copy
  FROM inspection_export
)
SELECT upper(nullif(trim(boro), '')) AS borough,
       CASE WHEN inspection_date = '01/01/1900' THEN 'not_inspected'
            WHEN council_district IS NULL OR census_tract IS NULL THEN 'no_geography'
            WHEN copy > 1 THEN 'repeated'
            WHEN NOT coalesce(regexp_full_match(trim(inspection_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}'), false)
              OR try_strptime(trim(inspection_date), '%m/%d/%Y') IS NULL THEN 'no_date'
            WHEN trim(camis) IN (SELECT camis FROM cohort WHERE camis IS NOT NULL) THEN 'cohort'
            ELSE 'other' END AS fate,
       count(*) AS n
FROM numbered GROUP BY ALL"""
)

CRITICAL_COHORT_SQL = (
    HISTORY_CTES
    + """
SELECT r.camis, r.inspection_date, r.score, r.borough, r.council_district, r.census_tract,
       v.flags, fv.flags AS first_flags
FROM rep r
JOIN visit v ON v.camis = r.camis AND v.inspection_date = r.inspection_date
JOIN cohort c ON c.camis = r.camis
JOIN visit fv ON fv.camis = c.camis AND fv.inspection_date = c.first_date"""
)

OUTCOME_TABLE_SQL = (
    HISTORY_CTES
    + """
SELECT camis, borough, council_district, census_tract, first_score, avg_score, diff,
       CAST(repeats AS BIGINT) AS repeats, worsened, repeated
FROM outcome_flags"""
)

SCORE_CHANGE_SQL = (
    HISTORY_CTES
    + """
SELECT camis, borough, council_district, census_tract, avg_score, first_score, diff FROM outcome_flags"""
)

FIRST_CRITICAL_CODES_SQL = (
    HISTORY_CTES
    + """
SELECT c.camis, c.first_date, list(fr.violation_code ORDER BY fr.violation_code NULLS FIRST) AS first_codes,
       CAST(count(*) AS INTEGER) AS n_initial
FROM cohort c JOIN first_rows fr ON fr.camis = c.camis
GROUP BY c.camis, c.first_date"""
)

MATCHING_VIOLATIONS_SQL = (
    HISTORY_CTES
    + """,
fc AS (
  SELECT c.camis, list(fr.violation_code ORDER BY fr.violation_code NULLS FIRST) AS first_codes,
         CAST(count(*) AS INTEGER) AS n_initial
  FROM cohort c JOIN first_rows fr ON fr.camis = c.camis GROUP BY c.camis
)
SELECT m.camis, m.inspection_date, r.borough, r.council_district, r.census_tract, m.violation_code,
       fc.first_codes, fc.n_initial
FROM matched m
JOIN rep r ON r.camis = m.camis AND r.inspection_date = m.inspection_date
JOIN fc ON fc.camis = m.camis"""
)

REPEAT_COUNTS_SQL = (
    HISTORY_CTES
    + """
SELECT camis, borough, council_district, census_tract, CAST(repeats AS BIGINT) AS repeats, has_match
FROM outcome_flags"""
)

REPEAT_COUNTS_STRICT_SQL = (
    HISTORY_CTES
    + """
SELECT camis, borough, council_district, census_tract, CAST(strict_repeats AS BIGINT) AS strict_repeats
FROM outcome_flags"""
)

REPEAT_OFFENDERS_SQL = (
    HISTORY_CTES
    + """
SELECT camis, borough, council_district, census_tract, CAST(repeats AS BIGINT) AS repeats
FROM outcome_flags WHERE repeats > 0 AND has_match"""
)

REPEAT_INTERVAL_DAYS_SQL = (
    HISTORY_CTES
    + """,
later AS (
  SELECT d.camis, min(d.inspection_date) AS first_repeat_date
  FROM d JOIN cohort c ON c.camis = d.camis
  WHERE d.inspection_date > c.first_date AND d.critical_flag = 'CRITICAL'
    AND EXISTS (SELECT 1 FROM first_rows fr WHERE fr.camis = d.camis AND fr.violation_code = d.violation_code)
  GROUP BY d.camis
),
visits AS (SELECT camis, count(*) AS n_inspections FROM rep GROUP BY camis)
SELECT c.camis, c.first_date, l.first_repeat_date,
       CAST(l.first_repeat_date - c.first_date AS INTEGER) AS days_to_repeat, v.n_inspections
FROM cohort c LEFT JOIN later l ON l.camis = c.camis JOIN visits v ON v.camis = c.camis"""
)
