"""DuckDB statements of the further analyses, used to check the Spark jobs."""

from inspectra.operators.cleaning_sql import CLEANED_CTES
from inspectra.operators.history_sql import HISTORY_CTES

_GOOD_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
)

_INSPECTIONS = """,
insp AS (
  SELECT r.*, v.flags, v.n_rows, v.has_crit FROM rep r
  JOIN visit v ON v.camis = r.camis AND v.inspection_date = r.inspection_date
)"""

CONFLICTING_SCORES_SQL = (
    CLEANED_CTES
    + """
SELECT camis, inspection_date, min(score) AS min_score, max(score) AS max_score,
       count(DISTINCT score) AS n_scores, count(*) AS n_rows
FROM cleaned WHERE inspection_date IS NOT NULL
GROUP BY camis, inspection_date HAVING count(DISTINCT score) >= 2"""
)

MOVED_ESTABLISHMENTS_SQL = (
    HISTORY_CTES
    + """,
triples AS (SELECT DISTINCT camis, borough, council_district, census_tract FROM rep),
n_geo AS (SELECT camis, count(*) AS n_geos FROM triples GROUP BY camis)
SELECT r.camis, g.n_geos, min(r.inspection_date) AS first_date, max(r.inspection_date) AS last_date
FROM rep r JOIN n_geo g ON g.camis = r.camis
WHERE g.n_geos >= 2 GROUP BY r.camis, g.n_geos"""
)

MONTHLY_INSPECTION_COUNTS_SQL = (
    HISTORY_CTES
    + _INSPECTIONS
    + """
SELECT borough, CAST(date_trunc('month', inspection_date) AS DATE) AS month, count(*) AS n_inspections,
       count(DISTINCT camis) AS n_establishments, avg(score) AS mean_score,
       count(*) FILTER (WHERE has_crit) AS n_critical
FROM insp GROUP BY ALL"""
)

INSPECTION_GAPS_SQL = (
    HISTORY_CTES
    + """,
g AS (
  SELECT camis, inspection_date,
         inspection_date - lag(inspection_date) OVER (PARTITION BY camis ORDER BY inspection_date) AS gap
  FROM rep
)
SELECT camis, count(*) AS n_inspections, min(inspection_date) AS first_date, max(inspection_date) AS last_date,
       CASE WHEN count(*) > 1 THEN (max(inspection_date) - min(inspection_date))::DOUBLE / (count(*) - 1) END
         AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY camis"""
)

LATEST_INSPECTION_SQL = (
    HISTORY_CTES
    + _INSPECTIONS
    + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY camis ORDER BY inspection_date DESC) AS rn,
         count(*) OVER (PARTITION BY camis) AS n_inspections
  FROM insp
)
SELECT camis, inspection_date, score, borough, council_district, census_tract, has_crit AS has_critical,
       n_inspections
FROM ranked WHERE rn = 1"""
)

SCORE_SLOPE_SQL = (
    HISTORY_CTES
    + """
SELECT camis, count(*) AS n_inspections,
       regr_slope(score, inspection_date - DATE '1970-01-01') * 365.25 AS slope_per_year,
       avg(score) AS mean_score
FROM rep WHERE score IS NOT NULL
GROUP BY camis HAVING count(DISTINCT inspection_date) >= 2"""
)

GRADE_DISTRIBUTION_BY_BOROUGH_SQL = """
WITH g AS (
  SELECT DISTINCT upper(nullif(trim(boro), '')) AS borough, camis, inspection_date, grade
  FROM inspection_export WHERE grade IS NOT NULL
),
c AS (SELECT borough, grade, count(*) AS n FROM g GROUP BY borough, grade)
SELECT borough, grade, n, n::DOUBLE / sum(n) OVER (PARTITION BY borough) AS share FROM c"""

CUISINE_SCORE_TREND_SQL = f"""
WITH r AS (
  SELECT camis, {_GOOD_DATE.format(c="inspection_date")} AS d, CAST(trim(score) AS BIGINT) AS s,
         cuisine_description AS cuisine
  FROM inspection_export
  WHERE inspection_date IS DISTINCT FROM '01/01/1900' AND regexp_full_match(trim(score), '[0-9]+')
),
ok AS (SELECT * FROM r WHERE d IS NOT NULL),
visit AS (SELECT camis, d, min(s) AS score FROM ok GROUP BY camis, d),
vc AS (SELECT DISTINCT camis, d, cuisine FROM ok)
SELECT vc.cuisine, CAST(year(vc.d) AS INTEGER) AS year, count(*) AS n_inspections, avg(v.score) AS mean_score
FROM vc JOIN visit v ON v.camis = vc.camis AND v.d = vc.d
GROUP BY vc.cuisine, year(vc.d)"""

CODE_FREQUENCY_BY_BOROUGH_SQL = (
    CLEANED_CTES
    + """,
d AS (SELECT * FROM cleaned WHERE inspection_date IS NOT NULL),
den AS (
  SELECT borough, count(*) AS visits FROM (SELECT DISTINCT borough, camis, inspection_date FROM d) x GROUP BY borough
),
num AS (
  SELECT borough, violation_code, count(*) AS n_rows, count(DISTINCT (camis, inspection_date)) AS n_inspections
  FROM d WHERE violation_code IS DISTINCT FROM 'N/A' GROUP BY borough, violation_code
)
SELECT num.borough, num.violation_code, num.n_rows, num.n_inspections,
       num.n_inspections::DOUBLE / den.visits AS share
FROM num JOIN den ON num.borough IS NOT DISTINCT FROM den.borough"""
)

GRADE_TRANSITIONS_SQL = f"""
WITH g AS (
  SELECT camis, {_GOOD_DATE.format(c="inspection_date")} AS d, min(upper(nullif(trim(grade), ''))) AS grade
  FROM inspection_export
  WHERE upper(nullif(trim(grade), '')) IN ('A', 'B', 'C')
  GROUP BY camis, d
),
p AS (
  SELECT grade AS from_grade, lead(grade) OVER (PARTITION BY camis ORDER BY d) AS to_grade
  FROM g WHERE d IS NOT NULL
)
SELECT from_grade, to_grade, count(*) AS n FROM p WHERE to_grade IS NOT NULL GROUP BY from_grade, to_grade"""

CRITICAL_SHARE_BY_TYPE_SQL = """
WITH v AS (
  SELECT camis, inspection_date, inspection_type,
         bool_or(coalesce(upper(nullif(trim(critical_flag), '')) = 'CRITICAL', false)) AS crit
  FROM inspection_export
  WHERE inspection_date IS NOT NULL AND inspection_date <> '01/01/1900'
  GROUP BY camis, inspection_date, inspection_type
)
SELECT inspection_type, count(*) AS n_inspections, count(*) FILTER (WHERE crit) AS n_critical,
       (count(*) FILTER (WHERE crit))::DOUBLE / count(*) AS share
FROM v GROUP BY inspection_type"""

_SHARES = """count(*) AS total, count(*) FILTER (WHERE worsened) AS worsened_n,
       count(*) FILTER (WHERE repeated) AS repeated_n,
       (count(*) FILTER (WHERE worsened))::DOUBLE / count(*) AS worsened_share,
       (count(*) FILTER (WHERE repeated))::DOUBLE / count(*) AS repeated_share"""

WORSENED_BY_CUISINE_SQL = (
    HISTORY_CTES
    + f""",
pc AS (
  SELECT camis, cuisine_description, count(*) AS c FROM inspection_export
  WHERE cuisine_description IS NOT NULL GROUP BY camis, cuisine_description
),
ec AS (
  SELECT camis, cuisine_description AS cuisine FROM (
    SELECT *, row_number() OVER (PARTITION BY camis ORDER BY c DESC, cuisine_description ASC) AS rn FROM pc) x
  WHERE rn = 1
)
SELECT ec.cuisine, {_SHARES}
FROM outcome_flags o LEFT JOIN ec ON ec.camis = o.camis
GROUP BY ec.cuisine"""
)

COHORT_BY_FIRST_YEAR_SQL = (
    HISTORY_CTES
    + f"""
SELECT CAST(year(c.first_date) AS INTEGER) AS first_year, {_SHARES}
FROM outcome_flags o JOIN cohort c ON c.camis = o.camis
GROUP BY year(c.first_date)"""
)

REPEAT_CODE_SHARES_SQL = (
    HISTORY_CTES
    + """,
cited AS (SELECT DISTINCT camis, violation_code FROM first_rows),
again AS (
  SELECT DISTINCT d.camis, d.violation_code FROM d JOIN cohort c ON c.camis = d.camis
  WHERE d.inspection_date > c.first_date AND d.critical_flag = 'CRITICAL'
)
SELECT ci.violation_code, count(*) AS cited, count(a.camis) AS again,
       count(a.camis)::DOUBLE / count(*) AS share
FROM cited ci LEFT JOIN again a ON a.camis = ci.camis AND a.violation_code = ci.violation_code
GROUP BY ci.violation_code"""
)

REPEAT_CATEGORY_SHARES_SQL = (
    HISTORY_CTES
    + """,
cited AS (SELECT DISTINCT camis, violation_code FROM first_rows),
again AS (
  SELECT DISTINCT d.camis, d.violation_code FROM d JOIN cohort c ON c.camis = d.camis
  WHERE d.inspection_date > c.first_date AND d.critical_flag = 'CRITICAL'
),
flagged AS (
  SELECT v.category, ci.camis, bool_or(a.camis IS NOT NULL) AS again
  FROM cited ci
  LEFT JOIN again a ON a.camis = ci.camis AND a.violation_code = ci.violation_code
  LEFT JOIN violation_codes v ON v.violation_code = ci.violation_code
  GROUP BY v.category, ci.camis
)
SELECT category, count(*) AS cited, count(*) FILTER (WHERE again) AS again,
       (count(*) FILTER (WHERE again))::DOUBLE / count(*) AS share
FROM flagged GROUP BY category"""
)

GRADE_COHORT_RATES_SQL = (
    HISTORY_CTES
    + f""",
gv AS (
  SELECT camis, {_GOOD_DATE.format(c="inspection_date")} AS d, min(upper(nullif(trim(grade), ''))) AS grade
  FROM inspection_export
  WHERE upper(nullif(trim(grade), '')) IN ('A', 'B', 'C')
  GROUP BY camis, d
),
fg AS (
  SELECT camis, grade AS first_grade FROM (
    SELECT *, row_number() OVER (PARTITION BY camis ORDER BY d) AS rn FROM gv WHERE d IS NOT NULL) x
  WHERE rn = 1
)
SELECT fg.first_grade, {_SHARES}
FROM outcome_flags o LEFT JOIN fg ON fg.camis = o.camis
GROUP BY fg.first_grade"""
)

FIRST_INSPECTION_TYPE_RATES_SQL = (
    HISTORY_CTES
    + f""",
vt AS (
  SELECT camis, {_GOOD_DATE.format(c="trim(inspection_date)")} AS d, min(inspection_type) AS first_inspection_type
  FROM inspection_export GROUP BY ALL
)
SELECT vt.first_inspection_type, {_SHARES}
FROM outcome_flags o
JOIN cohort c ON c.camis = o.camis
LEFT JOIN vt ON vt.camis = o.camis AND vt.d = c.first_date
GROUP BY vt.first_inspection_type"""
)
