"""DuckDB statements of the cleaning stages, used to check the Spark jobs.

Each constant reads the published tables as views under their own names.
``CLEANED_CTES`` is a ``WITH`` list other statements extend.
"""

FIRST_CLEANED_CTE = """
first_cleaned AS (
  SELECT camis, boro, coalesce(score, '0') AS score, inspection_date,
         coalesce(violation_code, 'N/A') AS violation_code, critical_flag,
         council_district, census_tract
  FROM (
    SELECT DISTINCT camis, boro, score, inspection_date, violation_code, critical_flag,
           council_district, census_tract
    FROM inspection_export
    WHERE inspection_date IS DISTINCT FROM '01/01/1900'
      AND council_district IS NOT NULL AND census_tract IS NOT NULL
  ) kept
)"""

CLEANED_CTES = (
    "WITH"
    + FIRST_CLEANED_CTE
    + """,
cleaned AS (
  SELECT nullif(trim(camis), '') AS camis,
         upper(nullif(trim(boro), '')) AS borough,
         CASE WHEN regexp_full_match(trim(score), '-?[0-9]+') THEN try_cast(trim(score) AS INTEGER) END AS score,
         nullif(trim(violation_code), '') AS violation_code,
         upper(nullif(trim(critical_flag), '')) AS critical_flag,
         nullif(trim(council_district), '') AS council_district,
         nullif(trim(census_tract), '') AS census_tract,
         CASE WHEN regexp_full_match(trim(inspection_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN CAST(try_strptime(trim(inspection_date), '%m/%d/%Y') AS DATE) END AS inspection_date
  FROM first_cleaned
)"""
)

CLEAN_EXPORT_SQL = "WITH" + FIRST_CLEANED_CTE + "\nSELECT * FROM first_cleaned"

CLEANED_VIOLATIONS_SQL = CLEANED_CTES + "\nSELECT * FROM cleaned"

SCORE_HISTOGRAM_SQL = (
    CLEANED_CTES
    + """,
hist AS (SELECT score, count(*) AS n FROM cleaned GROUP BY score)
SELECT score, n,
       CASE WHEN score IS NOT NULL THEN
         sum(CASE WHEN score IS NOT NULL THEN n END) OVER (ORDER BY score NULLS FIRST
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cumulative_n
FROM hist"""
)

SCORE_SUMMARY_SQL = (
    "WITH"
    + FIRST_CLEANED_CTE
    + """,
s AS (
  SELECT CASE WHEN regexp_full_match(trim(score), '-?[0-9]+') THEN try_cast(trim(score) AS INTEGER) END AS score
  FROM first_cleaned
),
v AS (SELECT score FROM s WHERE score IS NOT NULL),
m AS (SELECT count(*) AS n, avg(score) AS mean FROM v),
ranked AS (SELECT score, row_number() OVER (ORDER BY score) AS pos FROM v),
freq AS (SELECT score, count(*) AS c FROM v GROUP BY score)
SELECT m.n AS n,
       m.mean AS mean,
       (SELECT median(score) FROM v)::DOUBLE AS median,
       CASE WHEN m.n >= 2 THEN (SELECT score FROM ranked WHERE pos = m.n // 2) END::DOUBLE AS median_lower_rank,
       (SELECT score FROM freq ORDER BY c DESC, score ASC LIMIT 1)::INTEGER AS mode,
       (SELECT stddev_pop(score) FROM v) AS stddev_pop,
       (SELECT sqrt(avg(power(CAST(substr(CAST(score AS VARCHAR), 1, 1) AS INTEGER) - m.mean, 2)))
          FROM v WHERE score >= 0) AS stddev_leading_digit
FROM m"""
)
