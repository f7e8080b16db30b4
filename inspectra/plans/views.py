"""Named views for analysts who prefer SQL.

``register_views`` names the published tables and the main intermediates as
session temporary views, so questions can be asked with ``spark.sql``. Views
are lazy: each query over them is planned and optimised as a whole, exactly
like the DataFrame jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inspectra.operators import cleaning, history
from inspectra.sources.tables import read_csv_lines, read_export, read_feed, read_violation_codes


#: How soon cohort establishments pass an inspection without a critical violation.
RECOVERY_BY_BOROUGH_YEAR = """
WITH followed AS (
  SELECT camis,
         min(inspection_date) AS first_date,
         min_by(borough, inspection_date) AS borough,
         count(*) AS n_inspections,
         min(inspection_date) FILTER (WHERE NOT coalesce(array_contains(flags, 'CRITICAL'), false)) AS recovery_date
  FROM {prefix}critical_cohort
  GROUP BY camis
)
SELECT borough,
       year(first_date) AS first_year,
       count(*) AS establishments,
       count_if(n_inspections > 1) AS seen_again,
       count(recovery_date) AS recovered,
       try_divide(count(recovery_date), count_if(n_inspections > 1)) AS share,
       median(datediff(recovery_date, first_date)) AS median_days
FROM followed
GROUP BY borough, year(first_date)
"""


def register_views(
    spark: SparkSession, data_dir: str, prefix: str = "", violations: DataFrame | None = None
) -> list[str]:
    """Register the tables and intermediates of ``data_dir`` as temp views; returns their names.

    ``violations`` are stored cleaned violations to read in place of deriving them again.
    """
    export = read_export(spark, data_dir)
    violations = violations if violations is not None else cleaning.cleaned_violations(export)
    views = {
        "inspection_export": export,
        "export_feed": read_feed(spark, data_dir),
        "export_csv_lines": read_csv_lines(spark, data_dir),
        "violation_codes": read_violation_codes(spark, data_dir),
        "first_cleaned": cleaning.clean_export(export),
        "cleaned_violations": violations,
        "inspections": history.inspections(violations),
        "critical_cohort": history.critical_cohort(violations),
        "outcome_table": history.outcome_table(violations),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in views]
