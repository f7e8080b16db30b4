"""SQL over the registered views gives the same answers as the jobs."""

from inspectra.plans import jobs
from inspectra.plans.views import register_views
from oracle import sf_dir, spark_rows


def test_sql_over_views_matches_jobs(spark):
    data_dir = sf_dir("sf0.01")
    names = register_views(spark, data_dir)
    assert "outcome_table" in names
    by_sql = spark.sql(
        "SELECT borough, count(*) AS total, count_if(worsened) AS n, count_if(worsened) / count(*) AS proportion "
        "FROM outcome_table WHERE borough IS NOT NULL GROUP BY borough HAVING count_if(worsened) > 0"
    )
    assert spark_rows(by_sql) == spark_rows(jobs.worsened_by_borough(spark, data_dir))
    n = spark.sql("SELECT count(*) FROM cleaned_violations").first()[0]
    assert n == jobs.cleaned_violations(spark, data_dir).count()
