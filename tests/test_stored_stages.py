"""Stored stages follow the export they were made from."""

import os
import random
import tempfile

import pytest
from pyspark.errors import AnalysisException

from inspectra.operators import history_sql, linkage, rates_sql
from inspectra.plans import jobs, pipeline
from inspectra.sources.tables import read_export
from oracle import duck, duck_rows, sf_dir, spark_rows


def test_a_replaced_export_changes_the_results(spark):
    folder = tempfile.mkdtemp(prefix="inspectra-export-")
    export = read_export(spark, sf_dir("sf0.001"))
    export.write.parquet(f"{folder}/inspection_export.parquet")
    before = pipeline.stored_stages(spark, folder)
    assert pipeline.stored_stages(spark, folder) == before
    rows = jobs.worsened_rate(spark, folder).collect()
    export.limit(0).write.mode("overwrite").parquet(f"{folder}/inspection_export.parquet")
    assert pipeline.stored_stages(spark, folder) != before
    assert jobs.worsened_rate(spark, folder).collect() != rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rates_from_csv_land_where_the_caller_says(spark, folder):
    target = tempfile.mkdtemp(prefix="inspectra-rates-") + "/run"
    got = spark_rows(jobs.rates_from_csv(spark, sf_dir(folder), target))
    assert got == duck_rows(duck(sf_dir(folder)), rates_sql.RATES_FROM_CSV_SQL)
    assert {"lines", "records", "first_cleaned", "cleaned_violations"} <= set(os.listdir(target))
    with pytest.raises(AnalysisException):
        jobs.rates_from_csv(spark, sf_dir(folder), target)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_study_accounts_for_every_raw_row(spark, folder):
    target = tempfile.mkdtemp(prefix="inspectra-study-") + "/run"
    fates = jobs.study_run(spark, sf_dir(folder), target)
    assert spark_rows(fates) == duck_rows(duck(sf_dir(folder)), history_sql.STUDY_RUN_SQL)
    assert fates.agg({"n": "sum"}).first()[0] == read_export(spark, sf_dir(folder)).count()
    shuffles = [x for x in fates._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in x]
    assert shuffles and not any("violation_code" in x for x in shuffles)  # whole rows stay where they are
    with pytest.raises(AnalysisException):
        jobs.study_run(spark, sf_dir(folder), target)


def test_a_long_chain_ends_in_few_rounds(spark, monkeypatch):
    names = [f"{i:04}" for i in range(256)]
    random.Random(1).shuffle(names)
    links = [(x, f"k{i + d}") for i, x in enumerate(names) for d in (0, 1)]
    rounds = []
    checkpoint = type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda self, eager=True: rounds.append(1) or checkpoint(self, eager))
    nodes = spark.createDataFrame([(x,) for x in names], "camis string")
    labels = linkage.connected_groups(nodes, spark.createDataFrame(links, "camis string, key string")).collect()
    assert {r.label for r in labels} == {"0000"} and len(labels) == 256
    assert len(rounds) <= 13
