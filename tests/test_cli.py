"""The command line runs a job and writes its result."""

import os
import tempfile

from inspectra.plans import jobs
from inspectra.sources import csv_io
from inspectra.sources.tables import read_export
from inspectra.__main__ import available_jobs, main
from oracle import sf_dir


def test_cli_writes_a_job_result(spark):
    assert "outcome_table" in available_jobs() and "all_rates" in available_jobs()
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "rates")
    main(["worsened_rate", sf_dir("sf0.001"), "--output", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["total"] >= rows[0]["n"]


def test_a_job_starts_from_a_csv_export(spark, tmp_path):
    export = read_export(spark, sf_dir("sf0.001"))
    csv_io.write_with_header(export, str(tmp_path / "arrived"))
    folder = tmp_path / "tables"
    main(["worsened_rate", str(folder), "--csv", str(tmp_path / "arrived"), "--output", str(tmp_path / "rate")])
    want = jobs.worsened_rate(spark, sf_dir("sf0.001")).collect()
    assert spark.read.parquet(str(tmp_path / "rate")).collect() == want
