"""Run one job from the command line.

    python -m inspectra JOB DATA_DIR [--csv PATH] [--output PATH] [--show N]
    spark-submit --py-files inspectra.zip inspectra/__main__.py JOB DATA_DIR --output PATH

Without ``--output`` the first rows are shown; with it the result is written
as Parquet to a new folder (an existing folder is refused). With ``--csv`` an
export that arrives as CSV is first landed as a table of DATA_DIR.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from inspectra.plans import jobs
from inspectra.sources.ingest import land_csv_export
from inspectra.sources.tables import table_path


def available_jobs() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="inspectra", description="Run one inspection-records job.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("data_dir", help="folder holding the <table>.parquet files")
    parser.add_argument("--csv", help="CSV export to land in data_dir first; refused if data_dir has an export")
    parser.add_argument("--output", help="new folder to write the result to, as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"inspectra-{args.job}").getOrCreate()
    if args.csv:
        land_csv_export(spark, args.csv, table_path(args.data_dir, "inspection_export"))
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
