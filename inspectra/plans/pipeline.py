"""The staged pipeline: raw export → first-cleaned CSV → cleaned-violations CSV → rates.

Stages are stored as CSV folders, as analysts exchange them: the first
cleaned stage without a header (read back by position), the cleaned
violations with a header and ISO dates (read back with a declared schema).
Each stage is written to a new folder under the shared work folder; a sink
never replaces an existing folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra import schema as S
from inspectra.operators import cleaning, history, rates
from inspectra.session import fresh_path
from inspectra.sources import csv_io
from inspectra.sources.tables import read_export, table_path


@dataclass(frozen=True)
class Stages:
    """Locations of the stored stages of one run."""

    first_cleaned: str
    cleaned_violations: str


def write_first_cleaned(export: DataFrame, path: str) -> str:
    return csv_io.write_headerless(cleaning.clean_export(export), path)


def read_first_cleaned(spark: SparkSession, path: str) -> DataFrame:
    return csv_io.read_csv(spark, path, S.STAGE1_SCHEMA, header=False)


def write_cleaned(stage1: DataFrame, path: str) -> str:
    return csv_io.write_with_header(cleaning.standardize(stage1), path)


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    return csv_io.read_csv(spark, path, S.CLEANED_SCHEMA, header=True)


def write_stages(spark: SparkSession, export: DataFrame, root: str) -> Stages:
    """Run both cleaning stages in order, each reading what the previous one stored."""
    first = write_first_cleaned(export, f"{root}/first_cleaned")
    cleaned = write_cleaned(read_first_cleaned(spark, first), f"{root}/cleaned_violations")
    return Stages(first, cleaned)


def run_all_rates(spark: SparkSession, export: DataFrame, root: str) -> DataFrame:
    """Raw export to every rate: store both stages, then rate the stored cleaned violations."""
    stages = write_stages(spark, export, root)
    outcome = history.outcome_table(read_cleaned(spark, stages.cleaned_violations))
    return rates.rates_long(outcome)


_STORED: dict[tuple[str, str], tuple[tuple, Stages]] = {}


def _files_state(spark: SparkSession, path: str) -> tuple | None:
    """Number, size and a digest of names and times of the files under ``path``; None if it does not exist."""
    try:
        files = spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return tuple(files.agg(F.count(F.lit(1)), F.sum("length"), digest).first())


def stored_stages(spark: SparkSession, data_dir: str) -> Stages:
    """The stages of ``data_dir``'s export, reused until the export's files change or a stage is gone."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    state = _files_state(spark, table_path(data_dir, "inspection_export"))
    known, stages = _STORED.get(key, (None, None))
    if known != state or stages is None or _files_state(spark, stages.cleaned_violations) is None:
        stages = write_stages(spark, read_export(spark, data_dir), fresh_path(spark, "stages"))
        _STORED[key] = (state, stages)
    return stages
