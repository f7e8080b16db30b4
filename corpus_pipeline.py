"""From raw documents to packed training sequences.

Every stage takes (spark, docs, folder) and returns a DataFrame. It is written as
Parquet and read again before the next stage, so each stage starts from stored
rows. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inspectra.llm import line_templates, near_duplicates, packing, quality_rules, secret_scan
from inspectra.llm.tables import read_table, stored


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes texts that are too short, repeat themselves or are outliers of their source."""
    return quality_rules.keep_good(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_duplicates.keep_one_per_group(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces passwords, keys and random strings by a mark."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenizes the documents and packs them into training sequences."""
    return packing.pack(packing.token_pieces(docs, packing.default_vocabulary(), with_ids=True))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", drop_near_copies),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
