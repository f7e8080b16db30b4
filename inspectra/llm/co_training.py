"""Document quality by co-training.

Two classifiers see different sides of a document: one its words, the other what
a page's metadata tell, namely language, source, size and layout. Each labels the
documents it is sure of for the other, over several rounds. Both are then
calibrated together on the true labels, and the combination scores all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm.quality_rules import text_statistics
from inspectra.llm.tables import read_table, stored

#: Features of each side, from the counts of a text.
CONTENT = {
    "c_length": "least(word_chars / greatest(n_words, 1), 30) / 6",
    "c_short": "cast(word_chars < 4 * n_words as double)",
    "c_long": "cast(word_chars > 8 * n_words as double)",
    "c_symbols": "sqrt(n_symbols / greatest(word_chars, 1)) * 5",
    "c_repeats": "sqrt(n_repeat_words / greatest(n_words, 1))",
}
METADATA = {
    "m_size": "ln(1 + n_words) / 6",
    "m_lines": "ln(1 + n_lines) / 3",
    "m_line_words": "ln(1 + n_words / greatest(n_lines, 1)) / 4",
    "m_dup_lines": "sqrt(n_dup_lines / greatest(n_lines, 1))",
    **{f"m_lang_{i}": f"cast(pmod(xxhash64(lang), 8) = {i} as double)" for i in range(8)},
    **{f"m_source_{i}": f"cast(pmod(xxhash64(source), 16) = {i} as double)" for i in range(16)},
}


@dataclass(frozen=True)
class CoTrainingSettings:
    """rounds of exchange; sure: least chance of a label passed on; pseudo_weight: weight of such a label,
    true ones having 1; threshold: least score of a document that is kept."""

    rounds: int = 2
    sure: float = 0.98
    pseudo_weight: float = 0.2
    threshold: float = 0.3


def _fit(rows: DataFrame, features: str, label: str, weight: str) -> LogisticRegressionModel:
    model = LogisticRegression(
        featuresCol=features, labelCol=label, weightCol=weight, regParam=1e-3, maxIter=25, standardization=False
    )
    return model.fit(rows.where(f"{label} is not null"))


def _with_chance(rows: DataFrame, model: LogisticRegressionModel, features: str, name: str) -> DataFrame:
    scored = model.setFeaturesCol(features).setProbabilityCol("_p").setRawPredictionCol("_r").setPredictionCol("_y").transform(rows)
    return scored.withColumn(name, vector_to_array("_p")[1]).drop("_p", "_r", "_y")


def score_quality(docs: DataFrame, labels: DataFrame, settings: CoTrainingSettings = CoTrainingSettings()) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1, higher is better) and kept.

    Labels are learned only from documents that are not held out, a third of all by
    the checksum of their id. A null text counts as empty. Without labels of both
    kinds nothing can be learned: the score is null and every document is kept.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True)).alias("held_out")
    known = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").alias("_id")).agg(F.min("quality").cast("double").alias("label"))
    stats = stored(text_statistics(docs, docs["doc_id"], docs["lang"], docs["source"]), "statistics")
    sides = {"content": CONTENT, "metadata": METADATA}
    values = stats.select("doc_id", held_out, *(F.coalesce(F.expr(x), F.lit(0.0)).alias(n) for s in sides.values() for n, x in s.items()))
    joined = values.join(known, (F.col("doc_id") == F.col("_id")) & ~F.col("held_out"), "left").drop("_id")
    table = stored(joined, "features")
    if table.where("label is not null").select("label").distinct().count() < 2:
        return table.select("doc_id", "held_out", F.lit(None).cast("double").alias("score"), F.lit(True).alias("kept"))
    for side, features in sides.items():
        table = VectorAssembler(inputCols=list(features), outputCol=side).transform(table)
    rows = table.select("doc_id", "held_out", "label", *sides)
    models = {side: _fit(rows.withColumn("weight", F.lit(1.0)), side, "label", "weight") for side in sides}

    def scored() -> DataFrame:
        out = rows
        for side, model in models.items():
            out = _with_chance(out, model, side, f"p_{side}")
        return out

    for _ in range(settings.rounds):
        current = scored()
        for side, other in (("content", "metadata"), ("metadata", "content")):
            chance = F.col(f"p_{other}")
            pseudo = F.when(chance >= settings.sure, 1.0).when(chance <= 1 - settings.sure, 0.0)
            taught = current.withColumns(
                {
                    "target": F.coalesce("label", pseudo),
                    "weight": F.when(F.col("label").isNotNull(), 1.0).otherwise(settings.pseudo_weight),
                }
            )
            models[side] = _fit(taught, side, "target", "weight")
    odds = {f"o_{s}": F.log(F.greatest(F.col(f"p_{s}"), F.lit(1e-6)) / F.greatest(1 - F.col(f"p_{s}"), F.lit(1e-6))) for s in sides}
    views = VectorAssembler(inputCols=list(odds), outputCol="views").transform(scored().withColumns(odds)).withColumn("weight", F.lit(1.0))
    final = _with_chance(views, _fit(views, "views", "label", "weight"), "views", "score")
    return final.select("doc_id", "held_out", "score", (F.col("score") >= settings.threshold).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document of the table ``documents``, learned from ``labels``."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
