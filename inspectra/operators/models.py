"""Learned scores: who in the cohort will score worse, and the next inspection score.

Both use Spark ML pipelines, so feature building, training and scoring run as
distributed jobs. Every establishment is scored; a deterministic hash of the
establishment id marks a held-out share used only for evaluation, so results
are the same from run to run and do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspectra.operators import history
from inspectra.session import stored

HOLDOUT_BUCKETS = 5  # one bucket in five is held out


def holdout_flag(key: str | Column) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(HOLDOUT_BUCKETS)) == 0


def _pipeline(numeric: list[str], label: str, estimator) -> Pipeline:
    indexer = StringIndexer(inputCol="borough_key", outputCol="borough_idx", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["borough_idx"], outputCols=["borough_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=numeric + ["borough_vec"], outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    return Pipeline(stages=[indexer, encoder, assembler, scaler, estimator.setLabelCol(label)])


# ---- worsening classifier -------------------------------------------------------------------

_FIRST_FEATURES = ["first_score_f", "first_rows", "first_critical", "first_codes_n", "first_year", "first_month"]


def first_inspection_features(violations: DataFrame) -> DataFrame:
    """One row per cohort establishment: first-inspection features and whether it later worsened.

    ``worsened`` is null for establishments without a later inspection, as nothing is known of them yet.
    """
    visits = F.count("*").over(Window.partitionBy("camis"))
    hist = history.cohort_histories(violations).withColumn("n_visits", visits)
    first = hist.where(F.col("inspection_date") == F.col("first_date")).select(
        "camis",
        F.coalesce(F.col("borough"), F.lit("UNKNOWN")).alias("borough_key"),
        F.coalesce(F.col("first_score"), F.lit(0)).cast("double").alias("first_score_f"),
        F.col("n_rows").cast("double").alias("first_rows"),
        F.col("n_critical").cast("double").alias("first_critical"),
        F.size("first_set").cast("double").alias("first_codes_n"),
        F.year("first_date").cast("double").alias("first_year"),
        F.month("first_date").cast("double").alias("first_month"),
        F.when(F.col("n_visits") > 1, F.coalesce(F.col("avg_score") > F.col("first_score"), F.lit(False))).cast("double").alias("worsened"),
    )
    return first.withColumn("held_out", holdout_flag("camis"))


def worsen_classifier(violations: DataFrame) -> DataFrame:
    """Probability that each cohort establishment's mean score ends above its first score.

    Trained on establishments outside the held-out share that were inspected again;
    every cohort establishment is scored. ``held_out`` marks rows the model never saw.
    """
    data = first_inspection_features(violations)
    lr = LogisticRegression(featuresCol="features", maxIter=50, regParam=0.01)
    model = _pipeline(_FIRST_FEATURES, "worsened", lr).fit(data.where(~F.col("held_out") & F.col("worsened").isNotNull()))
    scored = model.transform(data)
    return scored.select(
        "camis",
        F.col("worsened").cast("boolean").alias("worsened"),
        vector_to_array("probability")[1].alias("p_worsened"),
        (F.col("prediction") > 0.5).alias("predicted_worsened"),
        "held_out",
    )


# ---- next score forecast --------------------------------------------------------------------

# Length and spacing enter on a log scale, so very long histories do not extrapolate.
_HISTORY_FEATURES = ["prev_score", "prev_mean", "log_prev_count", "log_prev_gap"]


def _scored_inspections(violations: DataFrame) -> DataFrame:
    facts = history.inspection_facts(violations).where(F.col("score").isNotNull())
    return facts.select("camis", "inspection_date", "score", "borough")


def history_features(violations: DataFrame) -> DataFrame:
    """Per scored inspection after the first: features of the history before it, and its score."""
    return _features_before(_scored_inspections(violations))


def _features_before(facts: DataFrame) -> DataFrame:
    w = Window.partitionBy("camis").orderBy("inspection_date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    rows = facts.select(
        "camis",
        "inspection_date",
        F.coalesce(F.col("borough"), F.lit("UNKNOWN")).alias("borough_key"),
        F.col("score").cast("double").alias("score"),
        F.lag("score").over(w).cast("double").alias("prev_score"),
        F.avg("score").over(before).alias("prev_mean"),
        F.log1p(F.count(F.lit(1)).over(before)).alias("log_prev_count"),
        F.log1p(F.date_diff("inspection_date", F.lag("inspection_date").over(w))).alias("log_prev_gap"),
    )
    return rows.where(F.col("prev_score").isNotNull()).withColumn("held_out", holdout_flag("camis"))


def _next_features(facts: DataFrame) -> DataFrame:
    """Features for the inspection after the last one, per establishment with a scored inspection."""
    per_camis = facts.groupBy("camis").agg(
        F.max_by(F.struct("inspection_date", "score", "borough"), "inspection_date").alias("last"),
        F.avg("score").alias("prev_mean"),
        F.count(F.lit(1)).cast("double").alias("prev_count"),
    )
    by_date = Window.partitionBy("camis").orderBy("inspection_date")
    with_gap = facts.select(
        "camis",
        F.date_diff("inspection_date", F.lag("inspection_date").over(by_date)).alias("gap"),
    )
    typical_gap = with_gap.groupBy("camis").agg(F.avg("gap").alias("mean_gap"))
    joined = per_camis.join(typical_gap, "camis", "left")
    gap = F.coalesce(F.col("mean_gap"), F.lit(365.0)).cast("double")
    return joined.select(
        "camis",
        F.col("last.inspection_date").alias("last_date"),
        F.col("last.score").alias("last_score"),
        F.coalesce(F.col("last.borough"), F.lit("UNKNOWN")).alias("borough_key"),
        F.col("last.score").cast("double").alias("prev_score"),
        "prev_mean",
        "prev_count",
        F.log1p("prev_count").alias("log_prev_count"),
        F.log1p(gap).alias("log_prev_gap"),
    )


def fit_score_model(violations: DataFrame):
    return _fit_scores(_scored_inspections(violations))


def _fit_scores(facts: DataFrame):
    """The fitted pipeline. Its stages each read the features, so these are stored first."""
    train = stored(_features_before(facts).where(~F.col("held_out")), "score_features")
    lr = LinearRegression(featuresCol="features", maxIter=50, regParam=0.1, elasticNetParam=0.0)
    return _pipeline(_HISTORY_FEATURES, "score", lr).fit(train)


def score_forecast(violations: DataFrame) -> DataFrame:
    """Predicted score of each establishment's next inspection, from its inspection history.

    ``violations`` should keep missing scores null; inspections without a score teach nothing.
    """
    facts = stored(_scored_inspections(violations), "scored_inspections")
    scored = _fit_scores(facts).transform(_next_features(facts))
    return scored.select(
        "camis",
        F.col("prev_count").cast("long").alias("n_inspections"),
        "last_date",
        F.col("last_score").cast("int").alias("last_score"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_score"),
    )
