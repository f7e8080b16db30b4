"""Which traits go with repeating a first critical violation: a logistic model fitted in Spark.

Establishments with equal traits are counted together first. Each Newton step is one
aggregation of that table into the gradient and the information matrix, whose size
depends on the number of traits only; the small linear system is solved locally.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspectra.operators import history
from inspectra.operators.followup import scored_visits

TRAITS = ("first_score", "n_initial", "log_inspections")
_STEPS = 40
_SCHEMA = "term string, coefficient double, std_error double, odds_ratio double"


def repeat_observations(violations: DataFrame, export: DataFrame) -> DataFrame:
    """One row per cohort establishment with a known borough and first score: traits and whether it repeated."""
    hist = history.cohort_histories(violations)
    counted = hist.withColumn("n_inspections", F.count(F.lit(1)).over(Window.partitionBy("camis")))
    first = counted.where("inspection_date = first_date and borough != '0'").select(
        "camis",
        F.col("first_date").alias("day"),
        "borough",
        F.col("n_initial").cast("double").alias("n_initial"),
        F.log(F.col("n_inspections").cast("double")).alias("log_inspections"),
        (F.col("total_matches") > F.col("n_initial")).cast("int").alias("repeated"),
    )
    scores = scored_visits(export.withColumn("camis", F.trim("camis"))).select("camis", "day", "score")
    return first.join(scores, ["camis", "day"]).select(
        "camis", "borough", F.col("score").cast("double").alias("first_score"), "n_initial", "log_inspections", "repeated"
    )


def fit_logistic(rows: DataFrame, features: list[Column], label: str, weight: str) -> tuple[np.ndarray, np.ndarray] | None:
    """Maximum-likelihood coefficients and their covariance; None if there is no unique finite maximum.

    ``label`` is the number of positive cases among the ``weight`` cases of a row.
    Where the traits tell all positive cases from the others, each step moves
    on by about the same length and none is ever small; where they
    depend on each other, the information matrix cannot be inverted.
    """
    n = len(features)
    x = rows.select(F.array(*features).alias("x"), F.col(label).alias("y"), F.col(weight).alias("w"))
    at = np.zeros(n)
    for _ in range(_STEPS):
        odds = sum((F.col("x")[i] * float(b) for i, b in enumerate(at)), F.lit(0.0))
        chance = x.withColumn("p", 1 / (1 + F.exp(-odds)))
        slopes = [F.sum(F.col("x")[i] * (F.col("y") - F.col("w") * F.col("p"))) for i in range(n)]
        curve = F.col("w") * F.col("p") * (1 - F.col("p"))
        curves = [F.sum(F.col("x")[i] * F.col("x")[j] * curve) for i in range(n) for j in range(i + 1)]
        sums = np.array(chance.agg(*slopes, *curves).first(), float)
        information = np.zeros((n, n))
        information[np.tril_indices(n)] = sums[n:]
        information += np.tril(information, -1).T
        if not np.isfinite(sums).all() or np.linalg.cond(information) > 1e11:
            return None
        step = np.linalg.solve(information, sums[:n])
        if np.abs(step).max() < 1e-9:
            return at, np.linalg.inv(information)
        at = at + step * min(1.0, 5 / np.abs(step).max())
    return None


def repeat_odds(observations: DataFrame) -> DataFrame:
    """Coefficient, standard error and odds ratio of each trait; all null if the model has no unique finite maximum.

    Boroughs are compared with the one that has most establishments.
    """
    spark = observations.sparkSession
    cases = observations.groupBy("borough", *TRAITS).agg(F.sum("repeated").alias("y"), F.count(F.lit(1)).alias("n")).cache()
    try:
        sizes = cases.groupBy("borough").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "borough").collect()
        others = sorted(r["borough"] for r in sizes[1:])
        terms = ["intercept", *(f"borough={b}" for b in others), *TRAITS]
        total = F.sum("n")
        means = [(F.sum(F.col(t) * F.col("n")) / total) for t in TRAITS]
        squares = [(F.sum(F.col(t) * F.col(t) * F.col("n")) / total) for t in TRAITS]
        sums = cases.agg(*means, *squares).first()
        fitted = None
        if sizes:
            mean = np.array(sums[: len(TRAITS)], float)
            scale = np.sqrt(np.maximum(np.array(sums[len(TRAITS) :], float) - mean**2, 0))
            scale[scale == 0] = 1  # a constant trait cannot be told from the intercept
            scaled = [(F.col(t) - float(m)) / float(s) for t, m, s in zip(TRAITS, mean, scale)]
            own = [(F.col("borough") == b).cast("double") for b in others]
            fitted = fit_logistic(cases, [F.lit(1.0), *own, *scaled], "y", "n")
    finally:
        cases.unpersist()
    if fitted is None:
        return spark.createDataFrame([(t, None, None, None) for t in terms], _SCHEMA)
    back = np.eye(len(terms))  # from scaled traits to the traits themselves
    for i, (m, s) in enumerate(zip(mean, scale), 1 + len(others)):
        back[i, i], back[0, i] = 1 / s, -m / s
    coefficient = back @ fitted[0]
    error = np.sqrt(np.diag(back @ fitted[1] @ back.T))
    rows = zip(terms, coefficient.tolist(), error.tolist(), np.exp(coefficient).tolist())
    return spark.createDataFrame(list(rows), _SCHEMA)
