"""Empirical-Bayes shrinkage of small-group shares with a beta-binomial prior.

Small tracts give extreme shares. Each tract's worsened count ``n`` out of
``total`` is modelled as beta-binomial with prior Beta(a, b); a and b are
fitted by maximum likelihood and every share is replaced by its posterior
mean ``(n + a) / (total + a + b)``.

The log-likelihood only depends on how many groups share each (total, n)
pair:

    LL(a, b) = sum over pairs of count * [lnG(n + a) - lnG(a) + lnG(total - n + b) - lnG(b)
                                          - lnG(total + a + b) + lnG(a + b)]

Spark counts the pairs with one distributed aggregation; the result has at
most one row per group, whatever the data volume. Only that summary reaches
the Spark driver, where the two-parameter fit runs with numpy.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions.expressions import proportion
from inspectra.session import ensure_checkpoint_dir

_LOG10_S_GRID = np.linspace(-3.0, 8.0, 221)

# Lanczos approximation of the gamma function, g = 7 with nine coefficients.
_LANCZOS_G = 7.0
_LANCZOS = np.array(
    [
        0.99999999999980993,
        676.5203681218851,
        -1259.1392167224028,
        771.32342877765313,
        -176.61502916214059,
        12.507343278686905,
        -0.13857109526572012,
        9.9843695780195716e-6,
        1.5056327351493116e-7,
    ]
)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function for positive arrays (reflection below one half)."""
    x = np.asarray(x, dtype=float)
    small = x < 0.5
    z = np.where(small, 1.0 - x, x) - 1.0
    series = _LANCZOS[0] + sum(_LANCZOS[i] / (z + i) for i in range(1, len(_LANCZOS)))
    t = z + _LANCZOS_G + 0.5
    big = 0.5 * math.log(2.0 * math.pi) + (z + 0.5) * np.log(t) - t + np.log(series)
    reflected = np.log(math.pi / np.abs(np.sin(math.pi * x))) - big
    return np.where(small, reflected, big)


def pair_counts(groups: DataFrame, n_col: str = "n", total_col: str = "total") -> DataFrame:
    """Number of groups per distinct (total, n) pair."""
    return groups.groupBy(F.col(total_col).alias("t"), F.col(n_col).alias("n")).agg(F.count(F.lit(1)).alias("c"))


def _log_likelihood(a: float, b: float, t: np.ndarray, n: np.ndarray, c: np.ndarray) -> float:
    terms = (
        log_gamma(n + a)
        - log_gamma(np.full_like(n, a))
        + log_gamma(t - n + b)
        - log_gamma(np.full_like(n, b))
        - log_gamma(t + a + b)
        + log_gamma(np.full_like(n, a + b))
    )
    return float(np.dot(c, terms))


def _golden_max(f, lo: float, hi: float, iters: int = 80) -> tuple[float, float]:
    g = (math.sqrt(5.0) - 1.0) / 2.0
    x1, x2 = hi - g * (hi - lo), lo + g * (hi - lo)
    f1, f2 = f(x1), f(x2)
    for _ in range(iters):
        if f1 < f2:
            lo, x1, f1 = x1, x2, f2
            x2 = lo + g * (hi - lo)
            f2 = f(x2)
        else:
            hi, x2, f2 = x2, x1, f1
            x1 = hi - g * (hi - lo)
            f1 = f(x1)
    x = (lo + hi) / 2.0
    return x, f(x)


def fit_beta_binomial(t: np.ndarray, n: np.ndarray, c: np.ndarray) -> tuple[float, float] | None:
    """Maximum-likelihood (a, b) from (total, n, count) pairs.

    None when the likelihood keeps rising as a + b grows without bound, or
    when no group has a hit or no group has a miss.
    """
    if np.dot(c, n) == 0 or np.dot(c, t - n) == 0:
        return None
    p = np.dot(c, n) / np.dot(c, t)
    # Tarone's score for overdispersion at a + b = infinity: not positive means
    # the likelihood rises toward the binomial limit.
    tarone = np.dot(c, (n - t * p) ** 2) / (p * (1.0 - p)) - np.dot(c, t)
    if tarone <= 0:
        return None
    binomial_limit = float(np.dot(c, n * math.log(p) + (t - n) * math.log(1.0 - p)))

    def best_mu(s: float) -> tuple[float, float]:
        def ll_logit(z: float) -> float:
            mu = 1.0 / (1.0 + math.exp(-z))
            return _log_likelihood(mu * s, (1.0 - mu) * s, t, n, c)

        z, ll = _golden_max(ll_logit, -30.0, 30.0)
        return 1.0 / (1.0 + math.exp(-z)), ll

    profile = [best_mu(10.0**x)[1] for x in _LOG10_S_GRID]
    i = int(np.argmax(profile))
    if i == len(_LOG10_S_GRID) - 1:
        return None
    lo = _LOG10_S_GRID[max(i - 1, 0)]
    hi = _LOG10_S_GRID[min(i + 1, len(_LOG10_S_GRID) - 1)]
    x, _ = _golden_max(lambda v: best_mu(10.0**v)[1], lo, hi)
    s = 10.0**x
    mu, best = best_mu(s)
    if best <= binomial_limit + 1e-9 * abs(binomial_limit):
        return None
    return mu * s, (1.0 - mu) * s


def shrunk_rates(groups: DataFrame, key: str, n_col: str = "n", total_col: str = "total") -> DataFrame:
    """Raw and shrunk shares per group, with the fitted prior (a, b) on every row.

    The per-group table is read twice (fit, then shares), so it is pinned once
    with a reliable checkpoint instead of recomputing its whole lineage.
    """
    ensure_checkpoint_dir(groups.sparkSession)
    groups = groups.checkpoint(eager=True)
    summary = pair_counts(groups, n_col, total_col).where(F.col("t") > 0).collect()
    t = np.array([r["t"] for r in summary], dtype=float)
    n = np.array([r["n"] for r in summary], dtype=float)
    c = np.array([r["c"] for r in summary], dtype=float)
    fit = fit_beta_binomial(t, n, c) if len(t) else None
    base = groups.select(
        F.col(key),
        F.col(total_col).cast("long").alias("total"),
        F.col(n_col).cast("long").alias("n"),
        proportion(n_col, total_col).alias("raw_share"),
    )
    if fit is None:
        # One row per group: the window spans a table the number of groups bounds.
        whole = Window.partitionBy()
        pooled = F.sum("n").over(whole) / F.sum("total").over(whole)
        return base.select(
            "*",
            pooled.cast("double").alias("shrunk_share"),
            F.lit(None).cast("double").alias("a"),
            F.lit(None).cast("double").alias("b"),
        )
    a, b = fit
    shrunk = (F.col("n") + F.lit(a)) / (F.col("total") + F.lit(a + b))
    return base.select("*", shrunk.alias("shrunk_share"), F.lit(a).alias("a"), F.lit(b).alias("b"))

