"""Document quality rules: fixed limits first, robust multivariate outliers second.

The fixed limits reject texts that are too short or repeat themselves. All
other texts get a vector of transformed statistics. For each language and
source, a minimum-covariance-determinant (MCD) estimate describes the half of
the vectors that lies closest together, which junk cannot shift. A text whose
Mahalanobis distance from that estimate is too large is rejected. Where a language
has too few texts for an estimate, one over all languages judges them; as word
length depends on the language, it is taken relative to the language's median.

Everything runs as DataFrame expressions. The texts are read once; the MCD
iterations read only the stored statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm.tables import read_table, stored

WORD_GAP = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class OutlierSettings:
    """How outliers are found.

    min_group: rows that a language and source need for an estimate of their own;
    smaller sources of a language share one, and if even together they have fewer
    rows, the estimate over all languages judges them.
    steps: concentration steps of the MCD search.
    cutoff: largest squared distance that is kept. With four statistics, 60 is far
    outside what normal variation gives (chance under 1e-11).
    """

    min_group: int = 100
    steps: int = 2
    cutoff: float = 60.0


#: Transformed statistics: expression over the counts, and the least standard deviation assumed,
#: since most clean texts have exactly no symbols and no repeated lines.
FEATURES: dict[str, tuple[str, float]] = {
    "word_length": ("ln(word_chars / n_words)", 0.07),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "dup_lines": ("sqrt(n_dup_lines / n_lines)", 0.15),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.12),
}
_MEDIAN_CHI2 = 3.3567  # of four degrees of freedom
_INNER_CHI2 = 11.143  # 97.5 % of them lie below


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Number of words covered by three-word windows that the text holds twice or more."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])
    )

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return _let(
            ordered,
            lambda s: F.size(
                F.array_distinct(
                    F.flatten(
                        F.transform(
                            F.filter(
                                s,
                                lambda x, i: (F.get(s, i - 1)["h"].eqNullSafe(x["h"]))
                                | (F.get(s, i + 1)["h"].eqNullSafe(x["h"])),
                            ),
                            lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2),
                        )
                    )
                )
            ),
        )

    return F.when(F.size(words) < 4, 0).otherwise(
        _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    )


def text_statistics(docs: DataFrame, *keep: Column) -> DataFrame:
    """The ``keep`` columns and the counts of each whole text; a null text counts as empty.

    Words are runs without white space. n_symbols counts ``#*$%&|<>``; n_dup_lines counts
    lines that hold a word and equal an earlier line.
    """
    kept = [f"_{i}" for i in range(len(keep))]
    names = docs.select(*keep).columns
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = docs.select(
        *(c.alias(k) for c, k in zip(keep, kept)),
        F.filter(F.split(text, WORD_GAP), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
    )
    counts = parts.select(
        *kept,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return counts.withColumn("base_failed", failed).withColumnsRenamed(dict(zip(kept, names)))


def _distance(rows: DataFrame) -> DataFrame:
    """Adds ``d2``, the squared Mahalanobis distance, from the columns ``m_*`` (mean) and ``l_*_*`` (Cholesky factor)."""
    names = list(FEATURES)
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in names[:i]:
            rest -= F.col(f"l_{a}_{b}") * F.col(f"z_{b}")
        rows = rows.withColumn(f"z_{a}", rest / F.col(f"l_{a}_{a}"))
    return rows.withColumn("d2", sum((F.col(f"z_{a}") ** 2 for a in names), F.lit(0.0)))


def _estimate(rows: DataFrame, chosen: Column) -> DataFrame:
    """Mean and Cholesky factor of the covariance of the chosen rows of each group.

    The squared least deviations are added to the variances, which keeps every
    factor positive even where all chosen rows are equal.
    """
    names = list(FEATURES)
    pick = {a: F.when(chosen, F.col(a)) for a in names}
    aggregates = [F.avg(pick[a]).alias(f"m_{a}") for a in names]
    aggregates += [F.covar_pop(pick[a], pick[b]).alias(f"c_{a}_{b}") for i, a in enumerate(names) for b in names[: i + 1]]
    model = rows.groupBy("lang", "pool").agg(*aggregates)
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = F.col(f"c_{a}_{b}") + (FEATURES[a][1] ** 2 if a == b else 0.0)
            for c in names[:j]:
                rest -= F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}")
            model = model.withColumn(f"l_{a}_{b}", F.sqrt(rest) if a == b else rest / F.col(f"l_{b}_{b}"))
    return model.drop(*(x for x in model.columns if x.startswith("c_")))


def _with_model(rows: DataFrame, model: DataFrame) -> DataFrame:
    renamed = model.withColumnsRenamed({"lang": "_lang", "pool": "_pool"})
    on = rows["lang"].eqNullSafe(renamed["_lang"]) & rows["pool"].eqNullSafe(renamed["_pool"])
    return rows.join(renamed, on, "left").drop("_lang", "_pool")


def _vectors(stats: DataFrame) -> DataFrame:
    return stats.withColumns({name: F.when(~F.col("base_failed"), F.expr(x)) for name, (x, _) in FEATURES.items()})


def _pools(stats: DataFrame, settings: OutlierSettings) -> DataFrame:
    """Per language and source, the ``pool`` whose estimate judges it: the source itself or the shared one."""
    own = F.struct(F.lit(True).alias("own"), F.col("source").alias("name"))
    shared = F.struct(F.lit(False).alias("own"), F.lit(None).cast("string").alias("name"))
    sizes = stats.where(~F.col("base_failed")).groupBy("lang", "source").count()
    return sizes.select("lang", "source", F.when(F.col("count") >= settings.min_group, own).otherwise(shared).alias("pool"))


def _robust_estimate(rows: DataFrame, settings: OutlierSettings) -> DataFrame:
    """Robust estimate of each lang and pool, and its number of ``rows``.

    The search starts from medians. Each concentration step keeps the half of a
    group that is closest to the current estimate and estimates anew from it,
    which never raises the covariance determinant. A last step uses all rows
    within normal distance.
    """
    names = list(FEATURES)
    model = rows.groupBy("lang", "pool").agg(*(F.percentile_approx(a, 0.5).alias(f"m_{a}") for a in names))
    for i, a in enumerate(names):
        model = model.withColumns({f"l_{a}_{b}": F.lit(FEATURES[a][1] if a == b else 0.0) for b in names[: i + 1]})
    for step in range(settings.steps + 1):
        last = step == settings.steps
        near = _distance(_with_model(rows, stored(model)))
        half = stored(near.groupBy("lang", "pool").agg(F.percentile_approx("d2", 0.5).alias("half"), F.count("*").alias("rows")))
        limit = F.greatest("half", F.lit(1e-9)) * (_INNER_CHI2 / _MEDIAN_CHI2 if last else 1.0)
        if last:
            limit = F.greatest(limit, F.lit(_INNER_CHI2))
        model = _estimate(_with_model(near.drop(*(x for x in near.columns if x[:2] in ("m_", "l_", "z_"))), half), F.col("d2") <= limit)
    return _with_model(model, half).drop("half")


def _shared_estimate(rows: DataFrame, pools: DataFrame, settings: OutlierSettings) -> DataFrame:
    """The ``pools`` with the estimate over all languages, moved to the word length of their own."""
    typical = stored(rows.groupBy("lang").agg(F.percentile_approx("word_length", 0.5).alias("typical")))
    typical = typical.withColumnRenamed("lang", "_lang")
    moved = rows.join(F.broadcast(typical), rows["lang"].eqNullSafe(typical["_lang"]))
    moved = moved.withColumn("word_length", F.col("word_length") - F.col("typical"))
    everything = moved.withColumns({"lang": F.lit(None).cast("string"), "pool": F.lit(0)}).select("lang", "pool", *FEATURES)
    model = stored(_robust_estimate(everything, settings).drop("lang", "pool", "rows"))
    found = pools.join(typical, pools["lang"].eqNullSafe(typical["_lang"])).crossJoin(F.broadcast(model))
    return found.withColumn("m_word_length", F.col("m_word_length") + F.col("typical")).drop("_lang", "typical")


def fit_outliers(stats: DataFrame, settings: OutlierSettings = OutlierSettings()) -> DataFrame:
    """One row per language and source with its robust estimate; ``stats`` has lang, source and the counts."""
    pools = stored(_pools(stats, settings))
    keyed = pools.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    on = stats["lang"].eqNullSafe(keyed["_lang"]) & stats["source"].eqNullSafe(keyed["_source"])
    rows = _vectors(stats.where(~F.col("base_failed"))).join(keyed, on).select("lang", "pool", *FEATURES)
    sized = _robust_estimate(rows, settings).where(F.col("rows") >= settings.min_group).drop("rows")
    own = stored(_with_model(pools, sized).drop("pool"))
    small = own.where("m_word_length is null").select("lang", "source")
    if small.isEmpty():
        return own
    return stored(own.where("m_word_length is not null").unionByName(_shared_estimate(rows, small, settings)))


def judge(stats: DataFrame, model: DataFrame, settings: OutlierSettings = OutlierSettings()) -> DataFrame:
    """Adds ``distance`` (null where there is no estimate or a fixed limit failed) and ``kept``."""
    renamed = model.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    on = stats["lang"].eqNullSafe(renamed["_lang"]) & stats["source"].eqNullSafe(renamed["_source"])
    judged = _distance(_vectors(stats).join(renamed, on, "left"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("d2") <= settings.cutoff, F.lit(True))
    return judged.select(*stats.columns, F.sqrt("d2").alias("distance"), kept.alias("kept"))


def document_verdicts(docs: DataFrame, settings: OutlierSettings = OutlierSettings()) -> DataFrame:
    """One row per document: doc_id, its counts, base_failed, kept and its distance.

    Repeated rows are judged one by one; null languages and sources form groups
    of their own; an empty table gives no rows.
    """
    stats = stored(text_statistics(docs, F.col("doc_id"), F.col("lang"), F.col("source")))
    judged = judge(stats, fit_outliers(stats, settings), settings)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def keep_good(docs: DataFrame, settings: OutlierSettings = OutlierSettings()) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    doc = F.struct(*(docs[c] for c in docs.columns)).alias("doc")
    # Stored with the rows: a filter pushed below the statistics would compute them again for every word.
    stats = stored(text_statistics(docs, doc, F.col("lang"), F.col("source")), "statistics")
    model = fit_outliers(stats.drop("doc"), settings)
    return judge(stats, model, settings).where("kept").select("doc.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every document of the table ``documents``."""
    return document_verdicts(read_table(spark, folder, "documents"))
