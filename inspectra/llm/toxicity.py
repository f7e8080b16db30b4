"""Toxicity scores by weak supervision.

Word stems that occur far more often in texts labelled toxic form a lexicon, next to
a few common insults. The lexicon is split into many voters; pattern voters look at
how often and how densely it is hit. A generative model estimates from all
documents how often each voter fires in toxic and in other texts and how voters
correlate, and gives each combination of votes a posterior label. A linear
classifier learned on these posteriors scores every document.

Documents meet the models only as counts per combination of votes, so the models
cover all documents while what reaches the driver stays bounded.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm.tables import read_table, stored

#: Common insults, which vote even where there are no labels.
INSULTS = ["clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"]
_STEM_LENGTHS = (4, 5, 6, 7)
_DECISIVE = 0.8  # share of a stem's texts from which on one hit says much
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicitySettings:
    """min_share: share of a stem's texts that must be toxic; min_excess: standard deviations by which their
    number must exceed what chance gives; max_stems: size of the lexicon; voters: parts it is split into;
    threshold: least score called toxic."""

    min_share: float = 0.3
    min_excess: float = 7.0
    max_stems: int = 5000
    voters: int = 8
    threshold: float = 0.7


class Lexicon:
    """Finds the stems in a text, remembering about ``limit`` words."""

    def __init__(self, stems: dict[str, float], voters: int, limit: int = 900_000):
        self._share = stems
        self._voters, self._limit = voters, limit
        self._known: dict[str, tuple[int, bool] | None] = {}

    def _hit(self, stretch: str) -> tuple[int, bool] | None:
        """Voter of the clearest stem of a word, and whether that stem is decisive."""
        words = _WORD.findall(stretch)
        stems = {s for w in words for s in (w, *(w[:n] for n in _STEM_LENGTHS)) if s in self._share}
        if not stems:
            return None
        stem = max(stems, key=lambda s: (self._share[s], s))
        return crc32(stem.encode()) % self._voters, self._share[stem] >= _DECISIVE

    def votes(self, text: str) -> int:
        """Bits of the voters that fire, then the number of decisive and of other hits, up to 15 each."""
        known = self._known
        if len(known) > self._limit:
            known.clear()
        words = text.lower().split()
        known.update((w, self._hit(w)) for w in set(words).difference(known))
        hits = list(filter(None, map(known.__getitem__, words)))
        bits = 0
        for voter in {v for v, decisive in hits if decisive}:
            bits |= 1 << voter
        decisive = sum(d for _, d in hits)
        dense = 100 * len(hits) >= len(words) > 0
        return (bits | dense << self._voters) << 8 | min(decisive, 15) << 4 | min(len(hits) - decisive, 15)


def _features(votes: np.ndarray, voters: int) -> tuple[np.ndarray, np.ndarray]:
    """Binary votes, and the classifier's features, of each combination."""
    clear, weak = votes >> 4 & 15, votes & 15
    bits = (votes[:, None] >> 8 >> np.arange(voters + 1) & 1).astype(float)
    patterns = np.stack([clear >= 1, clear >= 2, weak >= 2, weak >= 3, weak >= 5], 1).astype(float)
    return np.hstack([bits, patterns]), np.hstack([bits, patterns, np.log1p(np.stack([clear, weak], 1))])


def label_model(votes: np.ndarray, count: np.ndarray, start: np.ndarray, steps: int = 10) -> np.ndarray:
    """Posterior chance of the toxic class for each row of binary votes, which ``count`` documents share.

    Both classes have own firing rates and share one covariance, so voters that
    repeat each other count less. ``start`` are first guesses of the posterior.
    """
    posterior = start
    for _ in range(steps):
        weight = [count * posterior, count * (1 - posterior)]
        prior = np.clip(weight[0].sum() / count.sum(), 1e-4, 1 - 1e-4)
        rates = [w @ votes / max(w.sum(), 1e-9) for w in weight]
        spread = sum((votes - r).T @ ((votes - r) * w[:, None]) for w, r in zip(weight, rates)) / count.sum()
        direction = np.linalg.solve(spread + 0.01 * np.eye(votes.shape[1]), rates[0] - rates[1])
        odds = (votes - (rates[0] + rates[1]) / 2) @ direction + np.log(prior / (1 - prior))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_linear(features: np.ndarray, label: np.ndarray, count: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the last one being the intercept."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(x.shape[1])
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (count * (label - chance)) - ridge @ weights
        curve = (x * (count * np.maximum(chance * (1 - chance), 1e-6))[:, None]).T @ x + ridge
        weights = weights + np.clip(np.linalg.solve(curve, slope), -3, 3)
    return weights


def learn_stems(texts: DataFrame, rate: float, settings: ToxicitySettings) -> dict[str, float]:
    """Stems that tell toxic texts (columns text, toxic) from others, with the share of their texts that is toxic.

    A stem is the beginning of a word, or a whole short word. ``rate`` is the share of all texts that is toxic.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter[str], Counter[str]] = Counter(), Counter()

        def flush() -> pa.RecordBatch:
            stems = list(counts[0].keys() | counts[1].keys())
            columns = [pa.array(stems, pa.string()), *(pa.array([counts[i][s] for s in stems], pa.int64()) for i in (1, 0))]
            for c in counts:
                c.clear()
            return pa.RecordBatch.from_arrays(columns, ["stem", "toxic", "other"])

        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                words = set(_WORD.findall(text.as_py().lower()))
                short = {w for w in words if len(w) < _STEM_LENGTHS[0]}
                counts[toxic].update(short.union(w[:n] for w in words for n in _STEM_LENGTHS if len(w) >= n))
                if len(counts[0]) + len(counts[1]) > 1_000_000:
                    yield flush()
        yield flush()

    counted = texts.select("text", "toxic").mapInArrow(count, "stem string, toxic long, other long")
    sums = counted.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    texts_with = F.col("toxic") + F.col("other")
    excess = (F.col("toxic") - rate * texts_with) / F.sqrt(rate * (1 - rate) * texts_with)
    clear = (excess >= settings.min_excess) & (F.col("toxic") >= settings.min_share * texts_with)
    best = sums.where(clear).orderBy(F.desc(excess), "stem").limit(settings.max_stems)
    return {r.stem: r.toxic / (r.toxic + r.other) for r in best.collect()}


def score_documents(docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted.

    Labels are learned only from documents that are not held out, a third of all by
    the checksum of their id. A null text counts as empty, a null doc_id is held out;
    rows without a clear label are not learned from. Repeated rows repeat.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))
    known = labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").alias("toxic"))
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text")
    to_learn = narrow.where("not held_out and text is not null").withColumn("key", F.xxhash64("text"))
    # Equal texts count once. They are found by their hashes, so the texts themselves are shuffled only once.
    one = to_learn.select("doc_id", "key").join(known, F.col("doc_id") == F.col("_id")).groupBy("key")
    one = stored(one.agg(F.min_by(F.struct("doc_id", "toxic"), "doc_id").alias("x")).select("key", "x.*"), "labelled")
    rate = one.agg(F.avg("toxic")).first()[0] or 0.5
    learned = to_learn.join(one.hint("merge"), ["doc_id", "key"]).select("text", F.col("toxic").cast("int").alias("toxic"))
    stems = dict.fromkeys(INSULTS, 1.0) | learn_stems(learned, rate, settings)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(stems, settings.voters)
        for batch in batches:
            votes = pa.array([lexicon.votes(t.as_py() or "") for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], votes], ["doc_id", "held_out", "votes"])

    voted = stored(narrow.mapInArrow(vote, "doc_id long, held_out boolean, votes long"), "votes")
    counts = voted.groupBy("votes").count().toPandas()  # at most one row per combination of votes
    seen = voted.where("not held_out").join(known, F.col("doc_id") == F.col("_id")).groupBy("votes")
    seen = seen.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("labelled")).toPandas()
    table = counts.merge(seen, on="votes", how="left").fillna(0).sort_values("votes")
    votes, count = table["votes"].to_numpy(np.int64), table["count"].to_numpy(float)
    if not len(votes):
        return voted.select("doc_id", "held_out", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    binary, features = _features(votes, settings.voters)
    guess = np.where((votes >> 4 & 15) >= 1, 0.9, 0.05)
    start = (table["toxic"].to_numpy(float) + 2 * guess) / (table["labelled"].to_numpy(float) + 2)
    weights = fit_linear(features, label_model(binary, count, start), count)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _features(batch.column("votes").to_numpy(), settings.voters)[1]
            chance = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
            new = [pa.array(chance), pa.array((chance >= settings.threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *new], ["doc_id", "held_out", "score", "predicted"])

    return voted.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the table ``documents``, learned from ``labels``."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
