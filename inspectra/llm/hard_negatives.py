"""Hard negatives for contrastive training.

For every anchor the closest rows of its own label are its positives. A hard negative
of a positive is a row of another label whose score lies within a window given by
the positive's score: close enough to teach something, not so close that it is
probably a wrong label.

Scores are inner products of integer vectors. Anchors and rows meet in tiles, which
are multiplied by Strassen's recursion with exact integers. Each tile keeps the few
best rows of each anchor, or of each window; these short lists of all tiles are
merged by rank.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspectra.llm.tables import stored
from inspectra.llm.vectors import finite_vectors, matrix

ROWS_PER_TILE = 16_384
ANCHORS_PER_TILE = 4_096
_ANCHORS_AT_ONCE = 128
_LABEL_GROUPS = 64
_SMALL = 32  # least side of a matrix that is still divided
_LEAST = np.iinfo(np.int64).min


@dataclass(frozen=True)
class HardNegativeSettings:
    """positives of each anchor, negatives of each positive, and the window of a negative's score in percent of the positive's."""

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90


def _plain_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    largest = [max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 1 << 53:  # every sum is exact in floating point, which is much faster
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices, with seven products of half the size in place of eight.

    Odd sides are padded with zeros. All additions are exact modulo 2**64, so the
    result is right whenever it fits into 64 bits.
    """
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= _SMALL:
        return _plain_product(a, b)
    a = np.pad(a, ((0, n % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, m % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1 = strassen_product(a11 + a22, b11 + b22)
    p2 = strassen_product(a21 + a22, b11)
    p3 = strassen_product(a11, b12 - b22)
    p4 = strassen_product(a22, b21 - b11)
    p5 = strassen_product(a11 + a12, b22)
    p6 = strassen_product(a21 - a11, b11 + b12)
    p7 = strassen_product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:n, :m]


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row; equal scores go to the first columns."""
    scores = np.where(allowed, scores, _LEAST)
    k = min(k, scores.shape[1])
    limit = np.partition(scores, -k, axis=1)[:, [-k]]
    above, equal = scores > limit, (scores == limit) & allowed
    return np.nonzero(above | equal & (np.cumsum(equal, 1) <= k - above.sum(1, keepdims=True)))


Found = list[tuple[np.ndarray, ...]]


def _tiles(rows: DataFrame, anchors: DataFrame, keys: list[str], found: Callable[..., Found], schema: str) -> DataFrame:
    """``found`` for every pair of an anchor and a row with equal ``keys``, in tiles of bounded size.

    A key that many rows share has several tiles.
    """
    count = F.count("*")
    sizes = rows.groupBy(*keys).agg(F.ceil(count / ROWS_PER_TILE).alias("parts"))
    sizes = sizes.join(anchors.groupBy(*keys).agg(F.ceil(count / ANCHORS_PER_TILE).alias("groups")), keys)
    sizes = F.broadcast(stored(sizes, "sizes"))  # a row for each vector length and group of labels

    def dealt(side: DataFrame, own: str, other: str, own_name: str, other_name: str) -> DataFrame:
        at = F.pmod(F.xxhash64("row"), F.col(own)).alias(own_name)
        met = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other_name)
        return side.join(sizes, keys).select(*(F.col(c).alias(c) for c in side.columns), at, met)

    left = dealt(rows, "parts", "groups", "part", "group").groupBy(*keys, "part", "group")
    right = dealt(anchors, "groups", "parts", "group", "part").groupBy(*keys, "part", "group")
    names = [x.split()[0] for x in schema.split(", ")]

    def tile(near: pa.Table, asked: pa.Table) -> pa.Table:
        out: Found = []
        if near.num_rows and asked.num_rows:
            near = near.sort_by([("vec_id", "ascending"), ("row", "ascending")])
            columns = matrix(near["v"]).T
            for start in range(0, asked.num_rows, _ANCHORS_AT_ONCE):
                some = asked.slice(start, _ANCHORS_AT_ONCE)
                out += found(strassen_product(matrix(some["v"]), columns), some, near)
        joined = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, np.int64)] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in joined], names)

    return left.cogroup(right).applyInArrow(tile, schema)


def mine(vectors: DataFrame, is_anchor: Column, settings: HardNegativeSettings = HardNegativeSettings()) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score for the anchors among ``vectors``.

    Takes the columns vec_id, embedding and label; components are multiplied by 256
    and rounded down. Rows without a label or a finite vector take no part, and
    vectors of another length never meet. Ties go to the smaller vec_id. Repeated
    rows are rows of their own. Anchors without positives, and positives whose window
    is empty, give no rows; so does an empty table.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    named = finite_vectors(vectors.where("label is not null")).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.xxhash64(F.col("label").cast("string")).alias("label"),
        whole.alias("v"),
        F.size("embedding").alias("width"),
        is_anchor.alias("is_anchor"),
        F.monotonically_increasing_id().alias("row"),
    )
    table = stored(named.withColumn("label_group", F.pmod("label", F.lit(_LABEL_GROUPS))), "vectors")
    rows, anchors = table.drop("is_anchor"), table.where("is_anchor").drop("is_anchor")

    def positives(scores: np.ndarray, asked: pa.Table, near: pa.Table) -> Found:
        row, label, other, ids = asked["row"].to_numpy(), asked["label"].to_numpy(), near["row"].to_numpy(), near["vec_id"].to_numpy()
        allowed = (label[:, None] == near["label"].to_numpy()) & (row[:, None] != other)
        i, j = _best(scores, allowed, settings.positives)
        return [(row[i], ids[j], other[j], scores[i, j])]

    close = _tiles(rows, anchors, ["width", "label_group"], positives, "row long, positive_id long, other long, positive_score long")
    place = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id", "other"))
    close = close.withColumn("place", place).where(F.col("place") <= settings.positives)
    listed = F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives")  # a few for each anchor
    complete = stored(anchors.join(close.groupBy("row").agg(listed), "row"), "anchors")

    def negatives(scores: np.ndarray, asked: pa.Table, near: pa.Table) -> Found:
        row, anchor, ids = asked["row"].to_numpy(), asked["vec_id"].to_numpy(), near["vec_id"].to_numpy()
        other_label = asked["label"].to_numpy()[:, None] != near["label"].to_numpy()
        own = asked["positives"].to_pylist()
        out: Found = []
        for n in range(max(map(len, own))):
            at = np.array([i for i, p in enumerate(own) if len(p) > n])
            positive, score = (np.array([own[i][n][x] for i in at.tolist()]) for x in ("positive_id", "positive_score"))
            low = np.array([-(-settings.low_percent * s // 100) for s in score.tolist()])
            high = np.array([settings.high_percent * s // 100 for s in score.tolist()])
            some = scores[at]
            i, j = _best(some, other_label[at] & (some >= low[:, None]) & (some <= high[:, None]), settings.negatives)
            out.append((row[at][i], anchor[at][i], np.full(len(i), n), positive[i], score[i], ids[j], some[i, j]))
        return out

    schema = "row long, anchor_id long, place long, positive_id long, positive_score long, negative_id long, negative_score long"
    hard = _tiles(rows, complete, ["width"], negatives, schema)
    rank = F.row_number().over(Window.partitionBy("row", "place").orderBy(F.desc("negative_score"), "negative_id"))
    best = hard.withColumn("rank", rank).where(F.col("rank") <= settings.negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
