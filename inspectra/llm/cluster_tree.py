"""Approximate nearest neighbours by a hierarchical k-means tree.

The vectors nearest to a query are those with the largest inner product. One more
component, which brings all vectors to the same length, turns that into the
smallest distance, so k-means clusters suit vectors of any length.

A tree of clusters is fitted on a bounded sample; every row then goes to the leaf it
is nearest to. A query goes through the tree best bin first: a priority queue
always opens the nearest cluster not yet seen. How many leaves it visits is
calibrated: for some queries the true neighbours are found by comparing all rows,
and visits are widened until these queries find the wanted share of them.

Rows meet queries in blocks of bounded size. A leaf with very many rows covers
several blocks, and copies of one vector beyond those that can rank are left out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inspectra.llm.tables import read_table, stored
from inspectra.llm.vectors import finite_vectors, matrix

ROWS_PER_BLOCK = 32_768
QUERIES_PER_GROUP = 16_384
_AT_ONCE = 64  # queries that a block compares together


@dataclass(frozen=True)
class ClusterTreeSettings:
    """sample_rows: rows the tree is fitted on; rows_per_leaf and max_leaves: size of the tree; recall: share of the
    true neighbours that ``calibration_queries`` queries must find."""

    sample_rows: int = 32_768
    rows_per_leaf: int = 100
    max_leaves: int = 1024
    branches: int = 8
    recall: float = 0.95
    calibration_queries: int = 256


def _nearest(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((centers**2).sum(1) / 2 - x @ centers.T).argmin(1)


def _split(x: np.ndarray, parts: int, rng: np.random.Generator, steps: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centers of k-means clusters and the cluster of each row; clusters without rows are left out."""
    centers = x[rng.choice(len(x), min(parts, len(x)), replace=False)]
    for _ in range(steps):
        used, of = np.unique(_nearest(x, centers), return_inverse=True)
        sums = np.zeros((len(used), x.shape[1]))
        np.add.at(sums, of, x)
        centers = sums / np.bincount(of)[:, None]
    used, of = np.unique(_nearest(x, centers), return_inverse=True)
    return centers[used], of


class ClusterTree:
    """Clusters of clusters, down to leaves with about ``leaf_rows`` of the sample's rows."""

    def __init__(self, sample: np.ndarray, leaf_rows: float, branches: int, longest: float):
        self._longest = longest
        x = self._even(sample)
        rng = np.random.default_rng(11)
        centers, self._children, self._leaf = [x.mean(0) if len(x) else np.zeros(sample.shape[1] + 1)], [[]], [-1]
        self.leaves, todo = 0, [(0, x)]
        while todo:
            node, rows = todo.pop()
            found, of = _split(rows, branches, rng) if len(rows) > leaf_rows else (rows[:1], None)
            if len(found) <= 1:
                self._leaf[node], self.leaves = self.leaves, self.leaves + 1
                continue
            for i, center in enumerate(found):
                self._children[node].append(len(centers))
                todo.append((len(centers), rows[of == i]))
                centers.append(center)
                self._children.append([])
                self._leaf.append(-1)
        self._centers = np.stack(centers)

    def _even(self, x: np.ndarray) -> np.ndarray:
        """The vectors with one more component, which gives all of them the length of the longest one."""
        return np.hstack([x, np.sqrt(np.maximum(self._longest - (x**2).sum(1), 0))[:, None]])

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row: from the root on, always the nearest cluster."""
        x, found = self._even(x), np.empty(len(x), np.int64)
        todo = [(0, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if self._leaf[node] >= 0:
                found[rows] = self._leaf[node]
                continue
            below = self._children[node]
            to = _nearest(x[rows], self._centers[below])
            todo += [(child, rows[to == i]) for i, child in enumerate(below) if (to == i).any()]
        return found

    def visits(self, queries: np.ndarray) -> Iterator[Iterator[int]]:
        """For each query the leaves, best bin first."""
        far = (self._centers**2).sum(1) / 2 - queries @ self._centers[:, :-1].T
        return (self._best_first(row) for row in far.tolist())

    def _best_first(self, distance: list[float]) -> Iterator[int]:
        queue = [(distance[0], 0)]
        while queue:
            node = heappop(queue)[1]
            if self._leaf[node] >= 0:
                yield self._leaf[node]
            for child in self._children[node]:
                heappush(queue, (distance[child], child))


def _best_rows(scores: np.ndarray, k: int, slack: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of all scores that reach the k-th highest one of their row, less ``slack``."""
    k = min(k, scores.shape[1])
    limit = np.partition(scores, -k, axis=1)[:, -k] - slack
    return np.nonzero((scores >= limit[:, None]) & (scores > -np.inf))


def _leaf_visits(index: DataFrame, asked: pa.Table, trees: dict[int, ClusterTree], k: int, recall: float) -> int:
    """How many leaves each of the ``asked`` queries must visit so that together they find this share of their neighbours."""
    by_width: dict[int, list[int]] = defaultdict(list)
    for i, width in enumerate(asked["width"].to_pylist()):
        by_width[width].append(i)
    own = asked["row"].to_numpy()
    groups = {w: (np.array(at), matrix(asked["v"].take(pa.array(at)))) for w, at in by_width.items()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in set(widths.tolist()) & set(groups):
                at, queries = groups[width]
                rows = batch.filter(pa.array(widths == width))
                scores = queries @ matrix(rows.column("v")).T
                scores[own[at][:, None] == rows.column("row").to_numpy()[None, :]] = -np.inf
                q, x = _best_rows(scores, k, np.zeros(len(at)))
                columns = [pa.array(at[q]), pa.array(scores[q, x]), rows.column("leaf").take(pa.array(x))]
                yield pa.RecordBatch.from_arrays(columns, ["query", "score", "leaf"])

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    near = index.mapInArrow(compare, "query long, score double, leaf long").withColumn("n", F.row_number().over(best))
    found = near.where(F.col("n") <= k).select("query", "leaf").toPandas()  # k rows for each calibration query
    needed = []
    for width, (at, queries) in groups.items():
        for i, leaves in zip(at.tolist(), trees[width].visits(queries)):
            place = {leaf: n for n, leaf in enumerate(leaves, 1)}
            needed += [place[leaf] for leaf in found["leaf"][found["query"] == i]]
    return sorted(needed)[ceil(recall * len(needed)) - 1] if needed else 1


def search(vectors: DataFrame, is_query: Column, k: int = 20, settings: ClusterTreeSettings = ClusterTreeSettings()) -> DataFrame:
    """For each query row about its ``k`` highest inner products with other rows: query_id, rank, vec_id, score.

    Takes the columns vec_id and embedding. Ties go to the smaller vec_id. Vectors
    that are null, empty, zero or not finite take no part, and vectors of another
    length never meet. A repeated query row is a query of its own and may find its
    repetitions. A query gets fewer rows only if there are fewer. An empty table
    gives an empty result.
    """
    v = F.transform("embedding", lambda x: x.cast("double"))
    named = finite_vectors(vectors).select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v"), is_query.alias("asked"))
    named = named.where(F.exists("v", lambda x: x != 0))
    table = stored(named.select("*", F.monotonically_increasing_id().alias("row"), F.size("v").alias("width")), "vectors")
    copy = F.row_number().over(Window.partitionBy("v").orderBy("vec_id", "row"))
    rows = stored(table.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"), "rows")
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    kinds = rows.groupBy("width").agg(F.count("*").alias("n"), F.max(length).alias("longest")).collect()  # a row per vector length
    total = sum(r.n for r in kinds)
    sample = rows.where(F.pmod(F.xxhash64("row"), F.lit(max(total, 1))) < settings.sample_rows).orderBy("row").toArrow()
    leaf_rows = max(settings.rows_per_leaf, total / settings.max_leaves) * min(1, settings.sample_rows / max(total, 1))
    trees, first_leaf, leaves = {}, {}, 0
    for kind in kinds:
        own = sample.filter(pa.array(sample["width"].to_numpy() == kind.width))
        x = matrix(own["v"]) if own.num_rows else np.zeros((0, kind.width))
        trees[kind.width] = ClusterTree(x, leaf_rows, settings.branches, kind.longest)
        first_leaf[kind.width], leaves = leaves, leaves + trees[kind.width].leaves

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in set(widths.tolist()):
                part = batch.filter(pa.array(widths == width)).select(["row", "vec_id", "width", "v"])
                leaf = trees[width].leaf_of(matrix(part.column("v")))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(leaf)], [*part.schema.names, "leaf"])

    index = stored(rows.mapInArrow(place, "row long, vec_id long, width int, v array<double>, leaf long"), "leaves")
    queries = table.where("asked").select("row", "vec_id", "width", "v")
    some = queries.orderBy(F.xxhash64("row")).limit(settings.calibration_queries).toArrow()
    visits = _leaf_visits(index, some, trees, k, settings.recall)

    sizes = {(r.width, r.leaf): r["count"] for r in index.groupBy("width", "leaf").count().collect()}  # a row per leaf
    blocks, before = {}, 0
    for leaf, n in sorted(sizes.items()):
        blocks[leaf] = (before // ROWS_PER_BLOCK, (before + n - 1) // ROWS_PER_BLOCK)
        before += n

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each block that holds leaves a query visits."""
        for batch in batches:
            widths, out = batch.column("width").to_numpy(), []
            for width in set(widths.tolist()):
                at = np.flatnonzero(widths == width)
                for i, order in zip(at.tolist(), trees[width].visits(matrix(batch.column("v").take(pa.array(at))))):
                    wanted, seen = defaultdict(list), 0
                    for n, leaf in enumerate(order):
                        if n >= visits and seen > k:
                            break
                        if n_rows := sizes.get((width, leaf)):
                            seen += n_rows
                            first, last = blocks[width, leaf]
                            for block in range(first, last + 1):
                                wanted[block].append(leaf)
                    out += [(i, block, some_leaves) for block, some_leaves in wanted.items()]
            at, block, wanted = zip(*out) if out else ([], [], [])
            chosen = [batch.column(c).take(pa.array(at, pa.int64())) for c in ("row", "vec_id", "width", "v")]
            new = [pa.array(block, pa.int64()), pa.array(wanted, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*chosen, *new], ["row", "vec_id", "width", "v", "block", "leaves"])

    def best(near: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if near.num_rows and asked.num_rows:
            near = near.sort_by("leaf")
            x, ids, leaf = matrix(near["v"]), near["vec_id"].to_numpy(), near["leaf"].to_numpy()
            places = {row: i for i, row in enumerate(near["row"].to_pylist())}
            longest = np.sqrt((x**2).sum(1).max())
            for start in range(0, asked.num_rows, _AT_ONCE):
                part = asked.slice(start, _AT_ONCE)
                q, rows_of = matrix(part["v"]), part["row"].to_numpy()
                guests = defaultdict(list)
                for i, wanted in enumerate(part["leaves"].to_pylist()):
                    for one in wanted:
                        guests[one].append(i)
                scores = np.full((len(q), len(x)), -np.inf)
                for one, who in guests.items():
                    a, b = np.searchsorted(leaf, [one, one + 1])
                    scores[who, a:b] = q[who] @ x[a:b].T
                for i, row in enumerate(rows_of.tolist()):
                    if row in places:
                        scores[i, places[row]] = -np.inf
                slack = 1e-12 * longest * np.sqrt((q**2).sum(1))  # more than rounding can change
                i, j = _best_rows(scores, k, slack)
                exact = (q[i] * x[j]).sum(1)  # the same sum for equal vectors, wherever they stand
                order = np.lexsort((ids[j], -exact, i))
                i, j, exact = i[order], j[order], exact[order]
                top = np.arange(len(i)) - np.searchsorted(i, i) < k
                out.append((rows_of[i[top]], part["vec_id"].to_numpy()[i[top]], ids[j[top]], exact[top]))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0)] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c).cast(t) for c, t in zip(columns, kinds)], ["row", "query_id", "vec_id", "score"])

    layout = vectors.sparkSession.createDataFrame([(*leaf, *ends) for leaf, ends in blocks.items()], "width int, leaf long, first long, last long")
    groups = -(-queries.count() // QUERIES_PER_GROUP) or 1
    spread = F.col("first") + F.pmod(F.xxhash64("row"), F.col("last") - F.col("first") + 1)
    copies = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    left = index.join(F.broadcast(layout), ["width", "leaf"]).select("row", "vec_id", "width", "v", "leaf", spread.alias("block"), copies)
    routed = queries.mapInArrow(route, "row long, vec_id long, width int, v array<double>, block long, leaves array<long>")
    right = routed.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int"))
    keys = ["width", "block", "group"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(best, "row long, query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 rows of the table ``embeddings`` closest to every twentieth vector."""
    return search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
