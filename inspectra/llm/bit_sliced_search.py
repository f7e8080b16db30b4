"""Exact top-k inner-product search on a bit-sliced index.

Vectors are rounded down to integers. A block of rows keeps, for each component,
bitmaps of the leading bits of its values: bit i of a bitmap belongs to row i. A
query's weighted sum over the components is added up with bitmap arithmetic for
all rows of a block at once, which gives the sum as bitmaps again. Reading them
from the most significant one downward finds the k-th largest sum. Rows whose sum
is close enough to it, given the bits left out, are scored exactly.

Queries and rows meet in blocks of bounded size, whatever the table's size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inspectra.llm.tables import read_table, stored

ROWS_PER_BLOCK = 32_768
QUERIES_PER_BLOCK = 512
_LEVEL_BITS = 6


def _added(bitmaps: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Binary digits of the sum of bitmaps, where list t holds stacks of bitmaps that count 2**t."""
    digits = []
    t = 0
    while t < len(bitmaps):
        parts = [x for x in bitmaps[t] if len(x)]
        stack = np.concatenate(parts) if parts else None
        carries = []
        while stack is not None and len(stack) > 1:
            n = len(stack) // 3
            if n:
                a, b, c = stack[:n], stack[n : 2 * n], stack[2 * n : 3 * n]
                half = a ^ b
                carries.append((a & b) | (half & c))
                stack = np.concatenate([half ^ c, stack[3 * n :]])
            else:
                carries.append(stack[:1] & stack[1:])
                stack = stack[:1] ^ stack[1:]
        if carries:
            if t + 1 == len(bitmaps):
                bitmaps.append([])
            bitmaps[t + 1] += carries
        digits.append(stack[0] if stack is not None else None)
        t += 1
    return digits


class BitSlicedBlock:
    """The index of one block of integer vectors."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self._least = values.min(0)
        spread = int((values.max(0) - self._least).max())
        self._shift = max(0, spread.bit_length() - _LEVEL_BITS)
        levels = (values - self._least) >> self._shift
        self._bits = max(1, int(levels.max()).bit_length())
        padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.uint8)
        padded[: len(values)] = levels
        columns = np.ascontiguousarray(padded.T)
        planes = [np.packbits(columns >> j & 1, axis=1, bitorder="little").view("<u8") for j in range(self._bits)]
        self._slices = np.stack(planes, 1)  # component, bit, word
        self._all = np.packbits(np.arange(len(padded)) < len(values), bitorder="little").view("<u8")

    def candidates(self, query: np.ndarray, k: int, own: int | None) -> np.ndarray:
        """Row numbers that hold the k best rows, the row ``own`` left out."""
        rows = self._all.copy()
        if own is not None:
            rows[own >> 6] &= ~np.uint64(1 << (own & 63))
        weight = np.abs(query)
        signed = np.where((query < 0)[:, None, None], ~self._slices, self._slices)
        size = int(weight.max()).bit_length()
        stacks: list[list[np.ndarray]] = [[] for _ in range(size + self._bits)]
        for b in range(size):
            used = signed[weight >> b & 1 == 1]
            for j in range(self._bits):
                stacks[b + j].append(used[:, j])
        digits = _added(stacks)

        def chosen(limit: int) -> np.ndarray:
            """Rows whose sum is at least ``limit``."""
            above, equal = np.zeros_like(rows), rows
            for t in range(len(digits) - 1, -1, -1):
                ones = digits[t] if digits[t] is not None else np.zeros_like(rows)
                if limit >> t & 1:
                    equal = equal & ones
                else:
                    above = above | (equal & ones)
                    equal = equal & ~ones
            return above | equal

        kth, sure, open_rows = 0, 0, rows
        for t in range(len(digits) - 1, -1, -1):
            ones = open_rows & digits[t] if digits[t] is not None else np.zeros_like(rows)
            n = int(np.bitwise_count(ones).sum())
            if sure + n >= k:
                kth, open_rows = kth | 1 << t, ones
            else:
                sure, open_rows = sure + n, open_rows & ~ones
        slack = math.ceil(((1 << self._shift) - 1) * int(weight.sum()) / (1 << self._shift))
        found = chosen(max(0, kth - slack))
        return np.flatnonzero(np.unpackbits(found.view(np.uint8), bitorder="little"))


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and ``v``, the components times ``scale`` rounded down, of vectors with finite components only."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    whole = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", lambda x: F.coalesce(finite(x), F.lit(False)))
    value = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(whole).select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("v"))


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query row its ``k`` highest inner products with other rows: query_id, rank, vec_id, score.

    Ties go to the smaller vec_id. Vectors of another length never meet. Each
    repeated query row is a query of its own and may find its repetitions.
    """
    table = stored(vectors.select("*", F.monotonically_increasing_id().alias("row"), F.size("v").alias("width")), "vectors")
    queries = table.where(is_query)
    n_blocks, n_groups = -(-table.count() // ROWS_PER_BLOCK) or 1, -(-queries.count() // QUERIES_PER_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        met = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return rows.select("*", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int").alias(own), met)

    def best(index: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if index.num_rows and asked.num_rows:
            values, wanted = (
                t["v"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (index, asked)
            )
            block, ids = BitSlicedBlock(values), index["vec_id"].to_numpy()
            places = {row: i for i, row in enumerate(index["row"].to_pylist())}
            for row, query_id, query in zip(asked["row"].to_pylist(), asked["vec_id"].to_pylist(), wanted):
                near = block.candidates(query, k, places.get(row))
                score = values[near] @ query
                top = np.lexsort((ids[near], -score))[:k]
                out.append((np.full(len(top), row), np.full(len(top), query_id), ids[near][top], score[top]))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, np.int64)] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["row", "query_id", "vec_id", "score"])

    keys = ["width", "block", "asked"]
    left = dealt(table, "block", n_blocks, "asked", n_groups).groupBy(*keys)
    right = dealt(queries, "asked", n_groups, "block", n_blocks).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(best, "row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows of the table ``embeddings`` closest to every fiftieth vector."""
    return search(integer_vectors(read_table(spark, folder, "embeddings")), F.col("vec_id") % 50 == 0)
