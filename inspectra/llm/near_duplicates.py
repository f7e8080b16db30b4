"""Near-duplicate documents by SetSketch registers.

A document's set holds its distinct shingles. Its sketch keeps, for many hash
functions, the smallest hash value on an exponential scale. Equal registers
become likelier with similarity, so documents that agree on a whole band of
registers are candidates. For each candidate pair the registers and both set
sizes give a joint likelihood of the similarity; pairs that surely lie below the
threshold are dropped, all others are compared on their full sets.

Documents with the same set count as one. Within a bucket every set is first
compared with one other set, its hub. New hubs follow until a round adds under one
percent of the links, which joins most copies of a group in a few rounds. Sets of a
bucket that are still in different components are then divided by the shingles in which
they differ from a hub: two linked sets share a good part of these. So a group of many
copies never lists all its pairs, and no link between two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inspectra.llm.components import components
from inspectra.llm.tables import read_table, stored

_BASE = 1.001  # ratio of neighbouring register values
_HASH_BYTES = 5  # of each shingle, kept to compare full sets
_ITEMS_AT_ONCE = 1 << 18  # shingles of the pairs that are compared together
_FEW = 8  # sets of a group that are all compared with each other


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Documents are linked at ``percent`` similarity of sets of ``words``-word shingles.

    bands of rows registers: at 80 % the chance that a pair shares no band is 3 in a million.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(factor: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, factor)]))


class ShingleHasher:
    """64-bit hashes of the distinct shingles of texts; words are split at ASCII white space, A-Z lower-cased."""

    def __init__(self, words: int):
        self._words = words
        self._up = _powers(_FACTOR, 1 << 16)
        self._down = _powers(_INVERSE, 1 << 16)

    def _word_hashes(self, text: bytes) -> np.ndarray:
        if len(text) >= len(self._up):
            self._up, self._down = _powers(_FACTOR, 2 * len(text)), _powers(_INVERSE, 2 * len(text))
        letters = np.frombuffer(text, np.uint8)
        visible = (letters != 32) & ((letters < 9) | (letters > 13))
        edges = np.flatnonzero(np.diff(visible, prepend=False, append=False))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * self._up[: len(text)])])
        start, end = edges[::2], edges[1::2]
        return _mixed((sums[end] - sums[start]) * self._down[start])

    def __call__(self, text: str) -> np.ndarray:
        """Sorted; empty for a text without words; fewer words than a shingle has count as one."""
        words = self._word_hashes(text.encode().lower())
        k = min(self._words, len(words))
        if not k:
            return words
        found = words[: len(words) - k + 1]
        for i in range(1, k):
            found = _mixed(found * _FACTOR + words[i : len(words) - k + 1 + i])
        return np.unique(found)


class SetSketch:
    """Registers of sets of 64-bit hashes. The registers of a union are the element-wise maxima."""

    def __init__(self, registers: int):
        rng = np.random.default_rng(20_240_401)
        self._factors = rng.integers(0, 1 << 31, registers, np.uint32) * np.uint32(2) + np.uint32(1)
        self._added = rng.integers(0, 1 << 32, registers, np.uint32)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        items = (hashes >> np.uint64(32)).astype(np.uint32)[:, None]
        least = np.full(len(self._factors), 0xFFFFFFFF, np.uint32)
        for i in range(0, len(items), 256):
            np.minimum(least, (items[i : i + 256] * self._factors + self._added).min(0), out=least)
        times = -np.log1p(-(least + 0.5) / 2.0**32)  # first arrivals, exponentially distributed
        return np.clip(np.floor(1 - np.log(times) / np.log(_BASE)), 0, 65_535).astype("<u2")


def possible_links(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the registers (a row per pair) leave it possible that sets of these sizes are this similar.

    Compares the likelihood at ``similarity`` or more with the highest one; a true
    link is refused with a chance near one in a million.
    """
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (n_a / (n_a + n_b))[:, None]
    v = 1 - u
    grid = np.linspace(0.3, 0.999, 36)[None, :] * np.minimum(u / v, v / u)
    step = (_BASE - 1) / _BASE

    def share(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * step) / np.log(_BASE), 1e-9, 1)

    p_more, p_less = share(u - v * grid), share(v - u * grid)
    p_same = np.clip(1 - p_more - p_less, 1e-9, 1)
    likelihood = more * np.log(p_more) + less * np.log(p_less) + (a.shape[1] - more - less) * np.log(p_same)
    high = np.where(grid >= similarity - 0.03, likelihood, -np.inf).max(1)
    return high >= likelihood.max(1) - 12


def sketch_documents(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Adds to each row ``_set`` (key of its shingle set, null if empty), ``_size`` and ``_registers``."""
    names = docs.columns
    text_at = names.index("text")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, registers = ShingleHasher(settings.words), SetSketch(settings.bands * settings.rows)
        for batch in batches:
            keys, sizes, sketches = [], [], []
            for text in batch.column(text_at):
                found = hasher(text.as_py() or "")
                sizes.append(len(found))
                keys.append(int(_mixed(found * _FACTOR).sum().view(np.int64)) if len(found) else None)
                sketches.append(registers(found).tobytes() if len(found) else None)
            new = [pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*names, "_set", "_size", "_registers"])

    added = StructType().add("_set", "long").add("_size", "long").add("_registers", "binary")
    return docs.mapInArrow(sketch, StructType([*docs.schema, *added]))


def _sets(docs: DataFrame, wanted: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Full shingle sets of the ``wanted`` documents (doc_id, text_key, _set, _size, _registers)."""
    keyed = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"), "text")
    on = keyed["_id"].eqNullSafe(wanted["doc_id"]) & (keyed["_key"] == wanted["text_key"])
    rows = keyed.join(wanted, on).select("_set", "_size", "_registers", "text")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(settings.words)
        for batch in batches:
            sets = [hasher(t.as_py()).view(np.uint8).reshape(-1, 8)[:, 8 - _HASH_BYTES :].tobytes() for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sets, pa.binary())], ["s", "n", "r", "items"])

    return rows.mapInArrow(build, "s long, n long, r binary, items binary").dropDuplicates(["s"])


def _numbers(items: bytes) -> np.ndarray:
    wide = np.zeros((len(items) // _HASH_BYTES, 8), np.uint8)
    wide[:, :_HASH_BYTES] = np.frombuffer(items, np.uint8).reshape(-1, _HASH_BYTES)
    return wide.view("<i8").ravel()


def common_items(a: pa.Array, b: pa.Array) -> np.ndarray:
    """How many shingles the sets a[i] and b[i] share, for every i.

    Each shingle carries the number of its pair in the upper bits, so one sort brings all shared ones together.
    """

    def numbered(sets: pa.Array) -> np.ndarray:
        sizes = pc.binary_length(sets).to_numpy() // _HASH_BYTES
        return _numbers(b"".join(sets.to_pylist())) | np.repeat(np.arange(len(sets)) << 8 * _HASH_BYTES, sizes)

    both = np.sort(np.concatenate([numbered(a), numbered(b)]))
    return np.bincount(both[1:][both[1:] == both[:-1]] >> 8 * _HASH_BYTES, minlength=len(a))


def _links(pairs: DataFrame, sets: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets are similar enough."""
    first, second = (sets.select(*(F.col(c).alias(f"{c}_{x}") for c in sets.columns)) for x in "ab")
    small, large = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    both = (
        pairs.join(first, pairs["a"] == first["s_a"])
        .join(second, F.col("b") == second["s_b"])
        .where(100 * small >= settings.percent * large)
        .select("a", "b", "n_a", "n_b", "r_a", "r_b", "items_a", "items_b")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n_a, n_b = (batch.column(i).to_numpy() for i in (2, 3))
            r_a, r_b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u2").reshape(len(n_a), -1) for i in (4, 5))
            linked = possible_links(r_a, r_b, n_a, n_b, settings.percent / 100)
            left = np.flatnonzero(linked)
            parts = np.cumsum(n_a[left] + n_b[left]) // _ITEMS_AT_ONCE
            for some in np.split(left, np.flatnonzero(np.diff(parts)) + 1):
                common = common_items(batch.column(6).take(pa.array(some)), batch.column(7).take(pa.array(some)))
                linked[some] = 100 * common >= settings.percent * (n_a[some] + n_b[some] - common)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(linked))

    return both.mapInArrow(verify, "a long, b long")


def _groups(docs: DataFrame, sketched: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """``node`` and ``root`` of every shingle set that is linked with another one."""
    one = F.min(F.struct("doc_id", "text_key", "_size", "_registers")).alias("x")
    distinct = sketched.where("_set is not null").groupBy("_set").agg(one).select("_set", "x.*")
    width = 2 * settings.rows
    keys = [F.xxhash64(F.lit(i), F.substring("_registers", i * width + 1, width)) for i in range(settings.bands)]
    spread = distinct.select(F.col("_set").alias("s"), F.explode(F.array(*keys)).alias("key"))
    shared = spread.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
    buckets = stored(spread.join(shared, "key"), "buckets")
    wanted = distinct.join(buckets.select(F.col("s").alias("_set")).distinct(), "_set", "left_semi")
    sets = stored(_sets(docs, wanted, settings), "sets")

    # Sets in many large buckets lie at the middle of their groups and make the best hubs.
    weight = buckets.groupBy("s").agg(F.sum("rows").alias("weight"))
    roots = stored(weight.select("s", F.col("s").alias("root"), "weight"), "roots")
    groups = buckets.select("key", "s")
    step, total, more = 0, 0, True
    while more:
        members = _open_members(groups, roots, step)
        met = members.where("root != hub.root").groupBy(F.col("s").alias("a"), F.col("hub.s").alias("b")).count()
        pairs = met.select("a", "b")
        if not step:  # most copies need but one hub: the one they share most bands with
            pairs = met.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
        new, roots = _join_groups(_links(pairs, sets, settings), roots)
        step, total = step + 1, total + new
        more = 100 * new > total
    members = stored(_open_members(groups, roots, 0), "members")
    few = members.where(F.col("n") <= _FEW)
    other = few.select("key", F.col("s").alias("b"), F.col("root").alias("root_b"))
    pairs = few.join(other, "key").where("root < root_b").select(F.col("s").alias("a"), "b")
    many = members.where(F.col("n") > _FEW)
    to_hub = many.where("root != hub.root").select(F.col("s").alias("a"), F.col("hub.s").alias("b"))
    met = many.select("hub.s", F.col("s").alias("b")).toDF("h", "s").distinct()
    pairs = pairs.union(to_hub).union(_by_differences(met, roots, sets, settings)).distinct()
    roots = _join_groups(_links(pairs, sets, settings), roots)[1]
    return roots.select(F.col("s").alias("node"), "root")


def _open_members(groups: DataFrame, roots: DataFrame, step: int) -> DataFrame:
    """key, s, root, number n of sets and hub of the groups whose sets are not yet of one component."""
    labelled = groups.join(roots, "s")
    order = F.struct("weight", "s") if not step else F.xxhash64("s", F.lit(step))
    mixed = labelled.groupBy("key").agg(
        F.max_by(F.struct("s", "root"), order).alias("hub"),
        F.count("*").alias("n"),
        (F.min("root") != F.max("root")).alias("open"),
    )
    return labelled.join(mixed.where("open"), "key").select("key", "s", "root", "n", "hub")


def _join_groups(links: DataFrame, roots: DataFrame) -> tuple[int, DataFrame]:
    """Number of links, and the roots after joining the groups of both ends of each link."""
    found = stored(links, "links")
    n = found.count()
    if not n:
        return n, roots
    ends = [roots.select(F.col("s").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab"]
    between = found.join(ends[0], "a").join(ends[1], "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    joined = components(between).select(F.col("node").alias("root"), F.col("root").alias("least"))
    return n, stored(roots.join(joined, "root", "left").select("s", F.coalesce("least", "root").alias("root"), "weight"), "roots")


def _by_differences(members: DataFrame, roots: DataFrame, sets: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Pairs (a, b) that join, with the links to the hubs, all linked sets s that met the same hub h.

    Two sets differ from each other in the shingles in which just one of them differs from
    the hub. Linked sets differ in few shingles, so they share a number of differences from
    the hub that follows from the sizes; where that number is 0, both are linked with the hub.
    With the differences of each set ranked, the rarest ones first, the first shared one
    must come early enough in both sets to leave room for the others. Few sets have the same
    rare differences, so few pairs are left, even among many sets that are almost similar enough.
    """
    own = roots.select("s", "root")
    hubs = roots.select(F.col("s").alias("h"), F.col("root").alias("root_h"))
    apart = members.join(own, "s").join(hubs, "h").select("h", "s", (F.col("root") != F.col("root_h")).alias("apart"))
    left = apart.where("apart").select("h").distinct()
    items = sets.select("s", "n", "items")
    hub_items = sets.select(F.col("s").alias("h"), F.col("items").alias("items_h"))
    both = apart.join(left, "h", "left_semi").join(items, "s").join(hub_items, "h").select("h", "s", "apart", "n", "items", "items_h")

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                found = [np.setxor1d(_numbers(a.as_py()), _numbers(b.as_py()), True) for a, b in zip(part.column(4), part.column(5))]
                sizes = np.array([len(x) for x in found])
                at = np.repeat(np.arange(len(found)), sizes)
                columns = [part.column(c).take(pa.array(at)) for c in range(4)]
                new = [pa.array(sizes[at]), pa.array(np.concatenate(found))]
                yield pa.RecordBatch.from_arrays([*columns, *new], ["h", "s", "apart", "n", "differences", "e"])

    rows = both.mapInArrow(differ, "h long, s long, apart boolean, n long, differences long, e long")
    common = rows.withColumn("sets", F.count("*").over(Window.partitionBy("h", "e")))
    rank = F.row_number().over(Window.partitionBy("h", "s").orderBy("sets", "e"))
    # A set of n shingles differs from a linked one in at most n * (100 - percent) / percent of them.
    early = F.col("later") * settings.percent >= F.col("differences") * settings.percent - F.col("n") * (100 - settings.percent)
    ranked = common.withColumn("later", F.col("differences") - rank + 1).where(early & (F.col("sets") > 1)).join(own, "s")
    names = {"s": "b", "apart": "apart_b", "n": "n_b", "differences": "differences_b", "later": "later_b", "root": "root_b"}
    other = ranked.select("h", "e", *(F.col(old).alias(new) for old, new in names.items()))
    apart_by = F.floor((F.col("n") + F.col("n_b")) * (100 - settings.percent) / (100 + settings.percent))
    shared = F.col("differences") + F.col("differences_b") - apart_by  # twice the least number
    met = ranked.where("apart").join(other, ["h", "e"]).where("root != root_b and (s < b or not apart_b)")
    return met.where((shared > 0) & (2 * F.least("later", "later_b") >= shared)).select(F.col("s").alias("a"), "b").distinct()


def group_documents(docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (least doc_id of its group) and kept.

    Texts without words are linked with nothing, each being a group of its own.
    Repeated rows repeat; a null doc_id never names a group that has another id.
    """
    narrow = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), docs["text"])
    sketched = stored(sketch_documents(narrow, settings).drop("text"), "sketches")
    roots = _groups(docs, sketched, settings)
    rows = sketched.select("doc_id", "_size", "_set")
    grouped = rows.join(roots, rows["_set"] == roots["node"], "left").withColumn("root", F.coalesce("root", "_set"))
    least = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("_set").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id")
    return grouped.join(least, "root", "left").select(
        "doc_id", F.col("_size").alias("n_shingles"), component, F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def keep_one_per_group(docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the row with the least doc_id stays.

    Rows without words are no copies and all stay.
    """
    text, row_key = docs["text"], F.xxhash64("doc_id", "text")
    narrow = docs.select(docs["doc_id"], F.xxhash64(text).alias("text_key"), row_key.alias("row_key"), text)
    sketched = stored(sketch_documents(narrow, settings).drop("text"), "sketches")
    roots = _groups(docs, sketched, settings)
    rows = sketched.where("_set is not null").join(roots, F.col("_set") == F.col("node"), "left")
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    first = rows.groupBy(F.coalesce("root", "_set")).agg(least).select(F.col("first.row_key").alias("row_key"))
    whole = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), row_key.alias("row_key"))
    chosen = whole.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row")
    wordless = ~F.coalesce(F.col("row.text").rlike("[^\\x20\\x09-\\x0D]"), F.lit(False))
    return chosen.union(whole.where(wordless).select("row")).select("row.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents`` on two-word shingles."""
    return group_documents(read_table(spark, folder, "documents"), NearDuplicateSettings(words=2))
