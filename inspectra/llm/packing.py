"""Best-fit packing of token sequences by a configuration linear program.

A configuration says how many pieces of each length share one sequence. The
program asks for the fewest sequences whose configurations cover the length
histogram. Multiplicative weights solve it: every length has a price, dynamic
programming over the capacity finds the configuration worth most at these prices,
it is used as often as whole numbers allow, and the lengths it covered get
cheaper. Room that no priced configuration fills goes to the largest pieces that
fit. The histogram has at most one entry per length, so this part never grows
with the corpus; ranking the pieces of each length and giving them their places
is distributed.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inspectra.llm.chunk_cache import SPLIT_PATTERN, ChunkCache, read_ranks
from inspectra.llm.tables import read_table, stored

CAPACITY = 2048
END_OF_TEXT = 0
_PRICED = 200  # lengths that one pricing step chooses from: those worth most per token
_SMALL = 32  # parts of the capacity: shorter pieces only fill the room that is left


def _best_configuration(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> dict[int, int]:
    """Index and number of the ``sizes`` (ascending) worth most within the capacity, each as often as wanted."""
    least = int(sizes[0])
    worth = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for begin in range(least, capacity + 1, least):  # what a block looks up lies before it
        room = np.arange(begin, min(begin + least, capacity + 1))
        left = room[:, None] - sizes[None, :]
        value = np.where(left >= 0, worth[left] + prices, -1.0)
        choice[room] = value.argmax(1)
        worth[room] = value.max(1)
    found: dict[int, int] = {}
    room = capacity
    while room >= least:
        i = int(choice[room])
        found[i] = found.get(i, 0) + 1
        room -= int(sizes[i])
    return found


def configurations(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Configurations, as the number of pieces of each length, and how many sequences use each.

    Together they hold exactly the pieces of the histogram. How dear long pieces
    are at first changes what remains at the end, so unless the first solution
    meets the lower bound, others are tried and the best is kept.
    """
    least = -(-sum(s * k for s, k in histogram.items()) // capacity)
    best: list[tuple[dict[int, int], int]] = []
    fewest = 1 << 62
    for steepness in (1.1, 2.0, 4.0):
        found = list(_solve(histogram, capacity, steepness))
        used = sum(times for _, times in found)
        if used < fewest:
            best, fewest = found, used
        if fewest <= least * 1.0005:
            break
    return best


def _solve(histogram: dict[int, int], capacity: int, steepness: float) -> Iterator[tuple[dict[int, int], int]]:
    sizes = np.array(sorted(histogram), np.int64)
    number = np.array([histogram[s] for s in sizes.tolist()], np.int64)
    rest = number.copy()
    price = (sizes / capacity) ** steepness
    while rest.any():
        live = np.flatnonzero(rest)
        large = live[sizes[live] >= capacity // _SMALL]
        pool = large if len(large) else live
        if len(pool) > _PRICED:
            pool = np.sort(pool[np.argsort(-price[pool] / sizes[pool], kind="stable")[:_PRICED]])
        best = _best_configuration(price[pool], sizes[pool], capacity)
        used = {int(pool[i]): min(k, int(rest[pool[i]])) for i, k in best.items()}
        room = capacity - sum(int(sizes[i]) * k for i, k in used.items())
        for i in live[: np.searchsorted(sizes[live], room, "right")][::-1].tolist():
            extra = min(room // int(sizes[i]), int(rest[i]) - used.get(i, 0))
            if extra > 0:
                used[i] = used.get(i, 0) + extra
                room -= extra * int(sizes[i])
        times = min(int(rest[i]) // k for i, k in used.items())
        for i, k in used.items():
            rest[i] -= k * times
            price[i] *= np.exp(-k * times / number[i])
        yield {int(sizes[i]): k for i, k in used.items()}, times


class Places:
    """The place of the n-th piece of each length."""

    def __init__(self, histogram: dict[int, int], capacity: int = CAPACITY):
        taken: dict[int, int] = {}
        rows, self.sequences = [], 0
        for counts, times in configurations(histogram, capacity):
            offset = 0
            for size in sorted(counts, reverse=True):
                first = taken.get(size, 0)
                rows.append((size << 44 | first, first, counts[size], self.sequences, offset))
                taken[size] = first + counts[size] * times
                offset += size * counts[size]
            self.sequences += times
        self._key, *self._rest = np.array(sorted(rows), np.int64).reshape(-1, 5).T

    def __call__(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks (from 0)."""
        at = np.searchsorted(self._key, size << 44 | rank, "right") - 1
        first, count, sequence, offset = (x[at] for x in self._rest)
        return sequence + (rank - first) // count, offset + (rank - first) % count * size


@lru_cache(maxsize=2)
def _cached_encoder(vocabulary: bytes) -> ChunkCache:
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(vocabulary), special_tokens={})

    def encode(texts: list[str]) -> list[bytes]:
        return [np.array(encoding.encode_ordinary(t), "<u4").tobytes() for t in texts]

    return ChunkCache(encode)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenizes every text and cuts those longer than a sequence.

    A text's ids, then one end-of-text id, form its document; a null text counts
    as empty. Only documents over the capacity are cut: all their pieces have full
    length except the first, which may be shorter. One row per piece: doc_id, piece,
    start, length, ids_crc32, and with ``with_ids`` the ids as little-endian unsigned
    integers, of 16 bits if that is enough for the vocabulary and of 32 if not. ``vocabulary`` is the path of a file of ranks.
    """
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    id_type = "<u2" if ranks.count(b"\n") < 1 << 16 else "<u4"
    content = docs.sparkSession.sparkContext.broadcast(ranks)
    end = END_OF_TEXT.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _cached_encoder(content.value)
        for batch in batches:
            rows = []
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(texts)):
                ids += end
                n = len(ids) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    part = ids[4 * a : 4 * b]
                    kept = np.frombuffer(part, "<u4").astype(id_type).tobytes() if with_ids else None
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(part), kept))
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][: 5 + with_ids]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    names = [x.split()[0] for x in schema.split(", ")]
    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(cut, schema)


def _wide_ids(batch: pa.RecordBatch) -> pa.Array:
    """The ids of each piece in 32 bits."""
    sizes = zip(batch.column("ids").to_pylist(), batch.column("length").to_pylist())
    return pa.array([ids if len(ids) == 4 * n else np.frombuffer(ids, "<u2").astype("<u4").tobytes() for ids, n in sizes], pa.binary())


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Offsets leave no gap. If the pieces carry their ids, these come out in 32 bits. The pieces of one length are numbered by hash bucket, so
    a length that many pieces share is spread over tasks. An empty table stays empty.
    """
    pieces = stored(pieces)
    names, total = pieces.columns, pieces.count()
    buckets = max(1, round(total**0.5 / 8))
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    counts = stored(keyed.groupBy("length", "_bucket").count())
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("count")).collect()}  # one row per length
    places = pieces.sparkSession.sparkContext.broadcast(Places(histogram, capacity))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_bucket")) - F.col("count")
    first = counts.select("length", "_bucket", before.alias("_first"))
    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = keyed.join(first, ["length", "_bucket"]).withColumn("_rank", F.col("_first") + F.row_number().over(within) - 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.value(batch.column("length").to_numpy(), batch.column("_rank").to_numpy())
            own = [_wide_ids(batch) if c == "ids" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*own, *map(pa.array, found)], [*names, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*names, "_rank").mapInArrow(place, f"{fields}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, x: F.concat(done, x["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Places of all documents of the table ``documents`` in training sequences."""
    return pack(token_pieces(read_table(spark, folder, "documents"), vocabulary or default_vocabulary()))
