"""Byte-level BPE by a rank queue over many pre-tokens at once.

Byte-pair encoding merges the adjacent pair of lowest rank until none is left.
Here all pre-tokens of a batch lie in one linked list, with no link between two
of them. Each merge rank has a bucket of list positions where a pair of that rank
starts. A hierarchical bitmap marks the buckets in use, so finding its first set
bit gives the next rank. All positions of a bucket merge together; entries whose
pair has changed since are stale and skipped. The number of steps depends on the
ranks in use, not on the length of a pre-token, so a text without any break costs
no more than the same bytes in words.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from inspectra.llm.chunk_cache import SPLIT_PATTERN, ChunkCache, read_ranks
from inspectra.llm.tables import read_table

_NONE = np.int64(1 << 40)


class Bitmap:
    """A set of small integers that gives its smallest one after a look at three words."""

    def __init__(self) -> None:
        self.top, self.middle, self.low = 0, defaultdict(int), defaultdict(int)

    def add(self, x: int) -> None:
        self.low[x >> 6] |= 1 << (x & 63)
        self.middle[x >> 12] |= 1 << (x >> 6 & 63)
        self.top |= 1 << (x >> 12)

    def pop(self) -> int:
        """Removes and returns the smallest member; -1 if there is none."""
        if not self.top:
            return -1
        a = (self.top & -self.top).bit_length() - 1
        b = a << 6 | (self.middle[a] & -self.middle[a]).bit_length() - 1
        x = b << 6 | (self.low[b] & -self.low[b]).bit_length() - 1
        self.low[b] &= self.low[b] - 1
        if not self.low[b]:
            self.middle[a] &= self.middle[a] - 1
            if not self.middle[a]:
                self.top &= self.top - 1
        return x


class RankQueueEncoder:
    """Encodes and decodes by the ranks of a vocabulary; ids are the ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 20 | right] = rank
        keys = np.array(sorted(pairs), np.int64)
        self._keys = np.append(keys, _NONE)
        self._ranks = np.append(np.array([pairs[k] for k in keys.tolist()], np.int64), -1)
        made = self._ranks[:-1]
        #: Ranks whose token can at once take part in a merge of lower rank: their pairs merge one by one in a pre-token.
        self._early = {*(keys >> 20)[made < keys >> 20].tolist(), *(keys & 0xFFFFF)[made < (keys & 0xFFFFF)].tolist()}

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 20 | right
        at = np.searchsorted(self._keys, key)
        return np.where(self._keys[at] == key, self._ranks[at], -1)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each pre-token, as little-endian 32-bit integers."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(sizes)
        n = int(ends[-1]) if len(pieces) else 0
        if not n:
            return [b""] * len(pieces)
        token = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        after = np.arange(1, n + 2)  # position n stands for no neighbour
        before = np.arange(-1, n)
        after[ends[sizes > 0] - 1] = n
        before[(ends - sizes)[sizes > 0]] = n
        token = np.append(token, 1 << 19)
        rank = np.append(self._pair_ranks(token[:-1], token[after[:-1]]), -1)

        merged = np.zeros(n + 1, bool)
        merged[n] = True
        buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        used = Bitmap()

        def put(places: np.ndarray) -> None:
            found = rank[places]
            places = places[found >= 0]
            if not len(places):
                return
            order = np.argsort(rank[places], kind="stable")
            places = places[order]
            found = rank[places]
            cuts = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(places)]
            for r, a, b in zip(found[cuts[:-1]].tolist(), cuts, cuts[1:]):
                buckets[r].append(places[a:b])
                used.add(r)

        put(np.arange(n))
        while (r := used.pop()) >= 0:
            held = buckets.pop(r)
            at = np.sort(np.concatenate(held)) if len(held) > 1 else held[0]
            at = at[rank[at] == r]
            if not len(at):
                continue
            if len(at) > 1:
                if r in self._early:
                    first = np.append(True, owner[at[1:]] != owner[at[:-1]])
                    put(at[~first])
                    at = at[first]
                else:  # of overlapping pairs, every other one from the left
                    joined = np.append(False, after[at[:-1]] == at[1:])
                    if joined.any():
                        place = np.arange(len(at))
                        start = np.maximum.accumulate(np.where(joined, 0, place))
                        at = at[(place - start) % 2 == 0]
            gone = after[at]
            nxt = after[gone]
            token[at] = r
            after[at] = nxt
            before[nxt] = at
            rank[gone] = -1
            token[gone] = -1
            merged[at] = True
            left = before[at]
            touched = np.concatenate([at, left[~merged[left]]])
            merged[at] = False
            rank[touched] = self._pair_ranks(token[touched], token[after[touched]])
            put(touched)
        live = token[:-1] >= 0
        ids = token[:-1][live].astype("<u4").tobytes()
        cuts = np.append(0, np.cumsum(np.bincount(owner[live], minlength=len(pieces)))) * 4
        return [ids[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; every match of the split pattern is encoded by itself."""
        split = [t.encode() if t[1:].isalpha() and t[0] == " " else [p.encode() for p in self._split(t)] for t in texts]
        distinct = {p for p in split if type(p) is bytes}
        distinct.update(p for pieces in split if type(pieces) is list for p in pieces)
        pieces = list(distinct)
        find = dict(zip(pieces, self.encode_pieces(pieces))).__getitem__
        return [find(p) if type(p) is bytes else b"".join(map(find, p)) for p in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> tuple[RankQueueEncoder, ChunkCache]:
    """One per worker process, so later tasks find its words known."""
    encoder = RankQueueEncoder(read_ranks(vocabulary))
    return encoder, ChunkCache(encoder.encode)


def encode_documents(docs: DataFrame, vocabulary: str, with_ids: bool = False) -> DataFrame:
    """Encodes and decodes every whole text: doc_id, n_tokens, and digests of the ids and of the decoded bytes.

    vocabulary: path of a file of ranks. with_ids adds ``ids``, the ids as little-endian
    unsigned 32-bit integers. A null text counts as empty; repeated rows repeat.
    """
    with open(vocabulary, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, cached = _encoder(content.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            counts, digests, decoded, kept = [], [], [], []
            for ids in cached(texts):
                counts.append(len(ids) // 4)
                digests.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
                if with_ids:
                    kept.append(ids)
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array(digests, pa.string()),
                "decoded_sha256": pa.array(decoded, pa.string()),
            }
            yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(kept, pa.binary())} if with_ids else {}))

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * with_ids
    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(encode, schema)


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document of the table ``documents``; the vocabulary defaults to the one in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(read_table(spark, folder, "documents"), path)
