"""Word-piece counts by a longest-match automaton.

Greedy tokenization takes the longest vocabulary entry at each position of a
word. The automaton is a trie of the vocabulary whose failure links say where
matching goes on after the longest entries of the current prefix have been taken,
and how many entries that were. One pass over a word's bytes then gives its
number of pieces; no piece is ever built.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from unicodedata import normalize

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from inspectra.llm.tables import read_table

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
_END = 256  # follows the bytes of each word
_END_MARK = "</w>"


def _byte_symbols() -> dict[str, int]:
    """Character that stands for each byte in byte-level vocabulary files: printable bytes for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(content: bytes) -> list[tuple[int, ...]]:
    """Entries of a byte-level vocabulary file with word ends, as byte values and an end symbol."""
    symbols = _byte_symbols()
    entries = []
    for token in json.loads(content)["model"]["vocab"]:
        ends = token.endswith(_END_MARK) and token != _END_MARK
        body = token[: -len(_END_MARK)] if ends else token
        entries.append((*(symbols[c] for c in body), *[_END] * ends))
    return entries


class PieceCounter:
    """Counts the pieces of words. A word that the vocabulary cannot spell counts as one piece."""

    def __init__(self, entries: Iterable[tuple[int, ...]]):
        self._next: dict[int, int] = {}  # node and symbol to node
        parents, whole = [(0, 0)], [False]
        for entry in entries:
            node = 0
            for symbol in entry:
                key = node << 9 | symbol
                if key not in self._next:
                    self._next[key] = len(parents)
                    parents.append((node, symbol))
                    whole.append(False)
                node = self._next[key]
            whole[node] = True
        depth = [0] * len(parents)
        for node in range(1, len(parents)):  # parents come first
            depth[node] = depth[parents[node][0]] + 1
        self._fail = [-1] * len(parents)
        self._popped = [0] * len(parents)
        for node in sorted(range(1, len(parents)), key=depth.__getitem__):
            if whole[node]:
                self._fail[node], self._popped[node] = 0, 1
                continue
            parent, symbol = parents[node]
            at, popped = self._fail[parent], self._popped[parent]
            while at >= 0 and at << 9 | symbol not in self._next:
                popped += self._popped[at]
                at = self._fail[at]
            if at >= 0:
                self._fail[node], self._popped[node] = self._next[at << 9 | symbol], popped

    def __call__(self, word: bytes) -> int:
        node = pieces = 0
        step, fail, popped = self._next, self._fail, self._popped
        for symbol in (*word, _END):
            while (key := node << 9 | symbol) not in step:
                pieces += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = step[key]
        while node > 0:
            pieces += popped[node]
            node = fail[node]
        return pieces if node == 0 else 1


class TextCounter:
    """Counts words and pieces of texts, remembering about ``limit`` stretches between white space."""

    def __init__(self, entries: Iterable[tuple[int, ...]], limit: int = 900_000):
        self._count, self._limit = PieceCounter(entries), limit
        self._split = regex.compile(WORD_PATTERN).findall
        self._known: dict[str, int] = {}

    def __call__(self, text: str) -> tuple[int, int]:
        known = self._known
        if len(known) > self._limit:
            known.clear()
        stretches = text.split()
        for x in set(stretches).difference(known):
            words = [x] if x.isalpha() and x.isascii() else self._split(normalize("NFC", x).lower())
            known[x] = len(words) << 32 | sum(self._count(w.lower().encode()) for w in words)
        total = sum(map(known.__getitem__, stretches))
        return total >> 32, total & 0xFFFFFFFF


@lru_cache(maxsize=1)
def _counter(vocabulary: bytes) -> TextCounter:
    """One per worker process, so later tasks find its words known."""
    return TextCounter(read_vocabulary(vocabulary))


def count_pieces(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: doc_id, n_words and n_pieces of its whole lower-cased text.

    vocabulary: path of a byte-level vocabulary file with word ends. A null text
    counts as empty; repeated rows repeat.
    """
    with open(vocabulary, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(content.value)
        for batch in batches:
            found = [counter(t.as_py() or "") for t in batch.column("text")]
            counts = [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts], ["doc_id", "n_words", "n_pieces"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(count, "doc_id long, n_words long, n_pieces long")


def document_piece_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Piece counts of the table ``documents``; the vocabulary defaults to the one in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_pieces(read_table(spark, folder, "documents"), path)
