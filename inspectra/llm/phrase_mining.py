"""Word pairs and triples that belong together, per language.

Texts are read as 64-bit word hashes, many texts at a time. Candidates are found
level by level: a phrase can only be frequent if all shorter phrases in it are.
Which phrases of a level may be frequent is decided by their counts and kept in a
bitmap of fixed size, so what tasks hold does not grow with the vocabulary. What a
task has counted is dealt to buckets by its key, and each bucket travels as one row of
arrays, so Spark shuffles some thousand rows instead of one for each phrase.

The candidates are then counted exactly. The places where one begins are dealt by
their first two words, so each task meets all occurrences of its own phrases and
the texts are read once, however many candidates there are. The task puts its phrases
into tries of bounded size, each stored as a double array: ``base[state] + letter`` is
the next state if ``check`` there names the old one. Numpy advances the states of all
places together, one letter after another.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inspectra.llm.tables import read_table, stored

PHRASES_PER_TRIE = 1 << 20
_WORDS_PER_PART = 1 << 22  # of the texts, for each task that counts phrases
_LETTER_BITS = 11  # a word of a trie is written as two letters
_LETTERS = 1 << _LETTER_BITS
_BITMAP_BITS = 27
_BUCKETS_PER_PART = 16
_BITS_PER_PART = 32_768  # of the bitmaps that Spark builds
_BYTES_AT_ONCE = 1 << 20
_ROWS_OUT = 1 << 16
_KEYS_AT_ONCE = 1 << 22
_BREAK = re.compile(rb"[.,;:!?\x0A-\x0D]")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@dataclass(frozen=True)
class PhraseSettings:
    """least: occurrences of a phrase; cover_percent: share of its occurrences within one longer phrase from which on it
    is dropped; best: phrases of each language."""

    least: int = 10
    cover_percent: int = 50
    best: int = 2000


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    x = first * _FACTOR + second
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words in reading order: hash, number of the piece of text, row of the batch, and place in ``letters``."""

    hashes: np.ndarray
    piece: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    letters: bytes

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """For each word but the last, the key of the pair it begins and whether both words are of one piece."""
        return _joined(self.hashes[:-1], self.hashes[1:]), self.piece[:-1] == self.piece[1:]


class WordReader:
    """Splits texts into pieces and words and hashes the words, without a step per word.

    A-Z are lower-cased. Equal words of different languages have different hashes.
    """

    def __init__(self) -> None:
        self._kind = np.zeros(256, np.uint8)
        self._kind[[9, 32]] = 1
        self._kind[[i for i in range(256) if _BREAK.match(bytes([i]))]] = 2
        self._up = self._down = np.ones(1, np.uint64)

    def _read(self, texts: list[bytes], rows: list[int], languages: np.ndarray) -> Words:
        letters = b"\n".join(texts).lower() + b"\n"
        if len(letters) > len(self._up):
            self._up, self._down = (np.cumprod(np.full(len(letters), f)) for f in (_FACTOR, _INVERSE))
        codes = np.frombuffer(letters, np.uint8)
        kind = self._kind[codes]
        edges = np.flatnonzero(np.diff(kind == 0, prepend=False))
        start, end = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * self._up[: len(codes)])])
        row = np.array(rows)[np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, "right")]
        hashes = _joined((sums[end] - sums[start]) * self._down[start], languages[row])
        return Words(hashes, np.cumsum(kind == 2)[start], row, start, end, letters)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, pa.Array]]:
        """Words of texts that fit into memory together, with the language of each row.

        Batches hold text, lang and a hash of lang. A very long text is cut where a piece ends.
        """
        for batch in batches:
            hashes = batch.column(2).to_numpy().view(np.uint64)
            texts, rows, size = [], [], 0
            for row, text in enumerate(batch.column(0)):
                whole, begin = (text.as_py() or "").encode(), 0
                while begin <= len(whole):
                    cut = _BREAK.search(whole, begin + _BYTES_AT_ONCE)
                    end = cut.end() if cut else len(whole)
                    texts.append(whole[begin:end])
                    rows.append(row)
                    size += end - begin
                    begin = end if cut else end + 1
                    if size >= _BYTES_AT_ONCE:
                        yield self._read(texts, rows, hashes), batch.column(1)
                        texts, rows, size = [], [], 0
            if texts:
                yield self._read(texts, rows, hashes), batch.column(1)


def _gathered(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """The same columns in longer parts."""
    waiting, n = [], 0  # n counts single values
    for part in parts:
        waiting.append(part)
        n += len(part[0]) * len(part)
        if n >= _KEYS_AT_ONCE:
            whole, waiting, n = [np.concatenate(c) for c in zip(*waiting)], [], 0
            yield whole
            del whole
    if n:
        yield [np.concatenate(c) for c in zip(*waiting)]


def _batches(names: list[str], *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The columns in batches small enough for the JVM to hold many of them."""
    whole = pa.table([pa.array(c.view(np.int64)) for c in columns], names)
    return iter(whole.to_batches(max_chunksize=_ROWS_OUT))


def _dealt(names: list[str], buckets: int, keys: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each bucket of ``keys``, with its number and its part of every column as an array."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    edges = pa.array(np.append(first, len(bucket)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(edges, pa.array(c[order].view(np.int64))) for c in columns]
    whole = pa.table([pa.array(bucket[first]), *lists], ["bucket", *names])
    return iter(whole.to_batches(max_chunksize=max(1, _ROWS_OUT * len(first) // max(1, len(keys)))))


def _undealt(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """The columns of the buckets in each batch."""
    for batch in batches:
        yield tuple(c.flatten().to_numpy().view(np.uint64) for c in batch.columns[1:])


def _summed(*columns: np.ndarray) -> list[np.ndarray]:
    """One row for equal rows, in order, with the sum of the last column."""
    order = np.lexsort(columns[-2::-1])
    *words, n = (x[order] for x in columns)
    first = np.flatnonzero(np.append(True, np.any([x[1:] != x[:-1] for x in words], 0)))
    return [*(x[first] for x in words), np.add.reduceat(n, first)]


def _all_summed(batches: Iterator[pa.RecordBatch], columns: int) -> list[np.ndarray]:
    """The same for all buckets of a task."""
    rows = [np.zeros(0, np.uint64)] * columns
    for more in _gathered(_undealt(batches)):
        rows = _summed(*map(np.concatenate, zip(rows, more)))
    return rows


def _word_counts(texts: DataFrame) -> DataFrame:
    """hash, lang, word and n of every word."""

    names = ["hash", "lang", "word", "n"]

    def merged(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = pa.Table.from_batches(parts).group_by(names[:3]).aggregate([("n", "sum")])
        return sums.rename_columns(names).to_batches(max_chunksize=_ROWS_OUT)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.RecordBatch] = []
        for words, languages in WordReader()(batches):
            keys, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
            spans = zip(words.start[at].tolist(), words.end[at].tolist())
            found = pa.array([words.letters[a:b] for a, b in spans], pa.binary()).cast(pa.string())
            columns = [pa.array(keys.view(np.int64)), languages.take(pa.array(words.row[at])), found, pa.array(n)]
            parts.append(pa.RecordBatch.from_arrays(columns, names))
            if sum(len(p) for p in parts) > _KEYS_AT_ONCE // 4:
                yield from merged(parts)
                parts = []
        if parts:
            yield from merged(parts)

    counted = texts.mapInArrow(count, "hash long, lang string, word string, n long")
    return counted.groupBy("hash", "lang", "word").agg(F.sum("n").alias("n"))


class KeyBitmap:
    """Tells which 64-bit keys may belong to a set. Takes 16 MB whatever the size of the set and misses none."""

    def __init__(self, keys: DataFrame):
        place = F.shiftrightunsigned("key", 64 - _BITMAP_BITS)
        parts = keys.groupBy((place / _BITS_PER_PART).cast("int").alias("part"))
        found = parts.agg(F.bitmap_construct_agg(place % _BITS_PER_PART).alias("bits")).toPandas()
        self._bits = np.zeros(1 << _BITMAP_BITS - 3, np.uint8)
        for part, bits in zip(found["part"], found["bits"]):
            self._bits[part * len(bits) :][: len(bits)] = np.frombuffer(bits, np.uint8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        place = (keys >> np.uint64(64 - _BITMAP_BITS)).astype(np.int64)
        return self._bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1


class PhraseTrie:
    """Phrases of two or three words as a double array.

    ``phrases`` has the word hashes of a phrase in each row; 0 stands for no third word.
    """

    def __init__(self, phrases: np.ndarray):
        self._words = np.unique(phrases[phrases != 0])
        number = np.searchsorted(self._words, phrases) + 1  # from 1
        self._base, self._check = np.zeros(0, np.int32), np.full(_LETTERS, -1, np.int32)
        self._claim = np.zeros(0, np.int32)  # who last wanted a place
        self._room(2 * len(phrases))
        self.state = np.zeros(len(phrases), np.int64)
        for word in range(3):
            for shift in (_LETTER_BITS, 0):
                at = np.flatnonzero(phrases[:, word])
                letter = number[at, word] >> shift & _LETTERS - 1
                step, of = np.unique(self.state[at] << _LETTER_BITS | letter, return_inverse=True)
                self.state[at] = self._place(step >> _LETTER_BITS, step & _LETTERS - 1)[of]
        used = int(np.flatnonzero(self._check >= 0).max(initial=0)) + 1 + _LETTERS
        self._base, self._check, self._claim = self._base[:used].copy(), np.pad(self._check, (0, _LETTERS), constant_values=-1)[:used], None

    def _room(self, size: int) -> None:
        """Makes both arrays long enough for any letter after a state below ``size``."""
        more = max(0, size + _LETTERS - len(self._check))
        self._check = np.pad(self._check, (0, more), constant_values=-1)
        self._base, self._claim = (np.pad(x, (0, len(self._check) - len(x))) for x in (self._base, self._claim))

    def _place(self, parent: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """New states for letters after states, sorted by state.

        States with many letters come first. All states of about the same number of
        letters try places at random together; where two want one place, one tries
        again. States with a single letter fill the gaps.
        """
        first = np.flatnonzero(np.diff(parent, prepend=-1))
        count = np.diff(np.append(first, len(parent)))
        base = np.zeros(len(first), np.int64)
        rng = np.random.default_rng(len(parent))
        most = int(count.max(initial=0))
        while most > 1:
            least = max(2, most // 2)
            open_states = np.flatnonzero((count >= least) & (count <= most))
            while len(open_states):
                n = count[open_states]
                begin = np.cumsum(n) - n
                own = letter[np.repeat(first[open_states] - begin, n) + np.arange(n.sum())]
                chosen = rng.integers(0, len(self._check) - _LETTERS, len(open_states))
                places = np.repeat(chosen, n) + own
                owner = np.repeat(np.arange(len(open_states)), n)
                self._claim[places] = owner
                fits = np.logical_and.reduceat((self._check[places] < 0) & (self._claim[places] == owner) & (places >= _LETTERS), begin)
                base[open_states[fits]] = chosen[fits]
                taken = np.repeat(fits, n)
                self._check[places[taken]] = np.repeat(parent[first[open_states]], n)[taken]
                if 8 * fits.sum() < len(fits):
                    self._room(len(self._check) + int(n.sum()) // 4)
                open_states = open_states[~fits]
            most = least - 1
        single = np.flatnonzero(count == 1)
        self._room(len(self._check) + len(single))
        gaps = np.flatnonzero(self._check[_LETTERS:] < 0)[: len(single)] + _LETTERS
        base[single] = gaps - letter[first[single]]
        self._check[gaps] = parent[first[single]]
        self._base[parent[first]] = base
        return np.repeat(base, count) + letter

    def counts(self, words: Words, at: np.ndarray, times: np.ndarray | None = None) -> np.ndarray:
        """How often each state is reached at the end of a second or third word, from the words ``at`` on.

        Each of these beginnings counts as many ``times`` as given, or once.
        """
        times = np.ones(len(at), np.int64) if times is None else times
        needed = np.zeros(len(words.hashes) + 2, bool)
        for place in range(3):
            needed[at + place] = True
        needed = np.flatnonzero(needed[:-2])
        found = np.searchsorted(self._words, words.hashes[needed])
        found[found == len(self._words)] = 0
        number = np.zeros(len(words.hashes), np.int64)
        number[needed] = np.where(self._words[found] == words.hashes[needed], found + 1, 0)
        state = np.zeros(len(at), np.int64)
        total = np.zeros(len(self._check), np.int64)
        for place in range(3):
            inside = at + place < len(number)
            at, state, times = at[inside], state[inside], times[inside]
            inside = words.piece[at] == words.piece[at + place]
            at, state, times = at[inside], state[inside], times[inside]
            for shift in (_LETTER_BITS, 0):
                after = self._base[state] + (number[at + place] >> shift & _LETTERS - 1)
                right = self._check[after] == state
                at, state, times = at[right], after[right], times[right]
            if place:
                total += np.bincount(state, times, len(total)).astype(np.int64)
        return total


def _may_be_frequent(texts: DataFrame, keys: Callable[[Words], np.ndarray], parts: int, least: int) -> KeyBitmap:
    """Keys that occur ``least`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (found,) in _gathered((keys(words),) for words, _ in WordReader()(batches)):
            found.sort()
            first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
            yield from _dealt(["key", "n"], _BUCKETS_PER_PART * parts, found[first], found[first], np.diff(first, append=len(found)))

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = _all_summed(batches, 2)
        yield from _batches(["key"], found[n >= least])

    counted = texts.mapInArrow(count, "bucket int, key array<long>, n array<long>")
    return KeyBitmap(counted.repartition(4 * parts, "bucket").mapInArrow(frequent, "key long"))


def _places(texts: DataFrame, words: DataFrame, parts: int, least: int) -> DataFrame:
    """Where phrases that may be frequent begin: arrays a, b, c and their number n, for each bucket of first two words.

    a, b and c are word hashes; c is 0 where only the pair may be frequent. The same words may come several times.
    """
    share = texts.sparkSession.sparkContext.broadcast
    frequent_words = share(KeyBitmap(words.where(F.col("n") >= least).select(F.col("hash").alias("key"))))

    def all_pairs(words: Words) -> np.ndarray:
        keys, together = words.pairs()
        frequent = frequent_words.value.holds(words.hashes)
        return keys[together & frequent[:-1] & frequent[1:]]

    frequent_pairs = share(_may_be_frequent(texts, all_pairs, parts, least))

    def pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
        keys, together = words.pairs()
        at = np.flatnonzero(together)
        at = at[frequent_pairs.value.holds(keys[at])]
        return keys[at], at

    def triples(words: Words, keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the triples, and which of the pairs begin them."""
        first = np.flatnonzero(np.diff(at) == 1)
        return _joined(keys[first], words.hashes[at[first] + 2]), first

    frequent_triples = share(_may_be_frequent(texts, lambda words: triples(words, *pairs(words))[0], parts, least))

    def longest(words: Words) -> tuple[np.ndarray, ...]:
        keys, at = pairs(words)
        longer, first = triples(words, keys, at)
        right = frequent_triples.value.holds(longer)
        first, third = first[right], np.zeros(len(at), np.uint64)
        keys[first], third[first] = longer[right], words.hashes[at[first] + 2]
        return keys, words.hashes[at], words.hashes[at + 1], third

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, *phrases in _gathered(longest(words) for words, _ in WordReader()(batches)):
            _, first, n = np.unique(keys, return_index=True, return_counts=True)
            a, b, c = (x[first] for x in phrases)
            yield from _dealt(["a", "b", "c", "n"], _BUCKETS_PER_PART * parts, _joined(a, b), a, b, c, n)

    return texts.mapInArrow(collect, "bucket int, a array<long>, b array<long>, c array<long>, n array<long>")


def _counted(places: DataFrame, parts: int, least: int) -> DataFrame:
    """Phrases that occur ``least`` times or more, with their exact number: key, a, b, c, ab, bc and count.

    ab and bc are the keys of the pairs in a triple; c, ab and bc are 0 in a pair.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _all_summed(batches, 4)
        new = np.flatnonzero((np.diff(rows[0], prepend=0) != 0) | (np.diff(rows[1], prepend=0) != 0))
        cuts = new[np.flatnonzero(np.diff(new // PHRASES_PER_TRIE)) + 1]
        for a, b, c, n in zip(*(np.split(x, cuts) for x in rows)):
            if not len(a):
                continue
            pair = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
            phrases = np.concatenate([np.stack([a, b, 0 * c], 1)[pair], np.stack([a, b, c], 1)[c != 0]])
            trie = PhraseTrie(phrases)
            piece = np.repeat(np.arange(len(a)), 3)
            words = Words(np.stack([a, b, c], 1).ravel(), piece, piece, piece, piece, b"")
            total = trie.counts(words, np.arange(0, 3 * len(a), 3), n.view(np.int64))[trie.state]
            a, b, c = phrases[total >= least].T
            ab, bc, three = _joined(a, b), _joined(b, c), c != 0
            key = np.where(three, _joined(ab, c), ab)
            yield from _batches(["key", "a", "b", "c", "ab", "bc", "count"], key, a, b, c, ab * three, bc * three, total[total >= least])

    return places.repartition(parts, "bucket").mapInArrow(
        count, "key long, a long, b long, c long, ab long, bc long, count long"
    )


def collocations(docs: DataFrame, settings: PhraseSettings = PhraseSettings()) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Takes the columns text and lang. A phrase has two or three words within one piece
    of text; a is its count, n that of all words of its language. Of all cuts into
    two parts, counted l and r, the one with the lowest a * a / (l * r), in
    millionths, gives the score. A null text counts as empty and a null language as
    ``und``. Repeated rows count each time. Without phrases the result is empty.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(docs["text"], lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"))
    words = stored(_word_counts(texts), "words")
    parts = (words.agg(F.sum("n")).first()[0] or 0) // _WORDS_PER_PART + 1
    found = stored(_counted(_places(texts, words, parts, settings.least), parts, settings.least), "phrases")

    def looked_up(phrases: DataFrame, table: DataFrame, key: str, on: str, **columns: str) -> DataFrame:
        side = table.select(F.col(on).alias(key), *(F.col(old).alias(new) for new, old in columns.items()))
        return phrases.join(side, key, "left")

    rows = looked_up(found, words, "a", "hash", word_a="word", n_a="n", lang="lang")
    rows = looked_up(rows, words, "b", "hash", word_b="word", n_b="n")
    rows = looked_up(rows, words, "c", "hash", word_c="word", n_c="n")
    rows = looked_up(rows, found, "ab", "key", n_ab="count")
    rows = looked_up(rows, found, "bc", "key", n_bc="count")
    triples = found.where("c != 0")
    parts = triples.select(F.col("ab").alias("key"), "count").union(triples.select("bc", "count"))
    rows = rows.join(parts.groupBy("key").agg(F.max("count").alias("longer")), "key", "left")
    rows = rows.where(F.coalesce(100 * F.col("longer") < settings.cover_percent * F.col("count"), F.lit(True)))

    first = F.struct(F.col("n_a").alias("l"), F.coalesce("n_bc", "n_b").alias("r"))
    second = F.struct(F.col("n_ab").alias("l"), F.col("n_c").alias("r"))
    rows = rows.withColumns({"first": first, "second": second})
    exact = "(cast(1000000 as decimal(7, 0)) * cast(count as decimal(15, 0)) * cast(count as decimal(15, 0)))"
    for side in ("first", "second"):
        size = f"(cast({side}.l as decimal(15, 0)) * cast({side}.r as decimal(15, 0)))"
        rows = rows.withColumn(f"{side}_score", F.expr(f"{exact} div {size}"))
    later = F.coalesce(F.col("second_score") < F.col("first_score"), F.lit(False))
    chosen = F.when(later, F.col("second")).otherwise(F.col("first"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    scored = rows.select(
        "lang",
        F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"),
        F.col("count").alias("a"),
        chosen["l"].alias("l"),
        chosen["r"].alias("r"),
        F.when(later, F.col("second_score")).otherwise(F.col("first_score")).alias("score"),
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    best = scored.withColumn("rank", rank).where(F.col("rank") <= settings.best)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of each language of the table ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
