import random
import re
from collections import Counter

import numpy as np

from inspectra.llm import phrase_mining
from inspectra.llm.phrase_mining import PhraseSettings

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def _texts():
    rng = random.Random(5)
    words = ["New", "york", "city", "the", "of", "été", "A", "b", "x-ray", "naïve", "日本", "q"] + [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [None, "", " ", "..", "one", "a\tb\rc\x0bd\x0ce", "ends with space ", "É é"]
    for _ in range(300):
        parts = rng.choices(words, weights, k=rng.randint(1, 60))
        for _ in range(rng.randint(0, 4)):
            parts.insert(rng.randrange(len(parts) + 1), rng.choice(["New York City", "in  spite\tof", "x-ray naïve, 日本 q", "to be;"]))
        texts.append(" ".join(p + rng.choice(["", "", "", ".", ",", "\n", " \n"]) for p in parts))
    return [(i, t, rng.choice(["en", "en", "en", None, "de"]), None, None) for i, t in enumerate(texts)] + [(5, texts[20], "en", None, None)] * 2


def _brute(rows, least, best):
    counts, total = {}, Counter()
    for _, text, lang, *_ in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in found.items():
            if any(100 * b >= 50 * a for q, b in found.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:best], 1)]
    return sorted(out)


def test_same_as_counting_every_phrase(spark, monkeypatch):
    monkeypatch.setattr(phrase_mining, "PHRASES_PER_TRIE", 40)
    monkeypatch.setattr(phrase_mining, "_BYTES_AT_ONCE", 500)
    monkeypatch.setattr(phrase_mining, "_KEYS_AT_ONCE", 700)
    rows = _texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = phrase_mining.collocations(docs, PhraseSettings(best=50))
    assert sorted(map(tuple, got.collect())) == _brute(rows, 10, 50)
    assert phrase_mining.collocations(docs.limit(0)).count() == 0


def test_trie_counts_overlapping_phrases():
    rng = np.random.default_rng(4)
    hashes = rng.integers(1, 1 << 63, 400).astype(np.uint64)
    text = hashes[np.minimum(rng.geometric(0.03, 30_000), 399)]
    piece = np.cumsum(rng.random(len(text)) < 0.1)
    words = phrase_mining.Words(text, piece, piece, piece, piece, b"")
    want = Counter()
    for i in range(len(text) - 1):
        for k in (2, 3):
            if i + k <= len(text) and piece[i] == piece[i + k - 1]:
                want[tuple(text[i : i + k].tolist()) + (0,) * (3 - k)] += 1
    chosen = [p for i, p in enumerate(want) if i % 3]
    trie = phrase_mining.PhraseTrie(np.array(chosen, np.uint64))
    assert trie.counts(words, np.arange(len(text)))[trie.state].tolist() == [want[p] for p in chosen]


def test_more_tries_need_no_more_scans(spark, monkeypatch):
    docs = spark.createDataFrame(_texts()[:150], SCHEMA).coalesce(1)
    scan, scans = type(docs).mapInArrow, []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, *args, **named: scans.append(df) or scan(df, *args, **named))
    phrase_mining.collocations(docs)
    with_one_trie = len(scans)
    monkeypatch.setattr(phrase_mining, "PHRASES_PER_TRIE", 40)
    phrase_mining.collocations(docs)
    assert len(scans) == 2 * with_one_trie


def test_phrases_travel_in_few_rows(spark):
    """Made-up texts of 30,000 words, all of whose pairs are frequent."""
    rng = random.Random(6)
    docs = spark.createDataFrame([(" ".join(f"w{rng.randrange(20)}" for _ in range(1000)), "en", 1) for _ in range(30)], "text string, lang string, lang_hash long").coalesce(2)
    words = phrase_mining._word_counts(docs)
    places = phrase_mining._places(docs, words, 1, 10)
    assert places.count() <= 2 * phrase_mining._BUCKETS_PER_PART
    n = places.selectExpr("aggregate(n, 0L, (x, y) -> x + y) n").groupBy().sum("n").first()[0]
    assert n == 30 * 999
