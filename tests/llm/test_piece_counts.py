import os
import random

import regex

from inspectra.llm import piece_counts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _greedy(word, entries):
    """Longest match at each position, by trying every length."""
    at = n = 0
    while at < len(word):
        size = next((k for k in range(len(word) - at, 0, -1) if word[at : at + k] in entries), 0)
        if not size:
            return 1
        at, n = at + size, n + 1
    return n


def test_small_vocabularies_match_greedy_search():
    rng = random.Random(8)
    for _ in range(60):
        entries = {tuple(rng.choices([97, 98, 99], k=rng.randint(1, 6))) for _ in range(15)}
        entries |= {(*x, 256) for x in entries if rng.random() < 0.5} | {(256,)} | ({(97,), (98,), (99,)} if rng.random() < 0.7 else set())
        count = piece_counts.PieceCounter(entries)
        for _ in range(100):
            word = bytes(rng.choices([97, 98, 99], k=rng.randint(1, 25)))
            assert count(word) == _greedy((*word, 256), entries)


def test_documents(spark):
    with open(VOCABULARY, "rb") as file:
        entries = set(piece_counts.read_vocabulary(file.read()))
    rng = random.Random(9)
    texts = [None, "", " \n", "Don't STOP, it's 2024!", "日本 é é ñandú", "x" * 3000]
    texts += [" ".join("".join(rng.choices("aeinrst", k=rng.randint(1, 15))) for _ in range(60)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], None)], "doc_id long, text string, n_words string")
    got = piece_counts.count_pieces(docs, VOCABULARY).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        text = regex.sub("é", "é", texts[r.doc_id] or "").lower()
        words = regex.findall(piece_counts.WORD_PATTERN, text)
        assert (r.n_words, r.n_pieces) == (len(words), sum(_greedy((*w.encode(), 256), entries) for w in words))
    assert piece_counts.count_pieces(docs.limit(0), VOCABULARY).count() == 0
