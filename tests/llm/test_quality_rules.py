import random
import re
from collections import Counter

from inspectra.llm import quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, d2 string"


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(covered),
    )


def _rows():
    """Made-up documents: ordinary ones of two sources, a few full of symbols, and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmno", k=rng.randint(2, 10))) for _ in range(3000)]
    rows = []
    for i in range(400):
        text = " ".join(rng.choices(words, k=rng.randint(60, 300)))
        if i % 40 == 7:
            text = " ".join(w + "###" for w in text.split())
        rows.append((i, text, "en", "hot" if i % 4 else None, 1, "x"))
    odd = [None, "", " \t\n", "a b c a b c", "é ü 日本 \x1c x", "l\nl\n \n \nl", "tick tock " * 400, "one two three " + "x " * 60]
    return rows + [(1000 + i, t, None, "rare", None, None) for i, t in enumerate(odd)] + [rows[0], rows[0]]


def test_counts_and_verdicts(spark):
    rows = _rows()
    got = quality_rules.document_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        assert tuple(r)[1:6] == _counts(texts[r.doc_id])
        failed = r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words
        assert r.base_failed == failed
        assert r.kept == (not failed and not (r.doc_id < 400 and r.doc_id % 40 == 7))


def test_a_rare_language_is_judged_too(spark):
    """Made-up texts: the rare language has longer words, and two of its texts are full of symbols."""
    rng = random.Random(6)
    words = ["".join(rng.choices("pqrstuvwxyz", k=rng.randint(8, 24))) for _ in range(3000)]
    rare = [" ".join(rng.choices(words, k=rng.randint(80, 300))) for _ in range(20)]
    rare[3], rare[11] = (" ".join(w + "###" for w in rare[i].split()) for i in (3, 11))
    rows = _rows()[:400] + [(2000 + i, t, "xx", "rare", 1, "x") for i, t in enumerate(rare)]
    got = quality_rules.document_verdicts(spark.createDataFrame(rows, SCHEMA)).where("doc_id >= 2000 and not kept")
    assert {r.doc_id for r in got.collect()} == {2003, 2011}


def test_filter_keeps_all_columns_of_good_rows(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    kept = quality_rules.keep_good(docs)
    assert kept.schema == docs.schema
    expected = Counter(r.doc_id for r in quality_rules.document_verdicts(docs).where("kept").collect())
    assert Counter(r.doc_id for r in kept.collect()) == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert quality_rules.document_verdicts(docs).count() == 0
    assert quality_rules.keep_good(docs).count() == 0
