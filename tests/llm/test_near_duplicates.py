import random
import re
from collections import Counter

from inspectra.llm import near_duplicates
from inspectra.llm.near_duplicates import NearDuplicateSettings

SCHEMA = "doc_id long, text string, kept string, node string"


def _rows():
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(800)]
    texts = [None, "", "\n ", "one", "One ", "one two", "ONE\ttwo", "é É", "É é"]
    texts += [" ".join(rng.choices(words, k=rng.randint(20, 120))) for _ in range(60)]
    for size, edits in ((150, 6), (40, 3), (30, 11)):
        base = rng.choices(words, k=100)
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, edits)):
                copy[rng.randrange(100)] = rng.choice(words)
            texts.append(" ".join(copy))
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[j], None, "x") for i, j in enumerate(order)] + [(order.index(20), texts[20], "again", None)]


def _groups(rows, k):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        n = min(k, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set())
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, r in enumerate(rows):
        least[find(i)] = min(r[0], least.get(find(i), r[0]))
    return Counter((r[0], len(sets[i]), least[find(i)]) for i, r in enumerate(rows))


def test_groups_are_exact(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicates.group_documents(docs, NearDuplicateSettings(words=2)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == _groups(rows, 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_one_row_per_group_stays(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    assert sorted(r.doc_id for r in kept.collect()) == sorted({least for _, _, least in _groups(rows, 5)})
    assert near_duplicates.keep_one_per_group(docs.limit(0)).count() == 0


def test_no_link_is_lost_among_near_misses(spark, monkeypatch):
    """Most copies differ too much from each other, so links must be found by what the copies have in common."""
    monkeypatch.setattr(near_duplicates, "_FEW", 2)
    rng = random.Random(9)
    words = [f"w{i}" for i in range(500)]
    texts = [rng.choices(words, k=100)]
    while len(texts) < 260:
        copy = list(texts[0] if rng.random() < 0.7 else rng.choice(texts))
        for _ in range(rng.randint(2, 9)):
            copy[rng.randrange(100)] = rng.choice(words)
        texts.append(copy)
    rows = [(i, " ".join(t), None, None) for i, t in enumerate(texts)]
    got = near_duplicates.group_documents(spark.createDataFrame(rows, SCHEMA), NearDuplicateSettings(words=2)).collect()
    want = _groups(rows, 2)
    assert 20 < len({least for _, _, least in want}) < 240
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


def test_near_misses_are_hardly_compared(spark, monkeypatch):
    """Many texts made from one, all a little too different, must not be compared pair by pair."""
    compared = []
    links = near_duplicates._links

    def counted(pairs, sets, settings):
        compared.append(pairs.count())
        return links(pairs, sets, settings)

    monkeypatch.setattr(near_duplicates, "_links", counted)
    rng = random.Random(4)
    base = [f"w{i}" for i in range(200)]
    edits = [[f"e{i}-{j}" for j in range(12)] for i in range(200)]  # copies share some of their edits
    rows = []
    for i in range(200):
        copy = list(base)
        for at in rng.sample(range(200), 20):
            copy[at] = rng.choice(edits[at])
        rows.append((i, " ".join(copy), None, None))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicates.group_documents(docs, NearDuplicateSettings(words=2)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == _groups(rows, 2)
    assert sum(compared) < len(rows) ** 2 // 10  # a fifth of all pairs
