import random

from inspectra.llm import line_templates

SCHEMA = "doc_id long, text string, n_chars long, lines string"


def _rows():
    """Made-up documents: boilerplate in own texts, and copies of one text with small changes."""
    rng = random.Random(4)

    def prose(k=12):
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(k))

    names = ["Ann", "Bo", "Cy", "Di", "Ed", "Flo", "Gus", "Hal"]
    texts = []
    for i in range(40):
        lines = [prose() for _ in range(6)]
        if i % 2:
            lines.insert(2, f"Page {i} of {i + 7}")
        if i % 4 == 0:
            lines.append(f"This long report was written and checked by {names[i // 4 % 8]} for everyone")
        texts.append("\n".join(lines))
    base = [prose() for _ in range(8)]
    for i in range(60):
        texts.append("\n".join(base if i % 3 else [*base[:4], prose(), *base[5:]]))
    texts += [None, "", "\n\n", "ok\nok"]
    return [(i, t, len(t or ""), "x") for i, t in enumerate(texts)] + [(0, texts[0], None, None)]


def test_boilerplate_goes_and_copies_stay(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    clean = line_templates.drop_recurring_lines(docs)
    assert clean.schema.simpleString() == docs.schema.simpleString()
    got = clean.collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        text = texts[r.doc_id]
        if text and r.doc_id < 40:
            text = "\n".join(x for x in text.split("\n") if not x.startswith(("Page ", "This long report")))
        assert r.text == text
        assert r.n_chars in (None, len(text or ""))
    assert line_templates.drop_recurring_lines(docs.limit(0)).count() == 0


def _kept(spark, texts, line):
    """How many of the documents still hold the line."""
    docs = spark.createDataFrame([(i, t, len(t), "x") for i, t in enumerate(texts)], SCHEMA)
    return sum(line in r.text.split("\n") for r in line_templates.drop_recurring_lines(docs).collect())


def _lines(rng, k, words=12):
    """Made-up lines of random words."""
    return [" ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(words)) for _ in range(k)]


def test_a_large_group_of_copies_does_not_shield_boilerplate(spark):
    rng = random.Random(7)
    notice = "All rights are reserved by the owners"
    own = ["\n".join([*_lines(rng, 5), notice]) for _ in range(12)]
    copied = _lines(rng, 7)
    near = ["\n".join([*copied[:i % 7], *_lines(rng, 1), *copied[i % 7 + 1:], notice]) for i in range(40)]
    texts = [*own, *["\n".join([*copied, notice])] * 60, *near]
    assert _kept(spark, texts, notice) == 0
    assert _kept(spark, texts, copied[0]) == 60 + sum(i % 7 != 0 for i in range(40))


def test_no_boilerplate_line_names_the_family_of_its_documents(spark):
    rng = random.Random(8)
    notices = _lines(rng, 8, words=6)
    texts = ["\n".join([*_lines(rng, 1, words=30), notice]) for notice in notices for _ in range(10)]
    docs = spark.createDataFrame([(i, t, len(t), "x") for i, t in enumerate(texts)], SCHEMA)
    clean = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert clean == {i: t.split("\n")[0] for i, t in enumerate(texts)}


def test_one_document_keeps_a_passage_that_recurs(spark):
    rng = random.Random(9)
    passage, = _lines(rng, 1, words=60)
    short, = _lines(rng, 1)
    copied = _lines(rng, 4, words=60)
    texts = ["\n".join([*_lines(rng, 3, words=60), passage, short]) for _ in range(4)]
    texts += ["\n".join([*copied, *_lines(rng, 1)]) for _ in range(3)]
    docs = spark.createDataFrame([(i, t, len(t), "x") for i, t in enumerate(texts)], SCHEMA)
    clean = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    keepers = [i for i in range(4) if passage in clean[i]]
    assert len(keepers) == 1
    assert clean == {i: t if i in keepers else t.replace(passage + "\n", "") for i, t in enumerate(texts)}


def test_short_lines_that_differ_in_names_recur(spark):
    rng = random.Random(10)
    names = ["Ann Lee", "Bo Ray", "Cy Fox", "Di Orr", "Ed Poe", "Flo Kay"]  # made up for the test
    texts = ["\n".join([*_lines(rng, 3), f"Posted by {name}", f"we {name.lower()} alone"]) for name in names]
    docs = spark.createDataFrame([(i, t, len(t), "x") for i, t in enumerate(texts)], SCHEMA)
    clean = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert clean == {i: t.replace(f"Posted by {names[i]}\n", "") for i, t in enumerate(texts)}


def test_drops_match_counting_by_hand(spark):
    """Unrelated texts, so every text is a family of its own."""
    rng = random.Random(11)
    pool = _lines(rng, 12, words=5) + _lines(rng, 4, words=55)
    texts = ["\n".join([*_lines(rng, 12, words=30), *rng.sample(pool, 3)]) for _ in range(25)]
    docs = spark.createDataFrame([(i, t, len(t), "x") for i, t in enumerate(texts)], SCHEMA)
    clean = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    for line in pool:
        holders = [i for i, t in enumerate(texts) if line in t]
        left = [i for i in holders if line in clean[i]]
        if len(line.split()) >= 50:
            assert len(left) == min(1, len(holders))
        else:
            assert left == ([] if len(holders) >= 5 else holders)
    assert all(clean[i].split("\n")[:12] == t.split("\n")[:12] for i, t in enumerate(texts))


def test_only_texts_that_may_lose_lines_are_shuffled(spark):
    """Made-up texts: long ones of their own, and some that share a line."""
    rng = random.Random(8)

    def prose(k):
        return " ".join("".join(rng.choices("abcdefghij", k=8)) for _ in range(k))

    texts = [prose(60) for _ in range(100)] + [f"{prose(12)}\nall rights reserved by the press" for _ in range(8)]
    docs = spark.createDataFrame([(i, t, len(t), None) for i, t in enumerate(texts)], SCHEMA)
    found = line_templates._with_drops(docs, line_templates.TemplateSettings())
    rows = found.select("doc.doc_id", "drop").collect()
    assert sorted(r.doc_id for r in rows) == list(range(108))
    assert {r.doc_id: r.drop for r in rows if r.drop} == {i: [1] for i in range(100, 108)}
    assert "Union" in found._jdf.queryExecution().optimizedPlan().toString()


def test_lines_that_cannot_recur_are_not_followed(spark, monkeypatch):
    """Made-up texts: most lines stand in one of them."""
    rng = random.Random(12)
    notice, rare = _lines(rng, 2, words=6)
    texts = ["\n".join([*_lines(rng, 10), notice, *[rare] * (i < 4)]) for i in range(30)]
    docs = spark.createDataFrame([(i, t, len(t), None) for i, t in enumerate(texts)], SCHEMA)
    store, kept = line_templates.stored, {}
    monkeypatch.setattr(line_templates, "stored", lambda df, name: kept.setdefault(name, store(df, name)))
    found = line_templates._with_drops(docs, line_templates.TemplateSettings())
    assert {tuple(r.drop) for r in found.select("drop").collect()} == {(10,)}
    assert 30 <= kept["repeated"].count() < 40
    assert "SortMergeJoin" in found._jdf.queryExecution().executedPlan().toString()
