"""The whole pipeline on small documents that are made up for the test."""

import os
import random
import tempfile
from collections import defaultdict

import corpus_pipeline
import numpy as np
from tokenizers import Tokenizer

SCHEMA = "doc_id long, source string, lang string, text string, n_chars long, _set string"
SECRET = "password = Zk39fQx81LmPw72r"  # made up for the test


def _run(spark, rows):
    folder = tempfile.mkdtemp(prefix="documents-")
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    return corpus_pipeline.run(spark, folder)


def _rows():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]

    def prose(lines=5):
        return [" ".join(rng.choices(words, k=25)) for _ in range(lines)]

    passage = " ".join(rng.choices(words, k=60))
    texts = {i: "\n".join(prose()) for i in range(120)}
    for i in range(10):
        texts[i] += "\nAll rights reserved by us"
    for i in (20, 21, 22):
        texts[i] += "\n" + passage
    texts[30] += "\n" + SECRET
    base = prose(12)
    for i in range(200, 240):
        texts[i] = "\n".join([*base[:-1], base[-1] + f" {words[i]}"])
    texts |= {300: None, 301: "", 302: "too short", 303: "again and again " * 60}
    rows = [(i, None if i % 50 == 7 else "web", "en", t, None if t is None else len(t), "x") for i, t in texts.items()]
    return rows + [rows[40], rows[40], (None, None, None, None, None, None)], passage


def test_every_stage_takes_effect(spark):
    rows, passage = _rows()
    ids, places = defaultdict(dict), defaultdict(list)
    for r in _run(spark, rows).collect():
        assert r.start not in ids[r.doc_id]
        ids[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {i: tokenizer.decode(sum((x for _, x in sorted(parts.items())), [])[:-1]) for i, parts in ids.items()}
    given = {r[0]: r[3] for r in rows}
    assert not {None, 300, 301, 302, 303} & set(texts)
    assert len([i for i in texts if i >= 200]) == 1
    assert len([i for i in texts if i < 200]) >= 110
    assert not any("All rights reserved" in t or SECRET.split()[-1] in t for t in texts.values())
    assert sum(passage in t for t in texts.values()) == 1
    plain = [i for i in texts if i < 200 and i not in {*range(10), 20, 21, 22, 30}]
    assert all(texts[i] == given[i] for i in plain)


def test_an_empty_table_gives_no_sequences(spark):
    assert _run(spark, []).count() == 0
