import random
from zlib import crc32

import numpy as np

from inspectra.llm import toxicity


def test_held_out_accuracy(spark):
    """Made-up texts in which invented stems stand for insults."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklm", k=rng.randint(3, 9))) for _ in range(2000)]
    docs, labels = [(None, None, "x"), (5000, "", "x"), (5001, None, None)], [(5000, None), (None, 1), (5001, 3)]
    for i in range(900):
        text, toxic = rng.choices(words, k=rng.randint(20, 200)), int(i % 7 == 0)
        if toxic:
            text += [f"zorg{rng.choice(words)}" if i % 2 else "plonkers," for _ in range(3)]
        docs.append((i, " ".join(text), "x"))
        labels.append((i, toxic))
    got = toxicity.score_documents(
        spark.createDataFrame(docs, "doc_id long, text string, votes string"),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    ).collect()
    assert len(got) == len(docs)
    held = [r for r in got if r.held_out and r.doc_id is not None]
    assert all((crc32(str(r.doc_id).encode()) % 3 == 1) == r.held_out for r in got if r.doc_id is not None)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    assert np.mean([r.predicted == (r.doc_id % 7 == 0 and r.doc_id < 900) for r in held]) > 0.97
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert toxicity.score_documents(empty, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
