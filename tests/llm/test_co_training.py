import random

import numpy as np

from inspectra.llm import co_training

SCHEMA = "doc_id long, text string, lang string, source string, score string"


def test_held_out_accuracy(spark):
    """Made-up documents: poor ones are full of symbols or of one long line of short words."""
    rng = random.Random(2)
    docs = [(None, None, None, None, "x"), (9000, "", "en", "a", None), (9001, None, "en", None, None)]
    for i in range(400):
        words = ["".join(rng.choices("abcdefghijkl", k=rng.randint(3, 9))) for _ in range(rng.randint(60, 200))]
        if i % 4 == 0:
            text = " ".join(w + "###" for w in words)
        else:
            text = "\n".join(" ".join(words[k : k + 12]) for k in range(0, len(words), 12))
        docs.append((i, text, "en", f"s{i % 3}", "x"))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400)] + [(None, 1), (9001, 7)], "doc_id long, quality int")
    table = spark.createDataFrame(docs, SCHEMA)
    got = co_training.score_quality(table, labels).collect()
    assert len(got) == len(docs)
    held = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert held and np.mean([r.kept == (r.doc_id % 4 > 0) for r in held]) > 0.95
    unlearned = co_training.score_quality(table, labels.limit(0)).collect()
    assert all(r.kept and r.score is None for r in unlearned) and len(unlearned) == len(docs)
    assert co_training.score_quality(table.limit(0), labels).count() == 0
