import math
import random

from pyspark.sql import functions as F

from inspectra.llm import bit_sliced_search


def _brute(rows, k):
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (i, q) in enumerate(whole):
        if i % 10 == 0:
            scores = [(-sum(x * y for x, y in zip(q, v)), j) for b, (j, v) in enumerate(whole) if b != a and len(v) == len(q)]
            out += [(i, n + 1, j, -s) for n, (s, j) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_same_as_all_scores(spark, monkeypatch):
    monkeypatch.setattr(bit_sliced_search, "ROWS_PER_BLOCK", 150)
    monkeypatch.setattr(bit_sliced_search, "QUERIES_PER_BLOCK", 20)
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)]) for i in range(400)]
    rows += [(400 + i, [0.5] * 8) for i in range(30)] + [rows[20], rows[20], (500, [0.0] * 8), (510, [9.0, -70.0] * 4)]
    rows += [(600, None), (610, []), (620, [None] * 8), (630, [float("nan")] * 8), (640, [float("inf")] + [0.0] * 7)]
    rows += [(700, [1.0, 2.0]), (701, [0.5, 0.5])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, row string")
    got = bit_sliced_search.search(bit_sliced_search.integer_vectors(df), F.col("vec_id") % 10 == 0, 5)
    assert sorted(map(tuple, got.collect())) == _brute(rows, 5)
    assert bit_sliced_search.search(bit_sliced_search.integer_vectors(df.limit(0)), F.lit(True)).count() == 0
