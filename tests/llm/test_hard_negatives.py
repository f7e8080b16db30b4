import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from inspectra.llm import hard_negatives


@pytest.mark.parametrize("shape", [(1, 1, 1), (40, 64, 90), (129, 67, 201), (70, 0, 70)])
@pytest.mark.parametrize("bits", [8, 27])
def test_product_is_exact(shape, bits):
    rng = np.random.default_rng(1)
    n, k, m = shape
    a, b = rng.integers(-(1 << bits), 1 << bits, (n, k)), rng.integers(-(1 << bits), 1 << bits, (k, m))
    assert (hard_negatives.strassen_product(a, b) == a.astype(object) @ b.astype(object)).all()


def _brute(rows):
    whole = [(i, [math.floor(256 * x) for x in v], c) for i, v, c in rows if c is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (i, q, own) in enumerate(whole):
        if i % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(q, v)), j, c) for b, (j, v, c) in enumerate(whole) if b != a and len(v) == len(q))
        for s, p, _ in [x for x in scored if x[2] == own][:5]:
            hard = [x for x in scored if x[2] != own and 30 * -s <= 100 * -x[0] <= 90 * -s][:10]
            out += [(i, p, n, j, -s, -t) for n, (t, j, _) in enumerate(hard, 1)]
    return sorted(out)


def test_same_as_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_TILE", 90)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_TILE", 15)
    monkeypatch.setattr(hard_negatives, "_ANCHORS_AT_ONCE", 7)
    monkeypatch.setattr(hard_negatives, "_SMALL", 4)
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0.1, 0.3) for _ in range(10)], rng.choice([1, 1, 1, 2, 3])) for i in range(400)]
    rows += [(400 + i, [0.5] * 10, i % 2) for i in range(60)] + [rows[20], rows[20]]
    rows += [(600, None, 1), (610, [], 1), (620, [None] * 10, 1), (630, [float("nan")] * 10, 1), (640, [0.1] * 10, None)]
    rows += [(700, [1.0, 2.0], 1), (701, [0.5, 2.0], 1), (702, [0.5, 1.0], 2), (710, [0.0] * 10, 77)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, row string")
    got = hard_negatives.mine(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == _brute(rows)
    assert hard_negatives.mine(df.limit(0), F.lit(True)).count() == 0
