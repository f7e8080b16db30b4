import math
import random

from pyspark.sql import functions as F

from inspectra.llm import cluster_tree
from inspectra.llm.cluster_tree import ClusterTreeSettings

SCHEMA = "vec_id long, embedding array<float>, row string, leaf int"


def _rows(n, width=8):
    rng = random.Random(3)
    centers = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(12)]
    rows = [(i, [c + rng.gauss(0, 0.5) for c in rng.choice(centers)]) for i in range(n)]
    rows += [(n + i, [0.5] * width) for i in range(200)] + [rows[20], rows[20]]
    rows += [(9600, None), (9620, []), (9640, [None] * width), (9660, [float("nan")] * width)]
    rows += [(9680, [float("inf")] + [0.0] * (width - 1)), (9700, [0.0] * width), (9720, [1.0, 2.0]), (9721, [0.5, 0.5])]
    return rows


def _brute(df, k):
    rows = [(r[0], r[1]) for r in df.collect()]
    whole = [(i, v) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    out = []
    for a, (i, q) in enumerate(whole):
        if i % 20 == 0:
            scores = [(-math.fsum(x * y for x, y in zip(q, v)), j) for b, (j, v) in enumerate(whole) if b != a and len(v) == len(q)]
            out += [(i, n + 1, j, round(-s, 9)) for n, (s, j) in enumerate(sorted(scores)[:k])]
    return out


def test_one_leaf_gives_all_neighbours(spark):
    df = spark.createDataFrame([(i, v, "x", None) for i, v in _rows(300)], SCHEMA).repartition(3)
    got = cluster_tree.search(df, F.col("vec_id") % 20 == 0, 7, ClusterTreeSettings(rows_per_leaf=10_000))
    assert sorted((*r[:3], round(r[3], 9)) for r in got.collect()) == sorted(_brute(df, 7))


def test_tree_finds_nearly_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(cluster_tree, "ROWS_PER_BLOCK", 300)
    monkeypatch.setattr(cluster_tree, "QUERIES_PER_GROUP", 40)
    df = spark.createDataFrame([(i, v, "x", None) for i, v in _rows(2000)], SCHEMA)
    settings = ClusterTreeSettings(sample_rows=1000, rows_per_leaf=20)
    got = [(*r[:3], round(r[3], 9)) for r in cluster_tree.search(df, F.col("vec_id") % 20 == 0, 20, settings).collect()]
    want = _brute(df, 20)
    assert len(got) == len(want)
    assert len({(q, i) for q, _, i, _ in got} & {(q, i) for q, _, i, _ in want}) >= 0.9 * len({(q, i) for q, _, i, _ in want})
    true = {(q, i): s for q, _, i, s in _brute(df, 10**6)}
    assert all(true[q, i] == s for q, _, i, s in got)


def test_no_usable_vectors(spark):
    df = spark.createDataFrame([(0, None, "x", None), (20, [0.0], "x", None)], SCHEMA)
    assert cluster_tree.search(df, F.lit(True)).collect() == []
