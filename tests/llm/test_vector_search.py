"""Exact search against a brute-force ranking."""

import numpy as np
from pyspark.sql import functions as F

from paddock.llm import vector_search as V


def _expected(rows, k):
    x = {i: np.floor(np.array(v, np.float64) * 256) for i, v in rows}
    out = set()
    for q in (i for i in x if i % 5 == 0):
        best = sorted((-(x[q] @ x[i]), i) for i in x if i != q and len(x[i]) == len(x[q]))[:k]
        out |= {(q, r + 1, i, int(-s)) for r, (s, i) in enumerate(best)}
    return out


def _found(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return {tuple(r) for r in V.top_k(table, F.col("vec_id") % 5 == 0).collect()}


def test_search(spark, monkeypatch):
    monkeypatch.setattr(V, "VECTORS", 60)
    monkeypatch.setattr(V, "QUERIES", 20)
    monkeypatch.setattr(V, "FEW", 8)
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.2, (6, 16))
    x = (centres[rng.integers(0, 6, 300)] + rng.normal(0, 0.05, (300, 16))).astype(np.float32)
    x[50:60] = x[0]  # ties
    x[70] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(400, None), (405, [1.0, None]), (410, [float("nan")] * 16), (415, [float("inf")] * 16),
           (None, [1.0] * 16), (420, [])]
    assert _found(spark, rows + odd + rows[:3]) == _expected(rows, 5)


def test_few_and_no_vectors(spark):
    rows = [(5, [1.0, 0.5]), (6, [-1.0, 2.0]), (10, [0.5, 0.5]), (15, [3.0])]
    assert _found(spark, rows) == _expected(rows, 5)
    assert _found(spark, []) == set()


def test_only_possible_members_are_left():
    rng = np.random.default_rng(5)
    vectors = np.floor(rng.normal(0, 40, (2000, 64)))
    queries = vectors[:50] + np.floor(rng.normal(0, 3, (50, 64)))
    found = list(V.ImpactIndex(vectors).top(queries, np.full(50, -1), 1))
    assert all(i in members for i, members in enumerate(found))
    assert sum(map(len, found)) < 50 * 100
