"""Nearest neighbours: recall against all distances, ties, and vectors that take no part."""

import numpy as np
from pyspark.sql import functions as F

from betlake.llm import nearest


def _exact(ids, x, query, k=10):
    d = np.sqrt(((x - x[ids == query][0]) ** 2).sum(axis=1))
    order = np.lexsort((ids, d))
    return [(int(ids[i]), float(d[i])) for i in order if ids[i] != query][:k]


def test_stored_embeddings(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").where("embedding is not null").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    got = {}
    for r in nearest.nearest_embeddings(spark, f"{data_root}/sf0.1").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == sorted(i for i in ids.tolist() if i % 100 == 0)
    hits = [len({i for i, _ in got[q]} & {i for i, _ in _exact(ids, x, q)}) / 10 for q in got]
    assert np.mean(hits) >= 0.97
    q = min(got)
    assert all(abs(s - dict(_exact(ids, x, q, len(ids)))[i]) < 1e-12 for i, s in got[q])


def test_ties_and_odd_vectors(spark, monkeypatch):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0, 0.0]), (5, [1.0, 1.0, 0.0]), (3, [1.0, -1.0, 0.0]), (4, [1.0, 0.0, 0.0]), (100, [0.0, 5.0, 0.0]), (7, None),
            (8, []), (9, [0.0, 0.0, 0.0]), (10, [nan, 1.0, 0.0]), (11, [inf, 1.0, 0.0]), (12, [None, 1.0, 0.0]), (13, [1.0]), (200, None)]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, code string")
    want = {0: [(4, 0.0), (3, 1.0), (5, 1.0), (100, 26 ** 0.5)], 100: [(5, 17 ** 0.5), (0, 26 ** 0.5), (4, 26 ** 0.5), (3, 37 ** 0.5)]}
    for block in (20_000, 1):
        monkeypatch.setattr(nearest, "QUERY_BLOCK", block)
        got = nearest.search(nearest.index(vectors), F.col("id") % 100 == 0).orderBy("query_id", "rank").collect()
        assert [(r.query_id, r["rank"], r.id, r.score) for r in got] == [(q, i + 1, *x) for q in want for i, x in enumerate(want[q])]
    assert nearest.search(nearest.index(vectors.limit(0)), F.col("id") % 100 == 0).count() == 0


def test_very_small_and_very_large_vectors(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.standard_normal((60, 4)) * size for size in (1e-30, 1e-170, 1.0, 1e25)])
    ids = np.arange(len(x)) * 20
    vectors = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x)], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.search(nearest.index(vectors), F.col("id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    assert got == {q: _exact(ids, x, q) for q in got} and len(got) == len(x) / 5
