"""Codes, errors and codebooks against plain rounds over all distances."""

import numpy as np
import pytest

from betlake.llm import vector_codes


def _plain(rows, positions, entries, rounds):
    x = np.floor(256 * np.array([v for _, v in rows])).astype(np.int64).reshape(len(rows), positions, -1)
    books = x[np.array(sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, rows[i][1]))[:entries])].transpose(1, 0, 2).copy()
    nearest = lambda p: ((x[:, p, None] - books[p]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for p in range(positions):
            label = nearest(p).argmin(axis=1)
            for k in set(label.tolist()):
                books[p, k] = x[label == k, p].sum(axis=0) // (label == k).sum()
    codes = ["".join(f"{nearest(p)[i].argmin():02x}" for p in range(positions)) for i in range(len(rows))]
    errors = [sum(int(nearest(p)[i].min()) for p in range(positions)) for i in range(len(rows))]
    return sorted(zip([r[0] for r in rows], codes, errors), key=str), books


@pytest.mark.parametrize("spread, block", [(0.05, 8192), (2.0, 100)])
def test_against_plain_rounds(spark, monkeypatch, spread, block):
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    monkeypatch.setattr(vector_codes, "LEAF", 4)
    rng = np.random.default_rng(1)
    x = rng.standard_normal((5, 8))[rng.integers(0, 5, 700)] + spread * rng.standard_normal((700, 8))
    rows = [(int(i), v) for i, v in zip(rng.permutation(700), np.round(x, 1).tolist())]  # rounded: many equal distances
    rows += [rows[0], (None, rows[1][1]), (9999, [0.0] * 8), (9998, [-60000.0] * 8)]
    odd = [(1, None), (2, []), (3, [None] + [1.0] * 7), (4, [float("nan")] * 8), (5, [float("inf")] * 8), (6, [1.0]), (7, [1e30] * 8)]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, label string")
    got, books = vector_codes.compress(vectors, positions=4, entries=12, rounds=2)
    want, want_books = _plain(rows, 4, 12, 2)
    assert (books == want_books).all()
    assert sorted(((r.vec_id, r.code, r.error) for r in got.collect()), key=str) == want and got.columns == ["vec_id", "label", "code", "error"]


def test_tight_groups_belong_to_entries_whole():
    """Where the vectors lie in groups, balls are owned whole and their points never measured."""
    rng = np.random.default_rng(2)
    centres = rng.integers(-5000, 5000, (20, 1, 4))
    trees = vector_codes.plant(centres[rng.integers(0, 20, 4000)] + rng.integers(-9, 9, (4000, 1, 4)))
    left = vector_codes.possible(trees, centres.transpose(1, 0, 2))
    assert (left.sum(axis=1)[trees["leaf"]] == 1).mean() > 0.99


def test_no_vectors(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vector_codes.compress(none)[0].count() == 0 and vector_codes.compress(none.limit(0))[0].count() == 0
