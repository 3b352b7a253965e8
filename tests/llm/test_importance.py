"""Importance resampling: held-out accuracy, the exact cut, and odd rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from betlake.llm import importance


def test_kth_largest_equals_a_sort(spark):
    rnd = random.Random(1)
    values = [rnd.choice([rnd.gauss(0, 1), 0.5, -1e9, rnd.random() * 1e-12]) for _ in range(500)]
    rows = spark.createDataFrame([(v,) for v in values], "x double").repartition(3).cache()
    for k in (1, 2, 77, 499, 500):
        assert importance.kth_largest(rows, "x", k) == sorted(values)[-k]
    assert importance.kth_largest(rows, "x", 0) == float("inf")


def test_grams_of_each_row():
    import pyarrow as pa
    texts = ["abcd", None, "", "abc", "xabcdx", "abcdabcd"]
    for part in (pa.array(texts), pa.array(["zz", *texts])[1:]):
        (_, last, grams, row), = importance._grams(part)
        assert last == 6 and np.bincount(row, minlength=6).tolist() == [1, 0, 0, 0, 3, 5]
        assert grams[0] == grams[2] == grams[4] == grams[8]


def _corpus():
    rnd = random.Random(6)  # texts and insults made up for the test
    stems = ["".join(rnd.choices("abcdefghi", k=3)) for _ in range(60)]
    rows = []
    for i in range(1500):
        words = ["".join(rnd.choices(stems, k=2)) for _ in range(rnd.randint(30, 200))]
        bad = i % 5 == 0
        for _ in range(len(words) // 12 if bad else 0):
            words.insert(rnd.randrange(len(words)), "zorkish" + rnd.choice(["", "er", "en"]))
        rows.append((i, " ".join(words), bad))
    return rows


def test_unlabelled_documents_are_parted(spark):
    rows = _corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(9000, None, "x"), (9001, "", "x"), (None, "ab", "x")],
                                 "doc_id long, text string, weight string").repartition(4)
    labels = spark.createDataFrame([(i, 1, int(bad)) for i, _, bad in rows if i % 2], "doc_id long, quality int, toxic int")
    kept = importance.resample(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    unseen = [(i, bad) for i, _, bad in rows if not i % 2]
    assert np.mean([i in ids for i, bad in unseen if not bad]) > 0.95
    assert np.mean([i in ids for i, bad in unseen if bad]) < 0.05
    assert not ids & {9000, 9001, None}


def test_weights_equal_a_plain_count(spark):
    rnd = random.Random(9)
    texts = ["".join(rnd.choices("abcé ", k=rnd.choice([3, 4, 9, 80, 3000]))) for _ in range(60)] + ["", None, "ab"]
    good = set(range(0, 60, 3))

    def buckets(text):
        data = (text or "").encode()
        return [(int.from_bytes(data[i:i + 4], "little") * 0x9E3779B1 % 2 ** 32) >> (32 - importance.BITS) for i in range(len(data) - 3)]
    raw = Counter(b for t in texts for b in buckets(t))
    target = Counter(b for i in good for b in buckets(texts[i]))
    share = sum(target.values()) / sum(raw.values())

    def weight(text):
        found = [math.log((target[b] + importance.PRIOR) / (raw[b] * share + importance.PRIOR)) for b in buckets(text)]
        return sum(min(w, 0) for w in found) / len(found) / importance.TEMPERATURE if found else None
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    weights = importance.ngram_weights(docs, np.array(sorted(good)))
    got = dict(docs.select("doc_id", importance.log_weight(spark, docs.text, weights)).collect())
    for i, text in enumerate(texts):
        assert got[i] == (None if weight(text) is None else pytest.approx(weight(text), rel=1e-4, abs=1e-4))


def test_noise_is_gumbel_and_repeatable(spark):
    docs = spark.createDataFrame([(i, f"text {i % 50}") for i in range(4000)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    noisy, _ = importance.drawn(docs, labels)  # without good text every weight is 0
    first, second = (np.array([r[0] for r in docs.select(noisy).collect()]) for _ in range(2))
    assert (first == second).all()
    for q in (0.1, 0.5, 0.9):
        assert abs(np.mean(first <= -math.log(-math.log(q))) - q) < 0.03


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.doc_id for r in importance.resample(docs, labels).collect()] == [1]
    assert importance.resample(docs.limit(0), labels).count() == 0
