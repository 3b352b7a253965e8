"""Near-duplicate classes and links against all pairs."""

import random

from betlake.llm import similar_texts


def _brute(texts, n=5, threshold=0.8):
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set()))
    near = [[j for j in range(len(sets)) if j != i and sets[i] and sets[j]
             and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]) - 1e-9] for i in range(len(sets))]
    top = list(range(len(sets)))
    for _ in sets:
        top = [min([top[i], *(top[j] for j in near[i])]) for i in range(len(sets))]
    return {i: (top[i], len(near[i])) for i in range(len(sets))}


def _texts():
    rnd = random.Random(4)  # made up for the test: originals, copies with changed words, and unrelated texts
    word = lambda: "".join(rnd.choices("abcdefgh", k=5))
    texts = []
    for size in (1, 1, 2, 3, 40):
        original = [word() for _ in range(300)]
        for _ in range(size):
            copy = list(original)
            for _ in range(rnd.randint(0, 4)):
                copy[rnd.randrange(300)] = word()
            texts.append(" ".join(copy))
    return texts + [texts[0], texts[0], "a b", "a b", "a  b ", "b a", None, None, "", " \n", "x " * 9, "x " * 12]


def test_classes_and_links_equal_all_pairs(spark, monkeypatch):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    want = _brute(texts)
    for block in (1000, 7):  # 7: a large bucket is compared in pairs of blocks
        monkeypatch.setattr(similar_texts, "BLOCK", block)
        got = {r.id: (r.class_id, r.n_links) for r in similar_texts.similarity_classes(docs).collect()}
        assert got == want


def test_one_of_each_class_stays(spark):
    texts = _texts()
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(0, texts[0], 99)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, head int")
    kept = similar_texts.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for c, _ in _brute(texts).values()})


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_texts.similarity_classes(docs).count() == 0
