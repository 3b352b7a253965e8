"""Repeated passages against a count of every window."""

import random
import re
from collections import Counter

from betlake.llm.substrings import remove_repeated
from betlake.llm.text import WORD


def _brute(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def test_every_repeated_window_goes(spark):
    rnd = random.Random(2)  # texts made up for the test from random words and shared passages
    word = lambda n: "".join(rnd.choices("abcdefghij", k=n))
    passages = [[word(4) for _ in range(n)] for n in (34, 35, 36, 60, 200)]
    texts = []
    for _ in range(120):
        parts = [[word(5) for _ in range(rnd.randint(0, 60))]]
        for _ in range(rnd.randint(0, 2)):
            p = rnd.choice(passages)
            a = rnd.randint(0, 10)
            parts += [p[a:], [word(5) for _ in range(rnd.randint(0, 9))]]
        texts.append(rnd.choice([" ", "\n", "\t "]).join(w for p in parts for w in p))
    texts += ["same " * 36, "same " * 34, "a b " * 40, None, "", "  ", texts[0], texts[0], "é\x85ü " * 50]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int").drop("n_words").repartition(7)
    rows = remove_repeated(docs).collect()
    got = {r.doc_id: (r.n_words, r.n_removed, " ".join(re.findall(WORD, r.kept_text or ""))) for r in rows}
    assert [got[i] for i in range(len(texts))] == _brute(texts, 35)
    assert all(r.kept_text == texts[r.doc_id] for r in rows if not r.n_removed)


def test_what_is_kept_stays_as_written(spark):
    passage = "\n".join(f"p{i}" for i in range(40))  # made-up texts around one shared passage
    texts = ["  One\n\n  two\t three \n", f" Head\n\n{passage}\n\n  tail  end\n", f"\n{passage}\n  last", f"first \n {passage} \n", f" {passage} "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.kept_text for r in remove_repeated(docs).collect()}
    assert got == {0: texts[0], 1: " Head\n\n\n\n  tail  end\n", 2: "\n  last", 3: "first \n ", 4: ""}


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "x y")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated(docs).collect())
    assert got == [(0, 0), (1, 40), (1, 40)]
    assert remove_repeated(docs.limit(0)).count() == 0
