"""Ranks and scores against scoring every document for every item."""

import math
import re
from collections import Counter

from betlake.llm import ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def _plain(items, docs, k):
    bags = [(i, Counter(_terms(t))) for i, t in docs]
    size = [sum(b.values()) for _, b in bags]
    n, length = sum(s > 0 for s in size), sum(size)
    held = Counter(t for _, b in bags for t in b)
    asked = {}
    for i, t in items:
        asked.setdefault(i, set()).update(_terms(t))
    out = []
    for item, terms in asked.items():
        found = []
        for (i, bag), s in zip(bags, size):
            m = 50 + 50 * s * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in terms if t in bag)
            if score > 0:
                found.append((-score, i is None, i or 0, i))
        out += [(item, rank, f[3], -f[0]) for rank, f in enumerate(sorted(found)[:k], 1) if item is not None]
    return sorted(out, key=str)


def test_against_all_scores(spark, monkeypatch):
    items = [("a", "The river, the RIVER & 42 boats"), ("b", "café\u00a0x"), ("c", None), ("d", "?!"), ("e", "unknown-word river"),
             ("a", "boats again"), (None, "river")]
    docs = [(i, ("river " * (i % 4) + "boats " * (i % 3) + "filler_word " * (i % 2)).strip()) for i in range(90)]
    docs += [(i, "The boats: 42 CAFÉ café") for i in range(200, 120, -1)]  # copies, more than are asked for
    docs += [(5, None), (6, ""), (7, "river " + "long " * 300_000), (None, "river"), (3, "boats"), (3, "boats"), (None, "river"), (8, "café\u00a0x")]
    table = lambda rows, name: spark.createDataFrame([(*r, "x") for r in rows], name)
    search = lambda: ranked_search.search(table(items, "item_id string, text string, term string"), table(docs, "doc_id long, text string, n string"), k=20)
    want = _plain(items, docs, 20)
    assert sorted((tuple(r) for r in search().collect()), key=str) == want
    monkeypatch.setattr(ranked_search, "BLOCK_PAIRS", 4)  # several blocks of items
    monkeypatch.setattr(ranked_search, "CELLS", 10)
    assert sorted((tuple(r) for r in search().collect()), key=str) == want


def test_empty_tables(spark):
    items = spark.createDataFrame([("a", "x")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    assert ranked_search.search(items.limit(0), docs).count() == 0 and ranked_search.search(items, docs.limit(0)).count() == 0
