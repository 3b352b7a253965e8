"""Quality rules against plain counts, and host verdicts on hand-built hosts."""

import re
from collections import Counter

from pyspark.sql import functions as F

from betlake.llm import quality_rules


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_documents_equal_plain_counts(spark, data_root):
    for folder in ("sf0.01", "odd"):
        got = quality_rules.document_verdicts(spark, f"{data_root}/{folder}").collect()
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()
        key = lambda r: [(x is None, x or 0) for x in r]
        assert sorted((tuple(r[:6]) for r in got), key=key) == sorted(((d.doc_id, *_counts(d.text)) for d in docs), key=key)
        for r in got:
            assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
            assert not (r.kept and r.base_failed)


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "a\x0bb\x0cc\rd", "x " * 9, "x " * 8, " ".join("abcdefghi") * 3, "a\n\na\na \n", "é\x85ü \xa0|"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select(
        "i", quality_rules.measure(F.col("text")).alias("m")).collect()
    for r in rows:
        assert (r.m.n_words, r.m.word_chars, r.m.n_symbols, r.m.n_dup_lines, r.m.n_repeat_words) == _counts(texts[r.i])


def test_hosts_decide_about_their_documents(spark):
    good = " ".join(f"word{i}" for i in range(30))
    styled = good.replace(" ", " | ")
    rows = [("clean", good)] * 400 + [("clean", styled)] + [("mixed", good)] * 60 + [("mixed", styled)] * 40
    rows += [("spam", styled)] * 400 + [("spam", good)] * 2 + [("small", styled), ("small", good), (None, good), (None, styled)]
    rows += [("clean", None), ("clean", "")]
    docs = spark.createDataFrame([(i, h, t, 1, "x") for i, (h, t) in enumerate(rows)],
                                 "doc_id int, source string, text string, n_words int, __rate string")
    kept = quality_rules.passing(docs)
    assert kept.columns == docs.columns
    assert Counter((r.source, r.text == good) for r in kept.collect()) == {
        ("clean", True): 400, ("clean", False): 1, ("mixed", True): 60, ("small", True): 1, (None, True): 1}
    assert quality_rules.passing(docs.limit(0)).count() == 0
