"""Packing: ids against the tokenizers library, whole documents, gapless sequences."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from betlake.llm import packing


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _check(pieces, ids, length):
    """Every id lies in one piece, and sequences have no gap and are full but for the last."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert set(by_doc) == set(ids)
    for doc, own in by_doc.items():
        at = 0
        for p in sorted(own, key=lambda p: p.start):
            part = np.array(ids[doc][p.start:p.start + p.length], "<u4")
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids[doc]), zlib.crc32(part.tobytes()))
            at += p.length
        assert at == len(ids[doc])
    fill = {}
    for sequence, own in by_sequence.items():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at and p.length > 0
            at += p.length
        fill[sequence] = at
    assert sorted(fill) == list(range(len(fill)))
    assert all(fill[s] == length for s in range(len(fill) - 1)) and fill[len(fill) - 1] <= length


def test_pieces_hold_the_library_ids(spark, path):
    rnd = random.Random(8)
    signs = "abcE ñÉ中Σσς1٣!?.'s\n\t\x85　\x1c​\x00İǅ🙂</w>"
    texts = ["".join(rnd.choices(signs, k=rnd.randint(1, 80))) for _ in range(250)]
    texts += [None, "", "   ", "<|endoftext|> <|startoftext|>", "long " * 900, "x" * 3000, "We'll don't é É"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(5)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    ids = {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    _check(packing.pack(packing.tokenised(docs, path), 64).collect(), ids, 64)


def test_documents(spark, sf001, path):
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    ids = {d.doc_id: library.encode(d.text or "", add_special_tokens=False).ids + [1] for d in docs}
    _check(packing.packed_documents(spark, sf001).collect(), ids, 2048)


def test_repeated_rows_and_empty_table(spark, path):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    pieces = packing.pack(packing.tokenised(docs, path), 64).collect()
    assert sum(p.length for p in pieces) == 3 + 3 + 2
    assert packing.pack(packing.tokenised(docs.limit(0), path), 64).count() == 0
