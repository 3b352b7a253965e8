"""Byte-level BPE against the tiktoken library, and round trips."""

import hashlib
import os
import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from betlake.llm import bpe

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_the_library_and_decode_back(spark, path):
    rnd = random.Random(5)
    signs = "ab e\n\t'sñé中文1२!?  \x85\xa0 ​\x1c\x00🙂<|endoftext|>"
    texts = ["".join(rnd.choices(signs, k=rnd.randint(1, 60))) for _ in range(300)]
    texts += [None, "", " ", "  a  b ", "don't we'll", "x" * 5000, "é" * 3000, "ab" * 400 + " " * 300, "word " * 50]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], "again"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = bpe.decode(bpe.encode(docs, path), path).collect()
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    want = [(i, struct.pack(f"<{len(x)}I", *x)) for i, t, _ in rows for x in [library.encode_ordinary(t or "")]]
    order = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted(((r.doc_id, bytes(r.ids)) for r in got), key=order) == sorted(want, key=order)
    assert sorted(bytes(r.decoded) for r in got) == sorted((t or "").encode() for _, t, _ in rows)


def test_empty_table(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(docs, path), path).count() == 0


def test_whole_documents_round_trip(spark, sf001):
    got = bpe.encoding_round_trip(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    wrong = got.join(docs, "doc_id").where(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256) != F.col("decoded_sha256"))
    assert got.count() == docs.count() and wrong.count() == 0
    assert got.where(F.col("ids_sha256") == hashlib.sha256().hexdigest()).count() == docs.where(
        "coalesce(text, '') = ''").count()
