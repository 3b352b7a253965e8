"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before kept. Its rows are written as Parquet and read again, so a lost
executor costs a part of one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.llm import importance, packing, quality_rules, similar_texts, substrings
from betlake.llm.text import table, tokenizer_file
from betlake.session import shared_dir


def follow_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.passing(docs)


def look_like_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn for their likeness to text labelled as good."""
    return importance.resample(docs, table(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return similar_texts.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that others (or they themselves) repeat."""
    cut = substrings.remove_repeated(docs)
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return cut.select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents that fill sequences of 2048 tokens."""
    return packing.pack(packing.tokenised(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality rules", follow_rules),
    ("quality classifier", look_like_good_text),
    ("n-gram Jaccard join", keep_one_of_each),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; what each returns stays under the session's shared folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        out = f"{folder}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
