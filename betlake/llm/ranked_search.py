"""Ranked search: the documents that match each item of a list best, by a weighted count of shared terms.

Scores only depend on how often a document holds the terms that some item asks for, and on its length, which
counts in steps. So every document is restricted to the items' vocabulary and grouped with all that have the same
counts and length step: Spark hashes these bags to group them and compares them in full. Each class is scored once,
in its task, against a block of items; what comes out best is expanded to its members by ascending id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from betlake.llm.text import table

#: Terms are runs of letters and digits and of all characters beyond ASCII; A-Z count as lower case.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
BLOCK_PAIRS = 1_000_000  # terms of all items in a block, a few dozen MB at most in every task
CELLS = 4_000_000  # scores computed at a time


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted(set(terms(text.as_py()))) for text in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.binary()))], names=["item", "terms"])


def _bags(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """(id, n, terms, counts): a text's number of terms, and how often it holds those that have a number."""
    for batch in batches:
        sizes, held, counts = [], [], []
        for text in batch.column(1):
            all_ = terms(text.as_py())
            bag = sorted(Counter(map(numbers.get, filter(numbers.__contains__, all_))).items())
            sizes.append(len(all_))
            held.append([t for t, _ in bag])
            counts.append([n for _, n in bag])
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                               pa.array(counts, pa.list_(pa.int32()))], names=["id", "n", "terms", "counts"])


class Postings:
    """The items that ask for each term, and the terms' weights."""

    def __init__(self, items: np.ndarray, terms_: np.ndarray, weights: np.ndarray, n_items: int):
        self.items, self.weights, self.n_items = items[np.argsort(terms_, kind="stable")], weights, n_items
        self.size = np.bincount(terms_, minlength=len(weights))
        self.start = np.cumsum(self.size) - self.size

    def scores(self, term: np.ndarray, tf: np.ndarray, m: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """row x item: the summed parts of all terms; whole numbers far below 2**53, so doubles hold them exactly."""
        part = self.weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * m))
        size = self.size[term]
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - self.start[term], size)
        cell = np.repeat(row * self.n_items, size) + self.items[at]
        return np.bincount(cell, np.repeat(part, size), rows * self.n_items).astype(np.int64).reshape(rows, -1)


def _best(batches: Iterator[pa.RecordBatch], postings: Postings, k: int) -> Iterator[pa.RecordBatch]:
    """(item, score, class, least): the k best of the classes (class, least, m, terms, counts) for each item."""
    best = np.empty((4, 0), np.int64)  # item, score, least id, class
    limit = np.ones(postings.n_items, np.int64)
    for batch in batches:
        lists, counts = batch.column(3), batch.column(4).flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        term, ids = lists.flatten().to_numpy(), batch.column(0).to_numpy()
        least = batch.column(1).fill_null(np.iinfo(np.int64).max).to_numpy()
        m, work = batch.column(2).to_numpy(), np.concatenate([[0], np.cumsum(postings.size[term])])[ends] + np.arange(len(ends)) * postings.n_items
        first = 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(work, work[first] + CELLS, "right")) - 1)
            part = slice(ends[first], ends[last])
            row = np.repeat(np.arange(last - first), np.diff(ends[first:last + 1]))
            scores = postings.scores(term[part], counts[part].astype(np.int64), m[first:last][row], row, last - first)
            row, item = np.nonzero(scores >= limit)
            best = np.hstack([best, [item, scores[row, item], least[first + row], ids[first + row]]])
            best = best[:, np.lexsort((best[3], best[2], -best[1], best[0]))]
            place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
            limit[best[0, place == k - 1]] = best[1, place == k - 1]
            best = best[:, place < k]
            first = last
    yield pa.record_batch([pa.array(best[i]) for i in (0, 1, 3, 2)], names=["item", "score", "class", "least"])


def _search_block(pairs: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """(item, rank, id, score) for one block of (item, term) pairs."""
    spark = docs.sparkSession
    wanted = pairs.toArrow()
    term_names, term = np.unique(np.array(wanted.column("term").to_pylist(), object), return_inverse=True)
    items = wanted.column("item").combine_chunks().dictionary_encode()
    numbers = spark.sparkContext.broadcast({name: i for i, name in enumerate(term_names)})
    kind = docs.schema["id"].dataType.simpleString()
    bags = docs.mapInArrow(lambda x: _bags(x, numbers.value), f"id {kind}, n long, terms array<int>, counts array<int>").checkpoint()
    with_terms, length = bags.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()

    m = F.expr(f"100 - 50 + (50 * n * {with_terms}L) div {max(length or 0, 1)}L").alias("m")
    bags = bags.where(F.size("terms") > 0).select("id", m, "terms", "counts")
    classes = (bags.groupBy("m", "terms", "counts").agg(F.min("id").cast("long").alias("least"), F.count(F.lit(1)).alias("copies"))
               .select(F.monotonically_increasing_id().alias("class"), "least", "m", "terms", "counts", "copies").checkpoint())
    held = np.zeros(len(term_names), np.int64)
    for term_, n in classes.select(F.explode("terms").alias("term"), "copies").groupBy("term").agg(F.sum("copies")).collect():  # the block's terms at most
        held[term_] = n
    weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    postings = spark.sparkContext.broadcast(Postings(items.indices.to_numpy(), term, weights, len(items.dictionary)))
    found = classes.drop("copies").mapInArrow(lambda x: _best(x, postings.value, k), "item long, score long, class long, least long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "least", "class")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("item", "score", "class").checkpoint()

    winners = classes.join(best.select("class").distinct(), "class").select("class", "m", "terms", "counts")
    by_id = Window.partitionBy("class").orderBy(F.asc_nulls_last("id"))
    members = (bags.join(winners, ["m", "terms", "counts"]).select("class", "id")
               .withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k).drop("place"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    ranked = best.join(members, "class").withColumn("rank", rank).where(F.col("rank") <= k)
    names = spark.createDataFrame(pa.table({"item": pa.array(range(len(items.dictionary)), pa.int64()), "name": items.dictionary}))
    return ranked.join(names, "item").select(F.col("name").alias("item"), "rank", "id", "score")


def search(items: DataFrame, docs: DataFrame, item_col: str = "item_id", id_col: str = "doc_id", text_col: str = "text", k: int = 50) -> DataFrame:
    """(item, rank, id, score): the k documents with the highest scores above 0 for each item, equal scores by id.

    A document's score for an item sums ``w * ((10**9 * tf) div (1000 * tf + 20 * m))`` over the item's distinct
    terms: ``tf`` counts the term in the document, ``w`` is floor(1000 * ln((2N + 2) / (2df + 1))) for a term that ``df``
    of the ``N`` documents with terms hold, and ``m`` is 50 plus 50 times the document's length over the mean,
    rounded down. Null and empty texts have no terms. Items of one id are one item; those without an id are left out.
    Documents without an id come last among equal scores, repeated ones have a rank each. Ids of documents are
    integers. Other columns are ignored. Items are searched in blocks; a block reads the documents once.
    """
    pairs = (items.where(items[item_col].isNotNull()).select(items[item_col].alias("item"), items[text_col].alias("text"))
             .mapInArrow(_item_terms, f"item {items.schema[item_col].dataType.simpleString()}, terms array<binary>")
             .select("item", F.explode("terms").alias("term")).distinct().checkpoint())
    blocks = max(1, math.ceil(pairs.count() / BLOCK_PAIRS))
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return reduce(DataFrame.union, [_search_block(pairs.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == i), texts, k) for i in range(blocks)])


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(table(spark, folder, "benchmark"), table(spark, folder, "documents")).select(
        F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
