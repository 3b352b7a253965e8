"""Quality classifier by importance resampling: keep the documents that look drawn from good text.

Two generative models over hashed byte n-grams, one of the labelled good text (the target) and one of all text
as it comes, give every document a weight. Gumbel noise on the weights and a cut at the k-th largest draw k
documents without replacement. How many to draw follows from labelled documents that the models never saw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.llm.text import table

BITS = 18
MOST_LABELS = 200_000
PRIOR = 2.0  # occurrences by which a rare n-gram's ratio is drawn to 1
TEMPERATURE = 0.003  # documents whose mean log ratios differ by less are told apart by chance more than by weight
CLEAN_LOST_COSTS = 3.0  # a good document lost weighs as much as so many bad ones kept


def _grams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, one past the last, bucket of each 4-byte n-gram, row of each), for some rows at a time."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + 2_000_000, "right")) - 1)
        last = min(last, len(texts))
        part = data[ends[first]:ends[last]].astype(np.uint32)
        sizes = np.diff(ends[first:last + 1])
        if len(part) < 4:
            yield first, last, np.empty(0, np.int64), np.empty(0, np.int64)
        else:
            codes = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
            row = np.repeat(np.arange(last - first), sizes)
            inside = row[:-3] == row[3:]
            yield first, last, ((codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.int64)[inside], row[:-3][inside]
        first = last


def _counts(batches: Iterator[pa.RecordBatch], good: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(bucket, raw, target): how often each n-gram occurs in the rows (id, text), and in those with good ids."""
    raw, target = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, np.int64)
    for batch in batches:
        chosen = _among(batch.column(0), good)
        for first, last, grams, row in _grams(batch.column(1)):
            raw += np.bincount(grams, minlength=1 << BITS)
            if chosen[first:last].any():
                target += np.bincount(grams[chosen[first:last][row]], minlength=1 << BITS)
    at = np.flatnonzero(raw)
    yield pa.record_batch([pa.array(at), pa.array(raw[at]), pa.array(target[at])], names=["bucket", "raw", "target"])


def _among(ids: pa.Array, sorted_ids: np.ndarray) -> np.ndarray:
    known = ids.is_valid().to_numpy(zero_copy_only=False)
    ids = ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    at = np.minimum(np.searchsorted(sorted_ids, ids), max(len(sorted_ids) - 1, 0))
    return known & (sorted_ids[at] == ids) if len(sorted_ids) else np.zeros(len(ids), bool)


def ngram_weights(docs: DataFrame, good: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """log(target / raw) for each bucket of n-grams, counted over all of ``docs``; never above 0.

    An n-gram that good text has more often than usual earns nothing: else a long text in a common style could
    outweigh its insults.
    """
    good = docs.sparkSession.sparkContext.broadcast(np.sort(good))
    parts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")).mapInArrow(
        lambda x: _counts(x, good.value), "bucket long, raw long, target long")
    counts = parts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()  # a row per bucket at most
    raw, target = np.zeros(1 << BITS), np.zeros(1 << BITS)
    at = counts.column("bucket").to_numpy()
    raw[at], target[at] = counts.column("raw").to_numpy(), counts.column("target").to_numpy()
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.minimum(np.log((target + PRIOR) / (expected + PRIOR)), 0).astype(np.float32)


def log_weight(spark: SparkSession, text: Column, weights: np.ndarray) -> Column:
    """A text's mean weight over the temperature; null for a text without an n-gram."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = np.full(len(texts), np.nan)
        for first, last, grams, row in _grams(texts):
            n = np.bincount(row, minlength=last - first)
            with np.errstate(invalid="ignore"):
                out[first:last] = np.bincount(row, shared.value[grams], last - first) / n
        return pa.array(out / TEMPERATURE, mask=np.isnan(out))

    return score(text)


def kth_largest(rows: DataFrame, col: str, k: int) -> float:
    """The k-th largest value of a column, by counts in ever finer bins: no sort, and a few hundred rows a pass."""
    low, high = rows.agg(F.min(col), F.max(col)).first()
    if low is None or k <= 0:
        return float("inf")
    above = 0
    while high > low:
        width = (high - low) / 256
        if low + width <= low:
            break
        bin_ = F.least(F.floor((F.col(col) - low) / width), F.lit(255)).alias("bin")
        bins = rows.where((F.col(col) >= low) & (F.col(col) <= high)).groupBy(bin_).agg(
            F.count(F.lit(1)).alias("n"), F.min(col).alias("least"), F.max(col).alias("most")).orderBy(F.desc("bin")).collect()
        for b in bins:
            if above + b.n >= k:
                low, high = b.least, b.most
                break
            above += b.n
        else:
            return low
    return low


def drawn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[Column, float]:
    """(weight with noise, cut): a document is drawn if its weight is not null and at least the cut.

    ``labels`` has (doc_id, quality, toxic); an id is good if all its rows say quality 1 and toxic 0. At most
    MOST_LABELS labelled ids are used, chosen by a hash. Of them a fifth is held out of the models and gives the
    weight that best parts good from bad (an id in several rows counts once, by its least weight); as many documents are drawn as have that weight or more. Null and very
    short texts (under 4 bytes) are not drawn. The noise depends on id and text alone, so a repeated run draws the
    same documents, and repeated rows are drawn together. Without labels of both kinds, every other text is drawn.
    """
    spark = docs.sparkSession
    known = (labels.where("doc_id is not null").groupBy("doc_id").agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
             .where("good is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELS).toArrow())
    ids, good = known.column("doc_id").to_numpy().astype(np.int64), known.column("good").to_numpy()
    held = np.arange(len(ids)) % 5 == 0
    weight = log_weight(spark, docs[text_col], ngram_weights(docs, ids[good & ~held], id_col, text_col))
    uniform = (F.shiftrightunsigned(F.xxhash64(docs[id_col], docs[text_col], F.lit("noise")), 11) + 0.5) / float(1 << 53)
    noisy = weight - F.log(-F.log(uniform))

    test = spark.sparkContext.broadcast(np.sort(ids[held]))
    among = F.arrow_udf(lambda x: pa.array(_among(x, test.value)), "boolean")
    scores = docs.select(docs[id_col].cast("long").alias("id"), weight.alias("weight"), noisy.alias("noisy"))
    scores = scores.withColumn("held", among("id")).checkpoint()
    seen = scores.where("held and weight is not null").groupBy("id").agg(F.min("weight").alias("weight")).toArrow()  # bounded by the labels
    is_good = dict(zip(ids.tolist(), good.tolist()))
    y = np.array([is_good[i] for i in seen.column("id").to_pylist()], bool)
    least = _parting(seen.column("weight").to_numpy(), y)
    k = scores.where(F.col("weight") >= least).count()
    return noisy, kth_largest(scores.where("noisy is not null"), "noisy", k)


def _parting(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight from which on documents count as good, at the least cost on labelled ones."""
    if good.all() or not good.any():
        return float("-inf")
    order = np.argsort(weights, kind="stable")
    lost = np.concatenate([[0], np.cumsum(good[order])]) / good.sum()
    caught = np.concatenate([[0], np.cumsum(~good[order])]) / (~good).sum()
    at = int(np.argmin(CLEAN_LOST_COSTS * lost - caught))
    return float("-inf") if at == 0 else float(weights[order][at]) if at < len(order) else float("inf")


def resample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The drawn rows of ``docs``, with all their columns. The texts are read three times and never shuffled."""
    weight, cut = drawn(docs, labels, id_col, text_col)
    return docs.where(weight >= cut)


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for their likeness to good text, with their noisy log weights."""
    docs = table(spark, folder, "documents")
    weight, cut = drawn(docs, table(spark, folder, "labels"))
    return docs.select("doc_id", weight.alias("log_weight")).where(F.col("log_weight") >= cut)
