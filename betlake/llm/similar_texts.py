"""Near-duplicate texts: link all rows whose sets of word n-grams reach a Jaccard similarity.

1. Texts with equal n-gram sets form one node at once, so thousands of exact copies cost one row.
2. The nodes get MinHash signatures, cut into bands; nodes that share a band's hash form a bucket. The
   numbers of bands and rows follow from the target recall at the threshold. Buckets with the same
   members are kept once.
3. The full n-gram sets of a bucket's members are compared by matrix products: no pair becomes a row. A
   large bucket is split into blocks, and every pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.llm.text import table, words
from betlake.llm.windows import Windows, mix, runs_of_rows
from betlake.operators.components import connected_components

BLOCK = 1000


def choose_bands(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """(bands, rows): the most selective banding that finds a pair at the threshold with the target recall."""
    for rows in range(most_hashes, 0, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-threshold ** rows)))
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("no banding of so few hashes reaches this recall")


class Signer:
    """N-gram sets of texts given as word hashes, and the sets' MinHash bands."""

    def __init__(self, n: int, bands: int, rows: int):
        self.n, self.rows, self.hasher = n, rows, Windows()
        self.seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))[:, None]
        self.place = np.arange(bands, dtype=np.uint64)

    def sets(self, lists: pa.ListArray) -> Iterator[np.ndarray]:
        """Distinct n-gram hashes of each row; a shorter text is one n-gram; an empty one has none."""
        for _, _, flat, offsets in runs_of_rows(lists):
            grams = self.hasher.hashes(flat, self.n)
            for begin, end in zip(offsets[:-1], offsets[1:]):
                if end - begin >= self.n:
                    yield np.unique(grams[begin:end - self.n + 1])
                else:
                    yield self.hasher.hashes(flat[begin:end], int(end - begin)) if end > begin else grams[:0]

    def bands(self, grams: np.ndarray) -> np.ndarray:
        """One hash for each band of the set's smallest values."""
        low = np.full(len(self.seeds), np.iinfo(np.uint64).max)
        for at in range(0, len(grams), 2048):
            x = (grams[None, at:at + 2048] ^ self.seeds) * np.uint64(0x9E3779B97F4A7C15)
            np.minimum(low, (x ^ (x >> np.uint64(32))).min(axis=1), out=low)
        return mix(self.hasher.hashes(low, self.rows)[::self.rows] + self.place).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch], signer: Signer) -> Iterator[pa.RecordBatch]:
    """(id, row, grams, bands) of (id, row, words): digest of the n-gram set and its bands, null if it is empty."""
    for batch in batches:
        digests, found = [], []
        for grams in signer.sets(batch.column(2)):
            digests.append(int(mix(np.array([grams.sum() + np.uint64(len(grams))]))[0].view(np.int64))
                           if len(grams) else None)
            found.append(signer.bands(grams) if len(grams) else None)
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(digests, pa.int64()),
                               pa.array(found, pa.list_(pa.int64()))], names=["id", "row", "grams", "bands"])


def _similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets reach the threshold with each other: a square boolean matrix."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    order = np.argsort(values := np.concatenate(sets), kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.concatenate([[True], values[1:] != values[:-1]])) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = int(column.max(initial=-1)) + 1
    step = max(1, min(width, 4_000_000 // len(sets)))
    for low in range(0, width, step):
        a, b = np.searchsorted(column, [low, low + step])
        has = np.zeros((len(sets), step), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    return common >= threshold * (size[:, None] + size[None, :] - common) - 1e-4


def _links(bucket: pa.Table, threshold: float, signer: Signer) -> pa.Table:
    """(node, root, links) of a bucket's members (or those of two of its blocks) that have a link here.

    ``root`` is one member of what a node hangs together with; ``links`` counts the rows it is linked to. A pair
    that shares several bands counts in the first alone, and one within a block where the block meets itself.
    """
    bucket = bucket.take(np.unique(bucket.column("node").to_numpy(), return_index=True)[1]).combine_chunks()
    node, copies, block = (bucket.column(c).to_numpy() for c in ("node", "copies", "block"))
    band, i, j = (bucket.column(c)[0].as_py() for c in ("band", "i", "j"))
    sets = [s for chunk in bucket.column("words").chunks for s in signer.sets(chunk)]
    near = _similar(sets, threshold)
    np.fill_diagonal(near, False)
    if i != j:
        near &= block[:, None] != block[None, :]
    bands = np.array([signer.bands(s) if any_ else signer.place.view(np.int64) for s, any_ in zip(sets, near.any(axis=1))])
    first = near.copy()
    for earlier in range(band):
        first &= bands[:, None, earlier] != bands[None, :, earlier]
    links = first @ copies
    root = np.arange(len(node))
    while True:  # the smallest position in reach
        low = np.minimum(root, np.where(near, root[None, :], len(node)).min(axis=1))
        low = low[low]
        if (low == root).all():
            break
        root = low
    has = near.any(axis=1)
    return pa.table({"node": node[has], "root": node[root][has], "links": links[has].astype(np.int64)})


def similarity_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                       threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """(id, row, class_id, class_row, n_links) per row of ``docs``.

    Two rows are linked if the Jaccard similarity of their sets of word n-grams is at least ``threshold``; a
    text of fewer than ``n`` words is one n-gram. ``n_links`` counts a row's links to all other rows.
    ``class_id`` is the smallest id among the rows it hangs together with, ``row`` a hash of id and text, and
    ``class_row`` the ``row`` of the member that stands for the class. Rows without a word (null, empty or
    blank texts) have no links and are classes of their own, as are all rows that resemble no other. Repeated
    rows are copies of each other. Other columns are ignored; an empty table gives an empty result.
    """
    signer = Signer(n, *choose_bands(threshold, recall))
    kind = docs.schema[id_col].dataType.simpleString()
    row = F.xxhash64(docs[id_col], docs[text_col])
    hashes = F.transform(words(docs[text_col]), lambda w: F.xxhash64(w))
    signed = docs.select(docs[id_col].alias("id"), row.alias("row"), hashes.alias("words")).mapInArrow(
        lambda x: _signatures(x, signer), f"id {kind}, row long, grams long, bands array<long>").checkpoint()

    # (node, copies): texts with equal sets; the node is the row of the one with the smallest id
    nodes = signed.where("grams is not null").groupBy("grams").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "row")).alias("least"), F.first("bands").alias("bands"))
    nodes = nodes.select("grams", "copies", "least", F.col("least.row").alias("node"), "bands")

    members = nodes.select("node", "copies", F.posexplode("bands").alias("band", "bucket"))
    buckets = (members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("band").alias("band"),
                                             F.bit_xor(F.xxhash64("node")).alias("who")).where("n > 1")
               .groupBy("who", "n").agg(F.min(F.struct("band", "bucket")).alias("b")).select("n", "b.bucket"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    tasks = (members.join(buckets, "bucket").withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("node", "copies", "band", "bucket", "block", F.least("block", "other").alias("i"),
                     F.greatest("block", "other").alias("j")))
    texts = docs.select(row.alias("node"), docs[text_col].alias("text")).join(tasks, "node")
    links = (texts.select("node", "copies", "band", "bucket", "block", "i", "j",
                          F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
             .groupBy("bucket", "i", "j").applyInArrow(lambda t: _links(t, threshold, signer),
                                                       "node long, root long, links long").checkpoint())

    pairs = links.select("node", "root")
    labels = connected_components(pairs.union(pairs.select("root", "root")), "node", "root")
    linked = links.groupBy("node").agg(F.sum("links").alias("links")).join(labels, "node")
    heads = (nodes.select("node", "least").join(labels, "node").groupBy("label").agg(F.min("least").alias("head")))
    classes = (nodes.select("grams", "node", "copies", "least")
               .join(linked.join(heads, "label").select("node", "links", "head"), "node", "left")
               .select("grams", F.coalesce("head", "least").alias("head"),
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    own = F.struct("id", "row")
    return signed.join(classes, "grams", "left").withColumn("head", F.coalesce("head", own)).select(
        "id", "row", F.col("head.id").alias("class_id"), F.col("head.row").alias("class_row"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` that stand for their class of similar texts, with all their columns.

    Of repeated rows (equal id and text) one stays. Rows without a word all stay, but for repeated ones.
    """
    kept = similarity_classes(docs, id_col, text_col, **settings).where("row = class_row").select(
        F.col("row").alias("__row")).distinct()
    return (docs.withColumn("__row", F.xxhash64(docs[id_col], docs[text_col])).join(kept, "__row", "left_semi")
            .dropDuplicates(["__row"]).drop("__row"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near-duplicates it belongs to and its number of links."""
    return similarity_classes(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "class_id", "n_links")
