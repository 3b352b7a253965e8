"""Repeated passages: remove every word covered by a window of words that also occurs elsewhere.

Hashing every window of a corpus would shuffle a row per word. Instead, short windows are hashed only
where the position modulo a period lies in a difference cover. Two equal long windows always have an
aligned pair of such anchors, whatever their places, so a text without a repeated anchor has no
repeated window. Around repeated anchors the match is extended: the full windows are hashed and
counted there alone, and those that occur once are returned to their document, which keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from betlake.llm.text import WORD, table, words
from betlake.llm.windows import Windows, mix, runs_of_rows, starts

BLANK = r"[\x20\x09-\x0D]"
#: A word with the white space before it, or the white space at the end of a text.
PIECE = f"({BLANK}*+{WORD}|{BLANK}+)"

#: Every difference modulo 21 is a difference of two members.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(a, b, pos, hash, known): anchors of rows (a, b, word hashes).

    Anchors that repeat within the rows at hand are known to be repeated. The first of them tells the other
    rows; the rest get a hash of their stretch of the text, so a passage that a third of the corpus holds makes no
    hot key, and neighbours lie together and compress well.
    """
    cover = np.zeros(PERIOD, bool)
    cover[list(COVER)] = True
    hasher = Windows()
    for batch in batches:
        a, b = (batch.column(i).to_numpy() for i in (0, 1))
        for first, last, flat, offsets in runs_of_rows(batch.column(2)):
            row, pos = starts(offsets, length)
            at = cover[pos % PERIOD]
            row, pos = row[at], pos[at]
            hashes = hasher.hashes(flat, length)
            hashes = hashes[offsets[row] + pos] if len(row) else np.empty(0, np.uint64)
            _, first_at, group, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            known = count[group] > 1
            spread = known.copy()
            spread[first_at] = False
            own = mix(b[first:last][row].view(np.uint64) ^ mix((pos >> 8).astype(np.uint64)))
            hashes = np.where(spread, own, hashes)
            yield pa.record_batch([pa.array(a[first:last][row]), pa.array(b[first:last][row]),
                                   pa.array(pos.astype(np.int32)), pa.array(hashes.view(np.int64)), pa.array(known)],
                                  names=["a", "b", "pos", "hash", "known"])


def _candidates(places: pa.ListArray, first: int, last: int, offsets: np.ndarray, window: int) -> np.ndarray:
    """Flat positions of the windows that a repeated anchor makes possible: those up to a period before it."""
    at = places.offsets.to_numpy()
    row = np.repeat(np.arange(last - first), np.diff(at[first:last + 1]))
    pos = places.values.to_numpy(zero_copy_only=False)[at[first]:at[last]].astype(np.int64)
    change = np.zeros(offsets[-1] + 1, np.int64)
    np.add.at(change, offsets[row] + np.maximum(pos - PERIOD + 1, 0), 1)
    np.add.at(change, offsets[row] + pos + 1, -1)
    fits = np.zeros(offsets[-1] + 1, bool)
    row, pos = starts(offsets, window)
    fits[offsets[row] + pos] = True
    return np.flatnonzero(fits & (np.cumsum(change) > 0))


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """(a, b, pos, hash, known) of the candidate windows of rows (a, b, word hashes, anchor places).

    Of windows that repeat within the rows at hand, one goes on, to tell the other rows.
    """
    hasher = Windows()
    for batch in batches:
        a, b = (batch.column(i).to_numpy() for i in (0, 1))
        for first, last, flat, offsets in runs_of_rows(batch.column(2)):
            at = _candidates(batch.column(3), first, last, offsets, window)
            hashes = hasher.hashes(flat, window)[at] if len(at) else np.empty(0, np.uint64)
            hashes, first_at, count = np.unique(hashes, return_index=True, return_counts=True)
            order = np.argsort(first_at)  # a text's windows lie together again, and so compress better
            at, hashes, count = at[first_at[order]], hashes[order], count[order]
            row = np.searchsorted(offsets, at, "right") - 1
            yield pa.record_batch([pa.array(a[first:last][row]), pa.array(b[first:last][row]),
                                   pa.array((at - offsets[row]).astype(np.int32)), pa.array(hashes.view(np.int64)),
                                   pa.array(count > 1)], names=["a", "b", "pos", "hash", "known"])


def _kept_runs(n: pa.Array, places: pa.ListArray, single: pa.ListArray, window: int) -> pa.Array:
    """Runs of kept words (start from 1, length) of texts of n words, with their anchors and single windows."""
    offsets = np.concatenate([[0], np.cumsum(n.to_numpy(), dtype=np.int64)])
    starts_here = np.zeros(offsets[-1] + 1, np.int64)  # repeated windows that start at a word
    starts_here[_candidates(places, 0, len(n), offsets, window)] = 1
    ends = single.offsets.to_numpy()
    row = np.repeat(np.arange(len(n)), np.diff(ends))
    starts_here[offsets[row] + single.values.to_numpy(zero_copy_only=False)[ends[0]:ends[-1]]] = 0
    total = np.concatenate([np.zeros(window, np.int64), np.cumsum(starts_here)])
    keep = (total[window:] == total[:-window])[:-1]  # no repeated window starts within reach
    edge = np.zeros(len(keep) + 1, bool)
    edge[offsets] = True
    begins = np.flatnonzero(keep & (edge[:-1] | ~np.concatenate([[False], keep[:-1]])))
    stops = np.flatnonzero(keep & (edge[1:] | ~np.concatenate([keep[1:], [False]]))) + 1
    row = np.searchsorted(offsets, begins, "right") - 1
    runs = pa.StructArray.from_arrays([pa.array((begins - offsets[row] + 1).astype(np.int32)),
                                       pa.array((stops - begins).astype(np.int32))], ["start", "length"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(n) + 1)).astype(np.int32)), runs)


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """The rows with three more columns: ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if a window of ``window`` consecutive words that covers it also starts anywhere else in the
    corpus, in the same document or another. What is kept stays as it was written, with the white space on both
    sides of a cut; a passage cut at either end of a text takes the white space there along. Texts without a
    repeated window are unchanged; a null or empty text has no words. Every row counts, repeated rows included:
    their texts are copies of each other. Windows never reach across documents.
    """
    short = window - PERIOD + 1
    if short < 1:
        raise ValueError(f"window must be at least {PERIOD} words")
    rows = "a long, b long, pos int, hash long, known boolean"
    text = F.col(text_col)
    hashes = F.transform(words(text), lambda w: F.xxhash64(w))
    # a row's key: most of the shuffled bytes are such keys, and a length takes fewer than a second hash
    keyed = docs.withColumns({"__a": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "__b": F.xxhash64(id_col, text)})

    anchors = keyed.select("__a", "__b", hashes).mapInArrow(lambda x: _anchors(x, short), rows)
    same = Window.partitionBy("hash")
    repeated = anchors.withColumn("n", F.count(F.lit(1)).over(same)).where("known or n > 1")
    places = repeated.groupBy(F.col("a").alias("__a"), F.col("b").alias("__b")).agg(
        F.collect_set("pos").alias("__places"))

    # the other columns come along, unused, so that this join and the last one share one shuffle of the texts
    rest = F.xxhash64(*[c for c in docs.columns if c != text_col])
    full = keyed.join(places, ["__a", "__b"]).select("__a", "__b", hashes, "__places", rest).mapInArrow(
        lambda x: _windows(x, window), rows)
    single = (full.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.max("known").alias("known"),
                                       *[F.min(c).alias(c) for c in ("a", "b", "pos")])
              .where("n = 1 and not known").groupBy(F.col("a").alias("__a"), F.col("b").alias("__b"))
              .agg(F.collect_set("pos").alias("__single")))

    runs = F.arrow_udf(lambda n, p, s: _kept_runs(n, p, s, window), "array<struct<start:int,length:int>>")
    none = F.array().cast("array<int>")
    out = (keyed.join(places, ["__a", "__b"], "left").join(single, ["__a", "__b"], "left")
           .withColumn("__pieces", F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(1)))
           .withColumn("n_words", F.size("__pieces").cast("long") - F.coalesce(F.rlike(F.right(text, F.lit(1)), F.lit(BLANK)).cast("long"), F.lit(0)))
           .withColumn("__runs", runs("n_words", F.coalesce("__places", none), F.coalesce("__single", none))))
    # a run of kept words, and the white space between it and the next word
    run = lambda r: F.concat(F.array_join(F.slice("__pieces", r["start"], r["length"]), ""), F.coalesce(
        F.regexp_extract(F.get("__pieces", r["start"] + r["length"] - 1), f"^{BLANK}*", 0), F.lit("")))
    n_kept = F.aggregate("__runs", F.lit(0).cast("long"), lambda n, r: n + r["length"])
    return (out.withColumn("n_removed", F.col("n_words") - n_kept)
            .withColumn("kept_text", F.when(F.col("n_removed") == 0, text).otherwise(F.array_join(F.transform("__runs", run), "")))
            .select(*docs.columns, "n_words", "n_removed", "kept_text"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated passages: words before, words removed, digest of the kept words joined by spaces."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words(F.col("kept_text")), " "), 256).alias("kept_sha256"))
