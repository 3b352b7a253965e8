"""Byte-level BPE: encode texts by a table of ranked byte pieces, and decode ids back to bytes.

A text is cut by the split pattern; each distinct word is folded once (the neighbouring pair with
the lowest rank merges, again and again) and remembered in a bounded memo, so a frequent word costs
one lookup. Decoding concatenates the binary pieces of the ids. Documents are independent rows: the
job reads them once and shuffles nothing, and a lost task is simply run again.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from betlake.llm.text import SPACE, Memo, table, tokenizer_file

#: The split pattern of the vocabulary, with white space spelled out.
PATTERN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Pieces at whose edges PATTERN always cuts as well.
CHUNKS = regex.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
LONG_WORD = 200


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte piece -> rank, from lines of a base64 piece and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def fold(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: merge the lowest-ranked neighbouring pair (the first of equals) until none is left."""
    if len(word) > LONG_WORD:
        return _fold_long(word, ranks)
    none = len(ranks)
    parts = [word[i:i + 1] for i in range(len(word))]
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (low := min(pairs)) < none:
        i = pairs.index(low)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
    return [ranks[p] for p in parts]


def _fold_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same result as the plain fold, by a heap over a linked list: n log n for words of any length."""
    n = len(word)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # end 0: the piece was merged away
    heap: list[tuple[int, int, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and (mid := end[i]) < n and (rank := ranks.get(word[i:end[mid]])) is not None:
            heapq.heappush(heap, (rank, i, mid, end[mid]))

    for i in range(n):
        offer(i)
    while heap:
        _, i, mid, stop = heapq.heappop(heap)
        if end[i] != mid or end[mid] != stop:
            continue
        end[i], end[mid] = stop, 0
        if stop < n:
            before[stop] = i
        offer(before[i])
        offer(i)
    out, i = [], 0
    while i < n:
        out.append(ranks[word[i:end[i]]])
        i = end[i]
    return out


class Encoder:
    """Encodes texts into little-endian unsigned 32-bit ids and decodes them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            self.pieces[rank] = piece
        word = Memo(lambda w: np.array(fold(w.encode(), ranks), "<u4").tobytes(), 300_000)
        self.chunk = Memo(lambda c: b"".join(map(word.__getitem__, PATTERN.findall(c))), 300_000)
        self.spaced = Memo(lambda c: b"".join(map(word.__getitem__, PATTERN.findall(" " + c))), 300_000)

    def encode(self, text: str) -> bytes:
        if "  " in text:  # a run of spaces is one word, so cutting at each space would be wrong
            return b"".join(map(self.chunk.__getitem__, CHUNKS.findall(text)))
        first, *rest = text.split(" ")
        return self.chunk[first] + b"".join(map(self.spaced.__getitem__, rest))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_encoders: dict = {}


def _encoder(ranks) -> Encoder:
    """One encoder for each worker process and broadcast rank map."""
    if ranks.value is not _encoders.get("ranks"):
        _encoders.update(ranks=ranks.value, encoder=Encoder(ranks.value))
    return _encoders["encoder"]


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids binary) per row: the ids of the whole text as little-endian unsigned 32-bit integers.

    A null or empty text has no ids; repeated rows and null ids stay as they are; other columns are
    ignored. The rank map is broadcast: its size is the vocabulary's, whatever the corpus.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            for part in _slices(batch):
                ids = [encoder.encode(t.as_py() or "") for t in part.column(1)]
                yield pa.record_batch([part.column(0), pa.array(ids, pa.binary())], names=["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        run, f"id {kind}, ids binary").withColumnRenamed("id", id_col)


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def decode(encoded: DataFrame, ranks_path: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """The rows with one more column: the bytes that their ids stand for (null ids: null)."""
    from pyspark.sql.functions import pandas_udf

    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @pandas_udf("binary")
    def decoded(ids):
        encoder = _encoder(ranks)
        return ids.map(lambda x: None if x is None else encoder.decode(x))

    return encoded.withColumn(out_col, decoded(ids_col))


def encoding_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document; per document the number of ids and digests of ids and bytes."""
    from pyspark.sql import functions as F

    path = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    done = decode(encode(table(spark, folder, "documents"), path), path)
    return done.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
