"""Packing: concatenate tokenised documents and cut the stream into sequences of a fixed length.

Two passes. The first tokenises every document once and keeps the ids, with the number of the
partition that holds them, in a checkpoint. The partitions' token totals (one row per partition)
give each partition's place in the whole stream; the second pass walks each partition in order,
knows every document's global offset, and cuts at the multiples of the sequence length. A document
across a boundary leaves one record on each side. No document is sorted or shuffled.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from betlake.llm.text import SPACE, Memo, table, tokenizer_file

WORD_END = "\0"
PARTS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
SPACES = regex.compile(rf"[{SPACE}]+")
PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordTokenizer:
    """Ids of a vocabulary whose last piece of a word carries a word-end mark; case and white space are dropped.

    The mark becomes a zero byte, which makes the vocabulary a plain table of ranked byte pieces.
    Each distinct word is encoded once and remembered. Words that hold a zero byte themselves are
    left to the tokenizers library, as are vocabularies' special tokens: they are ordinary text here.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        letters = _byte_letters()
        ranks = {}
        parsed = json.loads(spec)
        special = {t["content"] for t in parsed["added_tokens"]}
        for token, i in parsed["model"]["vocab"].items():
            if token not in special:
                body = token.removesuffix("</w>")
                ranks[bytes(letters[c] for c in body) + WORD_END.encode() * (body != token)] = i
        self.plain = tiktoken.Encoding("words", pat_str=rf"[^{WORD_END}]+{WORD_END}", mergeable_ranks=ranks,
                                       special_tokens={})
        self.whole = Tokenizer.from_str(spec)
        self.whole.encode_special_tokens = True
        self.memo = Memo(self._word, 600_000)

    def _word(self, word: str) -> bytes:
        if WORD_END in word:
            ids = self.whole.encode(word, add_special_tokens=False).ids
        else:
            word = unicodedata.normalize("NFC", word)
            word = "".join(map(str.lower, word)) if "Σ" in word else word.lower()
            ids = self.plain.encode_ordinary("".join(p + WORD_END for p in PARTS.findall(word)))
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of the text."""
        # str.split() also cuts at the four separator controls, which aren't white space here
        odd = any(c in text for c in "\x1c\x1d\x1e\x1f")
        return b"".join(map(self.memo.__getitem__, filter(None, SPACES.split(text)) if odd else text.split()))


_tokenizers: dict = {}


def _tokenizer(spec) -> WordTokenizer:
    if spec.value is not _tokenizers.get("spec"):
        _tokenizers.update(spec=spec.value, tokenizer=WordTokenizer(spec.value))
    return _tokenizers["tokenizer"]


def tokenised(docs: DataFrame, tokenizer_path: str, end_id: int = 1, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """(doc_id, ids binary, n): each text's ids as little-endian unsigned 16-bit integers where all ids of the
    vocabulary fit, closed by ``end_id``. A null or empty text has the closing id alone."""
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [np.frombuffer(tokenizer.encode(t.as_py() or "") + end, "<u4") for t in part.column(1)]
                yield pa.record_batch([part.column(0), pa.array([_packed(x) for x in ids], pa.binary()),
                                       pa.array([len(x) for x in ids], pa.int64())], names=["doc_id", "ids", "n"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")).mapInArrow(
        run, f"doc_id {kind}, ids binary, n long")


def _packed(ids: np.ndarray) -> bytes:
    """Half the bytes where every id is under 65,536; a first byte tells which."""
    small = not len(ids) or int(ids.max()) < 1 << 16
    return b"\2" + ids.astype("<u2").tobytes() if small else b"\4" + ids.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype("<u4")


def pack(ids: DataFrame, length: int = 2048) -> DataFrame:
    """One record per piece of a document in a sequence.

    ``ids`` is what ``tokenised`` returns. Sequences are full but for the last one. Repeated rows and
    null ids are packed as documents of their own; an empty table gives no sequence.
    """
    held = ids.withColumn("part", F.spark_partition_id()).checkpoint()
    totals = held.groupBy("part").agg(F.sum("n").alias("total"))
    # one row per partition: the window over all of them stays small however many tokens there are
    begins = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("begin"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            out: list[tuple] = []
            for doc, data, begin in zip(*(batch.column(i).to_pylist() for i in range(3))):
                at = begin if at is None else at
                tokens = _unpacked(data)
                done = 0
                while done < len(tokens):
                    take = min(len(tokens) - done, length - at % length)
                    out.append((doc, done, take, zlib.crc32(tokens[done:done + take].tobytes()), len(tokens),
                                at // length, at % length))
                    done, at = done + take, at + take
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*out) if out else [[]] * 7, [batch.schema.field(0).type] + [pa.int64()] * 6)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    kind = ids.schema["doc_id"].dataType.simpleString()
    return held.join(F.broadcast(begins), "part").select("doc_id", "ids", "begin").mapInArrow(
        cut, f"doc_id {kind}, {PIECE}")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return pack(tokenised(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers)))
