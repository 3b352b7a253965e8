"""Near-duplicate documents by 64-bit SimHash fingerprints and covering bit masks.

1. A fingerprint bit is set if it is set in over half the hashes of a text's word shingles, so texts that share
   most shingles differ in few bits.
2. Bit masks group equal fingerprints under each mask into a table of their own. The masks cover the radius:
   whichever few bits two fingerprints differ in, one mask leaves out all of them, so every pair within the
   radius meets in some table. What meets no other needs no comparison.
3. Two fingerprints are at most two bits apart exactly if one value lies within one bit of both. Each candidate
   names the values within one bit of it, and those that name the same value are linked. A value has at most 65
   such neighbours, so a crowded table costs no more than its members, and no pairs are made.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from betlake.llm.text import table
from betlake.operators.components import connected_components

BITS = 64
SHINGLE = 3
RADIUS = 2
LOWER = bytes(range(256)).lower()  # of ASCII letters alone


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """2**(radius + 1) - 1 masks, one of which is zero at any ``radius`` positions; each keeps half the bits or more.

    Every position has a vector of ``radius`` + 1 bits, and every mask too: it keeps the positions whose vectors
    have an odd number of bits in common with its own. So few positions' vectors never span the whole space:
    some mask's vector is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    return [sum(1 << i for i in range(bits) if (vectors[i % len(vectors)] & v).bit_count() % 2) for v in vectors]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def shingle_hashes(text: str | None, n: int = SHINGLE) -> np.ndarray:
    """XXH64 (seed 42) of each run of ``n`` words joined by spaces, repeats included; fewer words are one run.

    A-Z count as lower case; words are parted by ASCII white space, where ``bytes.split`` parts them too.
    """
    words = (text or "").encode().translate(LOWER).split()
    runs = zip(*[words[i:] for i in range(n)]) if len(words) >= n else [words] if words else []
    return np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes, as a signed integer; 0 if there are none."""
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [majority_bits(shingle_hashes(text.as_py())) for text in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], names=["id", "print"])


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """(print, hub) links that join every two of the distinct fingerprints ``print`` at most RADIUS bits apart.

    A fingerprint that has no other so near has no row.
    """
    keys = [F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(_signed(m)).alias("key"), F.lit(_signed(~m & (1 << BITS) - 1)).alias("free"))
            for i, m in enumerate(covering_masks(RADIUS))]
    tables = prints.select("print", F.inline(F.array(*keys)))
    crowded = tables.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = tables.join(crowded, ["mask", "key"], "left_semi").groupBy("print").agg(F.bit_or("free").alias("free"))
    bits = F.array(*[F.lit(_signed(1 << i)) for i in range(BITS)])
    flips = F.filter(bits, lambda b: F.col("free").bitwiseAND(b) != 0)
    between = candidates.select("print", F.explode(F.concat(F.array("print"), F.transform(
        flips, lambda b: F.col("print").bitwiseXOR(b)))).alias("value"))
    hubs = between.groupBy("value").agg(F.min("print").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return between.join(hubs, "value").select("print", "hub").distinct()


def fingerprint_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) per row of ``docs``.

    Two rows are linked if their fingerprints differ in at most RADIUS bits; ``component_id`` is the smallest id
    among all rows in reach, the row's own included (null ids count only where there is no other). A text without
    words (null, empty, blank) has the fingerprint 0 and is linked like any other; repeated rows are copies of each
    other. Other columns are ignored; an empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    prints = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        _fingerprints, f"id {kind}, print long").checkpoint()
    least = prints.groupBy("print").agg(F.min("id").alias("least")).checkpoint()
    links = near_fingerprints(least.select("print")).checkpoint()
    labels = connected_components(links.union(links.select("hub", "hub")), "print", "hub")
    linked = least.join(labels, "print")
    heads = linked.groupBy("label").agg(F.min("least").alias("head"))
    components = least.join(linked.join(heads, "label").select("print", "head"), "print", "left").select(
        "print", F.coalesce("head", "least").alias("component_id"))
    return prints.join(components, "print").select("id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the component of near-copies it belongs to."""
    return fingerprint_components(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
