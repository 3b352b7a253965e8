"""Approximate nearest neighbours by randomly rotated one-bit codes.

The index keeps the signs of each rotated vector as packed bits, with two correction scalars. A search
estimates inner products from the bits; the estimates' error bounds tell which vectors can still be among the
nearest, and only those are measured exactly. Queries come in blocks of bounded size that every task gets;
the index stays where it is and is read once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from betlake.llm.text import table

CODE_BITS = 256
ERROR = 1.9  # an estimate is off by more than its bound once in some thousand cases
QUERY_BLOCK = 20_000


def rotation(size: int, bits: int = CODE_BITS, seed: int = 1) -> np.ndarray:
    """size x bits (or more, if the vectors are longer): random orthonormal rows."""
    bits = max(bits, -(-size // 8) * 8)
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, size)))[0].T.astype(np.float32)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


def _directions(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(unit vectors, norms). Divided by their largest component first, vectors of any size have exact norms."""
    largest = np.abs(x).max(axis=1, keepdims=True)
    x = x / largest
    norm = np.linalg.norm(x, axis=1)
    return (x / norm[:, None]).astype(np.float32), norm * largest[:, 0]


def _encode(batches: Iterator[pa.RecordBatch], turn: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            unit, norm = _directions(_matrix(batch.column(1)))
            turned = unit @ turn
            bits = np.packbits(turned > 0, axis=1)
            fit = np.abs(turned).sum(axis=1) / np.sqrt(turn.shape[1])  # inner product of the unit vector and its code
            yield pa.record_batch([*batch.columns, pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(norm), pa.array(fit.astype(np.float32))],
                                  names=["id", "vector", "code", "norm", "fit"])


def index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vector, code, norm, fit) of every vector that can be compared.

    Vectors that are null, zero or hold null or non-finite components are left out, as are those of another
    length than most.
    """
    v = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].cast("array<double>").alias("vector"))
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    v = v.where(F.col("id").isNotNull() & F.forall("vector", fine) & F.exists("vector", lambda x: x != 0))
    most = v.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = most["size"] if most else 1
    turn = rotation(size)
    kind = v.schema["id"].dataType.simpleString()
    return v.where(F.size("vector") == size).mapInArrow(
        lambda x: _encode(x, turn), f"id {kind}, vector array<double>, code binary, norm double, fit float")


def _nearest(batches: Iterator[pa.RecordBatch], queries: tuple[np.ndarray, np.ndarray], k: int) -> Iterator[pa.RecordBatch]:
    """(query_id, id, score): each query's k nearest among the rows at hand."""
    query_ids, q = queries
    unit, q_norm = _directions(q)
    turned = unit @ rotation(q.shape[1])
    best_q, best_id, best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    limit = np.full(len(q), np.inf)
    for batch in batches:
        for start in range(0, batch.num_rows, 2048):
            part = batch.slice(start, 2048)
            ids, x = part.column(0).to_numpy(), _matrix(part.column(1))
            bits = np.unpackbits(np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint8).reshape(len(ids), -1), axis=1)
            norm, fit = part.column(3).to_numpy(), part.column(4).to_numpy()
            signs = (bits.astype(np.float32) * 2 - 1) / np.sqrt(bits.shape[1], dtype=np.float32)
            off = ERROR * np.sqrt(np.maximum(1 - fit ** 2, 0)) / fit / np.sqrt(bits.shape[1] - 1) * norm
            for a in range(0, len(q), 1024):
                b = slice(a, a + 1024)
                inner = (turned[b] @ signs.T) * (norm / fit) * q_norm[b, None]
                square = q_norm[b, None] ** 2 + norm ** 2 - 2 * inner
                error = 2 * q_norm[b, None] * off + 1e-5 * (q_norm[b, None] ** 2 + norm ** 2)
                if len(ids) > k + 1:  # one of them may be the query itself
                    limit[b] = np.fmin(limit[b], np.partition(square + error, k, axis=1)[:, k])
                row, col = np.nonzero(~(square - error > limit[b, None]))  # also where an estimate is no number
                other = query_ids[row + a] != ids[col]
                row, col = row[other] + a, col[other]
                exact = np.concatenate([np.sqrt(((q[row[i:i + 100_000]] - x[col[i:i + 100_000]]) ** 2).sum(axis=1))
                                        for i in range(0, len(row), 100_000)] or [np.empty(0)])
                best_q, best_id, best = (np.concatenate(z) for z in ((best_q, row), (best_id, ids[col]), (best, exact)))
            order = np.lexsort((best_id, best, best_q))
            best_q, best_id, best = best_q[order], best_id[order], best[order]
            place = np.arange(len(best_q)) - np.searchsorted(best_q, best_q)
            last = place == k - 1
            limit[best_q[last]] = np.minimum(limit[best_q[last]], best[last] ** 2 * (1 + 1e-9))
            best_q, best_id, best = (z[place < k] for z in (best_q, best_id, best))
    yield pa.record_batch([pa.array(query_ids[best_q]), pa.array(best_id), pa.array(best)], names=["query_id", "id", "score"])


def search(indexed: DataFrame, is_query, k: int = 10) -> DataFrame:
    """(query_id, rank, id, score): the k nearest others of every indexed vector for which ``is_query`` holds.

    Nearest first by Euclidean distance, ties to the smaller id; all others, if they are fewer. A repeated query id
    is searched once, with the first of its vectors in order. Ids are long integers.
    """
    spark = indexed.sparkSession
    queries = indexed.where(is_query).groupBy("id").agg(F.min("vector").alias("vector")).checkpoint()
    blocks = -(-queries.count() // QUERY_BLOCK)
    parts = []
    for i in range(max(blocks, 1)):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))) == i).toArrow()
        if not block.num_rows:
            continue
        shared = spark.sparkContext.broadcast((block.column("id").to_numpy().astype(np.int64), _matrix(block.column("vector").combine_chunks())))
        parts.append(indexed.mapInArrow(lambda x, shared=shared: _nearest(x, shared.value, k), "query_id long, id long, score double").checkpoint())
        shared.destroy()
    found = parts[0] if parts else spark.createDataFrame([], "query_id long, id long, score double")
    for part in parts[1:]:
        found = found.union(part)
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest others of every hundredth embedding."""
    indexed = index(table(spark, folder, "embeddings")).checkpoint()
    return search(indexed, F.col("id") % 100 == 0).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
