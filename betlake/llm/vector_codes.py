"""Compression of vectors to short codes: each part of a vector is replaced by the nearest entry of a codebook.

Vectors are cut into equal parts, and every part position learns a codebook by rounds of assignment and averaging,
all in whole numbers, so the result depends on no order of summation.

The parts of a block of vectors are kept in metric trees, built from the middle: anchors that own the points
nearest to them come first, pairs of them are merged upwards into ever larger balls, and each is split further in
the same way. A ball caches the sum and count of its points. In a round, every ball inherits the list of entries
that can be nearest to something in it and strikes out those that another entry beats everywhere in the ball. A ball
with one entry left belongs to it whole and adds its cached sum and count; only the points of small balls that stay
divided are measured. Trees are built once, where their vectors lie, and nothing but sums and counts leaves a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.llm.text import table

SCALE = 256
LARGEST = float(1 << 24)  # for whole components up to this size, sums of squares stay exact in 64 bits
BLOCK = 2048  # vectors that share trees
LEAF = 32  # a ball of so few points is not split


def anchors(x: np.ndarray) -> np.ndarray:
    """The anchor that owns each point, numbered from 0: the nearest of about as many as the root of the points.

    The next anchor is always the point farthest from its own. A point less than half as far from its anchor as the
    new one is can't change hands, so it isn't measured.
    """
    pivots = x[:1]
    owner, far = np.zeros(len(x), np.int64), ((x - x[0]) ** 2).sum(axis=1)
    while len(pivots) ** 2 < len(x) and far.max() > 0:
        new = x[far.argmax()]
        apart = ((pivots - new) ** 2).sum(axis=1)
        near = np.flatnonzero(far * 4 >= apart[owner])
        distance = ((x[near] - new) ** 2).sum(axis=1)
        taken = distance < far[near]
        owner[near[taken]], far[near[taken]] = len(pivots), distance[taken]
        pivots = np.vstack([pivots, new])
    return owner


class Tree:
    """The balls over some points, children before parents: sum, count and radius of each, and the leaf of every point."""

    def __init__(self, x: np.ndarray):
        self.x, self.size = x.astype(np.float64), 0
        self.total, self.count = np.zeros((2 * len(x), x.shape[1])), np.zeros(2 * len(x))
        self.radius, self.centre = np.zeros(2 * len(x)), np.zeros((2 * len(x), x.shape[1]))
        self.parent, self.leaf = np.full(2 * len(x), -1), np.zeros(len(x), np.int64)
        self.grow(np.arange(len(x)))

    def add(self, total: np.ndarray, count: float) -> int:
        new, self.size = self.size, self.size + 1
        self.total[new], self.count[new], self.centre[new] = total, count, total / count
        return new

    def grow(self, rows: np.ndarray) -> int:
        """A ball of these points, with all below it."""
        points = self.x[rows]
        if len(rows) <= LEAF or (points == points[0]).all():
            self.leaf[rows] = new = self.add(points.sum(axis=0), len(rows))
            self.radius[new] = np.sqrt(((points - self.centre[new]) ** 2).sum(axis=1).max())
            return new
        owner = anchors(points)
        balls = np.array([self.grow(rows[owner == k]) for k in range(owner.max() + 1)])
        cost = self.cover(balls[:, None], balls)
        np.fill_diagonal(cost, np.inf)
        for _ in balls[1:]:
            i, j = divmod(int(cost.argmin()), len(balls))
            balls[i] = self.join(balls[i], balls[j])
            cost[j] = cost[:, j] = np.inf
            cost[i] = cost[:, i] = np.where(np.isinf(cost[i]), np.inf, self.cover(balls[i], balls))
        return balls[i]

    def cover(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Width of a ball around two balls."""
        return np.sqrt(((self.centre[a] - self.centre[b]) ** 2).sum(axis=-1)) + self.radius[a] + self.radius[b]

    def join(self, a: int, b: int) -> int:
        new = self.add(self.total[a] + self.total[b], self.count[a] + self.count[b])
        self.parent[[a, b]] = new
        self.radius[new] = max(np.sqrt(((self.centre[new] - self.centre[c]) ** 2).sum()) + self.radius[c] for c in (a, b))
        return new


def plant(parts: np.ndarray) -> dict[str, np.ndarray]:
    """The trees of a block, one for each part position, as arrays over all balls; ``parts`` is vector x position x component."""
    trees = [Tree(parts[:, p]) for p in range(parts.shape[1])]
    starts = np.cumsum([0] + [t.size for t in trees])
    parent = np.concatenate([np.where(t.parent[:t.size] < 0, -1, t.parent[:t.size] + s) for t, s in zip(trees, starts)])
    depth = np.zeros(len(parent), np.int32)
    for ball in range(len(parent) - 1, -1, -1):
        if parent[ball] >= 0:
            depth[ball] = depth[parent[ball]] + 1
    return {"parts": parts.astype(np.int32), "parent": parent.astype(np.int32), "depth": depth,
            "position": np.repeat(np.arange(len(trees)), np.diff(starts)).astype(np.int32),
            "total": np.concatenate([t.total[:t.size] for t in trees]).astype(np.int64),
            "count": np.concatenate([t.count[:t.size] for t in trees]).astype(np.int32),
            "radius": np.concatenate([t.radius[:t.size] for t in trees]),
            "leaf": np.stack([t.leaf + s for t, s in zip(trees, starts)], axis=1).astype(np.int32)}


def distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances, point x entry."""
    return sum((x[:, c, None] - entries[:, c]) ** 2 for c in range(x.shape[1]))


def possible(trees: dict[str, np.ndarray], books: np.ndarray) -> np.ndarray:
    """Which entries can be nearest to a point of each ball (ball x entry); ``books`` is position x entry x component."""
    left = np.ones((len(trees["parent"]), books.shape[1]), bool)
    centre = trees["total"] / trees["count"][:, None]
    far = np.concatenate([distances(centre[trees["position"] == p], book) for p, book in enumerate(books)])
    apart = np.sqrt([distances(book, book) for book in books])
    for depth in range(trees["depth"].max(initial=-1) + 1):
        balls = np.flatnonzero(trees["depth"] == depth)
        if depth:
            left[balls] = left[trees["parent"][balls]]
        balls = balls[left[balls].sum(axis=1) > 1]
        distance = far[balls]
        best = np.where(left[balls], distance, np.inf).argmin(axis=1)
        # by how much an entry is farther than the best one from the point of the ball where it comes off best
        margin = distance - distance[np.arange(len(balls)), best][:, None] - 2 * trees["radius"][balls, None] * apart[trees["position"][balls], best]
        left[balls] &= margin <= 1e-9 * (distance + 1)
    return left


def nearest_entries(trees: dict[str, np.ndarray], books: np.ndarray, left: np.ndarray, rows: np.ndarray, position: int) -> np.ndarray:
    """The nearest entry to the part of each given row, the lower of equally near ones, among those left to its ball."""
    distance = distances(trees["parts"][rows, position].astype(np.int64), books[position])
    distance[~left[trees["leaf"][rows, position]]] = np.iinfo(np.int64).max
    return distance.argmin(axis=1)


def entry_sums(trees: dict[str, np.ndarray], books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sum, count) of the parts nearest to each entry."""
    total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
    left = possible(trees, books)
    whole = left.sum(axis=1) == 1
    top = np.flatnonzero(whole & ~np.where(trees["parent"] < 0, False, whole[trees["parent"]]))
    at = trees["position"][top], left[top].argmax(axis=1)
    np.add.at(total, at, trees["total"][top])
    np.add.at(count, at, trees["count"][top])
    for p in range(len(books)):
        rows = np.flatnonzero(~whole[trees["leaf"][:, p]])
        entry = nearest_entries(trees, books, left, rows, p)
        np.add.at(total[p], entry, trees["parts"][rows, p])
        np.add.at(count[p], entry, 1)
    return total, count


def codes(trees: dict[str, np.ndarray], books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry of every part, squared distance of every vector to its entries)."""
    left = possible(trees, books)
    entry = left[trees["leaf"]].argmax(axis=2)
    divided = left.sum(axis=1)[trees["leaf"]] > 1
    for p in range(len(books)):
        rows = np.flatnonzero(divided[:, p])
        entry[rows, p] = nearest_entries(trees, books, left, rows, p)
    nearest = books[np.arange(books.shape[0]), entry]
    return entry, ((trees["parts"] - nearest) ** 2).sum(axis=(1, 2))


def _plant(batches: Iterator[pa.RecordBatch], positions: int) -> Iterator[pa.RecordBatch]:
    """(rows, trees): a row for each block of (row, vector)."""
    def block(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        whole = pa.Table.from_batches(waiting).combine_chunks()
        rows, vectors = (whole.column(i).chunk(0) for i in (0, 1))
        parts = np.floor(vectors.flatten().to_numpy() * SCALE).astype(np.int64).reshape(len(rows), positions, -1)
        file = BytesIO()
        np.savez(file, **plant(parts))
        return pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                                pa.array([file.getvalue()], pa.binary())], names=["rows", "trees"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            if sum(b.num_rows for b in waiting) + part.num_rows > BLOCK:
                yield block(waiting)
                waiting = []
            waiting.append(part)
    if waiting:
        yield block(waiting)


def _trees(column: pa.Array) -> Iterator[dict[str, np.ndarray]]:
    for file in column:
        with np.load(BytesIO(file.as_py())) as arrays:
            yield dict(arrays)


def _sums(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(place, total, n) for each component of every entry, over all trees of a task."""
    total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
    for batch in batches:
        for trees in _trees(batch.column(1)):
            more, n = entry_sums(trees, books)
            total, count = total + more, count + n
    n = np.repeat(count.ravel(), books.shape[2])
    yield pa.record_batch([pa.array(np.arange(books.size)), pa.array(total.ravel()), pa.array(n)], names=["place", "total", "n"])


def _codes(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, trees in enumerate(_trees(batch.column(1))):
            entry, error = codes(trees, books)
            text = [row.tobytes().hex() for row in entry.astype(np.uint8)]
            yield pa.record_batch([batch.column(0).slice(i, 1).flatten(), pa.array(text), pa.array(error)], names=["row", "code", "error"])


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", positions: int = 16,
             entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """(rows, codebooks): the rows of ``vectors`` with ``code`` and ``error`` in place of the vector.

    A component x counts as the whole number floor(256 * x). The codebooks (position x entry x component) start as
    the parts of the vectors with the smallest ids, equal ids by vector; there are fewer entries if there are fewer
    vectors. ``code`` holds two hexadecimal digits for each part, ``error`` the sum of the squared distances.
    Vectors that are null, empty or hold null or non-finite components are left out, as are those with components of
    65,536 or more in size and those of another length than most. The length must divide into ``positions`` parts, and
    ``entries`` be 256 at most. Rows without an id come last; repeated rows are coded alike; all other columns stay.
    """
    spark = vectors.sparkSession
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * SCALE < LARGEST)
    kept = [c for c in vectors.columns if c != vector_col]
    fine = vectors.select(F.struct(*[vectors[c] for c in kept]).alias("row"), vectors[vector_col].cast("array<double>").alias("vector")).where(
        F.forall("vector", fits) & (F.size("vector") > 0))
    most = fine.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = most["size"] if most else positions
    if size % positions:
        raise ValueError(f"vectors of {size} components can't be cut into {positions} equal parts")
    fine = fine.where(F.size("vector") == size)
    first = [r.vector for r in fine.orderBy(F.col(f"row.{id_col}").asc_nulls_last(), "vector").limit(entries).collect()]
    books = np.floor(np.array(first).reshape(len(first), positions, size // positions) * SCALE).astype(np.int64).transpose(1, 0, 2)
    kind = fine.schema["row"].dataType.simpleString()
    planted = fine.mapInArrow(lambda x: _plant(x, positions), f"rows array<{kind}>, trees binary").checkpoint()
    for _ in range(rounds if first else 0):
        sums = planted.mapInArrow(lambda x, books=books: _sums(x, books), "place long, total long, n long").groupBy("place").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("place").toArrow()  # a row per component of the codebooks
        total, n = (sums.column(c).to_numpy().reshape(books.shape) for c in ("total", "n"))
        books = np.where(n > 0, total // np.maximum(n, 1), books)
    coded = planted.mapInArrow(lambda x: _codes(x, books), f"row {kind}, code string, error long")
    return coded.select("row.*", "code", "error"), books


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code and error, the error of all with its label, and a digest of the codebooks."""
    coded, books = compress(table(spark, folder, "embeddings"))
    coded = coded.checkpoint()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
