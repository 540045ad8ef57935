"""Approximate nearest neighbours by largest inner product, with a permutation index.

A vector is represented by the pivots nearest to it, in order. Each task posts its rows in a file per
pivot, with the pivot's place in the row's order. A query reads the files of its own pivots, which
gives the footrule distance between its order and that of every row posted there: how far the pivots
have moved, all told. The rows that come closest are ranked anew by their true inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.session import cut_lineage

#: Pivots are rows of the table: four times the square root of their number, within these bounds.
FEWEST_PIVOTS, MOST_PIVOTS = 128, 8192
#: Pivots that represent a vector.
ORDER_LENGTH = 64
#: Rows posted together, and queries that are sent to all tasks at once.
ROWS_AT_ONCE, QUERIES_AT_ONCE = 16_384, 32_768
#: Of the rows posted together, those with the least footrule distance are ranked by inner product:
#: this share of them, and no fewer than this number.
RERANKED_SHARE, RERANKED_LEAST = 0.1, 500
_ORDER = np.dtype("<u2")


@dataclass(frozen=True)
class Pivots:
    """``vectors`` has a row per pivot; ``reach`` is the square of the largest norm in the table."""

    vectors: np.ndarray
    reach: float

    def order(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """The nearest pivots of each vector, nearest first.

        One more component gives all rows the same norm, and is zero for queries: the nearest row is
        then the one with the largest inner product, so lengths of vectors need not be equal."""
        near = vectors @ self.vectors.T
        if not queries:
            near += np.sqrt(np.outer(self._missing(vectors), self._missing(self.vectors)))
        n = min(ORDER_LENGTH, len(self.vectors))
        first = np.argpartition(-near, n - 1, axis=1)[:, :n]
        return np.take_along_axis(first, np.argsort(-np.take_along_axis(near, first, 1), axis=1, kind="stable"), 1)

    def _missing(self, vectors: np.ndarray) -> np.ndarray:
        return np.maximum(self.reach - np.einsum("ij,ij->i", vectors, vectors), 0)


class Postings:
    """Rows in files by pivot: which rows have it among their nearest, and how much it weighs there."""

    def __init__(self, orders: np.ndarray, pivots: int):
        self.rows, length = orders.shape
        by_pivot = np.argsort(orders.ravel(), kind="stable")
        self._posted, self._weight = by_pivot // length, length - by_pivot % length
        self._ends = np.cumsum(np.bincount(orders.ravel(), minlength=pivots))

    def closest(self, order: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` rows with the least footrule distance to ``order``; the earlier of equal ones.

        With weights that fall from the first pivot to the last and are zero for all others, the
        distance is a constant less twice the sum of the smaller weights of shared pivots."""
        if n >= self.rows:
            return np.arange(self.rows)
        ends = self._ends[order]
        sizes = ends - np.where(order > 0, self._ends[order - 1], 0)
        at = np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)
        shared = np.minimum(self._weight[at], np.repeat(len(order) - np.arange(len(order)), sizes))
        near = np.bincount(self._posted[at], shared, self.rows).astype(np.int64)
        return np.argpartition(-(near * self.rows - np.arange(self.rows)), n - 1)[:n]


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that has a length."""
    values = F.col("embedding").cast("array<double>")
    limit = F.lit(float("inf"))
    return vectors.select(F.col("vec_id").cast("long"), values.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < limit, F.lit(False)))
        & F.exists("embedding", lambda x: x != 0))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; zeros fill up the shorter ones."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest scores, the smaller id first where they are equal."""
    if len(scores) > k:
        kept = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[kept], ids[kept]
    best = np.lexsort([ids, -scores])[:k]
    return scores[best], ids[best]


def index(vectors: DataFrame) -> tuple[DataFrame, Pivots, int]:
    """Store every usable vector with its order of pivots; also the pivots, and the widest vector.

    The pivots are a sample of ``MOST_PIVOTS`` rows at most, chosen by a hash of their id."""
    known = _usable(vectors)
    norm = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    rows, width, reach = known.agg(F.count(F.lit(1)), F.max(F.size("embedding")), F.max(norm)).first()
    wanted = int(min(max(FEWEST_PIVOTS, 4 * rows ** 0.5), MOST_PIVOTS))
    drawn = F.pmod(F.xxhash64(F.lit(3), "vec_id"), F.lit(1 << 40))
    share = min(1.0, 1.3 * wanted / rows + 60 / rows) if rows else 1.0
    sample = (known.where(drawn < int(share * (1 << 40))).orderBy(drawn, "vec_id").limit(wanted)
              .select("embedding").toArrow().column(0).combine_chunks())
    pivots = Pivots(np.unique(_matrix(sample, width), axis=0) if rows else np.zeros((0, 0)), reach or 0.0)
    return cut_lineage(_with_order(known, pivots, width or 0)), pivots, width or 0


def _with_order(known: DataFrame, pivots: Pivots, width: int, queries: bool = False) -> DataFrame:
    sent = known.sparkSession.sparkContext.broadcast(pivots)        # MOST_PIVOTS vectors at most

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                some = batch.slice(start, 1024)
                orders = sent.value.order(_matrix(some.column("embedding"), width), queries).astype(_ORDER)
                yield pa.RecordBatch.from_arrays(
                    [some.column("vec_id"), some.column("embedding"), pa.array([o.tobytes() for o in orders], pa.binary())],
                    names=["vec_id", "embedding", "pivots"])

    return known.select("vec_id", "embedding").mapInArrow(represent, "vec_id long, embedding array<double>, pivots binary")


def _orders(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), _ORDER).reshape(len(column), -1).astype(np.int64)


def search(vectors: DataFrame, wanted: Column, k: int = 20) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that ``wanted`` selects, the ``k`` others with
    the largest inner product, or all others where there are fewer.

    Returns query_id, rank (from 1), vec_id and score, the smaller vec_id first where scores are
    equal. Rows without an id take no part, nor do vectors that are null or zero or hold a null or
    non-finite component; a vector with fewer components than others counts as filled up with zeros.
    Of rows with the same id, each is found, and none of them for a query of that id. An empty table
    gives an empty result. Other columns are not read. Queries go to all tasks in blocks of about
    ``QUERIES_AT_ONCE``, so neither the driver nor a task holds more of them at a time.
    """
    spark = vectors.sparkSession
    indexed, pivots, width = index(vectors)
    queries = indexed.where(wanted).select("vec_id", "embedding").dropDuplicates(["vec_id"])
    turns = -(-queries.count() // QUERIES_AT_ONCE)
    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    for turn in range(turns):
        block = queries.where(F.pmod(F.xxhash64(F.lit(4), "vec_id"), F.lit(turns)) == turn)
        found = found.unionByName(cut_lineage(_search_block(indexed, _with_order(block, pivots, width, True), len(pivots.vectors), width, k)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _search_block(indexed: DataFrame, queries: DataFrame, pivots: int, width: int, k: int) -> DataFrame:
    """The ``k`` best rows of each task for each query of one block."""
    asked = queries.toArrow().combine_chunks().to_batches()
    if not asked:
        return indexed.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    sent = indexed.sparkSession.sparkContext.broadcast(
        (asked[0].column("vec_id").to_numpy(), _matrix(asked[0].column("embedding"), width), _orders(asked[0].column("pivots"))))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, wanted, orders = sent.value
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(names)
        for rows in _gathered(batches):
            rows = rows.take(np.argsort(rows.column("vec_id").to_numpy(), kind="stable"))
            ids, values = rows.column("vec_id").to_numpy(), _matrix(rows.column("embedding"), width)
            postings = Postings(_orders(rows.column("pivots")), pivots)
            n = max(RERANKED_LEAST, int(RERANKED_SHARE * len(ids)))
            for q in range(len(names)):
                near = postings.closest(orders[q], n)
                near = near[ids[near] != names[q]]
                best[q] = _top(np.append(best[q][0], values[near] @ wanted[q]), np.append(best[q][1], ids[near]), k)
        for start in range(0, len(names), 1024):
            some = best[start:start + 1024]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(names[start:start + 1024], [len(b[0]) for b in some])),
                 pa.array(np.concatenate([b[1] for b in some])), pa.array(np.concatenate([b[0] for b in some]))],
                names=["query_id", "vec_id", "score"])

    return indexed.mapInArrow(rank, "query_id long, vec_id long, score double")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join batches until they hold ``ROWS_AT_ONCE`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS_AT_ONCE:
            yield pa.concat_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.concat_batches(held)
