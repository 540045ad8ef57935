"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.session import cut_lineage

#: Steps that a node looks ahead along smallest neighbours; each doubles the way that it sees.
JUMPS = 2


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it, ``root``, for each node of ``edges``.

    ``edges`` has two columns of longs, in any direction; loops and repeats do not matter. Each node
    finds its smallest neighbour, then that one's, and so on for a few steps, and links itself and all its
    neighbours to the node found. This is repeated until every node has its root as its only neighbour.
    The edges of a node with very many neighbours are never brought together: see ``_with_least``.
    """
    a, b = edges.columns
    tree = cut_lineage(_down(edges.select(F.col(a).alias("node"), F.col(b).alias("root"))))
    while True:
        tree = cut_lineage(_shortened(tree))
        both = tree.unionByName(tree.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = cut_lineage(both.groupBy("node").agg(
            F.least(F.min("root"), F.col("node")).alias("least"), F.max("root").alias("most"), F.count(F.lit(1)).alias("edges")))
        ends, unsettled = least.agg(F.sum("edges"), F.count_if((F.col("least") < F.col("node")) & (F.col("most") > F.col("least")))).first()
        if not unsettled:
            return least.select("node", F.col("least").alias("root"))
        for _ in range(JUMPS):
            above = least.select(F.col("least").alias("node"), F.col("node").alias("root"), F.col("edges").alias("held"))
            least = cut_lineage(_with_least(above, least, ends).select(F.col("root").alias("node"), "least", F.col("held").alias("edges")))
        linked = _with_least(both, least, ends).select(F.col("root").alias("node"), F.col("least").alias("root"))
        tree = cut_lineage(_down(linked.unionByName(least.select("node", F.col("least").alias("root")))))


def led_to_smallest(edges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Edges that connect the same nodes: from each node to the smallest one that it reaches."""
    root: dict[int, int] = {}

    def find(node: int) -> int:
        above = root.setdefault(node, node)
        while above != node:
            root[node] = root[above]
            node, above = above, root[above]
        return node

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [(node, find(node)) for node in root if root[node] != node]


def _shortened(edges: DataFrame) -> DataFrame:
    """``edges`` with those of each batch led to the smallest node they reach there."""
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, roots = zip(*led_to_smallest(zip(*(c.to_pylist() for c in batch.columns)))) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())], names=["node", "root"])

    return edges.mapInArrow(shorten, "node long, root long")


def _with_least(edges: DataFrame, least: DataFrame, total: int) -> DataFrame:
    """Each edge with the smallest neighbour of its node. Nodes with more than a thousandth of all edges
    are 2000 at most: they are sent to every task, and their edges stay where they are."""
    busy = F.broadcast(least.where(F.col("edges") * 1000 > total).select("node", "least"))
    rest = edges.join(busy, "node", "left_anti").join(least.select("node", "least"), "node")
    return edges.join(busy, "node").unionByName(rest)


def _down(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return edges.where("node <> root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct()
