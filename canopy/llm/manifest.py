"""A Merkle manifest of a dataset: one digest that stands for all its rows, and for each row a proof
that it belongs to that digest.

The rows of each source form a tree of digests, and the sources form a tree above. Runs of rows are
packed into blocks, each with a tree of its own. The blocks then swap digests in rounds, as in a
butterfly network: in round r a block meets the blocks that stand for the other subtrees of its run of
``FANOUT`` and computes their common parent itself. Neighbours so repeat each other's work, but after
the last round every block knows all digests that its rows' proofs need, and nothing has to be sent
back down the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.session import cut_lineage

FANOUT = 16
#: Levels of the tree within a block; a block has ``FANOUT ** BLOCK_LEVELS`` rows at most.
BLOCK_LEVELS = 3


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, as lowercase hex. A null is ``-``; any other value is its length in
    UTF-8 bytes, a colon and its text, so no two rows of different values read the same."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]), 256)


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0) and ``size``: where a row stands in its tree, and how many rows that has.

    Rows are sorted across all tasks and written once. What a task holds of a tree is then counted,
    which gives each task's first place; a tree of any size spreads over many tasks."""
    rows = cut_lineage(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                       .withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    runs = rows.groupBy(F.col(tree).alias("of"), part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("of")
    runs = runs.select("of", "part", F.sum("n").over(w).alias("size"),
                       (F.sum("n").over(w.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return (rows.join(runs, _same(F.col(tree), F.col("of")) & (part == F.col("part")))
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "of", "part", "shift"))


def _swap(nodes: DataFrame, tree: str) -> DataFrame:
    """Climb from nodes to the top of their trees. ``nodes`` has the tree, ``place``, ``size`` and
    ``digest``. ``digest`` becomes that of the top; ``path`` gets, for each level, the digests to the
    left and to the right of the node's own."""
    nodes = nodes.withColumn("path", F.array().cast("array<struct<before:string,after:string>>"))
    largest, width = nodes.agg(F.max("size")).first()[0] or 0, 1
    while width < largest:
        subtree, lane = F.floor(F.col("place") / width), F.col("place") % width
        # The last subtree may have fewer nodes than lanes; they then stand in several lanes.
        held = F.least(F.col("size") - subtree * width, F.lit(width))
        lanes = F.when((held < width) & (subtree % FANOUT > 0), F.sequence(lane, F.lit(width - 1).cast("long"), held)
                       ).otherwise(F.array(lane))
        met = Window.partitionBy(tree, F.floor(F.col("subtree") / FANOUT), "lane")
        run = F.array_sort(F.collect_list(F.struct("subtree", "digest")).over(met))     # FANOUT at most
        sent = (nodes.withColumns({"subtree": subtree, "own": lane}).withColumn("lane", F.explode(lanes))
                .withColumn("run", run).where("lane = own"))

        def digests(keep) -> Column:
            return F.array_join(F.transform(F.filter("run", keep), lambda s: s["digest"]), "")

        level = F.struct(digests(lambda s: s["subtree"] < F.col("subtree")).alias("before"),
                         digests(lambda s: s["subtree"] > F.col("subtree")).alias("after"))
        climbs = F.col("size") > width
        nodes = sent.select(
            *[c for c in nodes.columns if c not in ("digest", "path")],
            F.when(climbs, F.sha2(digests(lambda s: F.lit(True)), 256)).otherwise(F.col("digest")).alias("digest"),
            F.when(climbs, F.concat("path", F.array(level))).otherwise(F.col("path")).alias("path"))
        width *= FANOUT
    return nodes


def _climb(digests: list[str], levels: int) -> list[list[str]]:
    """All levels of a block's tree, from its rows up."""
    out = [digests]
    for _ in range(levels):
        below = out[-1]
        out.append([_hash("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return out


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def build(rows: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of ``rows``, which have source, doc_id, leaf (digest of the row) and given (digest
    of the row as someone else holds it, for ``audit``; equal to leaf where nothing differs).

    Rows stand in the order of their ids; rows without one come first, equal ids go by their digest.
    Rows without a source form a source of their own, the first one. An empty table has an empty
    manifest. Other columns are not read. Returns a row for each block: source, ids, leaves and given
    (of its rows), levels (of its tree), path (digests beside the block's own, up to the root),
    subroot (of the source) and root.
    """
    most = FANOUT ** block_levels
    placed = _numbered(rows.select("source", "doc_id", "leaf", "given"), "source", ["doc_id", "leaf"])
    held = F.array_sort(F.collect_list(F.struct("place", "doc_id", "leaf", "given")))
    packed = (placed.groupBy("source", F.floor(F.col("place") / most).alias("block"), "size").agg(held.alias("rows"))
              .select("source", "block", "size", *[F.col(f"rows.{c}").alias(a) for c, a in
                                                  (("doc_id", "ids"), ("leaf", "leaves"), ("given", "given"))]))

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A source of one block ends where one digest is left.
            levels = [block_levels if size > most else next(n for n in range(block_levels + 1) if FANOUT ** n >= size)
                      for size in batch.column("size").to_pylist()]
            tops = [_climb(leaves, n)[-1][0] for leaves, n in zip(batch.column("leaves").to_pylist(), levels)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(levels, pa.int32()), pa.array(tops, pa.string())],
                                             names=[*batch.schema.names, "levels", "digest"])

    packed = cut_lineage(packed.mapInArrow(top, "source string, block long, size long, ids array<long>, leaves array<string>, "
                                                "given array<string>, levels int, digest string"))
    blocks = _swap(packed.select("source", F.col("block").alias("place"), F.ceil(F.col("size") / most).alias("size"),
                                 "digest"), "source")
    blocks = cut_lineage(blocks.select(F.col("source").alias("of"), F.col("place").alias("number"), F.col("digest").alias("subroot"),
                                       "path"))
    sources = _numbered(blocks.where("number = 0").select(F.lit(0).alias("all"), F.col("of").alias("name"),
                                                          F.col("subroot").alias("digest")), "all", ["name"])
    roots = _swap(sources, "all").select("name", F.col("digest").alias("root"), F.col("path").alias("above"))
    paths = blocks.join(roots, _same(F.col("of"), F.col("name"))).select(
        "of", "number", "subroot", "root", F.concat("path", "above").alias("path"))
    return packed.join(paths, _same(F.col("source"), F.col("of")) & (F.col("block") == F.col("number"))).select(
        "source", "ids", "leaves", "given", "levels", "path", "subroot", "root")


def audit(manifest: DataFrame) -> DataFrame:
    """Check each row against the root by its proof.

    Returns doc_id, leaf, subroot, root, proof_sha256 (digest of the proof: the digests beside the
    row's own, level by level, left to right), folded_root (what the given digest and the proof lead
    to) and verified (whether that is the root).
    """
    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                block = batch.slice(at, 1).to_pylist()[0]
                above = [(p["before"], p["after"]) for p in block["path"]]
                levels = _climb(block["leaves"], block["levels"])[:-1]
                beside = [[("".join(nodes[i - i % FANOUT:i]), "".join(nodes[i + 1:i - i % FANOUT + FANOUT]))
                           for i in range(len(nodes))] for nodes in levels]
                proofs, folded = [], []
                for i, digest in enumerate(block["given"]):
                    path = [level[i // FANOUT ** n] for n, level in enumerate(beside)] + above
                    proofs.append(_hash("".join(side for pair in path for side in pair)))
                    for before, after in path:
                        digest = _hash(before + digest + after)
                    folded.append(digest)
                n = len(folded)
                columns = [pa.array(block["ids"], pa.int64()), block["leaves"], [block["subroot"]] * n, [block["root"]] * n, proofs, folded]
                yield pa.RecordBatch.from_arrays([columns[0], *[pa.array(c, pa.string()) for c in columns[1:]]], names=names)

    out = manifest.select("ids", "leaves", "given", "levels", "path", "subroot", "root").mapInArrow(
        check, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
