"""Join documents whose sets of word n-grams are alike (Jaccard similarity of 0.8 or more).

N-grams are hashed into groups, and a document is the point of its group counts. Two sets share at
most the sum of the smaller counts, coordinate by coordinate, which an R-tree over the points uses
to leave out pairs that cannot be alike; the others are compared n-gram by n-gram.

The trees are spread over the cluster without losing a pair. Alike sets differ in few n-grams, so
with more groups than differences at least one group is the same in both: documents meet where they
share a whole group, and one tree is built for each connected set of such documents, split further
by size and, where it is large, by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm import words as W
from canopy.llm.components import components, led_to_smallest
from canopy.session import cut_lineage

SIZE = 5                    # words of an n-gram
#: Upper bounds of the size classes: each at most a quarter above the last, so a partner is in the
#: same class or a neighbouring one.
_BOUNDS = [1]
while _BOUNDS[-1] < 1 << 40:
    _BOUNDS.append(max(_BOUNDS[-1] + 1, _BOUNDS[-1] * 5 // 4))
_BOUNDS = np.array(_BOUNDS, dtype=np.int64)
_MEMBERS = 1500             # documents on either side of one tree


def gram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text, sorted. Fewer words than an n-gram has make one of
    their own; no words make an empty set."""
    found = W.split(texts)
    codes = W.hashes(found, lower=True)
    grams = W.window_hashes(codes, SIZE)
    for first, last in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if last - first >= SIZE:
            yield np.unique(grams[first:last - SIZE + 1])
        elif last > first:
            yield W.window_hashes(codes[first:last], last - first) ^ np.uint64(last - first)
        else:
            yield grams[:0]


def set_code(grams: np.ndarray) -> int:
    """One number for a whole set, the same for the same n-grams."""
    return int(W.mix(W.mix(grams).sum(keepdims=True) + np.uint64(len(grams))).astype(np.int64)[0])


def size_classes(size: int) -> range:
    """Classes in which a set of this size may be one of an alike pair. A pair belongs to the class
    of its larger set, which has at most a quarter more n-grams than the smaller."""
    return range(int(np.searchsorted(_BOUNDS, size)), int(np.searchsorted(_BOUNDS, size * 5 // 4)) + 1)


def signatures(grams: np.ndarray) -> np.ndarray:
    """Codes such that any two different but alike sets have one in common.

    The n-grams of a set are dealt into groups, and each difference of an alike pair changes one group.
    All sets rank their groups in one order, so it is enough to give one group more than a pair can have
    differences: a group that is whole in both sets is then among those given of both. Groups of many
    n-grams come first, as unlike sets seldom share them. A set with fewer groups gives them all, and a
    code that all such sets have.

    The number of groups depends on the power of two that the larger set of a pair does not exceed, so
    a set near such a bound gives groups for two of them.
    """
    size, out = len(grams), []
    drawn = W.mix(grams + np.uint64(99))
    for c in range((size - 1).bit_length(), (size * 5 // 4 - 1).bit_length() + 1) if size > 3 else ():
        most = 1 << c
        differences = (size + min(most, size * 5 // 4)) // 9
        group = (drawn % np.uint64(most * 3 // 10 + 4)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        starts = np.flatnonzero(np.diff(group[order], prepend=-1))
        held = np.diff(starts, append=size)
        codes = W.mix(np.add.reduceat(grams[order], starts) + np.uint64((c + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        if len(codes) > differences:
            codes = codes[np.lexsort((codes, -held))[:differences + 1]]
        else:
            codes = np.append(codes, np.uint64(c))
        out.append(codes)
    return np.concatenate(out).astype(np.int64) if out else np.zeros(0, np.int64)


class CountTree:
    """R-tree over group counts: points in order of set size, in leaves of neighbouring points with
    the largest count of each group."""

    LEAF = 16

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)       # ascending
        groups = 32
        while groups < 1024 and groups * 8 < self.sizes[-1]:
            groups *= 2
        self.points = np.stack([np.bincount((s >> np.uint64(20)).astype(np.int64) % groups, minlength=groups)
                                for s in sets]).astype(np.int32)
        self.leaves = np.arange(0, len(sets), self.LEAF)
        self.boxes = np.maximum.reduceat(self.points, self.leaves)

    def partners(self, i: int, wanted: np.ndarray) -> np.ndarray:
        """Earlier (so no larger) points marked in ``wanted`` whose sets may be alike to set i."""
        low = int(np.searchsorted(self.sizes, -(-4 * self.sizes[i] // 5)))
        first, last = low // self.LEAF, -(-i // self.LEAF)
        shared = np.minimum(self.boxes[first:last], self.points[i]).sum(1)
        least = np.maximum(self.sizes[self.leaves[first:last]], self.sizes[low] if low < i else 0)
        leaves = self.leaves[first:last][9 * shared >= 4 * (self.sizes[i] + least)]
        near = (leaves[:, None] + np.arange(self.LEAF)).ravel()
        near = near[(near >= low) & (near < i)]
        near = near[wanted[near]]
        shared = np.minimum(self.points[near], self.points[i]).sum(1)
        return near[9 * shared >= 4 * (self.sizes[i] + self.sizes[near])]


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether 100 * intersection >= 80 * union."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= 80 * (len(a) + len(b) - shared)


def links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of alike sets that connect all that alike pairs connect. Sets already connected are not
    compared again, so copies of one text cost one comparison each."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sets = [sets[i] for i in order]
    tree, root, out = CountTree(sets), np.arange(len(sets)), []
    for i in range(1, len(sets)):
        for j in tree.partners(i, root != root[i]).tolist():
            if root[j] != root[i] and alike(sets[i], sets[j]):
                root[root == root[i]] = root[j]
                out.append((order[i], order[j]))
    return out


def _map_texts(docs: DataFrame, columns: list[str], per_text, schema: pa.Schema, ddl: str) -> DataFrame:
    """Run ``per_text(grams, *row)`` over all rows; it gives a list of output rows."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch, "text"):
                rows = [r for grams, *row in zip(gram_sets(block.column("text")), *(block.column(c).to_pylist() for c in columns))
                        for r in per_text(grams, *row)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select("text", *columns).mapInArrow(apply, ddl)


def _shared_groups(docs: DataFrame) -> DataFrame:
    """Pairs of each set code and the smallest one with the same signature."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch, "text"):
                sets = [s for s in gram_sets(block.column("text")) if len(s)]
                signed = [signatures(s) for s in sets]
                if signed:
                    codes = np.repeat([set_code(s) for s in sets], [len(s) for s in signed]).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(signed)), pa.array(codes)], names=["sign", "code"])

    signed = docs.select("text").mapInArrow(sign, "sign long, code long")
    # Stars are joined into connected sets in far fewer steps than chains.
    least = F.first("code").over(Window.partitionBy("sign").orderBy("code"))
    return signed.withColumn("other", least).where("other <> code").select("code", "other")


def _verified(docs: DataFrame, profile: DataFrame, met: DataFrame) -> DataFrame:
    """Pairs of set codes that connect what alike pairs do, among the connected sets in ``met`` (node, root)."""
    first = profile.groupBy("code").agg(F.min("row_key").alias("row_key"), F.first("classes").alias("classes"))
    # What fits one tree stays together; only larger sets are split by size, which sends members twice.
    large = met.groupBy("root").count().where(F.col("count") > _MEMBERS).select("root", F.lit(True).alias("large"))
    classes = F.when(F.col("large"), F.col("classes")).otherwise(F.array(F.lit(-1)))
    member = (first.join(met.withColumnRenamed("node", "code").join(large, "root", "left"), "code")
              .withColumn("class", F.explode(classes)))
    # Large groups are split by hash, and every two splits meet in one tree.
    splits = member.groupBy("root", "class").count().where("count > 1").select(
        "root", "class", F.ceil(F.col("count") / _MEMBERS).cast("int").alias("splits"))
    own = F.pmod(F.xxhash64("code"), F.col("splits")).cast("int")
    trees = (member.join(splits, ["root", "class"])
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)))
             .select("row_key", F.xxhash64("root", "class", F.least(own, "other"), F.greatest(own, "other")).alias("tree"))
             .groupBy("row_key").agg(F.collect_list("tree").alias("trees")))
    trees = cut_lineage(trees)
    keyed = _marked(docs.select("text", F.xxhash64("doc_id", "text").alias("row_key")), "row_key", trees).where("__marked").drop("__marked").join(trees, "row_key")
    schema = pa.schema([("tree", pa.int64()), ("code", pa.int64()), ("grams", pa.binary())])
    sent = _map_texts(keyed, ["trees"], lambda grams, trees: [(t, set_code(grams), grams.tobytes()) for t in trees],
                      schema, "tree long, code long, grams binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(group: dict[int, bytes]) -> list[tuple[int, int]]:
            codes = list(group)
            return led_to_smallest((codes[i], codes[j]) for i, j in links([np.frombuffer(group[c], np.uint64) for c in codes]))

        tree, group = None, {}
        for batch in batches:
            found = []
            for t, code, grams in zip(*(c.to_pylist() for c in batch.columns)):
                if t != tree:
                    found += pairs(group) if len(group) > 1 else []
                    tree, group = t, {}
                group[code] = grams
            yield _pairs_batch(found)
        if len(group) > 1:
            yield _pairs_batch(pairs(group))

    return sent.repartition("tree").sortWithinPartitions("tree").mapInArrow(search, "code long, other long")


def _marked(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` with ``__marked``: true where ``key`` is a row_key of ``wanted``, and for a few others.

    The keys set bits of a map of limited size that every task gets, so texts that a join would drop
    are left out before they are shuffled."""
    def place(name: str) -> tuple[F.Column, F.Column]:
        slot = F.pmod(name, F.lit(1 << 26))
        return F.shiftright(slot, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))

    word, bit = place("row_key")
    bits = wanted.groupBy(word.alias("__word")).agg(F.bit_or(bit).alias("__bits"))
    word, bit = place(key)
    return (rows.withColumn("__word", word).join(F.broadcast(bits), "__word", "left")
            .withColumn("__marked", F.coalesce(F.col("__bits").bitwiseAND(bit) != 0, F.lit(False))).drop("__word", "__bits"))


def _pairs_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["code", "other"])


def _grouped(docs: DataFrame) -> DataFrame:
    """doc_id, row_key and n_shingles of every row, with ``root``, the same for all that links
    connect; null where there are no n-grams."""
    schema = pa.schema([("doc_id", pa.int64()), ("row_key", pa.int64()), ("n_shingles", pa.int64()), ("code", pa.int64()),
                        ("classes", pa.list_(pa.int32()))])
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))

    def describe(grams: np.ndarray, doc_id: int, row_key: int) -> list[tuple]:
        size = len(grams)
        return [(doc_id, row_key, size, *((set_code(grams), size_classes(size)) if size else (None, None)))]

    profile = cut_lineage(_map_texts(keyed, ["doc_id", "row_key"], describe, schema,
                                     "doc_id long, row_key long, n_shingles long, code long, classes array<int>"))
    alike_pairs = _verified(docs, profile, components(_shared_groups(docs)))
    roots = components(alike_pairs).withColumnRenamed("node", "code")
    return profile.join(roots, "code", "left").select(
        "doc_id", "row_key", "n_shingles", F.coalesce("root", "code").alias("root"))


def join(docs: DataFrame) -> DataFrame:
    """Return doc_id, n_shingles and component_id for every row.

    Two documents are linked when their sets of distinct five-word n-grams (A-Z in lower case) have
    a Jaccard similarity of 0.8 or more; component_id is the smallest doc_id that links reach, the
    document's own included. A null or empty text has no n-grams and no links. Repeated rows and
    equal texts are linked to each other; a null doc_id is never the smallest unless all are null.
    Other columns are not read. Sets are told apart by 64-bit codes: among a billion different ones
    two coincide with a chance of a few per cent.
    """
    grouped = _grouped(docs)
    least = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` less all but one of each group of linked documents: the one with the
    smallest doc_id stays. Texts without words are linked to nothing and all stay."""
    grouped = cut_lineage(_grouped(docs))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = (grouped.where("root is not null").groupBy("root").agg(F.min(order)["row_key"].alias("__row_key"))
             .select("__row_key", F.lit(True).alias("__once")))
    empty = grouped.where("root is null").select(F.col("row_key").alias("__row_key"), F.lit(False).alias("__once")).distinct()
    # Rows that are alone in their group stay where they are; the others are looked up.
    shared = grouped.where("root is not null").groupBy("root").count().where("count > 1").select("root")
    rows = _marked(docs.withColumn("__row_key", F.xxhash64("doc_id", "text")), "__row_key", grouped.join(shared, "root", "left_semi"))
    # The row given twice has one key; of it one stays as well.
    copy = F.row_number().over(Window.partitionBy("__row_key").orderBy("__row_key"))
    kept = (rows.where("__marked").join(first.unionByName(empty), "__row_key")
            .withColumn("__copy", copy).where("__copy = 1 or not __once"))
    return rows.where("not __marked").select(*docs.columns).unionByName(kept.select(*docs.columns))
