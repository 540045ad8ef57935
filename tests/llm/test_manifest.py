"""The manifest against a tree that is built in memory, one digest after the other."""
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from canopy.llm import manifest


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree(leaves):
    """The root, and for each leaf the digests beside its own on the way up."""
    beside, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, place in enumerate(at):
            run = place // 16 * 16
            beside[i].append((leaves[run:place], leaves[place + 1:run + 16]))
        leaves, at = [digest(*leaves[i:i + 16]) for i in range(0, len(leaves), 16)], [a // 16 for a in at]
    return leaves[0], beside


def expected(rows):
    """doc_id, leaf, subroot, root, proof and folded root of each row (source, doc_id, leaf, given)."""
    sources = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[0] == s), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for s in sources]
    subs = [tree([r[2] for r in g]) for g in groups]
    root, above = tree([s[0] for s in subs])
    out = []
    for group, (subroot, beside), up in zip(groups, subs, above):
        for (_, doc, leaf, given), own in zip(group, beside):
            for before, after in own + up:
                given = digest(*before, given, *after)
            out.append((doc, leaf, subroot, root, digest(*(d for pair in own + up for side in pair for d in side)), given))
    return out


def rows_of(sizes):
    return [(s, i, digest(str(s), str(i)), digest(str(s), str(i), "x" * (i % 7 == 0))) for s, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("sizes, levels", [
    ({"a": 1}, 3), ({None: 3, "b": 17, "é": 16, "": 2} | {f"s{i}": 1 + i % 3 for i in range(30)}, 3),
    ({"a": 4700, "b": 4097, None: 33, "c": 1}, 1), ({"a": 4096, "b": 4097}, 3)])
def test_matches_a_tree_in_memory(spark, sizes, levels):
    rows = rows_of(sizes)
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string, given string").repartition(5)
    got = manifest.audit(manifest.build(table.withColumn("place", F.lit("extra")), levels)).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted(expected(rows), key=key)
    assert all(r.verified == (r.folded_root == r.root) for r in got)
    assert {r.verified for r in got if (r.doc_id or 0) % 7} <= {True} and not any(r.verified for r in got if r.doc_id % 7 == 0)


def test_repeated_rows_and_missing_ids(spark):
    rows = [("a", None, digest("1"), digest("1")), ("a", 4, digest("2"), digest("2")), ("a", 4, digest("2"), digest("2")),
            ("a", 4, digest("0"), digest("0")), (None, None, digest("3"), digest("3"))]
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string, given string")
    got = manifest.audit(manifest.build(table)).collect()
    assert sorted(map(str, (tuple(r)[:6] for r in got))) == sorted(map(str, expected(rows))) and all(r.verified for r in got)


def test_empty_table(spark):
    none = spark.createDataFrame([], "source string, doc_id long, leaf string, given string")
    assert manifest.audit(manifest.build(none)).collect() == []


def test_digest_of_a_row(spark):
    row = spark.createDataFrame([(5, None, "é:", "")], "a long, b string, c string, d string").select(
        manifest.row_digest(*map(F.col, "abcd")).alias("h")).first()
    assert row.h == digest("1:5-3:é:0:")
