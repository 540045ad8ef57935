"""Connected components against a union-find in memory, very busy nodes included."""
import random

import pytest
from pyspark.sql import functions as F

from canopy.llm import components as C


def expected(edges):
    root = {}

    def find(a):
        while root.setdefault(a, a) != a:
            a = root[a]
        return a

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {a: find(a) for a in root}


@pytest.mark.parametrize("edges", [
    [(i, i + 1) for i in range(40)],
    [(500, i) for i in range(3000)] + [(7000 + i, 500) for i in range(3000)] + [(9999, 9998)],
    [(a, b) for a, b in ((random.Random(i).randrange(900), random.Random(-i).randrange(900)) for i in range(1, 700)) if a != b]])
def test_matches_union_find(spark, edges):
    table = spark.createDataFrame(edges + edges[:5], "a long, b long")
    assert {r.node: r.root for r in C.components(table).collect()} == expected(edges)


def test_edges_of_a_busy_node_stay_apart(spark):
    edges = spark.range(20_000).select(F.when(F.col("id") % 4 > 0, 7).otherwise(F.col("id") + 100).alias("node"), F.col("id").alias("root"))
    least = edges.groupBy("node").agg(F.min("root").alias("least"), F.count(F.lit(1)).alias("edges"))
    out = C._with_least(edges.repartition(16), C.cut_lineage(least), 20_000)
    per_task = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert out.count() == 20_000 and max(per_task) < 5_000


def test_long_chains_are_settled_in_few_steps(spark, monkeypatch):
    written = []
    monkeypatch.setattr(C, "cut_lineage", lambda rows, cut=C.cut_lineage: written.append(1) or cut(rows))
    numbers = random.Random(3).sample(range(10 ** 6), 5000)
    edges = spark.createDataFrame(list(zip(numbers, numbers[1:])), "a long, b long").repartition(16)
    assert C.components(edges).groupBy("root").count().collect() == [(min(numbers), 5000)]
    assert len(written) <= 20
