import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from canopy.llm import neighbours


def brute_force(rows, k, step):
    usable = [(i, np.array(v, dtype=float)) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    width = max((len(v) for _, v in usable), default=0)
    usable = [(i, np.pad(v, (0, width - len(v)))) for i, v in usable]
    out = set()
    for i, v in usable:
        if i % step == 0:
            best = sorted((-float(v @ w), j) for j, w in usable if j != i)[:k]
            out |= {(i, n + 1, j) for n, (_, j) in enumerate(best)}
    return out


def search(spark, rows, k=5, step=3):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, rank string")
    return neighbours.search(table.repartition(3), F.col("vec_id") % step == 0, k).collect()


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6)]) for i in range(150)]
    rows += [(200 + i, [1.0, 2.0, 0.0, 1.0, 0.0, 1.0]) for i in range(40)]            # copies
    rows += [(300, None), (303, [0.0] * 6), (306, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (309, [math.nan] * 6),
             (312, [math.inf, 1.0, 1.0, 1.0, 1.0, 1.0]), (None, [1.0] * 6), (315, [2.0, 1.0]), (318, [])]
    got = search(spark, rows)
    assert {(r.query_id, r.rank, r.vec_id) for r in got} == brute_force(rows, 5, 3)
    values = dict(rows)
    for r in got:
        assert r.score == pytest.approx(sum(a * b for a, b in zip(values[r.query_id], values[r.vec_id])))


def test_fewer_rows_than_asked_for(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (3, [-1.0, 0.0])]
    assert [(r.query_id, r.rank, r.vec_id) for r in sorted(search(spark, rows))] == [(0, 1, 1), (0, 2, 3), (3, 1, 1), (3, 2, 0)]
    assert search(spark, rows[:1]) == [] and search(spark, []) == []


@pytest.mark.parametrize("norms", [False, True])
def test_recall_where_few_rows_are_reranked(spark, monkeypatch, norms):
    monkeypatch.setattr(neighbours, "RERANKED_LEAST", 50)
    monkeypatch.setattr(neighbours, "QUERIES_AT_ONCE", 60)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 24))
    x = centres[rng.integers(0, 30, 6000)] + 0.5 * rng.normal(size=(6000, 24))
    x = x * rng.uniform(0.5, 2, (6000, 1)) if norms else x / np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(x.astype(np.float32))]
    got = {(r.query_id, r.vec_id) for r in search(spark, rows, 10, 50)}
    true = {(q, v) for q, _, v in brute_force(rows, 10, 50)}
    assert len(got) == len(true) and len(got & true) >= 0.9 * len(true)


def test_footrule_distance_picks_the_closest(spark):
    rng = np.random.default_rng(6)
    orders = np.array([rng.permutation(40)[:8] for _ in range(500)])
    place = np.full((500, 40), 8)
    np.put_along_axis(place, orders, np.arange(8)[None, :].repeat(500, 0), 1)
    postings = neighbours.Postings(orders, 40)
    for q in range(0, 500, 50):
        distance = np.abs(place - place[q]).sum(1)
        assert sorted(postings.closest(orders[q], 20)) == sorted(np.lexsort([np.arange(500), distance])[:20])
