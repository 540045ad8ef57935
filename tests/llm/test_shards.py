from collections import Counter

import numpy as np
import pytest

from canopy.llm import shards


def test_hypergeometric_matches_exact_moments():
    rng = np.random.default_rng(3)
    got = [shards.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    assert abs(np.mean(got) - 6) < 0.05 and abs(np.var(got) - 20 * .3 * .7 * 80 / 99) < 0.1
    big = shards.hypergeometric(rng, 10**11, 3 * 10**11, 10**9)
    assert abs(big - 2.5e8) < 1e6


def test_matrix_empties_sources_and_fills_targets():
    m = shards.communication_matrix([5, 0, 12, 1], [6, 6, 6], 1)
    assert m.sum(1).tolist() == [5, 0, 12, 1] and m.sum(0).tolist() == [6, 6, 6] and (m >= 0).all()


@pytest.mark.parametrize("n", [0, 3, 1000])
def test_shards_are_exact_and_slots_gapless(spark, n):
    rows = [(i // 2 if i % 5 else None, "x" * (i % 7), i) for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    out = shards.shuffle(df, 7).collect()
    assert Counter((r.doc_id, r.text) for r in out) == Counter((a, b) for a, b, _ in rows)
    sizes = Counter(r.shard for r in out)
    assert not n or max(sizes.values()) - min(sizes.get(s, 0) for s in range(7)) <= 1
    for s in sizes:
        assert sorted(r.slot for r in out if r.shard == s) == list(range(sizes[s]))


def test_neighbours_are_spread(spark):
    out = shards.shuffle(spark.range(4000).toDF("doc_id"), 4).collect()
    low = Counter(r.shard for r in out if r.doc_id < 1000)
    assert all(190 < low[s] < 310 for s in range(4))
    first = [r.doc_id for r in out if r.slot < 100]
    assert 1600 < np.mean(first) < 2400
