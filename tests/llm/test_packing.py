import random
from collections import Counter

import pytest

from canopy.llm import queries as Q
from canopy.llm.packing import pack, sum_of_squares


def test_groups_follow_the_pieces_of_long_texts(spark, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", "unused")
    monkeypatch.setattr(Q.tokens, "pieces", lambda docs, *_: docs)
    monkeypatch.setattr(Q.packing, "pack", lambda pieces, capacity, rows: rows)
    docs = spark.createDataFrame([(1, "a " * 10_000), (2, "short"), (3, None), (4, "")], "doc_id long, text string")
    assert Q.pack_documents(docs) == 5 + 3
    assert Q.pack_documents(docs.limit(0)) == 0


@pytest.mark.parametrize("capacity", [7, 60])
def test_each_piece_goes_where_the_sum_of_squares_is_least(capacity):
    rng = random.Random(capacity)
    lengths = [rng.choice([1, 2, 3, capacity // 2, capacity, rng.randint(1, capacity)]) for _ in range(3000)]
    bins, offsets = sum_of_squares(lengths, capacity)
    gaps = {}                                   # of the bins opened so far

    def total(changed):
        counts = Counter(g for g in changed.values() if 0 < g < capacity)
        return sum(n * n for n in counts.values())

    def after(counts, gap, size):
        """Sum of squares once a bin of this gap takes the piece."""
        new = Counter(counts)
        new[gap] -= gap < capacity
        new[gap - size] += gap > size
        return sum(n * n for n in new.values())

    for size, at, offset in zip(lengths, bins.tolist(), offsets.tolist()):
        gap = gaps.get(at, capacity)
        assert offset == capacity - gap and gap >= size
        counts = Counter(g for g in gaps.values() if g)
        choices = {after(counts, g, size) for g in [*counts, capacity] if g >= size}
        gaps[at] = gap - size
        assert total(gaps) == min(choices)


def test_sequences_are_gapless_and_keep_every_row(spark):
    rng = random.Random(1)
    rows = [(i // 2, rng.choice([30, 25, 45, rng.randint(1, 50)]), "clash") for i in range(900)] + [(None, 7, None)] * 5
    pieces = spark.createDataFrame(rows, "doc_id long, length long, bins string")
    out = pack(pieces, 100, rows=len(rows), rows_per_group=300).collect()
    assert Counter((r.doc_id, r.length, r.bins) for r in out) == Counter(rows)
    placed = {}
    for r in sorted(out, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == placed.get(r.sequence_id, 0)
        placed[r.sequence_id] = r.offset + r.length
    assert max(placed.values()) <= 100
    assert len(placed) <= sum(r.length for r in out) / 100 + 3 * 8      # shuffled groups of 300 leave some gaps
    assert pack(pieces.limit(0), 100, rows=0).count() == 0
