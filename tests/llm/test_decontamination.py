import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from canopy.llm import decontamination as D


def _edits(item, region):
    """Edit distance of the item to its best part of the region, by the textbook table."""
    row = [0] * (len(region) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(region, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


@settings(max_examples=200, deadline=None)
@given(st.text("abc", min_size=1, max_size=9), st.text("abc", max_size=14))
def test_alignment_matches_the_textbook(item, region):
    got = D.align(D._points(item), D._points(region), len(item))
    assert got[0] == _edits(item, region)
    assert got[0] == _edits(item, region[got[1]:got[2]])


@given(st.text(max_size=30), st.integers(1, 12))
@settings(max_examples=100, deadline=None)
def test_codes_compare_runs(text, q):
    codes = D.gram_codes(D._points(text), q)
    runs = [text[i:i + q] for i in range(len(text) - q + 1)]
    assert len(codes) == len(runs) and len(set(codes.tolist())) == len(set(runs))


def _edited(text, n, rng):
    for _ in range(n):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "q", text[i] + "z"]) + text[i + 1:]
    return text


def test_items_are_found_up_to_the_budget(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(n))
    items = [(i, prose(30)) for i in range(8)] + [(8, None), (9, ""), (10, "too short")]
    docs, want = [], set()
    for i in range(40):
        body, edits = prose(80), i % 12
        if i < 24:
            item = items[i % 8][1]
            body = f"{body}\n  {_edited(item, edits, rng).upper()}\t{prose(50)}"
            if _edits(item, D.plain(body)) <= int(0.05 * len(item)):
                want.add((i, i % 8))
        docs.append((i, body, 1))
    docs += [(100, None, 1), (101, "", 1), (0, docs[0][1], 1), (102, prose(30_000) + " " + items[3][1], 1)]
    want.add((102, 3))
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = D.find_items(table, bench, block=3).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and 12 < len(want) < 25
    assert sum(r.doc_id == 0 for r in found) == 2
    left = {r.doc_id for r in D.clean(table, bench).collect()}
    assert left == {d[0] for d in docs} - {d for d, _ in want}
    assert D.find_items(table.limit(0), bench).count() == 0
    assert D.clean(table, bench.limit(0)).count() == len(docs)


def test_short_items_are_found_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "Is it  Blue\nwhale? A blue whale."), (2, "blue whales, x+y=24"), (3, "(x+y=2) no"), (4, None)],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(1, "blue whale"), (2, "x+y=2"), (3, " "), (4, "(x")], "item_id long, text string")
    found = {tuple(r) for r in D.find_items(docs, bench).collect()}
    assert found == {(1, 1, 6, 16, 0), (1, 1, 20, 30, 0), (3, 2, 1, 6, 0), (3, 4, 0, 2, 0)}
    assert {r.doc_id for r in D.clean(docs, bench).collect()} == {2, 4}
