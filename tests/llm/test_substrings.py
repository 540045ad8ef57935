import random
import re

import pytest

from pyspark.sql import functions as F

from canopy.llm.substrings import crowded_subtrees, remove_repeats


def _expected(rows, size):
    """By the definition, one window after the other, over the different rows in order."""
    seen, out = set(), {}
    for doc, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            run = tuple(words[i:i + size])
            if run in seen:
                gone |= set(range(i, i + size))
            seen.add(run)
        out[doc, text] = (doc, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    return sorted((out[r] for r in rows), key=str)


@pytest.mark.parametrize("size", [8, 20])
def test_removal_matches_brute_force(spark, size):
    rng = random.Random(size)
    word = lambda: f"W{rng.randrange(4000)}é"
    passages = [[word() for _ in range(n)] for n in (size - 1, size, size + 3, 60, 200)]
    texts = [None, "", " \t", "x " * 50, "a b " * 300, "one two three\x1cfour"]
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(1, 5)):
            words += rng.choice(passages) if rng.random() < 0.6 else [word() for _ in range(rng.randrange(40))]
        texts.append(rng.choice([" ", "\n", " \v"]).join(words))
    texts += texts[20:40] + [" ".join(word() for _ in range(30_000))]
    rows = list(enumerate(texts)) + [(None, texts[50])]
    rows += rows[30:36]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, start string").repartition(5)
    got = sorted((tuple(r) for r in remove_repeats(docs, size).collect()), key=str)
    assert got == _expected(rows, size)
    assert remove_repeats(docs.limit(0), size).count() == 0


def test_a_prefix_that_most_documents_have_is_split_below(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(10 ** 6)}"
    phrases = [[word() for _ in range(6)] for _ in range(6)]
    tails = [[word() for _ in range(30)] for _ in range(5)]
    rows = []
    for i in range(200):
        words = []
        for phrase in phrases:                  # known words, now and then followed by a known passage
            words += [word() for _ in range(25)] + phrase + (rng.choice(tails) if rng.random() < 0.1 else [])
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert len(crowded_subtrees(docs.withColumn("row_key", F.xxhash64("doc_id", "text")))) > 0
    got = sorted((tuple(r) for r in remove_repeats(docs).collect()), key=str)
    assert got == _expected(rows, 20)
    assert sum(r[3] for r in got) > 0
