import random
import re

import numpy as np
import pyarrow as pa

from canopy.llm import ngram_join as J
from canopy.llm.components import components


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def _expected(rows):
    sets, root = [_set(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (d, _) in enumerate(rows):
        if d is not None:
            least[find(i)] = min(d, least.get(find(i), d))
    return sorted((d is None, d or 0, len(sets[i]), least.get(find(i), d)) for i, (d, _) in enumerate(rows))


def _edited(words, n, rng):
    words = list(words)
    for _ in range(n):
        i = rng.randrange(len(words))
        words[i:i + 1] = rng.choice([[], ["new" + str(rng.random())], [words[i], "more"]])
    return words


def test_join_matches_brute_force(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \n", "one", "One", "a b c d", "a b c d", "a b c d e", "a b c d e f", "x " * 30_000]
    header = rng.choices(vocabulary, k=30)
    for n in (6, 7, 9, 12, 20, 35, 60, 150, 400):
        for _ in range(3):
            base = header[:n // 2] + rng.choices(vocabulary, k=n)
            texts.append(" ".join(base))
            for edits in range(0, max(3, n // 12)):
                texts.append("\t".join(_edited(base, edits, rng)).upper())
    rows = [(i if i % 17 else None, t) for i, t in enumerate(texts)] + [(3, "repeated id"), (10, texts[10])]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component_id int")
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_shingles, r.component_id) for r in J.join(docs).collect())
    want = _expected(rows)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    key = lambda rows: sorted((str(r)) for r in rows)
    assert key(got) == key(want)
    assert J.join(docs.limit(0)).count() == 0


def test_alike_sets_share_a_signature():
    rng = np.random.default_rng(1)
    for size in (4, 5, 6, 8, 11, 17, 30, 64, 200, 1000):
        for _ in range(60):
            a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            gone = int(rng.integers(0, size // 5 + 1))
            new = int(rng.integers(0, size // 5 + 1))
            b = np.unique(np.concatenate([a[gone:], rng.integers(0, 1 << 63, new, dtype=np.uint64)]))
            if J.alike(a, b) and J.set_code(a) != J.set_code(b):
                assert np.intersect1d(J.signatures(a), J.signatures(b)).size, (len(a), len(b))


def test_a_set_gives_few_signatures():
    rng = np.random.default_rng(4)
    for size in (100, 300, 400, 1000, 5000):
        grams = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        assert len(J.signatures(grams)) <= size // 2
        if (size - 1).bit_length() == (size * 5 // 4 - 1).bit_length():      # pairs with no larger power of two
            assert len(J.signatures(grams)) <= size // 4 + 1


def test_only_texts_that_may_be_wanted_are_marked(spark):
    rows = spark.range(20_000).selectExpr("xxhash64(id) as key", "id")
    wanted = spark.range(0, 20_000, 40).selectExpr("xxhash64(id) as row_key")
    marked = {r.id for r in J._marked(rows, "key", wanted).where("__marked").collect()}
    assert marked >= set(range(0, 20_000, 40)) and len(marked) < 600


def test_one_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long, "a"), (2, long + " more", "b"), (2, long + " more", "b"), (3, "a text of its own kind", "c"), (4, None, "d"),
            (4, None, "d"), (5, "said twice in the very same row", "e"), (5, "said twice in the very same row", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string")
    got = sorted((r.doc_id, r.row_key) for r in J.keep_one(docs).collect())
    assert got == [(1, "a"), (3, "c"), (4, "d"), (4, "d"), (5, "e")]


def test_tree_connects_what_all_pairs_connect():
    rng = np.random.default_rng(2)
    sets = []
    for size in rng.integers(5, 300, 25):
        base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        sets += [np.unique(np.concatenate([base[int(k):], rng.integers(0, 1 << 63, int(k), dtype=np.uint64)]))
                 for k in rng.integers(0, max(1, size // 6), 6)]
    label = {i: i for i in range(len(sets))}

    def merge(pairs):
        out = dict(label)
        for a, b in pairs:
            old, new = out[a], out[b]
            out = {k: new if v == old else v for k, v in out.items()}
        return len(set(out.values()))

    every = [(i, j) for i in range(len(sets)) for j in range(i) if J.alike(sets[i], sets[j])]
    found = J.links(sets)
    assert set(map(frozenset, found)) <= set(map(frozenset, every)) and merge(found) == merge(every)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(500, 100 + i) for i in range(50)] + [(7, 7), (900, 901), (901, 900)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {100 + i: 100 for i in range(50)} | {500: 100, 900: 900, 901: 900}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_short_texts_are_one_gram():
    sizes = [len(s) for s in J.gram_sets(pa.array(["a b", "A  b", "", None, "a b c d e f"]))]
    assert sizes == [1, 1, 0, 0, 2]
