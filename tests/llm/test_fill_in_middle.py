import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from canopy.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc, text, percent=50, suffix_first=80):
    text = text or ""
    units = UNIT.findall(text)
    code = sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(code[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return (doc, n, "plain", None, None, text)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < suffix_first:
        return (doc, n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}")
    return (doc, n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")


TEXTS = [None, "", " ", "\t\n ", "one", " one", "one ", "two words", "a <P> b", "x <", "< S> <M", " é ü z  \n", "a\x1cb c",
         "😀 mixed ünïcode\r\n and tail \t", "\0 zero", "long " * 30_000, "x" * 200_000 + " y" * 9]


@pytest.mark.parametrize("percent", [50, 100])
def test_matches_cuts_by_pattern(spark, percent):
    rows = [(i if i % 11 else None, TEXTS[i % len(TEXTS)]) for i in range(170)]
    table = spark.createDataFrame([(*r, "extra", 1) for r in rows], "doc_id long, text string, form string, n int")
    got = fim.transform(table, percent=percent)
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got.collect()), key=key) == sorted((expected(*r, percent=percent) for r in rows), key=key)
    back = got.select("doc_id", fim.restored(F.col("text"), F.col("form")).alias("text")).collect()
    assert sorted(map(tuple, back), key=key) == sorted(((d, t or "") for d, t in rows), key=key)


def test_empty_table(spark):
    assert fim.transform(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 12), st.integers(0, 100_000)), max_size=300))
def test_index_gives_every_offset(steps):
    offsets = np.cumsum(np.array(steps, dtype=np.int64))
    assert fim.fit(offsets).at(np.arange(len(offsets))).tolist() == offsets.tolist()


def test_index_of_even_offsets_is_one_line():
    index = fim.fit(np.arange(4096, dtype=np.int64) * 6)
    assert len(index.starts) == 1 and not index.residuals.any()
