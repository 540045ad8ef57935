import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from canopy.llm import words

_TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=" \t\n\x0b\x1cabAé漢", max_size=30)), max_size=8)


@settings(max_examples=150, deadline=None)
@given(_TEXTS)
def test_words_and_hashes_match_a_regular_expression(texts):
    found = words.split(pa.array(texts, pa.string()))
    want = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    got = [[bytes(found.data[found.starts[i]:found.ends[i]]).decode() for i in range(a, b)]
           for a, b in zip(found.first, found.first[1:])]
    assert got == want
    flat = [w for ws in want for w in ws]
    h = words.hashes(found)
    assert len(set(zip(flat, h.tolist()))) == len(set(flat)) == len(set(h.tolist()))
    low = words.hashes(found, lower=True)
    fold = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in flat]
    assert len(set(low.tolist())) == len(set(fold))


def test_window_hashes_compare_sequences():
    h = np.array([5, 6, 7, 5, 6, 7, 6, 5, 7], dtype=np.uint64)
    w = words.window_hashes(h, 3)
    assert len(w) == 7 and w[0] == w[3]
    assert len(set(w.tolist())) == 6


def test_blocks_cover_all_rows_in_order():
    batch = pa.record_batch({"text": pa.array(["a" * n for n in (3, 9, 0, 1, 1, 20)])})
    parts = [b.column("text").to_pylist() for b in words.blocks(batch, "text", 4)]
    assert sum(parts, []) == batch.column("text").to_pylist() and len(parts) > 3
