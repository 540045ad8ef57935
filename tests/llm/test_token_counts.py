import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from canopy.llm.token_counts import TokenTransducer, count_tokens

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no such file")


@pytest.fixture(scope="module")
def pair():
    with open(PATH, "rb") as f:
        return TokenTransducer(f.read()), SentencePieceProcessor(model_file=PATH)


_WORDS = st.lists(st.sampled_from(["the", "tion", "and", "Ing", " ", "  ", ".", "\n", "▁", "é", "漢", "1999",
                                   "<s>", "aaaa", "\t", "\x00", "😀", "er"]), max_size=30).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.one_of(_WORDS, st.text(max_size=40)), st.integers(1, 9))
def test_counts_equal_the_library_for_any_chunking(pair, text, chunk):
    transducer, library = pair
    assert transducer.count(text, chunk) == len(library.encode(text))


def test_table_with_odd_rows(spark, pair):
    texts = [None, "", " ", "word " * 5000, "x" * 20_000, "twice", "twice"]
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    out = count_tokens(docs, PATH).collect()
    want = sorted((i // 2, len((t or "").encode()), len(pair[1].encode(t or ""))) for i, t in enumerate(texts))
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in out) == want
    assert all(r.over_limit == (r.n_tokens > 4096) for r in out)
    assert count_tokens(docs.limit(0), PATH).count() == 0
