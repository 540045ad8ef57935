import numpy as np
import pytest

from canopy.llm import toxicity


def _rows(n, seed):
    # Invented text: the made-up word "grobnik" stands for an insult.
    rng, words = np.random.default_rng(seed), ["lorem", "ipsum", "dolor", "amet", "vela", "quam"]
    rows = []
    for i in range(n):
        text, toxic = list(rng.choice(words, 60)), int(i % 4 == 0)
        if toxic:
            text[int(rng.integers(60))] = "Grobnik,"
        rows.append((i, " ".join(text), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    learn = spark.createDataFrame(_rows(400, 1), "doc_id long, text string, toxic int")
    model = toxicity.fit(learn.select("doc_id", "text"), learn.select("doc_id", "toxic"))
    held = _rows(200, 2)
    odd = [(900, None), (901, ""), (902, "vela " * 50_000), (0, held[0][1])]
    docs = spark.createDataFrame([(a, b, "x") for a, b, _ in held] + [(*o, "x") for o in odd],
                                 "doc_id long, text string, score string")
    out = toxicity.score(docs, model).collect()
    assert len(out) == 204 and all(0 <= r.score <= 1 for r in out)
    wrong = [r for r in out if r.doc_id < 200 and (r.score >= 0.7) != (r.doc_id % 4 == 0)]
    assert len(wrong) <= 2
    assert all(r.score < 0.5 for r in out if r.doc_id >= 900)
    assert toxicity.score(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("labels, share", [([], 0.5), ([(1, 0)], 0.25), ([(1, 1), (2, 1), (3, 1)], 0.875), ([(1, 1), (9, 0)], 0.5)])
def test_without_texts_of_both_classes_all_score_alike(spark, labels, share):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
    assert len(scored) == 3 and all(r.score == pytest.approx(share) for r in scored)
    none = docs.limit(0)
    assert toxicity.score(none, toxicity.fit(none, labels)).collect() == []
