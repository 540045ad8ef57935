import re
from collections import Counter

from pyspark.sql import functions as F

from canopy.llm import rules

_TEXTS = [
    None, "", " \n ", "one", "a b c d e", "a b c d e a b c d e", "x x x x x x x x", "é # b\n\né # b\n é",
    "The quick brown fox jumps over a lazy dog near the river bank today.",
    "a b c d e f a b c d e g\vh  a b c d e", "# $ % & | < > * " * 5, "LOUD WORDS SHOUTED AT ALL READERS OF THIS LONG ANGRY LINE",
    "w " * 30_000, "tail line\nother line here\ntail line\x1cx",
]


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if seen[run] > 1:
            covered |= set(range(i, i + 5))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines), len(lines) - len(set(lines)), len(covered))


def test_measures_match_brute_force(spark):
    rows = [(i, t, "clash") for i, t in enumerate(_TEXTS)] * 2
    out = rules.measures(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).collect()
    assert len(out) == len(rows)
    for r in out:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words)
        assert got == _expected(r.text), r.text


def test_verdict_does_not_depend_on_order(spark):
    docs = spark.createDataFrame(list(enumerate(_TEXTS)), "doc_id long, text string")
    kept = {r.doc_id for r in rules.judge(docs).collect() if r.kept}
    assert kept == {_TEXTS.index(_TEXTS[8])}
    measured = rules.measures(docs)
    backwards = measured.filter(rules.cascade(rules.DEFAULT_RULES[::-1]).isNull())
    assert {r.doc_id for r in backwards.collect()} == kept
    assert rules.judge(docs.limit(0)).count() == 0


def test_rules_are_ordered_by_rejections_per_cost(spark):
    docs = spark.range(20_000).withColumn("text", F.repeat(F.lit("word "), 20))
    never = rules.Rule("never", "id < 0")
    dear = rules.Rule("dear", "id >= 0 and length(regexp_replace(text, '(w|o)+', '')) > 0")
    cheap = rules.Rule("cheap", "id < 15000")
    names = [r.name for r in rules.order_by_yield(docs, [never, dear, cheap], repeats=3)]
    assert names[-1] == "never"


def test_the_sample_does_not_grow_with_the_partitions(spark, monkeypatch):
    drawn = []
    monkeypatch.setattr(rules, "order_by_yield", lambda sample, r: drawn.append(sample.count()) or list(r))
    docs = spark.range(20_000).selectExpr("id as doc_id", "'some words' as text")
    for parts in (2, 40):
        rules.judge(docs.repartition(parts), sample_rows=500)
    assert all(350 < n < 650 for n in drawn)
