"""Quality rules for documents, applied as a cascade that stops at the first rejection."""

from __future__ import annotations

import re
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.session import cut_lineage

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A document that meets the SQL condition ``rejects`` is dropped. Null counts as not met."""

    name: str
    rejects: str


def words(text: Column) -> Column:
    """Runs of characters other than space and 0x09-0x0D; none for null."""
    body = F.trim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.split(body, r"[\x20\x09-\x0D]+"))


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_window_words(word_list: Column) -> Column:
    """Words covered by a run of five words that the text holds twice or more."""
    size = 5
    codes = F.transform(word_list, lambda w: F.xxhash64(w))

    def of_codes(c: Column) -> Column:
        runs = F.transform(c, lambda x, i: F.xxhash64(x, *[F.get(c, i + k) for k in range(1, size)]))
        return _single(F.slice(runs, 1, F.size(c) - size + 1), of_runs)

    def of_runs(r: Column) -> Column:
        # Most texts repeat nothing; only the others are sorted.
        placed = F.sort_array(F.transform(r, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(_single(placed, of_sorted))

    def of_sorted(s: Column) -> Column:
        # Equal runs are neighbours once sorted.
        twice = F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"])
                         | (x["h"] == F.get(s, i + 1)["h"]))
        return _single(F.sort_array(F.transform(twice, lambda x: x["at"])), of_starts)

    def of_starts(p: Column) -> Column:
        # Each repeated run adds its words up to the start of the next repeated run.
        return F.aggregate(p, F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last")),
                           lambda a, x: F.struct((a["n"] + F.least(F.lit(size), x - a["last"])).alias("n"),
                                                 x.alias("last")), lambda a: a["n"])

    return F.when(F.size(word_list) > size, _single(codes, of_codes)).otherwise(0).cast("long")


def _single(value: Column, then) -> Column:
    """Evaluate ``value`` once and hand it to ``then`` (a lambda over a one-element array binds
    it, where a repeated column expression would be computed again for every element)."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules look at.

    n_words, word_chars (code points in words), n_symbols (any of ``#*$%&|<>``), n_lines (lines
    with a word), n_dup_lines (such lines equal to an earlier one) and n_repeat_words (words in a
    five-word run found twice or more). All are 0 for a null or empty text; input columns of these
    names are replaced.
    """
    body = F.coalesce(docs[f"`{text}`"], F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    per_line = _single(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    # Each count stands alone: where only a verdict is asked for, Spark evaluates just the counts
    # that the cascade gets to.
    return (docs.withColumns({"__line": per_line,
                              "n_words": F.size(words(body)).cast("long"),
                              "n_repeat_words": _single(words(body), _repeated_window_words),
                              "word_chars": F.length(F.translate(body, SPACES, "")).cast("long"),
                              "n_symbols": _count_of(body, SYMBOLS).cast("long")})
            .withColumns({"n_lines": F.col("__line.n_lines"),
                          "n_dup_lines": F.col("__line.n_dup_lines")})
            .drop("__line"))


BASE_RULES = (
    Rule("too_short", "n_words < 10"),
    Rule("repeated_runs", "100 * n_repeat_words > 20 * n_words"),
)

#: Limits that ordinary prose in any language with spaces stays well inside of.
DEFAULT_RULES = BASE_RULES + (
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("capitals", r"2 * length(regexp_replace(text, '\\P{Lu}+', '')) > word_chars"),
)


def order_by_yield(sample: DataFrame, rules: Sequence[Rule], repeats: int = 1) -> list[Rule]:
    """Order rules by the share of documents they reject per second they cost.

    ``sample`` is a bounded part of the documents; each rule is timed over it by itself, less the
    time of a pass without any rule. The order changes how early a document leaves the cascade,
    never the verdict.
    """
    def seconds(condition: Column) -> tuple[float, int]:
        started = time.perf_counter()
        for _ in range(repeats):
            rejected = sample.agg(F.count_if(F.coalesce(condition, F.lit(False)))).first()[0]
        return time.perf_counter() - started, rejected

    idle, _ = seconds(F.lit(False))
    gain = {}
    for rule in rules:
        spent, rejected = seconds(F.expr(rule.rejects))
        gain[rule.name] = rejected / max(spent - idle, 1e-3)
    return sorted(rules, key=lambda r: -gain[r.name])


def cascade(rules: Sequence[Rule]) -> Column:
    """Name of the first rule, in the given order, that rejects the row; null when none does.
    Later rules are not evaluated, and a count that rules name more than once is computed once."""
    verdict = " ".join(f"WHEN {r.rejects} THEN '{r.name}'" for r in rules)
    verdict = f"CASE {verdict} END"
    for count in ("n_words", "word_chars"):
        if len(re.findall(rf"\b{count}\b", verdict)) > 1:
            # The lambda's variable stands in for the column of the same name.
            verdict = f"get(transform(array({count}), {count} -> {verdict}), 0)"
    return F.expr(verdict)


def judge(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 2000) -> DataFrame:
    """Add the measures, ``rejected_by`` (a rule's name or null) and ``kept``.

    The cascade's order comes from about ``sample_rows`` documents, drawn from the whole table. A
    null or empty text has no words and is rejected as too short. Every row is judged by itself, so
    repeated rows get the same verdict, and an empty table gives an empty result.
    """
    measured = measures(docs)
    # Each task writes the few rows it draws: nothing is shuffled, however many tasks there are.
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = cut_lineage(docs.select("text").sample(share, seed=1))
    ordered = order_by_yield(measures(sample), rules)
    judged = measured.withColumn("rejected_by", cascade(ordered))
    return judged.withColumn("kept", F.col("rejected_by").isNull())
