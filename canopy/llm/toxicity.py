"""Score texts for toxicity: a linear classifier over character n-grams, each scaled by its naive
Bayes log-count ratio.

An n-gram counts once however often a text has it. The ratio says how much likelier toxic texts
have it than others; a logistic regression over the scaled n-grams then learns how far to trust
each of them, so n-grams that always come together are not counted twice over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20
ORDERS = (4, 5, 6)


@dataclass(frozen=True)
class Model:
    """``weights`` has one value per n-gram bucket: regression weight times log-count ratio."""

    weights: np.ndarray
    bias: float


class _Grams:
    """Distinct n-gram buckets of one text after another."""

    def __init__(self):
        self._last = np.zeros(BUCKETS, dtype=np.int32)

    def of(self, text: str) -> np.ndarray:
        points = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "replace"), "<u4")
        codes, found = points.astype(np.uint64), []
        for n in range(1, max(ORDERS) + 1):
            if n > 1:
                codes = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + points[n - 1:]
            if n in ORDERS:
                h = codes ^ (codes >> np.uint64(29))
                found.append((h * np.uint64(0xBF58476D1CE4E5B9 + 2 * n)) >> np.uint64(44))
        grams = np.concatenate(found).astype(np.int64)
        place = np.arange(len(grams), dtype=np.int32)
        self._last[grams] = place               # the last of equal ones stays
        return grams[self._last[grams] == place]


def _sample_grams(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[list[np.ndarray], np.ndarray, float]:
    """N-grams and labels of up to ``rows`` texts of each class, and the share of toxic labels."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    yes, rated = known.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    share = yes / rated if 0 < yes < rated else (yes + 0.5) / (rated + 1)
    order = F.xxhash64(F.lit(5), "doc_id")
    chosen = known.where("toxic = 1").orderBy(order, "doc_id").limit(rows).unionByName(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(rows))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _Grams().of
        for batch in batches:
            found = [of(t or "").astype("<i4").tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.binary())],
                                             names=["toxic", "grams"])

    # `chosen` has 2 * rows ids at most, whatever the size of the table.
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int"), "text")
             .mapInArrow(grams, "toxic int, grams binary").toArrow())
    return ([np.frombuffer(g.as_py(), "<i4") for g in found.column("grams")],
            np.array(found.column("toxic"), dtype=np.float64), float(share))


def fit(docs: DataFrame, labels: DataFrame, rows_per_class: int = 2500, penalty: float = 1.0,
        rounds: int = 150) -> Model:
    """Learn from labelled texts: ``labels`` has doc_id and toxic (0 or 1).

    At most ``rows_per_class`` texts of each class are used, chosen by a hash of their id; that
    bounds what the driver holds. The bias is set for the share of toxic texts among all labels. Where
    the labelled texts are all of one class, or there are none, nothing can be learned from them: every
    text then gets that share as its score.
    """
    grams, toxic, share = _sample_grams(docs, labels, rows_per_class)
    if not 0 < toxic.sum() < len(toxic):
        return Model(np.zeros(BUCKETS, dtype=np.float32), float(np.log(share / (1 - share))))
    yes = np.bincount(np.concatenate([g for g, t in zip(grams, toxic) if t]), minlength=BUCKETS)
    no = np.bincount(np.concatenate([g for g, t in zip(grams, toxic) if not t]), minlength=BUCKETS)
    n_yes, n_no = toxic.sum(), len(toxic) - toxic.sum()
    # The difference of the shares in standard errors; what chance explains is left out.
    pooled = (yes + no + 1) / (n_yes + n_no + 2)
    sure = np.abs(yes / n_yes - no / n_no) / np.sqrt(pooled * (1 - pooled) * (1 / n_yes + 1 / n_no) + 1e-12) > 4
    ratio = np.where(sure, np.log((yes + 1) / (n_yes + 2)) - np.log((no + 1) / (n_no + 2)), 0)
    kept = [g[sure[g]] for g in grams]
    columns = np.concatenate(kept)
    rows = np.repeat(np.arange(len(kept)), [len(k) for k in kept])
    names, columns = np.unique(columns, return_inverse=True)
    scale = ratio[names]
    weight, bias = np.zeros(len(names)), 0.0
    step_w, step_b = np.full(len(names), 1e-8), 1e-8
    for _ in range(rounds):                     # gradient steps, each weight with its own rate
        margin = np.bincount(rows, (weight * scale)[columns], len(kept)) + bias
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        slope = scale * np.bincount(columns, error[rows], len(names)) + penalty * weight
        step_w, step_b = step_w + slope ** 2, step_b + error.sum() ** 2
        weight -= 0.1 * slope / np.sqrt(step_w)
        bias -= 0.1 * error.sum() / np.sqrt(step_b)
    out = np.zeros(BUCKETS, dtype=np.float32)
    out[names] = weight * scale
    return Model(out, float(bias + np.log(share / (1 - share)) - np.log(n_yes / n_no)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Return doc_id and score (0 to 1, higher for texts likelier toxic) for every row.

    Whole texts are read. A null or empty text has no n-grams and gets the score of the bias
    alone; repeated rows are scored each; other columns are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)      # 4 bytes for each bucket

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, weights, bias = _Grams().of, sent.value.weights, sent.value.bias
        for batch in batches:
            margin = np.array([weights[of(t or "")].sum() for t in batch.column("text").to_pylist()]) + bias
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))), pa.float64())],
                names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, score double")
