"""Uniform random shuffle of a table into shards whose row counts differ by at most one."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_PARTS = 2048        # bounds the driver's matrix and the broadcast tables


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken without replacement are among the ``good`` ones.

    Inverts the distribution around its mode, so it works for billions of rows; what lies more
    than 14 standard deviations out has a chance below 2**-100 and is left out.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    total = good + bad
    mode = min(max((draws + 1) * (good + 1) // (total + 2), low), high)
    spread = math.sqrt(draws * (good / total) * (bad / total) * (total - draws) / max(total - 1, 1))
    reach = int(14 * spread) + 20
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    ratio = (good - k[:-1]) / (k[1:]) * (draws - k[:-1]) / (bad - draws + k[1:])
    weight = np.concatenate([[0.0], np.cumsum(np.log(ratio))])
    chance = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(chance, rng.random() * chance[-1], side="right")])


def communication_matrix(sources: list[int], targets: list[int], seed: int) -> np.ndarray:
    """Rows that each source sends to each target: the counts a uniform shuffle of all rows
    would give, with every source emptied and every target filled exactly."""
    rng = np.random.default_rng(seed)
    out = np.zeros((len(sources), len(targets)), dtype=np.int64)
    room = list(targets)
    for i, rows in enumerate(sources):
        rest = sum(room)
        for j, free in enumerate(room):
            rest -= free
            sent = hypergeometric(rng, free, rest, rows)
            out[i, j] = sent
            room[j] -= sent
            rows -= sent
    return out


def shuffle(rows: DataFrame, shards: int = 40, seed: int = 11) -> DataFrame:
    """Add ``shard`` (int, 0 to shards - 1) and ``slot`` (long, gapless from 0 in each shard).

    The driver draws how many rows each part of the table sends to each shard; rows are permuted
    within their part and dealt out by those counts, then permuted again inside their shard.
    Parts, permutations and slots follow from hashes of the row's values and ``seed``, so a task
    that runs again deals the same rows to the same places. Identical rows are interchangeable.
    Null and empty values are ordinary values; an empty table gives an empty result. Input
    columns named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    values = [rows[f"`{c}`"] for c in rows.columns]
    spark, names = rows.sparkSession, rows.columns
    parts = min(MAX_PARTS, max(1, math.ceil(math.sqrt(rows.count()))))

    def drawn(step: int) -> Column:
        return F.xxhash64(F.lit(seed + step), *values)

    keyed = rows.select(F.struct(*values).alias("row"), F.pmod(drawn(0), F.lit(parts)).alias("part"),
                        drawn(1).alias("first_key"), drawn(2).alias("second_key"))
    counts = {r["part"]: r["count"] for r in keyed.groupBy("part").count().collect()}
    order, total = sorted(counts), sum(counts.values())
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    sent = communication_matrix([counts[p] for p in order], sizes, seed)
    plan = spark.createDataFrame([(int(p), np.cumsum(m).tolist()) for p, m in zip(order, sent)],
                                 "part long, ends array<long>")
    rank = F.row_number().over(Window.partitionBy("part").orderBy("first_key", "second_key"))
    dealt = (keyed.withColumn("rank", rank).join(F.broadcast(plan), "part")
             .select("row", "second_key", "first_key",
                     F.size(F.filter("ends", lambda e: e < F.col("rank"))).alias("shard"),
                     F.pmod(F.shiftright("second_key", 20), F.lit(1 << 30)).alias("place")))
    # The second permutation orders a shard by `place`; slices of that order are ranked apart.
    slices = max(1, parts // shards)
    dealt = dealt.withColumn("slice", F.floor(F.col("place") * slices / F.lit(1 << 30)).cast("int"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("shard", "slice").count()
               .select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    within = F.row_number().over(Window.partitionBy("shard", "slice")
                                 .orderBy("place", "second_key", "first_key"))
    placed = (dealt.withColumn("within", within).join(F.broadcast(offsets), ["shard", "slice"])
              .withColumn("slot", F.col("offset") + F.col("within") - 1))
    return placed.select(*[F.col("row").getField(c).alias(c) for c in names], "shard", "slot")
