"""Pack pieces of token ids into as few fixed-size training sequences as possible."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_of_squares(lengths: Iterable[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, in the given order.

    For every residual gap, count the open bins that have it. Each piece goes where the sum of the
    squared counts becomes smallest; the smaller gap wins a tie. This keeps bins of many different
    gaps open, so later pieces find one they fill exactly.
    """
    lengths = np.asarray(lengths, dtype=np.int64)
    count = np.zeros(capacity + 1, dtype=np.int64)     # count[0] stays 0: full bins are closed
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used, never = 0, np.iinfo(np.int64).max
    for i, size in enumerate(lengths.tolist()):
        # Change of the sum when a bin of gap g becomes one of gap g - size.
        change = np.where(count[size:] > 0, 2 * (count[:capacity + 1 - size] - count[size:] + 1), never)
        if change[0] != never:
            change[0] -= 1                             # a filled bin adds to no other count
        best = int(change.argmin())
        gap = size + best
        # A new bin takes none from any count, and one that is filled at once changes nothing.
        opened = 2 * count[capacity - size] + 1 if size < capacity else 0
        if change[best] > opened:
            gap, chosen = capacity, used
            used += 1
        else:
            chosen = open_bins[gap].pop()
            count[gap] -= 1
        bins[i], offsets[i] = chosen, capacity - gap
        if gap > size:
            open_bins[gap - size].append(chosen)
            count[gap - size] += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int, rows: int, rows_per_group: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (both long) to pieces with a ``length`` of 1 to capacity.

    Full pieces are sequences of their own. The others are dealt into groups by a hash of all
    their values; each group is packed by itself, longest pieces first, so no task ever holds
    more than about ``rows_per_group`` pieces of ``rows`` in all. Identical pieces are
    interchangeable; a group leaves at most a few sequences partly filled.
    """
    groups = max(1, round(rows / rows_per_group))
    dealt = pieces.withColumn("__group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))

    def place(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", *[c for c in order if c != "length"]],
                                ascending=False, kind="stable")
        mixed = part.iloc[np.random.default_rng(0).permutation(len(part))]
        tries = [(p, *sum_of_squares(p["length"], capacity)) for p in (part, mixed)]
        part, bins, offsets = min(tries, key=lambda t: t[1].max())
        return part.assign(sequence_id=bins * groups + part["__group"], offset=offsets)[names]

    order = pieces.columns
    names = [*order, "sequence_id", "offset"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) \
        + ", sequence_id long, offset long"
    return dealt.groupBy("__group").applyInPandas(place, schema)
