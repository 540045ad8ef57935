"""Find benchmark texts inside documents, edits included.

A passage within e edits of a benchmark text of m characters shares at least m - q + 1 - q * e of
its q-character runs with it, and they lie within e diagonals of each other (the q-gram lemma).
Shared runs are counted in overlapping bands of diagonals; regions that reach the bound are
aligned, and only an alignment within the edit budget counts as found.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FILTER_BITS = 24
#: Texts of fewer characters are searched without edits, as whole words.
_SHORT = 20
_PIECE = re.compile(r"\w+|[^\w\s]")
_RESULT = "doc_id long, item_id long, start long, end long, edits int"


def plain(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")


def gram_codes(points: np.ndarray, q: int) -> np.ndarray:
    """A hash of each run of ``q`` characters."""
    if len(points) < q:
        return np.zeros(0, np.uint64)
    codes, width, done = points.astype(np.uint64), 1, None
    offset = 0
    while q:                                     # runs of 1, 2, 4, ... joined to length q
        if q & 1:
            part = codes[offset:]
            done = part if done is None else done[:len(part)] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + part[:len(done)]
            offset += width
        q >>= 1
        if q:
            codes = codes[:-width] * np.uint64(0xD6E8FEB86659FD93 + 2 * width) + codes[width:]
            width *= 2
    return (done ^ (done >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def align(item: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn the whole item into some part of the region, if within ``budget``:
    (edits, start, end) of the best part. Costs above the budget are not followed further."""
    cost = np.zeros(len(region) + 1, np.int64)
    start = np.arange(len(region) + 1)
    steps = np.arange(len(region) + 1)
    for i, char in enumerate(item, 1):
        diagonal = cost[:-1] + (region != char)
        above = cost[1:] + 1
        best = np.concatenate([[i], np.minimum(diagonal, above)])
        begun = np.concatenate([[0], np.where(diagonal <= above, start[:-1], start[1:])])
        # A character left out of the region costs one for each step to the right.
        lead = np.minimum.accumulate((best - steps) * (len(region) + 1) + steps)
        source = lead % (len(region) + 1)
        cost, start = best[source] + steps - source, begun[source]
        if cost.min() > budget:
            return None
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end


@dataclass
class _Group:
    """Items searched with runs of the same length."""

    q: int
    codes: np.ndarray       # sorted codes of all runs of all items
    item: np.ndarray        # item of each run
    at: np.ndarray          # and its place there
    member: np.ndarray      # whether a code may be one of `codes`, by its leading bits
    least: int              # shared runs that any item of the group needs
    reach: int              # characters within which they lie


class Finder:
    """Searches texts for a block of benchmark items; ``error`` is the edit budget as a share of
    an item's length."""

    def __init__(self, items: list[tuple[int, str]], error: float):
        texts = [(i, p) for i, p in ((i, plain(t)) for i, t in items) if p]
        self.items = [(i, _points(p)) for i, p in texts if len(p) >= _SHORT]
        self.short: dict[str, list[tuple[int, str]]] = {}       # by their first word or sign
        for i, p in texts:
            if len(p) < _SHORT:
                self.short.setdefault(_PIECE.match(p)[0], []).append((i, p))
        self.budget = [int(error * len(p)) for _, p in self.items]
        by_q: dict[int, list[int]] = {}
        for n, (_, p) in enumerate(self.items):
            by_q.setdefault(min(12, len(p) // (self.budget[n] + 1)), []).append(n)
        self.need = [0] * len(self.items)
        self.groups = [self._group(q, members) for q, members in by_q.items()]

    def _group(self, q: int, members: list[int]) -> _Group:
        codes = [gram_codes(self.items[n][1], q) for n in members]
        for n in members:
            self.need[n] = len(self.items[n][1]) - q + 1 - q * self.budget[n]
        item = np.repeat(members, [len(c) for c in codes])
        at = np.concatenate([np.arange(len(c)) for c in codes])
        codes = np.concatenate(codes)
        order = np.argsort(codes, kind="stable")
        member = np.zeros(1 << _FILTER_BITS, dtype=bool)
        member[codes >> np.uint64(64 - _FILTER_BITS)] = True
        return _Group(q, codes[order], item[order], at[order], member, min(self.need[n] for n in members),
                      max(len(self.items[n][1]) + self.budget[n] for n in members))

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item id, start, end, edits) of each item found, in characters of the plain text. Of
        places that overlap the one with the fewest edits is given."""
        points, found = _points(text), list(self._find_short(text)) if self.short else []
        for g in self.groups:
            codes = gram_codes(points, g.q)
            hit = np.flatnonzero(g.member[codes >> np.uint64(64 - _FILTER_BITS)])
            # Enough runs within reach of each other, or no item can be here.
            if len(hit) < g.least or (hit[g.least - 1:] - hit[:len(hit) - g.least + 1]).min() > g.reach:
                continue
            low, high = np.searchsorted(g.codes, codes[hit]), np.searchsorted(g.codes, codes[hit], side="right")
            where = np.repeat(hit, high - low)
            runs = np.repeat(low, high - low) + np.arange(len(where)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            found += self._verify(points, g.item[runs], where - g.at[runs])
        return found

    def _find_short(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        ends: dict[tuple[int, str], int] = {}
        for piece in _PIECE.finditer(text):
            for item in self.short.get(piece[0], ()):
                start, end = piece.start(), piece.start() + len(item[1])
                if start >= ends.get(item, 0) and text.startswith(item[1], start) \
                        and not re.match(r"\w\w", text[end - 1:end + 1]):
                    ends[item] = end
                    yield item[0], start, end, 0

    def _verify(self, points: np.ndarray, item: np.ndarray, diagonal: np.ndarray) -> Iterator[tuple]:
        for n in np.unique(item):
            name, wanted = self.items[n]
            budget, last = self.budget[n], None
            near = np.sort(diagonal[item == n])
            if len(near) < self.need[n]:
                continue
            # Bands of 2 * budget + 1 diagonals, one beginning at each shared run.
            full = near[self.need[n] - 1:] - near[:len(near) - self.need[n] + 1] <= 2 * budget
            for d in np.unique(near[:len(full)][full]).tolist():
                if last and d - budget < last[2] and d <= last[1] + 2 * budget:
                    continue
                low = max(0, d - budget)
                region = points[low:d + len(wanted) + 3 * budget]
                best = align(wanted, region, budget)
                if best:
                    last = name, low + best[1], low + best[2], best[0]
                    yield last


def _finders(benchmark: DataFrame, error: float, block: int) -> Iterator[Callable[[], Finder]]:
    """One function per block of benchmark items; called in a task it makes the block's finder."""
    spark = benchmark.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    blocks = -(-items.count() // block)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for b in range(blocks):
        sent = spark.sparkContext.broadcast([tuple(r) for r in items.where(part == b).collect()])
        yield lambda sent=sent: Finder(sent.value, error)


def find_items(docs: DataFrame, benchmark: DataFrame, error: float = 0.05, block: int = 5000) -> DataFrame:
    """Return doc_id, item_id, start, end and edits for each benchmark item found in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Positions count characters of the
    text in lower case with single spaces. Items of fewer than 20 characters are found as whole words
    and without edits. Benchmark items are searched in blocks of about ``block``, so what is sent to
    the tasks is bounded; the documents are read once for each block and never shuffled. Null and
    empty texts hold nothing and are found nowhere; repeated rows are searched each.
    """
    out = docs.sparkSession.createDataFrame([], _RESULT)
    for make in _finders(benchmark, error, block):
        def search(batches: Iterator[pa.RecordBatch], make=make) -> Iterator[pa.RecordBatch]:
            finder = make()
            for batch in batches:
                rows = [(doc, *hit) for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                        for hit in finder.find(plain(text))]
                columns = list(zip(*rows)) or [[]] * 5
                kinds = [pa.int64()] * 4 + [pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=["doc_id", "item_id", "start", "end", "edits"])

        out = out.unionByName(docs.select("doc_id", "text").mapInArrow(search, _RESULT))
    return out


def clean(docs: DataFrame, benchmark: DataFrame, error: float = 0.05, block: int = 5000) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item; see ``find_items``. Every item counts,
    however short: where a benchmark has single names or numbers, leave those out of ``benchmark``."""
    for make in _finders(benchmark, error, block):
        def keep(batches: Iterator[pa.RecordBatch], make=make) -> Iterator[pa.RecordBatch]:
            finder = make()
            for batch in batches:
                yield batch.filter(pa.array([not finder.find(plain(t)) for t in batch.column("text").to_pylist()], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
