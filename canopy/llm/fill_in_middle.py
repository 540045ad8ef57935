"""Fill-in-the-middle training texts: cut a document in three and put the middle part last, so that
a model learns to write what lies between a beginning and an end.

Cuts fall between units: a word with the white space before it; white space that ends a text is a
unit of its own. Where a unit ends is read from a learned index over all unit ends of a block of
texts. Straight lines from rank to byte offset predict each end to within ``BOUND`` bytes, and one
stored byte for each end makes the prediction exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.words import blocks, split, text_bytes

#: Marks before the beginning, the end and the middle of a document.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Largest distance in bytes between a predicted and a true offset.
BOUND = 127
LONGEST_SEGMENT = 4096
_SPACES = np.array([0x20, *range(0x09, 0x0E)], dtype=np.uint8)


@dataclass(frozen=True)
class RankIndex:
    """Ascending offsets as straight lines: the first rank of each line, its offset there and its
    slope, and what each offset lies off its line."""

    starts: np.ndarray
    offsets: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    def at(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets at ``ranks``."""
        line = np.searchsorted(self.starts, ranks, side="right") - 1
        return _on_line(self.offsets[line], self.slopes[line], ranks - self.starts[line]) + self.residuals[ranks]


def _on_line(offset: np.ndarray, slope: np.ndarray, steps: np.ndarray) -> np.ndarray:
    return offset + np.rint(slope * steps).astype(np.int64)


def fit(offsets: np.ndarray) -> RankIndex:
    """Lay lines over ``offsets`` (ascending). A line that misses an offset by more than ``BOUND`` is
    halved until it doesn't; a line over one or two offsets meets them."""
    residuals = np.zeros(len(offsets), dtype=np.int8)
    starts = np.arange(0, len(offsets), LONGEST_SEGMENT)
    lengths = np.minimum(LONGEST_SEGMENT, len(offsets) - starts)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(starts):
        slopes = (offsets[starts + lengths - 1] - offsets[starts]) / np.maximum(lengths - 1, 1)
        first = np.cumsum(lengths) - lengths
        steps = np.arange(lengths.sum()) - np.repeat(first, lengths)
        ranks = steps + np.repeat(starts, lengths)
        missed = offsets[ranks] - _on_line(np.repeat(offsets[starts], lengths), np.repeat(slopes, lengths), steps)
        near = np.maximum.reduceat(np.abs(missed), first) <= BOUND
        settled = np.repeat(near, lengths)
        residuals[ranks[settled]] = missed[settled]
        done.append((starts[near], slopes[near]))
        starts, lengths = starts[~near], lengths[~near]
        half = lengths // 2
        starts, lengths = np.concatenate([starts, starts + half]), np.concatenate([half, lengths - half])
    begin, slopes = (np.concatenate(c) for c in zip(*done)) if done else (np.zeros(0, np.int64), np.zeros(0))
    order = np.argsort(begin)
    return RankIndex(begin[order], offsets[begin[order]], slopes[order], residuals)


def unit_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets over all texts together: for each text its start, then the end of each of its
    units. Also how many units each text has."""
    words = split(texts)
    data, bounds = text_bytes(texts)
    begin, end = bounds[:-1], bounds[1:]
    padded = np.append(data, 0)
    open_end = (end > begin) & np.isin(padded[end - 1], _SPACES)     # white space behind the last word
    at = np.column_stack([words.first[:-1], words.first[1:]]).ravel()
    value = np.column_stack([begin, end]).ravel()
    used = np.column_stack([np.ones(len(begin), dtype=bool), open_end]).ravel()
    return np.insert(words.ends, at[used], value[used]), np.diff(words.first) + open_end


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four 32-bit numbers that follow from the seed and the document."""
    code = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(code[i:i + 8], 16) for i in range(0, 32, 8)]


def transform(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Put the middle last in ``percent`` of 100 documents; of these, ``suffix_first`` of 100 start
    with the end of the text, the others with its beginning.

    Returns for each row doc_id, n (units of the text), form ("plain", "psm" or "spm"), prefix_chars
    and middle_chars (null for plain ones) and text, the text for training. A null text counts as
    empty; empty texts, and texts that hold one of the marks, stay as they are. Documents with the
    same id are cut by the same draws, as are all without one. Other columns are not read. Whole texts
    are cut, one block of them after the other, so memory follows the longest text.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("text", pa.binary())])
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                ids = block.column("doc_id").to_pylist()
                data, bounds = text_bytes(block.column("text"))
                ends, counts = unit_ends(block.column("text"))
                drawn = np.array([draws(seed, i) for i in ids], dtype=np.int64).reshape(-1, 4)
                cuts = np.sort(drawn[:, :2] % (counts + 1)[:, None], axis=1)
                first = np.cumsum(counts + 1) - counts - 1
                cuts = fit(ends).at((cuts + first[:, None]).ravel()).reshape(-1, 2)
                rows = []
                for i, (doc, (low, high)) in enumerate(zip(ids, cuts.tolist())):
                    start, end = int(bounds[i]), int(bounds[i + 1])
                    text = data[start:end].tobytes()
                    if not text or drawn[i, 2] % 100 >= percent or any(m in text for m in marks):
                        rows.append((doc, counts[i], "plain", None, None, text))
                        continue
                    before, middle, after = text[:low - start], text[low - start:high - start], text[high - start:]
                    spm = drawn[i, 3] % 100 < suffix_first
                    parts = (marks[1], after, marks[0], before) if spm else (marks[0], before, marks[1], after)
                    rows.append((doc, counts[i], "spm" if spm else "psm", len(before.decode()), len(middle.decode()),
                                 b"".join([*parts, marks[2], middle])))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    out = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, text binary")
    return out.withColumn("text", F.col("text").cast("string"))


def restored(text: Column, form: Column) -> Column:
    """The text that ``transform`` made ``text`` from."""
    opening = F.when(form == "spm", SUFFIX).otherwise(PREFIX)
    second = F.when(form == "spm", PREFIX).otherwise(SUFFIX)
    at, middle_at = F.instr(text, second), F.instr(text, F.lit(MIDDLE))
    one = F.substr(text, F.length(opening) + 1, at - F.length(opening) - 1)
    two = F.substr(text, at + F.length(second), middle_at - at - F.length(second))
    middle = F.substr(text, middle_at + len(MIDDLE))
    moved = F.when(form == "spm", F.concat(two, middle, one)).otherwise(F.concat(one, middle, two))
    return F.when(form == "plain", text).otherwise(moved)
