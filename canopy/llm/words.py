"""Vectorised word hashing over Arrow string columns.

A word is a run of bytes other than space and the control characters 0x09-0x0D. Hashes are
64-bit polynomials over the UTF-8 bytes, built from prefix sums, so a batch of texts is hashed
with a few numpy passes and no loop over words. Two different words collide with a chance of
about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C13          # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_WORDS_AT_ONCE = 1 << 18


@dataclass
class Words:
    """Words of several texts: byte range of each word, and the first word of each text (one
    more entry than there are texts)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offset of each text in it. A null text
    is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def blocks(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes`` together, so that the
    working arrays stay small however many rows a batch has. A longer text is a run of its own."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def split(texts: pa.Array) -> Words:
    """Find the words of each text."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cut = offsets[1:-1]
    cut = cut[inside[cut] & inside[cut + 1]]      # a word ends where its text ends
    starts[cut] = True
    ends[cut] = True
    begin = np.flatnonzero(starts[:-1])
    return Words(data, begin, np.flatnonzero(ends), np.searchsorted(begin, offsets))


def hashes(words: Words, lower: bool = False) -> np.ndarray:
    """One hash per word; ``lower`` folds A-Z to a-z first."""
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    out = np.empty(len(words.starts), dtype=np.uint64)
    for i in range(0, len(out), _WORDS_AT_ONCE):
        s, e = words.starts[i:i + _WORDS_AT_ONCE], words.ends[i:i + _WORDS_AT_ONCE]
        out[i:i + _WORDS_AT_ONCE] = _range_hash(values[words.data[s[0]:e[-1]]], s - s[0], e - s[0])
    return mix(out)


def _range_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for each pair."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, n), out=sums[1:])
    return (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, n + 1)[starts]


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values, by the run's start. Runs may cross from
    one text into the next; the caller leaves those out."""
    if len(values) < size:
        return np.zeros(0, dtype=np.uint64)
    starts = np.arange(len(values) - size + 1)
    return mix(_range_hash(values, starts, starts + size))
