"""Remove passages that an earlier document, or an earlier part of the same one, already holds.

This is a suffix tree cut off at ``size`` words, spread over the cluster: suffixes with a prefix in
common stand in one subtree, and a node at depth ``size`` with more than one leaf is a repeated
passage, of which the first leaf is kept. Longer repeats are runs of such nodes.

Shipping every suffix with its words would multiply the corpus by ``size``. Two measures avoid it.
Suffixes are grouped by the smallest hashed prefix of ``PREFIX`` words among those that start in
their first ``size`` words; equal passages agree on it, and neighbouring suffixes mostly do too, so
they travel as one row. And each row holds a hash per suffix, which names its node at depth
``size``. A task drops what it has itself met before, so a passage that a third of the corpus shares
is sent on once by each task, not once for each copy.

A prefix that very many documents have, with other words around it in each, would still fill one
subtree. A sample of the documents shows such prefixes; below them the tree is split at depth
``size``, so that each node goes to a task by itself. The sample decides only where suffixes meet,
never which of them are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm import words as W

PREFIX = 6
_NODE_BYTES = 6         # of each node's hash: with the group's own 64 bits, enough to tell nodes apart
_ROWS = pa.schema([("subtree", pa.int64()), ("doc_id", pa.int64()), ("row_key", pa.int64()),
                   ("start", pa.int32()), ("nodes", pa.binary()), ("length", pa.int32())])
_DDL = "subtree long, doc_id long, row_key long, start int, nodes binary, length int"


def _runs(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs that begin where ``new`` is true."""
    starts = np.flatnonzero(new)
    return starts, np.diff(starts, append=len(new))


def _windowed_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    out, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        out = np.minimum(out[:-step], out[step:])
        covered += step
    return out


def _spans(starts: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of consecutive repeated suffixes of one row, as (index of the first, words covered)."""
    if not len(starts):
        return starts, starts
    new = np.r_[True, (np.diff(starts) != 1) | (np.diff(row) != 0)]
    first, count = _runs(new)
    return first, count + size - 1


def _suffix_rows(block: pa.RecordBatch, size: int, crowded: np.ndarray) -> pa.RecordBatch | None:
    """The suffixes of some documents, grouped for their subtrees; repeats within the block are
    settled here and sent on as spans (rows with a length). ``crowded`` subtrees are split by node."""
    # The same row given twice is one document.
    _, rows = np.unique(block.column("row_key").to_numpy(), return_index=True)
    block = block.take(pa.array(np.sort(rows)))
    found = W.split(block.column("text"))
    codes = W.hashes(found)
    if len(codes) < size:
        return None
    node = W.window_hashes(codes, size)
    subtree = _windowed_minimum(W.window_hashes(codes, PREFIX), size - PREFIX + 1)
    count = np.maximum(np.diff(found.first) - size + 1, 0)
    row = np.repeat(np.arange(block.num_rows), count)
    start = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    at = found.first[:-1][row] + start
    node, subtree = node[at], subtree[at]
    split = np.isin(subtree, crowded)
    subtree[split] ^= node[split] * np.uint64(0xD6E8FEB86659FD93)
    doc_id, known = _ids(block.column("doc_id"))
    row_key = block.column("row_key").to_numpy()

    place = np.empty(block.num_rows, np.int64)
    place[np.lexsort((row_key, doc_id, ~known))] = np.arange(block.num_rows)
    order = np.lexsort((place[row], node)) if block.num_rows > 1 else np.argsort(node, kind="stable")
    again = np.zeros(len(node), dtype=bool)
    again[order[1:]] = node[order[1:]] == node[order[:-1]]
    span, covered = _spans(start[again], row[again], size)
    span = np.flatnonzero(again)[span]

    left = np.flatnonzero(~again)
    row_, start_, subtree_, node_ = row[left], start[left], subtree[left], node[left]
    new = np.ones(len(left), dtype=bool)
    new[1:] = (np.diff(row_) != 0) | (np.diff(start_) != 1) | (subtree_[1:] != subtree_[:-1])
    first, length = _runs(new)
    data = np.ascontiguousarray(node_.view(np.uint8).reshape(-1, 8)[:, :_NODE_BYTES])
    offsets = np.r_[first, len(left)].astype(np.int32) * _NODE_BYTES
    nodes = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pa.concat_batches([
        _batch(subtree_[first].view(np.int64), row_[first], start_[first], nodes, np.zeros(len(first)), doc_id, known, row_key),
        _batch(row_key[row[span]], row[span], start[span], pa.nulls(len(span), pa.binary()), covered, doc_id, known, row_key)])


def _ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return column.fill_null(0).to_numpy(), column.is_valid().to_numpy(zero_copy_only=False)


def _batch(subtree, row, start, nodes, length, doc_id, known, row_key) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(subtree), pa.array(doc_id[row], mask=~known[row]), pa.array(row_key[row]),
         pa.array(start.astype(np.int32)), nodes, pa.array(length.astype(np.int32))], schema=_ROWS)


def _repeats(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """Spans (row_key, start, length) of all suffixes in whole subtrees that are not the first leaf
    of their node."""
    length = batch.column("length").to_numpy()
    settled = batch.filter(pa.array(length > 0)).select(["row_key", "start", "length"])
    batch = batch.filter(pa.array(length == 0))
    if not batch.num_rows:
        return settled
    doc_id, known = _ids(batch.column("doc_id"))
    row_key, begin = batch.column("row_key").to_numpy(), batch.column("start").to_numpy()
    order = np.lexsort((begin, row_key, doc_id, ~known))        # leaves in the order of the corpus
    batch = batch.take(pa.array(order))
    row_key, begin = row_key[order], begin[order]
    offsets = np.frombuffer(batch.column("nodes").buffers()[1], np.int32)[batch.column("nodes").offset:][:batch.num_rows + 1]
    data = np.frombuffer(batch.column("nodes").buffers()[2], np.uint8)[offsets[0]:offsets[-1]].reshape(-1, _NODE_BYTES)
    count = np.diff(offsets) // _NODE_BYTES
    row = np.repeat(np.arange(batch.num_rows), count)
    node = np.zeros((len(data), 8), dtype=np.uint8)
    node[:, :_NODE_BYTES] = data
    node = node.view(np.uint64).ravel() * np.uint64(0x9E3779B97F4A7C15) ^ batch.column("subtree").to_numpy().view(np.uint64)[row]
    start = begin[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    order = np.argsort(node, kind="stable")
    same = node[order[1:]] == node[order[:-1]]
    # The first leaf of each node; a row given twice is one document, so its copy is no repeat.
    first = order[np.maximum.accumulate(np.where(np.r_[True, ~same], np.arange(len(order)), 0))]
    again = np.zeros(len(node), dtype=bool)
    again[order] = (row_key[row[order]] != row_key[row[first]]) | (start[order] != start[first])
    index = np.flatnonzero(again)
    first, covered = _spans(start[index], row[index], size)
    return pa.concat_batches([settled, pa.RecordBatch.from_arrays(
        [pa.array(row_key[row[index[first]]]), pa.array(start[index[first]].astype(np.int32)),
         pa.array(covered.astype(np.int32))], schema=settled.schema)])


def _suffixes(docs: DataFrame, size: int, crowded: np.ndarray) -> DataFrame:
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch, "text"):
                if (rows := _suffix_rows(block, size, crowded)) is not None:
                    yield rows

    return docs.select("doc_id", "row_key", "text").mapInArrow(rows_of, _DDL)


def crowded_subtrees(docs: DataFrame, size: int = 20, sample_rows: int = 20_000, share: float = 0.001) -> np.ndarray:
    """Keys of the subtrees that get a row from more than ``share`` of about ``sample_rows`` documents
    drawn from the whole table, and from 20 at least. Their number is bounded by what the sample holds."""
    drawn = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=1)
    found = (_suffixes(drawn, size, np.empty(0, np.uint64)).where("length = 0").groupBy("subtree").count()
             .where(F.col("count") > max(20, share * sample_rows)).select("subtree").toArrow())
    return found.column("subtree").to_numpy().view(np.uint64)


def repeated_spans(docs: DataFrame, size: int = 20) -> DataFrame:
    """row_key, start and length, in words, of the passages to remove. ``docs`` has doc_id, text and
    row_key, which tells its rows apart."""
    def subtrees(batches: Iterator[pa.RecordBatch], rows: int = 100_000) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        enough = rows
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= enough:
                whole = pa.concat_batches(held)
                key = whole.column("subtree").to_numpy()
                cut = int(np.searchsorted(key, key[-1]))        # the last subtree may go on
                held = [whole.slice(cut)]
                enough = max(rows, 2 * held[0].num_rows)        # so rows are copied twice on average, not each time
                if cut:
                    yield _repeats(whole.slice(0, cut), size)
        if held:
            yield _repeats(pa.concat_batches(held), size)

    return (_suffixes(docs, size, crowded_subtrees(docs, size))
            .repartition("subtree").sortWithinPartitions("subtree")
            .mapInArrow(subtrees, "row_key long, start int, length int"))


def remove_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """Return doc_id, text (the words left, with single spaces), n_words and n_removed per row.

    Every word within a run of ``size`` words that also starts earlier, in a document with a smaller
    doc_id or further up in the same one, is removed; runs are judged on the texts as given. A null
    or empty text has no words and comes back empty. Rows that share a doc_id are ordered by a hash
    of their text, and a row given twice counts as one document. A null doc_id comes last. Other
    columns are not read.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    spans = (repeated_spans(keyed, size).distinct().groupBy("row_key")
             .agg(F.collect_list(F.struct("start", "length")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                words = (text or "").encode().split()           # bytes split at 0x20 and 0x09-0x0D
                count = len(words)
                if spans:
                    gone = np.zeros(count + 1, dtype=np.int32)
                    for s in spans:
                        gone[s["start"]] += 1
                        gone[s["start"] + s["length"]] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0).tolist()]
                rows.append((doc_id, b" ".join(words).decode(), count, count - len(words)))
            kinds = pa.int64(), pa.string(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                             names=["doc_id", "text", "n_words", "n_removed"])

    return keyed.join(spans, "row_key", "left").mapInArrow(
        cut, "doc_id long, text string, n_words long, n_removed long")
