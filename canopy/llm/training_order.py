"""Write token sequences to binary shards in the order that training reads them.

Every sequence of a corpus gets a slot of a keyed permutation. Shard k holds the slots from
k * per_shard on, one after the other, each in the same number of bytes, so a reader finds any slot
by one seek and resumes anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.tokens import ID, _tokenizer, read_file
from canopy.llm.words import mix

END_ID = 1
#: Bytes of END_ID as a little-endian 16-bit number; the text writer puts them behind every record.
_END = "\x01\x00"


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. size - 1: a Feistel network over an even number of bits, applied
    again to whatever falls outside (cycle walking)."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for step in range(6):
            drawn = mix(right + np.uint64((key * 0x9E3779B97F4A7C15 + step * 0xD1B54A32D192ED03) % (1 << 64)))
            left, right = right, left ^ (drawn & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def sequences(docs: DataFrame, tokenizer_path: str, length: int) -> DataFrame:
    """Cut the token stream of each task's documents into records of ``length`` ids.

    Documents follow each other, each closed by END_ID; a document may go on in the next record,
    and every record closes with END_ID too. A task's last record is filled up with END_ID.
    Returns part and number (which record of which task), doc_ids (those with ids in the record)
    and ids (16-bit little-endian, without the closing END_ID). A null or empty text is END_ID
    alone; a null doc_id is left out of doc_ids.
    """
    json = docs.sparkSession.sparkContext.broadcast(read_file(docs.sparkSession, tokenizer_path).decode())
    room = length - 1
    schema = pa.schema([("part", pa.int32()), ("number", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = _tokenizer(json.value), TaskContext.get().partitionId()
        open_ids, open_docs, number = b"", [], 0
        end = np.array([END_ID], "<u2").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some, rows = batch.slice(at, 256), []
                texts = [t or "" for t in some.column("text").to_pylist()]
                for doc, found in zip(some.column("doc_id").to_pylist(), tokenizer.ids(texts)):
                    open_ids += np.frombuffer(found, ID).astype("<u2").tobytes() + end
                    open_docs += [doc] if doc is not None else []
                    start = 0
                    while len(open_ids) - start >= 2 * room:
                        rows.append((part, number, open_docs, open_ids[start:start + 2 * room]))
                        start, number = start + 2 * room, number + 1
                        open_docs = [doc] if doc is not None and start < len(open_ids) else []
                    open_ids = open_ids[start:]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        if open_ids:
            rest = open_ids + end * (room - len(open_ids) // 2)
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((part, number, open_docs, rest), schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(cut, "part int, number long, doc_ids array<long>, ids binary")


def write_shards(records: DataFrame, folder: str, length: int, per_shard: int = 4096, key: int = 7) -> DataFrame:
    """Write stored ``sequences`` under ``folder`` and return where each one went.

    ``records`` must be read from a table, so that its rows stay the same when they are read again.
    Returns slot, shard, offset (bytes from the start of the shard's file) and doc_ids. The file of
    shard k is the only one in ``folder``/shard=k; Spark's writer commits it whole or not at all, so
    a lost executor leaves no half-written shard.
    """
    spark = records.sparkSession
    counts = {r["part"]: r["count"] for r in records.groupBy("part").count().collect()}   # a row for each task
    starts = dict(zip(sorted(counts), np.cumsum([0, *(counts[p] for p in sorted(counts))]).tolist()))
    total = sum(counts.values())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.array([starts[p] for p in batch.column("part").to_pylist()], dtype=np.int64)
            slot = permute(first + batch.column("number").to_numpy(), total, key)
            yield pa.RecordBatch.from_arrays([pa.array(slot), *batch.columns[2:]], names=["slot", *batch.schema.names[2:]])

    fields = {"doc_ids": "array<long>", "ids": "binary"}

    def placed(column: str) -> DataFrame:
        return (records.select("part", "number", column).mapInArrow(place, f"slot long, {column} {fields[column]}")
                .withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int")))

    shards = max(1, -(-total // per_shard))
    (placed("ids").repartitionByRange(shards, "shard").sortWithinPartitions("shard", "slot")
     .select("shard", F.col("ids").cast("string").alias("value"))
     .write.partitionBy("shard").option("lineSep", _END).text(folder))
    return placed("doc_ids").select("slot", "shard", (F.col("slot") % per_shard * length * 2).alias("offset"), "doc_ids")
