"""Token ids of whole texts, with each word tokenized once per worker."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ID = np.dtype("<u4")
_MARKS = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]))


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself where it can be seen,
    else the next free one from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(seen)]
    return {b: chr(b) for b in seen} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokenizer(dict):
    """Ids of a ``tokenizers`` JSON file with a byte-level vocabulary of lower-case words.

    Tokens of such a file never span white space, so a text has the ids of its words one after the
    other, and this dictionary keeps the ids of every word met. Latin letters with closing
    punctuation are looked up by their lower-case letters; any other word goes to the library as
    it is.
    """

    #: Words kept before the memory is started afresh.
    KEEP = 1_000_000

    def __init__(self, json: str):
        super().__init__({"": b""})
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(json)
        self._model = self._library.model
        self._letters = _byte_letters()

    def ids(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text, without any added tokens."""
        if len(self) > self.KEEP:
            self.clear()
            self[""] = b""
        look = self.__getitem__
        return [b"".join(map(look, t.replace("\n", " ").replace("\t", " ").split(" "))) for t in texts]

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_MARKS)
        if not stem.isalpha() or not stem.isascii() and max(stem) >= "Ā":
            found = self._library.encode(word, add_special_tokens=False).ids
        elif stem == word and word.islower():
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(self._letters)
            found = [t.id for t in self._model.tokenize(letters)]
        else:
            ids = self[stem.lower()]
            if stem != word:
                mark = word[len(stem):]
                ids += self[mark]
            self[word] = ids
            return ids
        ids = self[word] = np.array(found, ID).tobytes()
        return ids


@lru_cache(maxsize=2)
def _tokenizer(json: str) -> WordTokenizer:
    return WordTokenizer(json)


def read_file(spark: SparkSession, path: str) -> bytes:
    """A small file, from the machine that starts the job or any store Spark reads."""
    if os.path.exists(path):
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 1,
           keep_ids: bool = False) -> DataFrame:
    """Token ids of each document, closed by ``end_id`` and cut into pieces of ``capacity``.

    Returns doc_id, piece (int, from 0), start (ids of the document before it), length and
    ids_crc32 (of the little-endian 32-bit ids), and with ``keep_ids`` the ids as 16-bit
    little-endian binary. A null or empty text is one piece holding ``end_id`` alone; repeated
    rows give repeated pieces; other columns are not read.
    """
    from zlib import crc32

    json = docs.sparkSession.sparkContext.broadcast(read_file(docs.sparkSession, tokenizer_path).decode())
    last = np.array([end_id], ID).tobytes()
    size = capacity * ID.itemsize
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(json.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                rows = []
                texts = [t or "" for t in some.column("text").to_pylist()]
                for doc, ids in zip(some.column("doc_id").to_pylist(), tokenizer.ids(texts)):
                    ids += last
                    for n, start in enumerate(range(0, len(ids), size)):
                        part = ids[start:start + size]
                        row = [doc, n, start // 4, len(part) // 4, crc32(part)]
                        if keep_ids:
                            row.append(np.frombuffer(part, ID).astype("<u2").tobytes())
                        rows.append(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)
