import glob
import os

import numpy as np
import pytest

from canopy.llm import training_order as O
from canopy.llm.tokens import WordTokenizer

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("size", [1, 2, 7, 1000, 4096])
def test_permutation_is_one_to_one(size):
    slots = O.permute(np.arange(size), size, 3)
    assert sorted(slots.tolist()) == list(range(size))
    assert size < 100 or (slots != O.permute(np.arange(size), size, 4)).any()


@pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no such file")
def test_shards_give_back_every_document(spark, tmp_path):
    texts = [None, "", "one two three, " * 40, "Größe 12 & more", "x " * 9000, "same", "same"]
    docs = spark.createDataFrame([(i // 2, t, 0) for i, t in enumerate(texts * 5)], "doc_id long, text string, slot int")
    O.sequences(docs.repartition(3), PATH, 64).write.parquet(str(tmp_path / "records"))
    out = O.write_shards(spark.read.parquet(str(tmp_path / "records")), str(tmp_path / "shards"), 64, per_shard=100).collect()
    assert sorted(r.slot for r in out) == list(range(len(out)))
    ids = {}
    for r in out:
        (path,) = glob.glob(f"{tmp_path}/shards/shard={r.shard}/part-*")
        record = np.fromfile(path, "<u2", 64, offset=r.offset)
        assert record[-1] == O.END_ID and os.path.getsize(path) % 128 == 0
        ids[r.slot] = record[:-1]
    total = sum(map(len, ids.values()))
    with open(PATH) as f:
        tokenizer = WordTokenizer(f.read())
    want = sum(len(t) // 4 + 1 for t in tokenizer.ids([t or "" for t in texts])) * 5
    assert want <= total < want + 3 * 63
    records = {(r.part, r.number): r.ids for r in spark.read.parquet(str(tmp_path / "records")).collect()}
    assert sorted(bytes(v) for v in records.values()) == sorted(v.tobytes() for v in ids.values())
    empty = O.sequences(docs.limit(0), PATH, 64)
    assert O.write_shards(empty, str(tmp_path / "none"), 64).count() == 0
