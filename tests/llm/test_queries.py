"""Every query, and the pipeline, over the smallest data folder."""
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from canopy.llm import queries as Q

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("query", [
    Q.texts_without_repeats, Q.packed_documents, Q.document_token_counts, Q.similar_documents, Q.documents_with_surrogates,
    Q.quality_verdicts, Q.sharded_documents, Q.toxicity_scores])
def test_each_document_has_a_result(spark, folder, query):
    docs = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    assert {r.doc_id for r in query(spark, folder).select("doc_id").collect()} == docs


def test_sequences_are_filled_without_gaps(spark, folder):
    rows = Q.packed_documents(spark, folder).toPandas().sort_values(["sequence_id", "offset"])
    for _, one in rows.groupby("sequence_id"):
        ends = one["offset"] + one["length"]
        assert one["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 4096
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 4096) + 2


def test_training_order_covers_every_slot(spark, folder):
    slots = [r.slot for r in Q.training_order_index(spark, folder).collect()]
    assert sorted(slots) == list(range(len(slots)))


def test_stages_keep_the_columns_and_clean_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("shard", F.lit("extra"))
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        rows = out.count()
        assert before * 0.5 < rows <= before
        assert stage(spark, docs.limit(0), folder).count() == 0
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < before
    assert Q.benchmark_passages(spark, folder).count() > 0
