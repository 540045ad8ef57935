"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before left and the data folder, and
returns a table that the next stage reads back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.llm import decontamination, ngram_join, rules, surrogates
from canopy.llm.queries import SURROGATE_KEY, pack_documents
from canopy.session import cut_lineage


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return rules.judge(docs).where("kept").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return ngram_join.keep_one(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark text."""
    return decontamination.clean(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets."""
    return surrogates.replace_private(docs, SURROGATE_KEY).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place their pieces in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", benchmark_decontamination),
    ("private data", private_data),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
