"""The operators applied to whole tables of a data folder, with the settings used in production.

Each function takes the session and the folder that holds ``documents.parquet`` and its companions.
Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import (decontamination, fill_in_middle, neighbours, ngram_join, packing, rules, shards,
                        substrings, surrogates, token_counts, tokens, toxicity, training_order)
from canopy.session import checkpoint_dir

SEQUENCE_LENGTH = 4096
#: For runs whose surrogates nobody has to trace; a real corpus takes a key of its own.
SURROGATE_KEY = b"canopy corpus surrogates"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document, as a hash, once passages of 20 words that came before are gone."""
    left = substrings.remove_repeats(_table(spark, folder, "documents"), size=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token pieces go in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = tokens.pieces(docs, _tokenizer_file("word_bpe_49k.json"), SEQUENCE_LENGTH)
    # A token takes a byte at least, so no text has more pieces than this; texts are not tokenized twice to count them.
    most = F.floor(F.octet_length(F.coalesce("text", F.lit(""))) / SEQUENCE_LENGTH) + 1
    return packing.pack(pieces, SEQUENCE_LENGTH, rows=docs.agg(F.sum(most)).first()[0] or 0)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they are more than one sequence takes."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer_file("piece_bpe_32k.model"), SEQUENCE_LENGTH)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return ngram_join.join(_table(spark, folder, "documents"))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data and secrets replaced."""
    return surrogates.replace_private(_table(spark, folder, "documents"), SURROGATE_KEY).select("doc_id", "text", "n_replaced")


def training_order_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary shards in training order, under the shared checkpoint folder,
    and return the place of each sequence."""
    length = 2048
    records = training_order.sequences(_table(spark, folder, "documents"), _tokenizer_file("word_bpe_49k.json"), length)
    target = f"{checkpoint_dir(spark).rstrip('/')}/canopy-shards-{uuid.uuid4().hex}"
    records.write.option("compression", "zstd").parquet(f"{target}/records")
    return training_order.write_shards(spark.read.parquet(f"{target}/records"), f"{target}/shards", length)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark texts found inside documents."""
    return decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in each document, and their verdict."""
    judged = rules.judge(_table(spark, folder, "documents"))
    base = F.coalesce(F.expr(" or ".join(f"({r.rejects})" for r in rules.BASE_RULES)), F.lit(False))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), "kept", "rejected_by")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform shuffle of the documents into 40 shards whose counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shards.shuffle(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a classifier that never saw a third of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = toxicity.score(docs, toxicity.fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    return neighbours.search(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, and that its text can be rebuilt."""
    texts = fill_in_middle.transform(_table(spark, folder, "documents"), seed=42)
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
