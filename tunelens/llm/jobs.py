"""Jobs of ``(spark, tables_dir)`` that apply each corpus operator to whole tables.

Tables: ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality,
toxic) and ``benchmark`` (item_id, text).  Tokenizer files come from the
folder in the environment variable ``TOKENIZER_DIR`` unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm import (
    ans_tokens,
    decontamination,
    exact_dedup,
    licences,
    mixing,
    quality,
    repeats,
    sharding,
    simhash,
    toxicity,
    whitening,
)
from tunelens.llm.corpus import documents
from tunelens.llm.token_counts import token_counts
from tunelens.sources.tables import output_dir, read_table


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def store_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token ids as rANS files, read them back and sum each document up."""
    spark = docs.sparkSession
    path = output_dir(spark, "llm/token_files")
    ans_tokens.write_tokens(docs, path, _tokenizer("byte_bpe_50k.json", tokenizer_dir))
    return ans_tokens.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of each document in the corpus's token files."""
    return store_tokens(documents(spark, tables_dir))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(documents(spark, tables_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4,096-token context."""
    return token_counts(documents(spark, tables_dir), _tokenizer("piece_bpe_32k.model", None))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document, and the one row that stays."""
    return exact_dedup.duplicate_groups(documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that the mix of all sources takes."""
    return mixing.mix(documents(spark, tables_dir))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in 16 shards of nearly equal bytes."""
    return sharding.assign_shards(documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and benchmark items of every document that lie in shared ten-word passages."""
    return decontamination.contamination(
        documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents are, or name in a line."""
    return licences.find_licences(documents(spark, tables_dir))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from trusted and unlabelled texts."""
    return quality.quality(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))


def text_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, that of its worst window."""
    return toxicity.toxicity(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur more than once."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return repeats.remove_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding, one row for each."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings")).select(
        "vec_id", F.posexplode("whitened").alias("at", "whitened"), "n", "deviation", "explained",
        "identity_error",
    ).select("vec_id", (F.col("at") + 1).alias("component"), "n",
             F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened",
             F.get("explained", "at").alias("explained"), "identity_error")
