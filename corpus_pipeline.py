"""The corpus pipeline: from raw documents to token files.

``run(spark, tables_dir)`` applies ``STAGES`` in order.  Each stage takes the
session, the documents its predecessor kept and the tables folder.  Its result
is written as Parquet to the cluster's shared folder and read again, so a
restart after a lost executor repeats tasks, not stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelens.llm import decontamination, jobs, mixing, simhash, toxicity
from tunelens.llm.corpus import documents, stored
from tunelens.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose worst window is toxic."""
    return toxicity.drop_toxic(docs, documents(spark, tables_dir),
                               read_table(spark, tables_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share a ten-word passage with a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files; one row per document with its place in them."""
    return jobs.store_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline/{name}")
    return docs
