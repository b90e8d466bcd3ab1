"""Ingest delivered CSV feed files as they land, exactly once.

The landing folder is read with Spark's file stream source (each new file
once, recorded in the checkpoint's source log), large files in several splits.
The lines of every micro-batch are numbered and parsed by the same distributed parser as the batch
load, then written to its own ``batch_id=<n>`` folder of the catalog table.
Each batch writes a new ``attempt`` folder under its batch id; a batch that
is replayed after it was already committed is skipped, and readers take one
committed attempt per batch, so no row is lost or repeated across stops and
restarts, and nothing is overwritten.
"""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelens.schema import CATALOG_SCHEMA
from tunelens.sources import feed
from tunelens.sources.feed_files import numbered, split_lines
from tunelens.sources.tables import batch_attempt_dir, batch_committed, committed_batch_dirs


def _relative_path(landing_dir: str) -> F.Column:
    root = urlparse(landing_dir).path.rstrip("/")
    return F.regexp_extract(F.col("_metadata.file_path"), f"^.*?{re.escape(root)}/(.*)$", 1)


def ingest_feed_files(spark: SparkSession, landing_dir: str, table_dir: str,
                      checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process every feed file that has landed and not been ingested yet, then stop."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = split_lines(reader, landing_dir, _relative_path(landing_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_committed(spark, table_dir, batch_id):
            return
        feed.load_feed(numbered(batch)).write.parquet(batch_attempt_dir(table_dir, batch_id))

    query = (lines.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


INGESTED_SCHEMA = T.StructType(list(CATALOG_SCHEMA.fields)
                               + [T.StructField("feed_file", T.StringType())])


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested catalog rows: one committed attempt of every batch."""
    dirs = committed_batch_dirs(spark, table_dir)
    if not dirs:
        return spark.createDataFrame([], INGESTED_SCHEMA)
    return spark.read.schema(INGESTED_SCHEMA).parquet(*dirs)
