"""Keep the unique catalog and its genre counts current as listings stream in.

Each micro-batch is merged with built-in aggregates: its best rows are compared
with the genre and score stored for their track ids, which lead the keep rule of
the unique catalog, and those that may replace a stored row are appended to two logs:

* ``catalog``: the new rows, each with the genre and score stored before;
* ``genre_deltas``: per genre, the change in tracks, scored tracks and the
  popularity sum (the replaced row retracted, the new row added).

The current catalog is the keep-rule minimum over the first log, the genre
counts are the sums of the second.  Now and then all earlier batches are folded
into one, so readers never face the whole history.  A batch that was committed
is skipped when it is replayed, so stops and restarts change nothing.  Late
listings are merged like any other.

The genre counts need no more of the catalog than each track's genre and score.
A stream that only serves them keeps just these (``COUNTED``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelens.operators.dedup import merged_rows, unique_catalog
from tunelens.schema import CATALOG_SCHEMA
from tunelens.sources.tables import append_batch, live_batch_dirs

LISTING_SCHEMA = T.StructType(list(CATALOG_SCHEMA.fields) + [
    T.StructField("feed_file", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

#: Catalog columns that the genre counts are made of.
COUNTED = ("genre", "popularity")

DELTA_SCHEMA = T.StructType([
    T.StructField("genre", T.StringType()),
    T.StructField("d_tracks", T.LongType()),
    T.StructField("d_scored", T.LongType()),
    T.StructField("d_sum", T.LongType()),
])


def genre_deltas(changes: DataFrame) -> DataFrame:
    """Per genre, the change in tracks, scored tracks and popularity sum."""
    added = changes.select(
        "genre", F.lit(1).alias("d_tracks"),
        F.col("popularity").isNotNull().cast("int").alias("d_scored"),
        F.coalesce(F.col("popularity").cast("bigint"), F.lit(0)).alias("d_sum"))
    removed = changes.where("had_old").select(
        F.col("old_genre").alias("genre"), F.lit(-1).alias("d_tracks"),
        (-F.col("old_popularity").isNotNull().cast("int")).alias("d_scored"),
        (-F.coalesce(F.col("old_popularity").cast("bigint"), F.lit(0))).alias("d_sum"))
    return _summed(added.unionByName(removed))


def _summed(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("genre").agg(*[F.sum(c).alias(c) for c in DELTA_SCHEMA.names[1:]])


def merge_batch(spark: SparkSession, arrivals: DataFrame, state_dir: str, batch_id: int,
                columns: Sequence[str] | None = None) -> None:
    """Merge one batch of listings into the stored catalog and its genre counts."""
    changed = append_batch(
        spark, f"{state_dir}/catalog", batch_id,
        rows=lambda: merged_rows(_read_log(spark, state_dir, "catalog", CATALOG_SCHEMA), arrivals, columns),
        folded=lambda: unique_catalog(_read_log(spark, state_dir, "catalog", CATALOG_SCHEMA), columns))
    append_batch(
        spark, f"{state_dir}/genre_deltas", batch_id,
        rows=lambda: genre_deltas(spark.read.parquet(changed)),
        folded=lambda: _summed(_read_log(spark, state_dir, "genre_deltas", DELTA_SCHEMA)))


def upsert_catalog_stream(spark: SparkSession, source_dir: str, state_dir: str,
                          checkpoint_dir: str, max_files_per_trigger: int | None = None,
                          columns: Sequence[str] | None = None) -> None:
    """Merge every listing file that has landed into the kept catalog, then stop.

    ``columns``, the same at every start, restricts what is kept of the catalog;
    ``COUNTED`` is enough for the genre counts.
    """
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (reader.parquet(source_dir).writeStream
             .foreachBatch(lambda batch, batch_id: merge_batch(spark, batch, state_dir, batch_id, columns))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _read_log(spark: SparkSession, state_dir: str, log: str, schema: T.StructType) -> DataFrame:
    dirs = live_batch_dirs(spark, f"{state_dir}/{log}")
    if not dirs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*dirs)


def read_catalog(spark: SparkSession, state_dir: str) -> DataFrame:
    """The kept catalog: per track, the keep-rule minimum of its change rows."""
    return unique_catalog(_read_log(spark, state_dir, "catalog", CATALOG_SCHEMA))


def read_genre_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per genre of the kept catalog: tracks, scored tracks, mean popularity."""
    return (_summed(_read_log(spark, state_dir, "genre_deltas", DELTA_SCHEMA))
            .where(F.col("d_tracks") != 0)
            .select("genre", F.col("d_tracks").alias("track_count"),
                    F.col("d_scored").alias("scored_count"),
                    F.try_divide(F.col("d_sum").cast("double"), F.col("d_scored"))
                    .alias("avg_popularity")))
