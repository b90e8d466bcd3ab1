"""Count listings per snapshot day as they stream in, and close each day after a grace period.

A listing belongs to the UTC day of its ``listed_at``.  A day closes two days
after its end, on the clock of ``received_at``; what arrives later is counted
apart.  Both follow from the row alone, so batch boundaries don't matter.

Every micro-batch commits two logs, each once however often it is replayed:

* ``counts``: per day, the listings and late listings of the batch;
* ``closed``: the days that the batch closed, each with its final count.

Listings that arrive out of order, after others have already closed their day,
are still counted in ``read_arrival_counts``; the published count stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelens.sources.tables import append_batch, live_batch_dirs
from tunelens.streaming.catalog_state import LISTING_SCHEMA

GRACE_DAYS = 2
_DAY = 86_400_000_000  # microseconds

_COUNTS = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("listings", T.LongType()),
    T.StructField("late_listings", T.LongType()), T.StructField("latest_day", T.DateType()),
])
_CLOSED = T.StructType(_COUNTS.fields[:2])


def _utc_day(moment: str) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(_DAY)).cast("int"))


def _closed_on(clock: F.Column) -> F.Column:
    """Whether ``day`` is closed for what arrives on the day ``clock``."""
    return clock > F.date_add("day", GRACE_DAYS)


def arrival_counts(listings: DataFrame) -> DataFrame:
    """Per snapshot day, the listings in time, the late ones and the last day any arrived on.

    Rows without a ``listed_at`` belong to no day and are left out; one without
    a ``received_at`` isn't late.
    """
    late = F.coalesce(_closed_on(F.col("_arrived")), F.lit(False))
    return (listings.where(F.col("listed_at").isNotNull())
            .select(_utc_day("listed_at").alias("day"), _utc_day("received_at").alias("_arrived"))
            .groupBy("day").agg(F.count_if(~late).alias("listings"), F.count_if(late).alias("late_listings"),
                                F.max("_arrived").alias("latest_day")))


def _read_log(spark: SparkSession, state_dir: str, log: str, schema: T.StructType) -> DataFrame:
    dirs = live_batch_dirs(spark, f"{state_dir}/{log}")
    return spark.read.schema(schema).parquet(*dirs) if dirs else spark.createDataFrame([], schema)


def _totals(spark: SparkSession, state_dir: str) -> DataFrame:
    return _read_log(spark, state_dir, "counts", _COUNTS).groupBy("day").agg(
        F.sum("listings").alias("listings"), F.sum("late_listings").alias("late_listings"),
        F.max("latest_day").alias("latest_day"))


def _newly_closed(spark: SparkSession, state_dir: str) -> DataFrame:
    """The days that have closed by the last arrival and aren't published yet."""
    totals = _totals(spark, state_dir)
    clock = totals.agg(F.max("latest_day").alias("_clock"))
    return (totals.crossJoin(F.broadcast(clock)).where(_closed_on(F.col("_clock")))
            .join(read_closed_days(spark, state_dir), "day", "left_anti").select("day", "listings"))


def count_batch(spark: SparkSession, arrivals: DataFrame, state_dir: str, batch_id: int) -> None:
    """Count one batch of listings and publish the days it closes."""
    append_batch(spark, f"{state_dir}/counts", batch_id, rows=lambda: arrival_counts(arrivals),
                 folded=lambda: _totals(spark, state_dir))
    append_batch(spark, f"{state_dir}/closed", batch_id, rows=lambda: _newly_closed(spark, state_dir),
                 folded=lambda: read_closed_days(spark, state_dir))


def count_arrivals_stream(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Count every listing file that has landed since the last run, then stop."""
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (reader.parquet(source_dir).select("listed_at", "received_at").writeStream
             .foreachBatch(lambda batch, batch_id: count_batch(spark, batch, state_dir, batch_id))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_arrival_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per snapshot day so far: listings in time and late listings."""
    return _totals(spark, state_dir).drop("latest_day")


def read_closed_days(spark: SparkSession, state_dir: str) -> DataFrame:
    """The published days, each with its count at the time it closed."""
    return _read_log(spark, state_dir, "closed", _CLOSED)


ARRIVAL_COUNTS_SQL = """
SELECT CAST(listed_at AS DATE) AS day,
       count(*) FILTER (received_at < CAST(listed_at AS DATE) + INTERVAL 3 DAY) AS listings,
       count(*) FILTER (received_at >= CAST(listed_at AS DATE) + INTERVAL 3 DAY) AS late_listings
FROM track_listings GROUP BY ALL"""
