"""Jobs over delivered CSV feed files held as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.sources import feed
from tunelens.sources.tables import FEED_LINES, output_dir, read_table, write_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_LINES)


def feed_csv_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every feed file with the fixed schema and store the typed rows."""
    path = output_dir(spark, "feed_catalog", out_dir)
    write_table(feed.load_feed(_lines(spark, tables_dir)), path)
    return spark.read.parquet(path)


def feed_csv_load_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse feed lines with Spark's default CSV quoting and the fixed schema."""
    return feed.load_feed_strict(_lines(spark, tables_dir))


def feed_csv_load_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse feed lines with header names and inferred column types."""
    return feed.load_feed_inferred(_lines(spark, tables_dir))


def feed_quarantine(spark: SparkSession, tables_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """Store the quarantined feed records and a count of records per reason."""
    root = output_dir(spark, "feed_quarantine", out_dir)
    write_table(feed.quarantine_feed(_lines(spark, tables_dir)), f"{root}/records")
    stored = spark.read.parquet(f"{root}/records")
    write_table(stored.groupBy("reason").agg(F.count(F.lit(1)).alias("records")),
                f"{root}/by_reason")
    return stored


def feed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: lines, blank lines, records, repeated headers, quarantined, clean."""
    return feed.audit_feed(_lines(spark, tables_dir))
