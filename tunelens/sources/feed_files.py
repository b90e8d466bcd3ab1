"""CSV files as numbered lines, read in splits so that many tasks share a large file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader


def split_lines(reader: DataFrameReader | DataStreamReader, path: str,
                name: Column | None = None) -> DataFrame:
    """``(feed_file, split_start, line)`` rows of the text files under ``path``.

    Only ``\\n`` ends a line.  ``name`` makes the feed file's name from
    ``_metadata``; by default it is the whole path.
    """
    lines = reader.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return lines.select(
        (F.col("_metadata.file_path") if name is None else name).alias("feed_file"),
        F.col("_metadata.file_block_start").alias("split_start"), F.col("value").alias("line"))


def numbered(lines: DataFrame) -> DataFrame:
    """``(feed_file, line_no, line)`` from the rows of ``split_lines``, unshuffled.

    A task reads each split from start to end, so ids rise by one from line to
    line of a split; the lines of all splits before it make up the rest.
    """
    placed = lines.withColumn("_id", F.monotonically_increasing_id())
    earlier = Window.partitionBy("feed_file").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = placed.groupBy("feed_file", "split_start").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"),
    ).select("feed_file", "split_start",
             (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1)
             .alias("_shift"))
    return placed.join(splits, ["feed_file", "split_start"]).select(
        "feed_file", (F.col("_id") + F.col("_shift")).alias("line_no"), "line")
