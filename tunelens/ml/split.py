"""Reproducible train/test split.

A row's side comes from a 64-bit hash of the seed and its track id, so it does
not depend on partitioning or row order, and all listings of a track are on the
same side: none is tested on what was learned from its copies.  Rows without an
id are placed by all of their columns.  (``randomSplit`` samples per partition
and changes with the partitioning.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS = 1_000_000


def split_sides(df: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``side``: 'test' for about ``test_share`` of the tracks, else 'train'."""
    track = F.when(F.col("track_id") != "", F.xxhash64(F.lit(seed), "track_id"))
    row = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    bucket = F.pmod(F.coalesce(track, row), F.lit(_BUCKETS))
    return df.withColumn(
        "side", F.when(bucket < F.lit(int(round(test_share * _BUCKETS))), F.lit("test"))
        .otherwise(F.lit("train")))


def side_sizes(split: DataFrame) -> DataFrame:
    """Rows and share of each side."""
    sizes = split.groupBy("side").agg(F.count(F.lit(1)).alias("rows"))
    return sizes.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))
