"""Artists whose name is written in several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions import has_text
from tunelens.sources.tables import output_dir, write_table


def similar_names(listings: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of names (``a`` < ``b``) that share a track and differ by at most ``edits`` characters.

    Upper and lower case count as equal.  Names of a track are only compared
    if their lengths allow it.
    """
    names = listings.where(F.col("track_id") != "").select("track_id", F.col("artist_name").alias("name")).distinct()
    size = F.length(F.lower("name"))
    a = names.select("track_id", F.col("name").alias("a"), F.explode(F.sequence(size - edits, size + edits)).alias("size"))
    b = names.select("track_id", F.col("name").alias("b"), size.alias("size"))
    return a.join(b, ["track_id", "size"]).where("a < b").select("a", "b").distinct().where(
        F.levenshtein(F.lower("a"), F.lower("b"), edits) >= 0)


def linked_groups(links: DataFrame) -> DataFrame:
    """The group of every ``name`` in ``links`` (``a``, ``b``): the smallest name it is linked to, directly or not.

    A name takes over the smallest group among its neighbours and then that
    group's own, so groups spread in leaps.  Every round is stored in the shared folder.
    """
    spark = links.sparkSession
    root, step = output_dir(spark, "name_groups"), 0

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    both = stored(links.select("a", "b").unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a"))), "links")
    groups = stored(both.groupBy(F.col("a").alias("name")).agg(
        F.least(F.min("b"), F.col("name")).alias("group")), "groups-0")
    while True:
        step += 1
        near = both.join(groups.select(F.col("name").alias("b"), "group"), "b").groupBy(
            F.col("a").alias("name")).agg(F.min("group").alias("near"))
        leap = groups.select(F.col("name").alias("near"), F.col("group").alias("leap"))
        moved = stored(
            groups.join(near, "name").withColumn("near", F.least("near", "group")).join(leap, "near").select(
                "name", F.least("near", "leap").alias("group"), F.col("group").alias("old")), f"groups-{step}")
        groups = moved.select("name", "group")
        if moved.where("group < old").isEmpty():
            return groups


def artist_name_variants(listings: DataFrame, edits: int = 2) -> DataFrame:
    """Every artist name as written, its listings and the main name of its artist.

    Names are variants of each other if some track is listed under both and
    they differ by at most ``edits`` characters, or if others link them so.
    The main name is the one with the most listings, ties by name.  Rows
    without a name are left out; rows without a track id count but link nothing.
    """
    named = listings.where(has_text("artist_name"))
    counts = named.groupBy("artist_name").agg(F.count(F.lit(1)).alias("listings"))
    groups = linked_groups(similar_names(named, edits))
    grouped = groups.join(counts, F.col("name") == F.col("artist_name"))
    order = Window.partitionBy("group").orderBy(F.desc("listings"), "name")
    mains = grouped.select("name", F.first("name").over(order).alias("main_name"))
    return counts.join(mains, F.col("artist_name") == F.col("name"), "left").select(
        "artist_name", "listings", F.coalesce("main_name", "artist_name").alias("main_name"))
