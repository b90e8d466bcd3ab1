"""Catalog refresh and the models per genre."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tunelens.operators.dedup import unique_catalog
from tunelens.plans import catalog, regression
from tunelens.schema import CATALOG_COLUMNS
from tunelens.sources import feed


def test_refresh_counts_tracks_before_and_after(spark, odd, scratch_dir):
    got = catalog.catalog_refresh(spark, odd, scratch_dir)
    held = spark.read.parquet(f"{odd}/track_listings.parquet").select(*CATALOG_COLUMNS)
    lines = spark.read.parquet(f"{odd}/feed_lines.parquet")
    assert (feed.load_sound_feed(lines).count() + feed.quarantine_feed(lines).count()
            == feed.load_feed(lines).count())
    new = feed.load_sound_feed(lines).drop("feed_file")
    sums = got.agg(F.sum("tracks_before"), F.sum("tracks_after")).first()
    assert sums[0] == held.select("track_id").distinct().count()
    assert sums[1] == held.union(new).select("track_id").distinct().count()
    after = {r["genre"]: r["m"] for r in unique_catalog(held.union(new)).groupBy("genre").agg(
        F.avg("popularity").alias("m")).collect()}
    for r in got.collect():
        assert r["avg_popularity_after"] == after.get(r["genre"])


def test_refreshed_listings_serve_the_next_jobs(spark, odd, scratch_dir):
    held = spark.read.parquet(f"{odd}/track_listings.parquet")
    arrival = dt.datetime(2027, 1, 1, 12, tzinfo=dt.timezone.utc)
    catalog.catalog_refresh(spark, odd, scratch_dir, arrival)
    stored = spark.read.parquet(f"{scratch_dir}/catalog_refresh/run-*/listings")
    assert stored.dtypes == held.dtypes
    new = stored.where(F.col("received_at") == F.lit(arrival))
    assert new.count() == stored.count() - held.count() > 0
    assert new.where(F.date_format("listed_at", "yyyy-MM-dd HH:mm") != F.concat(
        F.regexp_extract("feed_file", "[0-9]+-[0-9]+-[0-9]+", 0), F.lit(" 00:00"))).isEmpty()
    # Without what arrived later, the catalog is the one held before.
    before = unique_catalog(stored.where(F.col("received_at") < F.lit(arrival)))
    assert before.exceptAll(unique_catalog(held)).isEmpty() and before.count() == unique_catalog(held).count()


def test_models_by_genre(spark, scratch_dir):
    # Made-up tracks: popularity follows energy in Pop; Ska has one row, Dub none.
    rows = spark.range(400).select(
        F.when(F.col("id") == 0, "Ska").otherwise("Pop").alias("genre"),
        F.lit("a").alias("artist_name"), F.lit("t").alias("track_name"),
        F.col("id").cast("string").alias("track_id"),
        (F.col("id") % 100).cast("int").alias("popularity"),
        *[F.lit("C" if c == "key" else "x").alias(c) if c in ("key", "mode", "time_signature")
          else F.lit(1000).alias(c) if c == "duration_ms"
          else ((F.col("id") % 100) / 100 if c == "energy" else F.lit(0.5)).alias(c)
          for c in CATALOG_COLUMNS[5:]])
    rows.write.parquet(f"{scratch_dir}/track_listings.parquet")
    spark.createDataFrame([("Pop", 1, 2), ("Ska", 1, 2), ("Dub", 1, 2)], "genre string, p75 int, p90 int"
                          ).write.parquet(f"{scratch_dir}/genre_thresholds.parquet")
    got = {r["genre"]: r for r in regression.popularity_model_by_genre(
        spark, scratch_dir, scratch_dir).collect()}
    assert got["Pop"]["row_count"] == 399 and got["Pop"]["r2"] > 0.99
    assert (got["Ska"]["row_count"], got["Ska"]["rmse"]) == (1, None)
    assert (got["Dub"]["row_count"], got["Dub"]["test_rows"], got["Dub"]["r2"]) == (0, 0, None)
