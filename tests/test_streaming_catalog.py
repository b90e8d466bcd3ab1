"""The streamed catalog, batch by batch, against the unique catalog of all rows so far."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.oracle import spark_rows
from tunelens.operators.dedup import merged_rows, unique_catalog
from tunelens.schema import CATALOG_SCHEMA
from tunelens.sources import tables
from tunelens.streaming import catalog_state


def _same(a, b) -> bool:
    return sorted(spark_rows(a)[1], key=repr) == sorted(spark_rows(b)[1], key=repr)


def test_batches_replays_and_folds(spark, odd, scratch_dir, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    listings = spark.read.parquet(f"{odd}/track_listings.parquet").withColumn(
        "_part", F.pmod(F.xxhash64("received_at", "track_name"), F.lit(5)))
    for i in range(5):
        batch = listings.where(F.col("_part") == i)
        catalog_state.merge_batch(spark, batch, scratch_dir, i)
        catalog_state.merge_batch(spark, batch, scratch_dir, i)
    want = unique_catalog(listings)
    assert _same(catalog_state.read_catalog(spark, scratch_dir), want)
    counts = want.groupBy("genre").agg(
        F.count(F.lit(1)).alias("track_count"), F.count("popularity").alias("scored_count"),
        F.avg("popularity").alias("avg_popularity"))
    assert _same(catalog_state.read_genre_counts(spark, scratch_dir), counts)
    # The newest group holds the fold of batches 0 to 3 and batch 4.
    assert len(tables.live_batch_dirs(spark, f"{scratch_dir}/catalog")) == 2


def test_counts_need_only_genre_and_score_of_the_catalog(spark, odd, scratch_dir, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    listings = spark.read.parquet(f"{odd}/track_listings.parquet")
    part = F.pmod(F.xxhash64("received_at", "track_name"), F.lit(3))
    for i in range(3):
        catalog_state.merge_batch(spark, listings.where(part == i), scratch_dir, i, catalog_state.COUNTED)
    counts = unique_catalog(listings).groupBy("genre").agg(
        F.count(F.lit(1)).alias("track_count"), F.count("popularity").alias("scored_count"),
        F.avg("popularity").alias("avg_popularity"))
    assert _same(catalog_state.read_genre_counts(spark, scratch_dir), counts)
    for folder in tables.live_batch_dirs(spark, f"{scratch_dir}/catalog"):
        assert not {"artist_name", "tempo"} & set(spark.read.parquet(folder).columns)


def test_merging_needs_only_genre_and_score_of_stored_rows(spark):
    stored = spark.createDataFrame(
        [("a", "Pop", 50), ("b", "Pop", 50), (None, "Pop", None), ("d", "Pop", 1)],
        "track_id string, genre string, popularity int")
    new = [("a", "Jazz", 1), ("b", "Rock", 90), ("c", "Rock", 3), (None, "Pop", None)]
    arrivals = spark.createDataFrame(
        [tuple({"track_id": i, "genre": g, "popularity": p}.get(f) for f in CATALOG_SCHEMA.names)
         for i, g, p in new], CATALOG_SCHEMA)
    found = merged_rows(stored, arrivals).select(
        "track_id", "genre", "popularity", "had_old", "old_genre", "old_popularity").collect()
    assert {tuple(r) for r in found} == {
        ("a", "Jazz", 1, True, "Pop", 50), ("c", "Rock", 3, False, None, None),
        (None, "Pop", None, True, "Pop", None)}
