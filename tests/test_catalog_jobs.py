"""Storing, exporting and checking jobs over the unique catalog."""

from __future__ import annotations

import datetime
import glob
import os

from tests.oracle import assert_same, duck, spark_rows
from tunelens.ml.training import LABEL_SUMMARY_SQL, TRAINING_TABLE_SQL
from tunelens.operators import cohorts, quality
from tunelens.operators.dedup import CATALOG_DEDUP_SQL, unique_catalog
from tunelens.plans import analyses, catalog
from pyspark.sql import functions as F

from tunelens.schema import CATALOG_SCHEMA
from tunelens.sources.tables import output_dir


def test_dedup_stores_table_and_counts(spark, odd, scratch_dir):
    stored = catalog.catalog_dedup(spark, odd, scratch_dir)
    assert_same(stored, duck(odd, CATALOG_DEDUP_SQL))
    [run] = glob.glob(f"{scratch_dir}/unique_catalog/run-*")
    counts = {r["stage"]: r["row_count"]
              for r in spark.read.parquet(f"{run}/counts").collect()}
    raw = spark.read.parquet(f"{odd}/track_listings.parquet")
    assert counts == {"raw": raw.count(), "unique": stored.count()}


def test_dedup_is_idempotent_and_order_free(spark, odd):
    raw = spark.read.parquet(f"{odd}/track_listings.parquet")
    once = unique_catalog(raw)
    twice = unique_catalog(once)
    shuffled = unique_catalog(raw.repartition(13).orderBy(raw.received_at.desc()))
    a = sorted(spark_rows(once)[1], key=repr)
    assert a == sorted(spark_rows(twice)[1], key=repr)
    assert a == sorted(spark_rows(shuffled)[1], key=repr)
    assert once.count() == raw.select("track_id").distinct().count()


def test_pruned_dedup_agrees_with_full(spark, odd):
    raw = spark.read.parquet(f"{odd}/track_listings.parquet")
    full = unique_catalog(raw)
    for cols in (["genre", "popularity"], ["genre", "popularity", "artist_name"],
                 ["genre", "popularity", "key"]):
        pruned = unique_catalog(raw, cols)
        want = full.select(*pruned.columns)
        assert pruned.exceptAll(want).count() == 0 and want.exceptAll(pruned).count() == 0


def test_dedup_edge_rows(spark):
    # Made-up listings: one id under Pop and Dance, one under NULL and Pop,
    # two NULL ids, a tie on genre broken by popularity.
    rows = [
        ("Pop", "a", "t", "x1", 50), ("Dance", "a", "t", "x1", 10),
        (None, "b", "t", "x2", 5), ("Pop", "b", "t", "x2", 90),
        ("Rock", "c", "t", None, 1), ("Jazz", "d", "t", None, 2),
        ("Rap", "e", "t", "x3", None), ("Rap", "e", "t", "x3", 3),
        ("Rap", "e", "t", "", 4),
    ]
    raw = spark.createDataFrame(rows, "genre string, artist_name string, track_name string,"
                                " track_id string, popularity int")
    for f in CATALOG_SCHEMA.fields[5:]:
        raw = raw.withColumn(f.name, F.lit(None).cast(f.dataType))
    got = {r["track_id"]: (r["genre"], r["popularity"]) for r in unique_catalog(raw).collect()}
    assert got == {"x1": ("Dance", 10), "x2": (None, 5), None: ("Jazz", 2), "x3": ("Rap", 3),
                   "": ("Rap", 4)}


def test_as_of_rebuild(spark, odd):
    latest = spark.read.parquet(f"{odd}/track_listings.parquet").agg({"received_at": "max"})
    end = latest.collect()[0][0]
    assert_same(catalog.catalog_as_of(spark, odd, end), duck(odd, CATALOG_DEDUP_SQL))
    cutoff = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    sql = CATALOG_DEDUP_SQL.replace(
        "FROM track_listings", "FROM track_listings WHERE received_at <= "
        "TIMESTAMPTZ '2026-03-01 00:00:00+00'")
    assert_same(catalog.catalog_as_of(spark, odd, cutoff), duck(odd, sql))


def test_export_by_genre_round_trips(spark, odd, scratch_dir):
    u = analyses.unique(spark, odd)
    back = catalog.catalog_export_by_genre(spark, odd, scratch_dir)
    a = sorted(spark_rows(u)[1], key=repr)
    assert a == sorted(spark_rows(back)[1], key=repr)
    genres = [r[0] for r in u.select("genre").distinct().collect()]
    [run] = glob.glob(f"{scratch_dir}/catalog_by_genre/run-*")
    for g in [g for g in genres if g is not None][:5] + [""]:
        one = catalog.read_genre_export(spark, run, g)
        assert one.count() == u.where(u.genre == g).count()
    assert os.path.isdir(f"{run}/genre=__HIVE_DEFAULT_PARTITION__")
    assert len(glob.glob(f"{run}/genre=Pop/*.parquet")) == 1


def test_newest_complete_export_replaces_the_one_before(spark, odd, scratch_dir):
    base = f"{scratch_dir}/catalog_by_genre"
    catalog.catalog_export_by_genre(spark, odd, scratch_dir)
    few = analyses.unique(spark, odd).where("genre = 'Pop'")
    catalog.export_by_genre(few, output_dir(spark, "catalog_by_genre", scratch_dir))
    # An export that never finished has no _SUCCESS marker.
    os.makedirs(f"{output_dir(spark, 'catalog_by_genre', scratch_dir)}/genre=Rap")
    got = catalog.read_genre_export(spark, base)
    assert sorted(spark_rows(got)[1], key=repr) == sorted(spark_rows(few)[1], key=repr)


def test_csv_round_trip(spark, odd, scratch_dir):
    u = analyses.unique(spark, odd)
    back = catalog.catalog_csv_roundtrip(spark, odd, scratch_dir)
    want = u.select(*[F.nullif(F.col(c), F.lit("")).alias(c)
                      if dict(u.dtypes)[c] == "string" else F.col(c) for c in u.columns])
    assert sorted(spark_rows(back)[1], key=repr) == sorted(spark_rows(want)[1], key=repr)


def test_listing_quarantine(spark, odd, scratch_dir):
    failed = catalog.listing_quarantine(spark, odd, scratch_dir)
    assert_same(failed, duck(odd, quality.LISTING_QUARANTINE_SQL))
    [run] = glob.glob(f"{scratch_dir}/listing_quarantine/run-*")
    clean = spark.read.parquet(f"{run}/clean")
    raw = spark.read.parquet(f"{odd}/track_listings.parquet")
    assert clean.count() + failed.count() == raw.count()
    assert clean.unionByName(failed.drop("reason")).exceptAll(raw).count() == 0


def test_multi_genre_tracks(spark, odd):
    assert_same(catalog.multi_genre_tracks(spark, odd), duck(odd, quality.MULTI_GENRE_TRACKS_SQL))


def test_counts_and_training_rows(spark, odd):
    assert_same(catalog.genre_counts(spark, odd), duck(odd, quality.GENRE_COUNTS_SQL))
    assert_same(catalog.ml_training_table(spark, odd), duck(odd, TRAINING_TABLE_SQL))
    assert_same(catalog.label_summary(spark, odd), duck(odd, LABEL_SUMMARY_SQL))
    assert_same(catalog.stage_row_counts(spark, odd),
                duck(odd, quality.stage_row_counts_sql(TRAINING_TABLE_SQL)))


def test_track_cohort_labels(spark, odd, scratch_dir):
    assert_same(catalog.track_cohort_labels(spark, odd, scratch_dir),
                duck(odd, cohorts.TRACK_COHORT_LABELS_SQL))


def test_genre_spelling_variants(spark, odd):
    got = catalog.genre_spelling_variants(spark, odd)
    assert_same(got, duck(odd, quality.GENRE_SPELLING_VARIANTS_SQL))
    rows = got.collect()
    for norm in {r["normalized"] for r in rows}:
        mine = [r for r in rows if r["normalized"] == norm]
        assert sum(r["is_main"] for r in mine) == 1 and len(mine) == mine[0]["spellings"]


def test_feed_delivery_lag(spark, odd):
    assert_same(catalog.feed_delivery_lag(spark, odd), duck(odd, quality.FEED_DELIVERY_LAG_SQL))


def test_csv_file_read_modes(spark, sf001, scratch_dir):
    from tunelens.sources.csv_files import read_catalog_csv, write_catalog_csv
    u = analyses.unique(spark, sf001)
    path = f"{scratch_dir}/csv"
    write_catalog_csv(u, path)
    quoted = read_catalog_csv(spark, path, "quoted")
    assert quoted.count() == u.count()
    strict = read_catalog_csv(spark, path, "strict")
    assert strict.columns == u.columns and strict.count() >= u.count()
    inferred = read_catalog_csv(spark, path, "inferred")
    assert inferred.columns == u.columns
    assert dict(inferred.dtypes)["danceability"] == "double"


def test_one_csv_file_is_shared_by_tasks(spark, scratch_dir):
    # Made-up titles with quotes, line breaks and commas, at every place a split may cut.
    from tunelens.sources.csv_files import read_catalog_csv, write_catalog_csv
    titles = ['7" single', 'two\nlines', 'a\r\nb', '"', ' , ', 'plain', '\n\n', None]
    rows = [("Pop", None, titles[i % 8], f"t{i}") + (None,) * 13 + (i / 7,) for i in range(3000)]
    catalog_rows = spark.createDataFrame(rows, CATALOG_SCHEMA).coalesce(1)
    write_catalog_csv(catalog_rows, f"{scratch_dir}/csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9973")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert spark.read.text(f"{scratch_dir}/csv").rdd.getNumPartitions() > 5
        got = spark_rows(read_catalog_csv(spark, f"{scratch_dir}/csv"))[1]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(got, key=repr) == sorted(spark_rows(catalog_rows)[1], key=repr)


def test_feed_line_modes(spark, sf001):
    from tunelens.sources import feed
    lines = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    strict = feed.load_feed_strict(lines)
    physical = feed.physical_records(lines).count()
    assert strict.count() == physical
    inferred = feed.load_feed_inferred(lines)
    assert inferred.columns == CATALOG_SCHEMA.names
    assert inferred.count() == physical


def test_genre_restricted_dedup_equals_filtered_dedup(spark, odd):
    raw = spark.read.parquet(f"{odd}/track_listings.parquet")
    full = unique_catalog(raw)
    for genres, cols in ((["Pop", "Rap"], None), (["R&B"], ["genre", "popularity"]),
                         (["Dance", "pop", " "], ["genre", "popularity", "key"]),
                         (["No such genre"], None)):
        got = unique_catalog(raw, cols, genres)
        want = full.where(F.col("genre").isin(genres)).select(*got.columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
