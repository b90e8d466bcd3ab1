"""Catalog changes, folded genres and artist reports on rows made up for the tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tunelens.operators import dedup, momentum, quality, segments
from tunelens.plans import catalog
from tunelens.schema import CATALOG_COLUMNS, CATALOG_SCHEMA


def listings(spark, rows):
    """(track_id, genre, popularity, artist, day received) as full listings."""
    df = spark.createDataFrame(
        rows, "track_id string, genre string, popularity int, artist_name string, day int")
    given = set(df.columns)
    return df.select(*[
        F.col(f.name) if f.name in given else F.lit(None).cast(f.dataType).alias(f.name)
        for f in CATALOG_SCHEMA.fields], F.make_timestamp(
            F.lit(2026), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")).alias("received_at"))


def day(n):
    return datetime.datetime(2026, 1, n, tzinfo=datetime.timezone.utc)


def test_changes_between_two_times(spark):
    rows = [("same", "Pop", 5, "A", 1), ("same", "Rap", 9, "A", 3),  # listed again without effect
            ("moved", "Rap", 5, "B", 1), ("moved", "Pop", 4, "B", 3), ("new", "Pop", 1, "C", 3),
            ("later", "Pop", 1, "C", 9), (None, "Pop", 1, "D", 1), (None, "Pop", 7, "D", 3)]
    df = listings(spark, rows)
    found = dedup.catalog_changes(df, day(2), day(4))
    assert {(r.track_id, r.change, r.genre, r.popularity) for r in found.collect()} == {
        ("moved", "changed", "Pop", 4), ("new", "added", "Pop", 1), (None, "changed", "Pop", 7)}
    assert dedup.catalog_changes(df, day(4), day(4)).count() == 0


def test_changes_lead_from_one_catalog_to_the_next(spark, odd):
    end = datetime.datetime(2026, 7, 1, tzinfo=datetime.timezone.utc)
    old, new = catalog.catalog_as_of(spark, odd), catalog.catalog_as_of(spark, odd, end)
    changes = catalog.catalog_changes(spark, odd)
    ids = changes.select(F.col("track_id").alias("_id"))
    kept = old.join(ids, F.col("track_id").eqNullSafe(F.col("_id")), "left_anti")
    result = kept.unionByName(changes.select(*CATALOG_COLUMNS))
    assert result.exceptAll(new).count() == 0 and new.exceptAll(result).count() == 0


def test_genres_take_their_most_listed_spelling(spark):
    rows = [(str(i), g, 1, "A", 1) for i, g in enumerate(
        ["Pop", "Pop", "pop", "Pop ", "Kids’ Songs", "Kids' Songs", " ", "", None])]
    df = listings(spark, rows)
    once = quality.with_usual_genres(df)
    assert {r.track_id: r.genre for r in once.collect()} == {
        "0": "Pop", "1": "Pop", "2": "Pop", "3": "Pop", "4": "Kids' Songs", "5": "Kids' Songs",
        "6": "", "7": "", "8": None}
    assert quality.with_usual_genres(once).select("track_id", "genre").exceptAll(
        once.select("track_id", "genre")).count() == 0


def test_emerging_artists_need_the_p75_of_their_genre(spark):
    rows = [("1", "Pop", 70, "A", 1), ("2", "Pop", 71, " A ", 1), ("3", "Pop", 69, "B", 1),
            ("4", "Jazz", 30, "B", 1), ("5", "Jazz", 29, "C", 1), ("6", "Folk", 99, "D", 1)]
    cuts = spark.createDataFrame([("Pop", 70, 80), ("Jazz", 30, 40)], "genre string, p75 int, p90 int")
    found = segments.emerging_artists_by_threshold(listings(spark, rows), cuts)
    assert sorted(map(tuple, found.collect())) == [("A", "Pop", 2, 70.5, 71), ("B", "Jazz", 1, 30.0, 30)]
    same = spark.createDataFrame([("Pop", 60, 80), ("Rap", 60, 80)], "genre string, p75 int, p90 int")
    df = listings(spark, rows)
    assert segments.emerging_artists_by_threshold(df, same).collect() == segments.emerging_artists(df).collect()


def test_artist_momentum_counts_each_report_once(spark):
    u = listings(spark, [("1", "Pop", 1, "A", 1), ("2", "Pop", 1, "A ", 1), ("3", "Pop", 1, "B", 1),
                         ("4", "Pop", 1, " ", 1), ("5", "Pop", 1, "C", 1)])
    month = lambda m: datetime.date(2026, m, 1)
    old = datetime.date(2020, 5, 5)
    plays = spark.createDataFrame([
        ("1", month(6), old, 10), ("1", month(6), old, 10), ("1", month(4), None, 5), ("1", month(3), old, 5),
        ("2", month(1), month(1), 5), ("3", month(5), None, None), ("4", month(6), old, 9), ("9", month(6), old, 9),
    ], "track_id string, month date, released_on date, plays long")
    found = {r.artist_name: tuple(r)[1:] for r in momentum.artist_momentum(u, plays).collect()}
    assert found == {"A": (2, old, 15, 10, pytest.approx(1.5)), "B": (1, None, 0, 0, None)}
