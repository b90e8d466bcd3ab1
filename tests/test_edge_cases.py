"""Boundaries, NULLs and ties on small catalogs built by the tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tunelens.functions import mean_double, rounded_mean
from tunelens.ml import encoding, models
from tunelens.ml.training import training_table
from tunelens.operators import cohorts, segments, similarity
from tunelens.schema import CATALOG_SCHEMA

BASE = {
    "artist_name": "A", "track_name": "T", "acousticness": 0.5, "danceability": 0.5,
    "duration_ms": 200000, "energy": 0.5, "instrumentalness": 0.0, "key": "C",
    "liveness": 0.1, "loudness": -5.0, "mode": "Major", "speechiness": 0.05, "tempo": 120.0,
    "time_signature": "4/4", "valence": 0.5,
}


def catalog(spark, rows):
    """A unique catalog from dicts holding at least genre and popularity."""
    full = []
    for i, r in enumerate(rows):
        row = {**BASE, "track_id": f"id{i:05d}", **r}
        full.append(tuple(row[f.name] for f in CATALOG_SCHEMA.fields))
    return spark.createDataFrame(full, CATALOG_SCHEMA)


def test_market_gates(spark):
    rows = ([{"genre": "A", "popularity": 50}] * 99 + [{"genre": "B", "popularity": 50}] * 100
            + [{"genre": "C", "popularity": 30}] * 150 + [{"genre": "D", "popularity": 40}] * 400)
    got = {r["genre"]: r for r in segments.market_opportunity(catalog(spark, rows)).collect()}
    # B and D qualify (A is too small, C's mean is not above 30); B is below the mean count.
    assert set(got) == {"B"}
    assert got["B"]["opportunity_score"] == pytest.approx(round(50 * (1 - 100 / 500), 2))
    equal = [{"genre": g, "popularity": 50} for g in ("E", "F") for _ in range(100)]
    assert segments.market_opportunity(catalog(spark, equal)).count() == 0


def test_top_items_gates_and_merge(spark):
    rows = ([{"genre": "Pop", "popularity": 40}] * 498
            + [{"genre": "Pop", "popularity": 80, "track_name": "Hit", "artist_name": "X"},
               {"genre": "Pop", "popularity": 90, "track_name": "Hit ", "artist_name": " X"}]
            + [{"genre": "Rock", "popularity": 40}] * 499
            + [{"genre": "Rap", "popularity": 35}] * 600)
    got = segments.top_items_vs_segment(catalog(spark, rows)).collect()
    assert {r["genre"] for r in got} == {"Pop"}
    best = got[0]
    assert (best["track_name"], best["artist_name"], best["track_popularity"]) == ("Hit", "X", 85.0)


def test_percentiles_and_empty_segment(spark):
    rows = [{"genre": "Pop", "popularity": p} for p in range(1, 11)]
    got = segments.segment_percentiles(catalog(spark, rows)).collect()
    assert [(r["P50"], r["P75"], r["P90"], r["track_count"]) for r in got] == [(5, 8, 9, 10)]
    single = segments.single_segment_percentiles(catalog(spark, rows)).collect()
    assert [tuple(r) for r in single] == [("R&B", None, None, None, 0)]
    exact = segments.derived_thresholds(catalog(spark, rows)).collect()
    assert [(r["p75"], r["p90"]) for r in exact] == [(8, 9)]


def test_missing_cohort_gives_null_contrast(spark):
    rows = [{"genre": "Pop", "popularity": 10}, {"genre": "Pop", "popularity": 20}]
    got = cohorts.hit_contrast(catalog(spark, rows)).collect()
    assert len(got) == 1 and all(v is None for k, v in got[0].asDict().items() if k != "genre")


def test_mood_boundary(spark):
    rows = [{"genre": "Pop", "popularity": 50, "energy": 0.5, "valence": 0.5},
            {"genre": "Pop", "popularity": 50, "energy": 0.4999, "valence": 0.5},
            {"genre": "Pop", "popularity": 50, "energy": float("nan"), "valence": 0.5}]
    got = {r["mood"]: r["track_count"] for r in cohorts.mood_quadrants(catalog(spark, rows)).collect()}
    assert got == {"HAPPY-ENERGETIC": 1, "CHILL-HAPPY": 1}


def test_emerging_gates(spark):
    rows = ([{"genre": "Pop", "popularity": 99, "artist_name": "Six"}] * 6
            + [{"genre": "Pop", "popularity": 60, "artist_name": "Five"}] * 5
            + [{"genre": "Pop", "popularity": 59, "artist_name": "Low"}])
    got = segments.emerging_artists(catalog(spark, rows)).collect()
    assert [(r["artist_name"], r["track_count"]) for r in got] == [("Five", 5)]


def test_near_hit_bands(spark):
    rows = [{"genre": "Pop", "popularity": p} for p in (71, 72, 76, 77)]
    got = {r["hit_status"]: r["track_count"]
           for r in cohorts.near_hit_profile(catalog(spark, rows)).collect()}
    assert got == {"Almost Hit": 2, "Real Hit": 1}


def test_sleeper_bounds_and_zero_center(spark):
    rows = [{"genre": "R&B", "popularity": p, "energy": 0.2 + p / 100} for p in (48, 49, 53, 54)]
    got = similarity.sleeper_tracks(catalog(spark, rows)).collect()
    assert [r["popularity"] for r in got] == [48]
    zero = [{"genre": "R&B", "popularity": 60, "energy": 0.0},
            {"genre": "R&B", "popularity": 10}]
    assert similarity.sleeper_tracks(catalog(spark, zero)).count() == 0
    assert similarity.sleeper_tracks(catalog(spark, [{"genre": "R&B", "popularity": 1}])).count() == 0


def test_hit_rate_denominator(spark):
    rows = ([{"genre": "Pop", "popularity": 80}] * 3 + [{"genre": "Pop", "popularity": None}] * 10
            + [{"genre": "Pop", "popularity": 10}] * 17
            + [{"genre": "Pop", "popularity": 80, "key": "D"}] * 29)
    got = cohorts.hit_rate_by_key(catalog(spark, rows)).collect()
    assert [(r["key"], r["total_tracks"], r["hit_rate"]) for r in got] == [("C", 30, 10.0)]


def test_unseen_category_uses_extra_slot(spark):
    train = catalog(spark, [{"genre": "Pop", "popularity": 50 + i % 7, "key": "C"}
                            for i in range(40)]).withColumn("duration_s", F.lit(200.0))
    test = catalog(spark, [{"genre": "Pop", "popularity": 50, "key": "Z"}]).withColumn(
        "duration_s", F.lit(200.0))
    train, test = (training_table(df.drop("duration_s")) for df in (train, test))
    enc = encoding.fit_encoding(train, scale=False)
    names = encoding.slot_names(enc)
    vec = encoding.as_array(enc.transform(test), "raw_features").collect()[0]["raw_features"]
    assert vec[names.index("key=(unseen)")] == 1.0
    scaled = encoding.fit_encoding(train)
    pred = models.predict(models.fit_elastic_net(scaled.transform(train)), scaled.transform(test))
    value = pred.collect()[0]["prediction"]
    assert value is not None and not math.isnan(value)


def test_threshold_tables_of_any_size_give_the_same_rows(spark, odd):
    from tunelens.plans import analyses
    rows = [("Pop", 67, 75), ("Rap", 64, 72)]
    # Made-up genres fill the larger table.
    more = rows + [(f"Filler {i}", 10, 20) for i in range(5000)]
    found = []
    for table in (rows, more):
        cuts = spark.createDataFrame(table, "genre string, p75 int, p90 int")
        found.append(cohorts.cohort_feature_means(
            analyses.unique(spark, odd, analyses.FEATURES, cuts), cuts))
    literal = cohorts.cohort_feature_means(
        analyses.unique(spark, odd), {"Pop": (67, 75), "Rap": (64, 72)})
    for one in found:
        assert one.exceptAll(literal).count() == 0 and literal.exceptAll(one).count() == 0


def test_means_keep_infinite_and_very_large_values(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", float("inf")), ("b", 1e30), ("b", 3e30), ("b", float("nan")), ("c", 1.005),
         ("c", None), ("d", None)], "g string, x double")
    found = {r["g"]: r[1:] for r in df.groupBy("g").agg(
        mean_double("x"), rounded_mean("x", 2)).collect()}
    assert found == {"a": (float("inf"),) * 2, "b": (2e30, 2e30), "c": (1.005, 1.01), "d": (None, None)}


def test_means_of_huge_values_do_not_fail(spark):
    rows = [(g, v) for g, values in {"a": [1e16, 1e16], "b": [1e17, 3e17], "c": [9e19, 9e19], "d": [0.1, 0.3]}.items()
            for v in values]
    got = spark.createDataFrame(rows, "g string, v double").groupBy("g").agg(
        mean_double("v").alias("mean"), rounded_mean("v", 2).alias("rounded")).collect()
    assert {r.g: (r["mean"], r.rounded) for r in got} == {
        "a": (1e16, 1e16), "b": (2e17, 2e17), "c": (9e19, 9e19), "d": (0.2, 0.2)}
