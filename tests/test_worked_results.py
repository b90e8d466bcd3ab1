"""Analyses of small made-up catalogs, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.test_edge_cases import BASE, catalog
from tunelens.operators import cohorts, quality, segments, similarity
from tunelens.schema import CATALOG_COLUMNS

CUTS = "genre string, p75 int, p90 int"


def _rows(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_artist_summary(spark):
    u = catalog(spark, [
        {"genre": "Pop", "popularity": 10, "artist_name": " Ann"},
        {"genre": "Rap", "popularity": 21, "artist_name": "Ann "},
        {"genre": None, "popularity": None, "artist_name": "Ann"},
        {"genre": "Pop", "popularity": None, "artist_name": "ann"},
        {"genre": "Pop", "popularity": 99, "artist_name": "  "},
        {"genre": "Pop", "popularity": 99, "artist_name": None}])
    assert _rows(segments.artist_summary(u)) == {("Ann", 3, 2, 2, 15.5, 21), ("ann", 1, 0, 1, None, None)}


def test_genre_score_stats(spark):
    u = catalog(spark, [{"genre": g, "popularity": p} for g, p in (
        ("Pop", 2), ("Pop", 4), ("Pop", 6), ("Pop", None), ("Pop ", 7), (" ", 5), (None, 5), ("Dub", None))])
    assert _rows(segments.genre_score_stats(u)) == {("Pop", 3, 4.0, 2.0, 2, 6), ("Pop ", 1, 7.0, None, 7, 7)}


def test_multi_genre_tracks(spark):
    rows = [("a", "Rap", 5), ("a", "Pop", 5), ("a", "Pop", 5), ("b", "Pop", 5), ("b", "Pop", 6),
            ("c", None, 1), ("c", "Pop", 2), ("", "Ska", 1), ("", "Ska", 1), ("once", "Pop", 1),
            (None, "Pop", 1), (None, "Rap", 1)]
    listings = catalog(spark, [{"track_id": i, "genre": g, "popularity": p} for i, g, p in rows])
    assert _rows(quality.multi_genre_tracks(listings)) == {
        ("a", 3, 2, 2, "Pop", False), ("b", 2, 2, 1, "Pop", True), ("c", 2, 2, 1, None, False),
        ("", 2, 1, 1, "Ska", False)}


def test_best_mood_breaks_ties_in_order(spark):
    moods = {"happy": (0.9, 0.9), "dark": (0.9, 0.1), "chill": (0.1, 0.9), "sad": (0.1, 0.1)}
    rows = [("Pop", "sad", 60), ("Pop", "dark", 50), ("Pop", "dark", 70), ("Pop", "happy", 59),
            ("Rap", "chill", 33), ("Rap", "chill", 34), ("Rap", "chill", 34), ("Rap", "happy", 1), ("Ska", "sad", 9)]
    u = catalog(spark, [{"genre": g, "popularity": p, "energy": moods[m][0], "valence": moods[m][1]}
                        for g, m, p in rows])
    assert _rows(cohorts.best_mood(u)) == {("Pop", "DARK-ENERGETIC", 60.0, 2), ("Rap", "CHILL-HAPPY", 33.67, 3)}


def test_near_hit_contrast(spark):
    rows = [("Pop", 72, 0.2, 100), ("Pop", 76, 0.4, 200), ("Pop", 77, 0.5, 400), ("Pop", 10, 0.9, 9),
            ("Rap", 99, 0.5, 100)]
    u = catalog(spark, [{"genre": g, "popularity": p, "energy": e, "duration_ms": d, "tempo": float("nan")}
                        for g, p, e, d in rows])
    found = {r.genre: r for r in cohorts.near_hit_contrast(u).collect()}
    pop = found["Pop"]
    assert (pop.diff_energy, pop.diff_duration_ms, pop.diff_valence, pop.diff_tempo) == (0.2, 250.0, 0.0, None)
    assert set(found) == {"Pop", "Rap"} and set(found["Rap"][1:]) == {None}


def test_hit_rate_by_category_and_scorecard(spark):
    rows = ([("Pop", 90, "C")] * 10 + [("Pop", 80, "C")] * 10 + [("Pop", None, "C")] * 10
            + [("Pop", 95, "D")] * 29 + [("Pop", 95, "")] * 30 + [("Ska", 99, "C")] * 40)
    u = catalog(spark, [{"genre": g, "popularity": p, "key": k, "mode": None, "time_signature": None}
                        for g, p, k in rows])
    cuts = spark.createDataFrame([("Pop", 80, 90), ("Dub", 1, 2)], CUTS)
    assert _rows(cohorts.hit_rate_by_category(u, cuts)) == {("Pop", "key", "C", 30, 33.33)}
    found = {r.genre: tuple(r)[1:] for r in cohorts.genre_scorecard(u, cuts).collect()}
    assert found == {
        "Pop": (89, 79, pytest.approx((900 + 800 + 59 * 95) / 79), 10, 69, pytest.approx(6900 / 79)),
        "Dub": (0, 0, None, 0, 0, None)}


def test_track_cohort_labels(spark):
    rows = [(90, 0.9, 0.9), (89, 0.9, 0.1), (80, 0.1, 0.9), (79, 0.1, 0.1), (None, None, 0.5)]
    u = catalog(spark, [{"genre": "Pop", "popularity": p, "energy": e, "valence": v, "track_id": str(i)}
                        for i, (p, e, v) in enumerate(rows)] + [{"genre": "pop", "popularity": 99}])
    cuts = spark.createDataFrame([("Pop", 80, 90)], CUTS)
    assert {tuple(r)[0:1] + tuple(r)[3:] for r in cohorts.track_cohort_labels(u, cuts).collect()} == {
        ("0", "Hit", "HAPPY-ENERGETIC"), ("1", "Near Hit", "DARK-ENERGETIC"), ("2", "Near Hit", "CHILL-HAPPY"),
        ("3", "Other", "SAD-CHILL"), ("4", None, None)}


def test_sleeper_tracks_by_genre(spark):
    # The hits' mean energy is 0.5 and all other features agree, so a track's distance is |energy - 0.5| / 0.5.
    rows = [("h1", 90, 0.4), ("h2", 95, 0.6), ("near", 80, 0.5), ("none", None, 0.5),
            *[(f"t{i}", 10, 0.5 + 0.05 * (i // 2)) for i in range(7)]]
    u = catalog(spark, [{"genre": "Pop", "track_id": i, "popularity": p, "energy": e, "instrumentalness": 0.5}
                        for i, p, e in rows])
    found = similarity.sleeper_tracks_by_genre(u, spark.createDataFrame([("Pop", 80, 90)], CUTS)).collect()
    assert sorted((r.rank_in_genre, r.track_id, r.audio_distance) for r in found) == [
        (1, "t0", 0.0), (2, "t1", 0.0), (3, "t2", 0.1), (4, "t3", 0.1), (5, "t4", 0.2)]


def test_quarantine_names_the_first_reason(spark):
    nan = float("nan")
    rows = [({"track_id": " ", "genre": None}, "missing_track_id"), ({"track_id": None}, "missing_track_id"),
            ({"genre": " ", "popularity": None}, "missing_genre"), ({"popularity": None, "tempo": nan}, "missing_popularity"),
            ({"tempo": nan}, "incomplete"), ({"mode": None}, "incomplete"), ({"key": ""}, None), ({}, None),
            ({"artist_name": None}, None)]
    listings = catalog(spark, [{"genre": "Pop", "popularity": i, "track_name": str(i), **r}
                               for i, (r, _) in enumerate(rows)])
    passing, failing = quality.split_listings(listings)
    assert {r.track_name: r.reason for r in failing.collect()} == {
        str(i): reason for i, (_, reason) in enumerate(rows) if reason}
    assert sorted(r.track_name for r in passing.collect()) == ["6", "7", "8"]
    assert passing.columns == CATALOG_COLUMNS and set(BASE) < set(failing.columns)


def test_feed_delivery_lag(spark):
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    hours = [("a", 1), ("a", 48), ("a", 47), ("b", 2)]
    listings = spark.createDataFrame(
        [(f, start, start + dt.timedelta(hours=h)) for f, h in hours],
        "feed_file string, listed_at timestamp, received_at timestamp")
    found = {r.feed_file: r.asDict() for r in quality.feed_delivery_lag(listings).collect()}
    assert set(found) == {"a", "b"}
    assert [list(found[f].values())[1:4] for f in "ab"] == [[3, 1, 48 * 3600], [1, 0, 2 * 3600]]
