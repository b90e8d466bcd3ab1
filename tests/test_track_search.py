"""Neighbours, cross-fitted scores and bootstrap intervals against plain numpy."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunelens.ml.crossfit import undervalued_tracks
from tunelens.operators.dedup import unique_catalog
from tunelens.operators.intervals import hit_contrast_intervals
from tunelens.operators.sound_groups import sound_groups
from tunelens.schema import AUDIO_FEATURES, CATALOG_SCHEMA, PROFILE_FEATURES

POINT = "track_id string, danceability double, energy double, loudness double, tempo double, duration_ms int"


def true_neighbours(rows: list[tuple], k: int) -> dict[str, list[tuple[float, str]]]:
    x = np.array([r[1:] for r in rows], dtype=float)
    means = x.mean(axis=0)
    x = x[:, means != 0] / means[means != 0]
    found = {}
    for i, row in enumerate(rows):
        away = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        found[row[0]] = sorted((d, r[0]) for d, r in zip(away.tolist(), rows) if r[0] != row[0])[:k]
    return found


def made_up_tracks(spark, n: int, seed: int = 0):
    """Tracks whose popularity follows energy, with some noise."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        row = dict.fromkeys(AUDIO_FEATURES, 0.0) | {f: rng.random() for f in AUDIO_FEATURES if f != "duration_ms"}
        row |= {"genre": "Pop", "artist_name": "a", "track_name": "t", "track_id": f"id{i}", "key": rng.choice("CDE"),
                "duration_ms": 200_000 + i, "mode": "Major", "time_signature": "4/4",
                "popularity": round(60 * row["energy"] + 20 * rng.random())}
        rows.append(tuple(row[c] for c in CATALOG_SCHEMA.names))
    rows[0] = rows[0][:10] + ("H",) + rows[0][11:]  # a key no other track has
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def test_scores_come_from_other_tracks(spark):
    tracks = made_up_tracks(spark, 400)
    got = {r.track_id: r for r in undervalued_tracks(tracks).collect()}
    assert len(got) == 400
    actual = np.array([r.popularity for r in got.values()])
    off = np.array([r.gap for r in got.values()])
    assert 1 - (off ** 2).sum() / ((actual - actual.mean()) ** 2).sum() > 0.8
    # Another popularity of one track changes the scores of others, never its own.
    changed = tracks.withColumn("popularity", F.when(F.col("track_id") == "id7", 255).otherwise(F.col("popularity")))
    again = {r.track_id: r.prediction for r in undervalued_tracks(changed.repartition(3)).collect()}
    assert again["id7"] == pytest.approx(got["id7"].prediction, abs=1e-9)
    assert sum(abs(again[i] - got[i].prediction) > 1e-3 for i in got) > 300


def test_no_tracks_have_no_scores(spark):
    assert undervalued_tracks(made_up_tracks(spark, 1).where("false")).count() == 0


def test_intervals_hold_the_stated_share_of_redraws(spark, sf001):
    u = unique_catalog(spark.read.parquet(f"{sf001}/track_listings.parquet"), None, ["Pop"]).cache()
    tracks = u.where("popularity is not null").select("popularity", *AUDIO_FEATURES).toPandas()
    rng = np.random.default_rng(0)
    got = {r.feature: r for r in hit_contrast_intervals(u).collect()}
    assert got.keys() == set(AUDIO_FEATURES)
    for feature, r in got.items():
        hits, others = (tracks[side][feature].dropna().to_numpy(dtype=float)
                        for side in (tracks.popularity >= 77, tracks.popularity < 77))
        redrawn = np.array([rng.choice(hits, len(hits)).mean() - rng.choice(others, len(others)).mean()
                            for _ in range(3000)])
        assert r.difference == pytest.approx(hits.mean() - others.mean())
        assert 0.01 <= (redrawn <= r.lower).mean() <= 0.04 and 0.01 <= (redrawn >= r.upper).mean() <= 0.04


def test_interval_of_equal_values_is_a_point(spark):
    tracks = made_up_tracks(spark, 20).withColumn("tempo", F.lit(100.0)).withColumn(
        "popularity", F.when(F.col("track_id") < "id15", 90).otherwise(10)).withColumn("valence", F.lit(None).cast("double"))
    got = {r.feature: r for r in hit_contrast_intervals(tracks).collect()}
    assert (got["tempo"].difference, got["tempo"].lower, got["tempo"].upper) == (0, 0, 0)
    assert "valence" not in got


def test_made_up_sounds_are_told_apart(spark):
    rng = random.Random(5)
    kinds = [[rng.random() * 10 for _ in AUDIO_FEATURES] for _ in range(8)]
    rows = [(f"t{i:03}", *(v + rng.random() * 0.1 for v in kinds[i % 8])) for i in range(400)]
    odd = [(None, *kinds[0]), ("nan", float("nan"), *kinds[0][1:]), ("no", None, *kinds[0][1:])]
    schema = "track_id string, " + ", ".join(f"{f} double" for f in AUDIO_FEATURES)
    tracks, profiles = sound_groups(spark.createDataFrame(rows + odd, schema))
    found = {r.track_id: r.group_id for r in tracks.collect()}
    assert len(found) == 400 and {(int(t[1:]) % 8, g) for t, g in found.items()} == {
        (i, found[f"t{i:03}"]) for i in range(8)} and set(found.values()) == set(range(1, 9))
    assert [r.tracks for r in profiles.collect()] == [50] * 8
    again, _ = sound_groups(spark.createDataFrame(rows[::-1], schema).repartition(5))
    assert {r.track_id: r.group_id for r in again.collect()} == found


@pytest.mark.parametrize("values", [[], [1.0], [1.0, 1.0], [1.0, 2.0, 2.0]])
def test_few_sounds_make_few_groups(spark, values):
    schema = "track_id string, " + ", ".join(f"{f} double" for f in AUDIO_FEATURES)
    rows = [(f"t{i}", *[v] * len(AUDIO_FEATURES)) for i, v in enumerate(values)]
    tracks, _ = sound_groups(spark.createDataFrame(rows, schema))
    found = tracks.collect()
    assert len(found) == len(values) and {r.group_id for r in found} == set(range(1, len(set(values)) + 1))
