"""Catalog schema, column groups and the default analysis preset."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 catalog columns, in the order the feeds deliver them.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("genre", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("acousticness", T.DoubleType()),
        T.StructField("danceability", T.DoubleType()),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("energy", T.DoubleType()),
        T.StructField("instrumentalness", T.DoubleType()),
        T.StructField("key", T.StringType()),
        T.StructField("liveness", T.DoubleType()),
        T.StructField("loudness", T.DoubleType()),
        T.StructField("mode", T.StringType()),
        T.StructField("speechiness", T.DoubleType()),
        T.StructField("tempo", T.DoubleType()),
        T.StructField("time_signature", T.StringType()),
        T.StructField("valence", T.DoubleType()),
    ]
)

CATALOG_COLUMNS: list[str] = [f.name for f in CATALOG_SCHEMA.fields]

# Delivery metadata carried by raw listings after the catalog columns.
LISTING_METADATA = ["feed_file", "listed_at", "received_at"]

# The ten audio features, in catalog order.
AUDIO_FEATURES = [
    "acousticness",
    "danceability",
    "duration_ms",
    "energy",
    "instrumentalness",
    "liveness",
    "loudness",
    "speechiness",
    "tempo",
    "valence",
]

# Decimal places used when feature means (and their differences) are reported.
FEATURE_PLACES = {
    "acousticness": 4,
    "danceability": 4,
    "energy": 4,
    "liveness": 4,
    "valence": 4,
    "duration_ms": 2,
    "loudness": 2,
    "tempo": 2,
    "instrumentalness": 6,
    "speechiness": 6,
}

# Features compared between near-hits and real hits, in report order.
NEAR_HIT_FEATURES = [
    "duration_ms",
    "danceability",
    "energy",
    "loudness",
    "tempo",
    "valence",
    "speechiness",
]

# Features that define the hit profile used to find sleeper tracks.
PROFILE_FEATURES = ["danceability", "energy", "loudness", "tempo", "duration_ms"]

# Categorical columns of the catalog.
CATEGORY_COLUMNS = ["key", "mode", "time_signature"]

# Hit cut (p90) and lower near-hit cut (p75) of the default preset, per genre.
DEFAULT_CUTS = {"Pop": (72, 77), "Rap": (63, 73)}

# Mood quadrant labels in report order.
MOODS = ["HAPPY-ENERGETIC", "DARK-ENERGETIC", "CHILL-HAPPY", "SAD-CHILL"]
