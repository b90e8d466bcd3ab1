"""Jobs for the catalog analyses, one per analysis.

Each job deduplicates only the columns its analysis reads (the keep rule's
shortest covering prefix), so Parquet scans and the dedup shuffle carry just
those columns; jobs about a few genres also name them, so only those genres'
rows travel wide through the dedup shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tunelens.operators import cohorts, intervals, momentum, segments, similarity
from tunelens.operators.dedup import unique_catalog
from tunelens.schema import AUDIO_FEATURES, CATALOG_COLUMNS, DEFAULT_CUTS
from tunelens.sources.tables import LISTINGS, PLAYS, THRESHOLDS, read_table

SCORE = ["genre", "popularity"]
ARTIST = ["genre", "popularity", "artist_name"]
ITEM = ["genre", "popularity", "artist_name", "track_name"]
FEATURES = ["genre", "popularity", *AUDIO_FEATURES]
MOOD = ["genre", "popularity", "energy", "valence"]


PAIR = list(DEFAULT_CUTS)


def unique(spark: SparkSession, tables_dir: str, columns: list[str] | None = None,
           genres: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """The unique catalog of a folder's listings, restricted to ``columns``
    and, when given, to tracks kept under one of ``genres``."""
    return unique_catalog(read_table(spark, tables_dir, LISTINGS), columns, genres)


def thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, THRESHOLDS)


def _with_table(spark: SparkSession, tables_dir: str,
                columns: list[str]) -> tuple[DataFrame, cohorts.Cuts]:
    """The unique catalog of the threshold genres and the cut-offs.
    """
    table = thresholds(spark, tables_dir)
    return unique(spark, tables_dir, columns, table), table


def market_opportunity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.market_opportunity(unique(spark, tables_dir, SCORE))


def top_items_vs_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.top_items_vs_segment(
        unique(spark, tables_dir, ITEM, ["Pop", "Rock", "Rap"]))


def segment_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_percentiles(unique(spark, tables_dir, SCORE, PAIR))


def single_segment_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.single_segment_percentiles(unique(spark, tables_dir, SCORE, ["R&B"]))


def emerging_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.emerging_artists(unique(spark, tables_dir, ARTIST, PAIR))


def genre_score_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.genre_score_stats(unique(spark, tables_dir, SCORE))


def derived_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.derived_thresholds(unique(spark, tables_dir, SCORE))


def artist_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.artist_summary(unique(spark, tables_dir, ARTIST))


def hit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.hit_profile(unique(spark, tables_dir, FEATURES, PAIR))


def hit_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.hit_contrast(unique(spark, tables_dir, FEATURES, PAIR))


def near_hit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.near_hit_profile(unique(spark, tables_dir, FEATURES, PAIR))


def near_hit_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.near_hit_contrast(unique(spark, tables_dir, FEATURES, PAIR))


def mood_quadrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.mood_quadrants(unique(spark, tables_dir, MOOD, PAIR))


def best_mood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.best_mood(unique(spark, tables_dir, MOOD, PAIR))


def genre_mood_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.genre_mood_matrix(unique(spark, tables_dir, MOOD))


def hit_rate_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.hit_rate_by_key(
        unique(spark, tables_dir, ["genre", "popularity", "key"], PAIR))


def hit_rate_by_time_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.hit_rate_by_time_signature(
        unique(spark, tables_dir, ["genre", "popularity", "time_signature"], PAIR))


def hit_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["genre", "popularity", "key", "mode", "time_signature"]
    return cohorts.hit_rate_by_category(*_with_table(spark, tables_dir, cols))


def cohort_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_feature_means(*_with_table(spark, tables_dir, FEATURES))


def genre_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    u, _ = _with_table(spark, tables_dir, SCORE)
    return cohorts.genre_scorecard(u, thresholds(spark, tables_dir))


def sleeper_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.sleeper_tracks(unique(spark, tables_dir, CATALOG_COLUMNS, ["R&B"]))


def sleeper_tracks_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.sleeper_tracks_by_genre(*_with_table(spark, tables_dir, CATALOG_COLUMNS))


def emerging_artists_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.emerging_artists_by_threshold(*_with_table(spark, tables_dir, ARTIST))


def artist_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return momentum.artist_momentum(unique(spark, tables_dir, ["artist_name"]),
                                    read_table(spark, tables_dir, PLAYS))


def hit_contrast_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.hit_contrast_intervals(unique(spark, tables_dir, FEATURES, PAIR))
