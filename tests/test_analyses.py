"""Each catalog analysis against a DuckDB statement of what it returns."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from tunelens.operators import cohorts, segments, similarity
from tunelens.operators.dedup import CATALOG_DEDUP_SQL
from tunelens.plans import analyses

CASES = {
    "market_opportunity": segments.MARKET_OPPORTUNITY_SQL,
    "top_items_vs_segment": segments.TOP_ITEMS_VS_SEGMENT_SQL,
    "segment_percentiles": segments.SEGMENT_PERCENTILES_SQL,
    "single_segment_percentiles": segments.SINGLE_SEGMENT_PERCENTILES_SQL,
    "emerging_artists": segments.EMERGING_ARTISTS_SQL,
    "genre_score_stats": segments.GENRE_SCORE_STATS_SQL,
    "derived_thresholds": segments.DERIVED_THRESHOLDS_SQL,
    "artist_summary": segments.ARTIST_SUMMARY_SQL,
    "hit_profile": cohorts.HIT_PROFILE_SQL,
    "hit_contrast": cohorts.HIT_CONTRAST_SQL,
    "near_hit_profile": cohorts.NEAR_HIT_PROFILE_SQL,
    "near_hit_contrast": cohorts.NEAR_HIT_CONTRAST_SQL,
    "mood_quadrants": cohorts.MOOD_QUADRANTS_SQL,
    "best_mood": cohorts.BEST_MOOD_SQL,
    "genre_mood_matrix": cohorts.GENRE_MOOD_MATRIX_SQL,
    "hit_rate_by_key": cohorts.HIT_RATE_BY_KEY_SQL,
    "hit_rate_by_time_signature": cohorts.HIT_RATE_BY_TIME_SIGNATURE_SQL,
    "hit_rate_by_category": cohorts.HIT_RATE_BY_CATEGORY_SQL,
    "cohort_feature_means": cohorts.COHORT_FEATURE_MEANS_SQL,
    "genre_scorecard": cohorts.GENRE_SCORECARD_SQL,
    "sleeper_tracks": similarity.SLEEPER_TRACKS_SQL,
    "sleeper_tracks_by_genre": similarity.SLEEPER_TRACKS_BY_GENRE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_analysis_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    job = getattr(analyses, name)
    assert_same(job(spark, tables), duck(tables, CASES[name]))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_unique_catalog_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(analyses.unique(spark, tables), duck(tables, CATALOG_DEDUP_SQL))
