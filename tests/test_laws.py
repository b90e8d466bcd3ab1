"""Laws the analyses must obey, checked on a whole catalog folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tunelens.functions import mood_quadrant
from tunelens.plans import analyses
from tunelens.plans import reports as report_jobs


@pytest.fixture(scope="module")
def u(spark, sf001):
    return analyses.unique(spark, sf001).cache()


def test_mood_counts_add_up(spark, sf001, u):
    quad = analyses.mood_quadrants(spark, sf001).collect()
    rows = u.where(F.col("genre").isin("Pop", "Rap") & F.col("popularity").isNotNull()
                   & mood_quadrant().isNotNull())
    want = {r["genre"]: r["count"] for r in rows.groupBy("genre").count().collect()}
    got: dict[str, int] = {}
    for r in quad:
        got[r["genre"]] = got.get(r["genre"], 0) + r["track_count"]
    assert got == want


def test_matrix_agrees_with_quadrants(spark, sf001):
    matrix = {(r["genre"], r["mood"]): r for r in analyses.genre_mood_matrix(spark, sf001).collect()}
    for r in analyses.mood_quadrants(spark, sf001).collect():
        m = matrix[(r["genre"], r["mood"])]
        assert m["track_count"] == r["track_count"]
        assert round(m["avg_popularity"] + 1e-12, 2) == pytest.approx(r["avg_popularity"])


def test_scorecard_inequalities(spark, sf001):
    for r in analyses.genre_scorecard(spark, sf001).collect():
        assert r["hit_count"] + r["near_hit_count"] <= r["scored_count"] <= r["track_count"]
        if r["hit_rate"] is not None:
            assert 0 <= r["hit_rate"] <= 100


def test_rates_are_percentages(spark, sf001):
    for job in (analyses.hit_rate_by_key, analyses.hit_rate_by_time_signature,
                analyses.hit_rate_by_category):
        rates = [r["hit_rate"] for r in job(spark, sf001).collect()]
        assert rates and all(0 <= x <= 100 for x in rates)


def test_report_shapes(spark, sf001, u):
    pivot = report_jobs.report_pivot_mean(spark, sf001)
    kept = u.where(F.col("genre").isNotNull() & F.col("time_signature").isNotNull())
    assert pivot.count() == (kept.select("genre").distinct().count()
                             * kept.select("time_signature").distinct().count())
    assert report_jobs.report_series(spark, sf001).count() == 10 * u.count()


def test_percentiles_within_rank_error(spark, sf001, u):
    for r in analyses.segment_percentiles(spark, sf001).collect():
        scores = sorted(x[0] for x in u.where((F.col("genre") == r["genre"])
                                              & F.col("popularity").isNotNull())
                        .select("popularity").collect())
        n = len(scores)
        assert n == r["track_count"]
        for p, got in ((0.5, r["P50"]), (0.75, r["P75"]), (0.9, r["P90"])):
            exact_rank = next(i for i in range(n) if (i + 1) >= p * n)
            ranks = [i for i, s in enumerate(scores) if s == got]
            assert ranks and min(abs(i - exact_rank) for i in ranks) <= -(-n // 10000)
