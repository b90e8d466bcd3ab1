"""Report tables and the batch jobs."""

from __future__ import annotations

import glob

import pytest

from tests.oracle import assert_same, duck
from tunelens.operators import reports
from tunelens.plans import analyses
from tunelens.plans import reports as jobs

CASES = {
    "report_pivot_mean": reports.REPORT_PIVOT_MEAN_SQL,
    "report_series": reports.REPORT_SERIES_SQL,
    "report_top_values": reports.REPORT_TOP_VALUES_SQL,
    "report_column_means": reports.REPORT_COLUMN_MEANS_SQL,
    "report_preview": reports.REPORT_PREVIEW_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, tables), duck(tables, CASES[name]))


def test_ordered_reports(spark, odd):
    means = [r["mean"] for r in jobs.report_column_means(spark, odd).collect()]
    present = [m for m in means if m is not None]
    assert present == sorted(present)
    top = [r["popularity"] for r in jobs.report_top_values(spark, odd).collect()]
    assert len(top) == 12 and top == sorted(top, reverse=True)


def test_pivot_fills_gaps(spark):
    df = spark.createDataFrame([("A", "x", 10), ("A", "y", 20), ("B", "x", None)],
                               "genre string, time_signature string, popularity int")
    got = {(r[0], r[1]): r[2] for r in reports.pivot_mean(df).collect()}
    assert got == {("A", "x"): 10.0, ("A", "y"): 20.0, ("B", "x"): 0.0, ("B", "y"): 0.0}


def test_market_report_stores_every_analysis(spark, sf001, scratch_dir):
    counts = {r["analysis"]: r["row_count"]
              for r in jobs.market_report(spark, sf001, scratch_dir).collect()}
    assert sorted(counts) == sorted(jobs.ANALYSES)

    [run] = glob.glob(f"{scratch_dir}/market_report/run-*")
    for name in ("hit_profile", "sleeper_tracks", "hit_rate_by_key"):
        stored = spark.read.parquet(f"{run}/{name}")
        assert stored.count() == counts[name]
        want = getattr(analyses, name)(spark, sf001)
        assert stored.exceptAll(want).count() == 0


def test_report_batch_records_failures(spark, tiny, scratch_dir):
    status = jobs.report_batch(spark, tiny, 3,
                               ["market_opportunity", "no_such_analysis", "hit_profile"],
                               scratch_dir).orderBy("idx").collect()
    assert [r["idx"] for r in status] == [1, 2, 3]
    assert status[0]["error"] is None and status[2]["error"] is None
    assert status[1]["row_count"] is None and status[1]["error"]
    default = jobs.report_batch(spark, tiny, out_dir=scratch_dir + "/d").collect()
    assert len(default) == 4 and all(r["error"] is None for r in default)


def test_dashboard_build(spark, tiny, scratch_dir):
    status = jobs.dashboard_build(spark, tiny, out_dir=scratch_dir).collect()
    assert [r["idx"] for r in status] == [1, 2, 3, 4, 5]
    assert status[-1]["analysis"] == "regression" and status[-1]["row_count"] == 2
    assert all(r["error"] is None for r in status)
    only_query = jobs.dashboard_build(spark, tiny, query_limit=2, skip_ml=True,
                                      out_dir=scratch_dir + "/q").collect()
    assert [r["analysis"] for r in only_query] == ["market_opportunity", "top_items_vs_segment"]


def test_default_roles_on_an_analysis_result(spark, sf001):
    result = analyses.hit_rate_by_key(spark, sf001)
    assert reports.default_roles(result) == ("genre", "key", "hit_rate")
    grid = reports.pivot_mean(result, None, None, None).collect()
    genres = {r["genre"] for r in grid}
    keys = {r["key"] for r in grid}
    assert len(grid) == len(genres) * len(keys)
    longs = reports.series(result, None, None)
    assert longs.count() == 2 * result.count()
    top = reports.top_values(result, None, None, k=3, columns=None).collect()
    assert [r["hit_rate"] for r in top] == sorted((r["hit_rate"] for r in result.collect()),
                                                  reverse=True)[:3]
