"""Physical plans: no Python in the analyses, no Cartesian products, pruned scans."""

from __future__ import annotations

import inspect
import re

import pytest

from tunelens.plans import analyses


def _is_job(name: str) -> bool:
    fn = getattr(analyses, name)
    if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != analyses.__name__:
        return False
    return list(inspect.signature(fn).parameters) == ["spark", "tables_dir"] and name not in (
        "thresholds",)


JOBS = [n for n in dir(analyses) if _is_job(n)]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_cartesian(spark, tiny, name):
    plan = plan_of(getattr(analyses, name)(spark, tiny))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)
    assert "partial_min(struct(" in plan, name


def test_score_jobs_read_three_columns(spark, tiny):
    plan = plan_of(analyses.market_opportunity(spark, tiny))
    schemas = set(re.findall(r"ReadSchema: struct<([^>]*)>", plan))
    assert schemas == {"genre:string,track_id:string,popularity:int"}


def test_rankings_limit_before_the_shuffle(spark, tiny):
    for name in ("top_items_vs_segment", "emerging_artists", "hit_rate_by_key",
                 "sleeper_tracks_by_genre"):
        plan = plan_of(getattr(analyses, name)(spark, tiny))
        assert "WindowGroupLimit" in plan and "Partial" in plan, name
    assert "TakeOrderedAndProject" in plan_of(analyses.sleeper_tracks(spark, tiny))
