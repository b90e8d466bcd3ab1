"""Play trends per genre, the play forecast, and scores of newly delivered tracks."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from tunelens.ml import scoring
from tunelens.ml.training import NUMERIC_INPUTS
from tunelens.operators import demand
from tunelens.plans import regression

PLAYS = "track_id string, month date, plays long"


def _month(m: int) -> dt.date:
    return dt.date(2026, m, 1)


def test_growth_compares_the_same_tracks(spark):
    u = spark.createDataFrame([("a", "Pop"), ("b", "Pop"), ("c", None)], "track_id string, genre string")
    plays = spark.createDataFrame([
        ("a", _month(1), 10), ("a", _month(1), 10), ("a", _month(2), 30), ("b", _month(2), 50),
        ("b", _month(4), 5), ("c", _month(2), None), ("c", _month(3), None), ("x", _month(3), 9)], PLAYS)
    found = {(r.genre, r.month.month): tuple(r)[2:] for r in demand.genre_play_trends(u, plays).collect()}
    assert found == {
        ("Pop", 1): (1, 10, 1.0, None), ("Pop", 2): (2, 80, 1.0, 3.0), ("Pop", 4): (1, 5, 1.0, None),
        (None, 2): (1, 0, 0.0, None), (None, 3): (1, 0, None, None)}


def test_forecast_beats_repeating_the_last_month(spark, sf001):
    plays = spark.read.parquet(f"{sf001}/track_plays.parquet")
    latest = plays.agg(F.max("month")).first()[0]
    last = plays.where((F.col("month") == F.add_months(F.lit(latest), -1)) & F.col("plays").isNotNull()).select(
        "track_id", F.col("plays").alias("last")).distinct()
    checked = demand.play_forecast(plays).where((F.col("month") == latest) & F.col("plays").isNotNull())
    own, repeated = checked.join(last, "track_id").agg(*[
        F.avg(F.abs(F.log1p(c) - F.log1p("plays"))) for c in ("forecast", "last")]).first()
    assert own < 0.9 * repeated
    # Reports of the latest month have no part in its forecast.
    changed = demand.play_forecast(plays.withColumn(
        "plays", F.when(F.col("month") == latest, F.col("plays") * 7 + 1).otherwise(F.col("plays"))))
    off = checked.select("track_id", "month", "forecast").join(
        changed.select("track_id", "month", F.col("forecast").alias("again")), ["track_id", "month"])
    assert off.where(F.abs(F.col("forecast") - F.col("again")) > 1e-6 * F.col("forecast") + 1e-6).isEmpty()


def test_forecast_of_sparse_reports(spark):
    rows = [("once", _month(1), 100), ("zero", _month(5), 0), ("new", _month(6), 8), ("none", _month(5), None)]
    found = {(r.track_id, r.month.month): r.forecast for r in demand.play_forecast(
        spark.createDataFrame(rows, PLAYS)).collect()}
    assert {k: round(v, 6) for k, v in found.items()} == {
        ("once", 6): 100, ("once", 7): 100, ("zero", 6): 0, ("zero", 7): 0, ("new", 7): 8}
    assert demand.play_forecast(spark.createDataFrame([], PLAYS)).count() == 0


def test_new_tracks_are_scored_with_the_stored_model(spark, sf001, scratch_dir):
    scored = regression.new_track_scoring(spark, sf001)
    known = scored.where("prediction IS NOT NULL AND popularity IS NOT NULL")
    error, spread = known.agg(F.avg(F.pow(F.col("popularity") - F.col("prediction"), 2)),
                              F.var_pop("popularity")).first()
    assert known.count() > 50 and error < spread

    rows = regression.training(spark, sf001)
    scoring.store_popularity_model(rows, f"{scratch_dir}/model")
    one = rows.limit(1)
    odd = [one, one.withColumn("popularity", F.lit(1)), one.withColumn("key", F.lit("H")),
           one.withColumn("mode", F.lit(None).cast("string")), one.withColumn("tempo", F.lit(math.inf)),
           *[one.withColumn(c, F.lit(v).cast("double")) for c in NUMERIC_INPUTS for v in (None, math.nan)]]
    found = [scoring.with_predictions(r.drop("duration_s"), f"{scratch_dir}/model").first().prediction for r in odd]
    assert found[0] == found[1]
    assert all(math.isfinite(v) for v in found[:5]) and set(found[5:]) == {None}
