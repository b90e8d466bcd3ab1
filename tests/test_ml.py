"""The regression's encoding, split, metrics and models."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tunelens.ml import encoding, metrics
from tunelens.ml.split import side_sizes, split_sides
from tunelens.ml.training import VECTOR_NUMERICS
from tunelens.plans import regression

def test_index_matches_sql_and_indexer(spark, sf001):
    index = regression.ml_string_index(spark, sf001)
    assert_same(index, duck(sf001, encoding.CATEGORY_INDEX_SQL))
    rows = regression.training(spark, sf001)
    model = encoding.fit_encoding(rows, scale=False)
    names = encoding.slot_names(model)
    table = {(r["column_name"], r["value"]): int(r["idx"]) for r in index.collect()}
    for col in ("key", "mode", "time_signature"):
        block = [n.split("=", 1)[1] for n in names if n.startswith(col + "=")]
        assert block[-1] == encoding.UNSEEN
        assert [table[(col, v)] for v in block[:-1]] == list(range(len(block) - 1))


def test_one_hot_slots(spark, sf001):
    assert_same(regression.ml_one_hot(spark, sf001), duck(sf001, encoding.ONE_HOT_SLOTS_SQL))
    slots = regression.ml_one_hot(spark, sf001).collect()
    for col in ("key", "mode", "time_signature"):
        mine = [r for r in slots if r["column_name"] == col]
        n = len(mine) - 1
        assert all(r["slots"] == n + 1 for r in mine)
        assert sorted(r["slot"] for r in mine) == list(range(n + 1))
        assert [r["slot"] for r in mine if r["value"] is None] == [n]


def test_assembled_vectors(spark, sf001):
    rows = regression.training(spark, sf001)
    model = encoding.fit_encoding(rows, scale=False)
    names = encoding.slot_names(model)
    out = encoding.as_array(model.transform(rows), "raw_features").limit(200).collect()
    for r in out:
        vec = r["raw_features"]
        assert len(vec) == len(names)
        for i, c in enumerate(VECTOR_NUMERICS):
            assert vec[i] == pytest.approx(r[c])
        for col in ("key", "mode", "time_signature"):
            hot = [names[i] for i, v in enumerate(vec) if v == 1.0 and names[i].startswith(col + "=")]
            assert hot == [f"{col}={r[col]}"]


def test_standardized_slots(spark, sf001):
    feats = regression.ml_standardize(spark, sf001)
    width = len(feats.first()["features"])
    stats = feats.select(F.posexplode("features").alias("i", "x")).groupBy("i").agg(
        F.avg("x").alias("m"), F.stddev_samp("x").alias("s")).collect()
    assert len(stats) == width
    for r in stats:
        assert abs(r["m"]) < 1e-9
        assert r["s"] == pytest.approx(1.0) or abs(r["s"]) < 1e-12


def test_split_is_stable_and_near_80_20(spark, sf001):
    rows = regression.training(spark, sf001)
    a = split_sides(rows)
    b = split_sides(rows.repartition(7).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.drop("side").exceptAll(rows).count() == 0
    sizes = {r["side"]: r for r in side_sizes(a).collect()}
    assert sum(r["rows"] for r in sizes.values()) == rows.count()
    assert 0.17 < sizes["test"]["share"] < 0.23


def test_metric_formulas(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 5.0)], "popularity int, prediction double")
    r = metrics.regression_metrics(df).collect()[0]
    assert r["rmse"] == pytest.approx(math.sqrt(4 / 3))
    assert r["mae"] == pytest.approx(2 / 3)
    assert r["r2"] == pytest.approx(-1.0)
    same = spark.createDataFrame([(4, 1.0), (4, 2.0)], "popularity int, prediction double")
    assert metrics.regression_metrics(same).collect()[0]["r2"] is None
    empty = df.where("false")
    assert tuple(metrics.regression_metrics(empty).collect()[0]) == (None, None, None)


def test_models_beat_the_mean(spark, sf001):
    result = {r["model"]: r for r in regression.ml_compare_models(spark, sf001).collect()}
    assert set(result) == {"elastic_net", "gbt"}
    assert all(r["r2"] > 0 for r in result.values())
    again = {r["model"]: r for r in regression.ml_compare_models(spark, sf001).collect()}
    assert again["gbt"]["rmse"] == pytest.approx(result["gbt"]["rmse"])


def test_importances_name_valid_slots(spark, sf001):
    imp = regression.ml_feature_importance(spark, sf001).collect()
    assert len(imp) == 15 and len({r["feature"] for r in imp}) == 15
    assert all(0 <= r["importance"] <= 1 for r in imp)
    assert sum(r["importance"] for r in imp) <= 1 + 1e-9


def test_predictions_keep_every_test_row(spark, sf001):
    pred = regression.ml_predict(spark, sf001)
    test = split_sides(regression.training(spark, sf001)).where("side = 'test'")
    assert pred.count() == test.count()
    assert pred.where(F.col("prediction").isNull()).count() == 0
    assert metrics.regression_metrics(pred).collect()[0]["r2"] > 0


def test_elastic_net_coefficients(spark, sf001):
    coef = regression.ml_elastic_net(spark, sf001).collect()
    prep = regression.prepare(spark, sf001)
    assert [r["feature"] for r in coef] == prep.names + ["intercept"]
    again = regression.ml_elastic_net(spark, sf001).collect()
    assert [r["coefficient"] for r in coef] == pytest.approx([r["coefficient"] for r in again])
    weights = {r["feature"]: abs(r["coefficient"]) for r in coef if r["feature"] != "intercept"}
    assert max(weights, key=weights.get) == "danceability"


def test_gbt_summary(spark, sf001):
    row = regression.ml_gbt(spark, sf001).collect()[0]
    assert (row["trees"], row["depth_limit"]) == (50, 5)
    train = split_sides(regression.training(spark, sf001)).where("side = 'train'")
    sd = train.agg(F.stddev_samp("popularity")).collect()[0][0]
    assert row["train_rmse"] < sd


def test_a_track_is_on_one_side_only(spark, sf001):
    sides = split_sides(regression.training(spark, sf001))
    mixed = sides.where("track_id != ''").groupBy("track_id").agg(F.count_distinct("side").alias("n")).where("n > 1")
    assert mixed.isEmpty()
