"""Jobs of the popularity regression.

The encoding and scaling are fitted once on the train side and the encoded
train rows are checkpointed into the shared folder before the iterative
fits, so the boosted trees do not replay the cleaning and encoding plan on
every pass and a lost executor recomputes from the checkpoint.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.ml import crossfit, encoding, metrics, models, scoring
from tunelens.ml.split import side_sizes, split_sides
from tunelens.ml.training import TARGET_GENRES, label_summary, training_table
from tunelens.operators.dedup import unique_catalog
from tunelens.sources.feed import load_sound_feed
from tunelens.sources.tables import (
    FEED_LINES, LISTINGS, THRESHOLDS, output_dir, read_table, shared_dir, write_table,
)


def training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_table(read_table(spark, tables_dir, LISTINGS))


def _sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_sides(training(spark, tables_dir))


@dataclass
class Prepared:
    """Encoding fitted on the train side and both sides encoded."""

    encoder: PipelineModel
    train: DataFrame
    test: DataFrame
    names: list[str]


def prepare(spark: SparkSession, tables_dir: str, sides: DataFrame | None = None) -> Prepared:
    """Fit the encoding on the train side and encode both sides."""
    sides = sides if sides is not None else _sides(spark, tables_dir)
    train = sides.where(F.col("side") == "train").drop("side")
    test = sides.where(F.col("side") == "test").drop("side")
    encoder = encoding.fit_encoding(train)
    shared_dir(spark)
    encoded = encoder.transform(train).checkpoint(eager=True)
    return Prepared(encoder, encoded, encoder.transform(test), encoding.slot_names(encoder))


def ml_string_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoding.category_index(training(spark, tables_dir))


def ml_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoding.one_hot_slots(encoding.category_index(training(spark, tables_dir)))


def ml_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = training(spark, tables_dir)
    model = encoding.fit_encoding(rows, scale=False)
    out = encoding.as_array(model.transform(rows), "raw_features")
    return out.select("track_id", "genre", "popularity", "raw_features")


def ml_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = training(spark, tables_dir)
    model = encoding.fit_encoding(rows, scale=True)
    out = encoding.as_array(model.transform(rows), "features")
    return out.select("track_id", "genre", "popularity", "features")


def ml_split(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows with their side; the side sizes and shares are stored beside."""
    sides = _sides(spark, tables_dir)
    write_table(side_sizes(sides), output_dir(spark, "split_sizes", out_dir))
    return sides


def ml_elastic_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = prepare(spark, tables_dir)
    return models.coefficients(spark, models.fit_elastic_net(prep.train), prep.names)


def ml_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = prepare(spark, tables_dir)
    model = models.fit_gbt(prep.train)
    train_rmse = metrics.regression_metrics(models.predict(model, prep.train)).select("rmse")
    return train_rmse.select(F.lit(model.getNumTrees).cast("int").alias("trees"),
                             F.lit(model.getMaxDepth()).cast("int").alias("depth_limit"),
                             F.col("rmse").alias("train_rmse"))


def ml_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = prepare(spark, tables_dir)
    return models.predict(models.fit_elastic_net(prep.train), prep.test)


def ml_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = prepare(spark, tables_dir)
    return models.importances(spark, models.fit_gbt(prep.train), prep.names)


def ml_compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = prepare(spark, tables_dir)
    return metrics.compare_models({
        "elastic_net": models.predict(models.fit_elastic_net(prep.train), prep.test),
        "gbt": models.predict(models.fit_gbt(prep.train), prep.test),
    })


def popularity_model_run(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """The whole regression, storing predictions, importances, split sizes and label stats."""
    root = output_dir(spark, "regression", out_dir)
    write_table(_sides(spark, tables_dir), f"{root}/rows", partition_by=["side"])
    sides = spark.read.parquet(f"{root}/rows")
    write_table(side_sizes(sides), f"{root}/split_sizes")
    write_table(label_summary(sides), f"{root}/label_summary")
    prep = prepare(spark, tables_dir, sides)
    net = models.fit_elastic_net(prep.train)
    gbt = models.fit_gbt(prep.train)
    stored = {}
    for name, model in (("elastic_net", net), ("gbt", gbt)):
        path = f"{root}/predictions_{name}"
        write_table(models.predict(model, prep.test), path)
        stored[name] = spark.read.parquet(path)
    write_table(models.importances(spark, gbt, prep.names), f"{root}/feature_importance")
    result = metrics.compare_models(stored)
    path = f"{root}/metrics"
    write_table(result, path)
    return spark.read.parquet(path)


def popularity_model_by_genre(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              parallelism: int = 4) -> DataFrame:
    """One elastic net per genre of the threshold table, with its test metrics.

    Shows in which genres the audio features predict popularity.  A genre
    without train or test rows gets no model and NULL metrics.  The rows are
    stored once, gathered by genre, so each fit reads its own; up to
    ``parallelism`` genres are fitted at a time.
    """
    root = output_dir(spark, "regression_by_genre", out_dir)
    wanted = read_table(spark, tables_dir, THRESHOLDS).select("genre")
    genres = [r["genre"] for r in wanted.collect()]
    rows = training_table(read_table(spark, tables_dir, LISTINGS), genres)
    write_table(split_sides(rows).repartitionByRange("genre", "side", "track_id")
                .sortWithinPartitions("genre", "side"), f"{root}/rows")
    stored = spark.read.parquet(f"{root}/rows")
    test = F.col("side") == "test"
    sizes = stored.groupBy("genre").agg(F.count(F.lit(1)).alias("row_count"),
                                        F.count_if(test).alias("test_rows"))
    both = [r["genre"] for r in sizes.where(
        (F.col("test_rows") > 0) & (F.col("test_rows") < F.col("row_count"))).collect()]

    def scored(genre: str) -> DataFrame:
        prep = prepare(spark, tables_dir, stored.where(F.col("genre") == genre))
        return models.predict(models.fit_elastic_net(prep.train), prep.test)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        predictions = list(pool.map(scored, both))
    result = wanted.join(sizes, "genre", "left").fillna(0, ["row_count", "test_rows"])
    if predictions:
        errors = metrics.regression_metrics(reduce(DataFrame.unionByName, predictions),
                                            by=["genre"])
        result = result.join(errors, "genre", "left")
    else:
        result = result.withColumns({c: F.lit(None).cast("double") for c in ("rmse", "mae", "r2")})
    write_table(result, f"{root}/metrics")
    return spark.read.parquet(f"{root}/metrics")


def undervalued_tracks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pop and Rap tracks with the popularity that models fitted on other tracks expect."""
    path = output_dir(spark, "undervalued_tracks", out_dir)
    write_table(unique_catalog(read_table(spark, tables_dir, LISTINGS), genres=TARGET_GENRES), f"{path}/tracks")
    return crossfit.undervalued_tracks(spark.read.parquet(f"{path}/tracks"))


def new_track_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a popularity model of the catalog and score the delivered Pop and Rap tracks with it."""
    root = output_dir(spark, "new_track_scoring", out_dir)
    scoring.store_popularity_model(training(spark, tables_dir), f"{root}/model")
    delivered = load_sound_feed(read_table(spark, tables_dir, FEED_LINES)).where(
        F.col("genre").isin(list(TARGET_GENRES)))
    write_table(scoring.with_predictions(delivered, f"{root}/model").select(
        "feed_file", "genre", "artist_name", "track_name", "track_id", "popularity", "prediction"),
        f"{root}/tracks")
    return spark.read.parquet(f"{root}/tracks")
