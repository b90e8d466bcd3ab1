"""A popularity model that is fitted once, stored, and scores tracks delivered later.

The model is a ridge regression on bounded inputs (see ``crossfit``), so a
damaged value can't decide a fit or a prediction, and one pass over the tracks
fits it whatever their order.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.ml.crossfit import bounded_inputs
from tunelens.ml.encoding import fit_encoding
from tunelens.ml.training import NUMERIC_INPUTS


def _encoded(encoder: PipelineModel, tracks: DataFrame) -> DataFrame:
    return bounded_inputs(encoder.transform(tracks)).withColumn("_inputs", array_to_vector("_x"))


def store_popularity_model(training: DataFrame, path: str) -> None:
    """Fit the model on the rows of ``training_table`` and store it under the new folder ``path``."""
    encoder = fit_encoding(training)
    rows = _encoded(encoder, training).select("_inputs", F.col("popularity").cast("double").alias("_label"))
    model = LinearRegression(featuresCol="_inputs", labelCol="_label", solver="normal", regParam=0.001,
                             standardization=False).fit(rows)
    encoder.save(f"{path}/encoding")
    model.save(f"{path}/regression")


def with_predictions(tracks: DataFrame, path: str) -> DataFrame:
    """Add ``prediction``, the popularity that the model stored at ``path`` expects.

    It is NULL where one of the ten numeric features is NULL or NaN.  A missing
    or unknown key, mode or time signature adds nothing to it.
    """
    complete = F.lit(True)
    for name in NUMERIC_INPUTS:
        complete = complete & F.col(name).isNotNull() & ~F.isnan(F.col(name).cast("double"))
    timed = tracks.withColumn("duration_s", F.col("duration_ms") / F.lit(1000.0))
    scored = LinearRegressionModel.load(f"{path}/regression").transform(
        _encoded(PipelineModel.load(f"{path}/encoding"), timed))
    return scored.select(*tracks.columns, F.when(complete, F.col("prediction")).alias("prediction"))
