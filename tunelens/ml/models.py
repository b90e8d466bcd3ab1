"""The two popularity regressors and what is read off them."""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, LinearRegression
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABEL = "popularity"


def fit_elastic_net(features: DataFrame, max_iter: int = 50, reg: float = 0.1,
                    l1_share: float = 0.5) -> LinearRegressionModel:
    """Linear regression with an intercept and an elastic-net penalty."""
    model = LinearRegression(featuresCol="features", labelCol="_label", maxIter=max_iter,
                             regParam=reg, elasticNetParam=l1_share, fitIntercept=True)
    return model.fit(features.withColumn("_label", F.col(LABEL).cast("double")))


def fit_gbt(features: DataFrame, trees: int = 50, depth: int = 5, step: float = 0.1,
            seed: int = 42) -> GBTRegressionModel:
    """Gradient-boosted regression trees with squared loss."""
    model = GBTRegressor(featuresCol="features", labelCol="_label", maxIter=trees,
                         maxDepth=depth, stepSize=step, seed=seed, lossType="squared")
    return model.fit(features.withColumn("_label", F.col(LABEL).cast("double")))


def coefficients(spark: SparkSession, model: LinearRegressionModel,
                 names: list[str]) -> DataFrame:
    """One row per feature slot plus the intercept."""
    rows = [(n, float(c)) for n, c in zip(names, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def importances(spark: SparkSession, model: GBTRegressionModel, names: list[str],
                k: int = 15) -> DataFrame:
    """The ``k`` slots with the largest importance, ties by slot position."""
    values = model.featureImportances.toArray()
    ranked = sorted(range(len(values)), key=lambda i: (-values[i], i))[:k]
    schema = T.StructType([T.StructField("feature", T.StringType()),
                           T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame([(names[i], float(values[i])) for i in ranked], schema)


def predict(model, features: DataFrame) -> DataFrame:
    """Test-side predictions: genre, track_name, popularity, prediction."""
    return model.transform(features).select(
        "genre", "track_name", "popularity", F.col("prediction").cast("double"))
