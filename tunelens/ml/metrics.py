"""Regression metrics and the actual-versus-predicted grid, as aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, label: str = "popularity",
                       prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """RMSE, MAE and R², for each group of ``by`` if given, in one aggregate.

    R² is NULL when every label is equal.
    """
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    stats = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum((y - p) * (y - p)).alias("_sse"),
        F.sum(F.abs(y - p)).alias("_sae"),
        F.var_pop(y).alias("_var"),
    )
    n = F.col("_n")
    sst = F.col("_var") * n
    return stats.select(
        *by, F.when(n > 0, F.sqrt(F.col("_sse") / n)).alias("rmse"),
        F.when(n > 0, F.col("_sae") / n).alias("mae"),
        F.when((n > 0) & (sst > 0), F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
    )


def compare_models(predictions: Mapping[str, DataFrame], label: str = "popularity",
                   prediction: str = "prediction") -> DataFrame:
    """One metrics row per named model."""
    out = None
    for name, df in predictions.items():
        row = regression_metrics(df, label, prediction).select(
            F.lit(name).alias("model"), "rmse", "mae", "r2")
        out = row if out is None else out.unionByName(row)
    return out


def actual_vs_predicted(df: DataFrame, label: str = "popularity",
                        prediction: str = "prediction", width: float = 5) -> DataFrame:
    """Counts per (actual bin, predicted bin) cell; empty cells are absent."""
    w = F.lit(width)
    return (
        df.groupBy(
            (F.floor(F.col(label) / w) * w).cast("bigint").alias("actual_bin"),
            (F.floor(F.col(prediction) / w) * w).cast("bigint").alias("predicted_bin"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
