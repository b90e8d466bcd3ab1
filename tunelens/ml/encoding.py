"""Categorical encoding, vector assembly and scaling for the regression.

The stages are MLlib's: ``StringIndexer`` (by descending frequency, ties in
binary order, unseen values kept as index n), ``OneHotEncoder`` (n + 1 slots
per column, the last for unseen values), ``VectorAssembler`` and
``StandardScaler`` (centered, sample standard deviation, a constant slot
scaled to 0).  The index and slot tables are also computed as DataFrames, so
they can be stored and checked without touching vectors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelens.ml.training import TRAINING_TABLE_SQL, VECTOR_NUMERICS
from tunelens.schema import CATEGORY_COLUMNS

UNSEEN = "(unseen)"

# Category values are indexed with this prefix: MLlib cannot name a one-hot
# slot after an empty string, and a common prefix keeps the binary order of
# values for frequency ties.
_PREFIX = "="


def _stacked(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("_cv")).select("_cv.*")


def category_index(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Per column, its values indexed 0, 1, ... by descending count, ties by value."""
    counts = (_stacked(df, columns).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")))
    order = Window.partitionBy("column_name").orderBy(F.col("row_count").desc(),
                                                      F.col("value").asc())
    return counts.select(
        "column_name", "value",
        (F.row_number().over(order) - 1).cast("double").alias("idx"), "row_count")


def one_hot_slots(index: DataFrame) -> DataFrame:
    """The one-hot slot of every indexed value, plus one unseen slot per column."""
    sizes = index.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    seen = index.join(sizes, "column_name").select(
        "column_name", "value", F.col("idx").cast("int").alias("slot"),
        (F.col("_n") + 1).alias("slots"))
    unseen = sizes.select("column_name", F.lit(None).cast("string").alias("value"),
                          F.col("_n").alias("slot"), (F.col("_n") + 1).alias("slots"))
    return seen.unionByName(unseen)


def encoding_stages(categories: Sequence[str] = CATEGORY_COLUMNS,
                    numerics: Sequence[str] = VECTOR_NUMERICS, scale: bool = True) -> list:
    """Indexer, encoder, assembler (and scaler) producing ``features``."""
    cat = [f"{c}_cat" for c in categories]
    idx = [f"{c}_idx" for c in categories]
    ohe = [f"{c}_ohe" for c in categories]
    prefixed = ", ".join(f"concat('{_PREFIX}', CAST(`{c}` AS STRING)) AS `{c}_cat`"
                         for c in categories)
    stages = [
        SQLTransformer(statement=f"SELECT *, {prefixed} FROM __THIS__"),
        StringIndexer(inputCols=cat, outputCols=idx, handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=True, handleInvalid="keep"),
        VectorAssembler(inputCols=[*numerics, *ohe], outputCol="raw_features",
                        handleInvalid="keep"),
    ]
    if scale:
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features",
                                     withMean=True, withStd=True))
    return stages


def fit_encoding(train: DataFrame, scale: bool = True) -> PipelineModel:
    """Fit the encoding (and scaling) on the given rows."""
    return Pipeline(stages=encoding_stages(scale=scale)).fit(train)


def slot_names(model: PipelineModel, numerics: Sequence[str] = VECTOR_NUMERICS,
               categories: Sequence[str] = CATEGORY_COLUMNS) -> list[str]:
    """Names of the feature slots: numerics, then ``col=value`` and ``col=(unseen)``."""
    indexer = model.stages[1]
    names = list(numerics)
    for col, labels in zip(categories, indexer.labelsArray):
        names.extend(f"{col}={v[len(_PREFIX):]}" for v in labels)
        names.append(f"{col}={UNSEEN}")
    return names


def as_array(df: DataFrame, vector: str, name: str | None = None) -> DataFrame:
    """Replace a vector column by an array of doubles."""
    return df.withColumn(name or vector, vector_to_array(F.col(vector)))


def _index_sql(training_sql: str) -> str:
    return (
        "WITH t AS (" + training_sql + "), s AS ("
        " SELECT 'key' AS column_name, key AS value FROM t UNION ALL"
        " SELECT 'mode', mode FROM t UNION ALL SELECT 'time_signature', time_signature FROM t),"
        " c AS (SELECT column_name, value, COUNT(*) AS row_count FROM s GROUP BY 1, 2)"
        " SELECT column_name, value, CAST(ROW_NUMBER() OVER (PARTITION BY column_name"
        " ORDER BY row_count DESC, value) - 1 AS DOUBLE) AS idx, row_count FROM c")


CATEGORY_INDEX_SQL = _index_sql(TRAINING_TABLE_SQL)

ONE_HOT_SLOTS_SQL = (
    "WITH i AS (" + CATEGORY_INDEX_SQL + "), n AS (SELECT column_name, COUNT(*) AS n FROM i"
    " GROUP BY column_name)"
    " SELECT i.column_name, i.value, CAST(i.idx AS INTEGER) AS slot, CAST(n.n + 1 AS INTEGER)"
    " AS slots FROM i JOIN n ON i.column_name = n.column_name UNION ALL"
    " SELECT column_name, NULL, CAST(n AS INTEGER), CAST(n + 1 AS INTEGER) FROM n")
