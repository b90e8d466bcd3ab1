"""Embedding whitening: uncorrelated components of variance one.

The centred vectors are the rows of one tall matrix.  Every task reduces its
rows to a triangle with the same sums of products (a blockwise QR
factorisation), and triangles are reduced together until one is left, no wider
than a vector.  Its singular values and right singular vectors
(:mod:`tunelens.llm.singular_values`) are the components; the covariance matrix,
which would square every rounding error, is never formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, LongType, StructField, StructType

from tunelens.llm.corpus import stored
from tunelens.llm.singular_values import principal_directions

#: Triangles that one task reduces to the next.
FAN_IN = 16
_MOST_DIGITS = 10 ** 38


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(rows: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(ends, pa.array(rows.ravel(), pa.float64()))


def triangle(rows: DataFrame, width: int) -> np.ndarray:
    """The triangular factor of the matrix whose rows are the arrays in the only column of ``rows``.

    Rows of a triangle are rows like any other, so they may be dealt over
    tasks in any way.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((0, width))
        for batch in batches:
            if batch.num_rows:
                found = np.linalg.qr(np.vstack((found, _matrix(batch.column(0), width))), mode="r")
        if len(found):
            yield pa.RecordBatch.from_arrays([_lists(found)], names=["row"])

    factors = stored(rows.mapInArrow(reduce, "row array<double>"), "whitening/triangles")
    blocks = -(-factors.count() // width)
    while blocks > 1:
        blocks = -(-blocks // FAN_IN)
        factors = factors.repartition(blocks).mapInArrow(reduce, "row array<double>")
    last = [r.row for r in factors.collect()]
    return np.vstack((np.array(last).reshape(-1, width), np.zeros((width - len(last), width))))


def whiten(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", most: int = 32,
           steps: int = 64) -> DataFrame:
    """The vectors of ``column`` as their ``most`` strongest components, each of variance one.

    Entries are first rounded down to multiples of ``1 / steps``, so that sums
    over all vectors are exact in any order.  Returns one row per vector:
    ``key``; ``n``, the number of vectors; ``deviation``, the sum over entries
    of the square of ``n`` times the entry less its sum, in steps and exact
    (null beyond 38 digits); ``whitened``, the components from the strongest
    down; ``explained``, each component's share of the variance; and
    ``identity_error``, the largest entry by which the covariance of
    ``whitened`` misses the identity.

    Vectors that are null, empty or hold a null or an entry that is not finite
    are left out, and so are those of another length than most (the greater of
    two equally common lengths counts).  Directions without variance have no
    component, so equal vectors have none at all.  Repeated rows count each
    time, null keys stay, other columns are ignored.
    """
    entry = F.col(column)
    whole = entry.isNotNull() & (F.size(entry) > 0) & F.forall(
        entry, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    grid = vectors.where(whole).select(
        F.col(key), F.transform(entry, lambda x: F.floor(x.cast("double") * steps)).alias("x"))
    length = grid.groupBy(F.size("x").alias("width")).count().orderBy(
        F.desc("count"), F.desc("width")).first()
    schema = StructType([
        vectors.schema[key], StructField("n", LongType()), StructField("deviation", DecimalType(38, 0)),
        StructField("whitened", ArrayType(DoubleType())), StructField("explained", ArrayType(DoubleType())),
        StructField("identity_error", DoubleType())])
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, n = length["width"], length["count"]
    grid = grid.where(F.size("x") == width)
    sums = [int(r.total) for r in grid.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(
        F.sum(F.col("x").cast("decimal(20,0)")).alias("total")).orderBy("at").collect()]
    base = np.array([s // n for s in sums], dtype=np.int64)
    rest = [s % n for s in sums]

    def centred(x: np.ndarray) -> np.ndarray:
        return (x.astype(float) - base if _wide(x) else (x - base).astype(float)) - np.array(rest) / n

    def _wide(x: np.ndarray) -> bool:
        return bool(len(x)) and max(np.abs(x.astype(float)).max(), np.abs(base.astype(float)).max()) > 2 ** 60

    def deviations(x: np.ndarray) -> list[Decimal | None]:
        most_off = np.abs(centred(x)).max(initial=0) + 1
        if width * (n * most_off) ** 2 < 2 ** 62:
            found = ((n * (x - base) - np.array(rest)) ** 2).sum(axis=1).tolist()
        else:
            off = n * x.astype(object) - np.array(sums, dtype=object)
            found = (off * off).sum(axis=1).tolist()
        return [Decimal(v) if v < _MOST_DIGITS else None for v in found]

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([_lists(centred(_matrix(batch.column(0), width)))], names=["row"])

    values, directions = principal_directions(
        triangle(grid.select("x").mapInArrow(centre, "row array<double>"), width), width)
    explained = (values / values.sum())[:most].tolist()
    scaled = directions[:, :most] / np.sqrt(values[:most] / n)
    parts = scaled.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [_lists(centred(_matrix(batch.column(0), width)) @ scaled)], names=["row"])

    error = 0.0
    if parts:
        factor = triangle(grid.select("x").mapInArrow(project, "row array<double>"), parts)
        error = float(np.abs(factor.T @ factor / n - np.eye(parts)).max())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = _matrix(batch.column(1), width), batch.num_rows
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([n] * rows, pa.int64()),
                pa.array(deviations(x), pa.decimal128(38, 0)), _lists(centred(x) @ scaled),
                pa.array([explained] * rows, pa.list_(pa.float64())), pa.array([error] * rows, pa.float64()),
            ], names=schema.names)

    return grid.mapInArrow(describe, schema)
