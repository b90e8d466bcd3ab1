"""Scores of tracks by models that never saw them.

The tracks are dealt into folds by their id, and each fold is scored by a
ridge regression fitted on all the others.  Such a fit needs only the sums of
products of its inputs, and the sums of all folds but one are the total less
that fold's: one pass over the tracks serves every model.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.ml.encoding import fit_encoding
from tunelens.ml.training import TARGET_GENRES, VECTOR_NUMERICS, training_table

FOLDS = 10
#: Shrinkage of the coefficients, in tracks: it matters only where a value is rare.
RIDGE = 5.0


def bounded_inputs(encoded: DataFrame) -> DataFrame:
    """Add ``_x``: a constant, the scaled features, and bounded squares of the numeric ones.

    A feature can pull a popularity both ways from its middle, hence the
    squares.  Values beyond four standard deviations count as four, so that a
    damaged one can't decide a fit; a feature with an infinite value has no
    scale and is left out.
    """
    features = F.transform(vector_to_array("features"), lambda v: F.greatest(
        F.least(F.nanvl(v, F.lit(0.0)), F.lit(4.0)), F.lit(-4.0)))
    squares = F.transform(F.slice("_f", 1, len(VECTOR_NUMERICS)), lambda v: v * v)
    return encoded.withColumn("_f", features).withColumn(
        "_x", F.concat(F.array(F.lit(1.0)), "_f", squares)).drop("_f")


def _coefficients(rows: DataFrame, folds: int) -> list[list[float]]:
    """For each fold, the coefficients fitted on the rows of all others."""
    with_label = rows.select("_fold", F.concat("_x", F.array(F.col("popularity").cast("double"))).alias("v"))
    width = len(with_label.select("v").first()["v"])
    products = with_label.select("_fold", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("i"), "v").select(
        "_fold", "i", F.transform("v", lambda x: x * F.get("v", F.col("i"))).alias("row"))
    sums = products.groupBy("_fold", "i").agg(
        *[F.sum(F.col("row")[j]).alias(f"s{j}") for j in range(width)]).collect()
    by_fold = np.zeros((folds, width, width))
    for fold, i, *row in sums:
        by_fold[fold, i] = row
    found = []
    for own in by_fold:
        others = by_fold.sum(axis=0) - own
        shrink = RIDGE * np.eye(width - 1)
        shrink[0, 0] = 1e-9  # the constant is free
        found.append(np.linalg.solve(others[:-1, :-1] + shrink, others[:-1, -1]).tolist())
    return found


def undervalued_tracks(u: DataFrame, genres: Sequence[str] = TARGET_GENRES, folds: int = FOLDS) -> DataFrame:
    """Every complete track of ``genres`` with the popularity that its sound promises.

    ``u`` is the unique catalog.  ``prediction`` comes from a model fitted on
    other tracks only; ``gap`` is the prediction less the popularity, high for
    undervalued tracks.  The encoding of keys, modes and time signatures is
    shared by all folds; one that the other folds lack adds nothing.
    """
    rows = training_table(u, genres)
    if rows.isEmpty():
        return rows.select("track_id", "genre", "track_name", "artist_name", "popularity",
                           F.lit(0.0).alias("prediction"), F.lit(0.0).alias("gap"))
    encoded = bounded_inputs(fit_encoding(rows).transform(rows)).withColumn(
        "_fold", F.pmod(F.xxhash64("track_id"), F.lit(folds)).cast("int"))
    models = F.array(*[F.array(*[F.lit(c) for c in m]) for m in _coefficients(encoded, folds)])
    promised = F.aggregate(F.zip_with("_x", F.get(models, F.col("_fold")), lambda x, c: x * c),
                           F.lit(0.0), lambda total, v: total + v)
    return encoded.select("track_id", "genre", "track_name", "artist_name", "popularity",
                          promised.alias("prediction")).withColumn(
        "gap", F.col("prediction") - F.col("popularity"))
