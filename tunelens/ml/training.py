"""Training rows of the popularity regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.schema import CATALOG_COLUMNS, CATEGORY_COLUMNS

# The ten numeric inputs, in the order of the assembled feature vector.
NUMERIC_INPUTS = [
    "danceability",
    "energy",
    "loudness",
    "tempo",
    "speechiness",
    "valence",
    "duration_ms",
    "acousticness",
    "liveness",
    "instrumentalness",
]

# The same inputs as they enter the vector (duration in seconds).
VECTOR_NUMERICS = [c if c != "duration_ms" else "duration_s" for c in NUMERIC_INPUTS]

TARGET_GENRES = ("Pop", "Rap")


def training_table(listings: DataFrame, genres: Sequence[str] = TARGET_GENRES) -> DataFrame:
    """Raw listings of the target genres, cleaned for fitting.

    Not deduplicated: repeated rows stay.  The ten numeric inputs become
    doubles; rows with a NULL or NaN input, a NULL category or a NULL label are
    dropped (an empty key is a value).  ``duration_s`` is added.
    """
    rows = listings.where(F.col("genre").isin(list(genres))).withColumns(
        {c: F.col(c).try_cast("double") for c in NUMERIC_INPUTS})
    complete = F.col("popularity").isNotNull()
    for c in NUMERIC_INPUTS:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    for c in CATEGORY_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return rows.where(complete).select(
        *CATALOG_COLUMNS, (F.col("duration_ms") / F.lit(1000.0)).alias("duration_s"))


TRAINING_TABLE_SQL = (
    "SELECT genre, artist_name, track_name, track_id, popularity, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" if c in NUMERIC_INPUTS else c
                for c in CATALOG_COLUMNS[5:])
    + ", CAST(duration_ms AS DOUBLE) / 1000.0 AS duration_s FROM track_listings"
    " WHERE genre IN ('Pop', 'Rap') AND popularity IS NOT NULL AND "
    + " AND ".join(f"{c} IS NOT NULL AND CAST(CAST({c} AS DOUBLE) AS VARCHAR)"
                   " NOT IN ('nan', '-nan')" for c in NUMERIC_INPUTS)
    + " AND " + " AND ".join(f"{c} IS NOT NULL" for c in CATEGORY_COLUMNS))


def label_summary(training: DataFrame, label: str = "popularity") -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of the label."""
    y = F.col(label)
    return training.agg(
        F.count(y).alias("count"), F.avg(y).alias("mean"), F.stddev_samp(y).alias("stddev"),
        F.min(y).alias("min"), F.max(y).alias("max"))


LABEL_SUMMARY_SQL = (
    "SELECT COUNT(popularity) AS count, AVG(popularity) AS mean,"
    " STDDEV_SAMP(popularity) AS stddev, MIN(popularity) AS min, MAX(popularity) AS max"
    " FROM (" + TRAINING_TABLE_SQL + ")")
