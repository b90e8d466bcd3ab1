"""Run SQL over the catalog's views.

``register_views`` names the tables of a catalog folder, and the unique
catalog, as temporary views, so existing SQL keeps working on top of the
library.  ``run_per_binding`` runs one parameterized statement for each set of
bindings (for instance one per genre and cut-off) with Spark's named
parameter markers, never by formatting values into the text, and stacks the
results under a leading column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.operators.dedup import unique_catalog
from tunelens.sources.tables import LISTINGS, THRESHOLDS, output_dir, read_table, write_table

UNIQUE_VIEW = "unique_tracks"


def register_views(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> None:
    """Create ``track_listings``, ``genre_thresholds`` and ``unique_tracks`` views.

    With ``store_dir`` the unique catalog is written there once and the view
    reads the stored table, so every statement reuses one deduplication.
    """
    listings = read_table(spark, tables_dir, LISTINGS)
    listings.createOrReplaceTempView(LISTINGS)
    read_table(spark, tables_dir, THRESHOLDS).createOrReplaceTempView(THRESHOLDS)
    u = unique_catalog(listings)
    if store_dir is not None:
        path = output_dir(spark, UNIQUE_VIEW, store_dir)
        write_table(u, path)
        u = spark.read.parquet(path)
    u.createOrReplaceTempView(UNIQUE_VIEW)


def run_per_binding(spark: SparkSession, sql: str, bindings: Sequence[Mapping[str, object]],
                    label: str) -> DataFrame:
    """Run ``sql`` once per binding and union the results under column ``label``.

    Each binding must hold a value for ``label``; all its entries are passed
    as named parameters (``:name`` in the statement).
    """
    out = None
    for args in bindings:
        part = spark.sql(sql, args=dict(args)).select(
            F.lit(args[label]).alias(label), "*")
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no bindings")
    return out


# Hit rate by whole minutes of length, for one genre and hit cut.
HIT_RATE_BY_LENGTH_STATEMENT = """
SELECT FLOOR(duration_ms / 60000) AS minutes, COUNT(*) AS total_tracks,
       CAST(ROUND(100.0 * COUNT_IF(popularity >= :cut) / COUNT(*), 2) AS DOUBLE) AS hit_rate
FROM unique_tracks
WHERE genre = :genre AND duration_ms IS NOT NULL
GROUP BY 1
HAVING COUNT(*) >= 30
"""


def sql_hit_rate_by_length(
        spark: SparkSession, tables_dir: str, statement: str = HIT_RATE_BY_LENGTH_STATEMENT,
        bindings: Sequence[Mapping[str, object]] = (
            {"genre": "Pop", "cut": 77}, {"genre": "Rap", "cut": 73})) -> DataFrame:
    """Run an analyst's statement over the catalog views, once per set of named values."""
    register_views(spark, tables_dir)
    return run_per_binding(spark, statement, bindings, "genre")
