"""Report jobs: chart tables, the market report, the report batch and the dashboard.

The batch jobs build the unique catalog once, store it, and run every
analysis over the stored table, so each analysis reads only its own columns
from Parquet instead of deduplicating again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelens.operators import cohorts, reports, segments, similarity
from tunelens.operators.dedup import unique_catalog
from tunelens.plans import regression
from tunelens.plans.catalog import store_unique_catalog
from tunelens.sources.tables import LISTINGS, output_dir, read_table, write_table

# The fourteen analyses of the market report, in report order.
ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "market_opportunity": segments.market_opportunity,
    "top_items_vs_segment": segments.top_items_vs_segment,
    "segment_percentiles": segments.segment_percentiles,
    "hit_profile": cohorts.hit_profile,
    "hit_contrast": cohorts.hit_contrast,
    "mood_quadrants": cohorts.mood_quadrants,
    "best_mood": cohorts.best_mood,
    "emerging_artists": segments.emerging_artists,
    "near_hit_profile": cohorts.near_hit_profile,
    "near_hit_contrast": cohorts.near_hit_contrast,
    "single_segment_percentiles": segments.single_segment_percentiles,
    "sleeper_tracks": similarity.sleeper_tracks,
    "hit_rate_by_key": cohorts.hit_rate_by_key,
    "hit_rate_by_time_signature": cohorts.hit_rate_by_time_signature,
}

STATUS_SCHEMA = T.StructType([
    T.StructField("idx", T.IntegerType()),
    T.StructField("analysis", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("error", T.StringType()),
])


def _u(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return unique_catalog(read_table(spark, tables_dir, LISTINGS), columns)


def report_pivot_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pivot_mean(_u(spark, tables_dir, ["genre", "popularity", "time_signature"]))


def report_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.series(_u(spark, tables_dir))


def report_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_values(_u(spark, tables_dir,
                                 ["genre", "popularity", "artist_name", "track_name"]))


def report_column_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.column_means(_u(spark, tables_dir), reports.NUMERIC_COLUMNS)


def report_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty tracks; only their listings are deduplicated."""
    listings = read_table(spark, tables_dir, LISTINGS)
    ids = listings.select(F.col("track_id").alias("_id")).distinct().orderBy(
        F.col("_id").asc_nulls_first()).limit(reports.PREVIEW_ROWS)
    first = listings.join(F.broadcast(ids), F.col("track_id").eqNullSafe(F.col("_id")), "left_semi")
    return reports.preview(unique_catalog(first))


def _store(result: DataFrame, path: str) -> int:
    write_table(result, path)
    return result.sparkSession.read.parquet(path).count()


def market_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  parallelism: int = 4) -> DataFrame:
    """Deduplicate once, run and store all fourteen analyses, return their row counts.

    The analyses are independent jobs over the stored catalog; up to
    ``parallelism`` of them are submitted at once so their small final
    stages overlap instead of leaving the cluster idle.
    """
    root = output_dir(spark, "market_report", out_dir)
    u = store_unique_catalog(read_table(spark, tables_dir, LISTINGS), f"{root}/unique_catalog")
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = pool.map(lambda item: _store(item[1](u), f"{root}/{item[0]}"), ANALYSES.items())
        rows = list(zip(ANALYSES, counts))
    schema = "analysis string, row_count bigint"
    write_table(spark.createDataFrame(rows, schema), f"{root}/row_counts")
    return spark.read.parquet(f"{root}/row_counts")


def run_batch(spark: SparkSession, u: DataFrame, root: str, n: int = 4,
              names: Sequence[str] = tuple(ANALYSES)) -> list[tuple]:
    """Run the first ``n`` named analyses over ``u``; a failure is recorded, not raised."""
    status = []
    for i, name in enumerate(list(names)[:n], start=1):
        try:
            fn = ANALYSES.get(name)
            if fn is None:
                raise KeyError(f"unknown analysis {name!r}")
            status.append((i, name, _store(fn(u), f"{root}/{name}"), None))
        except Exception as exc:  # one failing analysis must not stop the batch
            status.append((i, name, None, f"{type(exc).__name__}: {exc}" or "failed"))
    return status


def report_batch(spark: SparkSession, tables_dir: str, n: int = 4,
                 names: Sequence[str] = tuple(ANALYSES), out_dir: str | None = None) -> DataFrame:
    """The dashboard's analyses over one stored catalog, with a status row for each."""
    root = output_dir(spark, "report_batch", out_dir)
    u = store_unique_catalog(read_table(spark, tables_dir, LISTINGS), f"{root}/unique_catalog")
    status = run_batch(spark, u, root, n, names)
    write_table(spark.createDataFrame(status, STATUS_SCHEMA), f"{root}/status")
    return spark.read.parquet(f"{root}/status")


def dashboard_build(spark: SparkSession, tables_dir: str, query_limit: int = 4,
                    skip_query: bool = False, skip_ml: bool = False,
                    out_dir: str | None = None) -> DataFrame:
    """Everything the dashboard shows: report analyses, the regression and status rows."""
    root = output_dir(spark, "dashboard", out_dir)
    status: list[tuple] = []
    if not skip_query:
        try:
            u = store_unique_catalog(read_table(spark, tables_dir, LISTINGS),
                                     f"{root}/unique_catalog")
            status = run_batch(spark, u, f"{root}/analyses", query_limit)
        except Exception as exc:  # the regression still runs
            status = [(1, "unique_catalog", None, f"{type(exc).__name__}: {exc}")]
    if not skip_ml:
        try:
            models = regression.popularity_model_run(spark, tables_dir, root)
            status.append((query_limit + 1, "regression", models.count(), None))
        except Exception as exc:  # recorded in the status table
            status.append((query_limit + 1, "regression", None,
                           f"{type(exc).__name__}: {exc}"))
    write_table(spark.createDataFrame(status, STATUS_SCHEMA), f"{root}/status")
    return spark.read.parquet(f"{root}/status").orderBy("idx")
