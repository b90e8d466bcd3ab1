"""Jobs that build, store, export and check the unique catalog."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelens.ml.training import label_summary as label_stats
from tunelens.ml.training import training_table
from tunelens.operators import cohorts, dedup, quality, score_history
from tunelens.operators import sound_groups as groups
from tunelens.operators.dedup import CATALOG_DEDUP_SQL, unique_catalog
from tunelens.schema import AUDIO_FEATURES, CATALOG_COLUMNS, CATALOG_SCHEMA, LISTING_METADATA
from tunelens.sources import feed
from tunelens.sources.csv_files import read_catalog_csv, write_catalog_csv
from tunelens.sources.tables import (
    FEED_LINES, LISTINGS, THRESHOLDS, newest_run, output_dir, read_table, write_table,
)

# Folder value that stands for an empty-string genre (Spark would otherwise
# store it with the NULL genre).
EMPTY_GENRE_FOLDER = "__EMPTY_GENRE__"

# Default cutoff of the as-of rebuild.
DEFAULT_AS_OF = datetime.datetime(2026, 4, 1, tzinfo=datetime.timezone.utc)


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LISTINGS)


def store_unique_catalog(listings: DataFrame, path: str) -> DataFrame:
    """Write the unique catalog and its raw/unique row counts; return the stored table.

    The catalog lands in ``<path>/catalog`` and the counts in
    ``<path>/counts``; the returned DataFrame reads the written files, so
    later work starts from them, not from the dedup plan.
    """
    spark = listings.sparkSession
    write_table(unique_catalog(listings), f"{path}/catalog")
    stored = spark.read.parquet(f"{path}/catalog")
    counts = (listings.agg(F.lit("raw").alias("stage"), F.count(F.lit(1)).alias("row_count"))
              .unionByName(stored.agg(F.lit("unique").alias("stage"),
                                      F.count(F.lit(1)).alias("row_count"))))
    write_table(counts.coalesce(1), f"{path}/counts")
    return stored


def catalog_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicate the listings, store the unique catalog and its counts."""
    return store_unique_catalog(_listings(spark, tables_dir),
                                output_dir(spark, "unique_catalog", out_dir))


def catalog_as_of(spark: SparkSession, tables_dir: str,
                  cutoff: datetime.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The unique catalog over the listings received up to ``cutoff``."""
    rows = _listings(spark, tables_dir).where(F.col("received_at") <= F.lit(cutoff))
    return unique_catalog(rows)


CATALOG_AS_OF_SQL = CATALOG_DEDUP_SQL.replace(
    "FROM track_listings",
    "FROM track_listings WHERE received_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'")


def export_by_genre(u: DataFrame, path: str) -> None:
    """Write ``u`` to the new folder ``path``, one subfolder per genre value as stored.

    Rows are gathered by genre first, so a small genre is one file and a large
    one is split over several tasks.
    """
    folder = F.when(F.col("genre") == F.lit(""), F.lit(EMPTY_GENRE_FOLDER)).otherwise(
        F.col("genre"))
    write_table(u.withColumn("genre", folder).hint("rebalance", "genre"), path,
                partition_by=["genre"])


def read_genre_export(spark: SparkSession, path: str, genre: str | None = None) -> DataFrame:
    """Read a genre export back (all folders, or only the folder of ``genre``).

    ``path`` is one export, or the folder that exports are written to: then the
    newest complete one counts, which so replaces those before it as a whole.
    """
    path = newest_run(spark, path)
    schema = T.StructType([f for f in CATALOG_SCHEMA.fields if f.name != "genre"]
                          + [T.StructField("genre", T.StringType())])
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    df = df.withColumn("genre", F.when(F.col("genre") == F.lit(EMPTY_GENRE_FOLDER), F.lit(""))
                       .otherwise(F.col("genre")))
    if genre is not None:
        df = df.where(F.col("genre") == F.lit(genre))
    return df.select(*CATALOG_COLUMNS)


def catalog_export_by_genre(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Export the unique catalog split by genre and read it back."""
    path = output_dir(spark, "catalog_by_genre", out_dir)
    export_by_genre(unique_catalog(_listings(spark, tables_dir)), path)
    return read_genre_export(spark, path)


def catalog_csv_roundtrip(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write the unique catalog as quoted CSV and read it back with the fixed schema."""
    path = output_dir(spark, "catalog_csv", out_dir)
    write_catalog_csv(unique_catalog(_listings(spark, tables_dir)), path)
    return read_catalog_csv(spark, path, mode="quoted")


CATALOG_CSV_ROUNDTRIP_SQL = (
    "WITH" + CATALOG_DEDUP_SQL[len("WITH"):].replace("\nSELECT * FROM u", "") + "\nSELECT "
    + ", ".join(f"NULLIF({f.name}, '') AS {f.name}" if f.dataType.simpleString() == "string"
                else f.name for f in CATALOG_SCHEMA.fields) + " FROM u")


def import_csv(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Store delivered catalog CSV files as a typed Parquet table for all later jobs."""
    path = output_dir(spark, "catalog_import", out_dir)
    write_table(read_catalog_csv(spark, csv_path), path)
    return spark.read.parquet(path)


def _delivered(lines: DataFrame, received_at: datetime.datetime | None) -> DataFrame:
    """The sound records of feed files as listings, dated by the day in each file's path."""
    day = F.nullif(F.regexp_extract("feed_file", r"(\d{4}-\d{2}-\d{2})", 1), F.lit(""))
    return feed.load_sound_feed(lines).withColumns({
        "listed_at": F.try_to_timestamp(F.concat(day, F.lit("T00:00:00Z"))),
        "received_at": F.current_timestamp() if received_at is None else F.lit(received_at)})


def catalog_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    received_at: datetime.datetime | None = None) -> DataFrame:
    """Add a delivery's feed files to the listings held so far; report the change per genre.

    Stores the damaged records with their reason, the merged listings and the
    refreshed unique catalog.  The stored listings keep their file, snapshot and
    arrival times, so they serve as the listings held for the next delivery and
    for the catalog of a past date.  ``received_at`` is the delivery's arrival,
    by default now.
    """
    root = output_dir(spark, "catalog_refresh", out_dir)
    held, lines = _listings(spark, tables_dir), read_table(spark, tables_dir, FEED_LINES)
    write_table(feed.quarantine_feed(lines), f"{root}/quarantine")
    write_table(held.select(*CATALOG_COLUMNS, *LISTING_METADATA).unionByName(
        _delivered(lines, received_at)), f"{root}/listings")
    write_table(unique_catalog(spark.read.parquet(f"{root}/listings")), f"{root}/catalog")
    return quality.genre_changes(unique_catalog(held, ["genre", "popularity"]),
                                 spark.read.parquet(f"{root}/catalog"))


def listing_quarantine(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Split the listings into a clean table and a quarantine table with reasons."""
    clean, failed = quality.split_listings(_listings(spark, tables_dir))
    root = output_dir(spark, "listing_quarantine", out_dir)
    write_table(clean, f"{root}/clean")
    write_table(failed, f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def multi_genre_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.multi_genre_tracks(_listings(spark, tables_dir))


def genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.genre_counts(_listings(spark, tables_dir))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = _listings(spark, tables_dir)
    return quality.stage_row_counts(listings, training_table(listings))


def ml_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_table(_listings(spark, tables_dir))


def label_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_stats(training_table(_listings(spark, tables_dir)))


def track_cohort_labels(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Label every unique track of a threshold genre and store the labelled catalog."""
    table = read_table(spark, tables_dir, THRESHOLDS)
    u = unique_catalog(_listings(spark, tables_dir), ["genre", "popularity", "energy", "valence"],
                       table)
    labels = cohorts.track_cohort_labels(u, table)
    path = output_dir(spark, "track_cohort_labels", out_dir)
    write_table(labels, path)
    return spark.read.parquet(path)


def genre_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.genre_spelling_variants(_listings(spark, tables_dir))


def feed_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.feed_delivery_lag(_listings(spark, tables_dir))


def normalized_catalog_dedup(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Store the unique catalog with every genre under its most listed spelling."""
    path = output_dir(spark, "normalized_catalog", out_dir)
    write_table(unique_catalog(quality.with_usual_genres(_listings(spark, tables_dir))), path)
    return spark.read.parquet(path)


def catalog_changes(spark: SparkSession, tables_dir: str,
                    first: datetime.datetime = DEFAULT_AS_OF,
                    second: datetime.datetime = datetime.datetime(
                        2026, 7, 1, tzinfo=datetime.timezone.utc)) -> DataFrame:
    """What copies of the unique catalog as of ``first`` need to match it as of ``second``."""
    return dedup.catalog_changes(_listings(spark, tables_dir), first, second)


def catalog_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every version of the unique catalog's rows, so that reports can be rerun for any date."""
    path = output_dir(spark, "catalog_history", out_dir)
    write_table(dedup.catalog_history(_listings(spark, tables_dir)), path)
    return spark.read.parquet(path)


def threshold_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a summary of scores per genre and month, and follow the thresholds of three months with them."""
    path = output_dir(spark, "monthly_scores", out_dir)
    write_table(score_history.monthly_scores(_listings(spark, tables_dir)), path)
    return score_history.thresholds_over_time(spark.read.parquet(path))


def sound_groups(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store eight groups of tracks by their sound, and each group's profile."""
    path = output_dir(spark, "sound_groups", out_dir)
    tracks, profiles = groups.sound_groups(unique_catalog(_listings(spark, tables_dir), AUDIO_FEATURES))
    write_table(tracks, f"{path}/tracks")
    write_table(profiles, f"{path}/profiles")
    return spark.read.parquet(f"{path}/tracks")
