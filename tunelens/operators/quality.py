"""Validation and bookkeeping over raw listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions import has_text
from tunelens.operators.dedup import UNIQUE_CATALOG_SQL
from tunelens.operators.sql_forms import sql_trim
from tunelens.schema import AUDIO_FEATURES, CATALOG_COLUMNS, CATEGORY_COLUMNS

REQUIRED = [*AUDIO_FEATURES, *CATEGORY_COLUMNS]


def missing(c: str) -> Column:
    """NULL, or NaN for a floating-point column."""
    col = F.col(c)
    if c in AUDIO_FEATURES and c != "duration_ms":
        return col.isNull() | F.isnan(col)
    return col.isNull()


def quarantine_reason(required: Sequence[str] = REQUIRED) -> Column:
    """The first failing check of a listing, NULL when it passes."""
    incomplete = None
    for c in required:
        incomplete = missing(c) if incomplete is None else incomplete | missing(c)
    return (F.when(~has_text("track_id"), F.lit("missing_track_id"))
            .when(~has_text("genre"), F.lit("missing_genre"))
            .when(F.col("popularity").isNull(), F.lit("missing_popularity"))
            .when(incomplete, F.lit("incomplete")))


def split_listings(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows unchanged, failing rows with a ``reason`` column)."""
    tagged = listings.withColumn("reason", quarantine_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    failed = tagged.where(F.col("reason").isNotNull())
    return clean, failed


LISTING_QUARANTINE_SQL = (
    "SELECT *, CASE"
    f" WHEN track_id IS NULL OR {sql_trim('track_id')} = '' THEN 'missing_track_id'"
    f" WHEN genre IS NULL OR {sql_trim('genre')} = '' THEN 'missing_genre'"
    " WHEN popularity IS NULL THEN 'missing_popularity' ELSE 'incomplete' END AS reason"
    " FROM track_listings WHERE track_id IS NULL OR " + sql_trim("track_id") + " = ''"
    " OR genre IS NULL OR " + sql_trim("genre") + " = '' OR popularity IS NULL OR "
    + " OR ".join(
        f"{c} IS NULL" + (f" OR CAST({c} AS VARCHAR) IN ('nan', '-nan')"
                          if c in AUDIO_FEATURES and c != "duration_ms" else "")
        for c in REQUIRED))


def multi_genre_tracks(listings: DataFrame) -> DataFrame:
    """Track ids listed more than once: listings, distinct rows, genres, kept genre, tie.

    Two aggregations: per (id, genre) the listings and distinct catalog rows,
    then per id.  Both combine map-side, so a hot id never lands whole in one
    task.
    """
    row = F.struct(*[F.col(c) for c in CATALOG_COLUMNS])
    per_genre = (
        listings.where(F.col("track_id").isNotNull())
        .groupBy("track_id", "genre")
        .agg(F.count(F.lit(1)).alias("_rows"), F.count_distinct(row).alias("_distinct"))
    )
    # The kept genre sorts first with NULL first; order (is not NULL, genre).
    kept = F.min(F.struct(F.col("genre").isNotNull().alias("_present"),
                          F.col("genre").alias("genre"),
                          F.col("_distinct").alias("_distinct")))
    return (
        per_genre.groupBy("track_id")
        .agg(F.sum("_rows").alias("listings"),
             F.sum("_distinct").alias("distinct_rows"),
             F.count("genre").alias("genres"),
             kept.alias("_kept"))
        .where(F.col("listings") > 1)
        .select("track_id", "listings", "distinct_rows", "genres",
                F.col("_kept.genre").alias("kept_genre"),
                (F.col("_kept._distinct") >= 2).alias("tied"))
    )


MULTI_GENRE_TRACKS_SQL = (
    "WITH d AS (SELECT DISTINCT " + ", ".join(CATALOG_COLUMNS) + " FROM track_listings"
    " WHERE track_id IS NOT NULL),\n"
    " k AS (SELECT track_id, genre AS kept_genre FROM (SELECT track_id, genre, ROW_NUMBER()"
    " OVER (PARTITION BY track_id ORDER BY genre ASC NULLS FIRST) AS rn FROM d) WHERE rn = 1),\n"
    " a AS (SELECT track_id, COUNT(*) AS listings, COUNT(DISTINCT genre) AS genres"
    " FROM track_listings WHERE track_id IS NOT NULL GROUP BY track_id HAVING COUNT(*) > 1)\n"
    "SELECT a.track_id, a.listings,"
    " (SELECT COUNT(*) FROM d WHERE d.track_id = a.track_id) AS distinct_rows, a.genres,"
    " k.kept_genre, (SELECT COUNT(*) FROM d WHERE d.track_id = a.track_id"
    " AND d.genre IS NOT DISTINCT FROM k.kept_genre) >= 2 AS tied"
    " FROM a JOIN k ON a.track_id = k.track_id")


def genre_counts(listings: DataFrame, genres: Sequence[str] = ("Pop", "Rap")) -> DataFrame:
    """Raw listings per target genre, repeats counted."""
    return (listings.where(F.col("genre").isin(list(genres)))
            .groupBy("genre").agg(F.count(F.lit(1)).alias("row_count")))


GENRE_COUNTS_SQL = ("SELECT genre, COUNT(*) AS row_count FROM track_listings"
                    " WHERE genre IN ('Pop', 'Rap') GROUP BY genre")


def stage_row_counts(listings: DataFrame, training: DataFrame,
                     genres: Sequence[str] = ("Pop", "Rap")) -> DataFrame:
    """Rows at each preparation stage: raw, unique, target genres, cleaned."""
    raw = listings.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(F.col("genre").isin(list(genres))).alias("target_genres"),
    ).select(F.explode(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("row_count")),
        F.struct(F.lit("target_genres").alias("stage"),
                 F.col("target_genres").alias("row_count")))).alias("s")).select("s.*")
    unique = listings.select("track_id").distinct().agg(
        F.lit("unique").alias("stage"), F.count(F.lit(1)).alias("row_count"))
    cleaned = training.agg(F.lit("cleaned").alias("stage"),
                           F.count(F.lit(1)).alias("row_count"))
    return raw.unionByName(unique).unionByName(cleaned)


def stage_row_counts_sql(cleaned_sql: str) -> str:
    return (
        "WITH" + UNIQUE_CATALOG_SQL + ",\n c AS (" + cleaned_sql + ")\n"
        "SELECT 'raw' AS stage, COUNT(*) AS row_count FROM track_listings UNION ALL"
        " SELECT 'unique', COUNT(*) FROM u UNION ALL"
        " SELECT 'target_genres', COUNT(*) FROM track_listings WHERE genre IN ('Pop', 'Rap')"
        " UNION ALL SELECT 'cleaned', COUNT(*) FROM c")


# Typographic apostrophe folded into the plain one when comparing genre spellings.
_APOSTROPHES = ("’", "'")


def normalized_genre(c: str = "genre") -> Column:
    """Genre folded for comparison: outer spaces removed, lower case, plain apostrophe."""
    return F.lower(F.replace(F.trim(F.col(c), F.lit(" ")), F.lit(_APOSTROPHES[0]),
                             F.lit(_APOSTROPHES[1])))


def genre_spelling_variants(listings: DataFrame) -> DataFrame:
    """Genres stored under more than one spelling.

    Raw listings are grouped by the folded genre; every folded genre with two
    or more stored spellings gets one row per spelling: its listings, and
    whether it is the most listed spelling (ties to the smaller spelling).
    """
    counts = (listings.where(has_text("genre"))
              .groupBy(normalized_genre().alias("normalized"), "genre")
              .agg(F.count(F.lit(1)).alias("listings")))
    per_norm = counts.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.min(F.struct((-F.col("listings")).alias("_neg"), F.col("genre").alias("genre")))
        .getField("genre").alias("_main"))
    return (counts.join(per_norm.where(F.col("spellings") > 1), "normalized", "inner")
            .select("normalized", "genre", "listings", "spellings",
                    (F.col("genre") == F.col("_main")).alias("is_main")))


def with_usual_genres(listings: DataFrame) -> DataFrame:
    """Listings with every genre replaced by the most listed of its spellings.

    Ties go to the first spelling in binary order; NULL stays NULL.
    """
    counts = listings.where(F.col("genre").isNotNull()).groupBy("genre").agg(
        F.count(F.lit(1)).alias("_n"))
    usual = counts.groupBy(normalized_genre().alias("_folded")).agg(
        F.min(F.struct(-F.col("_n"), "genre"))["genre"].alias("_usual"))
    spellings = counts.select("genre", normalized_genre().alias("_folded")).join(
        usual, "_folded").select("genre", "_usual")
    return listings.join(spellings, "genre", "left").withColumn("genre", F.col("_usual")).drop("_usual")


GENRE_SPELLING_VARIANTS_SQL = (
    "WITH c AS (SELECT lower(replace(trim(genre, ' '), '’', '''')) AS normalized, genre,"
    " COUNT(*) AS listings FROM track_listings WHERE genre IS NOT NULL AND trim(genre, ' ') <> ''"
    " GROUP BY 1, 2),"
    " m AS (SELECT normalized, COUNT(*) AS spellings, arg_min(genre, struct_pack(a := -listings,"
    " b := genre)) AS main FROM c GROUP BY normalized HAVING COUNT(*) > 1)"
    " SELECT c.normalized, c.genre, c.listings, m.spellings, c.genre = m.main AS is_main"
    " FROM c JOIN m ON c.normalized = m.normalized")

# A listing counts as late when it lands this long after its snapshot time.
LATE_AFTER_SECONDS = 2 * 24 * 3600


def feed_delivery_lag(listings: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per feed file: rows, late rows, the largest delay and the arrival window.

    The delay is ``received_at - listed_at`` in seconds; rows landing
    ``late_after`` seconds or more after their snapshot are late.
    """
    lag = (F.unix_micros("received_at") - F.unix_micros("listed_at")) / F.lit(1_000_000)
    return listings.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag >= late_after).alias("late_rows"),
        F.max(lag).cast("double").alias("max_lag_seconds"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))


FEED_DELIVERY_LAG_SQL = (
    "SELECT feed_file, COUNT(*) AS rows,"
    " COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(listed_at) >= 172800000000)"
    " AS late_rows, MAX((epoch_us(received_at) - epoch_us(listed_at)) / 1000000.0)"
    " AS max_lag_seconds, MIN(received_at) AS first_received_at,"
    " MAX(received_at) AS last_received_at FROM track_listings GROUP BY feed_file")


def genre_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per genre of either catalog, its tracks and mean popularity in both."""
    both = before.select("genre", "popularity", F.lit("before").alias("_at")).unionByName(
        after.select("genre", "popularity", F.lit("after").alias("_at")))
    return both.groupBy("genre").agg(
        *[F.count_if(F.col("_at") == at).alias(f"tracks_{at}") for at in ("before", "after")],
        *[F.avg(F.when(F.col("_at") == at, F.col("popularity"))).alias(f"avg_popularity_{at}")
          for at in ("before", "after")])
