"""Sleeper tracks: unpopular tracks whose audio lies closest to a hit profile.

The hit profile (center) is the mean of five features over a genre's hits.
A candidate's distance is ``sqrt(sum(((x - mu) / d) ** 2))`` with ``d = mu``
(``|mu|`` for loudness), i.e. each feature is scaled by its own mean.  A
candidate with a missing feature, or a genre with a zero or missing center
value, has no distance and is left out.

The centers are one row per genre and are attached with a broadcast join on
the genre (one row for a single genre, at most one per threshold genre); the
best ``k`` come from a top-k sort or from a row-number limit per genre, which
Spark applies before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions import clean_double, mean_double
from tunelens.operators.cohorts import Cuts, with_cuts
from tunelens.operators.dedup import with_unique_catalog
from tunelens.operators.sql_forms import sql_clean, sql_exact
from tunelens.schema import PROFILE_FEATURES


def hit_centers(hits: DataFrame, features: Sequence[str] = PROFILE_FEATURES) -> DataFrame:
    """Per genre, the mean of each feature over its hit rows (NaN as NULL)."""
    return hits.groupBy("genre").agg(
        *[mean_double(f).alias(f"_mu_{f}") for f in features])


def distance_to_center(features: Sequence[str] = PROFILE_FEATURES) -> Column:
    """Mean-scaled Euclidean distance of a row to its attached center."""
    total = None
    for f in features:
        mu = F.col(f"_mu_{f}")
        scale = F.abs(mu) if f == "loudness" else mu
        term = F.pow(F.try_divide(clean_double(f) - mu, scale), 2)
        total = term if total is None else total + term
    return F.sqrt(total)


def sleeper_tracks(u: DataFrame, segment: str = "R&B", hit_min: int = 54, below: int = 49,
                   k: int = 5, features: Sequence[str] = PROFILE_FEATURES) -> DataFrame:
    """The ``k`` candidates (score below ``below``) nearest the genre's hit profile."""
    seg = u.where(F.col("genre") == F.lit(segment))
    centers = hit_centers(seg.where(F.col("popularity") >= hit_min), features)
    candidates = seg.where(F.col("popularity").isNotNull() & (F.col("popularity") < below))
    scored = (candidates.join(F.broadcast(centers), "genre", "inner")
              .withColumn("_distance", distance_to_center(features))
              .where(F.col("_distance").isNotNull()))
    return (
        scored.orderBy(F.col("_distance").asc(), F.col("track_id").asc_nulls_first())
        .limit(k)
        .select("track_name", "artist_name", "popularity",
                F.round("_distance", 4).alias("audio_distance"))
    )


def _distance_sql(features: Sequence[str]) -> str:
    terms = []
    for f in features:
        scale = f"abs(mu_{f})" if f == "loudness" else f"mu_{f}"
        terms.append(f"power(({sql_clean(f)} - mu_{f}) / NULLIF({scale}, 0), 2)")
    return "sqrt(" + " + ".join(terms) + ")"


def _center_sql(features: Sequence[str]) -> str:
    return ", ".join(f"CAST(AVG({sql_exact(f)}) AS DOUBLE) AS mu_{f}" for f in features)


SLEEPER_TRACKS_SQL = with_unique_catalog(
    f", c AS (SELECT {_center_sql(PROFILE_FEATURES)} FROM u"
    " WHERE genre = 'R&B' AND popularity >= 54)\n"
    f", d AS (SELECT u.*, {_distance_sql(PROFILE_FEATURES)} AS dist FROM u, c"
    " WHERE genre = 'R&B' AND popularity IS NOT NULL AND popularity < 49)\n"
    ", r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY dist, track_id NULLS FIRST) AS rk"
    " FROM d WHERE dist IS NOT NULL)\n"
    "SELECT track_name, artist_name, popularity, round(dist, 4) AS audio_distance"
    " FROM r WHERE rk <= 5")


# Parts a genre's tracks are dealt into while they meet the genre's center.
SALTS = 16


def sleeper_tracks_by_genre(u: DataFrame, thresholds: Cuts, k: int = 5,
                            features: Sequence[str] = PROFILE_FEATURES) -> DataFrame:
    """Per threshold genre, the ``k`` tracks below p75 nearest that genre's hits."""
    rows = with_cuts(u, thresholds)
    centers = hit_centers(rows.where(F.col("popularity") >= F.col("p90")), features)
    candidates = rows.where(F.col("popularity").isNotNull()
                            & (F.col("popularity") < F.col("p75")))
    # Salted, so that a large genre is spread over tasks until its best rows are known.
    salts = F.explode(F.array(*[F.lit(i) for i in range(SALTS)]))
    salt = F.pmod(F.xxhash64("track_id"), F.lit(SALTS)).cast("int")
    scored = (candidates.withColumn("_salt", salt)
              .join(centers.withColumn("_salt", salts), ["genre", "_salt"])
              .withColumn("_distance", distance_to_center(features))
              .where(F.col("_distance").isNotNull()))
    rank = Window.partitionBy("genre").orderBy(F.col("_distance").asc(),
                                               F.col("track_id").asc_nulls_first())
    return (
        scored.withColumn("rank_in_genre", F.row_number().over(rank))
        .where(F.col("rank_in_genre") <= k)
        .select("genre", F.col("rank_in_genre").cast("int").alias("rank_in_genre"),
                "track_id", "track_name", "artist_name", "popularity",
                F.round("_distance", 4).alias("audio_distance"))
    )


SLEEPER_TRACKS_BY_GENRE_SQL = with_unique_catalog(
    ", r0 AS (SELECT u.*, t.p75, t.p90 FROM u JOIN genre_thresholds t ON u.genre = t.genre)\n"
    f", c AS (SELECT genre, {_center_sql(PROFILE_FEATURES)} FROM r0 WHERE popularity >= p90"
    " GROUP BY genre)\n"
    f", d AS (SELECT r0.*, {_distance_sql(PROFILE_FEATURES)} AS dist FROM r0"
    " JOIN c ON r0.genre = c.genre WHERE popularity IS NOT NULL AND popularity < p75)\n"
    ", r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY genre ORDER BY dist,"
    " track_id NULLS FIRST) AS rk FROM d WHERE dist IS NOT NULL)\n"
    "SELECT genre, CAST(rk AS INTEGER) AS rank_in_genre, track_id, track_name, artist_name,"
    " popularity, round(dist, 4) AS audio_distance FROM r WHERE rk <= 5")
