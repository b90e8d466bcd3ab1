"""Cohort analyses: hit bands, near-hit bands, mood quadrants and hit rates.

Cut-offs come either as a small literal mapping ``{genre: (p75, p90)}``, which
compiles into CASE expressions and needs no join, or as a threshold table
``(genre, p75, p90)``, which is joined by genre.

Profiles and contrasts are single aggregations: a contrast is
``avg(when(cohort = a, f)) - avg(when(cohort = b, f))`` in one pass, not two
aggregates joined together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions import (
    cut_case,
    has_text,
    hit_band,
    mean_double,
    mood_quadrant,
    round_places,
    rounded_mean,
)
from tunelens.operators.dedup import with_unique_catalog
from tunelens.operators.sql_forms import sql_clean, sql_exact, sql_round, sql_trim
from tunelens.schema import (
    AUDIO_FEATURES,
    CATEGORY_COLUMNS,
    DEFAULT_CUTS,
    FEATURE_PLACES,
    MOODS,
    NEAR_HIT_FEATURES,
)

Cuts = Mapping[str, tuple[int, int]] | DataFrame


def with_cuts(df: DataFrame, cuts: Cuts) -> DataFrame:
    """Keep rows of genres that have cuts and attach their ``p75`` and ``p90``.

    A mapping given by the caller becomes CASE expressions; a threshold table
    of any size is joined by genre, and Spark picks the join.
    """
    if isinstance(cuts, DataFrame):
        return df.join(cuts.select("genre", F.col("p75").cast("int").alias("p75"),
                                   F.col("p90").cast("int").alias("p90")), "genre")
    genres = list(cuts)
    if not genres:
        return df.where(F.lit(False)).withColumns(
            {"p75": F.lit(None).cast("int"), "p90": F.lit(None).cast("int")})
    p75 = cut_case("genre", {g: c[0] for g, c in cuts.items()})
    p90 = cut_case("genre", {g: c[1] for g, c in cuts.items()})
    return df.where(F.col("genre").isin(genres)).withColumns({"p75": p75, "p90": p90})


def _scored(df: DataFrame) -> DataFrame:
    return df.where(F.col("popularity").isNotNull())


def _mood_sort(col: str = "mood") -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MOODS]), F.col(col))


# --------------------------------------------------------------------------
# Hit versus non-hit


def hit_profile(u: DataFrame, cuts: Cuts = DEFAULT_CUTS,
                features: Sequence[str] = AUDIO_FEATURES) -> DataFrame:
    """Rounded feature means of 'Hit' (score >= p90) and 'Non-Hit' rows per genre."""
    rows = with_cuts(_scored(u), cuts).withColumn(
        "hit_status",
        F.when(F.col("popularity") >= F.col("p90"), F.lit("Hit")).otherwise(F.lit("Non-Hit")))
    return (
        rows.groupBy("genre", "hit_status")
        .agg(*[rounded_mean(f, FEATURE_PLACES[f]).alias(f)
               for f in features])
        .orderBy("genre", F.col("hit_status").desc())
    )


HIT_PROFILE_SQL = with_unique_catalog(
    ", r AS (SELECT *, CASE WHEN popularity >= CASE genre WHEN 'Pop' THEN 77 ELSE 73 END"
    " THEN 'Hit' ELSE 'Non-Hit' END AS hit_status FROM u"
    " WHERE genre IN ('Pop', 'Rap') AND popularity IS NOT NULL)\n"
    "SELECT genre, hit_status, "
    + ", ".join(f"{sql_round(f'AVG({sql_exact(f)})', FEATURE_PLACES[f])} AS {f}"
                for f in AUDIO_FEATURES)
    + " FROM r GROUP BY genre, hit_status")


def hit_contrast(u: DataFrame, cuts: Cuts = DEFAULT_CUTS,
                 features: Sequence[str] = AUDIO_FEATURES) -> DataFrame:
    """Per genre, the hit mean minus the non-hit mean of each feature, rounded."""
    rows = with_cuts(_scored(u), cuts)
    hit = F.col("popularity") >= F.col("p90")
    aggs = [
        rounded_mean(f, FEATURE_PLACES[f], hit, ~hit).alias(f"diff_{f}")
        for f in features
    ]
    return rows.groupBy("genre").agg(*aggs).orderBy("genre")


HIT_CONTRAST_SQL = with_unique_catalog(
    ", r AS (SELECT *, popularity >= CASE genre WHEN 'Pop' THEN 77 ELSE 73 END AS hit FROM u"
    " WHERE genre IN ('Pop', 'Rap') AND popularity IS NOT NULL)\n"
    "SELECT genre, "
    + ", ".join(
        sql_round(f"AVG(CASE WHEN hit THEN {sql_exact(f)} END) - "
                  f"AVG(CASE WHEN NOT hit THEN {sql_exact(f)} END)", FEATURE_PLACES[f])
        + f" AS diff_{f}" for f in AUDIO_FEATURES)
    + " FROM r GROUP BY genre")


# --------------------------------------------------------------------------
# Near-hit versus real hit


def _near_hit_rows(u: DataFrame, cuts: Cuts) -> DataFrame:
    return with_cuts(_scored(u), cuts).where(F.col("popularity") >= F.col("p75"))


def near_hit_profile(u: DataFrame, cuts: Cuts = DEFAULT_CUTS,
                     features: Sequence[str] = NEAR_HIT_FEATURES) -> DataFrame:
    """Counts and rounded feature means of 'Almost Hit' and 'Real Hit' rows."""
    rows = _near_hit_rows(u, cuts).withColumn(
        "hit_status",
        F.when(F.col("popularity") >= F.col("p90"), F.lit("Real Hit"))
        .otherwise(F.lit("Almost Hit")))
    return (
        rows.groupBy("genre", "hit_status")
        .agg(F.count(F.lit(1)).alias("track_count"),
             *[rounded_mean(f, FEATURE_PLACES[f]).alias(f)
               for f in features])
        .orderBy("genre", "hit_status")
    )


_NEAR_ROWS_SQL = (
    ", c AS (SELECT *, CASE genre WHEN 'Pop' THEN 72 ELSE 63 END AS p75,"
    " CASE genre WHEN 'Pop' THEN 77 ELSE 73 END AS p90 FROM u"
    " WHERE genre IN ('Pop', 'Rap') AND popularity IS NOT NULL)\n"
    ", r AS (SELECT *, popularity >= p90 AS real_hit FROM c WHERE popularity >= p75)\n")

NEAR_HIT_PROFILE_SQL = with_unique_catalog(
    _NEAR_ROWS_SQL
    + "SELECT genre, CASE WHEN real_hit THEN 'Real Hit' ELSE 'Almost Hit' END AS hit_status,"
    " COUNT(*) AS track_count, "
    + ", ".join(f"{sql_round(f'AVG({sql_exact(f)})', FEATURE_PLACES[f])} AS {f}"
                for f in NEAR_HIT_FEATURES)
    + " FROM r GROUP BY 1, 2")


def near_hit_contrast(u: DataFrame, cuts: Cuts = DEFAULT_CUTS,
                      features: Sequence[str] = NEAR_HIT_FEATURES) -> DataFrame:
    """Per genre, the real-hit mean minus the almost-hit mean of each feature."""
    rows = _near_hit_rows(u, cuts)
    real = F.col("popularity") >= F.col("p90")
    aggs = [
        rounded_mean(f, FEATURE_PLACES[f], real, ~real).alias(f"diff_{f}")
        for f in features
    ]
    return rows.groupBy("genre").agg(*aggs).orderBy("genre")


NEAR_HIT_CONTRAST_SQL = with_unique_catalog(
    _NEAR_ROWS_SQL
    + "SELECT genre, "
    + ", ".join(
        sql_round(f"AVG(CASE WHEN real_hit THEN {sql_exact(f)} END) - "
                  f"AVG(CASE WHEN NOT real_hit THEN {sql_exact(f)} END)", FEATURE_PLACES[f])
        + f" AS diff_{f}" for f in NEAR_HIT_FEATURES)
    + " FROM r GROUP BY genre")


# --------------------------------------------------------------------------
# Mood quadrants


def _mood_rows(u: DataFrame) -> DataFrame:
    return _scored(u).withColumn("mood", mood_quadrant()).where(F.col("mood").isNotNull())


def mood_quadrants(u: DataFrame, segments: Sequence[str] = ("Pop", "Rap")) -> DataFrame:
    """Rounded mean popularity and row count per (genre, mood quadrant)."""
    return (
        _mood_rows(u.where(F.col("genre").isin(list(segments))))
        .groupBy("genre", "mood")
        .agg(round_places(F.avg("popularity"), 2).alias("avg_popularity"),
             F.count(F.lit(1)).alias("track_count"))
        .orderBy("genre", _mood_sort())
    )


_MOOD_SQL = (
    "CASE WHEN e >= 0.5 AND v >= 0.5 THEN 'HAPPY-ENERGETIC' WHEN e >= 0.5 THEN 'DARK-ENERGETIC'"
    " WHEN v >= 0.5 THEN 'CHILL-HAPPY' ELSE 'SAD-CHILL' END")

_MOOD_ROWS_SQL = (
    f", m0 AS (SELECT *, {sql_clean('energy')} AS e, {sql_clean('valence')} AS v FROM u"
    " WHERE popularity IS NOT NULL)\n"
    f", m AS (SELECT *, {_MOOD_SQL} AS mood FROM m0 WHERE e IS NOT NULL AND v IS NOT NULL)\n")

MOOD_QUADRANTS_SQL = with_unique_catalog(
    _MOOD_ROWS_SQL
    + f"SELECT genre, mood, {sql_round('AVG(popularity)', 2)} AS avg_popularity,"
    " COUNT(*) AS track_count FROM m WHERE genre IN ('Pop', 'Rap') GROUP BY genre, mood")


def best_mood(u: DataFrame, segments: Sequence[str] = ("Pop", "Rap")) -> DataFrame:
    """The mood quadrant with the highest mean popularity per genre."""
    groups = (
        _mood_rows(u.where(F.col("genre").isin(list(segments))))
        .groupBy("genre", "mood")
        .agg(F.avg("popularity").alias("_mean"), F.count(F.lit(1)).alias("cnt"))
    )
    rank = Window.partitionBy("genre").orderBy(F.col("_mean").desc(), _mood_sort())
    return (
        groups.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") == 1)
        .select("genre", "mood", round_places("_mean", 2).alias("avg_popularity"), "cnt")
        .orderBy("genre")
    )


BEST_MOOD_SQL = with_unique_catalog(
    _MOOD_ROWS_SQL
    + ", g AS (SELECT genre, mood, AVG(popularity) AS a, COUNT(*) AS cnt FROM m"
    " WHERE genre IN ('Pop', 'Rap') GROUP BY genre, mood)\n"
    ", r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY genre ORDER BY a DESC,"
    " list_position(['HAPPY-ENERGETIC', 'DARK-ENERGETIC', 'CHILL-HAPPY', 'SAD-CHILL'], mood))"
    " AS rk FROM g)\n"
    f"SELECT genre, mood, {sql_round('a', 2)} AS avg_popularity, cnt FROM r WHERE rk = 1")


def genre_mood_matrix(u: DataFrame) -> DataFrame:
    """Unrounded mean popularity and row count per (genre, mood), every genre at once."""
    return (
        _mood_rows(u.where(has_text("genre")))
        .groupBy("genre", "mood")
        .agg(F.avg("popularity").alias("avg_popularity"),
             F.count(F.lit(1)).alias("track_count"))
    )


GENRE_MOOD_MATRIX_SQL = with_unique_catalog(
    _MOOD_ROWS_SQL
    + "SELECT genre, mood, AVG(popularity) AS avg_popularity, COUNT(*) AS track_count FROM m"
    f" WHERE genre IS NOT NULL AND {sql_trim('genre')} <> '' GROUP BY genre, mood")


# --------------------------------------------------------------------------
# Hit rates by category


def _hit_rate(total: str, hits: str) -> Column:
    return round_places(F.lit(100.0) * F.col(hits) / F.col(total), 2)


def hit_rate_by(u: DataFrame, category: str, cuts: Cuts = DEFAULT_CUTS,
                min_count: int = 30, top: int | None = None) -> DataFrame:
    """Share of hits per value of one category column, per genre.

    Rows with a NULL score stay in the denominator.  NULL and empty values are
    left out, as are values with fewer than ``min_count`` rows.  With ``top``
    only the best values of each genre are kept.
    """
    rows = with_cuts(u, cuts).where(F.col(category).isNotNull() & (F.col(category) != ""))
    grouped = (
        rows.groupBy("genre", category)
        .agg(F.count(F.lit(1)).alias("total_tracks"),
             F.count_if(F.col("popularity") >= F.col("p90")).alias("_hits"))
        .where(F.col("total_tracks") >= min_count)
        .withColumn("hit_rate", _hit_rate("total_tracks", "_hits"))
    )
    if top is not None:
        rank = Window.partitionBy("genre").orderBy(F.col("hit_rate").desc(), F.col(category))
        grouped = grouped.withColumn("_rank", F.row_number().over(rank)).where(
            F.col("_rank") <= top)
    return (grouped.select("genre", category, "total_tracks", "hit_rate")
            .orderBy("genre", F.col("hit_rate").desc(), category))


def hit_rate_by_key(u: DataFrame, cuts: Cuts = DEFAULT_CUTS, min_count: int = 30,
                    top: int = 5) -> DataFrame:
    """The ``top`` musical keys with the highest share of hits, per genre."""
    return hit_rate_by(u, "key", cuts, min_count, top)


def hit_rate_by_time_signature(u: DataFrame, cuts: Cuts = DEFAULT_CUTS,
                               min_count: int = 30) -> DataFrame:
    """The share of hits per time signature, per genre."""
    return hit_rate_by(u, "time_signature", cuts, min_count, None)


def _hit_rate_sql(category: str, top: int | None) -> str:
    body = (
        ", g AS (SELECT genre, " + category + ", COUNT(*) AS total_tracks,"
        " COUNT(*) FILTER (WHERE popularity >= CASE genre WHEN 'Pop' THEN 77 ELSE 73 END) AS h"
        " FROM u WHERE genre IN ('Pop', 'Rap') AND " + category + " IS NOT NULL AND "
        + category + " <> '' GROUP BY genre, " + category + " HAVING COUNT(*) >= 30)\n"
        ", r AS (SELECT genre, " + category + ", total_tracks, "
        + sql_round("100.0 * h / total_tracks", 2) + " AS hit_rate FROM g)\n")
    if top is None:
        return with_unique_catalog(body + "SELECT * FROM r")
    return with_unique_catalog(
        body + ", k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY genre ORDER BY hit_rate DESC, "
        + category + ") AS rk FROM r)\nSELECT genre, " + category
        + f", total_tracks, hit_rate FROM k WHERE rk <= {top}")


HIT_RATE_BY_KEY_SQL = _hit_rate_sql("key", 5)
HIT_RATE_BY_TIME_SIGNATURE_SQL = _hit_rate_sql("time_signature", None)


def hit_rate_by_category(u: DataFrame, thresholds: Cuts,
                         categories: Sequence[str] = CATEGORY_COLUMNS,
                         min_count: int = 30) -> DataFrame:
    """Hit share by every category column for every threshold genre, in one pass.

    The category columns are unpivoted into (category, value) pairs, so one
    scan and one shuffle serve all of them.
    """
    rows = with_cuts(u, thresholds)
    stacked = rows.select(
        "genre", "popularity", "p90",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("category"), F.col(c).cast("string").alias("value"))
            for c in categories])).alias("_cv"),
    ).select("genre", "popularity", "p90", "_cv.category", "_cv.value")
    return (
        stacked.where(F.col("value").isNotNull() & (F.col("value") != ""))
        .groupBy("genre", "category", "value")
        .agg(F.count(F.lit(1)).alias("total_tracks"),
             F.count_if(F.col("popularity") >= F.col("p90")).alias("_hits"))
        .where(F.col("total_tracks") >= min_count)
        .select("genre", "category", "value", "total_tracks",
                _hit_rate("total_tracks", "_hits").alias("hit_rate"))
    )


HIT_RATE_BY_CATEGORY_SQL = with_unique_catalog(
    ", r AS (SELECT u.*, t.p90 FROM u JOIN genre_thresholds t ON u.genre = t.genre)\n"
    ", s AS (SELECT genre, popularity, p90, 'key' AS category, key AS value FROM r"
    " UNION ALL SELECT genre, popularity, p90, 'mode', mode FROM r"
    " UNION ALL SELECT genre, popularity, p90, 'time_signature', time_signature FROM r)\n"
    "SELECT genre, category, value, COUNT(*) AS total_tracks, "
    + sql_round("100.0 * COUNT(*) FILTER (WHERE popularity >= p90) / COUNT(*)", 2)
    + " AS hit_rate FROM s WHERE value IS NOT NULL AND value <> ''"
    " GROUP BY genre, category, value HAVING COUNT(*) >= 30")


# --------------------------------------------------------------------------
# Threshold-table cohorts


def cohort_feature_means(u: DataFrame, thresholds: Cuts,
                         features: Sequence[str] = AUDIO_FEATURES) -> DataFrame:
    """Unrounded feature means of 'Hit', 'Near Hit' and 'Other' rows per genre."""
    rows = with_cuts(_scored(u), thresholds).withColumn(
        "status",
        F.when(F.col("popularity") >= F.col("p90"), F.lit("Hit"))
        .when(F.col("popularity") >= F.col("p75"), F.lit("Near Hit"))
        .otherwise(F.lit("Other")))
    return rows.groupBy("genre", "status").agg(
        F.count(F.lit(1)).alias("track_count"),
        *[mean_double(f).alias(f"avg_{f}") for f in features])


COHORT_FEATURE_MEANS_SQL = with_unique_catalog(
    ", r AS (SELECT u.*, CASE WHEN popularity >= p90 THEN 'Hit' WHEN popularity >= p75"
    " THEN 'Near Hit' ELSE 'Other' END AS status FROM u JOIN genre_thresholds t"
    " ON u.genre = t.genre WHERE popularity IS NOT NULL)\n"
    "SELECT genre, status, COUNT(*) AS track_count, "
    + ", ".join(f"CAST(AVG({sql_exact(f)}) AS DOUBLE) AS avg_{f}" for f in AUDIO_FEATURES)
    + " FROM r GROUP BY genre, status")


def genre_scorecard(u: DataFrame, thresholds: DataFrame) -> DataFrame:
    """One row per threshold genre: size, mean score, near-hit and hit counts, hit rate.

    Genres without catalog rows are kept with zero counts.
    """
    table = thresholds.select("genre", F.col("p75").cast("int").alias("p75"),
                              F.col("p90").cast("int").alias("p90"))
    pop = F.col("popularity")
    stats = (
        with_cuts(u, table).groupBy("genre")
        .agg(F.count(F.lit(1)).alias("track_count"),
             F.count(pop).alias("scored_count"),
             F.avg(pop).alias("avg_popularity"),
             F.count_if((pop >= F.col("p75")) & (pop < F.col("p90"))).alias("near_hit_count"),
             F.count_if(pop >= F.col("p90")).alias("hit_count"))
    )
    counts = ["track_count", "scored_count", "near_hit_count", "hit_count"]
    return (
        table.select("genre").join(stats, "genre", "left")
        .fillna(0, subset=counts)
        .withColumn("hit_rate", F.try_divide(F.lit(100.0) * F.col("hit_count"),
                                             F.col("scored_count").cast("double")))
        .select("genre", "track_count", "scored_count", "avg_popularity", "near_hit_count",
                "hit_count", "hit_rate")
    )


GENRE_SCORECARD_SQL = with_unique_catalog(
    ", s AS (SELECT t.genre, COUNT(u.genre) AS track_count, COUNT(u.popularity) AS scored_count,"
    " AVG(u.popularity) AS avg_popularity,"
    " COUNT(*) FILTER (WHERE u.popularity >= t.p75 AND u.popularity < t.p90) AS near_hit_count,"
    " COUNT(*) FILTER (WHERE u.popularity >= t.p90) AS hit_count"
    " FROM genre_thresholds t LEFT JOIN u ON u.genre = t.genre GROUP BY t.genre)\n"
    "SELECT *, CASE WHEN scored_count = 0 THEN NULL"
    " ELSE 100.0 * hit_count / scored_count END AS hit_rate FROM s")


def track_cohort_labels(u: DataFrame, thresholds: Cuts) -> DataFrame:
    """Hit band and mood quadrant of every unique track of a threshold genre."""
    return with_cuts(u, thresholds).select(
        "track_id", "genre", "popularity",
        hit_band("popularity", "p75", "p90").alias("hit_status"),
        mood_quadrant().alias("mood"),
    )


TRACK_COHORT_LABELS_SQL = with_unique_catalog(
    f", r AS (SELECT u.*, t.p75, t.p90, {sql_clean('energy')} AS e, {sql_clean('valence')} AS v"
    " FROM u JOIN genre_thresholds t ON u.genre = t.genre)\n"
    "SELECT track_id, genre, popularity, CASE WHEN popularity IS NULL THEN NULL"
    " WHEN popularity >= p90 THEN 'Hit' WHEN popularity >= p75 THEN 'Near Hit' ELSE 'Other' END"
    f" AS hit_status, CASE WHEN e IS NULL OR v IS NULL THEN NULL ELSE {_MOOD_SQL} END AS mood"
    " FROM r")
