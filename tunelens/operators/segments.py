"""Genre- and artist-level analyses over the unique catalog.

Each function takes the unique catalog ``u`` (or raw listings where stated)
and returns a DataFrame.  Every aggregation groups on its keys with Spark's
partial (map-side) aggregation, so hot genres and hot artists are combined
before they are shuffled.  Rankings within a genre filter on ``row_number``,
which Spark turns into a group limit applied before the shuffle as well.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions import has_text, round_places, trim_spaces
from tunelens.operators.dedup import with_unique_catalog
from tunelens.operators.sql_forms import sql_round, sql_trim


def _scored(u: DataFrame) -> DataFrame:
    return u.where(F.col("popularity").isNotNull())


def market_opportunity(u: DataFrame, min_count: int = 100, min_mean: float = 30.0) -> DataFrame:
    """Popular genres with fewer tracks than the average qualifying genre.

    A genre (as stored, non-blank) qualifies with at least ``min_count`` scored
    rows and a mean popularity above ``min_mean``.  The market total and the
    mean count cover qualifying genres only; genres strictly below the mean
    count are scored as ``round(round(mean, 2) * (1 - count / total), 2)``.
    """
    genres = (
        _scored(u).where(has_text("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("track_count"), F.avg("popularity").alias("_mean"))
        .where((F.col("track_count") >= min_count) & (F.col("_mean") > F.lit(min_mean)))
    )
    # One-row market statistics, evaluated once as a scalar subquery.
    market = genres.agg(
        F.struct(F.sum("track_count").alias("total"),
                 F.avg("track_count").alias("mean_count")).alias("m")
    ).select("m").scalar()
    avg_pop = round_places("_mean", 2)
    return (
        genres.where(F.col("track_count") < market.getField("mean_count"))
        .select(
            "genre",
            "track_count",
            avg_pop.alias("avg_popularity"),
            round_places(
                avg_pop * (F.lit(1.0) - F.col("track_count") / market.getField("total")), 2
            ).alias("opportunity_score"),
        )
        .orderBy(F.col("opportunity_score").desc(), "genre")
    )


MARKET_OPPORTUNITY_SQL = with_unique_catalog(f"""
, g AS (
  SELECT genre, COUNT(*) AS track_count, AVG(popularity) AS m
  FROM u WHERE genre IS NOT NULL AND {sql_trim('genre')} <> '' AND popularity IS NOT NULL
  GROUP BY genre HAVING COUNT(*) >= 100 AND AVG(popularity) > 30
), t AS (SELECT SUM(track_count) AS total, AVG(track_count) AS mean_count FROM g)
SELECT genre, track_count, {sql_round('m', 2)} AS avg_popularity,
       {sql_round(sql_round('m', 2) + ' * (1 - track_count / total)', 2)} AS opportunity_score
FROM g, t WHERE track_count < mean_count
""")


def top_items_vs_segment(u: DataFrame, segments: Sequence[str] = ("Pop", "Rock", "Rap"),
                         n: int = 3, min_count: int = 500, min_mean: float = 35.0) -> DataFrame:
    """The ``n`` best items of each large, popular segment and their lead over it.

    An item is (genre, trimmed title, trimmed artist), so ids with equal names
    merge.  The segment baseline counts every scored row, with or without an
    artist; segments under ``min_count`` rows or with a mean not above
    ``min_mean`` are absent.
    """
    seg = _scored(u).where(F.col("genre").isin(list(segments)))
    baseline = (
        seg.groupBy("genre")
        .agg(F.count(F.lit(1)).alias("_n"), F.avg("popularity").alias("_base"))
        .where((F.col("_n") >= min_count) & (F.col("_base") > F.lit(min_mean)))
        .select("genre", "_base")
    )
    items = (
        seg.where(has_text("artist_name"))
        .groupBy("genre",
                 trim_spaces("track_name").alias("track_name"),
                 trim_spaces("artist_name").alias("artist_name"))
        .agg(F.avg("popularity").alias("_score"))
    )
    rank = Window.partitionBy("genre").orderBy(
        F.col("_score").desc(), F.col("track_name").asc_nulls_first(),
        F.col("artist_name").asc_nulls_first())
    top = items.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= n)
    # The baseline holds at most one row per listed segment.
    return (
        top.join(F.broadcast(baseline), "genre", "inner")
        .select(
            "genre", "track_name", "artist_name",
            round_places("_score", 2).alias("track_popularity"),
            round_places("_base", 2).alias("genre_avg"),
            round_places(F.col("_score") - F.col("_base"), 2).alias("delta_vs_genre"),
        )
        .orderBy("genre", F.col("delta_vs_genre").desc(), "track_name", "artist_name")
    )


TOP_ITEMS_VS_SEGMENT_SQL = with_unique_catalog(f"""
, s AS (SELECT * FROM u WHERE genre IN ('Pop', 'Rock', 'Rap') AND popularity IS NOT NULL)
, b AS (SELECT genre, AVG(popularity) AS base FROM s GROUP BY genre
        HAVING COUNT(*) >= 500 AND AVG(popularity) > 35)
, i AS (
  SELECT genre, {sql_trim('track_name')} AS track_name, {sql_trim('artist_name')} AS artist_name,
         AVG(popularity) AS score
  FROM s WHERE artist_name IS NOT NULL AND {sql_trim('artist_name')} <> ''
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY genre ORDER BY score DESC,
         track_name ASC NULLS FIRST, artist_name ASC NULLS FIRST) AS rk FROM i
)
SELECT r.genre, track_name, artist_name, {sql_round('score', 2)} AS track_popularity,
       {sql_round('base', 2)} AS genre_avg, {sql_round('score - base', 2)} AS delta_vs_genre
FROM r JOIN b ON r.genre = b.genre WHERE rk <= 3
""")


def _percentile_columns(probs: Sequence[float]) -> list[str]:
    return [f"P{round(p * 100):d}" for p in probs]


def segment_percentiles(u: DataFrame, segments: Sequence[str] = ("Pop", "Rap"),
                        probs: Sequence[float] = (0.5, 0.75, 0.9),
                        accuracy: int = 10000) -> DataFrame:
    """Approximate popularity percentiles per listed genre that has scored rows.

    All percentiles of a genre come from one sketch (``percentile_approx``);
    its rank error is at most n / ``accuracy``.
    """
    names = _percentile_columns(probs)
    q = F.percentile_approx("popularity", list(probs), accuracy)
    return (
        _scored(u).where(F.col("genre").isin(list(segments)))
        .groupBy("genre")
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("track_count"))
        .select("genre", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)],
                "track_count")
        .orderBy("genre")
    )


SEGMENT_PERCENTILES_SQL = with_unique_catalog("""
SELECT genre,
       CAST(quantile_disc(popularity, 0.5) AS INTEGER) AS P50,
       CAST(quantile_disc(popularity, 0.75) AS INTEGER) AS P75,
       CAST(quantile_disc(popularity, 0.9) AS INTEGER) AS P90,
       COUNT(*) AS track_count
FROM u WHERE genre IN ('Pop', 'Rap') AND popularity IS NOT NULL GROUP BY genre
""")


def single_segment_percentiles(u: DataFrame, segment: str = "R&B",
                               probs: Sequence[float] = (0.5, 0.75, 0.9),
                               accuracy: int = 10000) -> DataFrame:
    """Percentiles of one genre; always exactly one row (NULLs and 0 when empty)."""
    names = _percentile_columns(probs)
    q = F.percentile_approx("popularity", list(probs), accuracy)
    return (
        _scored(u).where(F.col("genre") == F.lit(segment))
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("track_count"))
        .select(F.lit(segment).alias("genre"),
                *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)], "track_count")
    )


SINGLE_SEGMENT_PERCENTILES_SQL = with_unique_catalog("""
SELECT 'R&B' AS genre,
       CAST(quantile_disc(popularity, 0.5) AS INTEGER) AS P50,
       CAST(quantile_disc(popularity, 0.75) AS INTEGER) AS P75,
       CAST(quantile_disc(popularity, 0.9) AS INTEGER) AS P90,
       COUNT(*) AS track_count
FROM u WHERE genre = 'R&B' AND popularity IS NOT NULL
""")


def emerging_artists(u: DataFrame, segments: Sequence[str] = ("Pop", "Rap"),
                     tracks: tuple[int, int] = (1, 5), min_mean: float = 60.0,
                     n: int = 2) -> DataFrame:
    """Artists with few tracks but a high mean popularity, top ``n`` per genre."""
    rows = u.where(F.col("genre").isin(list(segments))).withColumn("_needed", F.lit(min_mean))
    return _emerging(rows, tracks, n)


def emerging_artists_by_threshold(u: DataFrame, thresholds: DataFrame,
                                  tracks: tuple[int, int] = (1, 5), n: int = 2) -> DataFrame:
    """Emerging artists of every threshold genre, whose mean reaches the genre's ``p75``."""
    return _emerging(u.join(thresholds.select("genre", F.col("p75").alias("_needed")), "genre"),
                     tracks, n)


def _emerging(rows: DataFrame, tracks: tuple[int, int], n: int) -> DataFrame:
    """The first ``n`` artists per genre whose mean popularity reaches ``_needed``."""
    groups = (
        _scored(rows).where(has_text("artist_name"))
        .groupBy(trim_spaces("artist_name").alias("artist_name"), "genre", "_needed")
        .agg(F.count(F.lit(1)).alias("track_count"),
             F.avg("popularity").alias("_mean"),
             F.max("popularity").alias("peak_popularity"))
        .where(F.col("track_count").between(tracks[0], tracks[1])
               & (F.col("_mean") >= F.col("_needed")))
    )
    rank = Window.partitionBy("genre").orderBy(
        F.col("_mean").desc(), F.col("track_count").asc(), F.col("artist_name").asc())
    return (
        groups.withColumn("_rank", F.row_number().over(rank))
        .where(F.col("_rank") <= n)
        .orderBy("genre", "_rank")
        .select("artist_name", "genre", "track_count",
                round_places("_mean", 2).alias("avg_popularity"), "peak_popularity")
    )


EMERGING_ARTISTS_SQL = with_unique_catalog(f"""
, g AS (
  SELECT {sql_trim('artist_name')} AS artist_name, genre, COUNT(*) AS track_count,
         AVG(popularity) AS m, MAX(popularity) AS peak_popularity
  FROM u WHERE genre IN ('Pop', 'Rap') AND popularity IS NOT NULL
    AND artist_name IS NOT NULL AND {sql_trim('artist_name')} <> ''
  GROUP BY 1, 2 HAVING COUNT(*) BETWEEN 1 AND 5 AND AVG(popularity) >= 60
), r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY genre ORDER BY m DESC, track_count ASC,
         artist_name ASC) AS rk FROM g)
SELECT artist_name, genre, track_count, {sql_round('m', 2)} AS avg_popularity, peak_popularity
FROM r WHERE rk <= 2
""")


def genre_score_stats(u: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum score per genre."""
    return (
        _scored(u).where(has_text("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("track_count"),
             F.avg("popularity").alias("avg_popularity"),
             F.stddev_samp("popularity").alias("stddev_popularity"),
             F.min("popularity").alias("min_popularity"),
             F.max("popularity").alias("peak_popularity"))
    )


GENRE_SCORE_STATS_SQL = with_unique_catalog(f"""
SELECT genre, COUNT(*) AS track_count, AVG(popularity) AS avg_popularity,
       STDDEV_SAMP(popularity) AS stddev_popularity, MIN(popularity) AS min_popularity,
       MAX(popularity) AS peak_popularity
FROM u WHERE genre IS NOT NULL AND {sql_trim('genre')} <> '' AND popularity IS NOT NULL
GROUP BY genre
""")


def exact_quantiles(df: DataFrame, group: str, value: str,
                    probs: Sequence[float]) -> DataFrame:
    """Exact p-quantiles of an integer score per group.

    The p-quantile of n values is the smallest value v with at least p * n
    values <= v.  Scores are first counted per (group, value), so the ordered
    step runs over distinct scores only, whose number is bounded by the
    score's domain rather than by the data.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(group, value).agg(F.count(F.lit(1)).alias("_c")))
    upto = Window.partitionBy(group).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    ranked = counts.select(
        group, value,
        F.sum("_c").over(upto).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
    )
    aggs = [F.count(F.lit(1)).alias("_distinct")]
    for p in probs:
        frac = Fraction(str(p))
        reached = F.col("_cum") * frac.denominator >= F.col("_n") * frac.numerator
        aggs.append(F.min(F.when(reached, F.col(value))).alias(f"_q{p}"))
    aggs.append(F.max("_n").alias("track_count"))
    return ranked.groupBy(group).agg(*aggs).drop("_distinct")


def derived_thresholds(u: DataFrame) -> DataFrame:
    """Exact p75 and p90 of popularity per genre, shaped like the threshold table."""
    q = exact_quantiles(u.where(F.col("genre").isNotNull()), "genre", "popularity", (0.75, 0.9))
    return q.select("genre", F.col("`_q0.75`").alias("p75"), F.col("`_q0.9`").alias("p90"),
                    "track_count")


DERIVED_THRESHOLDS_SQL = with_unique_catalog("""
SELECT genre, CAST(quantile_disc(popularity, 0.75) AS INTEGER) AS p75,
       CAST(quantile_disc(popularity, 0.9) AS INTEGER) AS p90, COUNT(*) AS track_count
FROM u WHERE genre IS NOT NULL AND popularity IS NOT NULL GROUP BY genre
""")


def artist_summary(u: DataFrame) -> DataFrame:
    """Tracks, scored tracks, distinct genres, mean and peak score per trimmed artist."""
    return (
        u.where(has_text("artist_name"))
        .groupBy(trim_spaces("artist_name").alias("artist_name"))
        .agg(F.count(F.lit(1)).alias("track_count"),
             F.count("popularity").alias("scored_count"),
             F.countDistinct("genre").alias("genre_count"),
             F.avg("popularity").alias("avg_popularity"),
             F.max("popularity").alias("peak_popularity"))
    )


ARTIST_SUMMARY_SQL = with_unique_catalog(f"""
SELECT {sql_trim('artist_name')} AS artist_name, COUNT(*) AS track_count,
       COUNT(popularity) AS scored_count, COUNT(DISTINCT genre) AS genre_count,
       AVG(popularity) AS avg_popularity, MAX(popularity) AS peak_popularity
FROM u WHERE artist_name IS NOT NULL AND {sql_trim('artist_name')} <> '' GROUP BY 1
""")
