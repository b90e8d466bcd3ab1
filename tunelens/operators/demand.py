"""Demand over time from monthly play reports: trends per genre and a forecast per track."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelens.operators.dedup import with_unique_catalog

#: Weight of the common trend in a track's own, in squared months: the spread of
#: single months around a track's course over the spread of tracks' trends.
COMMON_TREND = 0.5
#: A trend runs on for this many months after a track's last report at most.
TREND_MONTHS = 3


def genre_play_trends(u: DataFrame, plays: DataFrame) -> DataFrame:
    """Per genre and month: reported tracks, plays, market share and growth of the same tracks.

    ``u`` is the unique catalog; reports of other tracks are left out, and one
    delivered twice counts once.  ``same_track_growth`` compares the tracks with
    plays in this month and the one before, so new releases don't pass for
    growth.
    """
    # Each step finds the reports in the order of the one before: one shuffle and one sort by track.
    course = Window.partitionBy("track_id").orderBy("month")
    copies = course.rangeBetween(Window.currentRow, Window.currentRow)
    reports = plays.select(
        "track_id", "month", F.max("plays").over(copies).alias("plays"),
        (F.rank().over(course) == F.row_number().over(course)).alias("_first"),
    ).where("_first")
    follows = F.lag("month").over(course) == F.add_months("month", -1)
    before = F.when(follows & F.col("plays").isNotNull(), F.lag("plays").over(course))
    known = reports.withColumn("_before", before).join(u.select("track_id", "genre"), "track_id")
    sums = known.groupBy("genre", "month").agg(
        F.count(F.lit(1)).alias("tracks"), F.coalesce(F.sum("plays"), F.lit(0)).alias("plays"),
        F.sum(F.when(F.col("_before").isNotNull(), F.col("plays"))).alias("_now"),
        F.sum("_before").alias("_then"))
    market = F.sum("plays").over(Window.partitionBy("month"))
    return sums.select(
        "genre", "month", "tracks", "plays",
        F.try_divide(F.col("plays").cast("double"), market).alias("share"),
        F.try_divide(F.col("_now").cast("double"), "_then").alias("same_track_growth"))


GENRE_PLAY_TRENDS_SQL = with_unique_catalog("""
SELECT genre, month, count(*) AS tracks, CAST(coalesce(sum(plays), 0) AS BIGINT) AS plays,
       coalesce(sum(plays), 0) / nullif(sum(coalesce(sum(plays), 0)) OVER (PARTITION BY month), 0) AS share,
       sum(plays) FILTER (earlier IS NOT NULL)
         / nullif(sum(earlier) FILTER (plays IS NOT NULL), 0) AS same_track_growth
FROM (SELECT u.genre, r.month, r.plays, b.plays AS earlier
      FROM u JOIN (SELECT track_id, month, max(plays) AS plays FROM track_plays GROUP BY ALL) r USING (track_id)
      LEFT JOIN (SELECT track_id, month, max(plays) AS plays FROM track_plays GROUP BY ALL) b
        ON b.track_id = r.track_id AND b.month = r.month - INTERVAL 1 MONTH)
GROUP BY genre, month""")


def play_forecast(plays: DataFrame) -> DataFrame:
    """Every track's expected plays in the month after the latest, and in the latest as a check.

    Each forecast uses the reports of earlier months only.  A track follows a
    line through ``ln(1 + plays)``; its slope is drawn towards that of all
    tracks, the more so the fewer months were reported.  Reports delivered twice
    count once; missing or negative plays count as not reported.
    """
    latest = plays.agg(F.max("month").alias("_latest"))
    # One report per track and month: one shuffle by track serves both groupings.
    reports = (plays.where("plays >= 0").repartition("track_id")
               .groupBy("track_id", F.col("month").alias("_month")).agg(F.max("plays").alias("plays")))
    aimed = reports.crossJoin(F.broadcast(latest)).withColumn(
        "month", F.explode(F.array("_latest", F.add_months("_latest", 1))))
    age = F.months_between("month", "_month")
    past = F.when(age > 0, age)
    level = F.log1p("plays")
    tracks = aimed.groupBy("track_id", "month").agg(
        F.regr_sxy(level, past).alias("_sxy"), F.regr_sxx(level, past).alias("_sxx"),
        F.regr_avgy(level, past).alias("_level"), F.regr_avgx(level, past).alias("_age"),
        F.min(past).alias("_last"), F.max(F.when(age == 0, F.col("plays"))).alias("plays"),
    ).where(F.col("_last").isNotNull())
    common = tracks.groupBy("month").agg(
        F.coalesce(F.try_divide(F.sum("_sxy"), F.sum("_sxx")), F.lit(0.0)).alias("_common"))
    slope = (F.coalesce("_sxy", F.lit(0.0)) + COMMON_TREND * F.col("_common")) / (
        F.coalesce("_sxx", F.lit(0.0)) + COMMON_TREND)
    # Ages fall towards the forecast month, where they are 0.
    until = F.greatest(F.col("_last") - TREND_MONTHS, F.lit(0.0))
    expected = F.expm1(F.col("_level") + slope * (until - F.col("_age")))
    return tracks.join(F.broadcast(common), "month").select(
        "track_id", "month", F.greatest(expected, F.lit(0.0)).alias("forecast"), "plays")


PLAY_FORECAST_SQL = """
WITH r AS (
  SELECT track_id, month, max(plays) AS plays FROM track_plays WHERE plays >= 0 GROUP BY ALL
), m AS (
  SELECT max(month) AS month FROM track_plays
  UNION ALL SELECT CAST(max(month) + INTERVAL 1 MONTH AS DATE) FROM track_plays
), a AS (
  SELECT r.track_id, m.month, ln(1 + r.plays) AS y, date_diff('month', r.month, m.month) AS x
  FROM r JOIN m ON r.month < m.month
), t AS (
  SELECT track_id, month, avg(y) AS y, avg(x) AS x, min(x) AS last,
         sum(x * y) - sum(x) * avg(y) AS sxy, sum(x * x) - sum(x) * avg(x) AS sxx
  FROM a GROUP BY ALL
), c AS (
  SELECT *, coalesce(sum(sxy) OVER w / nullif(sum(sxx) OVER w, 0), 0) AS common
  FROM t WINDOW w AS (PARTITION BY month)
)
SELECT c.track_id, c.month,
       greatest(exp(y + (sxy + 0.5 * common) / (sxx + 0.5) * (greatest(last - 3, 0) - x)) - 1, 0) AS forecast,
       r.plays
FROM c LEFT JOIN r USING (track_id, month)"""
