"""Recency, growth and sudden rises, from monthly play reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions import has_text, trim_spaces


def artist_momentum(u: DataFrame, plays: DataFrame, months: int = 3) -> DataFrame:
    """Per artist, the first release and the plays of the latest months against those before.

    ``plays`` holds one report per track and month; one delivered twice counts
    once.  The latest month is that of the whole table.
    """
    latest = plays.select(F.max("month")).scalar()
    reports = plays.groupBy("track_id", "month").agg(
        F.max("plays").alias("plays"), F.min("released_on").alias("released_on"))

    def within(newest: int, oldest: int) -> F.Column:
        return F.col("month").between(F.add_months(latest, -oldest), F.add_months(latest, -newest))

    tracks = reports.groupBy("track_id").agg(
        F.min("released_on").alias("released_on"),
        F.sum(F.when(within(0, months - 1), F.col("plays"))).alias("recent"),
        F.sum(F.when(within(months, 2 * months - 1), F.col("plays"))).alias("earlier"))
    return (
        u.where(has_text("artist_name")).join(tracks, "track_id")
        .groupBy(trim_spaces("artist_name").alias("artist_name"))
        .agg(F.count(F.lit(1)).alias("reported_tracks"), F.min("released_on").alias("first_release"),
             F.coalesce(F.sum("recent"), F.lit(0)).alias("recent_plays"),
             F.coalesce(F.sum("earlier"), F.lit(0)).alias("earlier_plays"))
        .withColumn("growth", F.try_divide(F.col("recent_plays").cast("double"), "earlier_plays"))
    )


def breakout_tracks(plays: DataFrame, least: float = 1.5, earlier: int = 2) -> DataFrame:
    """Months in which a track was played ``least`` times as often as its own course promised.

    A track's course is the median of its earlier monthly steps, a step being
    the change of ``ln(1 + plays)`` per month, so missing months raise no alarm
    and later reports change nothing.  A month counts once there are
    ``earlier`` steps before it.  Reports delivered twice count once; missing or
    negative plays count as not reported.
    """
    reports = plays.where("plays >= 0").groupBy("track_id", "month").agg(F.max("plays").alias("plays"))
    course = Window.partitionBy("track_id").orderBy("month")
    past = course.rowsBetween(Window.unboundedPreceding, -1)
    gap = F.months_between("month", F.lag("month").over(course))
    level = F.log1p("plays")
    steps = reports.withColumn("gap", gap).withColumn(
        "step", (level - F.lag(level).over(course)) / F.col("gap"))
    # A track has one step a month at most, so its history is a short list.
    known = steps.withColumn("past", F.sort_array(F.collect_list("step").over(past))).where(
        F.size("past") >= earlier)
    middle = F.get("past", F.floor((F.size("past") - 1) / 2)) + F.get("past", F.floor(F.size("past") / 2))
    return known.withColumn("usual", middle / 2).select(
        "track_id", "month", "plays", F.exp((F.col("step") - F.col("usual")) * F.col("gap")).alias("ratio")
    ).where(F.col("ratio") >= least - 1e-9)  # rounding doesn't decide on a ratio of exactly ``least``


BREAKOUT_TRACKS_SQL = """
WITH r AS (
  SELECT track_id, month, max(plays) AS plays FROM track_plays WHERE plays >= 0 GROUP BY ALL
), s AS (
  SELECT *, date_diff('month', lag(month) OVER w, month) AS gap,
         (ln(1 + plays) - lag(ln(1 + plays)) OVER w) / date_diff('month', lag(month) OVER w, month) AS step
  FROM r WINDOW w AS (PARTITION BY track_id ORDER BY month)
), m AS (
  SELECT *, median(step) OVER w AS usual, count(step) OVER w AS steps FROM s
  WINDOW w AS (PARTITION BY track_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT track_id, month, plays, exp((step - usual) * gap) AS ratio FROM m
WHERE steps >= 2 AND exp((step - usual) * gap) >= 1.5 - 1e-9"""
