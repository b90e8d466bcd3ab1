"""Success thresholds over time, from stored monthly summaries.

A summary holds how often each score occurs among a genre's listings of one
month.  Scores are small whole numbers, so it has about a hundred entries
however many listings it stands for, and summaries of several months add up to
exact quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_scores(listings: DataFrame) -> DataFrame:
    """One summary per ``genre`` and UTC ``month`` of ``listed_at``: ``scores``, each with its listings."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("listed_at") / 86_400).cast("int"))
    counts = listings.where("genre is not null and popularity is not null").groupBy(
        "genre", F.trunc(day, "month").alias("month"), "popularity").agg(F.count(F.lit(1)).alias("listings"))
    return counts.groupBy("genre", "month").agg(
        F.sort_array(F.collect_list(F.struct("popularity", "listings"))).alias("scores"))


def thresholds_over_time(summaries: DataFrame, months: int = 3) -> DataFrame:
    """Listings and cut-offs of each genre over the ``months`` that end with each of its months."""
    periods = summaries.select("genre", "month").withColumnRenamed("month", "period")
    counts = summaries.select(
        "genre", F.explode(F.array(*[F.add_months("month", i) for i in range(months)])).alias("period"), "scores",
    ).join(periods, ["genre", "period"]).select("genre", "period", F.inline("scores")).groupBy(
        "genre", "period", "popularity").agg(F.sum("listings").alias("listings"))
    period = Window.partitionBy("genre", "period")
    up_to = period.orderBy("popularity").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumns({"total": F.sum("listings").over(period), "below": F.sum("listings").over(up_to)})

    def quantile(hundredths: int):
        """The smallest score that at least this share of the listings does not exceed."""
        return F.min(F.when(F.col("below") * 100 >= F.col("total") * hundredths, F.col("popularity")))

    return ranked.groupBy("genre", F.col("period").alias("month")).agg(
        F.first("total").alias("listing_count"), quantile(75).alias("p75"), quantile(90).alias("p90"))


THRESHOLD_HISTORY_SQL = """
WITH r AS (
  SELECT genre, popularity, CAST(date_trunc('month', listed_at AT TIME ZONE 'UTC') AS DATE) AS month
  FROM track_listings WHERE genre IS NOT NULL AND popularity IS NOT NULL
), p AS (SELECT DISTINCT genre, month FROM r)
SELECT p.genre, p.month, count(*) AS listing_count, quantile_disc(popularity, 0.75) AS p75,
       quantile_disc(popularity, 0.9) AS p90
FROM p JOIN r ON r.genre = p.genre AND r.month BETWEEN p.month - INTERVAL 2 MONTH AND p.month
GROUP BY ALL"""
