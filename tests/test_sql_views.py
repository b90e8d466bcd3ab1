"""SQL over the registered views agrees with the DataFrame operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.oracle import spark_rows
from tunelens.operators import cohorts
from tunelens.plans import analyses
from tunelens.plans.sql import (
    HIT_RATE_BY_LENGTH_STATEMENT,
    register_views,
    run_per_binding,
)

HIT_RATE_BY_KEY_STATEMENT = """
SELECT key, COUNT(*) AS total_tracks,
       ROUND(100.0 * COUNT_IF(popularity >= :cut) / COUNT(*), 2) AS hit_rate
FROM unique_tracks
WHERE genre = :genre AND key IS NOT NULL AND key <> ''
GROUP BY key
HAVING COUNT(*) >= 30
"""


def test_parameterized_statement_matches_operator(spark, sf001, scratch_dir):
    register_views(spark, sf001, scratch_dir)
    via_sql = run_per_binding(spark, HIT_RATE_BY_KEY_STATEMENT,
                              [{"genre": "Pop", "cut": 77}, {"genre": "Rap", "cut": 73}], "genre")
    via_sql = via_sql.select("genre", "key", "total_tracks",
                             F.col("hit_rate").cast("double").alias("hit_rate"))
    u = analyses.unique(spark, sf001)
    via_df = cohorts.hit_rate_by(u, "key", top=None)
    assert sorted(spark_rows(via_sql)[1]) == sorted(spark_rows(via_df)[1])
    assert spark.table("unique_tracks").count() == u.count()


def test_hit_rate_by_length_on_made_up_rows(spark):
    # 40 tracks of two minutes (10 hits, one without score) and 29 of three.
    rows = [("Pop", 120_000 + i, 80 if i < 10 else None if i == 10 else 5) for i in range(40)]
    rows += [("Pop", 180_000, 90)] * 29 + [("Pop", None, 90)] * 40 + [("Rap", 60_000, 74)] * 30
    spark.createDataFrame(rows, "genre string, duration_ms int, popularity int"
                          ).createOrReplaceTempView("unique_tracks")
    hostile = "Pop' OR '1'='1"
    found = run_per_binding(spark, HIT_RATE_BY_LENGTH_STATEMENT, [
        {"genre": "Pop", "cut": 77}, {"genre": "Rap", "cut": 73}, {"genre": hostile, "cut": 0}], "genre")
    assert sorted(map(tuple, found.collect())) == [("Pop", 2, 40, 25.0), ("Rap", 1, 30, 100.0)]
