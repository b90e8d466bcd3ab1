"""Listings counted by snapshot day while they arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tunelens.sources import tables
from tunelens.streaming import arrival_counts
from tunelens.streaming.arrival_counts import ARRIVAL_COUNTS_SQL

SCHEMA = "listed_at timestamp, received_at timestamp"


def _at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def test_days_close_once_and_late_rows_are_counted_apart(spark, scratch_dir):
    batches = [
        [(_at(1), _at(1, 5)), (_at(1, 23), _at(3, 23)), (_at(2), _at(3, 23))],
        [(_at(1), _at(4)), (_at(4), _at(4))],
        [],
        [(_at(1), _at(9)), (_at(2), _at(9)), (None, _at(9)), (_at(9), None)],
    ]
    closed = []
    for i, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, SCHEMA)
        for _ in range(2):  # a replay changes nothing
            arrival_counts.count_batch(spark, batch, scratch_dir, i)
        closed.append(sorted((r.day.day, r.listings)
                             for r in arrival_counts.read_closed_days(spark, scratch_dir).collect()))
    assert closed == [[], [(1, 2)], [(1, 2)], [(1, 2), (2, 1), (4, 1)]]
    found = arrival_counts.read_arrival_counts(spark, scratch_dir).collect()
    assert sorted((r.day.day, r.listings, r.late_listings) for r in found) == [
        (1, 2, 2), (2, 1, 1), (4, 1, 0), (9, 1, 0)]


def test_stream_with_restarts_equals_the_batch_count(spark, odd, scratch_dir, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    listings = spark.read.parquet(f"{odd}/track_listings.parquet")
    month = F.month("received_at")
    folders = [f"{scratch_dir}/{name}" for name in ("landing", "state", "checkpoint")]
    for months in ((1, 2), (3,), (4, 5), (6, 7, 8, 9, 10, 11, 12)):
        listings.where(month.isin(*months)).write.mode("append").parquet(folders[0])
        arrival_counts.count_arrivals_stream(spark, *folders)
    counts = arrival_counts.read_arrival_counts(spark, folders[1])
    assert_same(counts, duck(odd, ARRIVAL_COUNTS_SQL))
    # Rows came in order of arrival, so no closed day has changed since.
    closed = arrival_counts.read_closed_days(spark, folders[1])
    assert closed.count() == closed.join(counts, ["day", "listings"]).count() > 0
