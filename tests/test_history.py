"""Catalog history, thresholds over time, breakouts and name variants."""

from __future__ import annotations

import datetime

import pytest
from tunelens.operators.momentum import breakout_tracks
from tunelens.operators.names import artist_name_variants
from tunelens.operators.score_history import THRESHOLD_HISTORY_SQL
from tunelens.plans import catalog

UTC = datetime.timezone.utc


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_gives_the_catalog_of_any_date(spark, request, folder):
    tables = request.getfixturevalue(folder)
    history = catalog.catalog_history(spark, tables).cache()
    assert history.where("valid_to <= valid_from").count() == 0
    for cutoff in (datetime.datetime(2026, 1, 20, 7, tzinfo=UTC), datetime.datetime(2026, 5, 3, tzinfo=UTC),
                   datetime.datetime(2030, 1, 1, tzinfo=UTC)):
        then = history.where(f"valid_from <= timestamp '{cutoff}' and (valid_to is null or valid_to > timestamp '{cutoff}')")
        expected = catalog.catalog_as_of(spark, tables, cutoff)
        then = then.select(expected.columns)
        assert then.exceptAll(expected).isEmpty() and expected.exceptAll(then).isEmpty()


def test_breakouts_by_hand(spark):
    month = lambda m: datetime.date(2026, m, 1)
    steady = [("steady", month(m), 2 ** (m + 3) - 1) for m in range(1, 7)]  # doubles every month
    jump = [("jump", month(m), p) for m, p in [(1, 99), (2, 99), (3, 99), (4, 399), (5, 399)]]
    missing = [("missing", month(m), 2 ** (m + 3) - 1) for m in (1, 2, 3, 6)]
    odd = [("jump", month(4), 399), ("jump", month(6), None), ("missing", month(5), -1), ("new", month(1), 5), ("new", month(2), 99)]
    plays = spark.createDataFrame(steady + jump + missing + odd, "track_id string, month date, plays long")
    assert [(r.track_id, r.month, r.plays, round(r.ratio, 9)) for r in breakout_tracks(plays).collect()] == [
        ("jump", month(4), 399, 4.0)]


def test_name_variants_by_hand(spark):
    # Artists made up for the test.
    rows = ([("1", "Marlowe")] * 3 + [("1", "Malowe"), ("2", "Malowe"), ("2", "MALOW"), ("3", "Marlowa")]
            + [("4", "Various"), ("4", "Quartet")] + [("", "Tess"), ("", "Tessa"), (None, "Tess"), ("5", None), ("5", " ")])
    got = {tuple(r) for r in artist_name_variants(
        spark.createDataFrame(rows, "track_id string, artist_name string")).collect()}
    assert got == {("Marlowe", 3, "Marlowe"), ("Malowe", 2, "Marlowe"), ("MALOW", 1, "Marlowe"), ("Marlowa", 1, "Marlowa"),
                   ("Various", 1, "Various"), ("Quartet", 1, "Quartet"), ("Tess", 2, "Tess"), ("Tessa", 1, "Tessa")}


def test_long_chains_of_names_are_one_artist(spark):
    # Each of these made-up names differs from the next by one letter and shares a track with it.
    names = ["".join("b" if j < i else "a" for j in range(30)) for i in range(31)]
    rows = [(str(i), n) for i in range(30) for n in names[i:i + 2]]
    found = artist_name_variants(spark.createDataFrame(rows, "track_id string, artist_name string")).collect()
    assert {r.main_name for r in found} == {names[1]} and len(found) == 31
