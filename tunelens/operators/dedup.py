"""Reduce raw listings to the unique catalog: one row per track id.

The keep rule: within a track id, keep the listing whose genre sorts first
(NULL first, then binary order), then the higher popularity (NULL last), then
the remaining catalog columns in table order, ascending, NULL first and NaN
above every number.  All NULL ids form one group.

The rule is a total order, so "keep" is a minimum.  It is computed as
``groupBy(track_id).agg(min(struct(order keys...)))``: an aggregate with a
map-side partial step, so a hot id (for instance the single group of all NULL
ids) is reduced to one row per input partition before the shuffle instead of
landing whole in one task, as a window over the id would.

Because the order is lexicographic, the kept row's first k order columns are
the minimum over those k columns alone.  A job that needs only some columns
therefore deduplicates on the shortest prefix of the order that covers them,
and shuffles only those columns.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.schema import CATALOG_COLUMNS

# Columns in the order the keep rule compares them (track_id is the key).
KEEP_ORDER = ["genre", "popularity"] + [
    c for c in CATALOG_COLUMNS if c not in ("genre", "popularity", "track_id")
]


def _order_fields(prefix: list[str]) -> list[Column]:
    fields: list[Column] = []
    for name in prefix:
        if name == "popularity":
            # Descending with NULL last: (is NULL, negated score) ascending.
            fields.append(F.col("popularity").isNull().alias("_popularity_null"))
            fields.append((-F.col("popularity").cast("bigint")).alias("_popularity_neg"))
        else:
            fields.append(F.col(name).alias(name))
    return fields


def keep_prefix(columns: Iterable[str] | None) -> list[str]:
    """The shortest prefix of the keep order that determines ``columns``."""
    if columns is None:
        return list(KEEP_ORDER)
    wanted = [c for c in columns if c != "track_id"]
    unknown = [c for c in wanted if c not in KEEP_ORDER]
    if unknown:
        raise ValueError(f"not catalog columns: {unknown}")
    if not wanted:
        return []
    last = max(KEEP_ORDER.index(c) for c in wanted)
    return KEEP_ORDER[: last + 1]


def unique_catalog(listings: DataFrame, columns: Iterable[str] | None = None,
                   genres: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """One row per track id under the keep rule.

    ``columns`` restricts the output to the named catalog columns (plus
    ``track_id``); the values are exactly those of the full result.  With the
    default the 18 catalog columns come out in table order.

    ``genres``, a list or a table with a ``genre`` column, keeps only tracks
    whose kept genre is one of them, equal to
    filtering the full result.  The same single aggregate then computes, per
    track, the first genre over all of its listings (a narrow value) and the
    keep-rule minimum over its listings of the wanted genres only; a track
    stays when the two agree.  Rows of other genres never enter the wide
    part of the shuffle.
    """
    prefix = keep_prefix(columns)
    out_cols = CATALOG_COLUMNS if columns is None else [
        c for c in CATALOG_COLUMNS if c == "track_id" or c in set(columns)
    ]
    if genres is not None:
        if "genre" not in prefix:
            prefix = ["genre"]
        if isinstance(genres, DataFrame):
            flags = genres.select("genre").distinct().withColumn("_wanted", F.lit(True))
            listings, wanted = listings.join(flags, "genre", "left"), F.col("_wanted")
        else:
            wanted = F.col("genre").isin(list(genres))
        kept = listings.groupBy("track_id").agg(
            F.min(F.struct(F.col("genre").alias("genre"))).alias("_first"),
            F.min(F.when(wanted, F.struct(*_order_fields(prefix)))).alias("_kept"),
        ).where(F.col("_kept.genre") == F.col("_first.genre")).drop("_first")
        return _unpack(kept, out_cols)
    if not prefix:
        return listings.select("track_id").distinct()
    kept = listings.groupBy("track_id").agg(
        F.min(F.struct(*_order_fields(prefix))).alias("_kept")
    )
    return _unpack(kept, out_cols)


def catalog_changes(listings: DataFrame, first: datetime.datetime,
                    second: datetime.datetime) -> DataFrame:
    """Tracks whose kept row differs between two arrival times, as of the second.

    One aggregate finds both kept rows of a track.  ``change`` is ``added`` if
    the track had no listing by the first time, else ``changed``.
    """
    changed = _changed(listings.where(F.col("received_at") <= F.lit(second)),
                       F.col("received_at") <= F.lit(first))
    return _unpack(changed, CATALOG_COLUMNS, F.when(F.col("_old").isNull(), F.lit("added"))
                   .otherwise(F.lit("changed")).alias("change"))


def catalog_history(listings: DataFrame) -> DataFrame:
    """Every version of every track's kept row, with the time from and to which it was valid.

    The kept row is the running minimum of the keep rule in order of arrival.
    Only listings that beat all earlier ones of their day reach the step that
    compares days, so the many listings without an id, which count as one
    track, are mostly dealt with in parallel.
    """
    rows = listings.groupBy("track_id", "received_at").agg(F.min(F.struct(*_order_fields(KEEP_ORDER))).alias("_kept"))
    day = F.to_date("received_at")
    for keys in (["track_id", day], ["track_id"]):
        until = Window.partitionBy(*keys).orderBy("received_at").rowsBetween(Window.unboundedPreceding, 0)
        before = Window.partitionBy(*keys).orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumns({"_now": F.min("_kept").over(until), "_old": F.min("_kept").over(before)}).where(
            ~F.col("_now").eqNullSafe(F.col("_old"))).drop("_now", "_old")
    following = F.lead("received_at").over(Window.partitionBy("track_id").orderBy("received_at"))
    dated = rows.withColumn("valid_to", following)
    return _unpack(dated, CATALOG_COLUMNS, F.col("received_at").alias("valid_from"), F.col("valid_to")).select(
        *CATALOG_COLUMNS, "valid_from", "valid_to")


def merged_rows(stored: DataFrame, arrivals: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Tracks whose kept row may change when ``arrivals`` join the ``stored`` rows.

    Each comes with the best row of its arrivals, and with the genre and score of
    the row stored so far; ``had_old`` is false for a track seen for the first time.
    Genre and score lead the keep rule, so of the stored rows only these two are
    compared and moved.  Where they tie, the row comes too: the minimum over all
    rows stored decides.  Only stored rows of arriving ids take part, NULL being one id.
    ``columns`` restricts the rows as in ``unique_catalog``; genre and score always come.
    """
    prefix = keep_prefix(None if columns is None else {"genre", "popularity", *columns})
    out_cols = [c for c in CATALOG_COLUMNS if c == "track_id" or c in prefix]
    ids = arrivals.select(F.col("track_id").alias("_id")).distinct()
    lead = _order_fields(["genre", "popularity"])
    touched = stored.select("track_id", F.struct(*lead).alias("_lead")).join(
        ids, F.col("track_id").eqNullSafe(F.col("_id")), "left_semi")
    both = touched.unionByName(
        arrivals.select("track_id", F.struct(*_order_fields(prefix)).alias("_row")), allowMissingColumns=True)
    best = both.groupBy("track_id").agg(F.min("_lead").alias("_old"), F.min("_row").alias("_kept"))
    new_lead = F.struct(*[F.col(f"_kept.{n}").alias(n) for n in ("genre", "_popularity_null", "_popularity_neg")])
    return _unpack(
        best.where(F.col("_old").isNull() | (new_lead <= F.col("_old"))), out_cols,
        F.col("_old").isNotNull().alias("had_old"), F.col("_old.genre").alias("old_genre"),
        (-F.col("_old._popularity_neg")).cast("int").alias("old_popularity"))


def _changed(listings: DataFrame, earlier: Column) -> DataFrame:
    """Tracks whose kept row differs from the one kept of their ``earlier`` listings alone."""
    row = F.struct(*_order_fields(KEEP_ORDER))
    return listings.groupBy("track_id").agg(
        F.min(F.when(earlier, row)).alias("_old"), F.min(row).alias("_kept"),
    ).where(~F.col("_old").eqNullSafe(F.col("_kept")))


def _unpack(kept: DataFrame, out_cols: list[str], *more: Column) -> DataFrame:
    exprs = list(more)
    for name in out_cols:
        if name == "track_id":
            exprs.append(F.col(name))
        elif name == "popularity":
            exprs.append((-F.col("_kept._popularity_neg")).cast("int").alias("popularity"))
        else:
            exprs.append(F.col(f"_kept.{name}").alias(name))
    return kept.select(*exprs)


# DuckDB statement of the unique catalog, used as a common table expression by
# the SQL statements that state what each analysis returns.
UNIQUE_CATALOG_SQL = """
u AS (
  SELECT genre, artist_name, track_name, track_id, popularity, acousticness,
         danceability, duration_ms, energy, instrumentalness, key, liveness,
         loudness, mode, speechiness, tempo, time_signature, valence
  FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY track_id
      ORDER BY genre ASC NULLS FIRST, popularity DESC NULLS LAST,
               artist_name ASC NULLS FIRST, track_name ASC NULLS FIRST,
               acousticness ASC NULLS FIRST, danceability ASC NULLS FIRST,
               duration_ms ASC NULLS FIRST, energy ASC NULLS FIRST,
               instrumentalness ASC NULLS FIRST, key ASC NULLS FIRST,
               liveness ASC NULLS FIRST, loudness ASC NULLS FIRST,
               mode ASC NULLS FIRST, speechiness ASC NULLS FIRST,
               tempo ASC NULLS FIRST, time_signature ASC NULLS FIRST,
               valence ASC NULLS FIRST) AS rn
    FROM track_listings
  ) WHERE rn = 1
)"""

CATALOG_DEDUP_SQL = "WITH" + UNIQUE_CATALOG_SQL + "\nSELECT * FROM u"


def with_unique_catalog(body: str) -> str:
    """Prefix a statement over ``u`` with the unique-catalog expression.

    ``body`` is either a SELECT or further named expressions starting with a
    comma.
    """
    return "WITH" + UNIQUE_CATALOG_SQL + "\n" + body
