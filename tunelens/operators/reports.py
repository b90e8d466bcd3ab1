"""Report-ready tables: pivots, long series, rankings, column means, previews.

These reshape whole inputs in Spark; only the small, bounded results a chart
draws are meant to be collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelens.functions import mean_double
from tunelens.operators.dedup import with_unique_catalog
from tunelens.operators.sql_forms import sql_exact, sql_round
from tunelens.schema import AUDIO_FEATURES, CATALOG_SCHEMA

NUMERIC_COLUMNS = ["popularity", *AUDIO_FEATURES]


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns whose Spark type is numeric."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def default_roles(df: DataFrame) -> tuple[str | None, str | None, str | None]:
    """(label, pivot, measure) of a report input: the first and second
    non-numeric columns and the last numeric column, by Spark type."""
    numeric = numeric_columns(df)
    other = [c for c in df.columns if c not in numeric]
    return (other[0] if other else None, other[1] if len(other) > 1 else None,
            numeric[-1] if numeric else None)


def pivot_mean(df: DataFrame, row: str | None = "genre", col: str | None = "time_signature",
               measure: str | None = "popularity") -> DataFrame:
    """Mean of ``measure`` for every (row value, column value) pair, 0.0 when empty.

    A role given as None takes its default from ``default_roles``.

    The grid is every row value with every column value, which is what the
    result holds; only distinct values are paired.
    """
    roles = default_roles(df)
    row, col, measure = row or roles[0], col or roles[1], measure or roles[2]
    rows = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    name = f"mean_{measure}"
    cells = rows.groupBy(row, col).agg(F.avg(measure).alias("_mean"))
    grid = rows.select(row).distinct().crossJoin(rows.select(col).distinct())
    return (grid.join(cells, [row, col], "left")
            .select(row, col, F.coalesce(F.col("_mean").cast("double"), F.lit(0.0))
                    .alias(name)))


REPORT_PIVOT_MEAN_SQL = with_unique_catalog(
    ", r AS (SELECT * FROM u WHERE genre IS NOT NULL AND time_signature IS NOT NULL)\n"
    ", g AS (SELECT DISTINCT genre FROM r), t AS (SELECT DISTINCT time_signature FROM r)\n"
    ", c AS (SELECT genre, time_signature, AVG(popularity) AS m FROM r GROUP BY 1, 2)\n"
    "SELECT g.genre, t.time_signature, COALESCE(c.m, 0.0) AS mean_popularity"
    " FROM g CROSS JOIN t LEFT JOIN c ON c.genre = g.genre"
    " AND c.time_signature = t.time_signature")


def series(df: DataFrame, label: str | None = "track_id",
           measures: Sequence[str] | None = AUDIO_FEATURES) -> DataFrame:
    """One (label, series, value) row per input row and measure; NULL and NaN stay.

    Without a label or measures, the first non-numeric column labels every
    numeric column.
    """
    label = label or default_roles(df)[0]
    measures = list(measures) if measures is not None else numeric_columns(df)
    return df.select(
        F.col(label).alias("label"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("series"),
                                     F.col(m).cast("double").alias("value"))
                            for m in measures])).alias("_s"),
    ).select("label", "_s.series", "_s.value")


REPORT_SERIES_SQL = with_unique_catalog(
    "SELECT label, series, value FROM (SELECT track_id AS label, "
    + ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in AUDIO_FEATURES)
    + " FROM u) UNPIVOT INCLUDE NULLS (value FOR series IN ("
    + ", ".join(AUDIO_FEATURES) + "))")


def top_values(df: DataFrame, measure: str | None = "popularity", key: str | None = "track_id",
               k: int = 12, columns: Sequence[str] | None = ("track_id", "genre", "artist_name",
                                                            "track_name", "popularity")
               ) -> DataFrame:
    """The ``k`` rows with the largest measure, NULL last, ties by key.

    Without a measure or key, the last numeric and the first non-numeric
    column are used, and all columns are kept.
    """
    roles = default_roles(df)
    measure, key = measure or roles[2], key or roles[0]
    columns = list(columns) if columns is not None else df.columns
    return (df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_first())
            .limit(k).select(*columns))


REPORT_TOP_VALUES_SQL = with_unique_catalog(
    "SELECT track_id, genre, artist_name, track_name, popularity FROM u"
    " ORDER BY popularity DESC NULLS LAST, track_id ASC NULLS FIRST LIMIT 12")


def column_means(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Mean of every numeric column (NaN ignored), ascending, NULL last."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    wide = df.agg(*[mean_double(c).alias(c) for c in cols])
    return (wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("mean")) for c in cols]))
        .alias("_m")).select("_m.*")
        .orderBy(F.col("mean").asc_nulls_last(), "column_name"))


REPORT_COLUMN_MEANS_SQL = with_unique_catalog(
    " SELECT * FROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(AVG({sql_exact(c)}) AS DOUBLE) AS mean FROM u"
        for c in NUMERIC_COLUMNS) + ")")


PREVIEW_ROWS = 20


def preview(df: DataFrame, order: str = "track_id", rows: int = PREVIEW_ROWS, places: int = 4,
            width: int = 20) -> DataFrame:
    """A bounded extract: first ``rows`` rows, doubles rounded, long text cut."""
    cut = width - 3
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), c).otherwise(F.round(c, places))
        elif isinstance(f.dataType, T.StringType):
            c = F.when(F.length(c) > width, F.concat(F.substring(c, 1, cut), F.lit("..."))
                       ).otherwise(c)
        exprs.append(c.alias(f.name))
    return df.orderBy(F.col(order).asc_nulls_first()).limit(rows).select(*exprs)


def _preview_sql() -> str:
    cols = []
    for f in CATALOG_SCHEMA.fields:
        t = f.dataType.simpleString()
        if t == "double":
            cols.append(f"CASE WHEN CAST({f.name} AS VARCHAR) IN ('nan', '-nan') THEN {f.name}"
                        f" ELSE {sql_round(f.name, 4)} END AS {f.name}")
        elif t == "string":
            cols.append(f"CASE WHEN length({f.name}) > 20 THEN substring({f.name}, 1, 17) || '...'"
                        f" ELSE {f.name} END AS {f.name}")
        else:
            cols.append(f.name)
    return with_unique_catalog(
        ", p AS (SELECT * FROM u ORDER BY track_id ASC NULLS FIRST LIMIT 20)\n"
        "SELECT " + ", ".join(cols) + " FROM p")


REPORT_PREVIEW_SQL = _preview_sql()
