"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("track_listings", "track_plays", "feed_lines", "genre_thresholds")


class Result:
    """Column names and rows of a DuckDB statement."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duck(tables_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, bool):
            out.append((1, str(x)))
        elif isinstance(x, (int, float)):
            out.append((2, f"{x:.6e}"))
        else:
            out.append((3, str(x)))
    return tuple(out)


def _close(p, q, rel):
    if isinstance(p, tuple) and isinstance(q, tuple):
        return len(p) == len(q) and all(_close(a, b, rel) for a, b in zip(p, q))
    if (isinstance(p, (int, float)) and isinstance(q, (int, float))
            and not isinstance(p, bool) and not isinstance(q, bool)):
        return math.isclose(p, q, rel_tol=rel, abs_tol=1e-9)
    return p == q


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(spark_df, expected: Result, rel: float = 1e-9, ordered: bool = False):
    columns, a = spark_rows(spark_df)
    assert columns == expected.columns, (columns, expected.columns)
    b = [tuple(_norm(v) for v in r) for r in expected.rows]
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for j, (p, q) in enumerate(zip(x, y)):
            assert _close(p, q, rel), (i, columns[j], x, y)
