"""DuckDB forms of the library's column rules, for the SQL statements that
state what each analysis returns."""

from __future__ import annotations


def sql_round(expr: str, places: int) -> str:
    """DuckDB rounding half away from zero on the shortest decimal form."""
    return (f"CAST(ROUND(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), {places})"
            " AS DOUBLE)")


def sql_clean(col: str) -> str:
    """DuckDB: a column as a double with NaN turned into NULL."""
    # The text test is used because DuckDB's isnan() misreads some Parquet
    # columns inside expressions.
    return (f"CASE WHEN CAST(CAST({col} AS DOUBLE) AS VARCHAR) IN ('nan', '-nan') THEN NULL"
            f" ELSE CAST({col} AS DOUBLE) END")


def sql_exact(col: str) -> str:
    """DuckDB: a double (NaN as NULL) as an exact decimal of its shortest form."""
    return f"CAST(CAST({sql_clean(col)} AS VARCHAR) AS DECIMAL(38,18))"


def sql_trim(col: str) -> str:
    """DuckDB: remove outer U+0020 spaces only."""
    return f"trim({col}, ' ')"
