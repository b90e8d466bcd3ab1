"""Read and write catalog CSV files with Spark's CSV source.

Three read modes cover the ways catalogs are read:

* ``quoted`` (default): fixed schema, a doubled quote is an escaped quote,
  quoted line breaks allowed, damaged fields become NULL and the row stays.
  Files are read in splits, so one large file is shared by many tasks.
* ``strict``: fixed schema with Spark's default quoting (backslash escape),
  one record per line.
* ``inferred``: header names and column types inferred from the data.

Text keeps its outer spaces in both directions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelens.schema import CATALOG_SCHEMA
from tunelens.sources.feed import load_feed
from tunelens.sources.feed_files import numbered, split_lines

_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_catalog_csv(spark: SparkSession, path: str, mode: str = "quoted") -> DataFrame:
    """Read headed catalog CSV files under ``path``."""
    if mode == "quoted":
        lines = numbered(split_lines(spark.read, path))
        return load_feed(lines, returns_end_lines=False).drop("feed_file")
    reader = spark.read.option("header", "true").options(**_KEEP_SPACES)
    if mode == "strict":
        reader = reader.schema(CATALOG_SCHEMA)
    elif mode == "inferred":
        reader = reader.option("inferSchema", "true")
    else:
        raise ValueError(f"unknown CSV mode {mode!r}")
    return reader.csv(path)


def write_catalog_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV files to the new folder ``path``; fields with commas,
    quotes or line breaks are quoted and a quote is written as two quotes."""
    (df.write.mode("errorifexists").option("header", "true").options(**_KEEP_SPACES)
     .option("quote", '"').option("escape", '"').csv(path))
