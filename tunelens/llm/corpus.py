"""Helpers shared by the corpus operators."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelens.sources.tables import output_dir, read_table, write_table

#: A run of the six ASCII white-space characters, and of anything else.
SPACES = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then read the stored rows instead of repeating the work, and a
    lost executor costs only the tasks it was running.
    """
    path = output_dir(df.sparkSession, f"llm/{name}")
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(docs: DataFrame, name: str) -> DataFrame:
    """``docs``, stored, with a ``_row`` number that tells rows apart even if all else is equal.

    The numbers are stored with the rows, as reading the rows again may number them anew.
    """
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), name)


def kept_in_worker(name: str, make: Callable[[], object]) -> object:
    """A value made once per Python process and shared by its later tasks.

    A process outlives the job that it was started for.  So it keeps only the
    value asked for last, and the next job has the memory of the one before.
    """
    store = sys.modules.setdefault("_kept_in_worker", types.ModuleType("_kept_in_worker"))
    if getattr(store, "name", None) != name:
        store.name = store.value = None
        store.value = make()
        store.name = name
    return store.value


def word_count(text: Column) -> Column:
    """Number of white-space separated words; null counts as empty."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")
    trimmed = F.trim(spaced)
    gaps = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit("")))
    return F.when(trimmed == "", F.lit(0)).otherwise(gaps + 1).cast("long")


def running_total(df: DataFrame, keys: list[str], order: Column, ties: list[str],
                  value: str, name: str, pieces: int = 1024) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same keys up to this row.

    ``order`` is a number in [0, 1) that spreads the rows evenly; ``ties``
    orders rows that share it.  Each key's rows are summed in ``pieces``
    slices of ``order``, so a key that holds most rows is no single task: only
    one small total per key and slice is summed in sequence.
    """
    cut = df.withColumn("_order", order).withColumn(
        "_piece", F.least(F.floor(F.col("_order") * pieces), F.lit(pieces - 1)).cast("int"))
    by_key = [F.col(k) for k in keys]
    before = Window.partitionBy(*by_key).orderBy("_piece").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (
        cut.groupBy(*by_key, "_piece").agg(F.sum(value).alias("_total"))
        .select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_piece").alias("_k_piece"),
                F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy(*by_key, "_piece").orderBy("_order", *ties).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    same = F.col("_piece") == F.col("_k_piece")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    return (
        cut.withColumn("_within", F.sum(value).over(within))
        .join(offsets, same)
        .withColumn(name, F.col("_before") + F.col("_within"))
        .drop("_order", "_piece", "_k_piece", "_before", "_within", *[f"_k_{k}" for k in keys])
    )


def unit_hash(*cols: Column | str, seed: int = 0) -> Column:
    """A reproducible number in [0, 1) drawn from the columns' values."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11)
    return bits / F.lit(float(1 << 53))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join each row to its group by ``key``; ``size`` is the group's number of rows.

    Groups that hold over a thousandth of all rows are at most a thousand, so
    they are broadcast, and their rows stay where they are.  The other rows
    are shuffled by key, where no key is large.
    """
    most = groups.agg((F.sum(size) / 1000).alias("most"))
    large = groups.join(F.broadcast(most), F.col(size) > F.col("most"), "left_semi")
    others = groups.join(F.broadcast(large.select(key)), key, "left_anti")
    near = rows.join(F.broadcast(large), key)
    far = rows.join(F.broadcast(large.select(key)), key, "left_anti").join(others, key)
    return near.unionByName(far)
