"""Benchmark passages in training documents, found by winnowing.

A document is contaminated where ``window`` consecutive words of it occur in a
benchmark item.  Of every window, in items and documents alike, only the
smallest hash of its k-grams is compared.  Equal windows have equal smallest
hashes, so joining on them misses no shared window; each hit is then extended
to the whole window and kept if all its words agree.

Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.llm.corpus import with_row_keys

#: What separates words once A-Z are lower-cased: ASCII other than digits and a-z.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark windows broadcast at a time; more are compared block by block.
BLOCK_WINDOWS = 200_000


def words_of(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _with_grams(rows: DataFrame, k: int) -> DataFrame:
    """Add ``grams``, the hashes of all runs of ``k`` words."""
    if k == 1:
        return rows.withColumn("grams", F.transform("words", lambda w: F.xxhash64(w)))
    hashed = rows.withColumn("_hashes", F.transform("words", lambda w: F.xxhash64(w)))
    return hashed.withColumn("grams", F.transform(
        F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - (k - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get("_hashes", i + n) for n in range(1, k)]))).drop("_hashes")


def _smallest(start: Column, window: int, k: int) -> Column:
    grams = [F.get("grams", start + i) for i in range(window - k + 1)]
    return F.least(*grams) if len(grams) > 1 else grams[0]


def _window_text(start: Column, window: int) -> Column:
    return F.array_join(F.slice("words", start + 1, window), " ")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per ``doc_id`` with the benchmark items it shares a window with.

    An item with fewer words than ``window`` is one window; an item or document
    without words (null, empty) has none.  Returns ``doc_id``, ``n_words``,
    ``n_hit`` (words inside shared windows), ``n_items``, ``items_sha256`` of
    the item ids, sorted and joined by commas, and ``contaminated``.  Rows that
    share a ``doc_id`` are reported as one; a shared window of an item without
    id counts in ``n_hit`` only.  Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    lengths = F.least(F.size("words"), F.lit(window))
    # At most one row per possible window length.
    sizes = {r["n"]: r["windows"] for r in items.groupBy(lengths.alias("n")).agg(
        F.sum(F.size("words") - lengths + 1).alias("windows")).collect()}
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                        words_of(F.col("text")).alias("words"))

    found = None
    for n in sorted({*sizes, window}, reverse=True):
        k = (n + 1) // 2
        start = F.col("start")
        known = _with_grams(items.where(lengths == n), k).select(
            "item_id", "words", "grams",
            F.explode(F.sequence(F.lit(0), F.size("words") - n)).alias("start")).select(
            "item_id", _smallest(start, n, k).alias("mark"), _window_text(start, n).alias("shared"))
        # Start -1 stands for the document itself and meets the row without a window,
        # so documents without hits stay.
        ranges = F.sequence(F.lit(-1), F.greatest(F.size("words") - n, F.lit(-1)))
        marked = _with_grams(texts, k).select(
            "doc_id", "words", "grams", F.explode(ranges).alias("start")).select(
            "doc_id", "words", "start",
            F.when(start < 0, F.lit(0)).otherwise(_smallest(start, n, k)).alias("doc_mark"))
        blocks = -(-sizes.get(n, 0) // BLOCK_WINDOWS) or 1
        for block in range(blocks):
            part = known.where(F.pmod("mark", F.lit(blocks)) == block)
            if n == window and block == 0:
                part = part.unionByName(docs.sparkSession.range(1).select(
                    F.lit(None).cast("string").alias("item_id"), F.lit(0).cast("bigint").alias("mark"),
                    F.lit(None).cast("string").alias("shared")))
            same = F.when(start < 0, F.col("shared").isNull()).otherwise(
                F.col("shared") == _window_text(start, n))
            hits = marked.join(F.broadcast(part), (F.col("doc_mark") == F.col("mark")) & same).select(
                "doc_id", "item_id", F.when(start < 0, F.size("words")).alias("n_words"),
                F.when(start >= 0, F.struct(start.alias("first"), (start + n).alias("end"))).alias("span"))
            found = hits if found is None else found.unionByName(hits)

    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda seen, s: F.struct(
            (seen["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["first"], seen["upto"]))).alias("n"),
            F.greatest(seen["upto"], s["end"]).alias("upto")),
        lambda seen: seen["n"])
    return found.groupBy("doc_id").agg(
        F.max("n_words").cast("bigint").alias("n_words"), F.collect_set("span").alias("spans"),
        F.collect_set("item_id").alias("items"),
    ).select(
        "doc_id", "n_words", covered.cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no window with the benchmark, with all their columns.

    Each row is judged by its own text, also where ids are null or repeated.
    """
    rows = with_row_keys(docs, "decontamination_rows")
    bad = contamination(rows.select(F.col("_row").alias("doc_id"), "text"), benchmark, window).where(
        "contaminated").select(F.col("doc_id").alias("_row"))
    return rows.join(bad, "_row", "left_anti").select(docs.columns)
