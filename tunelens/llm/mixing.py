"""Mix the sources of a corpus to target weights.

A source's target is a number of words.  As often as the source fits into its
target as a whole, every document is taken once (complete epochs).  The rest
is filled by weighted sampling without replacement after Efraimidis and
Spirakis: a document with quality weight w draws an exponential key with rate
w, and documents are taken in key order until their sizes reach the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.llm.corpus import running_total, stored, unit_hash, word_count

#: Weights of the sources in code-point order (null last), repeating.
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
#: The least quality weight.
LEAST_WEIGHT = 0.1


def letter_share(text: Column) -> Column:
    """Quality weight from 0.1 to 1: the share of letters among the characters."""
    whole = F.coalesce(text, F.lit(""))
    letters = F.length(F.regexp_replace(whole, r"[^\p{L}\x20]+", ""))
    return F.greatest(F.lit(LEAST_WEIGHT), F.coalesce(
        F.try_divide(letters, F.length(whole)), F.lit(LEAST_WEIGHT)))


def sampling_order(draw: Column, weight: Column) -> Column:
    """A number from 0 to 1 that grows with the exponential key ``-ln(draw) / weight``.

    The exponent spreads documents of the least weight evenly, and others so
    that no thousandth of the range holds more than a few hundredths of them.
    """
    return F.least(1 - F.pow(draw, LEAST_WEIGHT / weight), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Targets of the sources in ``sizes`` (``source``, ``source_size``).

    The targets share the sum of all sizes by weight.  A source stops at
    ``max_epochs`` times its size; what it leaves goes to the others by
    weight, until none is above.  Equivalently, every target is the smaller of
    that stop and weight x level, with one level for all: the sources that
    stop are the first ones by stop / weight.
    """
    named = sizes.withColumn("_rank", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighed = named.withColumn("_weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int")))
    stop = F.col("source_size").cast("double") * max_epochs
    everything = Window.partitionBy()
    before = Window.orderBy(stop / F.col("_weight"), "_rank").rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum(F.col("source_size").cast("double")).over(everything) - F.coalesce(
        F.sum(stop).over(before), F.lit(0.0))
    others = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("_stop", stop).withColumn("_level", left / others)
    # The level is set by the first source that does not stop below it.
    free = F.min(F.when(F.col("_stop") >= F.col("_level") * F.col("_weight"),
                        F.struct(F.col("_stop") / F.col("_weight"), "_rank", "_level"))).over(everything)
    return levels.withColumn("_free", free["_level"]).select(
        "source", "source_size",
        F.least("_stop", F.coalesce(F.col("_free") * F.col("_weight"), F.col("_stop"))).alias("target"))


def mix(docs: DataFrame, quality: Column | None = None, weights: tuple[int, ...] = SOURCE_WEIGHTS,
        max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """How often each document is taken: one row per row of ``docs``.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``,
    ``times`` and ``taken`` (size x times).  ``quality`` is a positive weight,
    by default :func:`letter_share`.  Null and empty texts have size 0 and are
    taken in complete epochs only.  Null sources are one source of their own.
    The draw depends on ``seed``, ``doc_id`` and the text's size, so reruns
    agree.  An empty table gives an empty result.
    """
    weight = letter_share(F.col("text")) if quality is None else quality
    draw = F.greatest(unit_hash("doc_id", seed=seed), F.lit(2.0 ** -54))
    sized = stored(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "source",
        word_count(F.col("text")).alias("size"),
        sampling_order(draw, weight).alias("key")), "mix_sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, max_epochs).withColumns({
        "epochs": F.coalesce(F.floor(F.try_divide("target", F.col("source_size"))), F.lit(0)),
    }).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    keyed = running_total(sized, ["source"], F.col("key"), ["doc_id", "size"],
                          "size", "upto")
    goals = targets.withColumnRenamed("source", "_source")
    # A document across the limit is taken if that comes closer to the target.
    chosen = (F.col("size") > 0) & (F.col("upto") - F.col("size") / 2 <= F.col("rest"))
    times = (F.col("epochs") + F.when(chosen & (F.col("rest") > 0), 1).otherwise(0)).cast("long")
    return keyed.join(goals, keyed["source"].eqNullSafe(goals["_source"])).withColumn(
        "times", F.least(times, F.lit(max_epochs))).select(
        "doc_id", "size", "source_size", "target", "times",
        (F.col("size") * F.col("times")).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken."""
    times = mix(docs, **options).groupBy("doc_id").agg(F.max("times").alias("_times")).where(
        "_times > 0").withColumnRenamed("doc_id", "_id")
    return docs.join(times, docs["doc_id"].eqNullSafe(times["_id"])).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*[docs[c] for c in docs.columns])
