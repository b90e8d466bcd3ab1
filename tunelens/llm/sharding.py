"""Even shards that keep linked documents together, by balanced label propagation.

Documents are linked when their texts are equal.  Texts whose copies fill a
good part of a shard are few; they are packed first, the largest over as few
shards as can hold it.  The copies of every other text start in shards drawn
from their ids.  In every round they look at where most of the text's bytes lie
and ask to move there.  Moves between all pairs of shards are matched, so what
leaves a shard makes room for what comes, and no shard outgrows its share.
Rounds go on as long as they bring copies together; the few texts still apart
are then dealt out whole.  Texts without copies fill the shards up.

A text is handled as at most one piece per starting shard, so a text copied
millions of times is a few rows in every round.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelens.llm.corpus import join_groups, running_total, stored, unit_hash

#: Texts above this part of a shard are placed before the others, which even out the rest.
LARGE = 1 / 200


def _loads(rows: DataFrame, shards: int) -> list[int]:
    """Bytes per shard; one number per shard comes to the driver."""
    found = {r["shard"]: r["size"] for r in rows.groupBy("shard").agg(F.sum("size").alias("size"))
             .collect()}
    return [int(found.get(s) or 0) for s in range(shards)]


def _pack(sizes: list[int], capacity: float, shards: int) -> list[tuple[int, int, float, float]]:
    """Room for texts of ``sizes`` bytes, given the largest first.

    Returns (text, shard, from, to) per stretch of a text's bytes.  A text that
    no shard can hold takes the emptiest shards.
    """
    room, parts = [capacity] * shards, []
    for text, size in enumerate(sizes):
        fitting = [s for s in range(shards) if room[s] >= size]
        chosen = [min(fitting, key=room.__getitem__)] if fitting else sorted(
            range(shards), key=lambda s: -room[s])
        at = 0.0
        for shard in chosen:
            upto = min(float(size), at + room[shard])
            if upto > at:
                parts.append((text, shard, at, upto))
                room[shard] -= upto - at
                at = upto
        parts[-1] = (*parts[-1][:3], float("inf"))  # sums of fractions may end just short
    return parts


def _place_large(rows: DataFrame, large: DataFrame, capacity: float, shards: int) -> DataFrame:
    """The rows of the texts in ``large`` with their ``shard``.

    At most ``shards / LARGE`` texts are that large; their sizes come to the driver.
    """
    found = sorted(((r["size"], bytes(r["digest"])) for r in large.collect()), reverse=True)
    parts = _pack([size for size, _ in found], capacity, shards)
    table = F.broadcast(rows.sparkSession.createDataFrame(pa.table({
        "_digest": pa.array([found[p[0]][1] for p in parts], pa.binary()),
        "shard": pa.array([p[1] for p in parts], pa.int32()),
        "_from": pa.array([p[2] for p in parts], pa.float64()),
        "_to": pa.array([p[3] for p in parts], pa.float64())})))
    own = rows.join(F.broadcast(large.select("digest")), "digest", "left_semi")
    middle = F.col("_upto") - F.col("size") / 2
    return running_total(own, ["digest"], unit_hash("doc_id"), ["doc_id"], "size", "_upto").join(
        table, (F.col("digest") == F.col("_digest")) & (middle >= F.col("_from")) & (middle < F.col("_to"))
    ).select("doc_id", "size", "text_crc32", "shard")


def _quotas(wanted: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Bytes that may move from shard to shard at once, of those ``wanted``.

    The diagonal of ``wanted`` holds what stays.  Starting from all moves, those
    into overfull shards are cut back until what leaves makes room for what comes.
    """
    moves, loads = wanted * (1 - np.eye(len(room))), wanted.sum(axis=1)
    while True:
        coming = moves.sum(axis=0)
        over = np.minimum(coming, loads - moves.sum(axis=1) + coming - room)
        if (over <= 1 + room.mean() / 1000).all():
            return moves
        moves *= 1 - np.maximum(over, 0) / np.maximum(coming, 1e-9)


def _propagate(pieces: DataFrame, room: list[float]) -> DataFrame:
    """Move ``pieces`` (``digest``, ``home``, ``shard``, ``size``) towards their own kind."""
    shards, apart, step = len(room), None, 0
    while True:
        votes = pieces.withColumn("_vote", F.sum("size").over(Window.partitionBy("digest", "shard")))
        wished = votes.withColumn("_to", F.max(F.struct(
            "_vote", F.xxhash64("digest", "shard"), "shard")).over(Window.partitionBy("digest"))["shard"])
        wanted, waiting = np.zeros((shards, shards)), 0
        for r in wished.groupBy("shard", "_to").agg(
                F.sum("size").alias("size"), F.count("*").alias("n")).collect():
            wanted[r["shard"], r["_to"]] = r["size"]
            waiting += r["n"] * (r["shard"] != r["_to"])
        if not waiting or apart is not None and waiting >= apart:
            return pieces
        quotas = F.array(*[F.lit(float(q)) for q in _quotas(wanted, np.array(room)).flat])
        movers = running_total(wished.where("_to != shard"), ["shard", "_to"],
                               unit_hash("digest", seed=step), ["digest", "home"], "size", "_upto")
        admitted = movers.where(
            F.col("_upto") <= F.element_at(quotas, F.col("shard") * shards + F.col("_to") + 1)
        ).select("digest", "home", "_to")
        pieces = stored(pieces.join(admitted, ["digest", "home"], "left").select(
            "digest", "home", F.coalesce("_to", "shard").alias("shard"), "size"), "shard_pieces")
        apart, step = waiting, step + 1


def _drawn(place: F.Column, share: list[float]) -> F.Column:
    """The shard in whose stretch ``place`` lies when stretches of ``share`` follow each other."""
    upto = [sum(share[:i + 1]) for i in range(len(share))]
    return sum((F.when(place >= u, 1).otherwise(0) for u in upto[:-1]), F.lit(0)).cast("int")


def _shares(total: float, free: list[float]) -> list[float]:
    room = sum(free)
    return [total * (f / room if room else 1 / len(free)) for f in free]


def _fill(rows: DataFrame, free: list[float], key: str = "doc_id") -> DataFrame:
    """Deal rows out to the shards in proportion to the room each has left."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    ties = [c for c in (key, "text_crc32") if c in rows.columns]
    return running_total(rows, [], unit_hash(key), ties, "size", "_upto").withColumn(
        "shard", _drawn(F.col("_upto") - F.col("size") / 2, _shares(total, free))).drop("_upto")


def _free(rows: DataFrame, capacity: float, shards: int) -> list[float]:
    return [max(0.0, capacity - load) for load in _loads(rows, shards)]


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot``, which numbers each shard's documents from 0 without
    gaps.  A null text has size 1 and the checksum of an empty one; repeated
    rows and null ids are placed like any other.  Equal texts share a shard unless
    no shard has room for all their copies.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest")), "shard_rows")
    capacity = (rows.agg(F.sum("size")).first()[0] or 0) / shards

    copies = stored(rows.groupBy("digest").agg(
        F.sum("size").alias("size"), F.count("*").alias("_copies")), "shard_texts")
    is_large = F.col("size") > capacity * LARGE
    linked = copies.where("_copies > 1")
    packed = stored(_place_large(rows, linked.where(is_large), capacity, shards), "shard_packed")

    room = _free(packed, capacity, shards)
    small = linked.where(~is_large)
    home = _drawn(unit_hash("doc_id", seed=2), _shares(1, room))
    pieces = _propagate(stored(
        rows.groupBy("digest", home.alias("home")).agg(F.sum("size").alias("size"))
        .join(small, "digest", "left_semi")
        .select("digest", "home", F.col("home").alias("shard"), "size"), "shard_pieces"), room)
    texts = stored(pieces.groupBy("digest").agg(
        F.sum("size").alias("size"), F.min("shard").alias("shard"),
        (F.min("shard") < F.max("shard")).alias("_apart")), "shard_settled")
    settled = texts.where("not _apart").drop("_apart")
    left = [max(0.0, r - load) for r, load in zip(room, _loads(settled, shards), strict=True)]
    dealt = _fill(texts.where("_apart").select("digest", "size"), left, "digest")
    placed = settled.unionByName(dealt).select("digest", "shard").join(small.select("digest", "_copies"), "digest")
    together = stored(join_groups(rows, placed, "digest", "_copies").select(
        "doc_id", "size", "text_crc32", "shard").unionByName(packed), "shard_linked")

    alone = rows.join(copies.where("_copies = 1"), "digest", "left_semi").select(
        "doc_id", "size", "text_crc32")
    result = together
    for part in (alone.where(is_large), alone.where(~is_large)):
        result = result.unionByName(stored(
            _fill(part, _free(result, capacity, shards)), "shard_filled"))

    numbered = running_total(result.withColumn("_one", F.lit(1)), ["shard"],
                             unit_hash("doc_id", seed=1), ["doc_id", "text_crc32"], "_one", "_nth")
    return numbered.select("doc_id", "size", "text_crc32", "shard",
                           (F.col("_nth") - 1).cast("bigint").alias("slot"))
