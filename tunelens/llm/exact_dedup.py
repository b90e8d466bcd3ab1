"""Exact duplicates of whole texts, found with a cuckoo index of their digests.

A cuckoo filter keeps a short tag of each digest in one of two buckets and can
delete as well as insert.  Here every tag lies beside the full digest it
stands for, so a hit is verified at once, and an index that overflows is
rebuilt at twice the size from the digests it holds.

The index runs twice: on each scanned partition, so that a text copied
millions of times leaves it as one row, and again on the rows gathered by
digest.  There the rows come sorted, and the index is emptied after each range
of digests, which bounds its memory.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.corpus import SPACES, join_groups, stored

SLOTS = 4
KICKS = 200
#: Digests an index on a scanned partition holds before it hands them on.
HELD = 100_000


class CuckooIndex:
    """Live digests with a value each; constant-time insert, look-up and delete."""

    def __init__(self, buckets: int = 256):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1  # the number of buckets is a power of two
        self.tags = array("H", bytes(2 * SLOTS * buckets))
        self.held: list[tuple[bytes, object] | None] = [None] * (SLOTS * buckets)
        self.size = 0

    def _place(self, digest: bytes) -> tuple[int, int]:
        return int.from_bytes(digest[-8:], "big") & self.mask, int.from_bytes(
            digest[-10:-8], "big") or 1

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ tag * 0x5BD1E995 & self.mask

    def _find(self, digest: bytes) -> int:
        bucket, tag = self._place(digest)
        for b in (bucket, self._other(bucket, tag)):
            for slot in range(SLOTS * b, SLOTS * b + SLOTS):
                if self.tags[slot] == tag and self.held[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes, default: object = None) -> object:
        slot = self._find(digest)
        return default if slot < 0 else self.held[slot][1]

    def put(self, digest: bytes, value: object) -> None:
        """Insert the digest, or replace the value it has."""
        slot = self._find(digest)
        if slot >= 0:
            self.held[slot] = (digest, value)
            return
        item = (digest, value)
        bucket, tag = self._place(digest)
        for kick in range(KICKS):
            for b in (bucket, self._other(bucket, tag)):
                for slot in range(SLOTS * b, SLOTS * b + SLOTS):
                    if not self.tags[slot]:
                        self.tags[slot], self.held[slot] = tag, item
                        self.size += 1
                        return
            slot = SLOTS * b + kick % SLOTS
            (tag, self.tags[slot]), (item, self.held[slot]) = (
                (self.tags[slot], tag), (self.held[slot], item))
            bucket = self._other(b, tag)
        kept = [*self.items(), item]
        self._clear(2 * (self.mask + 1))
        for key, old in kept:
            self.put(key, old)

    def delete(self, digest: bytes) -> bool:
        slot = self._find(digest)
        if slot < 0:
            return False
        self.tags[slot], self.held[slot] = 0, None
        self.size -= 1
        return True

    def items(self) -> Iterator[tuple[bytes, object]]:
        return (x for x in self.held if x is not None)


def _merge(rows: DataFrame, whole: bool) -> DataFrame:
    """Add up rows (``digest``, ``keep_id``, ``group_size``) of equal digest.

    ``whole``: the rows come in digest order, and each digest must leave as
    one row; otherwise an index may be emptied at any time.
    """

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, area = CuckooIndex(), None

        def leave() -> pa.RecordBatch:
            items = list(index.items())
            return pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in items], pa.binary()),
                 pa.array([v[0] for _, v in items], pa.int64()),
                 pa.array([v[1] for _, v in items], pa.int64())],
                names=["digest", "keep_id", "group_size"])

        for batch in batches:
            for digest, keep, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if index.size >= HELD and (not whole or digest[:4] != area):
                    yield leave()
                    index = CuckooIndex()
                area = digest[:4]
                old = index.get(digest)
                if old is not None:
                    size += old[1]
                    keep = min((x for x in (keep, old[0]) if x is not None), default=None)
                index.put(digest, (keep, size))
        if index.size:
            yield leave()

    return rows.select("digest", "keep_id", "group_size").mapInArrow(
        merged, "digest binary, keep_id bigint, group_size bigint")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Texts are equal when identical after each run of ASCII white space becomes
    one space; null counts as empty.  Returns ``doc_id``, ``keep_id`` (the
    smallest ``doc_id`` of the group), ``group_size``, ``kept`` and
    ``text_sha256``.  A null ``doc_id`` is kept only where its group has no
    other; repeated rows each count.  An empty table gives an empty result.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")
    digests = stored(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.unhex(F.sha2(text, 256)).alias("digest")), "text_digests")
    scanned = _merge(digests.select("digest", F.col("doc_id").alias("keep_id"),
                                    F.lit(1).cast("bigint").alias("group_size")), whole=False)
    groups = stored(_merge(scanned.repartition("digest").sortWithinPartitions("digest"),
                           whole=True), "text_groups")
    return join_groups(digests, groups, "digest", "group_size").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
