"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked when their 64-bit fingerprints differ in few bits.
To find the links without comparing all pairs, a fingerprint is mapped to the
bit counts of its 32 two-bit segments.  The Manhattan distance of two such
count vectors never exceeds the number of differing bits, so vectors further
apart than the limit need no look at the fingerprints themselves.

The counts are kept in unary (0, 1, 2 as ``00``, ``01``, ``11``), so the
Manhattan distance is the number of differing bits of two counts words.  The
vector is cut into ``AXES`` grid axes of four counts each.  A pair within
distance d differs on at most d axes, so it shares a grid cell on some choice
of ``AXES - d`` axes: an equality join per choice finds every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.llm.components import component_roots
from tunelens.llm.corpus import stored, with_row_keys

AXES = 8
AXIS_BITS = 64 // AXES
#: XXH64 seed of the shingle hashes.
SEED = 42

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def bit_majority(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per run of ``sizes`` hashes, the bits set in over half of them.

    Eight bits, one of each byte, are counted per pass by adding whole words;
    stretches of at most 255 hashes keep the byte sums from running over.
    """
    out = np.zeros(len(sizes), dtype=np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return out
    runs = sizes[filled]
    starts = np.concatenate(([0], np.cumsum(runs)[:-1]))
    pieces = -(-runs // 255)
    owner = np.repeat(np.arange(len(runs)), pieces)
    first = np.concatenate(([0], np.cumsum(pieces)[:-1]))
    cuts = starts[owner] + 255 * (np.arange(len(owner)) - first[owner])
    found = np.zeros(len(runs), dtype=np.uint64)
    for bit in range(8):
        ones = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(ones, cuts).astype("<u8").view(np.uint8).reshape(-1, 8)
        counts = np.add.reduceat(sums.astype(np.int64), first, axis=0)
        major = (2 * counts > runs[:, None]).astype(np.uint64)
        for byte in range(8):
            found |= major[:, byte] << np.uint64(8 * byte + bit)
    out[filled] = found
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 4,
                 keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``fingerprint`` (bigint bits) of each whole text; keeps the numbers in ``keys``.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  A text
    with fewer words than a shingle is one shingle; a null text or one without
    words has fingerprint 0.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in batches:
            found = []
            for at in range(0, batch.num_rows, 500):
                hashes, sizes = [], []
                for text in batch.column(len(keys)).slice(at, 500):
                    words = (text.as_py() or "").encode().translate(_LOWER).split()
                    line = b" ".join(words)
                    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
                    starts = [0, *ends[:-1]]
                    last = ends[shingle_words - 1:] or ends[-1:]
                    new = [xxh64_intdigest(line[a:b - 1], SEED)
                           for a, b in zip(starts, last, strict=False)] if words else []
                    hashes += new
                    sizes.append(len(new))
                found.append(bit_majority(np.array(hashes, dtype=np.uint64), np.array(sizes)))
            prints = np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keys)], pa.array(prints)], names=[*keys, "fingerprint"])

    return docs.select(*[F.col(k).cast("bigint").alias(k) for k in keys], "text").mapInArrow(
        hashed, ", ".join(f"{name} bigint" for name in (*keys, "fingerprint")))


def segment_counts(fingerprint: Column) -> Column:
    """Bit counts of the 32 two-bit segments, each in unary within its own two bits."""
    low = F.lit(0x5555555555555555)
    other = F.shiftrightunsigned(fingerprint, 1)
    some = fingerprint.bitwiseOR(other).bitwiseAND(low)
    both = fingerprint.bitwiseAND(other).bitwiseAND(low)
    return some.bitwiseOR(F.shiftleft(both, 1))


def near_pairs(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """All pairs ``a < b`` of distinct ``fingerprint`` values at most ``max_bits`` apart.

    The rows of ``prints`` must be distinct.  Every pair comes once: of the
    grid choices on which it agrees, only the first one reports it.
    """
    if not 0 <= max_bits < AXES:
        raise ValueError(f"max_bits must be from 0 to {AXES - 1}")
    axis = (1 << AXIS_BITS) - 1

    def signed(bits: int) -> int:
        return bits - (1 << 64) if bits >= 1 << 63 else bits

    choices = F.array(*[
        F.struct(F.lit(sum(1 << a for a in chosen)).alias("axes"),
                 F.lit(signed(sum(axis << a * AXIS_BITS for a in chosen))).alias("bits"))
        for chosen in combinations(range(AXES), AXES - max_bits)])
    cells = (
        prints.select("fingerprint", segment_counts(F.col("fingerprint")).alias("counts"))
        .select("*", F.explode(choices).alias("c"))
        .select("fingerprint", F.col("c.axes").alias("axes"),
                F.col("counts").bitwiseAND(F.col("c.bits")).alias("cell"))
    )
    a, b = cells.alias("a"), cells.alias("b")
    apart = segment_counts(F.col("a.fingerprint")).bitwiseXOR(
        segment_counts(F.col("b.fingerprint")))
    same = sum((F.when(apart.bitwiseAND(F.lit(signed(axis << i * AXIS_BITS))) == 0, 1 << i)
                .otherwise(0) for i in range(AXES)), F.lit(0))
    # Agreeing axes up to the highest chosen one must be exactly the chosen ones.
    upto = F.col("a.axes")
    for step in (1, 2, 4):
        upto = upto.bitwiseOR(F.shiftright(upto, step))
    # The planner takes the cells for as few as the fingerprints and would broadcast them all.
    return a.join(
        b.hint("merge"),
        (F.col("a.cell") == F.col("b.cell")) & (F.col("a.axes") == F.col("b.axes"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (F.bit_count(apart) <= max_bits)
        & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits)
        & (same.bitwiseAND(upto) == F.col("a.axes")),
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def _first_of_groups(prints: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """Each ``fingerprint`` with the least ``first`` of all rows linked to it.

    Its rows grow with the corpus, so they are joined by shuffle, never broadcast.
    """
    values = prints.groupBy("fingerprint").agg(F.min(first).alias("first"))
    roots = component_roots(near_pairs(values.select("fingerprint"), max_bits))
    linked = values.join(roots.hint("merge"), values.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    names = linked.groupBy("root").agg(F.min("first").alias("group_first"))
    return linked.join(names.hint("merge"), "root").select("fingerprint", "group_first").hint("merge")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4,
                          max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits, the document's own included.  Documents with
    equal fingerprints are linked as one value and never paired.  Repeated
    rows stay; a null ``doc_id`` never names a group that has another.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    named = _first_of_groups(prints, F.col("doc_id"), max_bits)
    return prints.join(named, "fingerprint").select(
        "doc_id", "fingerprint", F.col("group_first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    It is the one with the smallest ``doc_id``; a null ``doc_id`` stays only
    where its group has no other.  Of rows that share that id, one stays.
    """
    rows = with_row_keys(docs, "near_duplicate_rows")
    prints = stored(fingerprints(rows, shingle_words, ("_row", "doc_id")), "fingerprints")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    dropped = prints.join(_first_of_groups(prints, order, max_bits), "fingerprint").where(
        F.col("_row") != F.col("group_first")["_row"]).select("_row")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)
