"""Removal of long passages that occur more than once in a corpus.

A suffix array of the corpus would put the suffixes that begin with the same
``length`` bytes next to each other.  Only these buckets matter here, not the
order within or between them, so the suffixes are bucketed and the buckets
refined until their members agree in ``length`` bytes:

1. Suffixes are bucketed by their first 16 bytes.  A bucket is refined by the
   buckets of later offsets, and each refinement uses the names of the last
   (:mod:`tunelens.llm.passage_names`).  Of the suffixes of a text only anchors
   leave their task, one for about a hundred bytes, each for the run of
   neighbours that it stands for.
2. An anchor alone in its bucket is done: none of its neighbours is repeated.
   Others are refined by all the bytes of their run.  If another run still
   agrees, all neighbours are repeated.
3. What is left are the ends of repeated passages.  Their bytes are brought
   together by bucket, and the neighbours are named one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.corpus import join_groups, stored
from tunelens.llm.passage_names import Names, anchored_runs, found_again
from tunelens.sources.tables import output_dir

#: Strings that share an anchor are at most this many; a power of two.
WINDOW = 256
#: Bytes of text handled at once, unless a single text is longer.
CHUNK = 1 << 19
#: Runs of one bucket that one task compares at once; larger buckets are split by offset.
BUCKET = 5_000


def _anchors(length: int):
    names = ["_row", "first", "last", "anchor", "core", "extent"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64)
            start = 0
            while start < len(rows):
                before = ends[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(ends, before + CHUNK)))
                texts = [t.as_buffer().to_pybytes() for t in batch.column(1).slice(start, end - start)]
                runs = anchored_runs(texts, length, WINDOW)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[start:end][runs["text"]], pa.int64()),
                     *[pa.array(runs[c], pa.int32()) for c in names[1:4]],
                     *[pa.array(runs[c], pa.int64()) for c in names[4:]]], names=names)
                start = end

    return find


def _neighbourhoods(length: int):
    """Bytes of each run, split by the distance to the anchor where the bucket is large."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row, text = batch.column(0)[i].as_py(), batch.column(1)[i].as_buffer()
                found = []
                for run in batch.column(2)[i].as_py():
                    parts = min(WINDOW, 1 << (run["runs"] // BUCKET).bit_length())
                    width = WINDOW // parts
                    near, far = run["anchor"] - run["last"], run["anchor"] - run["first"]
                    for part in range(near // width, far // width + 1):
                        first = max(run["first"], run["anchor"] - (part + 1) * width + 1)
                        last = min(run["last"], run["anchor"] - part * width)
                        found.append((run["core"], part, row, first, bytes(text[first:last + length])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()), strict=True)],
                    names=["core", "part", "_row", "first", "bytes"])

    return cut


def _compare(length: int):
    """Repeated strings among the neighbourhoods of each bucket, as spans of bytes."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts, size, bucket = [], [], 0, None

        def name() -> None:
            """Replace the bytes held by the names of their strings."""
            nonlocal texts, size
            if texts:
                rows, firsts, parts = zip(*texts, strict=True)
                sizes = np.array([len(p) for p in parts])
                strings = sizes - length + 1
                inner = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
                at = inner + np.repeat(np.cumsum(sizes) - sizes, strings)
                joined = b"".join(parts)
                names = np.stack([Names(joined, lane, length).of(at, length) for lane in (0, 1)], axis=1)
                held.append((names, np.repeat(rows, strings), np.repeat(firsts, strings) + inner))
                texts, size = [], 0

        def spans() -> pa.RecordBatch:
            name()
            names, rows, at = (np.concatenate(c) for c in zip(*held, strict=True))
            again = found_again(names)
            rows, at = rows[again], at[again]
            held.clear()
            # Neighbouring strings become one span.
            new = np.ones(len(rows), dtype=bool)
            new[1:] = (rows[1:] != rows[:-1]) | (at[1:] != at[:-1] + 1)
            start = np.flatnonzero(new)
            end = np.append(start[1:], len(rows))[:len(start)] - 1
            return pa.RecordBatch.from_arrays(
                [pa.array(rows[start], pa.int64()), pa.array(at[start], pa.int32()),
                 pa.array(at[end] + length, pa.int32())], names=["_row", "start", "end"])

        for batch in batches:
            for *now, row, first, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != bucket and (size + sum(len(h[1]) for h in held) > CHUNK):
                    yield spans()
                bucket = now
                texts.append((row, first, part))
                size += len(part)
                if size > CHUNK:
                    name()
        if texts or held:
            yield spans()

    return compare


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Spans (``_row``, ``start``, ``end``) that cover every string of ``length`` bytes found twice.

    ``texts`` holds ``_row``, a different number on each row, and ``text``.
    """
    long = texts.where(F.octet_length("text") >= length).select("_row", "text")
    anchors = stored(long.mapInArrow(
        _anchors(length), "_row long, first int, last int, anchor int, core long, extent long"), "repeats/anchors")
    shared = stored(anchors.groupBy("core").agg(
        F.count("*").alias("runs"), (F.min("extent") == F.max("extent")).alias("alike")
    ).where("runs > 1"), "repeats/buckets")
    # Where all runs of a bucket are alike, nothing more needs to be known of them.
    detail = [F.when(~F.col("alike"), F.col(c)).alias(c) for c in ("anchor", "runs", "core", "extent")]
    open_ = stored(join_groups(anchors, shared, "core", "runs").select("_row", "first", "last", "alike", *detail),
                   "repeats/open")
    mixed = open_.where("not alike").select(
        "_row", "first", "last", "anchor", "runs", F.struct("core", "extent").alias("run"))
    kinds = stored(mixed.groupBy("run").agg(F.count("*").alias("copies"), F.min("_row").alias("holder")),
                   "repeats/runs")
    refined = stored(join_groups(mixed, kinds, "run", "copies").select(
        "_row", "first", "last", "anchor", "runs", F.col("run.core").alias("core"),
        (F.col("copies") > 1).alias("again"), (F.col("holder") == F.col("_row")).alias("holds")),
        "repeats/refined")
    whole = open_.where("alike").select("_row", "first", "last").unionByName(
        refined.where("again").select("_row", "first", "last"))
    # One of several equal runs stands for all where others are compared with it.
    ends = stored(refined.where("holds or not again").groupBy("_row").agg(
        F.collect_list(F.struct("core", "runs", "first", "last", "anchor")).alias("ends")), "repeats/ends")
    partial = (
        long.join(ends, "_row")
        .mapInArrow(_neighbourhoods(length), "core long, part int, _row long, first int, bytes binary")
        .repartition("core", "part").sortWithinPartitions("core", "part")
        .mapInArrow(_compare(length), "_row long, start int, end int")
    )
    return partial.unionByName(whole.select(
        "_row", F.col("first").alias("start"), (F.col("last") + length).alias("end")))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` UTF-8 bytes found elsewhere too.

    The other place may be in the same text and may overlap; strings never run
    over a text's end.  All strings are judged on the texts as given, so each
    copy of a passage goes, also the first.  Returns one row per document:
    ``doc_id``; ``n_bytes``; ``spans``, the cut runs as ``start`` and ``end``
    in bytes; and ``kept``, the remaining bytes.  A cut can divide a character,
    so ``kept`` is binary.  A null text counts as empty; null and repeated ids
    stay as rows of their own; other columns are ignored.  ``length`` is at
    least 272.
    """
    if length < WINDOW + 16:
        raise ValueError(f"passages must have at least {WINDOW + 16} bytes")
    path = output_dir(docs.sparkSession, "llm/repeats/texts")
    docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                F.monotonically_increasing_id().alias("_row")).write.option(
        "compression", "zstd").parquet(path)
    texts = docs.sparkSession.read.parquet(path)
    spans = repeated_spans(texts, length).groupBy("_row").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged, kept, sizes = [], [], []
            for text, found in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                text, runs = text.as_buffer().to_pybytes(), []
                for span in sorted(found or [], key=lambda s: s["start"]):
                    if runs and span["start"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                    else:
                        runs.append(dict(span))
                begins = [0, *(r["end"] for r in runs)]
                stops = [*(r["start"] for r in runs), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(begins, stops, strict=True)))
                merged.append(runs)
                sizes.append(len(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(merged, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    return texts.join(spans, "_row", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, f"doc_id {id_type}, n_bytes long, spans array<struct<start int, end int>>, kept binary")
