"""Token ids of a corpus in compressed files that decode in parallel.

Token ids are entropy coded with a static range asymmetric numeral system
(rANS).  A *frame* is a run of whole documents with about ``FRAME_TOKENS``
ids and one frequency table that all its blocks share.  A *block* is
``BLOCK_STEPS`` x ``LANES`` ids, coded by interleaved lanes and independent of
every other block.  Each block has a checkpoint (lane states and stream
position) every ``CHECKPOINT_STEPS`` steps, so a reader decodes all stretches
between checkpoints side by side, and a CRC-32 of its ids.

Frames are rows of a Parquet table.  Spark writes and commits them, so the
table can lie in any store Spark reaches and a lost task is simply rerun.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelens.llm.corpus import kept_in_worker

FRAME_TOKENS = 1 << 21
LANES = 32
BLOCK_STEPS = 2048
CHECKPOINT_STEPS = 256
#: Frequencies of a frame sum to 2**PRECISION, which also bounds its distinct ids.
PRECISION = 18
LOW = np.uint64(1 << 31)
#: Ids below this are counted in an array; larger ones are sorted.
MOST_COUNTED = 1 << 24

FRAME_SCHEMA = (
    "part int, frame int, first_token long, n_tokens long, doc_ids array<bigint>, "
    "doc_tokens array<bigint>, symbols binary, frequencies binary, words binary, "
    "states binary, positions binary, block_crc32 binary"
)
DOCUMENT_SCHEMA = "part int, first_token long, doc_id bigint, n_tokens long, ids binary"

_ADJACENT_SPACES = re.compile(r"\s\s|\s\Z")
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")


#: Byte-level tokenizers write the bytes of a text as printable characters: a byte
#: that is one in Latin-1 as itself, the others in order from U+0100.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class PieceIds(dict):
    """Token ids of text pieces, filled on demand by the tokenizer.

    Pieces are cut only before a single space or line break between two other
    characters.  Byte-level tokenizers start a new token there, so the ids of
    the pieces, joined, are the ids of the text.  They also cut between a word
    of letters and a mark after it, so most pieces need only the tokenizer's
    model, without its search for words.

    Most pieces are rare, so only the latest ``limit`` are kept, and those of the
    ``limit`` before them until they are met again or replaced.
    """

    def __init__(self, tokenizer_file: str, limit: int = 400_000):
        super().__init__()
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        cut = self.tokenizer.pre_tokenizer
        if not isinstance(cut, pre_tokenizers.ByteLevel) or cut.add_prefix_space:
            raise ValueError("the tokenizer must be byte-level and add no space")
        self.model = self.tokenizer.model
        self.limit = limit
        self.older: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        self.line_break = self.encode("\n")

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word(self, letters: str) -> bytes:
        """Ids of one word of letters, with or without a space before it."""
        if letters.isascii():
            shown = letters.replace(" ", "\u0120")
        else:
            shown = letters.encode().decode("latin-1").translate(_BYTE_CHARS)
        return array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        letters = piece.rstrip(punctuation)
        if piece in self.older:
            ids = self.older[piece]
        elif piece.isalpha():
            ids = self.word(" " + piece)
        elif letters.isalpha():
            marks = piece[len(letters):]
            if marks not in self.marks:
                self.marks[marks] = self.encode(marks)
            ids = self[letters] + self.marks[marks]
            if len(marks) > 1:  # rare enough not to keep
                return ids
        elif piece[:1] == "\n":
            ids = self.line_break + self.word(piece[1:]) if piece[1:].isalpha() else self.encode(piece)
        else:
            ids = self.encode(" " + piece)
        if len(self) >= self.limit:
            self.older.clear()
            self.older = self.copy()
            self.clear()
        self[piece] = ids
        return ids

    def of(self, text: str) -> bytes:
        """All ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if _ADJACENT_SPACES.search(text):
            first, *rest = _SAFE_CUT.split(text)
            rest = [p[1:] if p[0] == " " else p for p in rest]
        else:
            first, *rest = text.replace("\n", " \n").split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to sum to ``2**PRECISION``, every one at least 1."""
    total = 1 << PRECISION
    if len(counts) > total:
        raise ValueError(f"a frame can hold at most {total} distinct ids")
    scaled = np.maximum(1, counts * total // counts.sum()).astype(np.int64)
    surplus = int(scaled.sum()) - total
    order = np.argsort(-scaled, kind="stable")
    for i in order:
        if surplus == 0:
            break
        change = min(surplus, int(scaled[i]) - 1) if surplus > 0 else surplus
        scaled[i] -= change
        surplus -= change
    return scaled.astype(np.uint64)


def _encode_blocks(symbols: np.ndarray, freq: np.ndarray, start: np.ndarray):
    """Code blocks of shape (blocks, steps, lanes) backwards, all side by side."""
    blocks, steps, lanes = symbols.shape
    x = np.full((blocks, lanes), LOW, dtype=np.uint64)
    out = np.empty((steps, blocks, lanes), dtype=np.uint32)
    sent = np.empty((steps, blocks, lanes), dtype=bool)
    marks = -(-steps // CHECKPOINT_STEPS)
    states = np.empty((blocks, marks, lanes), dtype=np.uint64)
    for t in range(steps - 1, -1, -1):
        s = symbols[:, t]
        f = freq[s]
        full = x >= f << np.uint64(63 - PRECISION)
        out[t] = x
        sent[t] = full
        x = np.where(full, x >> np.uint64(32), x)
        q = x // f
        x = (q << np.uint64(PRECISION)) + (x - q * f) + start[s]
        if t % CHECKPOINT_STEPS == 0:
            states[:, t // CHECKPOINT_STEPS] = x
    order = np.ascontiguousarray(sent.transpose(1, 0, 2))
    words = out.transpose(1, 0, 2)[order]
    per_step = order.sum(axis=2, dtype=np.int64).ravel()
    before = np.concatenate(([0], np.cumsum(per_step)[:-1])).reshape(blocks, steps)
    return words, states, before[:, ::CHECKPOINT_STEPS]


def _decode_stretches(states, positions, words, steps, freq, start, table):
    """Decode stretches of ``steps`` steps side by side; returns (stretches, steps, lanes)."""
    x = states.copy()
    at = positions.astype(np.int64).copy()
    out = np.empty((len(x), steps, x.shape[1]), dtype=np.uint32)
    mask = np.uint64((1 << PRECISION) - 1)
    for t in range(steps):
        slot = x & mask
        s = table[slot]
        out[:, t] = s
        x = freq[s] * (x >> np.uint64(PRECISION)) + slot - start[s]
        short = x < LOW
        take = np.cumsum(short, axis=1)
        rows, lanes = np.nonzero(short)
        x[rows, lanes] = (x[rows, lanes] << np.uint64(32)) | words[
            at[rows] + take[rows, lanes] - 1]
        at += take[:, -1]
    return out


def encode_frame(ids: np.ndarray) -> dict[str, bytes]:
    """The coded columns of one frame of token ids."""
    if not len(ids):
        return dict.fromkeys(
            ("symbols", "frequencies", "words", "states", "positions", "block_crc32"), b"")
    if ids.max() < MOST_COUNTED:
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        dense = (np.cumsum(counts > 0) - 1)[ids]
        counts = counts[symbols]
    else:
        symbols, dense, counts = np.unique(ids, return_inverse=True, return_counts=True)
    freq = frequencies(counts)
    start = np.concatenate(([0], np.cumsum(freq)[:-1])).astype(np.uint64)
    size = BLOCK_STEPS * LANES
    whole = len(ids) // size
    parts = []
    if whole:
        parts.append(dense[:whole * size].reshape(whole, BLOCK_STEPS, LANES))
    if len(ids) % size:
        rest = dense[whole * size:]
        steps = -(-len(rest) // LANES)
        parts.append(np.pad(rest, (0, steps * LANES - len(rest)), mode="edge").reshape(
            1, steps, LANES))
    words, states, positions, offset = [], [], [], 0
    for part in parts:
        w, s, p = _encode_blocks(part, freq, start)
        words.append(w)
        states.append(s.reshape(-1, LANES))
        positions.append((p + offset).ravel())
        offset += len(w)
    crc = [zlib.crc32(ids[i:i + size].tobytes()) for i in range(0, len(ids), size)]
    return {
        "symbols": symbols.astype("<u4").tobytes(),
        "frequencies": freq.astype("<u4").tobytes(),
        "words": np.concatenate(words).astype("<u4").tobytes(),
        "states": np.concatenate(states).astype("<u8").tobytes(),
        "positions": np.concatenate(positions).astype("<u8").tobytes(),
        "block_crc32": np.array(crc, dtype="<u4").tobytes(),
    }


def decode_frame(n_tokens: int, frame: dict[str, bytes]) -> np.ndarray:
    """The token ids of one frame; raises if a block's checksum differs."""
    if not n_tokens:
        return np.empty(0, dtype="<u4")
    symbols = np.frombuffer(frame["symbols"], "<u4")
    freq = np.frombuffer(frame["frequencies"], "<u4").astype(np.uint64)
    words = np.frombuffer(frame["words"], "<u4").astype(np.uint64)
    states = np.frombuffer(frame["states"], "<u8").reshape(-1, LANES)
    positions = np.frombuffer(frame["positions"], "<u8")
    start = np.concatenate(([0], np.cumsum(freq)[:-1])).astype(np.uint64)
    table = np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64))
    steps = -(-n_tokens // LANES)
    whole = steps // CHECKPOINT_STEPS
    found = [_decode_stretches(states[:whole], positions[:whole], words, CHECKPOINT_STEPS,
                               freq, start, table).ravel()]
    if steps % CHECKPOINT_STEPS:
        found.append(_decode_stretches(states[whole:], positions[whole:], words,
                                       steps % CHECKPOINT_STEPS, freq, start, table).ravel())
    ids = symbols[np.concatenate(found)[:n_tokens]].astype("<u4")
    size = BLOCK_STEPS * LANES
    for i, crc in enumerate(np.frombuffer(frame["block_crc32"], "<u4")):
        if zlib.crc32(ids[i * size:(i + 1) * size].tobytes()) != crc:
            raise ValueError(f"block {i} of a frame is damaged: its checksum differs")
    return ids


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Tokenize whole texts and write their ids to ``path`` in ascending ``doc_id`` order.

    ``end_id`` follows every document.  A null text counts as empty, a null
    ``doc_id`` sorts first, rows that share a ``doc_id`` are kept and ordered
    by text.  Other columns are ignored.  An empty table gives an empty file set.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = kept_in_worker(f"ids of {tokenizer_file}", lambda: PieceIds(tokenizer_file))
        end = np.array([end_id], dtype="<u4").tobytes()
        part, frame, first = TaskContext.get().partitionId(), 0, 0
        held, doc_ids, size = [], [], 0

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            row = {"part": part, "frame": frame, "first_token": first, "n_tokens": len(ids),
                   "doc_ids": doc_ids, "doc_tokens": [len(x) // 4 for x in held],
                   **encode_frame(ids)}
            return pa.RecordBatch.from_pylist([row], schema=frame_schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                held.append(pieces.of(text.as_py() or "") + end)
                doc_ids.append(doc_id.as_py())
                size += len(held[-1]) // 4
                if size >= FRAME_TOKENS:
                    yield flush()
                    frame, first = frame + 1, first + size
                    held, doc_ids, size = [], [], 0
        if held:
            yield flush()

    frame_schema = pa.schema([
        ("part", pa.int32()), ("frame", pa.int32()), ("first_token", pa.int64()),
        ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        *[(c, pa.binary()) for c in ("symbols", "frequencies", "words", "states", "positions",
                                     "block_crc32")]])
    (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, FRAME_SCHEMA)
        .write.mode("errorifexists").option("compression", "none").parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of :func:`write_tokens`, decoded and checked.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = decode_frame(row["n_tokens"], row).tobytes()
                ends = np.cumsum([0, *row["doc_tokens"]])
                n = len(row["doc_ids"])
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * n, pa.int32()),
                    pa.array(ends[:-1] + row["first_token"], pa.int64()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["doc_tokens"], pa.int64()),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary()),
                ], names=["part", "first_token", "doc_id", "n_tokens", "ids"])

    frames = spark.read.schema(FRAME_SCHEMA).parquet(path)
    # One row per task that wrote the files, so small enough to broadcast.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = frames.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).select(
        "part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))
    return (
        frames.mapInArrow(decode, DOCUMENT_SCHEMA)
        .join(F.broadcast(parts), "part")
        .select("doc_id", (F.col("part_start") + F.col("first_token")).alias("start"),
                "n_tokens", "ids")
    )
