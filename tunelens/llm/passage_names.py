"""Names of byte strings: equal strings have equal names, wherever they stand.

All 16-byte strings of a text are bucketed by a hash.  A bucket is refined by
the bucket 16 bytes further on, which names the strings of 32 bytes; these are
refined by their own buckets 32 bytes further on, and so forth.  Names don't
depend on other texts, so tasks agree on them without talking to each other.
"""

from __future__ import annotations

import numpy as np

GRAM = 16
_FACTORS = tuple((np.uint64(a), np.uint64(b)) for a, b in (
    (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9), (0xC2B2AE3D27D4EB4F, 0x94D049BB133111EB)))
_HALF, _MOST = np.uint64(32), np.uint64(29)


def refined(bucket: np.ndarray, later: np.ndarray, lane: int) -> np.ndarray:
    """Names of pairs of names."""
    first, second = _FACTORS[lane]
    name = bucket * first
    name ^= name >> _HALF
    name += later
    name *= second
    name ^= name >> _MOST
    return name


class Names:
    """64-bit names of the strings of one buffer; two lanes are independent of each other."""

    def __init__(self, text: bytes, lane: int, longest: int):
        words = np.ndarray((max(len(text) - 7, 0),), "<u8", text, strides=(1,))
        self.lane = lane
        self.levels = [refined(words[:-8], words[8:], lane)]
        size = GRAM
        while 2 * size <= longest and len(self.levels[-1]) > size:
            last = self.levels[-1]
            self.levels.append(refined(last[:-size], last[size:], lane))
            size *= 2

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Names of the strings of ``length`` bytes (16 or more) at ``starts``."""
        level = (length // GRAM).bit_length() - 1
        names = self.levels[level]
        return refined(names[starts], names[starts + (length - (GRAM << level))], self.lane)


def least_in_window(values: np.ndarray, window: int) -> np.ndarray:
    """Position of the least value, its upper half compared, among each ``window`` neighbours.

    ``window`` is a power of two; of equal values the first counts.
    """
    least = values >> _HALF << _HALF | np.arange(len(values), dtype=np.uint64)
    size = 1
    while size < window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def anchored_runs(texts: list[bytes], length: int, window: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings of ``length`` bytes that choose the same anchor.

    A string's anchor is the 16-byte string with the least name among the first
    ``window`` in it.  Equal strings choose the same place, so a string can
    only be found again in runs with the same ``core``, the bytes from the
    anchor on that all strings of any run share.  Runs with the same ``core``
    and ``extent`` consist of the same strings throughout.  Returns one entry
    per run: ``text`` (index), ``first`` and ``last`` string, ``anchor``,
    ``core`` and ``extent``.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    strings = np.maximum(sizes - length + 1, 0)
    offsets = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), strings)
    at = np.arange(strings.sum()) + np.repeat(offsets - (np.cumsum(strings) - strings), strings)
    if not len(at):
        empty = np.zeros(0, dtype=np.int64)
        return dict.fromkeys(("text", "first", "last", "anchor", "core", "extent"), empty)
    joined = b"".join(texts)
    cores, extents = Names(joined, 0, length - window + 1), Names(joined, 1, length)
    anchor = least_in_window(cores.levels[0], window)[at]
    new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    first, last, anchor, owner = at[new], at[np.append(new[1:], len(at)) - 1], anchor[new], owner[new]
    shape = ((anchor - first) << 32 | (last - first)).astype(np.uint64)
    extent = refined(refined(extents.of(first, length), extents.of(last, length), 1), shape, 1)
    offset = offsets[owner]
    return {"text": owner, "first": first - offset, "last": last - offset, "anchor": anchor - offset,
            "core": cores.of(anchor, length - window + 1).view(np.int64), "extent": extent.view(np.int64)}


def found_again(names: np.ndarray) -> np.ndarray:
    """Whether each row of names (two lanes) occurs more than once."""
    order = np.lexsort((names[:, 1], names[:, 0]))
    same = (names[order][1:] == names[order][:-1]).all(axis=1)
    again = np.zeros(len(names), dtype=bool)
    again[order[1:]] |= same
    again[order[:-1]] |= same
    return again
