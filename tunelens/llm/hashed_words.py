"""Words of many texts at once as arrays: positions and hashes, without Python strings."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
#: Bytes inside words: digits, letters and everything outside ASCII.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class HashedWords:
    """``first`` and ``end`` byte positions of all words; ``per_text`` counts them."""

    def __init__(self, texts: list[str]):
        coded = [t.encode("utf-8", "replace") for t in texts]
        self.sizes = np.array([len(c) for c in coded], dtype=np.int64)
        self.bytes = np.frombuffer(b" ".join([*coded, b""]), dtype=np.uint8)
        self.text_end = np.cumsum(self.sizes + 1)
        inside = np.concatenate(([False], _IN_WORD[self.bytes], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.first, self.end = edges[::2], edges[1::2]
        upto = np.searchsorted(self.first, self.text_end)
        self.per_text = np.diff(np.concatenate(([0], upto)))
        n = len(self.bytes)
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(
            (self.bytes.astype(np.uint64) + np.uint64(1)) * _powers(_MULTIPLIER, n))))
        self._back = _powers(_INVERSE, n + 1)

    def hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``first`` to ``end``, the same wherever they stand."""
        found = (self._sums[end] - self._sums[first]) * self._back[first]
        return (found ^ found >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
