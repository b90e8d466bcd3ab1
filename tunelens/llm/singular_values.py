"""Singular values and right singular vectors of a small square matrix, to full precision.

The matrix is brought to bidiagonal form by Householder reflections.  The
differential quotient-difference algorithm with shifts (dqds) finds the
singular values from sums and products of positive numbers only, so small ones
are as accurate as large ones.  Each vector comes from a twisted factorisation:
one factorisation runs from the top, one from the bottom, and they meet where
the matrix, less the squared value, is closest to singular.
"""

from __future__ import annotations

import math

import numpy as np

EPS = float(np.finfo(float).eps)
#: Values closer than this, relative to the larger, get their vectors made orthogonal.
CLOSE = 1e-3


def bidiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right transformation of ``a`` in bidiagonal form."""
    a, n = a.copy(), len(a)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        size = np.linalg.norm(x)
        if size == 0:
            return None
        v = x / size
        v[0] += math.copysign(1.0, v[0])
        return v / np.linalg.norm(v)

    for k in range(n):
        v = reflector(a[k:, k])
        if v is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < n and (v := reflector(a[k, k + 1:])) is not None:
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first, by dqds."""
    q, e = (diagonal * diagonal).tolist(), (upper * upper).tolist()
    found, total = [], 0.0  # total: the shifts taken off so far
    blocks = [(q, e, total)]
    while blocks:
        q, e, total = blocks.pop()
        while q:
            n = len(q)
            if n == 1:
                found.append(q[0] + total)
                break
            # A negligible e separates the matrix there.
            cut = next((i for i in range(n - 2, -1, -1)
                        if e[i] <= EPS * EPS * (total + min(q[i], q[i + 1]))), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], total))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            shift = _shift(q, e)
            while True:
                step = _dqds(q, e, shift)
                if step is not None:
                    break
                shift = shift / 4 if shift > EPS * min(q) else 0.0
            q, e = step
            total += shift
    return np.sort(np.maximum(found, 0.0))[::-1]


def _shift(q: list[float], e: list[float]) -> float:
    """A shift just below the smallest eigenvalue of the last two rows."""
    a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-2] * e[-1], q[-1] + e[-1]
    half = (a - c) / 2
    root = math.hypot(half, math.sqrt(b))
    low = c - b / (half + root) if half > 0 else (a + c) / 2 - root
    return max(0.0, min(low, q[-1]) * (1 - 1e-10))


def _dqds(q: list[float], e: list[float], shift: float):
    """One transformation; None if the shift exceeds the smallest eigenvalue."""
    new_q, new_e = [], []
    d = q[0] - shift
    if d < 0:
        return None
    for i, off in enumerate(e):
        top = d + off
        if top == 0:
            if shift:
                return None
            new_q.append(0.0)
            new_e.append(0.0)
            d = q[i + 1]
            continue
        ratio = q[i + 1] / top
        new_q.append(top)
        new_e.append(off * ratio)
        d = d * ratio - shift
        if not d >= 0:
            return None
    return [*new_q, d], new_e


def _twisted(q: np.ndarray, l: np.ndarray, value: float):
    """Both factorisations of ``L diag(q) L' - value`` and where they meet best."""
    n, tiny = len(q), EPS * EPS * max(value, q.max(), 1e-300)
    down, up = np.empty(n - 1), np.empty(n - 1)
    s, p = np.empty(n), np.empty(n)
    s[0] = -value
    for i in range(n - 1):
        d = s[i] + q[i] or tiny
        down[i] = q[i] * l[i] / d
        s[i + 1] = down[i] * l[i] * s[i] - value
    p[-1] = q[-1] - value
    for i in range(n - 2, -1, -1):
        d = q[i] * l[i] * l[i] + p[i + 1] or tiny
        up[i] = q[i] * l[i] / d
        p[i] = p[i + 1] * q[i] / d - value
    return down, up, s + p + value


def _vector(q: np.ndarray, l: np.ndarray, value: float, skip: int = 0) -> np.ndarray:
    """The eigenvector of ``value``, solved outwards from the meeting point."""
    down, up, gap = _twisted(q, l, value)
    at = int(np.argsort(np.abs(gap), kind="stable")[skip % len(q)])
    z = np.zeros(len(q))
    z[at] = 1.0
    for i in range(at - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(at, len(q) - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def right_vectors(diagonal: np.ndarray, upper: np.ndarray, most: int):
    """The ``most`` largest squared singular values above rounding, and their vectors as columns."""
    n = len(diagonal)
    size = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    cuts = [0, *(np.flatnonzero(np.abs(upper) <= EPS * size) + 1).tolist(), n]
    pairs = []
    for start, end in zip(cuts, cuts[1:], strict=False):
        a, b = diagonal[start:end], upper[start:end - 1]
        pairs += [(value, start, end) for value in squared_values(a, b).tolist()]
    pairs = [p for p in sorted(pairs, reverse=True)[:most] if p[0] > (n * EPS * size) ** 2]
    vectors = np.zeros((n, len(pairs)))
    for i, (value, start, end) in enumerate(pairs):
        a = np.where(diagonal[start:end] == 0, EPS * EPS * size, diagonal[start:end])
        q, l = a * a, upper[start:end - 1] / a[:-1]
        near = [j for j in range(i) if pairs[j][1] == start and pairs[j][0] - value <= CLOSE * pairs[j][0]]
        for skip in range(end - start):
            z = _vector(q, l, value, skip)
            for _ in range(2):
                z -= vectors[start:end, near] @ (vectors[start:end, near].T @ z)
            left = np.linalg.norm(z)
            if left > 0.1:  # otherwise a neighbour's vector again: meet elsewhere
                break
        vectors[start:end, i] = z / left
    return np.array([p[0] for p in pairs]), vectors


def principal_directions(factor: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of ``factor`` and their unit directions as columns.

    Values that are zero within rounding are left out.  Each direction's
    largest entry is positive.
    """
    diagonal, upper, right = bidiagonal(factor)
    values, vectors = right_vectors(diagonal, upper, most)
    directions = right @ vectors
    largest = np.abs(directions).argmax(axis=0)
    return values, directions * np.sign(directions[largest, np.arange(len(values))])
