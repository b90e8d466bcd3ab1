"""Whitening against numpy's own decomposition, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tunelens.llm.singular_values import principal_directions
from tunelens.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"


def matrices() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    turned = [np.linalg.qr(rng.normal(size=(40, 40)))[0] for _ in range(2)]
    dependent = rng.normal(size=(90, 12))
    dependent[:, 3], dependent[:, 5] = 0, dependent[:, 6]
    return {
        "plain": np.linalg.qr(rng.normal(size=(300, 40)), mode="r"),
        "equal values": turned[0] * np.repeat([2.0, 1.0], 20) @ turned[1],
        "close values": turned[0] * (1 + 1e-7 * np.arange(40)) @ turned[1],
        "dependent columns": np.linalg.qr(dependent, mode="r"),
        "identity": np.eye(7), "one": np.array([[3.0]]), "zero": np.zeros((4, 4)),
        # Its largest eigenvalues come in pairs that agree to many digits.
        "nearly paired": np.diag(np.abs(np.arange(-10.0, 11))) + np.diag(np.ones(20), 1),
    }


@pytest.mark.parametrize("name", matrices())
def test_singular_values_and_directions(name):
    matrix = matrices()[name]
    values, directions = principal_directions(matrix, len(matrix))
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    rank = int((expected > 1e-20 * max(expected.max(), 1e-9)).sum())
    assert len(values) == rank
    np.testing.assert_allclose(values, expected[:rank], rtol=1e-11)
    np.testing.assert_allclose(directions.T @ directions, np.eye(rank), atol=1e-11)
    np.testing.assert_allclose(matrix.T @ (matrix @ directions), directions * values,
                               atol=1e-12 * max(expected.max(), 1))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 20)) @ rng.normal(size=(20, 20)) * 3
    vectors[5] = vectors[6]
    rows = [(i if i else None, v.tolist(), 0, "") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [1.0]]
    rows += [(1000 + i, v, 0, "") for i, v in enumerate(odd)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(40), most=6).collect()
    assert len(found) == 700
    steps = np.floor(vectors.astype(np.float32).astype(float) * 64).astype(int)
    off = 700 * steps - steps.sum(axis=0)
    centred = off / 700
    values, directions = np.linalg.eigh(centred.T @ centred / 700)
    expected = centred @ directions[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    for r in found:
        i = r.vec_id or 0
        assert int(r.deviation) == (off[i] ** 2).sum() and r.n == 700
        np.testing.assert_allclose(np.abs(r.whitened), np.abs(expected[i]), atol=1e-9)
    np.testing.assert_allclose(found[0].explained, values[::-1][:6] / values.sum(), rtol=1e-10)
    assert found[0].identity_error < 1e-10


def test_huge_entries_do_not_overflow(spark):
    rows = [(i, [float(i), 3e38 if i == 1 else 0.0], 0, "") for i in range(5)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 5 and all(np.isfinite(r.whitened).all() for r in found)


def test_vectors_without_variance_have_no_components(spark):
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, "")], SCHEMA)).collect()
    assert [(r.n, int(r.deviation), r.whitened) for r in same] == [(2, 0, [])] * 2
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
