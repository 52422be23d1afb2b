"""Contour integration and whitening, against a dense eigenvalue solver."""

import numpy as np
import pytest

from daybook.llm.contour import count_above, largest_eigenpairs, tridiagonal
from daybook.llm.whitening import fit_whitening, identity_error, whiten

RNG = np.random.default_rng(7)


def spread(rows, scales):
    return np.cov((RNG.standard_normal((rows, len(scales))) * scales).T, bias=True).reshape(len(scales), -1)


@pytest.mark.parametrize("matrix", [
    spread(900, np.ones(64)), spread(900, np.geomspace(1e-3, 100, 64)), spread(10, np.ones(40)), spread(500, np.ones(150)),
    np.eye(50) * 5, np.diag([1.0, 2, 2, 2, 3, 0, 0]), np.array([[4.0]]), np.zeros((6, 6)),
], ids=["even", "steep", "few rows", "wide", "equal", "ties", "one", "zero"])
def test_eigenpairs_equal_those_of_a_dense_solver(matrix):
    values, vectors = largest_eigenpairs(matrix, 32)
    every = np.linalg.eigvalsh(matrix)[::-1]
    expected = every[every > 1e-12 * np.trace(matrix)][:32] if np.trace(matrix) else every[:0]
    assert len(values) == len(expected)
    assert np.allclose(values, expected, rtol=1e-12, atol=1e-13 * every[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * max(1, every[0]))


def test_inertia_counts_eigenvalues():
    matrix = spread(300, np.geomspace(1, 9, 30)) - 5 * np.eye(30)
    values, bands = np.linalg.eigvalsh(matrix), tridiagonal(matrix)
    for shift in np.linspace(values[0] - 1, values[-1] + 1, 40):
        assert count_above(bands, shift) == np.sum(values > shift)


def test_whitened_vectors_have_unit_covariance(spark):
    vectors = RNG.standard_normal((500, 12)) @ RNG.standard_normal((12, 12)) + 1e6
    odd = [None, [], [None] * 12, [float("nan")] * 12, [1.0] * 11 + [float("inf")], [1.0] * 5]
    rows = [(i, v, "x") for i, v in enumerate(vectors.tolist() + odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, whitened string").repartition(4)
    model = fit_whitening(table, components=5)
    found = whiten(table, model)
    assert found.columns == ["vec_id", "embedding", "whitened"] and model.n == 500
    got = {r.vec_id: r.whitened for r in found.collect()}
    values, directions = np.linalg.eigh(np.cov(vectors.T, bias=True))
    expected = (vectors - vectors.mean(axis=0)) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs([got[i] for i in range(500)]), np.abs(expected), atol=1e-6)
    assert [got[500 + i] for i in range(len(odd))] == [None] * len(odd)
    assert identity_error(found) < 1e-6


def test_no_vectors_and_equal_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]):
        table = spark.createDataFrame(rows, schema)
        model = fit_whitening(table)
        assert len(model.variances) == 0
        found = whiten(table, model)
        assert [r.whitened for r in found.collect()] == [[] if r[1] else None for r in rows] and identity_error(found) == 0
