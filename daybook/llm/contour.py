"""The largest eigenvalues of a symmetric matrix by contour integration (FEAST).

An interval's eigenvectors are what is left of random vectors after integrating the matrix's resolvent along a circle
around it. The integral is a sum of a few solves with complex shifts. How many eigenvalues an interval holds is known beforehand from the
signs of a factorisation's pivots, so none can be missed unnoticed.
"""

from __future__ import annotations

import numpy as np

NODES = 8
PER_INTERVAL = 12
ROUNDS = 40


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by Householder reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= length
        norm = np.linalg.norm(v)
        if norm == 0:
            continue
        v /= norm
        rest = a[k + 1 :, k + 1 :]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1, k] = length
    return np.diagonal(a).copy(), np.diagonal(a, -1).copy()


def count_above(bands: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix exceed ``shift``: by Sylvester's law of inertia, the positive pivots of its factorisation."""
    diagonal, beside = bands
    tiny = np.finfo(float).tiny ** 0.5
    above, pivot = 0, 1.0
    for value, square in zip((diagonal - shift).tolist(), [0.0, *(beside**2).tolist()]):
        pivot = value - square / pivot or -tiny
        above += pivot > 0
    return above


def _ritz(matrix: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best approximations to eigenvalues and eigenvectors within the span of ``basis``."""
    q = np.linalg.qr(basis)[0]
    small = q.T @ matrix @ q
    values, inner = np.linalg.eigh((small + small.T) / 2)
    return values, q @ inner


def interval_vectors(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` eigenvectors with eigenvalues between ``low`` and ``high``, as columns."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(0.5j * np.pi * (1 - nodes))
    width = min(size, count + count // 2 + 4)
    rng = np.random.default_rng(0)
    basis = rng.standard_normal((size, width))
    scale, last = np.abs(matrix).max(), np.inf
    for _ in range(ROUNDS):
        projected = sum(
            w / 4 * radius * (t * np.linalg.solve((centre + radius * t) * np.eye(size) - matrix, basis.astype(complex))).real for w, t in zip(weights, turn)
        )
        values, basis = _ritz(matrix, projected)
        inside = np.argsort(np.abs(values - centre))[:count]
        error = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max() / scale
        held = np.sum((values >= low) & (values <= high))
        if held >= count and (error < 1e-15 * size or error < 1e-11 and error > last / 4):
            return basis[:, inside]
        last = error
    raise ArithmeticError(f"found {held} of {count} eigenvalues between {low} and {high}")


def _intervals(bands: tuple[np.ndarray, np.ndarray], low: float, high: float, above_low: int, above_high: int) -> list[tuple[float, float, int]]:
    """Split an interval until each part holds few eigenvalues, or ones that are all but equal."""
    count = above_low - above_high
    if count <= PER_INTERVAL or high - low < 1e-6 * high:
        return [(low, high, count)] if count else []
    middle = (low + high) / 2
    above = count_above(bands, middle)
    return _intervals(bands, low, middle, above_low, above) + _intervals(bands, middle, high, above, above_high)


def largest_eigenpairs(matrix: np.ndarray, count: int, least: float = 1e-12) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues, falling, and unit eigenvectors of a covariance matrix as columns.

    Eigenvalues under ``least`` times the trace count as zero and are left out.
    """
    trace = float(np.trace(matrix))
    if not trace > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    low, high = least * trace, float(np.abs(matrix).sum(axis=1).max()) * 1.01
    bands = tridiagonal(matrix)
    above = count_above(bands, low)
    top, wanted = high, min(count, above)
    while above > wanted and top - low > 1e-6 * top:
        middle = (low + top) / 2
        found = count_above(bands, middle)
        low, top, above = (middle, top, found) if found >= wanted else (low, middle, above)
    vectors = [interval_vectors(matrix, *part) for part in _intervals(bands, low, high, above, 0)]
    if sum(v.shape[1] for v in vectors) != above:
        raise ArithmeticError("an interval's eigenvalues are missing")
    values, basis = _ritz(matrix, np.concatenate(vectors, axis=1))
    return values[::-1][:wanted], basis[:, ::-1][:, :wanted]
