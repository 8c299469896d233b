"""Leading eigenvectors of a symmetric matrix by contour integration (FEAST).

An integral of the resolvent around an interval of the real axis projects onto
the eigenvectors whose eigenvalues lie inside.  Each interval is solved on its
own, and the inertia of the matrix shifted to its ends tells how many there must be.
"""

from __future__ import annotations

import numpy as np

_NODES = 12  # quadrature points on the upper half of a contour
_PER_INTERVAL = 10


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = matrix.copy()
    n = len(a)
    for k in range(n - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        norm = np.linalg.norm(x)
        if norm == 0:
            continue
        v = x / norm
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = p - v * (v @ p)
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        column = a[k + 1 :, k]
        column -= 2 * v * (v @ column)
    return np.diag(a).copy(), np.diag(a, -1) ** 2


class _Inertia:
    """Counts eigenvalues above a shift by the signs of the pivots of the shifted matrix."""

    def __init__(self, matrix: np.ndarray):
        self.diagonal, self.squares = _tridiagonal(matrix)
        self.tiny = np.finfo(float).tiny / np.finfo(float).eps

    def above(self, shift: float) -> int:
        count, pivot = 0, np.inf
        for value, square in zip(self.diagonal, np.concatenate([[0.0], self.squares])):
            pivot = value - shift - square / pivot
            if abs(pivot) < self.tiny:
                pivot = -self.tiny
            count += pivot > 0
        return count


def _project(matrix: np.ndarray, low: float, high: float, vectors: np.ndarray) -> np.ndarray:
    """Quadrature of the resolvent applied to `vectors`, around [low, high]."""
    points, weights = np.polynomial.legendre.leggauss(_NODES)
    middle, radius = (low + high) / 2, (high - low) / 2
    total = np.zeros_like(vectors)
    for point, weight in zip(points, weights):
        turn = np.exp(0.5j * np.pi * (1 - point))
        solved = np.linalg.solve((middle + radius * turn) * np.eye(len(matrix)) - matrix, vectors.astype(complex))
        total += weight / 2 * (radius * turn * solved).real
    return total


def _solve_interval(matrix: np.ndarray, low: float, high: float, expected: int) -> tuple[np.ndarray, np.ndarray]:
    """All `expected` eigenpairs in [low, high]."""
    n, scale = len(matrix), np.abs(matrix).sum(axis=1).max()
    random = np.random.default_rng(0)
    for width in (2 * expected + 8, 4 * expected + 32, n):
        basis = random.standard_normal((n, min(width, n)))
        for _ in range(20):
            basis, _ = np.linalg.qr(_project(matrix, low, high, basis))
            values, turned = np.linalg.eigh(basis.T @ matrix @ basis)  # Rayleigh-Ritz in the projected space
            basis = basis @ turned
            residuals = np.linalg.norm(matrix @ basis - basis * values, axis=0)
            inside = (values >= low) & (values <= high) & (residuals < 1e-6 * scale)
            if inside.sum() == expected and residuals[inside].max() < 1e-15 * max(n, 16) * scale:
                return values[inside], basis[:, inside]
    raise ArithmeticError(f"{expected} eigenvalues lie between {low} and {high}, but not all were found")


def _cut(inertia: _Inertia, low: float, high: float) -> float:
    """A point well inside (low, high) without an eigenvalue close by, if there is one."""
    points = low + (high - low) * np.array([0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65])
    gap = (high - low) * 0.01
    free = (p for p in points if inertia.above(p - gap) == inertia.above(p + gap))
    return next(free, points[0])


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Fewer where the matrix is smaller.  Each vector's largest entry is positive.
    """
    n = len(matrix)
    count = min(count, n)
    bound = np.abs(matrix).sum(axis=1).max() if n else 0.0
    if bound == 0:
        return np.zeros(count), np.eye(n)[:, :count]
    inertia = _Inertia(matrix)
    values, vectors, found = [], [], 0
    # intervals from the highest down, halved until each holds few eigenvalues
    pending = [(-1.01 * bound, 1.01 * bound, n, 0)]
    while found < count:
        low, high, above_low, above_high = pending.pop()
        inside = above_low - above_high
        if inside > _PER_INTERVAL and high - low > 1e-9 * bound:
            middle = _cut(inertia, low, high)
            above = inertia.above(middle)
            pending += [(low, middle, above_low, above), (middle, high, above, above_high)]
        elif inside:
            own, columns = _solve_interval(matrix, low, high, inside)
            values.append(own[::-1])
            vectors.append(columns[:, ::-1])
            found += inside
    vectors = np.hstack(vectors)[:, :count]
    top = vectors[np.abs(vectors).argmax(axis=0), np.arange(count)]
    return np.concatenate(values)[:count], vectors * np.sign(top)
