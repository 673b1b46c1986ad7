"""The largest eigenvalues of a symmetric matrix by contour integration, counted by inertia.

The projection onto all eigenvectors of an interval is the integral of ``(z - A)^-1`` along a circle
around it.  A few points of the circle give it nearly, and repeating it on its own result makes
it exact.  How many eigenvalues lie in the interval is known beforehand: the signs of the pivots of
``A - s`` tell how many lie above ``s``, so none can be missed.  The circle hardly tells apart
eigenvalues that lie close together at its edge, so intervals are halved until few lie there.
"""

from __future__ import annotations

import numpy as np

POINTS = 8  # of the upper half circle; the lower half gives the same real part


def count_above(matrix: np.ndarray, shift: float) -> int:
    """The number of eigenvalues above ``shift``: the positive ones among the pivot blocks of ``matrix - shift``."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        others = np.abs(rest)
        np.fill_diagonal(others, 0)
        pair = np.unravel_index(others.argmax(), others.shape)
        # A block of two rows has one positive and one negative eigenvalue when its diagonal is small.
        picked = [diagonal.argmax()] if diagonal.max() >= 0.64 * others[pair] else list(pair)
        block = rest[np.ix_(picked, picked)]
        if not block.any():
            break
        above += 1 if len(picked) == 2 else int(block[0, 0] > 0)
        kept = np.delete(np.arange(len(rest)), picked)
        side = rest[np.ix_(kept, picked)]
        rest = rest[np.ix_(kept, kept)] - side @ np.linalg.solve(block, side.T)
    return above


def eigenvectors_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, ascending, and their unit eigenvectors as columns."""
    size, middle, radius, scale = len(matrix), (low + high) / 2, (high - low) / 2, np.linalg.norm(matrix)
    if not count:
        return np.empty(0), np.empty((size, 0))
    near = count_above(matrix, low - radius / 2) - count_above(matrix, high + radius / 2)
    if near > 2 * count + 4 and radius > 1e-9 * scale:
        upper = count_above(matrix, middle) - count_above(matrix, high)
        halves = (eigenvectors_between(matrix, low, middle, count - upper), eigenvectors_between(matrix, middle, high, upper))
        space, _ = np.linalg.qr(np.hstack([vectors for _, vectors in halves]))
        values, turn = np.linalg.eigh(space.T @ matrix @ space)
        return values, space @ turn
    places, weights = np.polynomial.legendre.leggauss(POINTS)
    steps = radius * np.exp(0.5j * np.pi * (1 + places))
    basis = np.random.default_rng(0).standard_normal((size, min(size, near + 4)))
    error = np.inf
    for _ in range(100):
        projected = sum(w / 2 * (s * np.linalg.solve((middle + s) * np.eye(size) - matrix, basis)).real
                        for s, w in zip(steps, weights))
        space, _ = np.linalg.qr(projected)
        values, turn = np.linalg.eigh(space.T @ matrix @ space)
        basis = space @ turn
        inside = (values > low) & (values < high)
        before, error = error, np.linalg.norm(matrix @ basis[:, inside] - basis[:, inside] * values[inside])
        # Repeating it helps until only rounding is left.
        if inside.sum() == count and error <= 1e-10 * scale and error >= before / 2:
            return values[inside], basis[:, inside]
    raise ArithmeticError(f"found {inside.sum()} of {count} eigenvalues between {low} and {high}")


def largest(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest positive eigenvalues, descending, and their unit eigenvectors as columns.

    Fewer if the matrix has fewer that differ from 0 by more than rounding.
    """
    high = 1.01 * np.linalg.norm(matrix)
    low = 1e-12 * high
    within = count_above(matrix, low) if high else 0
    count = min(count, within)
    if not count:
        return np.empty(0), np.empty((len(matrix), 0))
    # Raise the lower end until few others are left above it, or all those left are as good as equal.
    end = high
    while within > count + 4 and end - low > 1e-9 * high:
        middle = (low + end) / 2
        above = count_above(matrix, middle)
        if above >= count:
            low, within = middle, above
        else:
            end = middle
    values, vectors = eigenvectors_between(matrix, low, high, within)
    return values[::-1][:count], vectors[:, ::-1][:, :count]
