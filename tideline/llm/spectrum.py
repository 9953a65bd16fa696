"""Leading eigenvectors of a symmetric matrix by contour integration (FEAST).

Counting eigenvalues below a bound cuts the spectrum into short intervals.  For each one,
a numerical integral around it of solutions with the shifted matrix filters out all other
eigenvectors; a small Rayleigh-Ritz problem then separates those that remain.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues per interval that are few enough to stop splitting it, and nodes on its half circle.
FEW, NODES = 8, 8
# Relative width below which eigenvalues count as equal, and the residual to reach.
NARROW, RESIDUAL = 1e-13, 1e-14


def count_below(matrix: np.ndarray, bound: float) -> int:
    """Number of eigenvalues below ``bound``.

    It equals the number of negative pivots of a symmetric elimination (Sylvester's law of
    inertia).  A pivot is the greatest diagonal entry, or a pair of rows where the diagonal
    is small; such a pair has one negative eigenvalue."""
    rest, negative = matrix - bound * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        own = int(size.diagonal().argmax())
        row, column = divmod(int(size.argmax()), len(rest))
        if size[row, column] == 0:
            break
        pair = row != column and size[own, own] < 0.64 * size[row, column]
        pivot = [row, column] if pair else [own]
        negative += 1 if pair else int(rest[own, own] < 0)
        others = np.delete(np.arange(len(rest)), pivot)
        across = rest[np.ix_(pivot, others)]
        rest = rest[np.ix_(others, others)] - across.T @ np.linalg.solve(rest[np.ix_(pivot, pivot)], across)
    return negative


def _intervals(matrix: np.ndarray, count: int) -> list[tuple[float, float, int]]:
    """Intervals from the top of the spectrum down that hold ``count`` eigenvalues or more:
    lower end, upper end and number of eigenvalues."""
    size = len(matrix)
    waiting, found = [(-1.01, 1.01, 0, size)], []
    while waiting and sum(own for _, _, own in found) < count:
        low, high, under_low, under_high = waiting.pop()
        own = under_high - under_low
        if own > FEW and high - low > NARROW:
            middle = (low + high) / 2
            under = count_below(matrix, middle)
            waiting += [(low, middle, under_low, under), (middle, high, under, under_high)]
        elif own:
            found.append((low, high, own))
    return found


def _ritz(matrix: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best eigenvalues and eigenvectors of ``matrix`` within the span of ``basis``."""
    basis = np.linalg.qr(basis)[0]
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ turned


def _within(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` eigenvectors whose eigenvalues lie between ``low`` and ``high``."""
    size = len(matrix)
    centre, radius = (low + high) / 2, max((high - low) / 2, NARROW)
    places, weights = np.polynomial.legendre.leggauss(NODES)
    turns = radius * np.exp(0.5j * np.pi * (places + 1))
    width = min(size, 2 * count + 8)
    while True:
        basis = np.random.Generator(np.random.PCG64(0)).standard_normal((size, width))
        for _ in range(20):
            basis = sum(weight / 2 * (turn * np.linalg.solve(
                (centre + turn) * np.eye(size) - matrix, basis)).real for turn, weight in zip(turns, weights))
            values, basis = _ritz(matrix, basis)
            # The wanted ones lie inside; rounding may put one on the edge a hair outside.
            nearest = np.argsort(np.abs(values - centre), kind="stable")[:count]
            found = basis[:, nearest]
            error = np.abs(matrix @ found - found * values[nearest]).max()
            inside = np.abs(values[nearest] - centre).max() <= radius * (1 + 1e-9) + RESIDUAL * size
            if inside and error <= RESIDUAL * size:
                return found
        if width == size:
            return found
        width = min(size, 2 * width)


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a symmetric matrix, falling, and their unit
    eigenvectors as columns (largest entry positive).

    The counts tell how many eigenvectors each interval holds, so none is missed.  Work grows
    with the cube of the matrix's size: vectors of some thousand components are the limit."""
    count = min(count, len(matrix))
    scale = np.abs(matrix).sum(axis=1).max() if len(matrix) else 0.0
    if not scale or not count:
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    matrix = matrix / scale
    found = [_within(matrix, *interval) for interval in _intervals(matrix, count)]
    _, vectors = _ritz(matrix, np.concatenate(found, axis=1))
    # Taken from each vector alone, a small eigenvalue beside a huge one keeps its digits.
    values = (vectors * (matrix @ vectors)).sum(axis=0)
    order = np.argsort(-values, kind="stable")[:count]
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(count)])
    return values[order] * scale, vectors * signs
