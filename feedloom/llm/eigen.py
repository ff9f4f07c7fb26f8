"""The largest eigenvalues of a symmetric matrix and their vectors, by contour integration (FEAST).

The spectrum is cut into slices that hold few eigenvalues each. How many lie above a cut follows from
the signs of the pivots of a symmetric elimination (Sylvester's law of inertia). For every slice, a
contour integral of shifted solves, evaluated by quadrature, projects random vectors onto the
eigenvectors inside; Rayleigh-Ritz extracts them, and the inertia tells whether any is missing. The
matrix is as large as a vector has entries, so this runs in one place.
"""

from __future__ import annotations

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(16)
_SLICE = 8  # a slice with more eigenvalues is cut again, unless they are almost equal
_PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, value: float) -> int:
    """How many eigenvalues lie above ``value``."""
    rest, positive = matrix - value * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        one = int(np.argmax(size.diagonal()))
        row, column = divmod(int(np.argmax(size)), len(rest))
        if size[row, column] == 0:
            break
        if size[one, one] >= _PIVOT * size[row, column]:
            pivot = [one]
            positive += rest[one, one] > 0
        else:  # a block of two, with one eigenvalue of each sign
            pivot = [row, column]
            positive += 1
        keep = np.delete(np.arange(len(rest)), pivot)
        across = rest[np.ix_(keep, pivot)]
        rest = rest[np.ix_(keep, keep)] - across @ np.linalg.solve(rest[np.ix_(pivot, pivot)], across.T)
    return int(positive)


def top_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues of a positive semidefinite matrix, falling, and their unit vectors as columns.

    Eigenvalues that rounding can't tell from zero are left out. The largest entry of a vector is positive.
    """
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0.0)) * 1.001
    floor = bound * len(matrix) * np.finfo(float).eps * 4
    wanted = min(most, count_above(matrix, floor)) if bound else 0
    vectors, slices = np.zeros((len(matrix), 0)), [(floor, bound, count_above(matrix, floor))] if wanted else []
    while slices and vectors.shape[1] < wanted:
        low, high, inside = slices.pop()
        if inside > _SLICE and high - low > 1e-10 * bound:
            cut, above = _cut(matrix, low, high)
            upper = above - vectors.shape[1]
            slices += [(low, cut, inside - upper), (cut, high, upper)]
        elif inside:
            low = _raise(matrix, low, high, vectors.shape[1] + inside)
            vectors = np.hstack([vectors, _project(matrix, low, high, inside)])
    values, vectors = _extract(matrix, vectors)
    values, vectors = values[::-1][:wanted], vectors[:, ::-1][:, :wanted]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(wanted)]) if wanted else 1
    return values, vectors * signs


def _cut(matrix: np.ndarray, low: float, high: float) -> tuple[float, int]:
    """A place near the middle of a slice, as far from any eigenvalue as a few trials show, and the number above it."""
    best = (-1.0, 0.0, 0)
    for share in (0.5, 0.45, 0.55, 0.4, 0.6):
        cut = low + share * (high - low)
        above, gap = count_above(matrix, cut), 0.02 * (high - low)
        while gap > 1e-6 * (high - low) and not count_above(matrix, cut - gap) == above == count_above(matrix, cut + gap):
            gap /= 4
        best = max(best, (gap, cut, above))
        if gap >= 0.005 * (high - low):
            break
    return best[1], best[2]


def _raise(matrix: np.ndarray, low: float, high: float, above: int) -> float:
    """A new lower end, halfway to the smallest of the ``above`` eigenvalues over ``low``: others may lie right below it."""
    same, fewer = low, high
    for _ in range(8):
        middle = (same + fewer) / 2
        same, fewer = (middle, fewer) if count_above(matrix, middle) == above else (same, middle)
    return (low + same) / 2


def _extract(matrix: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rayleigh-Ritz: the eigenpairs of the matrix within the span of ``basis``."""
    basis, _ = np.linalg.qr(basis)
    small = basis.T @ matrix @ basis
    values, turn = np.linalg.eigh((small + small.T) / 2)
    return values, basis @ turn


def _project(matrix: np.ndarray, low: float, high: float, inside: int) -> np.ndarray:
    """The eigenvectors of the ``inside`` eigenvalues between ``low`` and ``high``."""
    centre, radius, size = (low + high) / 2, (high - low) / 2, len(matrix)
    basis = np.random.default_rng(size).standard_normal((size, min(size, 2 * inside + 4)))
    scale, last = np.abs(matrix).max(), np.inf
    for _ in range(60):
        image = np.zeros_like(basis)
        for node, weight in zip(_NODES, _WEIGHTS):  # the upper half of the circle stands for both
            turn = np.exp(0.5j * np.pi * (node + 1))
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis.astype(complex))
            image += 0.5 * weight * (radius * turn * solved).real
        values, basis = _extract(matrix, image)
        # with the right number of values inside, what is left of each equation tells how good they are
        found = basis[:, (values > low) & (values <= high)]
        if found.shape[1] == inside:
            left = matrix @ found - found * np.einsum("ij,ij->j", found, matrix @ found)
            error = np.abs(left).max()
            if error <= 4e-16 * scale * size**0.5 or error >= last / 2 and error < 1e-12 * scale * size:
                return found
            last = error
    raise ArithmeticError(f"the {inside} eigenvalues between {low} and {high} were not found exactly")
