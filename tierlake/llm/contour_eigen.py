"""The largest eigenpairs of a symmetric matrix by contour integration (FEAST)."""

from __future__ import annotations

import numpy as np

# Points on the upper half of the contour; the lower half mirrors them.
_POINTS, _WEIGHTS = np.polynomial.legendre.leggauss(12)
_MOST_PASSES = 30


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of the shifted matrix."""
    least = np.finfo(float).tiny ** 0.5
    found, pivot = np.zeros(len(shifts), int), np.ones(len(shifts))
    for d, b in zip(diagonal, np.append(0, beside), strict=True):
        pivot = d - shifts - b * b / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        found += pivot > 0
    return found


def _bracketed(diagonal: np.ndarray, beside: np.ndarray, bound: float) -> np.ndarray:
    """Rough eigenvalues, largest first, by halving intervals with inertia counts."""
    place = np.arange(len(diagonal))
    low, high = np.full(len(place), -bound), np.full(len(place), bound)
    for _ in range(40):
        middle = (low + high) / 2
        above = count_above(diagonal, beside, middle) > place
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def _within(matrix: np.ndarray, low: float, high: float, expected: int) -> tuple[np.ndarray, np.ndarray]:
    """All eigenpairs in an interval that holds ``expected`` of them."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    turns = np.exp(0.5j * np.pi * (1 + _POINTS))
    solvers = [np.linalg.inv((centre + radius * t) * np.eye(size) - matrix) for t in turns]
    columns, random = min(size, expected + expected // 2 + 4), np.random.default_rng(0)
    while True:
        basis, last = random.standard_normal((size, columns)), np.inf
        for _ in range(_MOST_PASSES):
            # The integral of the resolvent around the interval projects onto its eigenvectors.
            projected = sum(w / 2 * (radius * t * (s @ basis)).real for w, t, s in zip(_WEIGHTS, turns, solvers, strict=True))
            frame, _ = np.linalg.qr(projected)
            values, mixed = np.linalg.eigh(frame.T @ matrix @ frame)
            basis = frame @ mixed
            inside = (values > low) & (values < high)
            left = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0)
            if inside.sum() == expected and (left < 1e-15 or last / 2 <= left < 1e-13):
                return values[inside], basis[:, inside]
            last = left if inside.sum() == expected else np.inf
        if columns == size:
            raise ArithmeticError(f"found {inside.sum()} of {expected} eigenvalues, error {left}")
        columns = min(size, 2 * columns)  # some were missed: search a larger space


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` positive eigenvalues, largest first, and their unit eigenvectors as columns.

    The interval searched ends in the widest gap below the last wanted
    eigenvalue, so close ones stay together.  How many eigenvalues it must
    give is known from inertia counts.  Eigenvalues that rounding can't tell
    from zero are left out.  The largest entry of each vector is positive.
    """
    size, scale = len(matrix), np.abs(matrix).sum(axis=1).max(initial=0)
    if not scale:
        return np.empty(0), np.empty((size, 0))
    matrix = matrix / scale
    rough = _bracketed(*tridiagonal(matrix), 1.1)
    first = min(wanted, size)
    ends = np.append(rough[first - 1 :], -1.1)
    gaps = ends[:-1] - ends[1:]
    near = gaps[: wanted + 1]
    gap = int(near.argmax() if near.max() > 1e-6 else gaps.argmax())
    values, vectors = _within(matrix, (ends[gap] + ends[gap + 1]) / 2, 1.1, first + gap)
    order = [n for n in np.argsort(-values) if values[n] > 1e-14 * size][:wanted]
    vectors = vectors[:, order]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    return values[order] * scale, vectors
