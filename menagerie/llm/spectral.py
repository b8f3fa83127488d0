"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a symmetric matrix has the same eigenvectors and the eigenvalues +1 and -1. With a
shift by s it therefore tells the eigenvalues above s from those below: (factor + identity) / 2 projects
onto the space of the upper ones. The matrix restricted to each of the two spaces is split again, until
single directions are left. Polar factors come from the dynamically weighted Halley iteration, which takes
a handful of QR decompositions however close to zero a value is.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix's polar decomposition."""
    n = len(a)
    x = a / np.linalg.norm(a)  # the largest singular value is then at most 1
    least = _EPS  # a lower bound for the smallest one, raised in each step
    eye = np.eye(n)
    for _ in range(60):
        square = least * least
        root = np.cbrt(4 * (1 - square) / (square * square))
        above = np.sqrt(1 + root)
        wa = above + 0.5 * np.sqrt(max(0.0, 8 - 4 * root + 8 * (2 - square) / (square * above)))
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.concatenate((np.sqrt(wc) * x, eye)))
        following = (wb / wc) * x + (wa - wb / wc) / np.sqrt(wc) * (q[:n] @ q[n:].T)
        moved = np.linalg.norm(following - x)
        x = following
        least = min(1.0, least * (wa + wb * square) / (1 + wc * square))
        if moved <= 1e-14 * np.sqrt(n) or (least >= 1.0 and moved <= 1e-9):
            break
    return x


def _upper_space(a: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first columns span the space of the eigenvalues above a shift, and their number."""
    n = len(a)
    middle, spread = np.trace(a) / n, np.abs(np.diag(a) - np.trace(a) / n).max() + np.linalg.norm(a - np.diag(np.diag(a)))
    for step in (0.0, 1e-3, -1e-3, 3e-2, -3e-2, 1e-1, -1e-1):
        # An eigenvalue at the shift itself would belong to neither space: then another shift is tried.
        projector = (polar_factor(a - (middle + step * spread) * np.eye(n)) + np.eye(n)) / 2
        rank = int(round(np.trace(projector)))
        if 0 < rank < n and np.linalg.norm(projector @ projector - projector) < 1e-9 * n:
            break
    else:
        raise ArithmeticError("the matrix could not be split by its eigenvalues")
    # Random directions reach the whole of both spaces, also where columns of the projector are equal.
    random = np.random.default_rng(0).normal(size=(n, n))
    for _ in range(2):
        upper, _ = np.linalg.qr(projector @ random[:, :rank])
        lower, _ = np.linalg.qr(random[:, rank:] - projector @ random[:, rank:])
        random = np.concatenate((upper, lower), axis=1)
    basis, _ = np.linalg.qr(random)
    return basis, rank


def eigenvectors(a: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns; the first ``most`` only.

    Equal eigenvalues have no vectors of their own, so any basis of their space may come. An empty matrix has none.
    """
    a = (a + a.T) / 2
    most = len(a) if most is None else min(most, len(a))
    scale = np.linalg.norm(a)
    values, vectors = [], []

    def split(basis: np.ndarray) -> None:
        if len(values) >= most:
            return
        part = basis.T @ a @ basis
        part = (part + part.T) / 2
        center = np.trace(part) / max(1, len(part))
        if len(part) <= 1 or np.linalg.norm(part - center * np.eye(len(part))) <= 8 * _EPS * scale * len(a):
            values.extend(np.diag(part))
            vectors.extend(basis.T)
            return
        turn, rank = _upper_space(part)
        split(basis @ turn[:, :rank])
        split(basis @ turn[:, rank:])

    if len(a) == 0:
        return np.zeros(0), np.zeros((0, 0))
    split(np.eye(len(a)))
    found = np.argsort(-np.array(values), kind="stable")[:most]
    return np.array(values)[found], np.array(vectors)[found].T
