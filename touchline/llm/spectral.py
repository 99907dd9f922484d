"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of the shifted matrix has the eigenvalues 1 and -1: it tells
the directions above the shift from those below and so projects onto two
invariant subspaces. Each is split again, until single components are left.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QR-based dynamically weighted Halley steps.

    ``least`` bounds the singular values from below; it sets the weights and
    reaches 1 within six steps, whatever the matrix. An exactly singular matrix
    gives a factor that isn't orthogonal.
    """
    n = len(a)
    x, least = a / np.linalg.norm(a), EPS
    for _ in range(12):
        d = np.cbrt(4 * (1 - least ** 2) / least ** 4)
        p = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - least ** 2) / (least ** 2 * np.sqrt(1 + d)))
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both, _ = np.linalg.qr(np.concatenate([np.sqrt(r) * x, np.eye(n)]))
        new = q / r * x + (p - q / r) / np.sqrt(r) * both[:n] @ both[n:].T
        new, moved = (new + new.T) / 2, np.linalg.norm(new - x)
        x, least = new, min(least * (p + q * least ** 2) / (1 + r * least ** 2), 1 - EPS)
        if moved < 1e-14 * n:
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the invariant subspaces above and below a shift inside the spectrum of ``a``."""
    n, middle = len(a), np.trace(a) / len(a)
    # the largest eigenvalue lies at least this far above the mean, so one of n + 1 shifts between meets no eigenvalue
    reach = np.linalg.norm(a - middle * np.eye(n)) / n
    for shift in [np.median(np.diag(a)), *(middle + reach * np.arange(n + 1) / (n + 1))]:
        u = polar_factor(a - shift * np.eye(n))
        above = round((n + np.trace(u)) / 2)
        if 0 < above < n and np.linalg.norm(u @ u - np.eye(n)) < 1e-11 * n:
            break
    basis, projector = np.random.default_rng(n).standard_normal((n, above)), (u + np.eye(n)) / 2
    for _ in range(2):
        basis, _ = np.linalg.qr(projector @ basis)
    both, _ = np.linalg.qr(basis, mode="complete")
    return both[:, :above], both[:, above:]


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of the symmetric matrix ``a``, falling, and its unit eigenvectors as columns."""
    a = (a + a.T) / 2
    values, vectors = np.diag(a), np.eye(len(a))
    if np.linalg.norm(a - np.diag(values)) > EPS * np.linalg.norm(a):
        parts = []
        for basis in _halves(a):
            inner = eigenvectors(basis.T @ a @ basis)
            parts.append((inner[0], basis @ inner[1]))
        values, vectors = np.concatenate([v for v, _ in parts]), np.concatenate([v for _, v in parts], axis=1)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
