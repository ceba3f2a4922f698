"""Incremental eigendecomposition using rank-one updates (Bunch, Nielsen and Sorensen, 1978).

Adding ``z z'`` to a diagonal matrix ``d`` moves each eigenvalue to a root of the secular equation
``1 + sum(z**2 / (d - x)) = 0``, with one root between each pair of adjacent ``d``. Eigenpairs with a negligible ``z``
component are deflated: they keep their eigenvalue and are excluded from the equation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tillwatch.llm.arrays import groups

_ROUNDING_TOLERANCE = 8 * np.finfo(float).eps
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Spectrum:
    """The count and mean of a set of vectors, and the eigenpairs of their centred scatter matrix.

    ``values`` holds the eigenvalues in ascending order, and ``vectors`` the corresponding eigenvectors as columns.
    """

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dim: int) -> Spectrum:
        """Return the spectrum of an empty set of ``dim``-dimensional vectors."""
        return cls(0, np.zeros(dim), np.zeros(dim), np.eye(dim))

    def with_rows(self, rows: np.ndarray) -> Spectrum:
        """Return the spectrum updated with a batch of row vectors, which are first centred on the batch mean.

        A batch with more rows than dimensions is reduced to its QR factor R: same scatter matrix, fewer updates.
        """
        mean = rows[0] + (rows - rows[0]).mean(axis=0)
        centred = rows - mean
        return self._joined(
            len(rows),
            mean,
            np.linalg.qr(centred, mode="r") if len(rows) > len(mean) else centred,
        )

    def merged(self, other: Spectrum) -> Spectrum:
        """Return the combined spectrum, applying one rank-one update per eigenpair of ``other``."""
        return (
            self._joined(other.n, other.mean, (other.vectors * np.sqrt(other.values)).T)
            if other.n
            else self
        )

    def _joined(self, n: int, mean: np.ndarray, update_vectors: np.ndarray) -> Spectrum:
        n_total, mean_delta = self.n + n, mean - self.mean
        eigvals, eigvecs = self.values, self.vectors
        # The final update re-centres both scatter matrices on the combined mean.
        for update_vector in (
            *update_vectors,
            mean_delta * math.sqrt(self.n * n / n_total),
        ):
            eigvals, eigvecs = add_rank_one(eigvals, eigvecs, update_vector)
        return Spectrum(
            n_total, self.mean + mean_delta * (n / n_total), eigvals, eigvecs
        )


def add_rank_one(
    eigvals: np.ndarray, eigvecs: np.ndarray, update_vector: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs of a positive semi-definite matrix after adding the outer product of ``update_vector``."""
    z = update_vector @ eigvecs
    if not z @ z > 0:
        return eigvals, eigvecs
    scale = max(eigvals[-1], z @ z)
    eigvals = eigvals / scale
    eigvecs = eigvecs.copy()
    z = z / math.sqrt(scale)
    active = _deflate_eigenpairs(eigvals, eigvecs, z)
    if len(active):
        poles = eigvals[active]
        distances = _solve_secular_equation(poles, z[active] ** 2)
        eigvals[active] = poles - distances.diagonal()
        eigvecs[:, active] = eigvecs[:, active] @ _compute_eigenvector_rotation(
            poles, np.sign(z[active]), distances
        )
    order = np.argsort(eigvals, kind="stable")
    return eigvals[order] * scale, eigvecs[:, order]


def _deflate_eigenpairs(
    eigvals: np.ndarray, eigvecs: np.ndarray, z: np.ndarray
) -> np.ndarray:
    """Return the indices of the eigenpairs that remain active after deflation.

    A Householder reflection reduces each cluster of equal eigenvalues to one active eigenpair. This modifies
    ``eigvecs`` and ``z`` in place.
    """
    active = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > _ROUNDING_TOLERANCE)
    starts, sizes = groups(
        np.diff(eigvals[active], prepend=-np.inf) > _ROUNDING_TOLERANCE
    )
    for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
        cluster = active[start : start + size]
        reflector = z[cluster]
        z[cluster[0]] = -math.copysign(np.linalg.norm(reflector), reflector[0])
        reflector[0] -= z[cluster[0]]
        eigvecs[:, cluster] -= np.outer(
            eigvecs[:, cluster] @ reflector, 2 * reflector / (reflector @ reflector)
        )
    return active[starts]


@np.errstate(divide="ignore", invalid="ignore")
def _solve_secular_equation(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Solve for all roots at once and return a matrix whose entry ``[i, j]`` is pole ``j`` minus root ``i``.

    Each root is stored as an offset from its nearest pole, so even tiny distances keep full precision. Each iteration
    fits a rational function with only the two enclosing poles to the value and derivatives (Li, 1994), and falls back
    to bisection if the step leaves the bracket.
    """
    index = np.arange(len(poles))
    gaps = np.append(np.diff(poles), 2 * weights.sum())
    in_upper_half = (
        1 + (weights / (poles - poles[:, None] - gaps[:, None] / 2)).sum(axis=1) < 0
    )
    in_upper_half[-1] = False
    shifted_poles = poles - poles[index + in_upper_half, None]
    left = -gaps * in_upper_half
    right = gaps * ~in_upper_half
    is_below = np.tri(len(poles))
    low = left
    high = right
    roots = (left + right) / 2

    for _ in range(_MAX_ITERATIONS):
        distances = shifted_poles - roots[:, None]
        terms = weights / distances
        residual = 1 + terms.sum(axis=1)
        converged = np.abs(residual) <= _ROUNDING_TOLERANCE * (
            1 + np.abs(terms).sum(axis=1)
        )
        if converged.all():
            break
        low = np.where(residual < 0, roots, low)
        high = np.where(residual < 0, high, roots)
        slopes = terms / distances
        to_left = left - roots
        to_right = right - roots
        below = (slopes * is_below).sum(axis=1) * to_left
        above = (slopes * (1 - is_below)).sum(axis=1) * to_right
        quadratic = residual - below - above
        linear = quadratic * (left + right) + below * to_left + above * to_right
        constant = below * to_left * right + above * to_right * left
        sqrt_disc = np.sqrt(np.abs(linear**2 - 4 * quadratic * constant))
        fitted = np.where(
            linear > 0,
            2 * constant / (linear + sqrt_disc),
            (linear - sqrt_disc) / (2 * quadratic),
        )
        roots = np.where(
            converged,
            roots,
            np.where((low < fitted) & (fitted < high), fitted, (low + high) / 2),
        )
    return distances


def _compute_eigenvector_rotation(
    poles: np.ndarray, signs: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Return the updated eigenvectors in the basis of the previous ones.

    They are derived from the update vector for which the computed roots are exact, which keeps them orthogonal even
    when the roots are tightly clustered (Gu and Eisenstat, 1994).
    """
    pole_diffs = poles[:, None] - poles + np.eye(len(poles))
    eigvec_rows = (
        signs * np.sqrt(np.abs((distances / pole_diffs).prod(axis=0))) / distances
    )
    return (eigvec_rows / np.linalg.norm(eigvec_rows, axis=1, keepdims=True)).T
