"""Mixed-precision symmetric eigendecomposition: solve in float32, then refine in float64 using matrix products.

The refinement follows Ogita and Aishima, "Iterative refinement for symmetric eigenvalue decomposition" (2018, and
part II of 2019 for clustered eigenvalues). Each iteration roughly doubles the number of correct digits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# Eigenvalues are clustered when their gap is within this multiple of the error bound.
_SEPARATION_FACTOR = 100
# Eigenvalues this close are always clustered: dividing by their gap would amplify rounding error and break orthogonality.
_MIN_EIGENGAP = 8 * np.sqrt(_EPSILON)
_MAX_STEPS = 20


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, unit eigenvectors as columns, and the relative error before and after each step."""

    values: np.ndarray
    vectors: np.ndarray
    errors: list[float]


def compute_eigenpairs(matrix: np.ndarray) -> Eigenpairs:
    """Compute the eigendecomposition to double precision. Each eigenvector's largest-magnitude entry is positive."""
    scale = np.abs(matrix).sum(axis=1).max() or 1.0
    matrix, identity = matrix / scale, np.eye(len(matrix))
    vectors = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(np.float64)
    tolerance = 8 * np.sqrt(len(matrix)) * _EPSILON
    errors = []
    for _ in range(_MAX_STEPS):
        orthogonality_error = identity - vectors.T @ vectors
        projected = vectors.T @ matrix @ vectors
        projected = (projected + projected.T) / 2
        values = np.diag(projected) / (1 - np.diag(orthogonality_error))
        residual = projected - np.diag(values)
        errors.append(
            float(max(np.abs(orthogonality_error).max(), np.abs(residual).max()))
        )
        if errors[-1] <= tolerance:
            order = np.argsort(-values, kind="stable")
            signs = np.sign(
                vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))]
            )
            return Eigenpairs(
                values[order] * scale, (vectors * signs)[:, order], errors
            )

        error_bound = np.linalg.norm(residual) + np.linalg.norm(
            orthogonality_error * values
        )
        cluster_ids = _cluster_eigenvalues(
            values, max(_SEPARATION_FACTOR * error_bound, _MIN_EIGENGAP)
        )
        is_separated = cluster_ids[:, None] != cluster_ids
        correction = np.divide(
            projected + orthogonality_error * values,
            values - values[:, None],
            out=orthogonality_error / 2,
            where=is_separated,
        )
        vectors = vectors + vectors @ correction
        for cluster_id in np.flatnonzero(np.bincount(cluster_ids) > 1):
            in_cluster = cluster_ids == cluster_id
            vectors[:, in_cluster] = _solve_cluster(
                matrix - values[in_cluster].mean() * identity, vectors[:, in_cluster]
            )
    raise ArithmeticError(
        f"The eigenvectors still have an error of {errors[-1]:.1e} after {_MAX_STEPS} corrections"
    )


def _cluster_eigenvalues(values: np.ndarray, min_gap: float) -> np.ndarray:
    """Assign a cluster id to each eigenvalue, starting a new cluster at every gap larger than `min_gap`."""
    order = np.argsort(values)
    cluster_ids = np.zeros(len(values), int)
    cluster_ids[order[1:]] = np.cumsum(np.diff(values[order]) > min_gap)
    return cluster_ids


def _solve_cluster(shifted_matrix: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Solve the eigenproblem in a cluster's subspace. Shifting by the cluster mean makes the relative gaps large."""
    return basis @ np.linalg.eigh(basis.T @ shifted_matrix @ basis).eigenvectors
