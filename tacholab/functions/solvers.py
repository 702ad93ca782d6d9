"""Least squares and elastic net solvers on a covariance matrix. Most need only matrix-vector products."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

MatVec = Callable[[np.ndarray], np.ndarray]

MAX_ITERATIONS = 10_000
MAX_SWEEPS = 100
_SWEEP_TOLERANCE = 1e-9
_SWEEP_HISTORY_SIZE = 10
_STEP_TOLERANCE = 1e-13
_RESIDUAL_TOLERANCE = 1e-12
# Eigenvalues of the correlation matrix below this fraction of the largest indicate collinearity.
_COLLINEARITY_TOLERANCE = 1e-11
_POWER_ITERATIONS = 60
_STEP_SAFETY_FACTOR = 1.1


class Solution(NamedTuple):
    """Fitted coefficients and whether the solver converged within its iteration limit."""

    weights: np.ndarray
    converged: bool


def solve_min_norm(covariance: np.ndarray, to_label: np.ndarray) -> Solution:
    """Compute the minimum-norm least squares solution by eigendecomposition."""
    scale = np.sqrt(np.diag(covariance))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(scale, scale))
    is_nonzero = eigenvalues > _COLLINEARITY_TOLERANCE * eigenvalues.max(initial=0.0)
    weights = (
        eigenvectors[:, is_nonzero]
        @ (eigenvectors[:, is_nonzero].T @ (to_label / scale) / eigenvalues[is_nonzero])
        / scale
    )
    # Rank is determined on correlations so that rare categories count equally; the norm is minimised in feature units.
    null_basis, _ = np.linalg.qr(eigenvectors[:, ~is_nonzero] / scale[:, None])
    return Solution(weights - null_basis @ (null_basis.T @ weights), True)


def shortest_by_conjugate_gradients(
    times: MatVec, variances: np.ndarray, to_label: np.ndarray
) -> Solution:
    """Compute the minimum-norm least squares solution for a matrix too large to decompose.

    Unpreconditioned conjugate gradients stay in the range of the matrix, which gives the minimum-norm solution. They
    converge slowly on very rare categories, so a second, preconditioned run completes the fit. The iterates diverge
    once only rounding error remains, so each run keeps the iterate with the smallest residual.
    """
    best_weights = np.zeros(len(to_label))
    for preconditioner in (np.ones(len(to_label)), variances):
        weights = best_weights
        residual = to_label - times(best_weights)
        converged = False
        direction = residual / preconditioner
        sq_norm = min_sq_norm = residual @ direction
        tolerance = _RESIDUAL_TOLERANCE**2 * (to_label @ (to_label / preconditioner))
        for _ in range(MAX_ITERATIONS):
            cov_direction = times(direction)
            if (
                sq_norm <= tolerance
                or direction @ cov_direction
                <= _COLLINEARITY_TOLERANCE * (direction**2 @ variances)
            ):
                converged = True
                break
            step_size = sq_norm / (direction @ cov_direction)
            weights = weights + step_size * direction
            residual = residual - step_size * cov_direction
            sq_norm, prev_sq_norm = residual @ (residual / preconditioner), sq_norm
            direction = residual / preconditioner + sq_norm / prev_sq_norm * direction
            if sq_norm < min_sq_norm:
                best_weights, min_sq_norm = weights, sq_norm
    return Solution(best_weights, converged)


def elastic_net(
    times: MatVec,
    variances: np.ndarray,
    to_label: np.ndarray,
    lasso: float,
    ridge: float,
) -> Solution:
    """Minimise `mse / 2 + lasso * |w|_1 + ridge * |w|^2 / 2`.

    Uses accelerated proximal gradient descent with adaptive restarts (O'Donoghue and Candès, 2015).
    """
    scale = np.sqrt(variances + ridge)

    def apply_hessian(vector: np.ndarray) -> np.ndarray:
        return (times(vector / scale) + ridge * vector / scale) / scale

    eigenvector = np.random.default_rng(0).normal(size=len(scale))
    max_eigenvalue = 1.0
    for _ in range(_POWER_ITERATIONS if len(scale) else 0):
        eigenvector = apply_hessian(eigenvector / np.linalg.norm(eigenvector))
        max_eigenvalue = np.linalg.norm(eigenvector)
    step_size = 1 / (_STEP_SAFETY_FACTOR * max_eigenvalue)

    linear_term = to_label / scale
    shrinkage = step_size * lasso / scale
    weights = lookahead = np.zeros(len(scale))
    steps_since_restart = 0
    for _ in range(MAX_ITERATIONS):
        gradient_update = lookahead - step_size * (
            apply_hessian(lookahead) - linear_term
        )
        thresholded = gradient_update - np.clip(gradient_update, -shrinkage, shrinkage)
        step = thresholded - lookahead
        weight_delta = thresholded - weights
        weights = thresholded
        if np.abs(step).max(initial=0.0) < _STEP_TOLERANCE:
            return Solution(weights / scale, True)
        steps_since_restart = steps_since_restart + 1 if step @ weight_delta > 0 else 0
        lookahead = weights + weight_delta * steps_since_restart / (
            steps_since_restart + 3
        )
    return Solution(weights / scale, False)


def solve_block_coordinate_descent(
    times: MatVec,
    blocks: Sequence[np.ndarray],
    solve_block: Callable[..., np.ndarray],
    start: np.ndarray,
) -> Solution:
    """Run block coordinate descent. Suits expensive matrix-vector products, as a sweep needs only one per block.

    `solve_block` returns a block's optimal coefficients given its features' covariances with the other blocks' prediction.
    Sweeps use Anderson acceleration (Anderson, 1965), whose history is reset whenever the step norm increases.
    """
    weights, iterates, steps = start, [], []
    for _ in range(MAX_SWEEPS):
        new_weights = weights.copy()
        for block in blocks:
            new_weights[block] = 0
            new_weights[block] = solve_block(block, times(new_weights)[block])
        step = new_weights - weights
        if np.abs(step).max(initial=0.0) < _SWEEP_TOLERANCE:
            return Solution(new_weights, True)
        if steps and np.linalg.norm(step) > np.linalg.norm(steps[-1]):
            iterates, steps = [], []
        iterates = [*iterates[-_SWEEP_HISTORY_SIZE:], new_weights]
        steps = [*steps[-_SWEEP_HISTORY_SIZE:], step]
        weights = new_weights - np.linalg.lstsq(np.diff(steps, axis=0).T, step)[
            0
        ] @ np.diff(iterates, axis=0)
    return Solution(new_weights, False)
