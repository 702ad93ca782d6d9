"""L-BFGS optimiser for logistic regression. It operates only on weights and gradients, never on training rows."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-8


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def log_loss(margins: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean cross-entropy loss and its gradient with respect to the margins."""
    loss = np.mean(np.logaddexp(0, margins) - targets * margins)
    return float(loss), (sigmoid(margins) - targets) / len(targets)


def minimise(
    objective: Objective, n_weights: int, max_steps: int, tolerance: float
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS, starting at zero, until the gradient norm is below `tolerance`."""
    weights = np.zeros(n_weights)
    loss, gradient = objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        if np.linalg.norm(gradient) < tolerance:
            break
        direction = _descent_direction(gradient, history)
        step_size = 1.0
        while True:
            new_loss, new_gradient = objective(weights + step_size * direction)
            if new_loss <= loss + _SUFFICIENT_DECREASE * step_size * (
                gradient @ direction
            ):
                break
            step_size /= 4
            if step_size < _MIN_STEP_SIZE:
                return weights
        if direction @ (new_gradient - gradient) > 0:
            history.append((step_size * direction, new_gradient - gradient))
        weights = weights + step_size * direction
        loss = new_loss
        gradient = new_gradient
    return weights


def _descent_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for weight_delta, gradient_delta in reversed(history):
        alphas.append(weight_delta @ direction / (weight_delta @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    if history:
        weight_delta, gradient_delta = history[-1]
        direction *= weight_delta @ gradient_delta / (gradient_delta @ gradient_delta)
    for weight_delta, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (weight_delta @ gradient_delta)
        ) * weight_delta
    return direction
