"""Gradient-based optimizers for small models trained on a bounded number of labelled rows."""

from collections import deque
from collections.abc import Callable

import numpy as np

LBFGS_HISTORY_SIZE = 10
# Cap the per-step change of each weight so that the line search cannot overflow an exponential.
MAX_STEP_SIZE = 5.0


def adam(
    x0: np.ndarray,
    grad_fn: Callable[[np.ndarray, int], np.ndarray],
    steps: int,
    rate: float,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) on `grad_fn(weights, step)`, decaying the learning rate linearly to zero."""
    weights = x0.copy()
    moment1 = np.zeros_like(x0)
    moment2 = np.zeros_like(x0)
    for step in range(steps):
        grad = grad_fn(weights, step)
        moment1 += 0.1 * (grad - moment1)
        moment2 += 0.01 * (grad**2 - moment2)
        direction = (
            moment1
            / (1 - 0.9 ** (step + 1))
            / (np.sqrt(moment2 / (1 - 0.99 ** (step + 1))) + 1e-8)
        )
        weights -= rate * (1 - step / steps) * direction
    return weights


def lbfgs(
    x0: np.ndarray,
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    steps: int,
) -> np.ndarray:
    """Minimise a strictly convex `objective`, which returns the loss and gradient, using L-BFGS (Nocedal, 1980)."""
    weights, (loss, grad), history = x0, objective(x0), deque(maxlen=LBFGS_HISTORY_SIZE)
    scale = 1 / (1 + np.linalg.norm(grad))
    for _ in range(steps):
        direction, alphas = -grad, []
        for s, y in reversed(history):
            alphas.append(np.vdot(s, direction) / np.vdot(s, y))
            direction = direction - alphas[-1] * y
        direction = scale * direction
        for s, y in history:
            direction = (
                direction + (alphas.pop() - np.vdot(y, direction) / np.vdot(s, y)) * s
            )
        direction = (
            direction * MAX_STEP_SIZE / max(MAX_STEP_SIZE, np.abs(direction).max())
        )
        while (expected_decrease := -np.vdot(grad, direction)) > 1e-9:
            new_loss, new_grad = objective(weights + direction)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            direction = direction / 2
        else:
            break
        y = new_grad - grad
        history.append((direction, y))
        scale = np.vdot(direction, y) / np.vdot(y, y)
        weights = weights + direction
        loss = new_loss
        grad = new_grad
    return weights
