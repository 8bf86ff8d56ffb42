"""Numerical routines shared by the classifiers."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    objective: Objective,
    initial_point: np.ndarray,
    steps: int = 100,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a smooth convex ``objective``, which returns its value and gradient, with L-BFGS."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history = deque(maxlen=6)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(step @ direction / curvature)
            direction = direction - alphas[-1] * grad_diff
        if history:
            _, grad_diff, curvature = history[-1]
            direction *= curvature / (grad_diff @ grad_diff)
        else:
            direction /= max(np.linalg.norm(gradient), 1.0)
        for step, grad_diff, curvature in history:
            direction += (alphas.pop() - grad_diff @ direction / curvature) * step

        for _ in range(30):
            new_value, new_gradient = objective(point + direction)
            if new_value <= value + 1e-4 * (gradient @ direction):
                break
            direction /= 2
        else:
            return point
        grad_diff = new_gradient - gradient
        improvement = value - new_value
        point = point + direction
        value = new_value
        gradient = new_gradient
        if (
            improvement <= tolerance * max(abs(value), 1.0)
            or direction @ grad_diff <= 0
        ):
            break
        history.append((direction, grad_diff, direction @ grad_diff))
    return point


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """The weights of a logistic regression without an intercept. Targets lie between 0 and 1."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = (
            np.logaddexp(0, logits).sum()
            - targets @ logits
            + penalty * (weights @ weights) / 2
        )
        return loss, (sigmoid(logits) - targets) @ features + penalty * weights

    return minimise(objective, np.zeros(features.shape[1]), steps=200, tolerance=1e-9)
