"""Fit a small logistic model to a bounded sample with binary labels."""

from collections.abc import Callable

import numpy as np

_MAX_STEPS = 40
_MAX_HALVINGS = 12
_MIN_GAIN = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logits(
    logits_fn: Callable[[np.ndarray], np.ndarray],
    jacobian_fn: Callable[[np.ndarray], np.ndarray],
    labels: np.ndarray,
    prior: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Minimise the log loss plus ``ridge / 2`` times the squared distance from ``prior``, using Gauss-Newton."""

    def evaluate(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        logits = logits_fn(parameters)
        penalty = ridge / 2 * np.sum((parameters - prior) ** 2)
        return np.sum(np.logaddexp(0, logits) - labels * logits) + penalty, sigmoid(
            logits
        )

    parameters = prior
    loss, probabilities = evaluate(parameters)
    for _ in range(_MAX_STEPS):
        jacobian = jacobian_fn(parameters)
        gradient = jacobian.T @ (probabilities - labels) + ridge * (parameters - prior)
        hessian = (
            jacobian.T * (probabilities * (1 - probabilities))
        ) @ jacobian + ridge * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        previous_loss = loss
        for _ in range(_MAX_HALVINGS):
            if (trial := evaluate(parameters - step))[0] < loss:
                parameters, (loss, probabilities) = parameters - step, trial
                break
            step /= 2
        if previous_loss - loss <= _MIN_GAIN * loss:
            break
    return parameters
