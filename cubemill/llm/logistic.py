"""Logistic regression with a Gaussian prior, for small models fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np

# Maps parameters to the per-example log odds and their Jacobian with respect to the parameters.
Model = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_MAX_STEPS = 100
_STEP_SIZES = 0.5 ** np.arange(12)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    model: Model,
    labels: np.ndarray,
    prior_mean: np.ndarray,
    prior_std: np.ndarray | float,
) -> np.ndarray:
    """Return the MAP estimate under a Gaussian prior, using damped Gauss-Newton steps.

    With no examples, the result is ``prior_mean``.
    """
    precision = np.broadcast_to(1 / np.square(prior_std), prior_mean.shape)

    def loss(params: np.ndarray) -> float:
        log_odds, _ = model(params)
        log_loss = np.logaddexp(0, log_odds) - labels * log_odds
        return log_loss.sum() + precision @ (params - prior_mean) ** 2 / 2

    best_params = prior_mean.astype(float)
    for _ in range(_MAX_STEPS):
        log_odds, jacobian = model(best_params)
        probs = sigmoid(log_odds)
        gradient = jacobian.T @ (probs - labels) + precision * (
            best_params - prior_mean
        )
        hessian = (jacobian.T * (probs * (1 - probs))) @ jacobian + np.diag(precision)
        step, target_loss = np.linalg.solve(hessian, gradient), loss(best_params) - 1e-6
        candidates = (best_params - step_size * step for step_size in _STEP_SIZES)
        next_params = next(
            (params for params in candidates if loss(params) < target_loss), None
        )
        if next_params is None:
            break
        best_params = next_params
    return best_params
