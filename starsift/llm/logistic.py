"""In-memory logistic regression for data of bounded size, such as a labelled sample or a histogram."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, log, log1p

_MAX_STEPS = 200
_TOLERANCE = 1e-9


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray | None = None,
    penalty: float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit coefficients and an intercept with damped Newton steps. ``sample_weights`` is the observation count per row.

    The L2 ``penalty`` applies to standardised features, and keeps the fit finite for separable classes.
    """
    sample_weights = np.ones(len(labels)) if sample_weights is None else sample_weights
    mean = np.average(features, axis=0, weights=sample_weights)
    std = np.sqrt(np.average((features - mean) ** 2, axis=0, weights=sample_weights))
    std[std < _TOLERANCE] = 1.0
    design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    l2_penalty = np.append(np.full(features.shape[1], penalty), 0.01)

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + l2_penalty @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (sample_weights * (probs - labels)) + l2_penalty * weights
        step = np.linalg.solve(
            (design.T * (sample_weights * probs * (1 - probs))) @ design
            + np.diag(l2_penalty),
            gradient,
        )
        if gradient @ step <= _TOLERANCE * sample_weights.sum():
            coefficients = weights[:-1] / std
            return coefficients, float(weights[-1] - coefficients @ mean)
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
    raise ArithmeticError(
        f"The logistic regression did not settle in {_MAX_STEPS} steps"
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def logit(probability: Column) -> Column:
    """Convert a probability strictly between 0 and 1 to log-odds."""
    return log(probability) - log1p(-probability)
