"""Ordinal regression with a cumulative-link model (McCullagh, 1980).

All levels share one weight vector, with a separate threshold between each pair of adjacent levels:
``P(level > j) = sigmoid(features @ weights - thresholds[j])``.
"""

from __future__ import annotations

import numpy as np

MAX_STEPS = 60
TOLERANCE = 1e-8


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    features: np.ndarray, levels: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by penalised maximum likelihood, using Newton's method.

    ``levels`` must be consecutive integers from 0, with at least two distinct values. A row's
    likelihood factors into the probability of exceeding its lower threshold, the probability of
    falling below its upper threshold, and a term that depends on the gap between them. That term
    goes to zero as the gap closes, which keeps the thresholds ordered.
    """
    counts = np.bincount(levels)
    num_thresholds = len(counts) - 1
    has_lower = levels > 0
    has_upper = levels < num_thresholds
    identity = np.eye(num_thresholds)
    design = np.block(
        [
            [-identity[levels[has_lower] - 1], features[has_lower]],
            [identity[levels[has_upper]], -features[has_upper]],
        ]
    )
    gap_matrix = np.diff(np.eye(num_thresholds, design.shape[1]), axis=0)
    interior_counts = counts[1:-1]
    penalty = np.concatenate(
        (np.full(num_thresholds, TOLERANCE), np.full(features.shape[1], ridge))
    )

    def loss(params: np.ndarray) -> float:
        if (gap_matrix @ params <= 0).any():
            return np.inf
        log_loss = np.logaddexp(0, -(design @ params)).sum()
        return (
            log_loss
            - interior_counts @ np.log(-np.expm1(-(gap_matrix @ params)))
            + penalty @ params**2 / 2
        )

    cumulative_probs = np.cumsum(counts)[:-1] / len(levels)
    params = np.concatenate(
        (np.log(cumulative_probs / (1 - cumulative_probs)), np.zeros(features.shape[1]))
    )
    for _ in range(MAX_STEPS):
        residuals = sigmoid(-(design @ params))
        gap_grad = np.exp(-(gap_matrix @ params)) / -np.expm1(-(gap_matrix @ params))
        gradient = (
            penalty * params
            - residuals @ design
            - (interior_counts * gap_grad) @ gap_matrix
        )
        hessian = (
            (design.T * (residuals * (1 - residuals))) @ design
            + (gap_matrix.T * (interior_counts * gap_grad * (1 + gap_grad)))
            @ gap_matrix
            + np.diag(penalty)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(params)
        if gradient @ step <= TOLERANCE * len(levels):
            break
        while loss(params - step) > current_loss:
            step /= 2
        params = params - step
    return params[num_thresholds:], params[:num_thresholds]
