"""Cumulative-link regression for ordinal grades (McCullagh, "Regression Models for Ordinal Data", 1980).

A single weight vector scores each row, and increasing thresholds map scores to grades:
``P(grade > k) = sigmoid(score - thresholds[k])``. The weights are shared, so every row informs all grades.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tripflow.llm.additive_model import sigmoid

MIN_THRESHOLD_GAP = 1e-3
MIN_PROBABILITY = 1e-12


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix in coordinate (COO) format, where ``rows`` and ``columns`` index the nonzero entries."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.shape[1])


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` for each score and each grade ``k`` except the highest."""
    return sigmoid(scores[:, None] - thresholds)


def _loss_and_gradient(
    features: SparseBinaryMatrix, ranks: np.ndarray, params: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and its gradient. ``params`` holds the weights, then the thresholds."""
    weights, thresholds = np.split(params, [features.shape[1]])
    scores = features.times(weights)
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    p_at_least = sigmoid(scores - bounds[ranks])
    p_above = sigmoid(scores - bounds[ranks + 1])
    likelihood = np.maximum(p_at_least - p_above, MIN_PROBABILITY)
    grad_lower = p_at_least * (1 - p_at_least) / likelihood
    grad_upper = -p_above * (1 - p_above) / likelihood
    grad_bounds = np.bincount(ranks, grad_lower, len(bounds)) + np.bincount(
        ranks + 1, grad_upper, len(bounds)
    )
    return -np.log(likelihood).sum(), np.concatenate(
        [features.transposed_times(p_at_least + p_above - 1), grad_bounds[1:-1]]
    )


def fit_cumulative_link(
    features: SparseBinaryMatrix,
    ranks: np.ndarray,
    l1_penalties: np.ndarray,
    num_steps: int = 300,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with a per-weight L1 penalty.

    ``ranks`` holds each row's grade, numbered consecutively from 0. Uses accelerated proximal gradient descent with
    backtracking (FISTA; Beck and Teboulle, 2009), with smaller step sizes for parameters that affect more rows.
    """
    num_features = features.shape[1]
    grade_cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    params = lookahead = np.concatenate(
        [np.zeros(num_features), np.log(grade_cdf / (1 - grade_cdf))]
    )
    row_counts = np.concatenate(
        [
            np.bincount(features.columns, minlength=num_features) + 1,
            np.full(len(grade_cdf), len(ranks)),
        ]
    )
    gaps = MIN_THRESHOLD_GAP * np.arange(len(grade_cdf))
    learning_rate = 16.0

    for step in range(num_steps):
        loss, gradient = _loss_and_gradient(features, ranks, lookahead)
        step_sizes = learning_rate / row_counts
        weights, thresholds = np.split(
            lookahead - step_sizes * gradient, [num_features]
        )
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - step_sizes[:num_features] * l1_penalties, 0
        )
        proposed = np.concatenate(
            [weights, np.maximum.accumulate(thresholds - gaps) + gaps]
        )
        delta = proposed - lookahead
        if (
            _loss_and_gradient(features, ranks, proposed)[0]
            > loss + gradient @ delta + delta @ (delta / step_sizes) / 2
        ):
            learning_rate /= 2
        else:
            params, lookahead, learning_rate = (
                proposed,
                proposed + step / (step + 3) * (proposed - params),
                learning_rate * 1.1,
            )
            lookahead[num_features:] = (
                np.maximum.accumulate(lookahead[num_features:] - gaps) + gaps
            )
    return params[:num_features], params[num_features:]
