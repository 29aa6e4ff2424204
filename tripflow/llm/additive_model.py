"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are a sum of table lookups: one table per feature and one per selected feature pair. The tables
are fitted by cyclic gradient boosting of shallow trees, one term at a time (Lou, Caruana, Gehrke and Hooker,
"Accurate Intelligible Models with Pairwise Interactions", 2013).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to each leaf's Hessian sum to shrink the updates of leaves with few rows.
L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. A low learning rate over many rounds lets correlated features share an effect."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    rounds: int = 80
    pair_rounds: int = 30
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """A lookup ``table`` with one axis per feature. A value's bin index is the number of ``edges`` below it."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...] = ()

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of features."""
        contributions = (term.table.ravel()[term.cells(rows)] for term in self.terms)
        return sigmoid(sum(contributions, np.full(len(rows), self.intercept)))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges at the midpoint between each quantile and the next distinct value."""
    distinct = np.unique(values)
    indices = np.unique(
        np.searchsorted(
            distinct,
            np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower"),
        )
    )
    indices = indices[indices < len(distinct) - 1]
    return (distinct[indices] + distinct[indices + 1]) / 2


def _init_terms(rows: np.ndarray, degree: int, num_bins: int) -> list[Term]:
    """Create a zero-initialised term for every combination of ``degree`` non-constant features."""
    edges = {
        feature: cuts
        for feature, values in enumerate(rows.T)
        if len(cuts := _bin_edges(values, num_bins))
    }
    return [
        Term(
            features,
            tuple(edges[i] for i in features),
            np.zeros([len(edges[i]) + 1 for i in features]),
        )
        for features in combinations(edges, degree)
    ]


def _build_gradient_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Return the stacked per-cell sums of the log loss's negative gradient and Hessian."""
    derivatives = labels - probs, probs * (1 - probs)
    return np.array(
        [
            np.bincount(cells, values, term.table.size).reshape(term.table.shape)
            for values in derivatives
        ]
    )


def _find_best_tree(histograms: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and per-cell Newton step of the best tree that splits each axis once.

    Cumulative sums give the leaf totals for all candidate splits at once.
    """
    leaves = [histograms]
    for axis in range(1, histograms.ndim):
        sums = [(leaf.cumsum(axis), leaf.sum(axis, keepdims=True)) for leaf in leaves]
        leaves = [
            child for left_sum, total in sums for child in (left_sum, total - left_sum)
        ]
    neg_gradients, hessians = np.swapaxes(leaves, 0, 1)
    steps = neg_gradients / (hessians + L2_PENALTY)
    gains = (neg_gradients * steps).sum(axis=0)
    splits = np.unravel_index(gains.argmax(), gains.shape)
    branches = [
        (index > split).astype(int)
        for index, split in zip(np.indices(gains.shape), splits)
    ]
    return (
        gains[splits],
        steps[:, *splits][np.ravel_multi_index(branches, [2] * len(splits))],
    )


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    rounds: int,
    learning_rate: float,
) -> np.ndarray:
    """Add one tree per round to each term's table in place, and return the updated log-odds."""
    cells_by_term = [term.cells(rows) for term in terms]
    for _ in range(rounds):
        for term, cells in zip(terms, cells_by_term):
            _, step = _find_best_tree(
                _build_gradient_histograms(term, cells, labels, sigmoid(log_odds))
            )
            term.table[...] += learning_rate * step
            log_odds = log_odds + learning_rate * step.ravel()[cells]
    return log_odds


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions with the highest gain on the residuals.

    If either class is missing, the model is intercept-only. With no training rows, it predicts 0.5.
    """
    positives = labels.sum()
    intercept = float(np.log((positives + 1) / (len(labels) - positives + 1)))
    if positives in (0, len(labels)):
        return AdditiveModel(intercept)
    main_effects = _init_terms(rows, 1, params.bins)
    log_odds = _boost(
        main_effects,
        rows,
        labels,
        np.full(len(rows), intercept),
        params.rounds,
        params.learning_rate,
    )

    probs = sigmoid(log_odds)
    pairs = _init_terms(rows, 2, params.pair_bins)
    pairs.sort(
        key=lambda pair: -_find_best_tree(
            _build_gradient_histograms(pair, pair.cells(rows), labels, probs)
        )[0]
    )
    pairs = pairs[: params.pairs]
    _boost(pairs, rows, labels, log_odds, params.pair_rounds, params.learning_rate)
    return AdditiveModel(intercept, (*main_effects, *pairs))
