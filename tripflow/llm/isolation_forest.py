"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate than normal samples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A split threshold may fall outside a node's value range by this multiple of the range. The resulting empty leaf
# isolates samples far outside the training data, which would otherwise score like the most extreme training sample.
MARGIN = 1.0


def average_path_length(num_samples: int) -> float:
    """Return the expected number of splits needed to isolate one of ``num_samples`` samples."""
    if num_samples <= 2:
        return float(num_samples == 2)
    return (
        2 * (np.log(num_samples - 1) + np.euler_gamma)
        - 2 * (num_samples - 1) / num_samples
    )


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored in three arrays, one row per tree. Node 1 is the root; ``n`` has children ``2n``, ``2n + 1``.

    A sample goes right if its value for the node's feature exceeds the threshold in ``cuts``. Thresholds below a leaf
    are infinite, so every sample is traversed to the same depth and its path length is read from the last level.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    rows_per_tree: int

    @classmethod
    def fit(
        cls, samples: np.ndarray, trees: int, rows_per_tree: int, seed: int = 0
    ) -> IsolationForest:
        """Fit each tree on an independent random subsample."""
        rng = np.random.default_rng(seed)
        rows_per_tree = min(rows_per_tree, len(samples))
        num_leaves = 2 << max(rows_per_tree - 1, 1).bit_length()
        shape = trees, num_leaves
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            rows_per_tree,
        )
        for tree in range(trees):
            forest._grow(
                tree,
                1,
                samples[rng.choice(len(samples), rows_per_tree, replace=False)],
                rng,
            )
        return forest

    @property
    def height(self) -> int:
        return self.cuts.shape[1].bit_length() - 1

    def _grow(
        self, tree: int, node: int, samples: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        splittable_features = np.flatnonzero((samples != samples[:1]).any(axis=0))
        if depth == self.height or not len(splittable_features):
            leftmost_leaf = (node << (self.height - depth)) - (1 << self.height)
            self.path_lengths[tree, leftmost_leaf] = depth + average_path_length(
                len(samples)
            )
            return
        feature = splittable_features[rng.integers(len(splittable_features))]
        values = samples[:, feature]
        threshold = values.min() + np.ptp(values) * rng.uniform(-MARGIN, 1 + MARGIN)
        self.features[tree, node], self.cuts[tree, node] = feature, threshold
        self._grow(tree, 2 * node, samples[values <= threshold], rng)
        self._grow(tree, 2 * node + 1, samples[values > threshold], rng)

    def anomaly_scores(self, samples: np.ndarray) -> np.ndarray:
        """Return a score between 0 and 1 for each sample. Shorter mean path lengths give higher scores."""
        row_indices = np.arange(len(samples))
        total_path_lengths = np.zeros(len(samples))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(samples), np.intp)
            for _ in range(self.height):
                nodes = 2 * nodes + (
                    samples[row_indices, features[nodes]] > thresholds[nodes]
                )
            total_path_lengths += path_lengths[nodes - (1 << self.height)]
        return 2 ** (
            -total_path_lengths
            / len(self.cuts)
            / max(average_path_length(self.rows_per_tree), 1)
        )
