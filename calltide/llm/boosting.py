"""Histogram-based gradient-boosted trees for binary classification, stored and traversed as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from calltide.config import SEED
from calltide.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. Node ``k`` has children ``2k`` and ``2k + 1``.

    A sample goes to the right child if its feature value exceeds the threshold. Nodes that do not
    split have an infinite threshold. The root is node 1.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, traversing all trees for all rows one level at a time."""
        n_trees, n_leaves = self.leaves.shape
        trees = np.arange(n_trees)
        nodes = np.ones((len(rows), n_trees), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - n_leaves].sum(axis=1))


@dataclass(frozen=True)
class BoostingTrainer:
    """Trains ``BoostedTrees``. Each tree uses a random fraction (``feature_share``) of the features."""

    n_trees: int = 80
    depth: int = 4
    n_bins: int = 128
    learning_rate: float = 0.2
    l2: float = 1.0
    feature_share: float = 0.4
    seed: int = SEED

    def fit(
        self, rows: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> BoostedTrees:
        """Minimize weighted log loss with Newton steps. With no training rows, the model always predicts 0.5."""
        edges = np.array([self._edges(column) for column in rows.T])
        binned = np.array(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, rows.T)
            ]
        )
        shape = (self.n_trees, 1 << self.depth)
        base_log_odds = float(
            np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5))
        )
        model = BoostedTrees(
            base_log_odds,
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
        )

        rng = np.random.default_rng(self.seed)
        log_odds = np.full(len(rows), base_log_odds)
        row_indices = np.arange(len(rows))
        for tree in range(self.n_trees):
            probs = sigmoid(log_odds)
            residuals, hessians = weights * (labels - probs), weights * probs * (
                1 - probs
            )
            sampled_features = rng.permutation(len(edges))[
                : max(1, round(self.feature_share * len(edges)))
            ]
            columns, nodes = binned[sampled_features], np.zeros(len(rows), np.intp)
            for n_nodes in (1 << level for level in range(self.depth)):
                split_columns, split_bins = self._best_splits(
                    columns, nodes, n_nodes, residuals, hessians
                )
                model.features[tree, n_nodes : 2 * n_nodes] = sampled_features[
                    split_columns
                ]
                model.thresholds[tree, n_nodes : 2 * n_nodes] = edges[
                    sampled_features[split_columns], split_bins
                ]
                nodes = 2 * nodes + (
                    columns[split_columns[nodes], row_indices] > split_bins[nodes]
                )
            residual_sums, hessian_sums = (
                np.bincount(nodes, values, shape[1]) for values in (residuals, hessians)
            )
            model.leaves[tree] = (
                self.learning_rate * residual_sums / (hessian_sums + self.l2)
            )
            log_odds += model.leaves[tree, nodes]
        return model

    def _edges(self, column: np.ndarray) -> np.ndarray:
        """Return each bin's upper edge, the midpoint of adjacent quantiles. The last edge is infinite."""
        ranks = (
            np.linspace(0, len(column) - 1, min(len(column), self.n_bins))
            .round()
            .astype(np.intp)
        )
        quantiles = np.unique(np.sort(column)[ranks])
        edges = (quantiles[1:] + quantiles[:-1]) / 2
        return np.pad(edges, (0, self.n_bins - len(edges)), constant_values=np.inf)

    def _best_splits(
        self,
        columns: np.ndarray,
        nodes: np.ndarray,
        n_nodes: int,
        residuals: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split column and the last bin of the left child for each node in a level."""
        hist_indices = nodes * self.n_bins + columns
        left_residual, left_hessian = (
            np.stack(
                [
                    np.bincount(idx, values, n_nodes * self.n_bins).reshape(n_nodes, -1)
                    for idx in hist_indices
                ],
                1,
            ).cumsum(2)
            for values in (residuals, hessians)
        )
        right_residual = left_residual[..., -1:] - left_residual
        right_hessian = left_hessian[..., -1:] - left_hessian
        scores = (
            left_residual**2 / (left_hessian + self.l2)
            + right_residual**2 / (right_hessian + self.l2)
        ).reshape(n_nodes, -1)
        split_columns, split_bins = np.divmod(scores.argmax(axis=1), self.n_bins)
        return split_columns, np.where(
            scores.max(axis=1) > scores[:, -1] + 1e-9, split_bins, self.n_bins - 1
        )
