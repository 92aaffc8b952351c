"""Gradient-boosted trees fitted on a bounded sample and compiled to SQL for scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.logistic import sigmoid

_BINS = 64
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class SplitNode:
    """An internal decision tree node. Leaves are represented as floats."""

    feature: int
    threshold: float
    low: SplitNode | float
    high: SplitNode | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose predictions sum to the log-odds of the positive class."""

    trees: tuple[SplitNode | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss. Empty input gives log-odds of zero."""
        if not len(labels):
            return cls((0.0,))
        quantiles = np.linspace(0, 1, _BINS)
        bin_edges = [
            np.unique(np.quantile(column, quantiles, method="lower"))
            for column in features.T
        ]
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, features.T)]
        )
        flat_bins = bins + _BINS * np.arange(len(bin_edges))

        ensemble = [
            float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        ]
        margins = np.zeros(len(labels))
        for _ in range(trees):
            margins += _predict_tree(ensemble[-1], features)
            probs = sigmoid(margins)
            ensemble.append(
                _grow_tree(
                    flat_bins,
                    bin_edges,
                    labels - probs,
                    probs * (1 - probs),
                    depth,
                    learning_rate,
                )
            )
        return cls(tuple(ensemble))

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def sql(self, feature_exprs: Sequence[str]) -> str:
        """Build a SQL expression for the log-odds from the given feature expressions."""
        return " + ".join(_tree_to_sql(tree, feature_exprs) for tree in self.trees)


def _grow_tree(
    flat_bins: np.ndarray,
    bin_edges: list[np.ndarray],
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> SplitNode | float:
    """Grow a tree recursively, choosing the histogram split with the highest gain."""

    def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        bin_sums = np.bincount(
            flat_bins.ravel(),
            np.repeat(weights, len(bin_edges)),
            len(bin_edges) * _BINS,
        )
        return bin_sums.reshape(-1, _BINS).cumsum(axis=1)

    def score_node(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _LEAF_L2_PENALTY)

    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    leaf_value = float(learning_rate * residual_sum / (hessian_sum + _LEAF_L2_PENALTY))
    if depth == 0:
        return leaf_value
    left_residual = cumulative_histogram(residuals)
    left_hessian = cumulative_histogram(hessians)
    gains = score_node(left_residual, left_hessian) - score_node(
        residual_sum, hessian_sum
    )
    gains += score_node(residual_sum - left_residual, hessian_sum - left_hessian)
    best_split = int(gains.argmax())
    if gains.flat[best_split] < 1e-3:
        return leaf_value
    feature, split_bin = divmod(best_split, _BINS)
    left_mask = flat_bins[:, feature] <= best_split
    left, right = (
        _grow_tree(
            flat_bins[mask],
            bin_edges,
            residuals[mask],
            hessians[mask],
            depth - 1,
            learning_rate,
        )
        for mask in (left_mask, ~left_mask)
    )
    return SplitNode(feature, float(bin_edges[feature][split_bin]), left, right)


def _predict_tree(tree: SplitNode | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, SplitNode):
        return np.full(len(features), tree)
    left_mask = features[:, tree.feature] <= tree.threshold
    return np.where(
        left_mask, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: SplitNode | float, feature_exprs: Sequence[str]) -> str:
    if not isinstance(tree, SplitNode):
        return f"{tree!r}D"
    left_sql = _tree_to_sql(tree.low, feature_exprs)
    right_sql = _tree_to_sql(tree.high, feature_exprs)
    return f"if({feature_exprs[tree.feature]} <= {tree.threshold!r}D, {left_sql}, {right_sql})"
