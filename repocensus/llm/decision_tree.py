"""A binary decision tree for small datasets, trained with the Gini impurity criterion.

It is stored in flat arrays so that a page's blocks can be classified in the task that parses them.
A Spark ML model would need a row per block, and a shuffle of all text to reassemble the pages.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """Node 0 is the root. A row goes ``left`` if its ``feature`` is at most the ``threshold``.

    Both child indices of a leaf point to the leaf itself.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    label: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict the label for each row of ``features``."""
        rows = np.arange(len(features))
        nodes = np.zeros(len(features), np.int64)
        while (self.left[nodes] != nodes).any():
            goes_left = features[rows, self.feature[nodes]] <= self.threshold[nodes]
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.label[nodes]


def fit_decision_tree(
    features: np.ndarray,
    labels: np.ndarray,
    *,
    max_depth: int,
    min_leaf: int,
    split_cost: float,
) -> DecisionTree:
    """Fit a tree to boolean ``labels``. Tied splits use the first feature; tied leaves are true.

    A subtree is pruned unless it reduces the error count by more than ``split_cost`` per split.
    """
    if not len(labels):
        raise ValueError("There is nothing to learn from")
    nodes = []

    def build_subtree(rows: np.ndarray, depth: int) -> tuple[int, float]:
        """Add a subtree, and return its root and its cost."""
        node, positives = len(nodes), labels[rows].sum()
        label = 2 * positives >= len(rows)
        errors = min(positives, len(rows) - positives)
        nodes.append((0, 0.0, node, node, label))
        if depth < max_depth and (
            split := _find_best_split(features[rows], labels[rows], min_leaf)
        ):
            goes_left = features[rows, split[0]] <= split[1]
            children, costs = zip(
                build_subtree(rows[goes_left], depth + 1),
                build_subtree(rows[~goes_left], depth + 1),
            )
            if (cost := sum(costs) + split_cost) < errors:
                nodes[node] = (*split, *children, label)
                return node, cost
            del nodes[node + 1 :]
        return node, errors

    build_subtree(np.arange(len(labels)), 0)
    return DecisionTree(*map(np.array, zip(*nodes)))


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[int, float] | None:
    """Return the feature and threshold that reduce impurity most, or None if no split does."""
    count, positives = len(labels), labels.sum()
    if count < 2 * min_leaf:
        return None
    order = np.argsort(features.T, kind="stable")
    values = np.take_along_axis(features.T, order, axis=1)
    left_count = np.arange(1, count)
    left_positives = labels[order].cumsum(axis=1)[:, :-1]
    impurity = _gini(left_positives, left_count) + _gini(
        positives - left_positives, count - left_count
    )
    too_small = np.minimum(left_count, count - left_count) < min_leaf
    impurity[(values[:, 1:] == values[:, :-1]) | too_small] = np.inf
    feature, split_index = np.unravel_index(impurity.argmin(), impurity.shape)
    if impurity[feature, split_index] >= _gini(positives, count) - 1e-9:
        return None
    return int(feature), float(
        values[feature, split_index : split_index + 2].mean(dtype=np.float64)
    )


def _gini(positives, count):
    """Return half the Gini impurity of a node, weighted by its row count."""
    return positives * (count - positives) / count
