"""Gradient-boosted trees for a small training set, compiled to a SQL expression.

Training takes Newton steps on the logistic loss (Friedman, 2001). The SQL expression scores any
number of rows or array elements without running Python on the executors.
"""

from dataclasses import dataclass

import numpy as np

_L2 = 1.0
_MIN_GAIN = 0.1
_CALIBRATION_STEPS = 50


@dataclass(frozen=True)
class Split:
    """A tree node that routes rows with ``feature`` <= ``limit`` to ``low``. Leaves are floats."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble over integer features whose leaf values sum to log odds."""

    trees: tuple[Split | float, ...]

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict(tree, features) for tree in self.trees)

    def as_sql(self, features_sql: str) -> str:
        """Return SQL that computes the margin for the array expression ``features_sql``."""
        return " + ".join(_tree_to_sql(tree, features_sql) for tree in self.trees)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit ``num_trees`` trees, evaluating every distinct feature value as a split threshold."""
    splits = [
        (idx, int(threshold))
        for idx, values in enumerate(features.T)
        for threshold in np.unique(values)
    ]
    left_masks = np.stack([features[:, idx] <= threshold for idx, threshold in splits])

    def build_tree(
        row_indices: np.ndarray, grad_hess: np.ndarray, remaining_depth: int
    ) -> Split | float:
        node_sums = grad_hess[row_indices].sum(axis=0)
        if remaining_depth:
            left_sums = left_masks[:, row_indices] @ grad_hess[row_indices]
            gains = (
                _gain(left_sums.T) + _gain((node_sums - left_sums).T) - _gain(node_sums)
            )
            if gains[best := gains.argmax()] > _MIN_GAIN:
                child_indices = (
                    row_indices[left_masks[best, row_indices]],
                    row_indices[~left_masks[best, row_indices]],
                )
                return Split(
                    *splits[best],
                    *(
                        build_tree(indices, grad_hess, remaining_depth - 1)
                        for indices in child_indices
                    ),
                )
        return float(-learning_rate * node_sums[0] / (node_sums[1] + _L2))

    trees, margins = [], np.zeros(len(labels))
    for _ in range(num_trees):
        probs = sigmoid(margins)
        grad_hess = np.column_stack((probs - labels, probs * (1 - probs)))
        trees.append(build_tree(np.arange(len(labels)), grad_hess, max_depth))
        margins += _predict(trees[-1], features)
    return BoostedTrees(tuple(trees))


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept mapping held-out margins to calibrated log odds (Platt, 1999)."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design_matrix = np.column_stack((margins, np.ones(len(margins))))
    coefs = np.zeros(2)
    for _ in range(_CALIBRATION_STEPS):
        probs = sigmoid(design_matrix @ coefs)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + 1e-3 * np.eye(2)
        coefs -= np.linalg.solve(hessian, design_matrix.T @ (probs - targets))
    return float(coefs[0]), float(coefs[1])


def _gain(grad_hess_sums: np.ndarray) -> np.ndarray:
    """Compute a leaf's loss reduction from its gradient and Hessian sums."""
    return grad_hess_sums[0] ** 2 / (grad_hess_sums[1] + _L2)


def _predict(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    left_preds = _predict(tree.low, features)
    right_preds = _predict(tree.high, features)
    return np.where(features[:, tree.feature] <= tree.limit, left_preds, right_preds)


def _tree_to_sql(tree: Split | float, features_sql: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    left_sql = _tree_to_sql(tree.low, features_sql)
    right_sql = _tree_to_sql(tree.high, features_sql)
    return (
        f"if({features_sql}[{tree.feature}] <= {tree.limit}, {left_sql}, {right_sql})"
    )
