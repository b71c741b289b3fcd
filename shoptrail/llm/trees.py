"""Decision trees and gradient boosting, for labelled samples of bounded size."""

from dataclasses import dataclass

import numpy as np

_MAX_CUTS = 63


@dataclass(frozen=True)
class Tree:
    """A leaf with a ``value``, or a split that routes rows with feature <= ``cut`` to ``low``."""

    value: float
    feature: int = -1
    cut: float = 0.0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        predictions = np.empty(len(features))
        stack = [(self, np.arange(len(features)))]
        while stack:
            node, rows = stack.pop()
            if node.low is None:
                predictions[rows] = node.value
            elif len(rows):
                is_low = features[rows, node.feature] <= node.cut
                stack += [(node.low, rows[is_low]), (node.high, rows[~is_low])]
        return predictions


class _TreeBuilder:
    """Builds trees over one feature matrix using histogram-based split finding."""

    def __init__(self, features: np.ndarray, min_weight: float, ridge: float):
        self._min_weight, self._ridge = min_weight, ridge
        self._cuts = [self._cuts_of(column) for column in features.T]
        bins = [
            np.searchsorted(edges, column)
            for edges, column in zip(self._cuts, features.T)
        ]
        self._cells = np.stack(bins, axis=1) + np.arange(len(bins)) * (_MAX_CUTS + 1)

    @staticmethod
    def _cuts_of(column: np.ndarray) -> np.ndarray:
        values = np.unique(column)
        if len(values) > _MAX_CUTS:
            values = np.unique(np.quantile(column, np.linspace(0, 1, _MAX_CUTS)))
        return (values[1:] + values[:-1]) / 2

    def grow(
        self, targets: np.ndarray, weights: np.ndarray, depth: int, bin_ids=None
    ) -> Tree:
        """Grow a tree whose leaf values are ``sum(targets) / (sum(weights) + ridge)``."""
        bin_ids = self._cells if bin_ids is None else bin_ids
        target_sum = targets.sum()
        weight_sum = weights.sum()
        value = float(target_sum / (weight_sum + self._ridge))
        if depth == 0:
            return Tree(value)
        low_target = self._up_to_bin(bin_ids, targets)
        low_weight = self._up_to_bin(bin_ids, weights)
        split_scores = self._fit(low_target, low_weight)
        split_scores += self._fit(target_sum - low_target, weight_sum - low_weight)
        split_scores[
            np.minimum(low_weight, weight_sum - low_weight) < self._min_weight
        ] = 0
        best_split = int(split_scores.argmax())
        if split_scores[best_split] <= self._fit(target_sum, weight_sum) + 1e-9:
            return Tree(value)
        feature, cut_index = divmod(best_split, _MAX_CUTS + 1)
        is_low = bin_ids[:, feature] <= best_split
        low, high = (
            self.grow(targets[mask], weights[mask], depth - 1, bin_ids[mask])
            for mask in (is_low, ~is_low)
        )
        return Tree(value, feature, float(self._cuts[feature][cut_index]), low, high)

    def _fit(self, target_sum, weight_sum):
        return target_sum * target_sum / np.maximum(weight_sum + self._ridge, 1e-12)

    def _up_to_bin(self, bin_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        num_features = bin_ids.shape[1]
        sums = np.bincount(
            bin_ids.ravel(),
            np.repeat(values, num_features),
            num_features * (_MAX_CUTS + 1),
        )
        return sums.reshape(num_features, -1).cumsum(axis=1).ravel()


def _require_both_classes(labels: np.ndarray) -> None:
    if labels.all() or not labels.any():
        raise ValueError(
            "The labelled rows must hold both positive and negative examples."
        )


def fit_decision_tree(
    features: np.ndarray, labels: np.ndarray, depth: int, min_samples_leaf: int = 1
) -> Tree:
    """Fit a tree using Gini impurity. Each leaf predicts its fraction of positive ``labels``."""
    _require_both_classes(labels)
    builder = _TreeBuilder(features, min_weight=min_samples_leaf, ridge=0.0)
    return builder.grow(labels.astype(float), np.ones(len(labels)), depth)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble whose log odds are the summed predictions times ``scale`` plus ``shift``."""

    trees: tuple[Tree, ...]
    scale: float
    shift: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        rounds: int,
        depth: int,
        rate: float,
    ) -> "BoostedTrees":
        """Fit gradient-boosted trees on the logistic loss, with a Newton step in every leaf."""
        _require_both_classes(labels)
        builder = _TreeBuilder(features, min_weight=0.5, ridge=1.0)
        margins, trees = np.zeros(len(labels)), []
        for _ in range(rounds):
            probs = _sigmoid(margins)
            trees.append(builder.grow(labels - probs, probs * (1 - probs), depth))
            margins += rate * trees[-1].predict(features)
        return cls(tuple(trees), rate)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy with ``scale`` and ``shift`` calibrated on held-out rows (Platt, 1999)."""
        _require_both_classes(labels)
        positives = labels.sum()
        negatives = (~labels).sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        inputs = np.stack([self._total(features), np.ones(len(labels))], axis=1)
        coefficients = np.zeros(2)
        for _ in range(25):
            probs = _sigmoid(inputs @ coefficients)
            hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-6 * np.eye(2)
            coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
        return BoostedTrees(self.trees, *coefficients.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(self._total(features) * self.scale + self.shift)

    def _total(self, features: np.ndarray) -> np.ndarray:
        return sum(tree.predict(features) for tree in self.trees)
