"""A small random forest (Breiman, 2001), fitted on a bounded sample and applied on executors."""

from dataclasses import dataclass

import numpy as np

NODE_DTYPE = np.dtype(
    [
        ("feature", int),
        ("threshold", float),
        ("left", int),
        ("right", int),
        ("share", float),
    ]
)


@dataclass(frozen=True)
class RandomForest:
    """A forest stored as one node array. Each leaf points to itself and stores its fraction of positive examples."""

    nodes: np.ndarray
    roots: np.ndarray
    depth: int

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, averaged over all trees."""
        node_ids = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.nodes[node_ids]
            goes_left = (
                np.take_along_axis(features, nodes["feature"], axis=1)
                <= nodes["threshold"]
            )
            node_ids = np.where(goes_left, nodes["left"], nodes["right"])
        return self.nodes["share"][node_ids].mean(axis=1)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 14,
    seed: int = 0,
) -> RandomForest:
    """Grow each tree on a bootstrap sample, splitting each node by Gini impurity on a random subset of features."""
    rng = np.random.default_rng(seed)
    max_features = int(np.ceil(np.sqrt(features.shape[1])))
    nodes = []

    def grow_tree(row_indices: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        positive_rate = labels[row_indices].mean()
        nodes.append((0, 0.0, node_id, node_id, positive_rate))
        splittable_features = (
            np.flatnonzero(np.ptp(features[row_indices], axis=0))
            if depth < max_depth and 0 < positive_rate < 1
            else []
        )
        if len(splittable_features):
            sampled_features = rng.permutation(splittable_features)[:max_features]
            _, threshold, feature = min(
                (*_find_best_split(features[row_indices, i], labels[row_indices]), i)
                for i in sampled_features
            )
            goes_left = features[row_indices, feature] <= threshold
            children = grow_tree(row_indices[goes_left], depth + 1), grow_tree(
                row_indices[~goes_left], depth + 1
            )
            nodes[node_id] = (feature, threshold, *children, positive_rate)
        return node_id

    roots = [
        grow_tree(rng.integers(len(labels), size=len(labels)), 0)
        for _ in range(n_trees)
    ]
    return RandomForest(np.array(nodes, NODE_DTYPE), np.array(roots), max_depth)


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the minimum weighted Gini impurity and the threshold that achieves it."""
    order = np.argsort(values)
    values = values[order]
    positives = np.cumsum(labels[order])
    split_indices = np.flatnonzero(np.diff(values))
    left = positives[split_indices]
    right = positives[-1] - positives[split_indices]
    impurities = left * (1 - left / (split_indices + 1)) + right * (
        1 - right / (len(values) - split_indices - 1)
    )
    low, high = values[split_indices[impurities.argmin()] + np.array([0, 1])]
    return impurities.min(), min((low + high) / 2, np.nextafter(high, low))
