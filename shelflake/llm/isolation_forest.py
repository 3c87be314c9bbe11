"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies are isolated in fewer random splits than inliers."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationTree:
    """A binary tree in heap order: node `i` has the children `2i` and `2i + 1`, and node 1 is the root.

    A point goes to the right child if its `feature` value exceeds `split`. `low` and `high` are the range of that
    feature over the node's training points. `rest` is the expected remaining path length below a leaf.
    """

    feature: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    is_leaf: np.ndarray
    rest: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, rng: np.random.Generator) -> "IsolationTree":
        """Fit a tree by splitting at random until each point is isolated or the depth of a balanced tree is reached."""
        n_nodes = 2 ** (math.ceil(math.log2(len(points))) + 1)
        tree = cls(
            np.zeros(n_nodes, int),
            *np.zeros((3, n_nodes)),
            np.ones(n_nodes, bool),
            np.zeros(n_nodes),
        )
        stack = [(1, points)]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) <= 1 or 2 * node >= n_nodes:
                tree.rest[node] = expected_path_length(len(node_points))
                continue
            tree.feature[node], tree.is_leaf[node] = (
                rng.integers(node_points.shape[1]),
                False,
            )
            values = node_points[:, tree.feature[node]]
            tree.low[node], tree.high[node] = values.min(), values.max()
            tree.split[node] = rng.uniform(values.min(), values.max())
            stack += [
                (2 * node, node_points[values <= tree.split[node]]),
                (2 * node + 1, node_points[values > tree.split[node]]),
            ]
        return tree

    def path_lengths(self, points: np.ndarray, resolution: float) -> np.ndarray:
        """Return each point's expected path length, as if it had been in the training sample.

        A point outside a node's range would have extended it, and been isolated with the probability that the
        split falls in the extension. Without this correction, a tree could not detect out-of-range anomalies.
        """
        rows = np.arange(len(points))
        node = np.ones(len(points), int)
        lengths = np.zeros(len(points))
        survival_prob = np.ones(len(points))
        while (is_active := ~self.is_leaf[node]).any():
            values = points[rows, self.feature[node]]
            low = self.low[node]
            high = self.high[node]
            overshoot = (
                np.maximum(np.maximum(low - values, values - high), 0) * is_active
            )
            lengths += survival_prob * is_active
            survival_prob *= 1 - overshoot / (overshoot + high - low + resolution)
            node = np.where(is_active, 2 * node + (values > self.split[node]), node)
        return lengths + survival_prob * self.rest[node]


@dataclass(frozen=True)
class IsolationForest:
    """Isolation trees fitted on random subsamples. Differences well below `resolution` do not isolate a point."""

    trees: tuple[IsolationTree, ...]
    points_per_tree: int
    resolution: float

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        resolution: float,
        n_trees: int = 100,
        points_per_tree: int = 256,
        seed: int = 0,
    ) -> "IsolationForest":
        """Fit a forest on two or more points, one per row."""
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        trees = (
            IsolationTree.grow(rng.choice(points, sample_size, replace=False), rng)
            for _ in range(n_trees)
        )
        return cls(tuple(trees), sample_size, resolution)

    def anomaly_scores(self, points: np.ndarray) -> np.ndarray:
        """Return scores between 0 and 1: about 0.5 or less for inliers, and near 1 for anomalies."""
        mean_path_length = sum(
            tree.path_lengths(points, self.resolution) for tree in self.trees
        ) / len(self.trees)
        return 2 ** (-mean_path_length / expected_path_length(self.points_per_tree))


def expected_path_length(n_points: int) -> float:
    """Return the mean leaf depth of a random binary tree with `n_points` leaves."""
    return 2 * sum(1 / size for size in range(2, n_points + 1))
