"""Isolation forest anomaly detection: points isolated by few random splits are anomalous."""

from __future__ import annotations

import math

import numpy as np

# Number of points scored against all trees in one vectorized batch.
_POINT_BATCH_SIZE = 64


class IsolationForest:
    """An ensemble of ``n_trees`` random trees, each built on its own sample of ``sample_size`` points.

    Trees use a binary heap layout, with the children of node ``n`` at ``2n`` and ``2n + 1``.
    """

    def __init__(
        self,
        points: np.ndarray,
        n_trees: int = 200,
        sample_size: int = 256,
        seed: int = 0,
    ):
        rng = np.random.default_rng(seed)
        self._sample_size = min(sample_size, len(points))
        self._depth = math.ceil(math.log2(max(self._sample_size, 2)))
        shape = (n_trees, 2 ** (self._depth + 1))
        self._features = np.zeros(shape, np.int64)
        self._splits = np.full(shape, np.inf)
        self._lows = np.full(shape, -np.inf)
        self._highs = np.full(shape, np.inf)
        self._lengths = np.zeros(shape)
        for tree in range(n_trees):
            self._grow(
                tree,
                1,
                points[rng.choice(len(points), self._sample_size, replace=False)],
                rng,
            )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less for inliers, near 1 for points with short paths.

        A point may lie outside a node's training range. Had it been in the sample, the split could have
        fallen in the gap and isolated it, so the rest of its path is weighted by the remaining probability.
        """
        batches = np.split(
            points, range(_POINT_BATCH_SIZE, len(points), _POINT_BATCH_SIZE)
        )
        mean_lengths = np.concatenate(
            [self._path_lengths(batch).mean(axis=1) for batch in batches]
        )
        return 2 ** (-mean_lengths / max(_average_path_length(self._sample_size), 1))

    def _path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return the expected path length of each point in each tree."""
        tree_ids = np.arange(len(self._splits))
        shape = (len(points), len(self._splits))
        nodes = np.ones(shape, np.int64)
        reach_prob = np.ones(shape)
        total = np.zeros(shape)
        for _ in range(self._depth):
            idx = tree_ids, nodes
            total += reach_prob * self._lengths[idx]
            values = np.take_along_axis(points, self._features[idx], 1)
            low = self._lows[idx]
            high = self._highs[idx]
            gap = np.maximum(np.maximum(low - values, values - high), 0)
            reach_prob *= 1 - gap / (gap + high - low)
            nodes = 2 * nodes + (values > self._splits[idx])
        return total + reach_prob * self._lengths[tree_ids, nodes]

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        splittable_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if node >= 2 ** self._depth or not len(splittable_features):
            self._lengths[tree, node] = _average_path_length(len(points))
            return
        feature = rng.choice(splittable_features)
        values = points[:, feature]
        split = rng.uniform(values.min(), values.max())
        (
            self._features[tree, node],
            self._splits[tree, node],
            self._lengths[tree, node],
        ) = (feature, split, 1)
        self._lows[tree, node], self._highs[tree, node] = values.min(), values.max()
        self._grow(tree, 2 * node, points[values <= split], rng)
        self._grow(tree, 2 * node + 1, points[values > split], rng)


def _average_path_length(n_points: int) -> float:
    """Return the expected number of further random splits needed to isolate one of ``n_points`` points."""
    return sum(2 / count for count in range(2, n_points + 1))
