"""Isolation forest anomaly detection, based on Liu, Ting and Zhou, "Isolation Forest" (2008)."""

from dataclasses import dataclass

import numpy as np

ROWS_PER_TREE = 256
DEPTH = 8
_NODES = 1 << (DEPTH + 1)


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest, stored as arrays indexed by ``[tree, node]``.

    Node 1 is the root, and node ``i`` has children 2i and 2i + 1. ``low`` and ``high`` bound the
    range the split was sampled from. ``rest`` is the expected remaining path length at a leaf, and
    -1 at internal nodes.
    """

    feature: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    rest: np.ndarray
    usual_length: float

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1; points isolated in fewer splits score higher.

        A point outside a node's range is isolated there with the probability it would have had as
        a training sample. Without this correction, it would score like the nearest inlier.
        """
        total_length = sum(
            self._path_lengths(tree, points) for tree in range(len(self.rest))
        )
        return 0.5 ** (total_length / (len(self.rest) * self.usual_length))

    def _path_lengths(self, tree: int, points: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(points))
        node = np.ones(len(points), int)
        path_length = np.zeros(len(points))
        reach_prob = np.ones(len(points))
        for _ in range(DEPTH + 1):
            remaining = self.rest[tree][node]
            low = self.low[tree][node]
            high = self.high[tree][node]
            value = points[row_indices, self.feature[tree][node]]
            path_length += reach_prob * np.abs(remaining)
            reach_prob *= (
                (remaining < 0)
                * (high - low)
                / (np.maximum(high, value) - np.minimum(low, value))
            )
            node = 2 * node + (value >= self.split[tree][node])
        return path_length


def fit_isolation_forest(
    points: np.ndarray, num_trees: int, resolution: float, seed: int
) -> IsolationForest:
    """Fit trees on random subsamples of ``points``, weighting split features by their range.

    Every range is padded by ``resolution``, so smaller differences have little effect.
    """
    rng = np.random.default_rng(seed)
    sample_size = min(ROWS_PER_TREE, len(points))
    feature = np.zeros((num_trees, _NODES), int)
    split, low, remaining = np.zeros((3, num_trees, _NODES))
    high = np.ones((num_trees, _NODES))
    for tree in range(num_trees):
        stack = [(1, points[rng.choice(len(points), sample_size, replace=False)])]
        while stack:
            node, samples = stack.pop()
            if len(samples) <= 1 or node >= 1 << DEPTH:
                remaining[tree, node] = _average_path_length(len(samples))
                continue
            lower_bounds = samples.min(axis=0) - resolution
            upper_bounds = samples.max(axis=0) + resolution
            cumulative_widths = np.cumsum(upper_bounds - lower_bounds)
            split_feature = np.searchsorted(
                cumulative_widths, rng.uniform(0, cumulative_widths[-1])
            )
            threshold = rng.uniform(
                lower_bounds[split_feature], upper_bounds[split_feature]
            )
            feature[tree, node], split[tree, node], remaining[tree, node] = (
                split_feature,
                threshold,
                -1,
            )
            low[tree, node], high[tree, node] = (
                lower_bounds[split_feature],
                upper_bounds[split_feature],
            )
            right_mask = samples[:, split_feature] >= threshold
            stack += [
                (2 * node, samples[~right_mask]),
                (2 * node + 1, samples[right_mask]),
            ]
    return IsolationForest(
        feature,
        split,
        low,
        high,
        remaining,
        max(_average_path_length(sample_size), 1.0),
    )


def _average_path_length(num_samples: int) -> float:
    """Return the mean leaf depth of a random binary tree built on ``num_samples`` samples."""
    return sum(2 / i for i in range(2, num_samples + 1))
