"""Array-based isolation forest, with NumPy training and scoring routines that run on executors.

Based on Liu, Ting and Zhou, "Isolation Forest" (2008). Each tree is stored in level order as a complete binary
tree, so the children of node i are nodes 2i and 2i + 1 of the next level. A node without a split routes every
row left. All rows therefore take the same number of steps, which allows traversal to be vectorized over a batch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_ARRAYS = ("split_features", "split_values", "path_lengths")
# Score rows in blocks small enough for the working arrays to fit in the CPU cache.
_BLOCK_ROWS = 8192


def average_path_length(size: np.ndarray | int) -> np.ndarray:
    """Return the expected depth at which a random tree isolates one of ``size`` rows."""
    n = np.maximum(size, 2)
    general_case = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.select([np.less(size, 2), np.equal(size, 2)], [0.0, 1.0], general_case)


@dataclass(frozen=True)
class Forest:
    """A trained isolation forest, stored as the internal node splits and leaf path lengths of each tree."""

    sample_size: int
    split_features: np.ndarray
    split_values: np.ndarray
    path_lengths: np.ndarray

    SCHEMA = (
        "sample_size bigint, split_features array<array<bigint>>, "
        "split_values array<array<double>>, path_lengths array<array<double>>"
    )

    @classmethod
    def grow(
        cls, data: np.ndarray, num_trees: int, sample_size: int, seed: int
    ) -> Forest:
        """Train all trees together, level by level, each on its own random subsample of ``data``."""
        rng = np.random.default_rng(seed)
        size = min(sample_size, len(data))
        points = data[
            np.concatenate(
                [rng.choice(len(data), size, replace=False) for _ in range(num_trees)]
            )
        ]
        node_ids = np.repeat(np.arange(num_trees), size)
        depths = np.zeros(num_trees)
        features = [np.empty((num_trees, 0), np.int64)]
        thresholds = [np.empty((num_trees, 0))]
        for _ in range(math.ceil(math.log2(size))):
            feature, threshold = _sample_splits(points, node_ids, len(depths), rng)
            goes_right = (
                points[np.arange(len(points)), feature[node_ids]] > threshold[node_ids]
            )
            node_ids = 2 * node_ids + goes_right
            depths = np.repeat(depths + np.isfinite(threshold), 2)
            features.append(feature.reshape(num_trees, -1))
            thresholds.append(threshold.reshape(num_trees, -1))
        lengths = depths + average_path_length(
            np.bincount(node_ids, minlength=len(depths))
        )
        return cls(
            size,
            np.hstack(features),
            np.hstack(thresholds),
            lengths.reshape(num_trees, -1),
        )

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return the anomaly score of each row, in (0, 1]. Shorter paths give higher scores."""
        if self.sample_size < 2:
            return np.full(len(points), 0.5)
        blocks = np.array_split(points, 1 + len(points) // _BLOCK_ROWS)
        mean_lengths = np.concatenate(
            [self._mean_path_lengths(block) for block in blocks]
        )
        return np.exp2(-mean_lengths / average_path_length(self.sample_size))

    def _mean_path_lengths(self, points: np.ndarray) -> np.ndarray:
        flat_points = np.ascontiguousarray(points).ravel()
        row_offsets = np.arange(len(points)) * points.shape[1]
        total = np.zeros(len(points))
        for features, thresholds, lengths in zip(
            self.split_features, self.split_values, self.path_lengths
        ):
            node = np.zeros(len(points), np.intp)
            for depth in range(len(thresholds).bit_length()):
                level = slice(2**depth - 1, None)
                goes_right = _take_clipped(
                    flat_points, row_offsets + _take_clipped(features[level], node)
                ) > _take_clipped(thresholds[level], node)
                node += node
                node += goes_right
            total += _take_clipped(lengths, node)
        return total / len(self.path_lengths)

    def to_row(self) -> dict[str, list]:
        """Serialize the forest as the columns of a single-row table matching ``SCHEMA``."""
        return {"sample_size": [self.sample_size]} | {
            name: [list(getattr(self, name))] for name in _ARRAYS
        }

    @classmethod
    def from_row(cls, table: pa.Table) -> Forest:
        nested_arrays = [table[name][0].values for name in _ARRAYS]
        arrays = [
            trees.flatten().to_numpy().reshape(len(trees), -1)
            for trees in nested_arrays
        ]
        return cls(table["sample_size"][0].as_py(), *arrays)


def _take_clipped(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return ``values[positions]`` for indices known to be in range. Clipping is twice as fast as bounds checking."""
    return values.take(positions, mode="clip")


def _sample_splits(
    points: np.ndarray, node_ids: np.ndarray, num_nodes: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a non-constant feature and a uniform threshold in its range per node (infinity if all are constant)."""
    shape = (points.shape[1], num_nodes)
    lows = np.full(shape, np.inf)
    highs = np.full(shape, -np.inf)
    for feature_values, low, high in zip(points.T, lows, highs):
        np.minimum.at(low, node_ids, feature_values)
        np.maximum.at(high, node_ids, feature_values)
    is_splittable = lows < highs
    feature = np.where(is_splittable, rng.random(shape), -1.0).argmax(axis=0)
    split_nodes = np.flatnonzero(is_splittable.any(axis=0))
    low = lows[feature[split_nodes], split_nodes]
    high = highs[feature[split_nodes], split_nodes]
    fraction = rng.random(len(split_nodes))
    threshold = np.full(num_nodes, np.inf)
    # Rounding must not push the threshold up to the maximum value, or the right child would be empty.
    threshold[split_nodes] = np.clip(
        low * (1 - fraction) + high * fraction, low, np.nextafter(high, low)
    )
    return feature, threshold
