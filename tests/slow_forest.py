"""Reference isolation forest that follows the paper, building each tree recursively, one node at a time."""

import math

import numpy as np


def to_feature_matrix(rows, features):
    matrix = np.array([[row[name] for name in features] for row in rows], float)
    return np.nan_to_num(matrix, nan=0, posinf=0, neginf=0)


def expected_depth(size):
    return (
        size - 1
        if size <= 2
        else 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size
    )


def reference_scores(train_points, points, num_trees=100):
    rng = np.random.default_rng(0)
    sample_size = min(256, len(train_points))
    if sample_size == 1:
        return np.full(len(points), 0.5)
    path_lengths = np.zeros(len(points))

    def split_node(sample, point_indices, depth):
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_features):
            path_lengths[point_indices] += depth + expected_depth(len(sample))
            return
        feature = rng.choice(splittable_features)
        split = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        split_node(
            sample[sample[:, feature] <= split],
            point_indices[points[point_indices, feature] <= split],
            depth + 1,
        )
        split_node(
            sample[sample[:, feature] > split],
            point_indices[points[point_indices, feature] > split],
            depth + 1,
        )

    for _ in range(num_trees):
        split_node(
            train_points[rng.choice(len(train_points), sample_size, replace=False)],
            np.arange(len(points)),
            0,
        )
    return 2 ** (-path_lengths / num_trees / expected_depth(sample_size))
