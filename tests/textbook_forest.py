"""Recursive, single-machine reference implementation of the published Isolation Forest algorithm."""

import math

import numpy as np
import pandas as pd

from calltide.config import METRICS


def typical_path(n):
    return n - 1 if n <= 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def build_feature_matrix(rows):
    pdf = pd.DataFrame(rows).set_index("call_id")
    numeric = pdf[list(METRICS)].astype(float)
    one_hot = pd.get_dummies(
        pdf["app_tag"].fillna(pdf["app_tag"].mode()[0]), "app_tag", "=", dtype=float
    )
    return numeric.fillna(numeric.median()).join(one_hot)


def reference_isolation_scores(points, n_trees=400):
    """Compute anomaly scores using the published recursive Isolation Forest algorithm."""
    rng = np.random.default_rng(0)
    path_lengths = np.zeros(len(points))
    sample_size = min(256, len(points))

    def grow_tree(sample, indices, depth):
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_features):
            path_lengths[indices] += depth + typical_path(len(sample))
            return
        feature = rng.choice(splittable_features)
        split = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for op in (np.less_equal, np.greater):
            grow_tree(
                sample[op(sample[:, feature], split)],
                indices[op(points[indices, feature], split)],
                depth + 1,
            )

    for _ in range(n_trees):
        grow_tree(
            rng.choice(points, sample_size, replace=False), np.arange(len(points)), 0
        )
    return 2 ** (-path_lengths / n_trees / typical_path(sample_size))
