"""Vectorized training and scoring of isolation trees, for one partition of trees or calls.

Follows Liu, Ting and Zhou, "Isolation Forest", ICDM 2008. Trees are stored as tables of nodes:
the root is node 1, and node ``k`` routes values ``<= split_at`` to ``2k`` and the rest to ``2k + 1``.
A feature is either a numeric column name or ``column=value`` for a one-hot category indicator.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

LEAF = "leaf"
EULER_GAMMA = 0.5772156649
TRAVERSAL_BATCH_ROWS = 256


def average_path_length(n_rows: np.ndarray) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``n_rows`` points."""
    n = np.maximum(n_rows, 2).astype(float)
    return np.where(
        n_rows > 2, 2 * (np.log(n - 1) + EULER_GAMMA) - 2 * (n - 1) / n, n_rows - 1.0
    )


def get_feature_values(rows: pa.Table, feature: str, fill_value: float) -> np.ndarray:
    """Return a feature's value for each row, imputing nulls and NaNs with ``fill_value``."""
    column, is_indicator, category = feature.partition("=")
    values = pc.equal(rows[column], category) if is_indicator else rows[column]
    values = values.cast(pa.float64()).to_numpy()
    return np.where(np.isnan(values), fill_value, values)


def grow_trees(
    samples: pa.Table, features: Sequence[str], rng: np.random.Generator
) -> pa.Table:
    """Grow one tree per ``tree_no``, all together and level by level. ``samples`` must have no missing values."""
    samples = samples.sort_by([("tree_no", "ascending"), ("call_id", "ascending")])
    points = np.column_stack(
        [get_feature_values(samples, feature, 0.0) for feature in features]
    )
    tree_ids = samples["tree_no"].to_numpy()
    call_ids = samples["call_id"].to_numpy()
    max_depth = int(np.ceil(np.log2(np.count_nonzero(tree_ids == tree_ids[0]))))
    feature_names = pa.array([*features, LEAF])

    rows = np.arange(len(points))
    node_ids = np.ones(len(points), np.int32)
    levels = []
    while len(rows):
        order = np.lexsort((node_ids, tree_ids[rows]))
        rows, node_ids = rows[order], node_ids[order]
        starts = np.flatnonzero(
            np.diff(node_ids, prepend=0) | np.diff(tree_ids[rows], prepend=-1)
        )
        sizes = np.diff(starts, append=len(rows))
        low, high = np.minimum.reduceat(points[rows], starts), np.maximum.reduceat(
            points[rows], starts
        )

        is_splittable = (low < high) & (len(levels) < max_depth)
        is_leaf = ~is_splittable.any(axis=1)
        split_feature = np.where(
            is_splittable, rng.random(is_splittable.shape), -1
        ).argmax(axis=1)
        low, high = (
            bound[np.arange(len(starts)), split_feature] for bound in (low, high)
        )
        split_at = np.minimum(rng.uniform(low, high), np.nextafter(high, low))

        in_leaf = np.repeat(is_leaf, sizes)
        level = {
            "tree_no": tree_ids[rows[starts]],
            "node_no": node_ids[starts],
            "feature": feature_names.take(
                np.where(is_leaf, len(features), split_feature)
            ),
            "split_at": np.where(is_leaf, 0.0, split_at),
            "node_rows": sizes.astype(np.int32),
            "call_ids": pa.ListArray.from_arrays(
                np.append(0, np.cumsum(sizes * is_leaf)), call_ids[rows[in_leaf]]
            ),
        }
        levels.append(pa.table(level))
        goes_right = points[rows, np.repeat(split_feature, sizes)] > np.repeat(
            split_at, sizes
        )
        rows = rows[~in_leaf]
        node_ids = (2 * node_ids + goes_right)[~in_leaf]
    return pa.concat_tables(levels)


class FlattenedForest:
    """A forest stored in flat arrays for vectorized traversal of all trees by many rows at once."""

    def __init__(self, nodes: pa.Table) -> None:
        nodes_pdf = nodes.to_pandas().sort_values(
            ["tree_no", "node_no"], ignore_index=True
        )
        is_internal = (nodes_pdf["feature"] != LEAF).to_numpy()
        node_no = nodes_pdf["node_no"].to_numpy(np.int64)
        depth = np.log2(node_no).astype(int)

        self.node_no = node_no
        self.roots = np.flatnonzero(node_no == 1)
        self.max_depth = int(depth.max())
        self.path_length = depth + average_path_length(
            nodes_pdf["node_rows"].to_numpy()
        )
        self.typical_path = float(self.path_length[self.roots[0]])

        # In this sort order, a right child directly follows its left sibling. Leaves point to themselves.
        node_index = pd.MultiIndex.from_arrays([nodes_pdf["tree_no"], node_no])
        left_child = node_index.get_indexer(
            pd.MultiIndex.from_arrays([nodes_pdf["tree_no"], 2 * node_no])
        )
        self.left_child = np.where(is_internal, left_child, np.arange(len(nodes_pdf)))
        self.split_at = np.where(is_internal, nodes_pdf["split_at"], np.inf)

        input_groups = nodes_pdf[is_internal].groupby(["feature", "fill_value"])
        self.inputs = list(input_groups.size().index)
        self.input_of = (
            input_groups.ngroup()
            .reindex(nodes_pdf.index, fill_value=0)
            .to_numpy(np.intp)
        )

    def mean_path(self, rows: pa.Table) -> np.ndarray:
        """Return each row's path length, averaged over all trees."""
        return np.concatenate(
            [self.path_length.take(leaves).mean(axis=1) for leaves in self._walk(rows)]
        )

    def leaves(self, rows: pa.Table) -> np.ndarray:
        """Return the ``node_no`` of the leaf each row reaches in each tree, with trees ordered by ``tree_no``."""
        return np.concatenate(
            [self.node_no.take(leaves) for leaves in self._walk(rows)]
        )

    def _walk(self, rows: pa.Table) -> Iterator[np.ndarray]:
        points = np.zeros((len(rows), max(len(self.inputs), 1)))
        for index, (feature, fill_value) in enumerate(self.inputs):
            points[:, index] = get_feature_values(rows, feature, fill_value)
        for batch in np.array_split(points, len(rows) // TRAVERSAL_BATCH_ROWS + 1):
            row_starts = np.arange(0, batch.size, batch.shape[1])[:, None]
            nodes = np.tile(self.roots, (len(batch), 1))
            for _ in range(self.max_depth):
                goes_right = _take_unchecked(
                    batch, row_starts + _take_unchecked(self.input_of, nodes)
                ) > _take_unchecked(self.split_at, nodes)
                nodes = _take_unchecked(self.left_child, nodes) + goes_right
            yield nodes


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values.flat[indices]`` for indices known to be in range. Bounds checking would double the cost."""
    return values.take(indices, mode="clip")
