"""Task-local edge reduction for connected components, applied before the shuffle."""

from __future__ import annotations

import numpy as np


def reduce_to_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, linking it to the smallest node in its component."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[roots[is_leaf]], nodes[is_leaf]
