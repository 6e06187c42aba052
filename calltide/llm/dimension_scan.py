"""Nearest-neighbour scan that compares vectors one block of dimensions at a time and prunes candidates early.

After a random rotation, the fraction of a squared distance in the first ``d`` of ``D`` dimensions
follows a Beta(d/2, (D-d)/2) distribution. A partial distance that implies an improbably large fraction
rejects the hypothesis that the candidate is near (Gao and Long, "High-Dimensional Approximate Nearest
Neighbor Search: with Reliable and Efficient Distance Comparison Operations", 2023).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from calltide.llm.arrays import RaggedArray, positions_in_row, slice_by_budget

_N_BLOCKS = 4
_TILE_ROWS = 512
# Below this fraction of unpruned pairs, gathering them is cheaper than a dense matrix multiplication.
_SPARSE_FRACTION = 0.02
_ROUNDING_TOLERANCE = 1e-4
_MAX_BATCH_ELEMENTS = 1 << 20


@dataclass(frozen=True)
class VectorBatch:
    """A batch of vectors with their ids, float64 values, norms and unit directions."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, n_dims: int) -> VectorBatch:
        """Read ``vec_id`` and ``embedding``, zero-padding or truncating each embedding to ``n_dims``."""
        rows = pa.table(rows)
        embeddings = RaggedArray.of(rows["embedding"].combine_chunks())
        values = np.zeros((len(rows), n_dims))
        values[np.arange(n_dims) < embeddings.sizes[:, None]] = embeddings.values[
            positions_in_row(embeddings.sizes) < n_dims
        ]
        max_abs = np.abs(values).max(axis=1, initial=np.finfo(float).tiny)
        norms = max_abs * np.linalg.norm(values / max_abs[:, None], axis=1).clip(1)
        return cls(
            rows["vec_id"].to_numpy(),
            values,
            norms,
            (values / norms[:, None]).astype(np.float32),
        )

    def __len__(self) -> int:
        return len(self.ids)


@dataclass(frozen=True)
class RotatedVectors:
    """Vectors whose unit directions have been rotated and split into column ``blocks``."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    blocks: list[np.ndarray]

    def __getitem__(self, rows: slice | np.ndarray) -> RotatedVectors:
        return RotatedVectors(
            self.ids[rows],
            self.values[rows],
            self.norms[rows],
            [block[rows] for block in self.blocks],
        )


def tile_slices(n_rows: int) -> list[slice]:
    """Split rows into tiles small enough for pairwise matrix multiplication."""
    return [slice(start, start + _TILE_ROWS) for start in range(0, n_rows, _TILE_ROWS)]


class Matches(NamedTuple):
    """Scored pairs of query row index and candidate id."""

    rows: np.ndarray = np.zeros(0, np.intp)
    ids: np.ndarray = np.zeros(0, np.int64)
    scores: np.ndarray = np.zeros(0)


def merge_top_k(
    partial_matches: Sequence[Matches], k: int, min_scores: np.ndarray
) -> Matches:
    """Return each query's top ``k`` matches, raising ``min_scores`` in place to the k-th score where there is one."""
    merged = Matches(*map(np.concatenate, zip(*partial_matches)))
    order = np.lexsort([merged.ids, -merged.scores, merged.rows])
    ranks = positions_in_row(np.bincount(merged.rows))
    min_scores[merged.rows[order[ranks == k - 1]]] = merged.scores[
        order[ranks == k - 1]
    ]
    return Matches(*(column[order[ranks < k]] for column in merged))


@dataclass(frozen=True)
class DimensionScan:
    """The column blocks of a random rotation, with a pruning threshold per block as a fraction of squared distance."""

    rotations: list[np.ndarray]
    shares: list[float]

    @classmethod
    def create(cls, n_dims: int, miss_chance: float, seed: int) -> DimensionScan:
        """Create a scan in which each test prunes a true neighbour with probability at most ``miss_chance``."""
        rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(n_dims, n_dims))
        )[0].astype(np.float32)
        block_bounds = np.unique(np.linspace(0, n_dims, _N_BLOCKS + 1).astype(int))
        max_fractions = [
            _beta_quantile(n_scanned / 2, (n_dims - n_scanned) / 2, 1 - miss_chance)
            for n_scanned in block_bounds[1:-1]
        ]
        return cls(
            [rotation[:, start:stop].copy() for start, stop in pairwise(block_bounds)],
            [*max_fractions, 1.0],
        )

    def rotate(self, vectors: VectorBatch) -> RotatedVectors:
        """Apply the rotation to ``vectors``. The result can be reused across scans."""
        blocks = [vectors.directions @ rotation for rotation in self.rotations]
        return RotatedVectors(vectors.ids, vectors.values, vectors.norms, blocks)

    def nearest(
        self,
        queries: RotatedVectors,
        min_scores: np.ndarray,
        candidates: RotatedVectors,
        k: int,
    ) -> Matches:
        """Return each query's top ``k`` candidates with an exact inner product of at least its minimum score, excluding itself."""
        top_k, min_scores = Matches(), min_scores.copy()
        for tile in (candidates[rows] for rows in tile_slices(len(candidates.ids))):
            rows, columns = self.survivors(queries, min_scores, tile)
            scores = np.empty(len(rows))
            for batch in slice_by_budget(
                np.full(len(rows), tile.values.shape[1]), _MAX_BATCH_ELEMENTS
            ):
                scores[batch] = (
                    queries.values[rows[batch]] * tile.values[columns[batch]]
                ).sum(axis=1)
            tile_matches = Matches(
                *(
                    column[scores >= min_scores[rows]]
                    for column in (rows, tile.ids[columns], scores)
                )
            )
            top_k = merge_top_k([top_k, tile_matches], k, min_scores)
        return top_k

    def survivors(
        self,
        queries: RotatedVectors,
        min_scores: np.ndarray,
        candidates: RotatedVectors,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate row indices of the pairs that pass every pruning test.

        An inner product reaches the minimum score if the two unit directions lie within a radius determined by the norms.
        """
        min_cosines = ((min_scores / queries.norms)[:, None] / candidates.norms).clip(
            -1e9, 1e9
        )
        sq_radii = (2 + _ROUNDING_TOLERANCE - 2 * min_cosines).astype(np.float32)
        is_active = queries.ids[:, None] != candidates.ids
        sq_distances = np.zeros_like(sq_radii)
        for left, right, max_fraction in zip(
            queries.blocks, candidates.blocks, self.shares
        ):
            if np.count_nonzero(is_active) > _SPARSE_FRACTION * is_active.size:
                sq_distances += (
                    (left**2).sum(axis=1)[:, None]
                    + (right**2).sum(axis=1)
                    - 2 * left @ right.T
                )
                is_active &= sq_distances <= max_fraction * sq_radii
            else:
                pairs = np.nonzero(is_active)
                sq_distances[pairs] += ((left[pairs[0]] - right[pairs[1]]) ** 2).sum(
                    axis=1
                )
                is_active[pairs] = sq_distances[pairs] <= max_fraction * sq_radii[pairs]
        return np.nonzero(is_active)


def _beta_quantile(a: float, b: float, level: float, n_steps: int = 10_000) -> float:
    """Compute a Beta(a, b) quantile by numerical integration, substituting ``x = sin(angle)**2`` to avoid singularities."""
    angles = (np.arange(n_steps) + 0.5) * np.pi / 2 / n_steps
    log_density = (2 * a - 1) * np.log(np.sin(angles)) + (2 * b - 1) * np.log(
        np.cos(angles)
    )
    cumulative_mass = np.exp(log_density - log_density.max()).cumsum()
    return float(
        np.sin(
            (np.searchsorted(cumulative_mass, level * cumulative_mass[-1]) + 1)
            * np.pi
            / 2
            / n_steps
        )
        ** 2
    )
