"""Approximate nearest neighbour search by inner product, using inverted lists (IVF) and an adaptive dimension scan."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from calltide.config import SEED
from calltide.functions.expressions import derive, named
from calltide.llm.arrays import RaggedArray
from calltide.llm.dimension_scan import (
    DimensionScan,
    Matches,
    VectorBatch,
    merge_top_k,
    tile_slices,
)
from calltide.operators.joins import prepare_lookup
from calltide.session import collect_bounded, materialize, materialize_with_metrics

_MATCHES_DDL = "query_id long, vec_id long, score double"
_BATCH_ROWS = 4096
_SAMPLED_ROWS_PER_LIST = 16
_MAX_CELL_ELEMENTS = 1 << 22
_MIN_BUNDLES = 8


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the ``vec_id`` and ``embedding`` of valid rows, deduplicated by id.

    Drops rows with a null id, and vectors that are null, empty or all zero or contain a null or
    non-finite value. For duplicate ids, the lexicographically smallest vector is kept.
    """
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    rows = vectors.filter(f"vec_id IS NOT NULL AND {is_valid}")
    return rows.groupBy(*named(vec_id="bigint(vec_id)")).agg(
        *named(embedding="min(embedding)")
    )


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index that assigns each valid vector the ``list_no`` of its nearest centroid by cosine similarity."""

    rows: DataFrame
    centroids: np.ndarray
    scan: DimensionScan

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 50_000,
        miss_probability: float = 0.002,
        seed: int = SEED,
    ) -> VectorIndex:
        """Fit centroids on at most ``sample_rows`` vectors, then assign every vector to an inverted list."""
        rows, metrics = materialize_with_metrics(
            filter_valid_vectors(vectors),
            n="count(*)",
            n_dims="nvl(max(size(embedding)), 1)",
        )
        sample = (
            rows.orderBy(xxhash64("vec_id", lit(seed)), "vec_id")
            .limit(sample_rows)
            .toArrow()
        )
        n_lists = math.ceil(
            min(math.sqrt(metrics["n"]) / 2, len(sample) / _SAMPLED_ROWS_PER_LIST)
        )
        centroids = _spherical_k_means(
            VectorBatch.of(sample, metrics["n_dims"]), n_lists
        )
        assigned = _assign_nearest_lists(rows, centroids, 1).selectExpr(
            "vec_id", "embedding", "lists[0] AS list_no"
        )
        return cls(
            materialize(assigned),
            centroids,
            DimensionScan.create(metrics["n_dims"], miss_probability, seed),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        n_probes: int | None = None,
        cell_rows: int | None = None,
    ) -> DataFrame:
        """Return each valid query's approximate top ``k``: ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

        The score is the exact inner product in double precision, with shorter vectors zero-padded.
        Ties are broken by the smaller id, and a query never matches its own id. The result is empty if
        there are no valid queries or candidates. ``n_probes`` defaults to the estimate from ``probes_for``.

        Each query first scans its nearest list. Its ``k``-th best score there becomes the threshold for
        pruning candidates in the other probed lists. Queries that still have fewer than ``k`` matches
        then scan all remaining lists. Each task holds at most about ``cell_rows`` queries and candidates,
        which defaults to the row count equivalent to four million vector elements.
        """
        queries = materialize(filter_valid_vectors(queries))
        n_probes = min(n_probes or self.probes_for(queries, k), len(self.centroids))
        grid = _SearchGrid.of(
            self,
            k,
            cell_rows or math.ceil(_MAX_CELL_ELEMENTS / self.centroids.shape[1]),
        )
        routed = materialize(_assign_nearest_lists(queries, self.centroids, n_probes))
        no_threshold = "double('-inf') AS floor"

        matches = grid.matches(
            routed.selectExpr(
                "vec_id", "embedding", "slice(lists, 1, 1) AS lists", no_threshold
            )
        )
        matches = materialize(_select_top_k(matches, k))
        thresholds = prepare_lookup(
            matches.filter(f"rank = {k}").selectExpr("query_id AS vec_id", "score")
        )
        secondary_probes = routed.join(thresholds, "vec_id", "left").selectExpr(
            "vec_id",
            "embedding",
            f"slice(lists, 2, {n_probes}) AS lists",
            "coalesce(score, double('-inf')) AS floor",
        )
        matches = materialize(
            _select_top_k(matches.drop("rank").union(grid.matches(secondary_probes)), k)
        )

        complete_ids = prepare_lookup(
            matches.filter(f"rank = {k}").selectExpr("query_id AS vec_id")
        )
        incomplete = materialize(routed.join(complete_ids, "vec_id", "left_anti"))
        if incomplete.isEmpty():
            return matches
        remaining_lists = (
            f"array_except(sequence(0, {len(self.centroids) - 1}), lists) AS lists"
        )
        fallback_matches = grid.matches(
            incomplete.selectExpr("vec_id", "embedding", remaining_lists, no_threshold)
        )
        return _select_top_k(matches.drop("rank").union(fallback_matches), k)

    def probes_for(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        sample_queries: int = 256,
    ) -> int:
        """Estimate the number of probes needed to reach ``recall``, using brute-force search for a query sample."""
        sample = (
            filter_valid_vectors(queries)
            .orderBy(xxhash64("vec_id"), "vec_id")
            .limit(sample_queries)
            .toArrow()
        )
        n_dims = self.centroids.shape[1]
        sampled = VectorBatch.of(sample, self.centroids.shape[1])
        probe_ranks = _rank_centroids(sampled, self.centroids).argsort(axis=1) + 1

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                rows = VectorBatch.of(batch, n_dims)
                scores = np.where(
                    sampled.ids[:, None] != rows.ids,
                    sampled.values @ rows.values.T,
                    -np.inf,
                )
                kth = max(0, len(rows) - k)
                query, row = np.nonzero(
                    (scores >= np.partition(scores, kth)[:, [kth]]) & (scores > -np.inf)
                )
                probe_rank = probe_ranks[query, batch["list_no"].to_numpy()[row]]
                yield pa.record_batch(
                    {
                        "query_id": sampled.ids[query],
                        "vec_id": rows.ids[row],
                        "score": scores[query, row],
                        "turn": probe_rank,
                    }
                )

        ground_truth = _select_top_k(
            _limit_duplicate_vectors(self.rows, k).mapInArrow(
                search_exact, f"{_MATCHES_DDL}, turn long"
            ),
            k,
        )
        return ground_truth.selectExpr(
            f"coalesce(ceil(percentile(turn, {recall})), 1)"
        ).first()[0]


@dataclass(frozen=True)
class _SearchGrid:
    """Groups inverted lists into size-bounded bundles and scans each bundle against blocks of queries.

    Small lists share a bundle, so a query is shuffled once per bundle regardless of how many of its
    lists it probes. A list that is too large for one task gets its own bundle and is split into shards.
    """

    rows: DataFrame
    bundle_of_list: list[int]
    n_shards: list[int]
    scan: DimensionScan
    k: int
    cell_rows: int

    @classmethod
    def of(cls, index: VectorIndex, k: int, cell_rows: int) -> _SearchGrid:
        rows = materialize(_limit_duplicate_vectors(index.rows, k))
        counts = collect_bounded(
            rows.groupBy("list_no").count(), len(index.centroids), "lists"
        )
        sizes = np.bincount(
            counts["list_no"].to_numpy(),
            counts["count"].to_numpy(),
            len(index.centroids),
        )
        capacity = min(cell_rows, sizes.sum() / _MIN_BUNDLES)
        bundle_of_list = []
        bundle_sizes = []
        for size in sizes:
            if not bundle_sizes or bundle_sizes[-1] + size > capacity:
                bundle_sizes.append(0)
            bundle_sizes[-1] += size
            bundle_of_list.append(len(bundle_sizes) - 1)
        n_shards = [
            max(1, math.ceil(bundle_size / cell_rows)) for bundle_size in bundle_sizes
        ]
        return cls(rows, bundle_of_list, n_shards, index.scan, k, cell_rows)

    def matches(self, probes: DataFrame) -> DataFrame:
        """Return the top matches per cell for probes with ``vec_id``, ``embedding``, ``lists`` and ``floor``."""
        scan, k = self.scan, self.k
        bundle_lookup, n_shards = (
            f"array({', '.join(map(str, values))})"
            for values in (self.bundle_of_list, self.n_shards)
        )
        probes = derive(
            probes,
            bundle=f"explode(array_distinct(transform(lists, n -> {bundle_lookup}[n])))",
        )
        n_blocks = prepare_lookup(
            probes.groupBy("bundle").agg(
                *named(n_blocks=f"ceil(count(*) / {self.cell_rows})")
            )
        )
        query_df = probes.join(n_blocks, "bundle").selectExpr(
            "bundle AS cell_bundle",
            f"explode(sequence(0L, {n_shards}[bundle] - 1)) AS cell_shard",
            "pmod(xxhash64(vec_id), n_blocks) AS cell_block",
            "vec_id",
            "embedding",
            f"filter(lists, n -> {bundle_lookup}[n] = bundle) AS lists",
            "floor",
        )
        candidate_df = derive(self.rows, bundle=f"{bundle_lookup}[list_no]").join(
            n_blocks, "bundle"
        )
        candidate_df = candidate_df.selectExpr(
            "bundle AS cell_bundle",
            f"pmod(xxhash64(vec_id), {n_shards}[bundle]) AS cell_shard",
            "explode(sequence(0, n_blocks - 1)) AS cell_block",
            "vec_id",
            "embedding",
            "list_no",
        )
        cell_keys = ["cell_bundle", "cell_shard", "cell_block"]
        cells = query_df.groupBy(*cell_keys).cogroup(candidate_df.groupBy(*cell_keys))
        return cells.applyInArrow(
            lambda queries, candidates: _scan_cell(queries, candidates, scan, k),
            _MATCHES_DDL,
        )


def _scan_cell(
    query_table: pa.Table, candidate_table: pa.Table, scan: DimensionScan, k: int
) -> pa.Table:
    """Scan each list for the queries that probe it, raising the pruning thresholds after each list."""
    n_dims = len(scan.rotations[0])
    candidate_table = candidate_table.sort_by(
        [("list_no", "ascending"), ("vec_id", "ascending")]
    )
    queries = scan.rotate(VectorBatch.of(query_table, n_dims))
    probed_lists = RaggedArray.of(query_table["lists"].combine_chunks())
    top_k = Matches()
    thresholds = query_table["floor"].to_numpy().copy()
    query_idx = probed_lists.owners
    for list_no, start, size in zip(
        *np.unique(
            candidate_table["list_no"].to_numpy(), return_index=True, return_counts=True
        )
    ):
        candidates = scan.rotate(
            VectorBatch.of(candidate_table.slice(start, size), n_dims)
        )
        query_rows, partial_results = query_idx[probed_lists.values == list_no], [top_k]
        for rows in (query_rows[tile] for tile in tile_slices(len(query_rows))):
            matches = scan.nearest(queries[rows], thresholds[rows], candidates, k)
            partial_results.append(matches._replace(rows=rows[matches.rows]))
        top_k = merge_top_k(partial_results, k, thresholds)
    return pa.table(
        {
            "query_id": queries.ids[top_k.rows],
            "vec_id": top_k.ids,
            "score": top_k.scores,
        }
    )


def _limit_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector. Duplicates tie, so no other id can appear in a result."""
    numbered = derive(
        rows, copy_no="row_number() OVER (PARTITION BY embedding ORDER BY vec_id)"
    )
    return numbered.filter(f"copy_no <= {k + 1}").drop("copy_no")


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return matches.selectExpr("query_id", rank, *matches.columns[1:]).filter(
        f"rank <= {k}"
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + _BATCH_ROWS]
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
    )


def _rank_centroids(vectors: VectorBatch, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(-(vectors.directions @ centroids.T), axis=1, kind="stable")


def _assign_nearest_lists(
    rows: DataFrame, centroids: np.ndarray, n_lists: int
) -> DataFrame:
    """Add a ``lists`` column with the indices of the ``n_lists`` nearest centroids, nearest first."""

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            nearest = _rank_centroids(
                VectorBatch.of(batch, centroids.shape[1]), centroids
            )[:, :n_lists]
            yield batch.append_column(
                "lists", pa.array(list(nearest), pa.list_(pa.int32()))
            )

    return rows.mapInArrow(
        assign_lists, rows.selectExpr("*", "CAST(NULL AS ARRAY<INT>) AS lists").schema
    )


def _spherical_k_means(
    sample: VectorBatch, n_lists: int, n_iterations: int = 10
) -> np.ndarray:
    """Fit unit-norm centroids, initialized from the sample's first rows. An empty sample yields one zero centroid."""
    if not len(sample):
        return np.zeros((1, sample.values.shape[1]))
    centroids = np.unique(sample.directions[:n_lists], axis=0).astype(np.float64)
    for _ in range(n_iterations):
        sums = 1e-6 * centroids
        for rows in tile_slices(len(sample)):
            np.add.at(
                sums,
                (sample.directions[rows] @ centroids.T).argmax(axis=1),
                sample.directions[rows],
            )
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids
