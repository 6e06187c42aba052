import numpy as np
import pyarrow as pa
import pytest

from calltide.llm import plans
from calltide.llm.dimension_scan import DimensionScan, VectorBatch
from calltide.llm.neighbours import VectorIndex
from calltide.session import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_close, collect_sorted_rows

VECTORS_DDL = "vec_id long, embedding array<float>"


def brute_force_neighbours(embeddings, query_ids, k):
    neighbours = []
    for query_id in query_ids:
        scores = (embeddings.astype(float) * embeddings[query_id].astype(float)).sum(
            axis=1
        )
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(nearest, 1)
        ]
    return neighbours


def test_dimension_scan_prunes_most_candidates_early_with_high_recall():
    embeddings = np.random.default_rng(1).normal(size=(3000, 64))
    vectors = VectorBatch.of(
        pa.table({"vec_id": np.arange(3000), "embedding": list(embeddings)}), 64
    )
    expected = brute_force_neighbours(embeddings, range(100), 10)
    thresholds = np.array([score for _, rank, _, score in expected if rank == 10])
    scan = DimensionScan.create(64, miss_chance=0.002, seed=1)
    vectors = scan.rotate(vectors)
    partial_scan = DimensionScan(scan.rotations[:2], scan.shares[:2])
    assert (
        len(partial_scan.survivors(vectors[:100], thresholds, vectors)[0])
        < 0.5 * 100 * 3000
    )
    candidates = set(zip(*scan.survivors(vectors[:100], thresholds, vectors)))
    assert (
        np.mean(
            [(query_id, vec_id) in candidates for query_id, _, vec_id, _ in expected]
        )
        >= 0.99
    )


def test_recall_holds_with_varying_norms_and_duplicate_vectors(spark, tmp_path):
    rng = np.random.default_rng(2)
    embeddings = (
        rng.normal(size=(3000, 32)) * rng.lognormal(0, 0.4, (3000, 1))
    ).astype(np.float32)
    embeddings[::3] = embeddings[0]
    df = with_conflicting_columns(
        create_local_df(spark, list(enumerate(embeddings.tolist())), VECTORS_DDL),
        "score",
        "list_no",
        "rank",
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = collect_sorted_rows(
        plans.find_neighbours(spark, str(tmp_path)),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )
    expected = brute_force_neighbours(embeddings, range(0, 3000, 20), 20)

    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.93 * len(expected)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    exact_scores = [
        embeddings[query_id].astype(float) @ embeddings[vec_id].astype(float)
        for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_scores, rel=1e-12)


def test_search_returns_all_requested_neighbours_with_small_cells_and_few_probes(spark):
    embeddings = np.random.default_rng(3).integers(1, 4, (60, 3)) * np.array([1, -1, 1])
    df = create_local_df(spark, list(enumerate(embeddings.tolist())), VECTORS_DDL)
    neighbours = VectorIndex.build(df).search(
        df.filter("vec_id < 12"), k=70, n_probes=1, cell_rows=5
    )
    assert_close(
        collect_sorted_rows(neighbours),
        brute_force_neighbours(embeddings, range(12), 70),
    )


def test_search_scans_only_probed_lists_when_lists_are_grouped(spark):
    embeddings = np.random.default_rng(4).normal(size=(4000, 8))
    df = create_local_df(spark, list(enumerate(embeddings.tolist())), VECTORS_DDL)
    index = VectorIndex.build(df)
    list_no_by_id = dict(collect_sorted_rows(index.rows, "vec_id", "list_no"))
    neighbours = collect_sorted_rows(
        index.search(df.filter("vec_id < 200"), k=5, n_probes=1), "query_id", "vec_id"
    )
    assert len(neighbours) == 200 * 5 and all(
        list_no_by_id[query_id] == list_no_by_id[vec_id]
        for query_id, vec_id in neighbours
    )


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [3]),
        (2, [-1, -1]),
        (2, [9, 9]),
        (None, [1, 1]),
        *enumerate(invalid_vectors, 3),
    ]
    df = create_local_df(spark, rows, VECTORS_DDL)
    neighbours = VectorIndex.build(df).search(
        df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2)"), k=20
    )
    assert collect_sorted_rows(neighbours) == [(0, 1, 1, 3), (0, 2, 2, -3)]


def test_empty_index_returns_no_rows(spark):
    empty_df = create_local_df(spark, [], VECTORS_DDL)
    assert (
        VectorIndex.build(empty_df)
        .search(create_local_df(spark, [(1, [1, 2, 3])], VECTORS_DDL), k=3)
        .isEmpty()
    )
