import math
import random

import numpy as np
import pandas as pd
import pytest

from calltide.config import METRICS
from calltide.operators import topic_detectors
from calltide.operators.detector import Detector, FeaturePreprocessor
from calltide.operators.forest import (
    NODES_DDL,
    IsolationForest,
    ForestSpec,
    draw_samples,
)
from calltide.session import create_local_df
from calltide.sources.catalog import read_table, write_table
from tests.support import assert_close, make_df, collect_sorted_rows
from tests.textbook_forest import (
    build_feature_matrix,
    reference_isolation_scores,
    typical_path,
)

FEATURES_DDL = (
    "call_id bigint, app_tag string, nps int, ncr int,"
    " average_score double, first_chunk_score double, last_chunk_score double"
)


def make_normal_calls(count, tags=("Claim", "Claim", "Quote", "a=b", None), first_id=0):
    rng = random.Random(count)
    return [
        {
            "call_id": first_id + i,
            "app_tag": rng.choice(tags),
            "nps": rng.choice([7, 8, 9, None]),
            "ncr": 8,
        }
        | {score_col: rng.gauss(0.8, 0.02) for score_col in METRICS[2:]}
        for i in range(count)
    ]


def test_tree_samples_are_uniform_and_independent(spark):
    n_calls = 40_000
    calls = spark.range(n_calls).selectExpr("id AS call_id", f"{n_calls} AS population")
    samples = draw_samples(calls, ForestSpec()).toPandas()

    assert samples.groupby("tree_no")["call_id"].nunique().to_dict() == dict.fromkeys(
        range(100), 256
    )
    assert np.histogram(samples["call_id"], 10, (0, n_calls))[0] == pytest.approx(
        2560, rel=0.1
    )
    assert samples["call_id"].nunique() == pytest.approx(
        n_calls * (1 - (1 - 256 / n_calls) ** 100), rel=0.02
    )


@pytest.mark.parametrize("n_calls", [2, 40, 1500])
def test_tree_nodes_satisfy_split_and_depth_invariants(spark, n_calls):
    rows = make_normal_calls(n_calls)
    calls = make_df(spark, FEATURES_DDL, rows)
    features = build_feature_matrix(rows)
    nodes_df = FeaturePreprocessor.fit(calls, n_calls).grow_forest(
        calls, n_calls, ForestSpec(n_trees=25)
    )
    nodes = {(node.tree_no, node.node_no): node for node in nodes_df.collect()}
    max_depth = math.ceil(math.log2(min(n_calls, 256)))

    def validate_subtree(tree_no, node_no):
        node = nodes.pop((tree_no, node_no))
        depth = node_no.bit_length() - 1
        if node.feature == "leaf":
            call_ids = node.call_ids
            assert call_ids == sorted(call_ids) and node.split_at == 0
            assert (
                depth == max_depth or len(features.loc[call_ids].drop_duplicates()) == 1
            )
        else:
            left = validate_subtree(tree_no, 2 * node_no)
            right = validate_subtree(tree_no, 2 * node_no + 1)
            assert (
                features[node.feature][left].max()
                <= node.split_at
                < features[node.feature][right].min()
            )
            assert depth < max_depth and not node.call_ids
            call_ids = left + right
        assert node.node_rows == len(set(call_ids))
        return call_ids

    assert {len(validate_subtree(tree_no, 1)) for tree_no in range(25)} == {
        min(n_calls, 256)
    }
    assert not nodes


def test_scores_match_reference_implementation(spark):
    rows = make_normal_calls(600)
    calls = make_df(spark, FEATURES_DDL, rows)
    scores = (
        Detector.fit(calls)
        .flag(calls)
        .toPandas()
        .sort_values("call_id")["isolation_score"]
        .to_numpy()
    )
    expected = reference_isolation_scores(build_feature_matrix(rows).to_numpy())
    assert np.abs(scores - expected).mean() < 0.015
    assert np.corrcoef(scores, expected)[0, 1] > 0.9


def test_injected_outliers_are_flagged_regardless_of_partitioning(spark, any_size):
    rng = random.Random(5)
    outliers = [
        {"call_id": -i, "app_tag": f"Rare {i}", "nps": 10 + i, "ncr": -i}
        | {score_col: rng.random() / 2 for score_col in METRICS[2:]}
        for i in range(1, 11)
    ]
    calls = make_df(spark, FEATURES_DDL, make_normal_calls(990) + outliers)
    flagged = Detector.fit(calls).flag(calls)
    assert collect_sorted_rows(
        flagged.where("prediction = -1 AND anomaly_score < 0"), "call_id"
    ) == [(i,) for i in range(-10, 0)]
    assert collect_sorted_rows(
        Detector.fit(calls.repartition(3, "nps")).flag(calls)
    ) == collect_sorted_rows(flagged)


def test_identical_calls_are_not_flagged_and_fit_requires_two_calls(spark):
    calls = make_df(spark, FEATURES_DDL, [{"call_id": i, "nps": 5} for i in range(20)])
    assert set(
        collect_sorted_rows(
            Detector.fit(calls).flag(calls), "isolation_score", "anomaly_flag"
        )
    ) == {(0.5, 0)}
    with pytest.raises(ValueError, match="two calls"):
        Detector.fit(calls.where("call_id = 0"))


def test_reloaded_detector_imputes_nulls_with_training_values(spark, schema):
    detector = Detector.fit(make_df(spark, FEATURES_DDL, make_normal_calls(300)))
    loaded = Detector.from_frame(
        read_table(
            spark, write_table(detector.to_frame(spark), "detector", schema).table
        )
    )
    assert (loaded.threshold, loaded.preparation) == (
        detector.threshold,
        detector.preparation,
    )

    imputed = {
        feature.name: feature.median for feature in loaded.preparation.numeric
    } | {"nps": 8, "ncr": 8}
    unseen = make_df(
        spark,
        FEATURES_DDL,
        [{"call_id": 1}, {"call_id": 2, "app_tag": "Claim", **imputed}],
    )
    scores = collect_sorted_rows(loaded.flag(unseen), "isolation_score")
    assert scores[0] == scores[1] and scores == collect_sorted_rows(
        detector.flag(unseen), "isolation_score"
    )


@pytest.fixture
def small_forest(spark):
    nodes = [
        (7, 1, "nps", 5.0, 9.0, 256),
        (7, 2, "leaf", 0.0, 0.0, 1),
        (7, 3, "app_tag=a=b", 0.5, 1.0, 255),
    ]
    nodes += [
        (7, 6, "leaf", 0.0, 0.0, 253),
        (7, 7, "leaf", 0.0, 0.0, 2),
        (3, 1, "leaf", 0.0, 0.0, 256),
    ]
    return IsolationForest.from_frame(create_local_df(spark, nodes, NODES_DDL))


def test_stored_forest_computes_path_lengths_and_scores(spark, small_forest):
    rows = [
        {"call_id": 1, "nps": 5},
        {"call_id": 2},
        {"call_id": 3, "nps": 6, "app_tag": "a"},
    ]
    calls = make_df(spark, FEATURES_DDL, rows)
    mean_paths = [
        (path + typical_path(256)) / 2 for path in (1, 2 + 1, 2 + typical_path(253))
    ]
    assert_close(
        collect_sorted_rows(
            small_forest.with_isolation(calls),
            "call_id",
            "mean_path",
            "isolation_score",
        ),
        [
            (call_id, path, 2 ** (-path / typical_path(256)))
            for call_id, path in enumerate(mean_paths, start=1)
        ],
    )


def test_feature_attribution_is_proportional_to_log_node_size_reduction(
    spark, small_forest
):
    attributions = small_forest.explain(
        make_df(spark, FEATURES_DDL, [{"call_id": 2}]), ["app_tag", "nps", "ncr"]
    )
    share = math.log(255 / 2) / math.log(256 / 2)
    assert_close(
        collect_sorted_rows(attributions),
        [(2, "app_tag", 1, share), (2, "nps", 1, 1 - share), (2, "ncr", 0, 0.0)],
    )


def test_topics_are_scored_independently(spark, any_size, monkeypatch):
    topic_rows = make_normal_calls(400, tags=[None])
    single_topic_df = topic_detectors.flag_by_topic(
        make_df(spark, FEATURES_DDL, topic_rows)
    )
    scores = single_topic_df.toPandas().sort_values("call_id")
    numeric = pd.DataFrame(topic_rows)[list(METRICS)].astype(float)
    expected = reference_isolation_scores(numeric.fillna(numeric.median()).to_numpy())
    assert np.abs(scores["isolation_score"] - expected).mean() < 0.015
    assert set(scores.nlargest(4, "isolation_score")["call_id"]) == set(
        scores.query("anomaly_flag == 1")["call_id"]
    )

    monkeypatch.setattr(topic_detectors, "CALLS_PER_SLICE", 100)
    other_rows = make_normal_calls(30, ["Quote"], first_id=1000) + make_normal_calls(
        29, ["Rare"], first_id=2000
    )
    multi_topic_df = topic_detectors.flag_by_topic(
        make_df(spark, FEATURES_DDL, topic_rows + other_rows)
    )
    assert collect_sorted_rows(
        multi_topic_df.where("app_tag IS NULL")
    ) == collect_sorted_rows(single_topic_df)
    unscored = multi_topic_df.where("isolation_score IS NULL")
    assert set(
        collect_sorted_rows(unscored, "app_tag", "topic_calls", "anomaly_flag")
    ) == {("Rare", 29, 0)}
    assert multi_topic_df.count() == 459
