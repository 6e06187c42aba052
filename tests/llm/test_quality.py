import math

import numpy as np
import pyarrow as pa
import pytest

from calltide.llm import plans
from calltide.llm.boosting import BoostingTrainer
from calltide.llm.quality import QualityClassifier, compute_text_statistics
from calltide.llm.samples import draw_labelled_sample
from calltide.session import create_local_df
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_data_folder, collect_sorted_rows

LABELS_DDL = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values_regardless_of_adjacent_rows():
    statistics = compute_text_statistics(
        pa.array(["Go", "Go go go.\nGo go go.\n7 7 $", ""])
    )
    expected = {
        "n_chars": 25,
        "n_words": 9,
        "words_per_line": 3,
        "upper_case": 2 / 25,
        "digits": 2 / 25,
        "signs": 3 / 25,
        "longest_word": 3,
        "words_ending_in_letter": 4 / 9,
        "lines_ending_in_punctuation": 2 / 3,
        "stuttered_words": 1 / 9,
        "repeated_words": 4 / 9,
        "repeated_pairs": 2 / 9,
        "repeated_triples": 1 / 9,
        "repeated_lines": 1 / 3,
        "word_entropy": math.log2(9) - 8 / 9,
    }
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)
    assert not any(values[2] for values in statistics.values())


def test_boosted_trees_learn_feature_interaction_and_match_reference_traversal():
    rows = np.random.default_rng(1).normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0.3) != (rows[:, 1] > -0.2)).astype(int)
    model = BoostingTrainer(feature_share=1).fit(
        rows[:2000], labels[:2000], np.ones(2000)
    )
    assert np.mean((model.probabilities(rows[2000:]) > 0.5) == labels[2000:]) > 0.97

    def traverse_tree(row, tree, node=1):
        if node >= 16:
            return model.leaves[tree, node - 16]
        return traverse_tree(
            row,
            tree,
            2 * node + (row[model.features[tree, node]] > model.thresholds[tree, node]),
        )

    log_odds = np.array(
        [
            model.base
            + sum(traverse_tree(row, tree) for tree in range(len(model.leaves)))
            for row in rows[:20]
        ]
    )
    assert model.probabilities(rows[:20]) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_labelled_sample_is_capped_and_skips_invalid_labels(spark):
    rows = [(i, f"text {i}", None, None) for i in range(40)] + [
        (0, "zzz", None, None),
        (None, "no id", None, None),
    ]
    label_rows = [
        (0, 0),
        (0, 0),
        (1, 0),
        (1, 1),
        (2, None),
        (None, 0),
        (99, 0),
        *((i, 1) for i in range(10, 40)),
    ]
    sample = draw_labelled_sample(
        create_local_df(spark, rows, DOCUMENTS_DDL),
        create_local_df(spark, label_rows, LABELS_DDL),
        "quality",
        5,
    )
    assert collect_sorted_rows(sample.rows.filter("label = 0")) == [("text 0", 0)]
    assert sample.rows.count() == 6 and sample.positive_share == 30.5 / 32


def test_scores_edge_case_rows_and_detects_trailing_spam(spark):
    texts = [generate_prose(i, 30 + i) for i in range(60)] + [
        f"{generate_prose(i, 5)} " + f"buy{i}$$$ " * (25 + i) for i in range(60)
    ]
    labels = create_local_df(spark, [(i, int(i < 60)) for i in range(120)], LABELS_DDL)
    classifier = QualityClassifier.fit(
        with_conflicting_columns(documents(spark, texts), "label", "quality"), labels
    )

    docs = with_conflicting_columns(
        documents(
            spark,
            [
                generate_prose(500),
                generate_prose(500) + " now$$$" * 9000,
                *EDGE_CASE_TEXTS,
            ],
        ),
        "score",
        "predicted",
    )
    rows = collect_sorted_rows(
        classifier.score(docs.union(docs)), "doc_id", "score", "predicted"
    )
    assert rows[::2] == rows[1::2] and all(
        0 <= score <= 1 and predicted == (score >= 0.7) for _, score, predicted in rows
    )
    clean, spam, null, empty = rows[:8:2]
    assert (clean[2], spam[2]) == (1, 0) and null[1:] == empty[1:]
    assert classifier.score(documents(spark, [])).isEmpty()


def test_score_defaults_to_one_half_without_labels(spark):
    classifier = QualityClassifier.fit(
        documents(spark, []), create_local_df(spark, [], LABELS_DDL)
    )
    assert set(
        collect_sorted_rows(
            classifier.score(documents(spark, EDGE_CASE_TEXTS)), "score"
        )
    ) == {(0.5,)}


def test_held_out_recall_meets_threshold_for_each_class(spark):
    folder = get_data_folder("sf0.01")
    labelled_predictions = plans.score_quality(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    by_label = (
        labelled_predictions.filter("held_out")
        .selectExpr("quality", "int(quality = predicted) AS hit")
        .groupBy("quality")
    )
    assert min(recall for _, recall in collect_sorted_rows(by_label.avg("hit"))) >= 0.94
