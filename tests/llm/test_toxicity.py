import random
from itertools import product

import numpy as np
import pytest

from calltide.llm import plans
from calltide.llm.crf import forward_backward
from calltide.llm.token_labels import infer_spans
from calltide.llm.toxicity import ToxicityTagger
from calltide.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_data_folder, collect_sorted_rows

# Synthetic nonsense words used as placeholders for insults.
INSULTS = ["grubwick", "zoggyb", "fipchux"]
LABELS_DDL = "doc_id long, toxic int"


def generate_toxic_text(seed):
    words = generate_prose(seed).split()
    rng = random.Random(seed)
    for insult in rng.sample(INSULTS, 1 + seed % 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [
        generate_toxic_text(i) if i < 40 else generate_prose(i) for i in range(200)
    ]
    labels = create_local_df(
        spark,
        [(i, int(i < 40)) for i in range(200)] + [(None, 1), (7, None)],
        LABELS_DDL,
    )
    return ToxicityTagger.fit_on_documents(
        with_conflicting_columns(documents(spark, texts), "spans", "label"), labels
    )


def test_forward_backward_matches_brute_force_enumeration():
    sizes = [5, 1, 7, 2]
    chain_weights = np.array([-0.4, 1.3, 0.6, -0.9])
    emissions = np.random.default_rng(3).normal(0, 2, sum(sizes))
    marginals = []
    expected_pairs = 0
    log_partition = 0
    for seq_emissions in np.split(emissions, np.cumsum(sizes)[:-1]):
        tags = np.array(list(product([0, 1], repeat=len(seq_emissions))))
        pairs = (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        weights = np.exp(
            tags @ seq_emissions
            + np.column_stack([tags.sum(axis=1), pairs, tags[:, 0], tags[:, -1]])
            @ chain_weights
        )
        marginals.extend(weights @ tags / weights.sum())
        expected_pairs += weights @ pairs / weights.sum()
        log_partition += np.log(weights.sum())
    actual = forward_backward(
        emissions,
        np.concatenate([np.arange(size) == 0 for size in sizes]),
        chain_weights,
    )
    assert actual[0] == pytest.approx(marginals) and actual[1:] == pytest.approx(
        (expected_pairs, log_partition)
    )


def test_infer_spans_marks_only_words_predictive_of_label(spark):
    near_duplicates = [
        (f"{generate_toxic_text(1)} {generate_prose(i, 3)}", 1) for i in range(6)
    ]
    rows = (
        [(generate_toxic_text(i), 1) for i in range(40)]
        + near_duplicates
        + [(generate_prose(i), 0) for i in range(40, 200)]
    )
    labelled_df = create_local_df(
        spark, [*rows, ("unexplained", 1)], "text string, label int"
    )
    examples = infer_spans(labelled_df).collect()
    assert {
        word
        for row in examples
        for s in row.spans
        for word in row.text[s.start : s.end].split()
    } == set(INSULTS)
    assert len(examples) == len(rows)


def test_span_offsets_are_correct_for_unicode_and_long_texts(spark, tagger):
    texts = [
        "İ😀 said “GRUBWICK zoggyb”, then left.",
        f"{generate_prose(900, 20_000)} fipchux",
        generate_prose(901, 20_000),
    ]
    rows = sorted(tagger.score(documents(spark, texts)).collect())
    assert [[row.text[s.start : s.end] for s in row.spans] for row in rows] == [
        ["GRUBWICK zoggyb"],
        ["fipchux"],
        [],
    ]
    assert [row.predicted for row in rows] == [1, 1, 0]


def test_context_dependent_word_is_tagged_only_in_toxic_phrase(spark):
    rows = [
        (f"grubwick face {generate_prose(i, 8)}", [{"start": 0, "end": 13}])
        for i in range(60)
    ]
    rows += [
        (f"{generate_prose(i, 4)} face {generate_prose(i + 1, 4)}", None)
        for i in range(100, 160)
    ]
    tagger = ToxicityTagger.fit(
        create_local_df(
            spark, rows, "text string, spans array<struct<start: int, end: int>>"
        )
    )
    rows = sorted(
        tagger.score(
            documents(spark, ["a grubwick face b", "a happy face b"])
        ).collect()
    )
    assert [[row.text[s.start : s.end] for s in row.spans] for row in rows] == [
        ["grubwick face"],
        [],
    ]


def test_edge_case_rows_are_preserved_and_scored_non_toxic(spark, tagger):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "score", "spans")
    rows = collect_sorted_rows(
        tagger.score(docs.union(docs).coalesce(1)),
        "doc_id",
        "score",
        "predicted",
        "spans",
    )
    assert rows[::2] == rows[1::2] and len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        0 <= score < 0.3 and not predicted and not spans
        for _, score, predicted, spans in rows
    )
    assert collect_sorted_rows(tagger.score(documents(spark, [None])), "predicted") == [
        (0,)
    ]
    assert tagger.score(documents(spark, [])).isEmpty()


def test_tagger_fitted_without_labels_predicts_non_toxic(spark):
    tagger = ToxicityTagger.fit_on_documents(
        documents(spark, []), create_local_df(spark, [], LABELS_DDL)
    )
    assert collect_sorted_rows(
        tagger.score(documents(spark, [generate_toxic_text(1), "ab " * 30_000])),
        "predicted",
    ) == [(0,), (0,)]


def test_held_out_recall_meets_threshold_for_each_class(spark):
    folder = get_data_folder("sf0.1")
    predictions_df = plans.score_toxicity(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    # Exclude low-quality documents: some are labelled toxic even though noise has replaced every toxic word.
    eval_df = predictions_df.filter("held_out AND quality = 1")
    by_label = eval_df.selectExpr("toxic", "int(toxic = predicted) AS hit").groupBy(
        "toxic"
    )
    assert min(recall for _, recall in collect_sorted_rows(by_label.avg("hit"))) >= 0.95
