from dataclasses import replace
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PythonException, SparkRuntimeException

from calltide.config import SCORE_COLUMNS
from calltide.models.classifier import FunctionClassifier
from calltide.operators.scoring import (
    Scorer,
    join_summaries,
    explode_chunks,
    summarize_chunks,
)
from calltide.sources.validation import MissingColumnsError
from tests.support import (
    assert_close,
    expected_confidence,
    make_df,
    collect_sorted_rows,
    make_unloadable_model,
)


def make_calls_df(spark, *texts):
    return make_df(
        spark,
        "call_id bigint, summary string",
        [{"call_id": i, "summary": t} for i, t in enumerate(texts)],
    )


def make_stub_model():
    """Return a model that parses its prediction from the text: '+90' is POSITIVE with score 0.9. Other formats raise."""
    labels = {"+": "POSITIVE", "-": "NEGATIVE", "=": "NEUTRAL"}
    return FunctionClassifier(
        lambda texts: [(labels[text[0]], int(text[1:]) / 100) for text in texts]
    )


def test_scores_are_confidences_and_polarities_are_signed(spark):
    calls = make_calls_df(spark, None, " \t", "+90", "-99 +99", "+90 ??? -70")
    scored = Scorer(make_stub_model(), width=3).with_sentiment(calls)
    assert_close(
        collect_sorted_rows(
            scored, "call_id", *SCORE_COLUMNS, "average_polarity", "trajectory"
        ),
        [
            (0, 0.0, None, None, 0, None, None),
            (1, 0.0, None, None, 0, None, None),
            (2, 0.9, 0.9, 0.9, 1, 0.8, 0.0),
            (3, 0.99, 0.99, 0.99, 2, 0.0, 1.96),
            (4, 0.7, 0.9, 0.7, 3, 0.4 / 3, -1.2),
        ],
    )


def test_chunk_failure_does_not_affect_rest_of_batch(spark):
    calls = make_calls_df(spark, "+90 ??? -70 ???", "=50 +50", "???").coalesce(1)
    failures = Scorer(make_stub_model(), width=3).with_failures(calls)
    assert_close(
        collect_sorted_rows(
            failures,
            "call_id",
            "n_failed",
            "first_failed_index",
            "average_score",
            "clean_score",
        ),
        [(0, 2, 1, 0.65, 0.8), (1, 0, None, 0.5, 0.5), (2, 1, 0, 0.5, None)],
    )


def test_model_load_error_fails_job(spark):
    with pytest.raises(PythonException, match="no weights"):
        Scorer(make_unloadable_model()).with_scores(
            make_calls_df(spark, "good")
        ).collect()


def test_fail_on_null_raises_for_null_text(spark, scorer):
    strict_scorer = replace(scorer, fail_on_null=True)
    assert (
        strict_scorer.with_whole_prediction(make_calls_df(spark, "good", "")).count()
        == 2
    )
    with pytest.raises(SparkRuntimeException, match="text is null"):
        strict_scorer.with_scores(make_calls_df(spark, "good", None)).collect()


def test_scores_are_independent_of_batch_size_and_partitioning(spark, scorer):
    calls = make_calls_df(
        spark, *("good " * (i % 7) + "awful late " * (i % 5) for i in range(60))
    )
    scorer = replace(scorer, width=12)
    expected = collect_sorted_rows(scorer.with_sentiment(calls.coalesce(1)))
    assert (
        collect_sorted_rows(
            replace(scorer, batch_size=1).with_sentiment(calls.repartition(5))
        )
        == expected
    )


def test_worker_memory_is_bounded_by_batch_size(spark):
    def load_model():
        """Load a model whose confidence is the net number of bytes Arrow has allocated since load time."""
        baseline_bytes = pa.total_allocated_bytes()
        return FunctionClassifier(
            lambda texts: [("NEUTRAL", pa.total_allocated_bytes() - baseline_bytes)]
            * len(texts)
        ).load()

    texts_4mb = spark.range(0, 1000, 1, 1).selectExpr(
        "concat(id, repeat(' good', 800)) AS summary"
    )
    memory_usage = Scorer(
        SimpleNamespace(load=load_model), batch_size=100
    ).chunk_predictions(texts_4mb, keys=())
    assert 1 < memory_usage.selectExpr("max(score)").first()[0] < 1_000_000


def test_chunks_are_deduplicated_within_batch_before_inference(spark):
    counting_model = FunctionClassifier(
        lambda texts: [("NEUTRAL", len(texts))] * len(texts)
    )
    calls = make_calls_df(spark, "é b", None, "c", "é b", "", None, "c").coalesce(1)
    predictions = Scorer(counting_model, width=1).chunk_predictions(calls)
    assert collect_sorted_rows(predictions, "call_id", "score") == [
        (0, 3),
        (0, 3),
        (2, 3),
        (3, 3),
        (3, 3),
        (6, 3),
    ]


def test_rescoring_overwrites_score_columns(spark, scorer):
    scored = scorer.with_scores(make_calls_df(spark, "GOOD, great!"))
    rescored = scorer.with_scores(scored)
    assert rescored.columns == ["call_id", "summary", *SCORE_COLUMNS]
    assert_close(
        collect_sorted_rows(rescored, "average_score"), [(expected_confidence(2300),)]
    )


def test_unrelated_columns_are_preserved_regardless_of_name(spark, scorer):
    calls = make_calls_df(spark, "good").selectExpr(
        "*", "1 AS predictions", "2 AS chunks", "3 AS polarities"
    )
    for scored in (
        scorer.with_sentiment(calls),
        scorer.with_worst_chunk(calls),
        scorer.with_whole_prediction(calls),
    ):
        assert collect_sorted_rows(scored, "predictions", "chunks", "polarities") == [
            (1, 2, 3)
        ]


def test_required_text_column_is_case_sensitive(spark, scorer):
    with pytest.raises(MissingColumnsError):
        scorer.with_scores(make_calls_df(spark, "good").toDF("call_id", "Summary"))


def test_whole_prediction_falls_back_to_chunks_above_input_limit(spark, scorer):
    calls = make_calls_df(spark, "x " * 511 + "bad", "x " * 512 + "bad", "123", None)
    assert_close(
        collect_sorted_rows(
            scorer.with_whole_prediction(calls),
            "call_id",
            "label",
            "score",
            "used_fallback",
        ),
        [
            (0, "NEGATIVE", expected_confidence(800), False),
            (1, None, (0.5 + 0.5 + expected_confidence(800)) / 3, True),
            (2, None, 0.5, True),
            (3, None, 0.0, True),
        ],
    )


def test_worst_chunk_has_lowest_polarity_with_ties_broken_by_index(spark, scorer):
    result = replace(scorer, width=5).with_worst_chunk(
        make_calls_df(spark, "good bad. BAD!", "great good", None)
    )
    assert collect_sorted_rows(result, "call_id", "worst_index", "worst_chunk") == [
        (0, 1, "bad."),
        (1, 1, "good"),
        (2, None, None),
    ]


def test_exploded_chunk_summary_matches_array_summary(spark, scorer):
    calls = make_calls_df(spark, "good bad awful thanks", "", "great")
    scorer = replace(scorer, width=8)
    chunks = explode_chunks(calls, width=8)
    assert collect_sorted_rows(chunks) == [
        (0, 0, "good bad"),
        (0, 1, "awful"),
        (0, 2, "thanks"),
        (2, 0, "great"),
    ]

    summaries = summarize_chunks(scorer.chunk_predictions(calls))
    joined = join_summaries(
        scorer.with_scores(calls), summaries, {"average_score": 0.0, "num_chunks": 0}
    )
    assert_close(
        collect_sorted_rows(joined), collect_sorted_rows(scorer.with_sentiment(calls))
    )
