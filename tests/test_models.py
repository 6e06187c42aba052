import logging

import numpy as np
import pyarrow as pa
import pytest

from calltide.jobs.models import (
    register_transformer,
    register_version,
    train_and_register,
)
from calltide.models import registry as registry_module
from calltide.models.registry import ModelNotFoundError, Registry
from calltide.models.transformer import Transformer
from calltide.operators.model_review import compare_versions
from calltide.operators.scoring import Scorer
from calltide.operators.training import label_remarks, train_lexicon
from calltide.plans.sentiment import tune_sentiment_model
from calltide.session import TooLargeError, create_local_df
from calltide.sources.catalog import read_table, write_table
from calltide.sources.schemas import SCHEMAS
from tests.counting_model import export_counting_model
from tests.support import (
    assert_close,
    expected_confidence,
    get_data_folder,
    make_df,
    collect_sorted_rows,
)

WEIGHTS = [("base", "fine", 100), ("sour", "fine", -100), ("sweet", "fine", 900)]


def make_versions_df(spark, *versions):
    return make_df(
        spark,
        "model_versions",
        [dict(zip(["model_version", "stage", "artifact"], row)) for row in versions],
    )


def make_registry(spark, *versions, weights=WEIGHTS):
    return Registry(
        make_versions_df(spark, *versions),
        create_local_df(spark, weights, SCHEMAS["model_weights"]),
    )


def get_version_and_artifact(model):
    return model.version, model.artifact


def test_archived_versions_load_only_when_pinned(spark):
    registry = make_registry(
        spark, (2, "Staging", "sour"), (10, "None", "sweet"), (11, "Archived", "sour")
    )
    assert get_version_and_artifact(registry.current()) == (10, "sweet")
    assert get_version_and_artifact(registry.previous()) == (2, "sour")
    assert get_version_and_artifact(registry.load(11)) == (11, "sour")


def test_falls_back_to_base_model_with_warning(spark, caplog):
    registry = make_registry(spark, (1, "Production", "lost"))
    with caplog.at_level(logging.WARNING):
        assert [
            get_version_and_artifact(model) for model in registry.load_all([1, 2])
        ] == [(None, "base")] * 2
    assert len(caplog.records) == 2
    assert (
        get_version_and_artifact(registry.previous())
        == get_version_and_artifact(make_registry(spark).current())
        == (None, "base")
    )


def test_load_raises_when_fallback_base_model_is_missing(spark):
    with pytest.raises(ModelNotFoundError):
        make_registry(spark, (1, "Production", "lost"), weights=WEIGHTS[1:]).current()


def test_load_raises_when_model_exceeds_max_weights(spark, monkeypatch):
    monkeypatch.setattr(registry_module, "MAX_WEIGHTS", 1)
    with pytest.raises(TooLargeError):
        make_registry(spark, (1, "Production", "sour")).current()


def test_compare_versions_uses_base_model_when_no_version_is_active(spark):
    calls = make_df(spark, "calls", [{"call_id": 1, "summary": "fine"}, {"call_id": 2}])
    comparison = compare_versions(
        calls, make_registry(spark, (1, "Archived", "sour"), (2, "Archived", "lost"))
    )
    assert collect_sorted_rows(
        comparison, "model_version", "is_current", "used_base", "n_chunks", "n_flipped"
    ) == [
        (1, False, False, 1, 1),
        (2, False, True, 1, 0),
    ]
    assert compare_versions(calls, make_registry(spark)).isEmpty()


def test_register_version_increments_version_number(spark, schema):
    table = write_table(make_versions_df(spark), "versions", schema).table
    assert register_version(spark, table, "base", "first", stage="Archived") == 1
    assert register_version(spark, table, "base", "second", chunk_width=100) == 2
    assert collect_sorted_rows(
        read_table(spark, table), "model_version", "stage", "notes", "chunk_width"
    ) == [
        (1, "Archived", "first", 500),
        (2, "None", "second", 100),
    ]


def test_trained_model_predicts_minority_class(spark, schema):
    # Synthetic survey responses.
    responses = [("Lovely and quick call", 10)] * 40 + [("RUDE and slow call", 2)] * 4
    responses += [("rude", 7), ("123", 1), (None, 1)]
    surveys = make_df(
        spark,
        "surveys",
        [
            {"response_id": i, "remark": r, "nps": n}
            for i, (r, n) in enumerate(responses)
        ],
    )
    labelled = label_remarks(surveys.union(surveys))
    assert labelled.count() == 44

    versions = write_table(
        make_versions_df(spark, (4, "Production", "old")), "versions", schema
    ).table
    assert train_and_register(labelled, versions, f"{schema}.weights") == 5
    model = Registry(
        read_table(spark, versions), read_table(spark, "weights", schema)
    ).current()
    unseen = make_df(
        spark,
        "calls",
        [
            {"call_id": 1, "summary": "A slow call"},
            {"call_id": 2, "summary": "So quick"},
        ],
    )
    predictions = Scorer(model.classifier).chunk_predictions(unseen)
    assert collect_sorted_rows(predictions, "call_id", "label") == [
        (1, "NEGATIVE"),
        (2, "POSITIVE"),
    ]


def test_train_lexicon_does_not_truncate_large_vocabulary(spark):
    remarks = spark.range(250_000).selectExpr(
        "translate(id, '0123456789', 'abcdefghij') AS remark", "'POSITIVE' truth"
    )
    assert train_lexicon(remarks).count() == 250_000


def test_balanced_accuracy_on_holdout_remarks(spark):
    predictions = tune_sentiment_model(spark, get_data_folder("sf0.01")).toPandas()
    assert predictions["response_id"].is_unique and len(predictions) >= 100
    assert predictions["score"].between(0.5, 1).all()
    assert (predictions["label"] == predictions["truth"]).groupby(
        predictions["truth"]
    ).mean().mean() >= 0.8


def make_transformer(spark, folder, labels):
    export_counting_model(folder, labels)
    return Transformer.from_folder(spark, str(folder))


def test_transformer_does_not_truncate_or_pad_inputs(spark, tmp_path):
    predict = make_transformer(spark, tmp_path, ["negative", "positive"]).load()
    labels, scores = predict(
        pa.array(["so so bad bad", "good", "one word over the limit", ""])
    )
    assert labels.to_pylist() == ["NEGATIVE", "POSITIVE", None, None]
    assert scores.to_pylist()[:2] == pytest.approx(
        [1 / (1 + np.exp(-2)), 1 / (1 + np.exp(-1))]
    )


def test_transformer_load_raises_on_label_and_logit_count_mismatch(spark, tmp_path):
    with pytest.raises(ValueError, match="logit"):
        make_transformer(spark, tmp_path, ["negative", "neutral", "positive"]).load()


def test_registered_transformer_scores_in_spark_with_its_chunk_width(
    spark, schema, tmp_path, caplog
):
    export_counting_model(tmp_path, ["negative", "positive"])
    versions = write_table(
        make_versions_df(spark, (1, "Production", "sour")), "versions", schema
    ).table
    assert (
        register_transformer(
            spark,
            versions,
            str(tmp_path),
            str(tmp_path / "store"),
            "counts",
            chunk_width=9,
        )
        == 2
    )
    # Deliberately corrupt the model file. The previous version is unaffected because it has its own copy.
    (tmp_path / "model.onnx").write_bytes(b"no graph")
    assert (
        register_transformer(
            spark, versions, str(tmp_path), str(tmp_path / "store"), "broken"
        )
        == 3
    )

    registry = Registry(
        read_table(spark, versions),
        create_local_df(spark, WEIGHTS, SCHEMAS["model_weights"]),
    )
    scored = Scorer.of(registry.load(2)).chunk_predictions(
        make_df(spark, "calls", [{"summary": "good good bad"}])
    )
    assert_close(
        collect_sorted_rows(scored, "label", "score"),
        [
            ("POSITIVE", expected_confidence(2000)),
            ("NEGATIVE", expected_confidence(1000)),
        ],
    )
    with caplog.at_level(logging.WARNING):
        assert (
            get_version_and_artifact(registry.current()) == (None, "base")
            and "version 3 cannot be loaded" in caplog.text
        )
