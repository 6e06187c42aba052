"""Score and compare multiple model versions in a single pass over the texts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from calltide.config import SCORE_COLUMNS
from calltide.functions.expressions import named
from calltide.models.registry import LoadedModel, Registry
from calltide.operators.scoring import (
    average_score_expr,
    classify_chunks,
    summarize_predictions,
)
from calltide.session import create_local_df


def score_with_models(
    calls: DataFrame, models_by_request: Mapping[str, LoadedModel]
) -> DataFrame:
    """Return one row of scores per call and request, with the model version and artifact used."""
    models_by_column = {
        f"model_{index}": model
        for index, model in enumerate(models_by_request.values())
    }
    for width in sorted({model.chunk_width for model in models_by_column.values()}):
        classifiers = {
            column: model.classifier
            for column, model in models_by_column.items()
            if model.chunk_width == width
        }
        calls = classify_chunks(calls, classifiers, width=width)
    prediction_structs = [
        struct(
            lit(request).alias("request"),
            lit(model.version).cast("bigint").alias("model_version"),
            lit(model.artifact).alias("artifact"),
            col(column).alias("_predictions"),
        )
        for column, (request, model) in zip(models_by_column, models_by_request.items())
    ]
    predictions = calls.select("call_id", inline(array(*prediction_structs)))
    return summarize_predictions(predictions).select(
        "call_id", "request", "model_version", "artifact", *SCORE_COLUMNS
    )


def compare_models_per_call(
    calls: DataFrame, new_model: LoadedModel, old_model: LoadedModel
) -> DataFrame:
    """Count, per call, the chunks where the new model fails and those where the two models' labels differ."""
    return classify_chunks(
        calls,
        {"new": new_model.classifier, "old": old_model.classifier},
        width=new_model.chunk_width,
    ).selectExpr(
        "call_id",
        "bigint(size(filter(new, chunk -> chunk.failed))) AS n_failed",
        "bigint(size(filter(new, (chunk, index) -> chunk.label != old[index].label))) AS n_flipped",
    )


def compare_versions(calls: DataFrame, registry: Registry) -> DataFrame:
    """Return one row per registered version, comparing its labels and scores with the active model's.

    Labels are compared chunk by chunk, so all versions use the active model's chunk width.
    """
    versions = registry.versions()
    active_version = registry.active_version()
    active_model, *candidates = registry.load_all([active_version, *versions])
    classifiers = {
        f"model_{index}": model.classifier for index, model in enumerate(candidates)
    }
    model_stats = (
        classify_chunks(
            calls,
            {"in_service": active_model.classifier, **classifiers},
            width=active_model.chunk_width,
        )
        .selectExpr(
            "in_service.label AS labels_in_service",
            f"{average_score_expr('in_service')} AS score_in_service",
            f"posexplode(array({', '.join(classifiers) or 'in_service'})) AS (model_no, predictions)",
        )
        .selectExpr("*", f"{average_score_expr('predictions')} AS score")
        .groupBy("model_no")
        .agg(
            *named(
                n_chunks="sum(size(predictions))",
                n_negative="sum(size(filter(predictions, chunk -> chunk.label = 'NEGATIVE')))",
                n_flipped="sum(size(filter(predictions, (chunk, index) -> chunk.label != labels_in_service[index])))",
                mean_score="avg(score)",
                mean_shift="avg(abs(score - score_in_service))",
            )
        )
    )
    versions_df = create_local_df(
        calls.sparkSession,
        [
            (
                index,
                version,
                version == active_version,
                candidates[index].version is None,
            )
            for index, version in enumerate(versions)
        ],
        "model_no int, model_version bigint, is_current boolean, used_base boolean",
    )
    return (
        versions_df.join(model_stats, "model_no", "left")
        .drop("model_no")
        .fillna(0, ["n_chunks", "n_negative", "n_flipped"])
    )
