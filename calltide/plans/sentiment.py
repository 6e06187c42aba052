"""Plans for sentiment scoring and model management."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from calltide.config import SCORE_COLUMNS, SCORED_TABLE
from calltide.functions.expressions import derive, named
from calltide.functions.rules import IS_NEGATIVE
from calltide.jobs import scoring as jobs
from calltide.jobs.models import (
    register_transformer,
    register_version,
    train_and_register,
)
from calltide.models.registry import BASE_ARTIFACT, Registry
from calltide.models.transformer import Transformer
from calltide.operators import conversations, model_review
from calltide.operators.scoring import (
    Scorer,
    join_summaries,
    explode_chunks,
    summarize_chunks,
)
from calltide.operators.training import label_remarks
from calltide.plans.centre import CallCentreContext
from calltide.session import materialize
from calltide.sources.catalog import write_table

log = logging.getLogger(__name__)

REMARK_WIDTH = 100
FIRST_TEST_DATE = "2025-05-09"


def score_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Score every call with the current model, write the scored table and return the stored scores."""
    ctx = CallCentreContext(spark, folder)
    jobs.score_table(
        spark, ctx.registry, ctx.register("calls"), ctx.table(SCORED_TABLE)
    )
    return ctx.read_back(SCORED_TABLE).select("call_id", *SCORE_COLUMNS)


def score_calls_with_transformer(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Write scores using the pretrained transformer in ``model_folder``, or the base word weights if none is given."""
    ctx = CallCentreContext(spark, folder)
    if model_folder is None:
        log.warning("No transformer was supplied; scoring with the base word weights")
        scorer = Scorer.of(ctx.registry.base())
    else:
        scorer = Scorer(Transformer.from_folder(spark, model_folder))
    jobs.write_scores(spark, scorer, ctx.register("calls"), ctx.table(SCORED_TABLE))
    return ctx.read_back(SCORED_TABLE).select("call_id", *SCORE_COLUMNS)


def roll_out_transformer(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Register the transformer in ``model_folder``, score with it, compare it with the previous version and roll back.

    If no transformer is given, the base word weights are registered instead.
    """
    ctx = CallCentreContext(spark, folder)
    versions_table = write_table(
        ctx["model_versions"], "model_versions", ctx.schema
    ).table
    if model_folder is None:
        log.warning("No transformer was supplied; rolling out the base word weights")
        version = register_version(
            spark, versions_table, BASE_ARTIFACT, "Base word weights"
        )
    else:
        version = register_transformer(
            spark,
            versions_table,
            model_folder,
            ctx.path("models"),
            "Pretrained transformer",
        )
    registry = Registry(ctx.read_back("model_versions"), ctx["model_weights"])
    target_table = ctx.table(SCORED_TABLE)

    def read_scores(prefix: str, *extra_columns: str) -> DataFrame:
        columns = [
            f"model_version AS {prefix}_version",
            f"average_score AS {prefix}_score",
            *extra_columns,
        ]
        return ctx.read_back(SCORED_TABLE).selectExpr("call_id", *columns)

    jobs.score_table(
        spark,
        registry,
        ctx.register("calls"),
        target_table,
        version=version,
        stamp=True,
    )
    new_scores_df = materialize(read_scores("new", "num_chunks"))
    comparison_df = model_review.compare_models_per_call(
        ctx["calls"], registry.load(version), registry.previous()
    )
    jobs.roll_back(spark, registry, target_table)
    return new_scores_df.join(comparison_df, "call_id").join(
        read_scores("restored"), "call_id"
    )


def register_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Register the base model in a copy of the registry and score with it, so scores are traceable to a version."""
    ctx = CallCentreContext(spark, folder)
    versions_table = write_table(
        ctx["model_versions"], "model_versions", ctx.schema
    ).table
    source_table = ctx.register("calls")
    target_table = ctx.table(SCORED_TABLE)
    jobs.register_and_score(
        spark, versions_table, ctx["model_weights"], source_table, target_table
    )
    return ctx.read_back(SCORED_TABLE).select(
        "call_id", "model_version", *SCORE_COLUMNS
    )


def rollback_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score with the current model, then roll the scored table back to the previous model in place."""
    ctx = CallCentreContext(spark, folder)
    ctx.write_scored()
    jobs.roll_back(spark, ctx.registry, ctx.table(SCORED_TABLE))
    return ctx.read_back(SCORED_TABLE).select("call_id", *SCORE_COLUMNS)


def backfill_scores(
    spark: SparkSession, folder: str, stop_after_dates: int = 3
) -> DataFrame:
    """Backfill scores in two runs, the second resuming where the first stopped, and return one row per load date."""
    ctx = CallCentreContext(spark, folder)
    for max_dates in (stop_after_dates, None):
        jobs.backfill(
            ctx["calls"],
            ctx.scorer,
            ctx.table(SCORED_TABLE),
            ctx.table("ledger"),
            max_dates,
        )
    agg_exprs = named(
        n_calls="count(*)", n_chunks="sum(num_chunks)", mean_score="avg(average_score)"
    )
    return ctx.read_back(SCORED_TABLE).groupBy("load_date", "run_no").agg(*agg_exprs)


def chunk_text(spark: SparkSession, folder: str) -> DataFrame:
    """Split each call's text into ordered chunks at word boundaries and hyphens."""
    return explode_chunks(CallCentreContext(spark, folder)["calls"])


def chunk_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current model's label and confidence for every chunk of every call."""
    ctx = CallCentreContext(spark, folder)
    return ctx.scorer.chunk_predictions(ctx["calls"])


def chunk_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Find calls whose scores include neutral fallback values for chunks where inference failed."""
    ctx = CallCentreContext(spark, folder)
    return jobs.report_failures(ctx["calls"], ctx.scorer)


def summarize_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate chunk predictions into scores and polarities for each call."""
    ctx = CallCentreContext(spark, folder)
    return summarize_chunks(ctx.scorer.chunk_predictions(ctx["calls"], outer=True))


def attach_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Join the chunk summaries back to the calls, keeping calls that have no text."""
    calls_df = CallCentreContext(spark, folder)["calls"].select(
        "call_id", "app_tag", "nps", "ncr"
    )
    return join_summaries(
        calls_df,
        summarize_chunks(chunk_sentiment(spark, folder)),
        {"average_score": 0.0, "num_chunks": 0},
    )


def batch_sentiment(
    spark: SparkSession, folder: str, batch_size: int = 250
) -> DataFrame:
    """Score all calls in inference batches of ``batch_size`` chunks, without writing the results."""
    ctx = CallCentreContext(spark, folder)
    scored_df = replace(ctx.scorer, batch_size=batch_size).with_scores(ctx["calls"])
    return scored_df.select("call_id", *SCORE_COLUMNS)


def predict_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each call's full text, falling back to its chunk average if inference fails."""
    ctx = CallCentreContext(spark, folder)
    return ctx.scorer.with_whole_prediction(ctx["calls"]).select(
        "call_id", "label", "score", "used_fallback"
    )


def sentiment_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Return each call's sentiment polarity and its change from the start of the call to the end."""
    scored_df = derive(
        CallCentreContext(spark, folder).scored(), is_negative=IS_NEGATIVE
    )
    return scored_df.select(
        "call_id",
        "average_polarity",
        "first_polarity",
        "last_polarity",
        "trajectory",
        "is_negative",
    )


def conversation_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score each captioned conversation overall and separately for the member's and the agent's turns."""
    ctx = CallCentreContext(spark, folder)
    return conversations.score_conversations(ctx["call_turns"], ctx.scorer)


def sentiment_arc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute member and agent sentiment across the five phases of a call, per theme."""
    ctx = CallCentreContext(spark, folder)
    return conversations.compute_sentiment_arc(
        ctx["call_turns"], ctx["calls"], ctx.scorer.classifier
    )


def score_survey_remarks(
    spark: SparkSession, folder: str, width: int = REMARK_WIDTH
) -> DataFrame:
    """Score free-text survey remarks with the call scorer, using a smaller chunk width."""
    ctx = CallCentreContext(spark, folder)
    scored_df = replace(ctx.scorer, text_column="remark", width=width).with_sentiment(
        ctx["surveys"]
    )
    return scored_df.select(
        "response_id", "call_id", *SCORE_COLUMNS, "average_polarity"
    ).distinct()


def score_with_version(spark: SparkSession, folder: str) -> DataFrame:
    """Score with the latest version, the oldest version, and an unknown version that falls back to the base model."""
    ctx = CallCentreContext(spark, folder)
    registry = ctx.registry
    requested_versions = {
        "latest": registry.active_version(),
        "oldest": min(registry.versions(), default=None),
        "unknown": registry.next_version(),
    }
    return model_review.score_with_models(
        ctx["calls"],
        dict(
            zip(requested_versions, registry.load_all([*requested_versions.values()]))
        ),
    )


def compare_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the results of each registered model version, to evaluate a promotion or rollback."""
    ctx = CallCentreContext(spark, folder)
    return model_review.compare_versions(ctx["calls"], ctx.registry)


def tune_sentiment_model(
    spark: SparkSession, folder: str, first_test_date: str = FIRST_TEST_DATE
) -> DataFrame:
    """Train and register a model on remarks before ``first_test_date``, then predict labels for the later ones."""
    ctx = CallCentreContext(spark, folder)
    remarks_df = label_remarks(ctx["surveys"])
    is_training = f"submitted_at < TIMESTAMP_NTZ '{first_test_date}'"
    versions_table = write_table(
        ctx["model_versions"], "model_versions", ctx.schema
    ).table
    version = train_and_register(
        remarks_df.filter(is_training), versions_table, ctx.table("model_weights")
    )

    model = Registry(
        ctx.read_back("model_versions"), ctx.read_back("model_weights")
    ).load(version)
    scorer = Scorer(model.classifier, "remark", width=None)
    predictions_df = scorer.chunk_predictions(
        remarks_df.filter(f"NOT {is_training}"), ["response_id", "truth"]
    )
    return predictions_df.drop("chunk_index")
