"""Streaming jobs, replayed over stored feeds in arrival order with a restart after each delivery."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from calltide.config import SCORE_COLUMNS, SCORED_TABLE
from calltide.jobs.scoring import roll_back, score_table
from calltide.plans.centre import CallCentreContext
from calltide.sources.catalog import read_table, stored_format, write_table
from calltide.sources.sharded import BY_CALL_WEEK, ShardedTable
from calltide.streaming import alerts, live_calls, monitor, scoring, trends
from calltide.streaming.runtime import Schedule, replay


def monitor_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingestion, scoring and alerting on the delivered call files and return the dashboard table."""
    ctx = CallCentreContext(spark, folder)
    job = partial(monitor.monitor_calls, numbered=True, history=ctx["calls"])
    _replay(ctx, ["landing_lines"], job, ctx.schema, ctx.scorer, ctx.detector)
    return ctx.read_back(monitor.DASHBOARD_TABLE)


def stream_ingest_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score calls incrementally, processing only those that arrived since the previous run."""
    ctx = CallCentreContext(spark, folder)
    _replay(
        ctx, ["calls"], scoring.ingest_and_score, ctx.table(SCORED_TABLE), ctx.scorer
    )
    return ctx.read_back(SCORED_TABLE).select("call_id", "loaded_at", *SCORE_COLUMNS)


def sink_table_format(
    spark: SparkSession, folder: str, table_format: str = "orc"
) -> DataFrame:
    """Run an overwrite, an in-place replace and a streaming write in ``table_format``, and union the outputs."""
    ctx = CallCentreContext(spark, folder)
    jobs = ("score_calls", "rollback_scores", "stream_ingest_score")
    source_table, (scored_table, rollback_table, stream_table) = ctx.register(
        "calls"
    ), map(ctx.table, jobs)
    score_table(
        spark, ctx.registry, source_table, scored_table, table_format=table_format
    )
    # Run the rollback on a separate copy of the scored table.
    write_table(
        read_table(spark, scored_table), rollback_table, table_format=table_format
    )
    roll_back(spark, ctx.registry, rollback_table, table_format)
    _replay(
        ctx,
        ["calls"],
        partial(scoring.ingest_and_score, table_format=table_format),
        stream_table,
        ctx.scorer,
    )

    def read_job_output(job: str) -> DataFrame:
        metadata_exprs = [
            f"'{job}' AS job",
            "call_id",
            f"'{stored_format(spark, ctx.table(job))}' AS stored_format",
        ]
        value_exprs = [
            "member_number",
            "nps",
            "datetime_stamp",
            "length(summary) AS n_chars",
            "average_score",
            "num_chunks",
        ]
        return ctx.read_back(job).selectExpr(*metadata_exprs, *value_exprs)

    return reduce(DataFrame.union, map(read_job_output, jobs))


def stream_upsert_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert scores from the change feed, keeping the latest row for each call."""
    ctx = CallCentreContext(spark, folder)
    scored_table = ctx.sharded(SCORED_TABLE, like="call_updates")
    _replay(ctx, ["call_updates"], scoring.upsert_scores, scored_table, ctx.scorer)
    return scored_table.read(spark).select(
        "call_id", "update_id", "updated_at", "app_tag", "nps", *SCORE_COLUMNS
    )


def stream_anomaly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on each incoming call that is anomalous or shows masked distress."""
    ctx = CallCentreContext(spark, folder)
    _replay(
        ctx,
        ["calls"],
        alerts.anomaly_alerts,
        ctx.table("alerts"),
        ctx.scorer,
        ctx.detector,
    )
    return ctx.read_back("alerts")


def stream_masked_distress(spark: SparkSession, folder: str) -> DataFrame:
    """Alert when an incoming survey response gives a distressed call a high rating."""
    ctx = CallCentreContext(spark, folder)
    job = partial(
        alerts.survey_alerts, state_partitions=spark.sparkContext.defaultParallelism
    )
    _replay(ctx, ["calls", "surveys"], job, ctx.table("alerts"), ctx.scorer)
    return ctx.read_back("alerts")


def stream_hourly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly call and anomaly counts, accepting data up to four hours late."""
    ctx = CallCentreContext(spark, folder)
    hourly_table = ShardedTable(ctx.table("hourly_anomalies"), BY_CALL_WEEK)
    quarantine_table = ctx.table("set_aside")
    _replay(
        ctx,
        ["calls"],
        trends.hourly_anomalies,
        hourly_table,
        quarantine_table,
        ctx.scorer,
        ctx.detector,
    )
    return hourly_table.read(spark)


def stream_emerging_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Detect topics with a spike in negative calls as the calls arrive."""
    ctx = CallCentreContext(spark, folder)
    issues_table = ShardedTable(ctx.table("issues"), BY_CALL_WEEK)
    _replay(ctx, ["calls"], trends.emerging_issues, issues_table, ctx.scorer)
    return issues_table.read(spark)


def stream_live_distress(spark: SparkSession, folder: str) -> DataFrame:
    """Detect sustained distress in the tone signals of live calls."""
    ctx = CallCentreContext(spark, folder)
    episodes_table = ctx.sharded("episodes", like="sentiment_signals")
    _replay(ctx, ["sentiment_signals"], live_calls.live_distress, episodes_table)
    return episodes_table.read(spark)


def stream_assemble_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Build each call's transcript from turns that may be duplicated, late or out of order."""
    ctx = CallCentreContext(spark, folder)
    transcripts_table = ctx.sharded("transcripts", like="call_turns")
    _replay(ctx, ["call_turns"], live_calls.live_transcripts, transcripts_table)
    return transcripts_table.read(spark)


def _replay(
    ctx: CallCentreContext,
    feeds: list[str],
    job: Callable[..., Iterable[StreamingQuery]],
    *args: object,
) -> None:
    """Replay ``feeds`` through ``job(spark, *folders, *args, schedule)``, with one input folder per feed."""
    input_dir = ctx.path("inbox")
    schedule = Schedule(ctx.path("progress"))
    start_queries = partial(
        job, ctx.spark, *(f"{input_dir}/{feed}" for feed in feeds), *args, schedule
    )
    replay({feed: ctx[feed] for feed in feeds}, input_dir, start_queries)
