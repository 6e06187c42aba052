"""Plans for ingesting, updating and auditing tables."""

from __future__ import annotations

import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from calltide.config import SCORE_COLUMNS, SCORED_TABLE
from calltide.jobs import corrections, cycle
from calltide.jobs import ingestion as jobs
from calltide.jobs.scoring import score_table
from calltide.operators import audits, reconciliation
from calltide.operators.corrections import SURVEY_ANSWERS
from calltide.operators.signals import attach_signal_summary
from calltide.operators.triage import with_preview
from calltide.plans.centre import CallCentreContext
from calltide.session import collect_bounded, materialize
from calltide.sources.catalog import write_table
from calltide.sources.deliveries import parse_lines
from calltide.sources.schemas import ARRIVAL_TIME_COLUMNS, CALL_ATTRIBUTES, CALL_COLUMNS
from calltide.sources.sharded import ShardedTable
from calltide.sources.spreadsheets import write_calls_csv

MAX_STAFF_ROWS = 1_000_000
FIRST_RUN_CUTOFF = datetime.datetime(2025, 5, 8)
COLUMNS_TO_CHECK = ("summary", "nps", "NCR", "channel", "average_score")


def scan_table(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """Read the calls table by its schema-qualified catalog name."""
    ctx = CallCentreContext(spark, folder)
    ctx.register("calls")
    return jobs.preview_table(spark, "calls", ctx.schema, limit)


def scan_limit(spark: SparkSession, folder: str, limit: int = 1000) -> DataFrame:
    """Read up to ``limit`` arbitrary rows of the calls table, for a preview or a trial run."""
    return scan_table(spark, folder, limit)


def ingest_call_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered JSON lines into a typed table and quarantine invalid records."""
    ctx = CallCentreContext(spark, folder)
    jobs.ingest_lines(
        ctx["landing_lines"], ctx.table("delivered_calls"), ctx.table("quarantine")
    )
    return ctx.read_back("delivered_calls").select(
        "file_name", "line_no", *CALL_COLUMNS
    )


def ingest_cycle(
    spark: SparkSession,
    folder: str,
    first_run_ends: datetime.datetime = FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Load three feeds in four-hour cycles, stopping once and resuming, and return the cycle log."""
    ctx = CallCentreContext(spark, folder)
    feeds = {
        feed: ctx.as_stored(feed)
        for feed in ("call_updates", "sentiment_signals", "surveys")
    }
    for cutoff in (first_run_ends, None):
        jobs.load_cycles(feeds, cutoff, ctx.schema)
    return ctx.read_back(jobs.CYCLE_LOG_TABLE)


def feeds_to_dashboard(
    spark: SparkSession,
    folder: str,
    first_run_ends: datetime.datetime = FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Process all four feeds through one calls table in two runs and return a dashboard snapshot from each."""
    ctx = CallCentreContext(spark, folder)
    snapshots = []
    feeds = {feed: ctx.as_stored(feed) for feed in cycle.FEEDS}
    for run_no, cutoff in enumerate([first_run_ends, None], 1):
        cycle.run_cycles(feeds, cutoff, ctx.scorer, ctx.detector, ctx.schema)
        snapshots.append(
            materialize(
                ctx.read_back(cycle.DASHBOARD_TABLE).selectExpr(
                    f"{run_no} AS run_no", "*"
                )
            )
        )
    return DataFrame.union(*snapshots)


def import_calls_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the calls through a spreadsheet-compatible CSV export, preserving the transcripts."""
    ctx = CallCentreContext(spark, folder)
    write_calls_csv(ctx["calls"], ctx.path("export"))
    jobs.import_csv(spark, ctx.path("export"), ctx.table("imported_calls"))
    return ctx.read_back("imported_calls")


def upsert_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the change feed into a stored copy of the calls, keeping the latest version of each call."""
    ctx = CallCentreContext(spark, folder)
    calls_table = ctx.sharded("calls", like="calls", journaled=True)
    calls_table.load(ctx["calls"])
    corrections.upsert_calls(calls_table, ctx["call_updates"])
    return calls_table.read(spark).select(
        "call_id", "outcome", "update_id", *CALL_ATTRIBUTES
    )


def rescore_changed_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change feed to the scored table, scoring only new and changed texts."""
    ctx = CallCentreContext(spark, folder)
    write_result = score_table(
        spark, ctx.registry, ctx.register("calls"), ctx.table(SCORED_TABLE)
    )
    scored_table = ShardedTable.adopt(spark, write_result.table)
    corrections.rescore_changes(scored_table, ctx["call_updates"], ctx.scorer)
    return scored_table.read(spark).selectExpr(
        "call_id", "score_outcome AS outcome", *SCORE_COLUMNS
    )


def merge_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each call's latest valid survey response into a stored copy of the calls."""
    ctx = CallCentreContext(spark, folder)
    calls_table = ctx.sharded("calls", like="calls", journaled=True)
    calls_table.load(ctx["calls"])
    corrections.merge_surveys(calls_table, ctx["surveys"], ctx.schema)
    return calls_table.read(spark).select(
        "call_id", *SURVEY_ANSWERS, "response_id", "n_responses"
    )


def attach_signal_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Write the calls with a summary of their separately delivered tone signals."""
    ctx = CallCentreContext(spark, folder)
    enriched_df = ctx.publish(
        attach_signal_summary(ctx["calls"], ctx["sentiment_signals"]),
        "calls_with_signals",
    )
    return enriched_df.drop(*CALL_ATTRIBUTES, "loaded_at")


def append_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Append three call sources with different columns to one table, using schema evolution."""
    ctx = CallCentreContext(spark, folder)
    for source in ("incident_calls", "calls", "call_updates"):
        write_table(ctx[source], "deliveries", ctx.schema, mode="append")
    return ctx.read_back("deliveries").select(
        "call_id", "app_tag", "nps", "channel", "loaded_at", "update_id"
    )


def write_local_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the agents table from a pandas DataFrame, applying the same rules as for a Spark DataFrame."""
    ctx = CallCentreContext(spark, folder)
    agents_pdf = collect_bounded(ctx["agents"], MAX_STAFF_ROWS, "agents").to_pandas(
        types_mapper=pd.ArrowDtype
    )
    write_table(agents_pdf, "agents", ctx.schema, required=["agent_id", "agent_name"])
    return ctx.read_back("agents")


def require_columns(
    spark: SparkSession, folder: str, required: tuple[str, ...] = COLUMNS_TO_CHECK
) -> DataFrame:
    """Report which ``required`` columns are missing from the call and survey tables (case-sensitive)."""
    ctx = CallCentreContext(spark, folder)
    tables = {
        name: ctx.as_stored(name) for name in ("calls", "incident_calls", "surveys")
    }
    return audits.find_missing_columns(tables, required)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row and column counts of each feed's table."""
    ctx = CallCentreContext(spark, folder)
    return audits.compute_table_shapes(
        {feed: ctx.as_stored(feed) for feed in ARRIVAL_TIME_COLUMNS}
    )


def null_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each load's shape and the number of its calls with no text to score."""
    return jobs.audit_texts(CallCentreContext(spark, folder).as_stored("calls"))


def text_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return a truncated preview of each call's text, for lists and alerts, along with the full text length."""
    return with_preview(CallCentreContext(spark, folder)["calls"]).select(
        "call_id", "preview", "n_chars"
    )


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the ingestion outcome of every line in every delivered file."""
    return audits.audit_deliveries(
        parse_lines(CallCentreContext(spark, folder)["landing_lines"])
    )


def feed_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feed's arrival latency against the four-hour SLA."""
    ctx = CallCentreContext(spark, folder)
    return audits.compute_feed_latency(
        {feed: ctx[feed] for feed in audits.EVENT_TIME_COLUMNS}
    )


def duplicate_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Find calls logged under multiple IDs and identify which record to keep."""
    return reconciliation.find_duplicate_calls(
        CallCentreContext(spark, folder)["calls"]
    )


def reconcile_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Find calls that appear in captions, tone signals or surveys but have no transcript to score."""
    ctx = CallCentreContext(spark, folder)
    feeds = ("calls", "call_updates", "call_turns", "sentiment_signals", "surveys")
    return reconciliation.find_missing_transcripts(*(ctx[feed] for feed in feeds))
