"""A restartable streaming job that ingests call files and maintains the alert and dashboard tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from calltide.functions.clock import CALL_DATE
from calltide.functions.expressions import derive, named
from calltide.functions.rules import is_masked
from calltide.operators.corrections import filter_newer_changes
from calltide.operators.detector import Detector
from calltide.operators.joins import upsert_rows
from calltide.operators.scoring import Scorer
from calltide.operators.sequences import get_latest_records
from calltide.operators.triage import build_alerts
from calltide.session import run_concurrently
from calltide.sources import deliveries
from calltide.sources.catalog import (
    qualified,
    read_table,
    replace_partitions,
    write_table,
)
from calltide.sources.sharded import ShardedTable
from calltide.streaming.runtime import Schedule, create_file_stream_reader, read_feed

QUARANTINE_TABLE = "monitor_quarantine"
CALLS_TABLE = "monitor_calls"
ALERTS_TABLE = "monitor_alerts"
SUBTOTALS_TABLE = "monitor_subtotals"
DASHBOARD_TABLE = "monitor_dashboard"


def monitor_calls(
    spark: SparkSession,
    folder: str,
    schema: str | None,
    scorer: Scorer,
    detector: Detector,
    schedule: Schedule,
    numbered: bool = False,
    history: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Quarantine, score, alert on and aggregate the calls arriving in ``folder``, writing to tables in ``schema``.

    The input is JSON Lines files or, with ``numbered``, Parquet files of lines that already include their
    file name and line number. The latest record for a call replaces earlier ones in every table.
    Alerts and subtotals are recomputed from the stored calls in the shards a batch affects, so replaying
    a batch is idempotent and the dashboard is aggregated without scanning the calls table.
    On the first run, the shard layout is sized from the call IDs in ``history``, if provided.
    """
    qualify = partial(qualified, schema=schema)
    calls_table = ShardedTable.fitted_to(
        qualify(CALLS_TABLE),
        spark.range(0).toDF("call_id") if history is None else history,
    )
    alerts_table = replace(calls_table, name=qualify(ALERTS_TABLE))

    def score_and_flag(incoming_df: DataFrame) -> DataFrame:
        return detector.flag(scorer.with_sentiment(incoming_df))

    def upsert_calls(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return upsert_rows(
            stored_df,
            score_and_flag(
                filter_newer_changes(incoming_df, stored_df, deliveries.LINE_ORDER)
            ),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        parsed_df = deliveries.parse_and_materialize(
            batch_df if numbered else deliveries.with_line_numbers(batch_df)
        )
        rejected_df = derive(
            deliveries.get_rejected_lines(parsed_df), batch_no=f"{batch_id}L"
        )
        incoming_df = get_latest_records(
            deliveries.get_accepted_calls(parsed_df), "call_id", deliveries.LINE_ORDER
        )
        calls_table.create(score_and_flag(incoming_df))
        _, shards = run_concurrently(
            session,
            partial(
                replace_partitions,
                rejected_df,
                qualify(QUARANTINE_TABLE),
                "batch_no",
                [batch_id],
            ),
            partial(calls_table.merge, incoming_df, upsert_calls),
        )
        affected_df = calls_table.read(session, shards)
        run_concurrently(
            session,
            partial(alerts_table.replace, build_alerts(affected_df), shards),
            partial(
                replace_partitions,
                _aggregate_subtotals(affected_df, calls_table.shard),
                qualify(SUBTOTALS_TABLE),
                "shard",
                shards,
            ),
        )
        write_table(
            _build_dashboard(read_table(session, SUBTOTALS_TABLE, schema)),
            DASHBOARD_TABLE,
            schema,
            stage=False,
        )

    if numbered:
        lines_df = read_feed(spark, "landing_lines", folder)
    else:
        lines_df = deliveries.scan_files(create_file_stream_reader(spark), folder)
    return [schedule.for_each_batch(lines_df, qualify(DASHBOARD_TABLE), write_batch)]


def _aggregate_subtotals(flagged_df: DataFrame, shard_expr: str) -> DataFrame:
    return flagged_df.groupBy(
        "app_tag", *named(call_date=CALL_DATE, shard=shard_expr)
    ).agg(
        *named(
            calls="count(*)",
            anomalies="sum(anomaly_flag)",
            masked=f"count_if({is_masked()})",
            score="sum(average_score)",
        )
    )


def _build_dashboard(subtotals_df: DataFrame) -> DataFrame:
    return subtotals_df.groupBy("call_date", "app_tag").agg(
        *named(
            n_calls="sum(calls)",
            n_anomalies="sum(anomalies)",
            n_masked="sum(masked)",
            mean_score="sum(score) / sum(calls)",
        )
    )
