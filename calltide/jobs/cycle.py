"""Incrementally merge the four feeds into one calls table and refresh alerts and the dashboard every four hours."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from calltide.functions.clock import CALL_HOUR, floor_hours
from calltide.functions.expressions import derive, named
from calltide.functions.rules import is_masked
from calltide.jobs.corrections import store_responses
from calltide.jobs.ingestion import CYCLE_HOURS
from calltide.operators.corrections import (
    SCORE_TRACKING_COLUMNS,
    SURVEY_TRACKING_COLUMNS,
    UPDATE_TRACKING_COLUMNS,
    apply_responses,
    apply_updates,
    fill_in_scores,
    get_latest_updates,
)
from calltide.operators.dashboards import DIMENSION_EXPR, DIMENSIONS
from calltide.operators.detector import Detector
from calltide.operators.joins import prepare_lookup
from calltide.operators.scoring import Scorer
from calltide.operators.signals import (
    SIGNAL_SUMMARY_TYPES,
    attach_signal_summary,
    usable_signals,
)
from calltide.operators.triage import build_alerts
from calltide.session import create_local_df, run_concurrently
from calltide.sources.catalog import (
    qualified,
    read_or_empty,
    read_table,
    replace_partitions,
    write_table,
)
from calltide.sources.schemas import ARRIVAL_TIME_COLUMNS, SCHEMAS
from calltide.sources.sharded import ShardedTable
from calltide.sources.validation import require_columns

FEEDS = ("calls", "call_updates", "sentiment_signals", "surveys")

CALLS_TABLE = "current_calls"
SIGNALS_TABLE = "usable_signals"
ALERTS_TABLE = "current_alerts"
SUBTOTALS_TABLE = "current_subtotals"
DASHBOARD_TABLE = "current_dashboard"
PROGRESS_TABLE = "cycle_progress"

_PROGRESS_DDL = "loaded_until timestamp_ntz"
_COUNT_AGGREGATES = {
    "n_calls": "count(*)",
    "n_anomalies": "sum(anomaly_flag)",
    "n_masked": f"count_if({is_masked()})",
    "n_surveyed": "count(response_id)",
    "n_negative_signals": "sum(n_negative)",
}


def run_cycles(
    feeds: Mapping[str, DataFrame],
    until: datetime.datetime | None,
    scorer: Scorer,
    detector: Detector,
    schema: str | None = None,
) -> None:
    """Process all four-hour cycles of ``FEEDS`` that have ended by ``until`` and are not yet loaded.

    Pass ``until=None`` only if the feeds will receive no more data. Responses and signals are stored
    in separate tables, so they are applied whether they arrive before or after their call. Only the
    affected shards are rebuilt, and only new and changed texts in them are scored. Every step is
    idempotent and the watermark is saved last, so the next run completes an interrupted one.
    """
    spark = feeds["calls"].sparkSession
    progress_table = qualified(PROGRESS_TABLE, schema)
    for feed in FEEDS:
        require_columns(feeds[feed], StructType.fromDDL(SCHEMAS[feed]).names)
    since = (
        read_or_empty(spark, progress_table, _PROGRESS_DDL)
        .selectExpr("max(loaded_until)")
        .first()[0]
    )
    # When resuming without ``until``, read all remaining rows and observe the new watermark during the scan.
    until = None if since and until is None else _get_last_cycle_end(feeds, until)
    observations = {feed: Observation() for feed in FEEDS}
    batches = {
        feed: _filter_due_rows(
            feeds[feed], ARRIVAL_TIME_COLUMNS[feed], since, until, observations[feed]
        )
        for feed in FEEDS
    }

    calls = ShardedTable.fitted_to(
        qualified(CALLS_TABLE, schema), feeds["calls"], journaled=True
    )
    signals = replace(calls, name=qualified(SIGNALS_TABLE, schema))
    calls.create(detector.flag(scorer.with_sentiment(feeds["calls"])))
    calls.recover(spark)
    calls.widen(
        spark,
        UPDATE_TRACKING_COLUMNS
        | SCORE_TRACKING_COLUMNS
        | SURVEY_TRACKING_COLUMNS
        | SIGNAL_SUMMARY_TYPES,
    )
    (
        (incoming, call_shards),
        (updates, update_shards),
        (responses, response_shards),
        signal_shards,
    ) = run_concurrently(
        spark,
        partial(calls.locate, batches["calls"]),
        partial(calls.locate, batches["call_updates"]),
        partial(store_responses, calls, batches["surveys"], schema),
        partial(
            signals.add_once,
            usable_signals(batches["sentiment_signals"], drop_copies=False),
        ),
    )
    until = until or max(
        filter(None, (obs.get["cycle_end"] for obs in observations.values())),
        default=since,
    )

    if shards := sorted(
        {*call_shards, *update_shards, *response_shards, *signal_shards}
    ):
        stored = calls.read(spark, shards)
        placement = calls.placement(stored, incoming, updates)
        merged = (
            _add_new_calls(stored, incoming)
            .transform(apply_updates, get_latest_updates(updates))
            .transform(fill_in_scores, scorer)
            .transform(placement.place)
            .transform(
                apply_responses, responses.read(spark, shards), placement.left_join
            )
            .transform(
                attach_signal_summary,
                signals.read(spark, shards),
                placement.left_join,
                drop_copies=False,
            )
        )
        calls.replace_placed(detector.flag(merged), shards)
    _publish(spark, calls, shards, schema)
    write_table(
        create_local_df(spark, [(until,)], _PROGRESS_DDL), progress_table, mode="append"
    )


def _get_last_cycle_end(
    feeds: Mapping[str, DataFrame], until: datetime.datetime | None
) -> datetime.datetime | None:
    if until is not None:
        return until.replace(
            hour=until.hour - until.hour % CYCLE_HOURS,
            minute=0,
            second=0,
            microsecond=0,
        )
    arrivals = reduce(
        DataFrame.union,
        (
            feeds[feed].selectExpr(f"{ARRIVAL_TIME_COLUMNS[feed]} AS at")
            for feed in FEEDS
        ),
    )
    return arrivals.selectExpr(_cycle_end_expr("max(at)")).first()[0]


def _cycle_end_expr(timestamp: str) -> str:
    return f"{floor_hours(timestamp, CYCLE_HOURS)} + INTERVAL {CYCLE_HOURS} HOURS"


def _filter_due_rows(
    rows: DataFrame,
    at: str,
    since: datetime.datetime | None,
    until: datetime.datetime | None,
    end: Observation,
) -> DataFrame:
    """Filter to rows with ``at`` in ``[since, until)``, observing the latest row's ``cycle_end`` in ``end``.

    Materialize the result before any shuffle: Spark discards metrics observed upstream of an empty shuffle.
    """
    rows = rows.filter(f"{at} >= TIMESTAMP_NTZ '{since}'") if since else rows
    rows = rows.filter(f"{at} < TIMESTAMP_NTZ '{until}'") if until else rows
    return rows.observe(end, *named(cycle_end=_cycle_end_expr(f"max({at})")))


def _add_new_calls(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append calls not yet stored. Existing calls came from an earlier attempt or a correction and are unchanged."""
    existing_ids = prepare_lookup(
        stored.select("call_id").join(incoming, "call_id", "left_semi")
    )
    new_calls = derive(
        incoming.join(existing_ids, "call_id", "left_anti"), outcome="'inserted'"
    )
    return stored.unionByName(new_calls, allowMissingColumns=True).select(
        *stored.columns
    )


def _publish(
    spark: SparkSession, calls: ShardedTable, shards: Sequence[int], schema: str | None
) -> None:
    """Refresh the alerts and subtotals of ``shards``, then roll up the dashboard without scanning other calls."""
    affected_calls = calls.read(spark, shards)
    subtotals_table = qualified(SUBTOTALS_TABLE, schema)
    subtotals = (
        derive(affected_calls, call_hour=CALL_HOUR, shard=calls.shard)
        .groupingSets(
            [*(["shard", column] for column in DIMENSIONS), ["shard"]],
            "shard",
            *DIMENSIONS,
        )
        .agg(
            *named(
                dimension=DIMENSION_EXPR,
                **_COUNT_AGGREGATES,
                total_score="sum(average_score)",
            )
        )
    )
    alerts = replace(calls, name=qualified(ALERTS_TABLE, schema), journaled=False)
    run_concurrently(
        spark,
        partial(alerts.replace, build_alerts(affected_calls), shards),
        partial(replace_partitions, subtotals, subtotals_table, "shard", shards),
    )
    totals = named(
        **{name: f"sum({name})" for name in _COUNT_AGGREGATES},
        mean_score="sum(total_score) / sum(n_calls)",
    )
    dashboard = (
        read_table(spark, subtotals_table)
        .groupBy("dimension", *DIMENSIONS)
        .agg(*totals)
    )
    write_table(dashboard, DASHBOARD_TABLE, schema)
