"""Merge call corrections and survey responses into existing tables.

The jobs work on any sharded calls table and can run in any order: each adds its own tracking
columns and passes the other columns through.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from calltide.functions.expressions import derive
from calltide.operators.corrections import (
    SCORE_TRACKING_COLUMNS,
    SURVEY_TRACKING_COLUMNS,
    UPDATE_TRACKING_COLUMNS,
    apply_responses,
    apply_updates,
    fill_in_scores,
    get_latest_updates,
    validate_surveys,
)
from calltide.operators.dashboards import HOURLY_KEYS, compute_hourly_metrics
from calltide.operators.distributions import with_call_hour
from calltide.operators.joins import prepare_lookup, join_null_safe
from calltide.operators.scoring import Scorer
from calltide.session import collect_bounded, materialize, run_concurrently
from calltide.sources.catalog import qualified
from calltide.sources.sharded import BY_RESPONSE_RANGE, ShardedTable

RESPONSES_TABLE = "survey_responses"
PENDING_TABLE = "waiting_responses"
INVALID_TABLE = "invalid_responses"
MAX_TOUCHED_DATES = 100_000


def upsert_calls(calls: ShardedTable, updates: DataFrame) -> None:
    """Upsert new and corrected calls. The table tracks versions, so updates may be replayed or arrive out of order."""
    calls.widen(updates.sparkSession, UPDATE_TRACKING_COLUMNS)
    calls.merge(get_latest_updates(updates), apply_updates)


def rescore_changes(scored: ShardedTable, updates: DataFrame, scorer: Scorer) -> None:
    """Merge updates into a scored table, running the model only on new and changed texts."""
    scored.widen(updates.sparkSession, UPDATE_TRACKING_COLUMNS | SCORE_TRACKING_COLUMNS)
    scored.merge(
        get_latest_updates(updates),
        lambda stored, new: fill_in_scores(apply_updates(stored, new), scorer),
    )


def refresh_hourly_metrics(
    metrics: ShardedTable, scored: ShardedTable, updates: DataFrame, scorer: Scorer
) -> None:
    """Apply updates to the scored calls and recompute the hourly metrics of their old and new groups.

    The metrics are written before the calls, so a rerun after a failure can still find the old groups.
    """
    spark = updates.sparkSession
    scored.widen(spark, UPDATE_TRACKING_COLUMNS)
    latest_updates, call_shards = scored.locate(
        scorer.with_sentiment(get_latest_updates(updates))
    )
    if not call_shards:
        return
    existing = scored.read(spark, call_shards)
    corrected = apply_updates(existing, latest_updates)
    old_and_new = existing.join(latest_updates, "call_id", "left_semi").unionByName(
        latest_updates, allowMissingColumns=True
    )

    def recompute_groups(stored: DataFrame, keys: DataFrame) -> DataFrame:
        keys = prepare_lookup(keys)
        unaffected_calls = scored.read(spark).filter(
            ~expr(scored.shard).isin(*call_shards)
        )
        calls = unaffected_calls.unionByName(corrected).filter(_build_date_filter(keys))
        recomputed = compute_hourly_metrics(
            join_null_safe(with_call_hour(calls), keys, HOURLY_KEYS, "left_semi")
        )
        return join_null_safe(stored, keys, HOURLY_KEYS, "left_anti").unionByName(
            derive(recomputed, refreshed="true")
        )

    metrics.merge(
        with_call_hour(old_and_new).select(*HOURLY_KEYS).distinct(), recompute_groups
    )
    scored.replace(corrected, call_shards)


def merge_surveys(
    calls: ShardedTable, surveys: DataFrame, schema: str | None = None
) -> None:
    """Merge survey responses into a calls table.

    Three auxiliary tables are maintained in ``schema``. ``RESPONSES_TABLE`` holds the deduplicated
    valid responses. A call's survey columns are always derived from all of its responses, so surveys
    may be replayed or split across batches. ``PENDING_TABLE`` holds responses with no matching call
    yet; the first merge after the call arrives applies them. ``INVALID_TABLE`` holds rejected
    responses with their rejection reason.
    """
    spark = surveys.sparkSession
    pending = replace(calls, name=qualified(PENDING_TABLE, schema))
    pending.create(surveys)
    responses, shards = store_responses(
        calls, surveys.unionByName(pending.read(spark)), schema
    )
    calls.recover(spark)
    calls.widen(spark, SURVEY_TRACKING_COLUMNS)
    if shards:
        stored_calls = calls.read(spark, shards)
        stored_responses = responses.read(spark, shards)
        placement = calls.placement(stored_calls)
        calls.replace_placed(
            apply_responses(
                placement.place(stored_calls), stored_responses, placement.left_join
            ),
            shards,
        )
        pending.replace(
            stored_responses.join(calls.read(spark, shards), "call_id", "left_anti"),
            shards,
        )


def store_responses(
    calls: ShardedTable, surveys: DataFrame, schema: str | None
) -> tuple[ShardedTable, list[int]]:
    """Store valid responses sharded like ``calls`` and quarantine the rest.

    Return the responses table and its affected shards.
    """
    responses = replace(calls, name=qualified(RESPONSES_TABLE, schema))
    quarantine = replace(
        calls, name=qualified(INVALID_TABLE, schema), locality=BY_RESPONSE_RANGE
    )
    # Materialize so both writes share one scan. Deduplication is left to ``add_once``.
    validated = materialize(validate_surveys(surveys, drop_copies=False))
    shards, _ = run_concurrently(
        surveys.sparkSession,
        partial(responses.add_once, validated.filter("reason IS NULL").drop("reason")),
        partial(quarantine.add_once, validated.filter("reason IS NOT NULL")),
    )
    return responses, shards


def _build_date_filter(hours: DataFrame) -> str:
    """Build a filter for calls on the dates in ``hours``, using ranges on the raw column to allow file skipping."""
    dates = collect_bounded(
        hours.selectExpr("CAST(call_hour AS DATE)").distinct(),
        MAX_TOUCHED_DATES,
        "dates",
    )
    day_starts = (f"TIMESTAMP_NTZ '{date}'" for date in dates[0].to_pylist())
    return " OR ".join(
        f"datetime_stamp >= {ts} AND datetime_stamp < {ts} + INTERVAL 1 DAY"
        for ts in day_starts
    )
