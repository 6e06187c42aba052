"""Track in-progress calls from streams of turns and sentiment signals.

An event can arrive at any time and change its call's result, so per-call state can never be evicted.
This unbounded history is kept in a table instead of a state store: each micro-batch is appended to an
event log, and the affected calls are recomputed from the log shards that contain them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from calltide.operators.conversations import assemble_transcripts
from calltide.operators.joins import prepare_lookup
from calltide.operators.signals import distress_episodes, filter_distressed_signals
from calltide.session import run_concurrently
from calltide.sources.sharded import ShardedTable
from calltide.streaming.runtime import Schedule, read_feed


def live_distress(
    spark: SparkSession, folder: str, target: ShardedTable, schedule: Schedule
) -> list[StreamingQuery]:
    """Incrementally update the distress episodes table. A late signal may extend an episode or merge two."""
    distressed_df = filter_distressed_signals(
        read_feed(spark, "sentiment_signals", folder)
    )
    return [_rebuild_affected_calls(distressed_df, distress_episodes, target, schedule)]


def live_transcripts(
    spark: SparkSession, folder: str, target: ShardedTable, schedule: Schedule
) -> list[StreamingQuery]:
    """Incrementally update each call's transcript. Late turns are inserted in the correct order."""
    return [
        _rebuild_affected_calls(
            read_feed(spark, "call_turns", folder),
            assemble_transcripts,
            target,
            schedule,
        )
    ]


def _rebuild_affected_calls(
    events_df: DataFrame,
    build_fn: Callable[[DataFrame], DataFrame],
    target: ShardedTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Start a query that logs each micro-batch and recomputes the affected calls in ``target``.

    ``build_fn`` must ignore duplicate events, which also keeps the result correct if a batch is logged twice.
    """
    event_log = replace(target, name=f"{target.name}_log")
    event_log.create(events_df)
    target.create(build_fn(events_df))

    def write_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        batch_df, shards = event_log.locate(batch_df)
        if not shards:
            return
        history_df = event_log.read(spark, shards).unionByName(batch_df)

        def rebuild_calls() -> None:
            call_ids_df = prepare_lookup(batch_df.select("call_id").distinct())
            unchanged_df = target.read(spark, shards).join(
                call_ids_df, "call_id", "left_anti"
            )
            target.replace(
                unchanged_df.unionByName(
                    build_fn(history_df.join(call_ids_df, "call_id", "left_semi"))
                ),
                shards,
            )

        run_concurrently(
            spark, rebuild_calls, lambda: event_log.append(batch_df, shards)
        )

    return schedule.for_each_batch(events_df, target.name, write_batch)
