"""Streaming jobs that score calls as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from calltide.config import TABLE_FORMAT
from calltide.operators.corrections import (
    UPDATE_COLUMNS,
    filter_newer_changes,
    get_latest_updates,
)
from calltide.operators.joins import upsert_rows
from calltide.operators.scoring import Scorer
from calltide.sources.sharded import ShardedTable
from calltide.streaming.runtime import Schedule, read_feed


def ingest_and_score(
    spark: SparkSession,
    folder: str,
    target: str,
    scorer: Scorer,
    schedule: Schedule,
    table_format: str = TABLE_FORMAT,
) -> list[StreamingQuery]:
    """Score each call arriving in ``folder`` and append it to ``target`` exactly once. The query is stateless."""
    calls_df = read_feed(spark, "calls", folder, required=[scorer.text_column])
    return [
        schedule.append_to(
            scorer.with_scores(calls_df), target, table_format=table_format
        )
    ]


def upsert_scores(
    spark: SparkSession,
    folder: str,
    target: ShardedTable,
    scorer: Scorer,
    schedule: Schedule,
) -> list[StreamingQuery]:
    """Upsert one scored row per call from the change feed. Duplicate and stale updates are dropped before scoring."""
    updates_df = read_feed(spark, "call_updates", folder)
    target.create(scorer.with_scores(updates_df.select(*UPDATE_COLUMNS)))

    def score_and_upsert(stored_df: DataFrame, latest_df: DataFrame) -> DataFrame:
        return upsert_rows(
            stored_df, scorer.with_scores(filter_newer_changes(latest_df, stored_df))
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        target.merge(get_latest_updates(batch_df), score_and_upsert)

    return [schedule.for_each_batch(updates_df, target.name, write_batch)]
