"""Hourly streaming aggregates for the live dashboard."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from calltide.functions.clock import CALL_HOUR
from calltide.functions.expressions import derive, named
from calltide.operators.detector import Detector
from calltide.operators.emergence import SurgeRule, count_negative_calls
from calltide.operators.joins import join_null_safe
from calltide.operators.scoring import Scorer
from calltide.sources.sharded import ShardedTable
from calltide.streaming.runtime import Schedule, read_feed

# State is one row per hour or topic-hour regardless of call volume, and tasks pre-aggregate before the shuffle.
# Only very high topic cardinality needs more partitions; the count cannot be changed after the first run.
STATE_PARTITIONS = 2

_TOPIC_HOUR_KEYS = ("app_tag", "call_hour")


def hourly_anomalies(
    spark: SparkSession,
    folder: str,
    target: ShardedTable,
    set_aside: str,
    scorer: Scorer,
    detector: Detector,
    schedule: Schedule,
    lateness_hours: int = 4,
    state_partitions: int = STATE_PARTITIONS,
) -> list[StreamingQuery]:
    """Maintain the call count, anomaly count and mean score per hour, including hours still in progress.

    A call is quarantined in ``set_aside`` if its timestamp is null or after its load time, or if its hour ended
    at least ``lateness_hours`` before the load. This rule is evaluated per row, so it is independent of batch
    boundaries. Files can arrive out of order, so there is no watermark; the state is one row per hour.
    """
    reason_expr = f"""CASE WHEN datetime_stamp IS NULL THEN 'no_time'
                      WHEN datetime_stamp > loaded_at THEN 'future_time'
                      WHEN loaded_at >= {CALL_HOUR} + INTERVAL {lateness_hours + 1} HOURS THEN 'too_late' END"""
    calls_df = derive(read_feed(spark, "calls", folder), reason=reason_expr)
    hourly_df = (
        detector.flag(scorer.with_scores(calls_df.filter("reason IS NULL")))
        .groupBy(*named(call_hour=CALL_HOUR))
        .agg(
            *named(
                n_calls="count(*)",
                n_anomalies="sum(anomaly_flag)",
                mean_score="avg(average_score)",
            )
        )
        .selectExpr(
            "call_hour",
            "n_calls",
            "n_anomalies",
            "100 * n_anomalies / n_calls AS pct",
            "mean_score",
        )
    )
    target.create(hourly_df)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        target.merge(
            batch_df,
            lambda stored_df, new_df: stored_df.join(
                new_df, "call_hour", "left_anti"
            ).unionByName(new_df),
        )

    return [
        schedule.append_to(calls_df.filter("reason IS NOT NULL"), set_aside),
        schedule.for_each_batch(
            hourly_df,
            target.name,
            write_batch,
            "update",
            _small_state_conf(state_partitions),
        ),
    ]


def emerging_issues(
    spark: SparkSession,
    folder: str,
    target: ShardedTable,
    scorer: Scorer,
    schedule: Schedule,
    rule: SurgeRule = SurgeRule(),
    state_partitions: int = STATE_PARTITIONS,
) -> list[StreamingQuery]:
    """Maintain the table of topic-hours with a surge in negative calls, along with ``<target>_counts``.

    Late calls are always counted, and can retract an issue in a later hour by raising its baseline.
    Each batch therefore upserts the changed counts, then re-evaluates those hours and the following
    ``rule.hours`` hours. Other shards are neither read nor written, and each call is scored once.
    """
    counts_table = replace(target, name=f"{target.name}_counts")
    calls_df = read_feed(spark, "calls", folder).filter("datetime_stamp IS NOT NULL")
    counts_df = count_negative_calls(scorer.with_sentiment(calls_df))

    def detect_issues(hourly_df: DataFrame) -> DataFrame:
        return rule.apply(hourly_df).filter("is_emerging").drop("is_emerging")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        changes_df, shards = counts_table.locate(batch_df)
        if shards:
            counts_table.replace(
                _replace_topic_hours(
                    counts_table.read(batch_df.sparkSession, shards),
                    changes_df,
                    changes_df,
                ),
                shards,
            )
            _, window_shards = counts_table.locate(
                _expand_topic_hours(changes_df, -rule.hours, rule.hours)
            )
            issues_df = detect_issues(
                counts_table.read(batch_df.sparkSession, window_shards)
            )
            target.merge(
                _expand_topic_hours(changes_df, 0, rule.hours),
                lambda stored_df, keys_df: _replace_topic_hours(
                    stored_df, keys_df, issues_df
                ),
            )

    counts_table.create(counts_df)
    target.create(detect_issues(counts_table.read(spark)))
    return [
        schedule.for_each_batch(
            counts_df,
            target.name,
            write_batch,
            "update",
            _small_state_conf(state_partitions),
        )
    ]


def _expand_topic_hours(
    keys_df: DataFrame, min_offset: int, max_offset: int
) -> DataFrame:
    """Return the distinct topic-hours from ``min_offset`` to ``max_offset`` hours after each one in ``keys_df``."""
    offsets_df = keys_df.selectExpr(
        *_TOPIC_HOUR_KEYS, f"explode(sequence({min_offset}, {max_offset})) AS shift"
    )
    return offsets_df.selectExpr(
        "app_tag", "call_hour + make_dt_interval(0, shift) AS call_hour"
    ).distinct()


def _replace_topic_hours(
    stored_df: DataFrame, keys_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Replace the topic-hours in ``keys_df`` with their rows from ``updates_df``, dropping those that have none."""
    unchanged_df = join_null_safe(stored_df, keys_df, _TOPIC_HOUR_KEYS, "left_anti")
    return unchanged_df.unionByName(
        join_null_safe(updates_df, keys_df, _TOPIC_HOUR_KEYS, "left_semi")
    )


def _small_state_conf(n_partitions: int) -> dict[str, str]:
    """Set the state partition count and disable no-data micro-batches, which without a watermark only add a commit."""
    return {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
