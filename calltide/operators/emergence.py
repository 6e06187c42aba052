"""Detect per-topic surges in negative calls, and evaluate detectors on injected incidents.

An incident is a burst of similar calls, which mask each other in outlier detection. Comparing
negative call counts with a rolling baseline catches incidents that the Isolation Forest misses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from calltide.functions.clock import CALL_HOUR, HOUR, to_micros
from calltide.functions.expressions import derive, named
from calltide.functions.rules import IS_NEGATIVE, is_masked
from calltide.operators.distributions import with_call_hour
from calltide.sources.schemas import CALL_COLUMNS
from calltide.sources.validation import require_columns


@dataclass(frozen=True)
class SurgeRule:
    """Thresholds for flagging a topic-hour as emerging.

    The negative call count must reach both ``min_calls`` and ``factor`` times the hourly mean
    over the preceding ``hours``.
    """

    hours: int = 4
    factor: float = 2.0
    min_calls: int = 2

    def apply(self, counts_df: DataFrame) -> DataFrame:
        """Add ``baseline`` and ``is_emerging`` to ``n_negative`` counts by ``app_tag`` and ``call_hour``.

        A topic-hour may span several rows. The window runs over hourly aggregates, not individual calls.
        """
        window_prefix = f"PARTITION BY app_tag ORDER BY {to_micros('call_hour')} div {HOUR} RANGE BETWEEN"
        preceding_total = f"sum(n_negative) OVER ({window_prefix} {self.hours} PRECEDING AND 1 PRECEDING)"
        current_total = (
            f"sum(n_negative) OVER ({window_prefix} CURRENT ROW AND CURRENT ROW)"
        )
        threshold = f"greatest({self.min_calls}, {self.factor} * baseline)"
        return (
            derive(
                counts_df,
                baseline=f"coalesce({preceding_total}, 0) / {self.hours}",
                in_hour=current_total,
            )
            .transform(
                derive, is_emerging=f"call_hour IS NOT NULL AND in_hour >= {threshold}"
            )
            .drop("in_hour")
        )


def count_negative_calls(scored: DataFrame) -> DataFrame:
    """Count negative calls per topic and hour. Supports batch and streaming DataFrames."""
    return (
        with_call_hour(scored)
        .filter(IS_NEGATIVE)
        .groupBy("app_tag", "call_hour")
        .agg(*named(n_negative="count(*)"))
    )


def emerging_issues(scored: DataFrame, rule: SurgeRule = SurgeRule()) -> DataFrame:
    """Return each topic-hour that has negative calls, with its ``baseline`` and ``is_emerging`` flag."""
    return rule.apply(count_negative_calls(scored))


def inject_incident(calls_df: DataFrame, incident_calls_df: DataFrame) -> DataFrame:
    """Union regular and incident calls, labelled by ``is_incident``. Missing columns are filled with null."""
    injected_df = require_columns(incident_calls_df, CALL_COLUMNS).selectExpr(
        "true AS is_incident", "*"
    )
    return calls_df.selectExpr("false AS is_incident", "*").unionByName(
        injected_df, allowMissingColumns=True
    )


def summarize_drill_detections(
    flagged_df: DataFrame, rule: SurgeRule = SurgeRule()
) -> DataFrame:
    """Summarize each detector's detections, with one row for injected calls and one for regular calls."""
    counts_df = flagged_df.groupBy(
        "is_incident", "app_tag", *named(call_hour=CALL_HOUR)
    ).agg(
        *named(
            calls="count(*)",
            n_negative=f"count_if({IS_NEGATIVE})",
            flagged="sum(anomaly_flag)",
            masked=f"count_if({is_masked()})",
            isolation="sum(isolation_score)",
        )
    )
    return (
        rule.apply(counts_df)
        .groupBy("is_incident")
        .agg(
            *named(
                n_calls="sum(calls)",
                n_negative="sum(n_negative)",
                n_emerging="sum(IF(is_emerging, n_negative, 0))",
                first_emerging_hour="min(call_hour) FILTER (WHERE is_emerging AND n_negative > 0)",
                n_flagged="sum(flagged)",
                mean_isolation="sum(isolation) / sum(calls)",
                n_masked="sum(masked)",
            )
        )
    )


def evaluate_detectors(
    flagged_df: DataFrame, rule: SurgeRule = SurgeRule()
) -> DataFrame:
    """Compute each detector's confusion matrix, precision and recall against ``is_incident``."""
    unpivot_expr = "stack(3, 'forest', n_flagged, 'masked', n_masked, 'emerging', n_emerging) AS (detector, n_raised)"
    return (
        summarize_drill_detections(flagged_df, rule)
        .selectExpr("is_incident", "n_calls", unpivot_expr)
        .groupBy("detector")
        .agg(
            *named(
                true_pos="sum(IF(is_incident, n_raised, 0))",
                false_pos="sum(IF(is_incident, 0, n_raised))",
                false_neg="sum(IF(is_incident, n_calls - n_raised, 0))",
                true_neg="sum(IF(is_incident, 0, n_calls - n_raised))",
            )
        )
        .transform(
            derive,
            precision_rate="try_divide(true_pos, true_pos + false_pos)",
            recall_rate="try_divide(true_pos, true_pos + false_neg)",
        )
    )
