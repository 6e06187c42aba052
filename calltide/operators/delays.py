"""Backtest each detector's time to detect each incident, without rerunning it for every load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from calltide.config import CONTAMINATION
from calltide.functions.clock import CALL_HOUR, HOUR, micros_between
from calltide.functions.expressions import derive, named
from calltide.functions.rules import IS_NEGATIVE, is_masked
from calltide.operators.emergence import SurgeRule
from calltide.operators.joins import prepare_lookup, join_null_safe
from calltide.session import collect_bounded, create_local_df, materialize

MAX_LOADS = 1_000_000
SCORE_BINS = 4096


def compute_detection_delay(
    calls: DataFrame,
    incidents: DataFrame,
    contamination: float = CONTAMINATION,
    rule: SurgeRule = SurgeRule(),
) -> DataFrame:
    """Find the first load at which each detector would have flagged one of each incident's calls.

    Each load is evaluated using only the calls loaded up to that point. ``calls`` must have the
    polarity columns, ``isolation_score`` and ``incident_ids``.
    """
    signal_columns = named(
        score="isolation_score",
        is_masked=is_masked(),
        is_negative=IS_NEGATIVE,
        call_hour=CALL_HOUR,
    )
    calls = materialize(
        calls.select("loaded_at", "app_tag", "incident_ids", *signal_columns)
    )
    load_times = sorted(
        collect_bounded(calls.select("loaded_at").distinct(), MAX_LOADS, "loads")[
            0
        ].to_pylist()
    )
    loads = broadcast(
        create_local_df(
            calls.sparkSession,
            list(enumerate(load_times)),
            "load int, loaded_at timestamp_ntz",
        )
    )
    calls = calls.join(loads, "loaded_at")
    incident_calls = materialize(
        calls.selectExpr(
            "explode(incident_ids) AS incident_id", "* EXCEPT (incident_ids)"
        )
    )

    detections = (
        derive(
            _find_isolation_detections(
                calls, incident_calls, len(load_times), contamination
            ),
            detector="'forest'",
        )
        .union(
            incident_calls.filter("is_masked").selectExpr(
                "incident_id", "load", "1L", "'masked'"
            )
        )
        .union(
            derive(
                _find_emerging_detections(calls, incident_calls, rule),
                detector="'emerging'",
            )
        )
        .groupBy("incident_id", "detector", "load")
        .agg(*named(n="sum(n)"))
    )
    first_detections = detections.groupBy("incident_id", "detector").agg(
        *named(load="min(load)", n_raised="min_by(n, load)")
    )
    first_detections = first_detections.join(loads.toDF("load", "detected_at"), "load")
    arrival_counts = incident_calls.groupBy("incident_id", "loaded_at").agg(
        *named(n="count(*)")
    )
    return (
        incidents.selectExpr(
            "incident_id",
            "began_at",
            "explode(array('forest', 'masked', 'emerging')) AS detector",
        )
        .join(first_detections, ["incident_id", "detector"], "left")
        .join(arrival_counts, "incident_id", "left")
        .groupBy("incident_id", "detector", "began_at", "detected_at", "n_raised")
        .agg(
            *named(
                first_loaded_at="min(loaded_at)",
                n_known="sum(n) FILTER (WHERE loaded_at <= detected_at)",
            )
        )
        .transform(
            derive, delay_hours=f"{micros_between('began_at', 'detected_at')} / {HOUR}"
        )
        .select(
            "incident_id",
            "detector",
            "first_loaded_at",
            "detected_at",
            "n_known",
            "n_raised",
            "delay_hours",
        )
    )


def _find_isolation_detections(
    calls: DataFrame, incident_calls: DataFrame, n_loads: int, contamination: float
) -> DataFrame:
    """Return one row per incident call and load at which its score exceeds the threshold as of that load.

    A loaded score exceeds the interpolated threshold if and only if it exceeds ``bar``, the score at the
    quantile's rank rounded down. Cumulative histogram counts locate the bin that holds each load's
    ``bar``, so only that bin is searched.
    """
    score_counts = calls.groupBy("load", "score").agg(*named(n="count(*)"))
    score_counts = materialize(derive(score_counts, bin=f"floor(score * {SCORE_BINS})"))
    bin_window = "OVER (PARTITION BY bin ORDER BY load)"
    threshold_rank = (
        f"floor({1 - contamination}D * (sum(n) OVER (PARTITION BY at_load) - 1))"
    )
    threshold_bins = (
        score_counts.groupBy("load", "bin")
        .agg(*named(n="sum(n)"))
        .transform(
            derive,
            n=f"sum(n) {bin_window}",
            next_load=f"lead(load, 1, {n_loads}) {bin_window}",
        )
        .selectExpr("bin", "n", "explode(sequence(load, next_load - 1)) AS at_load")
        .transform(
            derive,
            rank=f"{threshold_rank} - sum(n) OVER (PARTITION BY at_load ORDER BY bin) + n",
        )
        .filter("rank BETWEEN 0 AND n - 1")
    )
    thresholds = prepare_lookup(
        score_counts.join(prepare_lookup(threshold_bins.drop("n")), "bin")
        .filter("load <= at_load")
        .transform(
            derive, n_through="sum(n) OVER (PARTITION BY at_load ORDER BY score)"
        )
        .filter("n_through > rank")
        .groupBy("at_load")
        .agg(*named(bar="min(score)"))
    )
    return (
        incident_calls.filter(col("score") > thresholds.selectExpr("min(bar)").scalar())
        .selectExpr(
            "incident_id", "score", f"explode(sequence(load, {n_loads - 1})) AS at_load"
        )
        .join(thresholds, "at_load")
        .filter("score > bar")
        .selectExpr("incident_id", "at_load AS load", "1L AS n")
    )


def _find_emerging_detections(
    calls: DataFrame, incident_calls: DataFrame, rule: SurgeRule
) -> DataFrame:
    """Count the negative incident calls loaded so far in each topic-hour that meets the surge rule.

    Only loads that add negative calls to the topic-hour are checked. Baselines never decrease, so no
    other load can be the first to flag a call.
    """
    topic_hour_keys = ["app_tag", "call_hour"]
    count_agg = named(n="count(*)")
    is_eligible = "is_negative AND call_hour IS NOT NULL"
    cumulative_window = "OVER (PARTITION BY app_tag, call_hour ORDER BY load)"
    surges = (
        calls.filter(is_eligible)
        .groupBy(*topic_hour_keys, "load")
        .agg(*count_agg)
        .selectExpr("*", f"explode(sequence(0, {rule.hours})) AS ahead")
        .transform(derive, call_hour="call_hour + make_dt_interval(0, ahead)")
        .transform(
            derive,
            in_hour=f"sum(IF(ahead = 0, n, 0)) {cumulative_window}",
            before=f"sum(IF(ahead > 0, n, 0)) {cumulative_window}",
        )
        .filter(
            f"ahead = 0 AND in_hour >= greatest({rule.min_calls}, {rule.factor} * (before / {rule.hours}))"
        )
        .selectExpr(*topic_hour_keys, "load AS at_load")
    )
    incident_counts = (
        incident_calls.filter(is_eligible)
        .groupBy("incident_id", *topic_hour_keys, "load")
        .agg(*count_agg)
    )
    return (
        join_null_safe(incident_counts, surges, topic_hour_keys)
        .filter("load <= at_load")
        .selectExpr("incident_id", "at_load AS load", "n")
    )
