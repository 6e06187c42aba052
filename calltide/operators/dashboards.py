"""Operational dashboard metrics by agent, hour, topic, region and theme."""

from __future__ import annotations

from pyspark.sql import DataFrame

from calltide.config import RATINGS
from calltide.functions.clock import CALL_HOUR
from calltide.functions.expressions import derive, named
from calltide.functions.rules import (
    POLARITY_THRESHOLD,
    GOOD_RATING,
    IS_NEGATIVE,
    POOR_RATING,
    is_distressed,
    valid_rating,
)
from calltide.operators.distributions import with_call_hour

FIRST_OPEN_SLOT = "08:00"
LAST_OPEN_SLOT = "19:30"

HOURLY_KEYS = ("call_hour", "app_tag")

# Dashboard dimensions, each grouped separately, and the expression that labels a row's grouping set.
DIMENSIONS = ("agent_id", "call_hour", "app_tag")
DIMENSION_EXPR = """CASE WHEN grouping(agent_id) = 0 THEN 'agent' WHEN grouping(call_hour) = 0 THEN 'hour'
                    WHEN grouping(app_tag) = 0 THEN 'topic' ELSE 'all' END"""


def anomaly_dashboard(flagged: DataFrame) -> DataFrame:
    """Aggregate calls, anomalies and sentiment by agent, by hour, by topic and overall in a single pass."""
    measures = {
        "n_calls": "count(*)",
        "n_anomalies": "sum(anomaly_flag)",
        "anomaly_rate": "avg(anomaly_flag)",
        "mean_score": "avg(average_score)",
        "mean_polarity": "avg(average_polarity)",
    }
    return (
        derive(flagged, call_hour=CALL_HOUR)
        .groupingSets([*([column] for column in DIMENSIONS), []], *DIMENSIONS)
        .agg(*named(dimension=DIMENSION_EXPR, **measures))
        .select("dimension", *DIMENSIONS, *measures)
    )


def compute_hourly_metrics(scored: DataFrame) -> DataFrame:
    """Return the call count, negative call count and mean score per hour and topic."""
    measures = named(
        n_calls="count(*)",
        n_negative=f"count_if({IS_NEGATIVE})",
        mean_score="avg(average_score)",
    )
    return with_call_hour(scored).groupBy(*HOURLY_KEYS).agg(*measures)


def region_rollup(flagged: DataFrame, agents: DataFrame) -> DataFrame:
    """Aggregate calls, anomalies and sentiment for every combination of region, language and channel.

    ``rolled_up`` is the grouping ID bitmask: 4, 2 and 1 mark region, language and channel as rolled up.
    Calls are pre-aggregated per agent, so neither the join nor the cube processes individual calls.
    """
    per_agent = flagged.groupBy("agent_id", "lang", "channel").agg(
        *named(
            calls="count(*)",
            anomalies="sum(anomaly_flag)",
            negative=f"count_if({IS_NEGATIVE})",
            total_score="sum(average_score)",
        )
    )
    return (
        per_agent.join(agents.select("agent_id", "site_region"), "agent_id", "left")
        .cube("site_region", "lang", "channel")
        .agg(
            *named(
                rolled_up="CAST(grouping_id() AS INT)",
                n_calls="sum(calls)",
                n_anomalies="sum(anomalies)",
                n_negative="sum(negative)",
                mean_score="sum(total_score) / sum(calls)",
            )
        )
        .selectExpr("rolled_up", "* EXCEPT (rolled_up)")
    )


def agent_scorecard(flagged: DataFrame, agents: DataFrame) -> DataFrame:
    """Return each agent's call volume, ratings and sentiment recovery, ranked within the team by agent rating."""
    per_agent = flagged.groupBy("agent_id").agg(
        *named(
            n_calls="count(*)",
            n_anomalies="sum(anomaly_flag)",
            fcr_rate="avg(fcr) FILTER (WHERE fcr IN (0, 1))",
            mean_nps=f"avg({valid_rating('nps')})",
            mean_ncr=f"avg({valid_rating('ncr')})",
            mean_trajectory="avg(trajectory)",
        )
    )
    rank_expr = "rank() OVER (PARTITION BY team ORDER BY mean_ncr DESC NULLS LAST)"
    return (
        agents.select("agent_id", "team")
        .join(per_agent, "agent_id", "left")
        .fillna(0, ["n_calls", "n_anomalies"])
        .transform(
            derive,
            team_rank=f"CASE WHEN team IS NOT NULL AND mean_ncr IS NOT NULL THEN {rank_expr} END",
        )
    )


def compute_call_volume_profile(calls: DataFrame) -> DataFrame:
    """Count calls per theme and half-hour slot of the day, flagging slots within business hours."""
    return (
        calls.filter("datetime_stamp IS NOT NULL")
        .groupBy(
            "theme",
            *named(
                half_hour="hour(datetime_stamp) * 2 + minute(datetime_stamp) div 30"
            ),
        )
        .agg(*named(n_calls="count(*)"))
        .selectExpr(
            "theme",
            "format_string('%02d:%02d', half_hour div 2, half_hour % 2 * 30) AS slot",
            "n_calls",
            "100 * n_calls / sum(n_calls) OVER (PARTITION BY theme) AS pct",
        )
        .transform(
            derive, in_hours=f"slot BETWEEN '{FIRST_OPEN_SLOT}' AND '{LAST_OPEN_SLOT}'"
        )
    )


def compute_survey_agreement(scored: DataFrame) -> DataFrame:
    """Return mismatch counts and correlations between survey ratings and call sentiment, per topic and rating."""

    def correlation_expr(polarity_column: str) -> str:
        is_defined = f"count(*) >= 3 AND min(points) < max(points) AND min({polarity_column}) < max({polarity_column})"
        stddev_product = f"stddev_pop(points) * stddev_pop({polarity_column})"
        return f"CASE WHEN {is_defined} THEN round(try_divide(covar_pop(points, {polarity_column}), {stddev_product}), 9) END"

    return (
        scored.unpivot(
            ["app_tag", "average_polarity", "last_polarity"],
            list(RATINGS),
            "rating",
            "points",
        )
        .filter("points BETWEEN 1 AND 10 AND average_polarity IS NOT NULL")
        .groupBy("app_tag", "rating")
        .agg(
            *named(
                n_calls="count(*)",
                n_masked=f"count_if(points >= {GOOD_RATING} AND {is_distressed()})",
                n_harsh=f"count_if(points <= {POOR_RATING} AND average_polarity >= {POLARITY_THRESHOLD}D)",
                corr_average=correlation_expr("average_polarity"),
                corr_last=correlation_expr("last_polarity"),
            )
        )
    )
