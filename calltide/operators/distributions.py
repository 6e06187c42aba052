"""Rating and sentiment distributions: overall, by topic, by hour and by anomaly flag.

These tables feed box plots, scatter plots and stacked bar charts. Functions that compute exact
quantiles scan their input more than once, and accept ``n_calls`` if the caller already has the count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from calltide.config import SEED
from calltide.functions.clock import CALL_HOUR
from calltide.functions.expressions import derive, named
from calltide.operators.features import unpivot_metrics
from calltide.operators.joins import join_null_safe, lookup_join
from calltide.operators.quantiles import exact_quantiles

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5

_COUNT_MIN_MAX_AGGS = {
    "n_values": "count(*)",
    "min_value": "min(value)",
    "max_value": "max(value)",
}
_FIVE_NUMBER_SUMMARY = ("min_value", *QUARTILES, "max_value")


def with_call_hour(calls: DataFrame) -> DataFrame:
    """Drop calls with a null timestamp and add ``call_hour``, the timestamp truncated to the hour."""
    return derive(calls.filter("datetime_stamp IS NOT NULL"), call_hour=CALL_HOUR)


def summary_by_flag(flagged: DataFrame, n_calls: int | None = None) -> DataFrame:
    """Return the count, mean, standard deviation, min, median and max of each metric per anomaly flag."""
    keys = ["metric", "anomaly_flag"]
    aggs = {
        **_COUNT_MIN_MAX_AGGS,
        "mean_value": "avg(value)",
        "std_value": "stddev_samp(value)",
    }
    summary = exact_quantiles(
        unpivot_metrics(flagged, ["anomaly_flag"]),
        keys,
        {"median_value": 0.5},
        aggs,
        n_calls,
    )
    return summary.select(
        *keys,
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        "median_value",
        "max_value",
    )


def box_statistics(
    scored: DataFrame, group: str, n_calls: int | None = None
) -> DataFrame:
    """Return the exact quartiles, whiskers and outlier count of each metric per value of ``group``."""
    keys = [group, "metric"]
    values = unpivot_metrics(scored, [group])
    is_inlier = f"value BETWEEN q1 - {WHISKER_IQR_MULTIPLIER}D * (q3 - q1) AND q3 + {WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    return (
        lookup_join(
            values,
            exact_quantiles(values, keys, QUARTILES, _COUNT_MIN_MAX_AGGS, n_calls),
            keys,
        )
        .groupBy(*keys, "n_values", *_FIVE_NUMBER_SUMMARY)
        .agg(
            *named(
                whisker_low=f"min(value) FILTER (WHERE {is_inlier})",
                whisker_high=f"max(value) FILTER (WHERE {is_inlier})",
                n_outliers=f"count_if(NOT {is_inlier})",
            )
        )
    )


def approximate_quartiles(
    scored: DataFrame, group: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles to within ``rank_error`` of the exact ranks in a single pass, using a sketch per group."""
    percentiles_expr = (
        f"percentile_approx(value, array(0.25, 0.5, 0.75), {round(1 / rank_error)})"
    )
    quartiles = {
        name: f"{percentiles_expr}[{index}]" for index, name in enumerate(QUARTILES)
    }
    summary = (
        unpivot_metrics(scored, [group])
        .groupBy(group, "metric")
        .agg(*named(**_COUNT_MIN_MAX_AGGS, **quartiles))
    )
    return summary.select(group, "metric", "n_values", *_FIVE_NUMBER_SUMMARY)


def anomaly_overlay(flagged: DataFrame) -> DataFrame:
    """Return the count, mean, min and max of each metric per anomaly flag, by topic and by hour."""
    measures = {
        "n_values": "count(*)",
        "mean_value": "avg(value)",
        **_COUNT_MIN_MAX_AGGS,
    }
    return _aggregate_by_topic_and_hour(
        flagged, ["metric", "anomaly_flag"], measures, with_total=False
    )


def flagged_against_normal(flagged: DataFrame) -> DataFrame:
    """Compare each metric's mean between anomalous and normal calls: overall, by topic and by hour."""
    measures = {
        "n_values": "count(*)",
        "mean_value": "avg(value)",
        "n_flagged": "count_if(anomaly_flag = 1)",
        "flagged_mean": "avg(value) FILTER (WHERE anomaly_flag = 1)",
        "normal_mean": "avg(value) FILTER (WHERE anomaly_flag = 0)",
    }
    return _aggregate_by_topic_and_hour(flagged, ["metric"], measures, with_total=True)


def anomaly_share_by_hour(flagged: DataFrame) -> DataFrame:
    """Return the count and percentage of each hour's calls per anomaly flag."""
    return (
        with_call_hour(flagged)
        .groupBy("call_hour", "anomaly_flag")
        .agg(*named(n_calls="count(*)"))
        .transform(
            derive, pct="100 * n_calls / sum(n_calls) OVER (PARTITION BY call_hour)"
        )
    )


def hourly_points(flagged: DataFrame) -> DataFrame:
    """Return the data points for the hourly plots: one row per timestamped call and non-null metric."""
    points = unpivot_metrics(
        with_call_hour(flagged),
        ["call_id", "call_hour", "datetime_stamp", "anomaly_flag"],
    )
    return points.selectExpr(
        "call_id",
        "metric",
        "call_hour",
        "datetime_stamp",
        "value metric_value",
        "anomaly_flag",
    )


def sample_scatter_points(
    flagged: DataFrame, per_topic: int = 50, seed: int = SEED
) -> DataFrame:
    """Return all anomalies and a stratified sample of up to ``per_topic`` normal calls per topic.

    ``weight`` is the number of calls a row represents. The calls with the smallest hashes are sampled.
    Each task shuffles only its local top-k rows, so a dominant topic costs no more than a rare one.
    """
    normal_calls = flagged.filter("anomaly_flag = 0")
    row_number_expr = f"row_number() OVER (PARTITION BY app_tag ORDER BY xxhash64({seed}, call_id), call_id)"
    sampled = derive(normal_calls, place=row_number_expr).filter(
        f"place <= {per_topic}"
    )
    weights = normal_calls.groupBy("app_tag").agg(
        *named(weight=f"greatest(count(*) / {per_topic}, 1D)")
    )
    anomalies = derive(flagged.filter("anomaly_flag = 1"), weight="1D")
    return anomalies.unionByName(
        join_null_safe(sampled.drop("place"), weights, ["app_tag"])
    )


def _aggregate_by_topic_and_hour(
    flagged: DataFrame, keys: list[str], measures: dict[str, str], with_total: bool
) -> DataFrame:
    values = unpivot_metrics(
        derive(flagged, call_hour=CALL_HOUR), ["app_tag", "call_hour", "anomaly_flag"]
    )
    grouping_sets = [
        ["app_tag", *keys],
        ["call_hour", *keys],
        *([keys] if with_total else []),
    ]
    dimension_expr = "CASE WHEN grouping(app_tag) = 0 THEN 'topic' WHEN grouping(call_hour) = 0 THEN 'hour' ELSE 'all' END"
    return (
        values.groupingSets(grouping_sets, "app_tag", "call_hour", *keys)
        .agg(*named(dimension=dimension_expr, **measures))
        .filter("dimension != 'hour' OR call_hour IS NOT NULL")
        .select("dimension", "app_tag", "call_hour", *keys, *measures)
    )
