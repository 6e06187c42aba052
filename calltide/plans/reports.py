"""Plans that build the tables for charts, dashboards and recurring reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltide.config import METRICS
from calltide.functions.expressions import derive
from calltide.jobs.corrections import refresh_hourly_metrics
from calltide.operators import dashboards, distributions, members, triage
from calltide.operators.corrections import with_update_columns
from calltide.plans.centre import CallCentreContext
from calltide.sources.sharded import BY_CALL_WEEK, ShardedTable


def summary_by_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize ratings and sentiment for flagged and normal calls."""
    ctx = CallCentreContext(spark, folder)
    return distributions.summary_by_flag(ctx.flagged(*METRICS), ctx["calls"].count())


def distribution_by_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of ratings and sentiment for flagged and normal calls."""
    ctx = CallCentreContext(spark, folder)
    stats_df = distributions.box_statistics(
        ctx.flagged(*METRICS), "anomaly_flag", ctx["calls"].count()
    )
    return stats_df.selectExpr("metric", "* EXCEPT (metric)")


def points_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return all data points for the hourly rating and sentiment plots, with anomalies flagged."""
    return distributions.hourly_points(
        CallCentreContext(spark, folder).flagged("call_id", "datetime_stamp", *METRICS)
    )


def distribution_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of ratings and sentiment for each topic."""
    scored_df, n_calls = CallCentreContext(spark, folder).scored_once(
        "app_tag", *METRICS
    )
    return distributions.box_statistics(scored_df, "app_tag", n_calls)


def distribution_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of ratings and sentiment for each hour."""
    scored_df, n_calls = CallCentreContext(spark, folder).scored_once(
        "datetime_stamp", *METRICS
    )
    return distributions.box_statistics(
        distributions.with_call_hour(scored_df), "call_hour", n_calls
    )


def approx_distribution_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate hourly quartiles in a single pass."""
    scored_df = CallCentreContext(spark, folder).scored()
    return distributions.approximate_quartiles(
        distributions.with_call_hour(scored_df), "call_hour"
    )


def anomaly_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the distributions of flagged and normal calls within each topic and each hour."""
    return distributions.anomaly_overlay(
        CallCentreContext(spark, folder).flagged("app_tag", "datetime_stamp", *METRICS)
    )


def anomaly_share_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of calls flagged in each hour."""
    return distributions.anomaly_share_by_hour(
        CallCentreContext(spark, folder).flagged("datetime_stamp")
    )


def scatter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the points for the topic scatter plots: all anomalies and a representative sample of normal calls."""
    plot_columns = ["nps", "ncr", "average_score"]
    flagged_df = CallCentreContext(spark, folder).flagged(
        "call_id", "app_tag", *plot_columns
    )
    return distributions.sample_scatter_points(
        flagged_df.select("call_id", "app_tag", "anomaly_flag", *plot_columns)
    )


def anomaly_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dashboard table: calls, anomalies and sentiment by agent, hour and topic, and in total."""
    ctx = CallCentreContext(spark, folder)
    flagged_df = ctx.flagged(
        "agent_id", "datetime_stamp", "app_tag", "average_score", "average_polarity"
    )
    return ctx.publish(dashboards.anomaly_dashboard(flagged_df), "dashboard")


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Write hourly metrics, then incrementally refresh only the groups affected by the change feed."""
    ctx = CallCentreContext(spark, folder)
    scored_table = ctx.sharded("call_sentiment", like="calls")
    metrics_table = ShardedTable(ctx.table("figures"), BY_CALL_WEEK)
    columns = [
        "call_id",
        "app_tag",
        "datetime_stamp",
        "loaded_at",
        "average_score",
        "average_polarity",
    ]
    scored_table.load(with_update_columns(ctx.scored().select(*columns)))
    metrics_table.load(
        derive(
            dashboards.compute_hourly_metrics(scored_table.read(spark)),
            refreshed="false",
        )
    )
    refresh_hourly_metrics(metrics_table, scored_table, ctx["call_updates"], ctx.scorer)
    return metrics_table.read(spark)


def region_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sentiment and anomalies by region, language and channel, with all subtotals."""
    ctx = CallCentreContext(spark, folder)
    flagged_df = ctx.flagged(
        "agent_id", "lang", "channel", "average_score", "average_polarity"
    )
    return dashboards.region_rollup(flagged_df, ctx["agents"])


def agent_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each agent's ratings, sentiment recovery and anomalies, to identify who needs retraining."""
    ctx = CallCentreContext(spark, folder)
    return dashboards.agent_scorecard(
        ctx.flagged("agent_id", "fcr", "nps", "ncr", "trajectory"), ctx["agents"]
    )


def call_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count calls per theme and half hour of the day, showing peaks and any calls outside business hours."""
    return dashboards.compute_call_volume_profile(
        CallCentreContext(spark, folder)["calls"]
    )


def survey_sentiment_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the agreement between survey ratings and call sentiment for each topic."""
    return dashboards.compute_survey_agreement(
        CallCentreContext(spark, folder).scored()
    )


def recent_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most recent anomalies."""
    ctx = CallCentreContext(spark, folder)
    flagged_df = ctx.flagged(
        "call_id", "datetime_stamp", "member_number", "agent_id", "app_tag"
    )
    return triage.recent_anomalies(flagged_df, ctx["calls"])


def affected_ids(
    spark: SparkSession, folder: str, id_column: str = "member_number"
) -> DataFrame:
    """Return the ``id_column`` values (members by default) with at least one anomalous call."""
    return members.affected_ids(
        CallCentreContext(spark, folder).flagged(id_column, "datetime_stamp"), id_column
    )


def approx_affected_members(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of members with a negative call, per topic and day and cumulatively."""
    return members.approximate_affected_members(
        CallCentreContext(spark, folder).scored()
    )
