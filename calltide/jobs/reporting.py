"""Build report tables from the flagged table. Uses stored scores only and never runs a model."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from calltide.operators import dashboards, distributions, emergence, members, triage
from calltide.session import run_concurrently
from calltide.sources.catalog import WriteReport, write_table
from calltide.sources.validation import require_columns


def write_anomaly_analysis(
    flagged_df: DataFrame,
    schema: str | None = None,
    n_calls: int | None = None,
    table_format: str | None = None,
) -> list[WriteReport]:
    """Write the tables that compare anomalous and normal calls: overall, by topic and by hour."""
    hourly_df = distributions.with_call_hour(flagged_df)
    report_builders = {
        "summary_by_flag": partial(distributions.summary_by_flag, flagged_df, n_calls),
        "distribution_by_flag": partial(
            distributions.box_statistics, flagged_df, "anomaly_flag", n_calls
        ),
        "distribution_by_topic": partial(
            distributions.box_statistics, flagged_df, "app_tag", n_calls
        ),
        "distribution_by_hour": partial(
            distributions.box_statistics, hourly_df, "call_hour", n_calls
        ),
        "anomaly_share_by_hour": partial(
            distributions.anomaly_share_by_hour, flagged_df
        ),
        "flagged_against_normal": partial(
            distributions.flagged_against_normal, flagged_df
        ),
    }
    return _write_reports(
        flagged_df.sparkSession, report_builders, schema, table_format
    )


def write_dashboards(
    flagged_df: DataFrame,
    agents_df: DataFrame,
    schema: str | None = None,
    table_format: str | None = None,
) -> list[WriteReport]:
    """Write the operations dashboard tables. The calls must have been scored with polarities."""
    require_columns(flagged_df, ["anomaly_flag", "average_polarity", "trajectory"])
    report_builders = {
        "anomaly_dashboard": partial(dashboards.anomaly_dashboard, flagged_df),
        "region_rollup": partial(dashboards.region_rollup, flagged_df, agents_df),
        "agent_scorecard": partial(dashboards.agent_scorecard, flagged_df, agents_df),
        "emerging_issues": partial(emergence.emerging_issues, flagged_df),
        "masked_distress": partial(triage.masked_distress, flagged_df),
        "recent_anomalies": partial(triage.recent_anomalies, flagged_df, flagged_df),
        "affected_members": partial(members.affected_ids, flagged_df),
    }
    return _write_reports(
        flagged_df.sparkSession, report_builders, schema, table_format
    )


def _write_reports(
    spark: SparkSession,
    report_builders: Mapping[str, Callable[[], DataFrame]],
    schema: str | None,
    table_format: str | None,
) -> list[WriteReport]:
    def write_report(table_name: str) -> WriteReport:
        return write_table(
            report_builders[table_name](), table_name, schema, table_format=table_format
        )

    return run_concurrently(
        spark, *(partial(write_report, table_name) for table_name in report_builders)
    )
