"""Plans for generating synthetic test data from the real tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from calltide.plans.centre import CallCentreContext
from calltide.sources import rehearsal


def generate_calls(spark: SparkSession, folder: str, copies: int = 1) -> DataFrame:
    """Generate load test data by replaying the full call history on the day after the last load."""
    calls_df = CallCentreContext(spark, folder)["calls"]
    target_date = calls_df.selectExpr(
        "coalesce(date_add(CAST(max(loaded_at) AS DATE), 1), current_date())"
    ).first()[0]
    return rehearsal.generate_calls(calls_df, target_date, copies)


def generate_incident(
    spark: SparkSession,
    folder: str,
    app_tag: str = "Hospital cover check",
    n: int | None = None,
) -> DataFrame:
    """Generate synthetic calls about the earliest known incident, starting an hour after it began.

    Returns exactly ``n`` calls. The default is three per 250 historical calls, with a minimum of 90.
    """
    ctx = CallCentreContext(spark, folder)
    n = (
        max(rehearsal.DEFAULT_DRILL_CALLS, ctx["calls"].count() // 250 * 3)
        if n is None
        else n
    )
    incident = ctx["incidents"].orderBy("began_at", "incident_id").first()
    keywords = [keyword for keyword in incident.keywords if keyword]
    start_time = incident.began_at + datetime.timedelta(hours=1)
    return rehearsal.generate_incident(
        ctx["calls"], ctx["agents"], keywords, app_tag, start_time, n=n
    )
