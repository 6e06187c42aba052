"""Member-level analytics. ``member_number`` is skewed because each broker's number has very many calls."""

from __future__ import annotations

from pyspark.sql import DataFrame

from calltide.functions.clock import CALL_DATE, HOUR, SECOND, micros_between
from calltide.functions.expressions import derive, named
from calltide.functions.rules import IS_NEGATIVE
from calltide.operators.incidents import with_incident_ids
from calltide.operators.scoring import Scorer
from calltide.operators.sequences import with_next_row
from calltide.session import materialize

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

_HAS_MEMBER_AND_TIMESTAMP = "member_number IS NOT NULL AND datetime_stamp IS NOT NULL"


def affected_ids(flagged: DataFrame, id_column: str = "member_number") -> DataFrame:
    """Summarize anomalies for each value of ``id_column`` that has at least one anomalous call."""
    return (
        flagged.dropna(subset=id_column)
        .groupBy(id_column)
        .agg(
            *named(
                n_anomalies="sum(anomaly_flag)",
                n_calls="count(*)",
                last_anomaly_at="max(datetime_stamp) FILTER (WHERE anomaly_flag = 1)",
                worst_score="min(anomaly_score)",
            )
        )
        .filter("n_anomalies > 0")
    )


def approximate_affected_members(scored_df: DataFrame) -> DataFrame:
    """Estimate daily and cumulative counts of distinct members with a negative call, per topic.

    The cumulative count merges the daily HyperLogLog sketches, so member ids are never shuffled.
    """
    return (
        scored_df.filter(_HAS_MEMBER_AND_TIMESTAMP)
        .filter(IS_NEGATIVE)
        .groupBy("app_tag", *named(call_date=CALL_DATE))
        .agg(
            *named(
                n_calls="count(*)",
                members=f"hll_sketch_agg(xxhash64(member_number), {HLL_LG_CONFIG_K})",
            )
        )
        .transform(
            derive,
            so_far="hll_union_agg(members) OVER (PARTITION BY app_tag ORDER BY call_date)",
        )
        .transform(
            derive,
            n_members="hll_sketch_estimate(members)",
            members_to_date="hll_sketch_estimate(so_far)",
        )
        .drop("members", "so_far")
    )


def find_repeat_contacts(calls_df: DataFrame, within_hours: int = 72) -> DataFrame:
    """Return calls followed by another call from the same member within ``within_hours``."""
    contacts_df = calls_df.filter(_HAS_MEMBER_AND_TIMESTAMP).select(
        "call_id", "member_number", "datetime_stamp", "app_tag", "fcr"
    )
    return (
        with_next_row(contacts_df, "member_number", ["datetime_stamp", "call_id"])
        .transform(derive, gap=micros_between("datetime_stamp", "next.datetime_stamp"))
        .filter(f"gap <= {within_hours * HOUR}")
        .selectExpr(
            "call_id",
            "member_number",
            "next.call_id AS next_call_id",
            f"gap div {SECOND} AS gap_seconds",
            "coalesce(app_tag = next.app_tag, false) AS same_topic",
            "fcr <=> 1 AS claimed_resolved",
        )
    )


def find_members_for_outreach(
    calls_df: DataFrame, incidents_df: DataFrame, scorer: Scorer
) -> DataFrame:
    """Return members affected by an incident whose latest call was unresolved or ended with negative sentiment.

    Transcripts are matched and scored in one scan, and only narrow rows are shuffled.
    """
    scored_df = with_incident_ids(
        scorer.with_sentiment(calls_df.filter(_HAS_MEMBER_AND_TIMESTAMP)), incidents_df
    )
    call_struct = "struct(datetime_stamp, call_id, fcr, last_polarity)"
    scored_df = materialize(
        scored_df.select("member_number", "incident_ids", *named(call=call_struct))
    )
    affected_df = (
        scored_df.selectExpr(
            "explode(incident_ids) AS incident_id", "member_number", "call"
        )
        .groupBy("incident_id", "member_number")
        .agg(
            *named(
                n_incident_calls="count(*)", first_call_at="min(call.datetime_stamp)"
            )
        )
    )
    needs_follow_up_df = (
        scored_df.groupBy("member_number")
        .agg(*named(latest="max(call)"))
        .filter("latest.fcr = 0 OR latest.last_polarity < 0")
        .selectExpr(
            "member_number", "latest.call_id AS latest_call_id", "latest.last_polarity"
        )
    )
    return needs_follow_up_df.join(affected_df, "member_number").select(
        *affected_df.columns, "latest_call_id", "last_polarity"
    )
