"""Plans for identifying and investigating distressed calls and incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltide.functions.rules import IS_NEGATIVE
from calltide.operators import (
    cases,
    emergence,
    incidents,
    issues,
    members,
    phrases,
    signals,
    tiers,
    triage,
)
from calltide.operators.detector import flag_by_contamination
from calltide.plans.centre import CallCentreContext


def masked_distress(spark: SparkSession, folder: str) -> DataFrame:
    """Find calls that show distress despite a good survey rating."""
    return triage.masked_distress(CallCentreContext(spark, folder).scored())


def tone_text_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Find calls whose live tone signals and text sentiment have opposite polarity."""
    ctx = CallCentreContext(spark, folder)
    return signals.find_tone_text_discrepancies(
        ctx["calls"], ctx["sentiment_signals"], ctx.scorer
    )


def agent_distress_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each agent's peak 30-minute distress window per day, to show who needed support and when."""
    return signals.agent_distress_peaks(
        CallCentreContext(spark, folder)["sentiment_signals"]
    )


def anomaly_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flagged call with its timestamp, agent, ratings and most negative chunk."""
    ctx = CallCentreContext(spark, folder)
    scored_df = ctx.forest.with_isolation(ctx.scorer.with_worst_chunk(ctx["calls"]))
    columns = [
        "call_id",
        "agent_id",
        "isolation_score",
        *triage.EVIDENCE_COLUMNS,
        *triage.WORST_CHUNK_COLUMNS,
    ]
    return triage.build_anomaly_evidence(
        flag_by_contamination(scored_df.select(*columns)), ctx["agents"]
    )


def emerging_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find the topics and hours in which negative calls exceed their recent baseline."""
    return emergence.emerging_issues(CallCentreContext(spark, folder).scored())


def emerging_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Find the bigrams whose frequency spikes in each day's calls."""
    return phrases.emerging_phrases(CallCentreContext(spark, folder)["calls"])


def discover_issue_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster distressed calls into issues by their text, with key phrases and sample calls for each issue."""
    ctx = CallCentreContext(spark, folder)
    return issues.discover_issues(ctx["calls"], ctx.scorer)


def incident_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Find calls that mention all keywords of a known incident."""
    ctx = CallCentreContext(spark, folder)
    matches_df = incidents.match_incidents(ctx["calls"], ctx["incidents"])
    return matches_df.select(
        "incident_id", "call_id", "member_number", "agent_id", "datetime_stamp"
    )


def incident_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Build an hourly timeline of each known incident: calls, newly affected members and running totals."""
    return incidents.incident_timeline(
        incident_keywords(spark, folder), CallCentreContext(spark, folder)["incidents"]
    )


def incident_handling(spark: SparkSession, folder: str) -> DataFrame:
    """Report which agents handled each incident's calls well, adequately or badly. Only matching calls are scored."""
    ctx = CallCentreContext(spark, folder)
    calls_df = emergence.inject_incident(ctx["calls"], ctx["incident_calls"])
    matches_df = incidents.match_incidents(calls_df, ctx["incidents"])
    return incidents.incident_handling(ctx.scorer.with_sentiment(matches_df))


def member_outreach(spark: SparkSession, folder: str) -> DataFrame:
    """Write the callback list: members affected by an incident whose latest call still ended negatively."""
    ctx = CallCentreContext(spark, folder)
    return ctx.publish(
        members.find_members_for_outreach(ctx["calls"], ctx["incidents"], ctx.scorer),
        "call_backs",
    )


def repeat_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Find calls after which the member called again within three days, whether or not marked as resolved."""
    return members.find_repeat_contacts(CallCentreContext(spark, folder)["calls"])


def cluster_distressed_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster calls that started in distress into three handling tiers based on how they ended."""
    return tiers.cluster_handling_tiers(CallCentreContext(spark, folder).scored())


def link_distress_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Group negative calls into cases linked by member and by incident."""
    ctx = CallCentreContext(spark, folder)
    return cases.link_cases(
        incidents.with_incident_ids(ctx.scored().filter(IS_NEGATIVE), ctx["incidents"])
    )
