"""Group related negative calls into cases so that each case is investigated once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from calltide.functions.clock import HOUR, to_micros
from calltide.functions.expressions import derive, named
from calltide.operators.components import components_by_min_node
from calltide.operators.joins import prepare_lookup, lookup_join
from calltide.session import materialize


def link_cases(calls: DataFrame, within_hours: int = 24) -> DataFrame:
    """Assign each call to a case, linking calls that share an incident or are from one member and close in time.

    ``calls`` must have the array column ``incident_ids``. To avoid a pairwise self-join, each member's
    calls are sessionized first. Sessions then link incidents to each other, so the iterative
    connected components algorithm only runs on the small incident graph.
    """
    calls = materialize(
        calls.select(
            "call_id",
            "member_number",
            "incident_ids",
            *named(at=to_micros("datetime_stamp")),
        )
    )
    sessionized = _sessionize_calls(calls, within_hours * HOUR)

    session_incidents = sessionized.selectExpr(
        "spell_id", "explode(incident_ids) AS incident_id"
    ).distinct()
    session_incidents = materialize(
        derive(
            session_incidents,
            first_incident="min(incident_id) OVER (PARTITION BY spell_id)",
        )
    )
    clusters = components_by_min_node(
        session_incidents.select("first_incident", "incident_id")
    ).toDF("incident_id", "cluster")
    session_clusters = session_incidents.filter("incident_id = first_incident").join(
        clusters, "incident_id"
    )

    # A case is either an incident cluster with all its sessions, or a single session with no incidents.
    case_keys = ["cluster", "spell_id"]
    case_calls = derive(
        lookup_join(
            sessionized,
            session_clusters.select("spell_id", "cluster"),
            ["spell_id"],
            "left",
        ),
        spell_id="CASE WHEN cluster IS NULL THEN spell_id END",
    )
    case_stats = case_calls.groupBy(*case_keys).agg(
        *named(
            case_id="min(call_id)",
            case_calls="count(*)",
            case_members="count(DISTINCT member_number)",
        )
    )
    return lookup_join(case_calls, case_stats, case_keys).select(
        "call_id", "case_id", "case_calls", "case_members"
    )


def _sessionize_calls(calls: DataFrame, max_gap_micros: int) -> DataFrame:
    """Add the session ID ``spell_id``, shared by a member's consecutive calls at most ``max_gap_micros`` apart.

    A member's calls in one time bucket of that length always share a session, so the window runs
    over buckets rather than calls and stays small however often the member calls.
    """
    calls = derive(calls, period=f"at - pmod(at, {max_gap_micros})")
    has_member_and_time = "member_number IS NOT NULL AND at IS NOT NULL"
    member_window = "OVER (PARTITION BY member_number ORDER BY period)"
    bucket_sessions = (
        calls.filter(has_member_and_time)
        .groupBy("member_number", "period")
        .agg(*named(first_at="min(at)", last_at="max(at)", a_call="min(call_id)"))
        .transform(
            derive,
            opening_call=f"IF(first_at - lag(last_at) {member_window} <= {max_gap_micros}, NULL, a_call)",
        )
        .selectExpr(
            "member_number",
            "period",
            f"last(opening_call) IGNORE NULLS {member_window} AS spell_id",
        )
    )
    sessionized = calls.join(
        prepare_lookup(bucket_sessions), ["member_number", "period"]
    )
    return sessionized.unionByName(
        derive(calls.filter(f"NOT ({has_member_and_time})"), spell_id="call_id")
    )
