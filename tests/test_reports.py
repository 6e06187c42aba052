"""Test the report operators on small synthetic inputs against hand-computed values."""

import math

import pytest

from calltide.config import METRICS
from calltide.operators import (
    audits,
    dashboards,
    delays,
    distributions,
    emergence,
    incidents,
    members,
    reconciliation,
    signals,
    triage,
)
from calltide.sources.schemas import SCHEMAS
from tests.support import (
    assert_close,
    at,
    expected_confidence,
    make_df,
    collect_sorted_rows,
)

DOUBLE_COLUMNS = [
    *METRICS[2:],
    "average_polarity",
    "last_polarity",
    "trajectory",
    "anomaly_score",
    "isolation_score",
]
FLAGGED_DDL = (
    f"{SCHEMAS['calls']}, anomaly_flag int, is_incident boolean, incident_id bigint, incident_ids array<bigint>, "
    + ", ".join(f"{name} double" for name in DOUBLE_COLUMNS)
)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a subset of its columns. By default, call IDs count up from 1."""

    def build_df(columns, *rows, schema=FLAGGED_DDL):
        return make_df(
            spark,
            schema,
            [
                {"call_id": i} | dict(zip(columns.split(), row))
                for i, row in enumerate(rows, 1)
            ],
        )

    return build_df


def test_box_plot_whiskers_extend_to_furthest_values_within_fences(table):
    calls = table(
        "anomaly_flag nps",
        *((0, nps) for nps in (-1, 1, 4, 5, 5, 5, 6, 9, 99, None)),
        (1, 3),
    )
    assert collect_sorted_rows(distributions.box_statistics(calls, "anomaly_flag")) == [
        (0, "nps", 9, -1, 4, 5, 6, 99, 1, 9, 2),
        (1, "nps", 1, 3, 3, 3, 3, 3, 3, 3, 0),
    ]


def test_distribution_reports_by_anomaly_flag(table):
    rows = [
        (0, 2, at(9.5), "A"),
        (0, 6, at(9), None),
        (1, 7, at(9.9), "A"),
        (0, None, at(10), "A"),
    ]
    calls = table(
        "anomaly_flag nps datetime_stamp app_tag", *rows, (1, None, None, "A")
    )
    assert_close(
        collect_sorted_rows(distributions.summary_by_flag(calls)),
        [("nps", 0, 2, 4, math.sqrt(8), 2, 4, 6), ("nps", 1, 1, 7, None, 7, 7, 7)],
    )
    assert_close(
        collect_sorted_rows(distributions.anomaly_share_by_hour(calls)),
        [(at(9), 0, 2, 200 / 3), (at(9), 1, 1, 100 / 3), (at(10), 0, 1, 100)],
    )
    assert collect_sorted_rows(distributions.anomaly_overlay(calls)) == [
        ("hour", None, at(9), "nps", 0, 2, 4, 2, 6),
        ("hour", None, at(9), "nps", 1, 1, 7, 7, 7),
        ("topic", None, None, "nps", 0, 1, 6, 6, 6),
        ("topic", "A", None, "nps", 0, 1, 2, 2, 2),
        ("topic", "A", None, "nps", 1, 1, 7, 7, 7),
    ]
    assert collect_sorted_rows(
        distributions.hourly_points(calls), "call_id", "metric_value"
    ) == [(1, 2), (2, 6), (3, 7)]


def test_region_rollup_distinguishes_null_region_from_subtotal(table):
    columns = "agent_id lang anomaly_flag average_score average_polarity"
    calls = table(
        columns,
        (1, "en", 1, 0.5, -0.1),
        (1, "en", 0, 1.0, 0.0),
        (9, "en", 0, 0.0, None),
    )
    cube = dashboards.region_rollup(
        calls, table("agent_id site_region", (1, "North"), schema="agents")
    )
    assert cube.count() == 12 and collect_sorted_rows(
        cube.filter("rolled_up IN (3, 7)").drop("lang", "channel")
    ) == [
        (3, None, 1, 0, 0, 0),
        (3, "North", 2, 1, 1, 0.75),
        (7, None, 3, 1, 1, 0.5),
    ]


def test_agent_scorecard_ranks_ties_equally_and_ignores_sentinel_codes(table):
    rows = [
        (1, 1, 1, 8),
        (1, 0, 9, 99),
        (2, 0, 0, 7),
        (2, 0, 1, 9),
        (3, 0, None, 2),
        (5, 0, 1, 5),
        (77, 1, 1, 1),
    ]
    agents = table(
        "agent_id team",
        (1, "A"),
        (2, "A"),
        (3, "A"),
        (4, "A"),
        (5, None),
        schema="agents",
    )
    scorecard = dashboards.agent_scorecard(
        table("agent_id anomaly_flag fcr ncr", *rows), agents
    )
    assert collect_sorted_rows(
        scorecard,
        "agent_id",
        "n_calls",
        "n_anomalies",
        "fcr_rate",
        "mean_ncr",
        "team_rank",
    ) == [
        (1, 2, 1, 1, 8, 1),
        (2, 2, 0, 0.5, 8, 1),
        (3, 1, 0, None, 2, 3),
        (4, 0, 0, None, None, None),
        (5, 1, 0, 1, 5, None),
    ]


def test_business_hours_include_8am_and_exclude_8pm(table):
    calls = table(
        "datetime_stamp",
        *((hour and at(hour),) for hour in (7.99, 8, 32.49, 19.99, 20, None)),
    )
    assert collect_sorted_rows(
        dashboards.compute_call_volume_profile(calls).drop("theme")
    ) == [
        ("07:30", 1, 20, False),
        ("08:00", 2, 40, True),
        ("19:30", 1, 20, True),
        ("20:00", 1, 20, False),
    ]


def test_survey_correlation_requires_three_calls_and_nonzero_variance(table):
    rows = [
        (9, 5, -0.2, 0.3),
        (4, 5, 0.2, 0.3),
        (4, 5, 0.2, 0.3),
        (11, None, -0.9, 0.1),
        (10, 5, None, None),
    ]
    agreement = dashboards.compute_survey_agreement(
        table("nps ncr average_polarity last_polarity", *rows)
    )
    assert collect_sorted_rows(agreement.drop("app_tag")) == [
        ("ncr", 3, 0, 0, None, None),
        ("nps", 3, 1, 2, -1, None),
    ]


def test_recent_anomalies_and_affected_members(table):
    rows = [
        (1, -0.1, "7", at(9), "é" * 201),
        (1, -0.3, "7", None, "x"),
        (0, 0.2, "7", at(12), "x"),
    ]
    rows += [
        (1, -0.2, None, at(10), None),
        (0, 0.1, "8", at(9), "x"),
        (1, -0.1, None, at(9), ""),
    ]
    calls = table(
        "anomaly_flag anomaly_score member_number datetime_stamp summary", *rows
    )
    assert collect_sorted_rows(members.affected_ids(calls)) == [
        ("7", 2, 3, at(9), -0.3)
    ]
    recent = triage.recent_anomalies(calls, calls, count=2)
    assert collect_sorted_rows(recent, "recency", "call_id", "preview") == [
        (1, 4, None),
        (2, 1, "é" * 200 + "..."),
    ]
    assert triage.recent_anomalies(calls.limit(0), calls).isEmpty()
    previews = triage.with_preview(calls.filter("call_id > 3"))
    assert collect_sorted_rows(previews, "preview", "n_chars") == [
        (None, None),
        ("...", 0),
        ("x...", 1),
    ]
    assert collect_sorted_rows(
        audits.compute_table_shapes({"calls": calls.select("call_id", "nps")})
    ) == [("calls", 6, 2)]


def test_member_outreach_depends_on_latest_call_outcome(table, scorer):
    rows = [
        ("1", at(9), "Outage awful", 0),
        ("1", at(10), "great", 1),
        ("2", at(9), "outage good", 1),
    ]
    rows += [
        ("2", at(9), "bad", 1),
        ("3", at(8), "outage", 1),
        ("3", at(9), None, 0),
        ("4", None, "outage", 0),
    ]
    known_incidents = table("incident_id keywords", (5, ["outage"]), schema="incidents")
    calls = table("member_number datetime_stamp summary fcr", *rows, schema="calls")
    assert_close(
        collect_sorted_rows(
            members.find_members_for_outreach(calls, known_incidents, scorer)
        ),
        [
            (5, "2", 1, at(9), 4, 1 - 2 * expected_confidence(800)),
            (5, "3", 1, at(8), 6, None),
        ],
    )


def test_incident_timeline_and_handling(table):
    rows = [
        (5, "1", at(8.9), 9, 9, 0.5),
        (5, "1", at(11), 9, 8, None),
        (5, None, at(11.5), 99, 5, -0.1),
    ]
    rows += [(5, "2", at(11), 5, 4, 0.2), (5, "3", None, 0, None, 0.2)]
    matches = table(
        "incident_id member_number datetime_stamp nps ncr trajectory", *rows
    )
    timeline = incidents.incident_timeline(
        matches, table("incident_id began_at", (5, at(9.5)), schema="incidents")
    )
    assert collect_sorted_rows(timeline) == [
        (5, at(8), 1, 1, 1, 1, -1),
        (5, at(11), 3, 1, 4, 2, 2),
    ]
    assert_close(
        collect_sorted_rows(incidents.incident_handling(matches)),
        [(5, None, 5, 1, 2, 1, 1, 0.2)],
    )


def test_confusion_matrix_per_detector(table):
    rows = [
        (True, 1, -0.5, at(9)),
        (True, 0, 0.5, at(9)),
        (False, 0, -0.1, at(9)),
        (False, 1, -0.5, None),
    ]
    flagged = table(
        "is_incident anomaly_flag average_polarity datetime_stamp",
        *rows,
        (False, 1, None, at(9)),
    )
    assert_close(
        collect_sorted_rows(emergence.evaluate_detectors(flagged)),
        [
            ("emerging", 1, 1, 1, 2, 0.5, 0.5),
            ("forest", 1, 2, 1, 1, 1 / 3, 0.5),
            ("masked", 0, 0, 2, 3, None, 0),
        ],
    )


def test_call_can_first_be_detected_in_later_load(table):
    rows = [
        ([5], at(12), 0.7, -0.5, at(9)),
        ([], at(16), 0.7, 0.5, at(9)),
        ([5], at(20), 0.6, -0.1, at(9)),
    ]
    rows += [([5], at(24), 0.8, 0.5, None)]
    calls = table(
        "incident_ids loaded_at isolation_score average_polarity datetime_stamp", *rows
    )
    result = delays.compute_detection_delay(
        calls,
        table("incident_id began_at", (5, at(8.5)), (6, at(1)), schema="incidents"),
    )
    assert collect_sorted_rows(result) == [
        (5, "emerging", at(12), at(20), 2, 2, 11.5),
        (5, "forest", at(12), at(24), 3, 1, 15.5),
        (5, "masked", at(12), None, None, None, None),
        *(
            (6, detector, None, None, None, None, None)
            for detector in ("emerging", "forest", "masked")
        ),
    ]


def test_discrepancy_requires_tone_and_text_to_meet_thresholds(table, scorer):
    calls = table(
        "summary", ("good",), ("bad",), ("thanks",), ("bad",), (None,), schema="calls"
    )
    rows = [
        (1, 0, "NEGATIVE", 0.6),
        (1, 1, "POSITIVE", 88.0),
        (2, 0, "POSITIVE", 0.9),
        (2, 1, "NEUTRAL", 0.9),
    ]
    rows += [(3, 0, "NEGATIVE", 1.0), (4, 0, "POSITIVE", 0.59), (5, 0, "NEGATIVE", 1.0)]
    tones = table(
        "call_id seq_no tone confidence", *rows, *rows, schema="sentiment_signals"
    )
    discrepancies = signals.find_tone_text_discrepancies(calls, tones, scorer)
    assert collect_sorted_rows(discrepancies.drop("average_polarity")) == [
        (1, 1, -0.2, "tone"),
        (2, 2, 0.4, "text"),
    ]


def test_deduplication_keeps_earliest_loaded_call(table):
    rows = [
        (at(9), None, at(16)),
        (at(9), None, at(12)),
        (at(9), None, at(12)),
        (at(9), "", at(12)),
    ]
    calls = table(
        "datetime_stamp summary loaded_at",
        *rows,
        (None, "x", at(12)),
        (None, "x", at(12)),
    )
    duplicates = collect_sorted_rows(
        reconciliation.find_duplicate_calls(calls),
        "call_id",
        "kept_call_id",
        "n_logged",
        "is_extra",
    )
    assert duplicates == [(1, 2, 3, True), (2, 2, 3, False), (3, 2, 3, True)]


def test_update_can_add_or_remove_transcript(table):
    calls = table("summary", ("text",), (None,), ("\xa0",), schema="calls")
    updates = table(
        "summary updated_at update_id",
        (" \v", at(1), 1),
        ("text", at(1), 2),
        schema="call_updates",
    )
    turns = table(
        "call_id turn_no received_at",
        *[(i, 0, at(5)) for i in (1, 1, 2, 3)],
        schema="call_turns",
    )
    signal_row = (9, 0, "NEGATIVE", 1.0, at(7))
    tones = table(
        "call_id seq_no tone confidence received_at",
        signal_row,
        schema="sentiment_signals",
    )
    responses = [(9, 1, 0, at(6)), (9, 2, 4, at(8)), (None, 3, 1, at(1))]
    surveys = table("call_id response_id nps received_at", *responses, schema="surveys")
    assert collect_sorted_rows(
        reconciliation.find_missing_transcripts(calls, updates, turns, tones, surveys)
    ) == [
        (1, "no_text", 1, 0, 0, 0, None, at(5)),
        (9, "no_call", 0, 1, 2, 1, 4, at(6)),
    ]


def test_row_is_late_only_when_latency_exceeds_four_hours(spark):
    timestamps = [
        (at(8), at(12)),
        (at(8), at(12, seconds=0.5)),
        (at(13), at(12)),
        (None, at(12)),
        (at(25), at(28)),
    ]
    calls = make_df(
        spark,
        "calls",
        [
            {"datetime_stamp": event_time, "loaded_at": load_time}
            for event_time, load_time in timestamps
        ],
    )
    response = {"response_id": 1, "submitted_at": at(23.5), "received_at": at(24.5)}
    surveys = make_df(
        spark, "surveys", [response, response, response | {"response_id": 2}]
    )
    assert_close(
        collect_sorted_rows(
            audits.compute_feed_latency({"calls": calls, "surveys": surveys})
        ),
        [
            ("calls", at().date(), 3, 1, 14_400.0, 14_400.45, 14_400.5),
            ("calls", at(25).date(), 1, 0, 10_800.0, 10_800.0, 10_800.0),
            ("surveys", at().date(), 2, 0, 3600.0, 3600.0, 3600.0),
        ],
    )
