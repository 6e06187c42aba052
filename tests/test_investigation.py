"""Tests for the investigation operators. All calls, turns and signals are synthetic."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, groupby

import numpy as np
import pytest

from calltide.operators import incidents, signals
from calltide.operators.cases import link_cases
from calltide.operators.components import components_by_min_node
from calltide.operators.emergence import emerging_issues, inject_incident
from calltide.operators.issues import OTHER_ISSUE, discover_issues
from calltide.operators.members import find_repeat_contacts
from calltide.operators.phrases import emerging_phrases
from calltide.operators.tiers import cluster_handling_tiers
from calltide.session import create_local_df
from calltide.sources.validation import MissingColumnsError
from tests.support import (
    assert_close,
    at,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.mark.parametrize("n_incidents", [7, 500])
def test_incident_match_requires_all_keywords_as_literals(spark, n_incidents):
    keywords = {
        1: ["Gold+ (family)", "5%"],
        2: ["CAFÉ", "", None],
        3: ["", None],
        4: [],
        2**40: ["a.c", "a\nb"],
    }
    keywords |= {
        -number: ["gold", f"fault {number}"]
        for number in range(n_incidents - len(keywords))
    }
    incidents_df = make_df(
        spark,
        "incidents",
        [{"incident_id": i, "keywords": words} for i, words in keywords.items()],
    )
    texts = [
        "15% on GOLD+ (Family) at cafés",
        "Gold+ (family), Gold+ (family)",
        "cafe abc a b",
        None,
        "a\nba.c",
    ]
    calls = make_df(
        spark,
        "calls",
        [{"call_id": i, "summary": text} for i, text in enumerate(texts)],
    )

    matches = incidents.match_incidents(calls, incidents_df)
    assert collect_sorted_rows(matches, "incident_id", "call_id") == [
        (1, 0),
        (2, 0),
        (2**40, 4),
    ]
    assert (
        "Exchange" not in get_physical_plan(matches)
        and get_physical_plan(matches).count("ArrowEvalPython") == 1
    )
    assert incidents.match_incidents(calls, incidents_df.limit(0)).isEmpty()


def test_baseline_averages_preceding_four_clock_hours(spark):
    counts = {8: 9, 12: 4, 13: 2, 18: 1}
    rows = [
        (None, at(hour, minutes=59), -0.1)
        for hour, count in counts.items()
        for _ in range(count)
    ]
    rows += [(None, at(12), 0.0), (None, at(12), None), (None, None, -0.5)]
    scored = create_local_df(
        spark,
        rows,
        "app_tag string, datetime_stamp timestamp_ntz, average_polarity double",
    )
    assert collect_sorted_rows(emerging_issues(scored)) == [
        (None, at(8), 9, 0.0, True),
        (None, at(12), 4, 2.25, False),
        (None, at(13), 2, 1.0, True),
        (None, at(18), 1, 0.0, False),
    ]


def test_inject_incident_raises_on_missing_call_column(spark):
    with pytest.raises(MissingColumnsError, match="nps"):
        inject_incident(
            make_df(spark, "calls", []),
            make_df(spark, "incident_calls", []).drop("nps"),
        )


def test_repeat_contact_window_is_three_wall_clock_days_inclusive(spark):
    # Daylight saving time starts early on 5 October in the test time zone.
    start = at(12).replace(month=10, day=3)
    times = [
        start,
        start,
        start + timedelta(days=3),
        start + timedelta(days=6, microseconds=1),
    ]
    rows = [
        {"call_id": i, "member_number": "1", "datetime_stamp": time}
        for i, time in enumerate(times)
    ]
    calls = make_df(spark, "calls", rows)
    assert collect_sorted_rows(find_repeat_contacts(calls)) == [
        (0, "1", 1, 0, False, False),
        (1, "1", 2, 259200, False, False),
    ]


def test_first_date_counts_as_baseline_even_without_phrases(spark):
    texts = {
        0: [None],
        1: ["Card  LOST, card lost"] * 3,
        2: ["card lost"] * 4 + ["one off"] * 2,
    }
    rows = [
        {"datetime_stamp": at(days=day), "summary": text}
        for day, daily_texts in texts.items()
        for text in daily_texts
    ]
    assert collect_sorted_rows(emerging_phrases(make_df(spark, "calls", rows))) == [
        (at(days=1).date(), "card lost", 1, 3, 0, 3.0),
        (at(days=1).date(), "lost card", 2, 3, 0, 3.0),
        (at(days=2).date(), "card lost", 1, 4, 3, 1.0),
    ]


def test_discover_issues_separates_surging_from_recurring(spark, scorer, any_size):
    daily_texts = (
        ["hello there, thanks, great"] * 30
        + ["hello there, refund late"] * 10
        + ["awful"] * 2
    )
    texts = [(day, text) for day in range(4) for text in daily_texts] + [
        (2, "hello there, terminal offline, bad")
    ] * 20
    rows = [
        {"call_id": i, "datetime_stamp": at(days=day), "summary": text}
        for i, (day, text) in enumerate(texts)
    ]
    calls = make_df(spark, "calls", [*rows, {"call_id": -1}])
    issues = {issue.kind: issue for issue in discover_issues(calls, scorer).collect()}

    assert {kind: issue.n_calls for kind, issue in issues.items()} == {
        "surging": 20,
        "recurring": 40,
        "other": 8,
    }
    assert (
        "terminal offline" in issues["surging"].phrases
        and "hello there" not in issues["surging"].phrases
    )
    assert issues["surging"].peak_date == at(days=2).date()
    assert [
        "terminal" in texts[call_id][1] for call_id in issues["surging"].sample_call_ids
    ] == [True] * 3
    assert "refund late" in issues["recurring"].phrases
    assert (issues["other"].issue, issues["other"].phrases) == (OTHER_ISSUE, [])


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def test_components_match_reference_on_long_shuffled_chain(spark):
    chain = random.Random(4).sample(range(500), 500)
    edges = [*zip(chain, chain[1:]), (1001, 1000), (1001, 1000), (2000, 2000)]
    components = components_by_min_node(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    assert dict(collect_sorted_rows(components)) == reference_connected_components(
        [*chain, 1000, 1001, 2000], edges
    )


def test_components_match_reference_on_sparse_random_graph(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(600), rng.randrange(600)) for _ in range(330)]
    components = components_by_min_node(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    assert collect_sorted_rows(components) == sorted(
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_star_graph_is_labelled_with_min_node_id(spark, any_size):
    components = components_by_min_node(
        spark.range(3, 20_003).selectExpr("10000L AS hub", "id")
    )
    assert collect_sorted_rows(components.groupBy("component").count()) == [(3, 20_000)]


def test_link_cases_matches_brute_force_pairwise_comparison(spark, any_size):
    rng = random.Random(6)
    calls = [
        (
            i,
            rng.choice([None, "broker", "broker", *"abcdef"]),
            rng.choice([None, *map(at, range(0, 1200, 12))]),
            [],
        )
        for i in range(160)
    ]
    for call in rng.sample(calls, 14):
        call[3].extend(rng.sample(range(10), rng.choice([1, 1, 2])))

    def is_linked(left, right):
        is_repeat = (
            left[1]
            and left[1] == right[1]
            and left[2]
            and right[2]
            and abs(left[2] - right[2]) <= timedelta(days=1)
        )
        return is_repeat or set(left[3]) & set(right[3])

    edges = [
        (left[0], right[0])
        for left, right in combinations(calls, 2)
        if is_linked(left, right)
    ]
    case_by_call = reference_connected_components(range(160), edges)
    case_sizes = Counter(case_by_call.values())
    member_counts = Counter(
        case_id
        for case_id, _ in {
            (case_by_call[i], member) for i, member, _, _ in calls if member
        }
    )
    ddl = "call_id bigint, member_number string, datetime_stamp timestamp_ntz, incident_ids array<bigint>"
    expected = [
        (call_id, case_id, case_sizes[case_id], member_counts[case_id])
        for call_id, case_id in case_by_call.items()
    ]
    assert (
        collect_sorted_rows(link_cases(create_local_df(spark, calls, ddl))) == expected
    )


@pytest.mark.parametrize(
    ("lowest_rating", "max_iterations"), [(1, 20), (1, 2), (7, 20)]
)
def test_tiers_match_reference_k_means(spark, lowest_rating, max_iterations):
    rng = random.Random(7)
    rows = [
        (
            i,
            rng.randint(lowest_rating, 10),
            rng.randint(lowest_rating, 10),
            -0.5,
            round(rng.uniform(-1, 1), 9),
        )
        for i in range(120)
    ]
    points = np.array(
        [
            ((nps - 5.5) / 4.5, (ncr - 5.5) / 4.5, last_polarity)
            for _, nps, ncr, _, last_polarity in rows
        ]
    )
    centroids = np.array([[-1.0] * 3, [0.0] * 3, [1.0] * 3])
    for _ in range(max_iterations):
        tiers = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        for tier in set(tiers):
            centroids[tier] = points[tiers == tier].mean(axis=0)

    excluded_rows = [
        (-1, 99, 5, -0.5, 0.1),
        (-2, None, 5, -0.5, 0.1),
        (-3, 5, 5, 0.0, 0.1),
        (-4, 5, 5, None, None),
    ]
    ddl = "call_id int, nps int, ncr int, first_polarity double, last_polarity double"
    calls = create_local_df(spark, rows + excluded_rows, ddl)
    expected = zip(range(120), tiers, np.linalg.norm(points - centroids[tiers], axis=1))
    assert_close(
        collect_sorted_rows(cluster_handling_tiers(calls, max_iterations)), expected
    )


@pytest.mark.parametrize("block_size", [1, 2, 5, 4096])
def test_distress_episodes_span_block_boundaries(spark, monkeypatch, block_size):
    monkeypatch.setattr(signals, "SIGNALS_PER_BLOCK", block_size)
    rng = random.Random(8)
    seq_nos = sorted(rng.sample(range(-40, 120), 115))
    confidence = {seq_no: rng.uniform(0.9, 1) for seq_no in seq_nos}
    rows = [
        {"seq_no": n, "tone": "NEGATIVE", "confidence": confidence.get(n, float("nan"))}
        for n in range(-40, 120)
    ]
    rows = [row | {"call_id": 1, "signal_at": at(-row["seq_no"])} for row in rows]
    signals_df = make_df(spark, "sentiment_signals", rows * 2)

    runs = [
        [seq_no for _, seq_no in run]
        for _, run in groupby(enumerate(seq_nos), lambda pair: pair[1] - pair[0])
    ]
    episodes = [run for run in runs if len(run) >= 3]
    expected = [
        (1, run[0], len(run), at(-run[2]), np.mean([confidence[n] for n in run]))
        for run in episodes
    ]
    assert_close(
        collect_sorted_rows(
            signals.distress_episodes(signals.filter_distressed_signals(signals_df))
        ),
        expected,
    )


def test_attach_signal_summary_overwrites_existing_summary(spark):
    readings = [
        (1, 5, "NEGATIVE", 0.6),
        (1, 2, "NEUTRAL", 1.0),
        (1, 9, "NO_AUDIO", 0.5),
        (1, 0, "POSITIVE", 87.0),
    ]
    columns = ["call_id", "seq_no", "tone", "confidence"]
    signals_df = make_df(
        spark,
        "sentiment_signals",
        [dict(zip(columns, reading)) for reading in readings * 2],
    )
    stale_df = signals.attach_signal_summary(
        spark.range(2).toDF("call_id"), signals_df.limit(0)
    )
    assert collect_sorted_rows(signals.attach_signal_summary(stale_df, signals_df)) == [
        (0, 0, 0, 0, None, None),
        (1, 2, 1, 0.8, 1, 0.6),
    ]


def test_peak_distress_window_can_span_midnight(spark):
    minutes = [-31, -20, -20, -1, 9, 10, 200]
    rows = [
        {"call_id": 1, "seq_no": i, "signal_at": at(24, minutes=minute)}
        for i, minute in enumerate(minutes)
    ]
    reading = {"agent_id": 5, "tone": "NEGATIVE", "confidence": 0.6}
    signals_df = make_df(
        spark, "sentiment_signals", [row | reading for row in rows * 2]
    )
    assert collect_sorted_rows(signals.agent_distress_peaks(signals_df)) == [
        (5, at().date(), 4, 3, at(24, minutes=-20)),
        (5, at(24).date(), 3, 4, at(24, minutes=9)),
    ]
