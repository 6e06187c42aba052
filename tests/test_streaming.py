"""Test streaming jobs with late data, restarts and replayed batches. All calls, turns and signals are synthetic."""

import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from calltide.operators.detector import Detector
from calltide.operators.forest import NODES_DDL, IsolationForest
from calltide.operators.scoring import Scorer
from calltide.session import create_local_df
from calltide.sources.catalog import read_table
from calltide.sources.sharded import BY_CALL_WEEK, ShardedTable
from calltide.sources.validation import MissingColumnsError
from calltide.streaming import alerts, live_calls, monitor, scoring, trends
from calltide.streaming.runtime import Schedule, await_queries
from tests.support import at, make_df, collect_sorted_rows, make_unloadable_model


class StreamHarness:
    """Manages the input directories and checkpoint location of a streaming job under test."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.schedule = Schedule(str(root / "progress"))

    def folder(self, feed):
        (self.root / feed).mkdir(exist_ok=True)
        return str(self.root / feed)

    def deliver(self, feed, *rows):
        make_df(self.spark, feed, rows).coalesce(1).write.parquet(
            self.folder(feed), mode="append"
        )

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        for commits_dir in (self.root / "progress").glob("*/commits"):
            last_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
            )
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.fixture
def site(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def detector(spark):
    """Return a detector that flags calls with an ``nps`` of 1 as anomalous."""
    nodes = [
        (0, 1, "nps", 1.5, 7.0, 256),
        (0, 2, "leaf", 0.0, 0.0, 1),
        (0, 3, "leaf", 0.0, 0.0, 255),
    ]
    return Detector(
        IsolationForest.from_frame(create_local_df(spark, nodes, NODES_DDL)),
        threshold=0.6,
    )


def test_each_call_is_scored_exactly_once(spark, schema, site, scorer):
    def run_job(scorer):
        await_queries(
            scoring.ingest_and_score(
                spark, site.folder("calls"), f"{schema}.scored", scorer, site.schedule
            )
        )
        return collect_sorted_rows(
            read_table(spark, "scored", schema), "call_id", "num_chunks"
        )

    assert run_job(scorer) == []
    site.deliver("calls", {"call_id": 1, "summary": "good"})
    assert run_job(scorer) == run_job(Scorer(make_unloadable_model())) == [(1, 1)]
    site.forget_last_commit()
    site.deliver("calls", {"call_id": 2})
    assert run_job(scorer) == [(1, 1), (2, 0)]


def test_query_with_trigger_interval_stays_active(spark, schema, site, scorer):
    schedule = Schedule(site.schedule.progress, every="1 second")
    (query,) = scoring.ingest_and_score(
        spark, site.folder("calls"), f"{schema}.scored", scorer, schedule
    )
    try:
        site.deliver("calls", {"call_id": 1, "summary": "good"})
        query.processAllAvailable()
        assert query.isActive and read_table(spark, "scored", schema).count() == 1
    finally:
        query.stop()


def test_missing_text_column_is_rejected_at_startup(spark, schema, site, scorer):
    spark.range(1).toDF("call_id").write.parquet(site.folder("calls"), mode="append")
    with pytest.raises(MissingColumnsError):
        scoring.ingest_and_score(
            spark, site.folder("calls"), f"{schema}.scored", scorer, site.schedule
        )


def test_missing_text_column_in_later_file_fails_batch(spark, schema, site, scorer):
    schedule = Schedule(site.schedule.progress, every="1 second")
    site.deliver("calls", {"call_id": 1})
    (query,) = scoring.ingest_and_score(
        spark, site.folder("calls"), f"{schema}.scored", scorer, schedule
    )
    try:
        query.processAllAvailable()
        spark.range(2, 3).toDF("call_id").write.parquet(
            site.folder("calls"), mode="append"
        )
        with pytest.raises(StreamingQueryException, match="has no column summary"):
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        read_table(spark, "scored", schema), "call_id", "summary"
    ) == [(1, None)]


def test_upsert_ignores_stale_and_replayed_updates(spark, schema, site, scorer):
    target = ShardedTable(f"{schema}.scored")
    for update_id, hour in [(1, 5), (2, 4)]:
        site.deliver(
            "call_updates",
            *[{"update_id": update_id, "call_id": 7, "updated_at": at(hour)}] * 2,
        )
        await_queries(
            scoring.upsert_scores(
                spark, site.folder("call_updates"), target, scorer, site.schedule
            )
        )
        site.forget_last_commit()
    assert collect_sorted_rows(target.read(spark), "call_id", "update_id") == [(7, 1)]


def test_alerts_use_fixed_threshold_not_per_batch_quota(
    spark, schema, site, scorer, detector
):
    input_dir = site.folder("calls")
    for call in (
        {"call_id": 1, "nps": 1, "ncr": 10, "summary": "awful"},
        {"call_id": 2, "nps": 1},
        {"call_id": 3},
    ):
        site.deliver("calls", call)
        await_queries(
            alerts.anomaly_alerts(
                spark, input_dir, f"{schema}.alerts", scorer, detector, site.schedule
            )
        )
    assert collect_sorted_rows(
        read_table(spark, "alerts", schema), "call_id", "reason"
    ) == [
        (1, "anomaly"),
        (1, "masked_distress"),
        (2, "anomaly"),
    ]


def test_survey_joins_to_call_regardless_of_arrival_order(spark, schema, site, scorer):
    def make_call(call_id):
        return {"call_id": call_id, "summary": "awful", "datetime_stamp": at(9)}

    def make_response(response_id, call_id, hour):
        return {
            "response_id": response_id,
            "call_id": call_id,
            "ncr": 9,
            "submitted_at": at(hour),
        }

    def run_job():
        input_dirs = site.folder("calls"), site.folder("surveys")
        await_queries(
            alerts.survey_alerts(
                spark, *input_dirs, f"{schema}.alerts", scorer, site.schedule
            )
        )
        return collect_sorted_rows(read_table(spark, "alerts", schema), "response_id")

    site.deliver("calls", make_call(1))
    site.deliver(
        "surveys",
        make_response(10, 1, 9),
        make_response(20, 2, 33),
        make_response(21, 2, 33.1),
        make_response(22, 2, 8.9),
    )
    assert run_job() == [(10,)]
    site.forget_last_commit()
    site.deliver("calls", make_call(2))
    site.deliver("surveys", make_response(10, 1, 9), make_response(11, 1, 10))
    assert run_job() == [(10,), (11,), (20,)]


def test_hourly_window_closes_exactly_at_allowed_lateness(
    spark, schema, site, scorer, detector
):
    input_dir = site.folder("calls")
    target = ShardedTable(f"{schema}.hours", BY_CALL_WEEK)
    loads = {
        12: [9.5, 13, None],
        13.98: [13.98],
        13.99: [9, 8.99],
        14: [9.99],
        100: [99],
    }
    # The last file arrives out of order, after files whose load times are over 40 days later.
    loads |= {1060: [1060], 1061: [1061], 15: [13]}
    for load_hour, event_hours in loads.items():
        site.deliver(
            "calls",
            *(
                {"nps": 1, "loaded_at": at(load_hour), "datetime_stamp": t and at(t)}
                for t in event_hours
            ),
        )
        await_queries(
            trends.hourly_anomalies(
                spark,
                input_dir,
                target,
                f"{schema}.aside",
                scorer,
                detector,
                site.schedule,
            )
        )
        site.forget_last_commit()
    expected = [
        (at(hour), n_calls, 100.0)
        for hour, n_calls in {9: 2, 13: 2, 99: 1, 1060: 1, 1061: 1}.items()
    ]
    assert (
        collect_sorted_rows(target.read(spark), "call_hour", "n_calls", "pct")
        == expected
    )
    reason_counts = read_table(spark, "aside", schema).groupBy("reason").count()
    assert dict(collect_sorted_rows(reason_counts)) == {
        "future_time": 1,
        "no_time": 1,
        "too_late": 2,
    }


@pytest.fixture
def issues(schema):
    return ShardedTable(f"{schema}.issues", BY_CALL_WEEK)


@pytest.fixture
def complain(spark, site, scorer, issues):
    """Return a function that writes negative calls for one hour, runs the job and returns the current issues."""

    def run_job(hour, count):
        site.deliver(
            "calls",
            *[{"summary": "bad", "datetime_stamp": at(hour)}] * count,
            {"summary": "bad"},
        )
        await_queries(
            trends.emerging_issues(
                spark, site.folder("calls"), issues, scorer, site.schedule
            )
        )
        return collect_sorted_rows(issues.read(spark))

    return run_job


# A new shard starts at hour 72, so the second case (hours 69 and 73) spans two shards.
@pytest.mark.parametrize("hour", [12, 73])
def test_late_calls_retract_issue(site, complain, hour):
    assert complain(hour, count=2) == [(None, at(hour), 2, 0.0)]
    site.forget_last_commit()
    assert complain(hour - 4, count=5) == [(None, at(hour - 4), 5, 0.0)]
    site.forget_last_commit()
    assert complain(hour, count=1) == [
        (None, at(hour - 4), 5, 0.0),
        (None, at(hour), 3, 1.25),
    ]


def test_batch_does_not_rewrite_issues_from_other_weeks(spark, issues, complain):
    complain(hour=12, count=2)
    files_before = set(issues.read(spark).inputFiles())
    assert complain(hour=1000, count=3) == [
        (None, at(12), 2, 0.0),
        (None, at(1000), 3, 0.0),
    ]
    assert files_before and files_before < set(issues.read(spark).inputFiles())


def test_late_signal_merges_two_episodes(spark, schema, site):
    episodes = ShardedTable(f"{schema}.episodes")

    def run_job(*signal_keys):
        base_signal = {"tone": "NEGATIVE", "confidence": 0.95}
        rows = [
            base_signal | {"call_id": call_id, "seq_no": n, "signal_at": at(n)}
            for call_id, n in signal_keys
        ]
        site.deliver("sentiment_signals", *rows)
        await_queries(
            live_calls.live_distress(
                spark, site.folder("sentiment_signals"), episodes, site.schedule
            )
        )
        site.forget_last_commit()
        return collect_sorted_rows(
            episodes.read(spark), "call_id", "first_seq_no", "n_signals", "alert_at"
        )

    assert run_job(*((1, n) for n in (0, 1, 2, 4, 5, 6)), (2, 0), (2, 1)) == [
        (1, 0, 3, at(2)),
        (1, 4, 3, at(6)),
    ]
    assert run_job((1, 3)) == [(1, 0, 7, at(2))]
    assert run_job((2, 2)) == [(1, 0, 7, at(2)), (2, 0, 3, at(2))]


def test_late_turn_is_inserted_in_order(spark, schema, site):
    transcripts = ShardedTable(f"{schema}.transcripts")

    def run_job(*turns):
        columns = ["call_id", "turn_no", "speaker", "utterance"]
        site.deliver(
            "call_turns",
            *(dict(zip(columns, turn), spoken_at=at(turn[1])) for turn in turns),
        )
        await_queries(
            live_calls.live_transcripts(
                spark, site.folder("call_turns"), transcripts, site.schedule
            )
        )
        site.forget_last_commit()
        return collect_sorted_rows(
            transcripts.read(spark), "call_id", "transcript", "n_turns", "n_missing"
        )

    assert run_job(
        (1, 90_000, "member", " bye "), (1, 50_000, "agent", ""), (2, 0, None, None)
    ) == [
        (1, "member:  bye ", 2, 39_999),
        (2, "", 1, 0),
    ]
    updated_row, _ = run_job((1, 0, None, "hello"), (1, 90_000, "member", " bye "))
    assert updated_row == (1, "unknown: hello\nmember:  bye ", 3, 89_998)


def test_monitor_calls_processes_json_files_end_to_end(
    spark, schema, site, scorer, detector
):
    def run_job(file_name, modified_at, *lines):
        path = os.path.join(site.folder("files"), file_name)
        with open(path, "w") as file:
            file.writelines(
                (line if isinstance(line, str) else json.dumps(line)) + "\n"
                for line in lines
            )
        os.utime(path, (modified_at.timestamp(),) * 2)
        await_queries(
            monitor.monitor_calls(
                spark, site.folder("files"), schema, scorer, detector, site.schedule
            )
        )
        site.forget_last_commit()
        dashboard = read_table(spark, monitor.DASHBOARD_TABLE, schema)
        return collect_sorted_rows(
            dashboard, "app_tag", "n_calls", "n_anomalies", "n_masked"
        )

    masked_call = {"CallId": 2**30, "AppTag": "Claim", "NCR": 10, "Summary": "awful"}
    assert run_job("empty.jsonl", at(0), "EOF") == []
    assert run_job(
        "b.jsonl", at(4), {"CallId": 1, "AppTag": "Claim", "NPS": 1}, "{", masked_call
    ) == [("Claim", 2, 1, 1)]
    assert run_job("a.jsonl", at(8), {"CallId": 1, "NPS": 5}, masked_call) == [
        (None, 1, 0, 0),
        ("Claim", 1, 0, 1),
    ]
    stale_call = {"CallId": 1, "NPS": 1}
    assert run_job("old.jsonl", at(days=-30), stale_call, {"CallId": 3}) == [
        (None, 2, 0, 0),
        ("Claim", 1, 0, 1),
    ]
    assert collect_sorted_rows(
        read_table(spark, monitor.ALERTS_TABLE, schema), "call_id", "reason"
    ) == [(2**30, "masked_distress")]
    assert collect_sorted_rows(
        read_table(spark, monitor.QUARANTINE_TABLE, schema),
        "file_name",
        "line_no",
        "reason",
    ) == [
        ("b.jsonl", 2, "malformed"),
        ("empty.jsonl", 1, "malformed"),
    ]
