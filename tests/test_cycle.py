"""End-to-end tests for the four-hourly job, from input feeds to dashboard. All rows are synthetic."""

import time
from functools import partial
from pathlib import Path

import pytest

from calltide.jobs import corrections, cycle
from calltide.operators import joins
from calltide.operators.detector import Detector
from calltide.operators.forest import NODES_DDL, IsolationForest
from calltide.operators.scoring import Scorer
from calltide.session import create_local_df, settings
from calltide.sources import sharded
from calltide.sources.catalog import read_table
from calltide.sources.validation import MissingColumnsError
from tests.support import (
    assert_close,
    at,
    expected_confidence,
    make_df,
    make_lexicon,
    collect_sorted_rows,
    count_shuffles,
)

ROWS = {
    "calls": [
        {"call_id": 1, "summary": "good", "nps": 1, "loaded_at": at(0)},
        {"call_id": 2, "summary": "awful", "loaded_at": at(4)},
        {"call_id": 3, "summary": "stale", "nps": 1, "loaded_at": at(8)},
    ],
    "call_updates": [
        {
            "update_id": 1,
            "call_id": 3,
            "summary": "great",
            "updated_at": at(1),
            "received_at": at(1),
        },
        {
            "update_id": 2,
            "call_id": 1,
            "summary": "good",
            "nps": 7,
            "updated_at": at(5),
            "received_at": at(5),
        },
    ],
    "sentiment_signals": [
        {
            "call_id": 2,
            "seq_no": 0,
            "tone": "NEGATIVE",
            "confidence": 0.9,
            "received_at": at(2),
        },
    ]
    * 2,
    "surveys": [
        {
            "response_id": 1,
            "call_id": 2,
            "ncr": 10,
            "submitted_at": at(3),
            "received_at": at(3),
        },
        {
            "response_id": 2,
            "call_id": 1,
            "nps": 11,
            "submitted_at": at(3),
            "received_at": at(3),
        },
    ],
}


@pytest.fixture
def detector(spark):
    """Return a detector that flags no anomalies."""
    return Detector(
        IsolationForest.from_frame(
            create_local_df(spark, [(0, 1, "leaf", 0.0, 0.0, 256)], NODES_DDL)
        ),
        0.6,
    )


def test_cycle_handles_out_of_order_rows_and_resumes_after_failure(
    spark, schema, scorer, monkeypatch
):
    nodes = [
        (0, 1, "nps", 1.5, 7.0, 256),
        (0, 2, "leaf", 0.0, 0.0, 1),
        (0, 3, "leaf", 0.0, 0.0, 255),
    ]
    detector = Detector(
        IsolationForest.from_frame(create_local_df(spark, nodes, NODES_DDL)),
        threshold=0.6,
    )
    feeds = {feed: make_df(spark, feed, rows) for feed, rows in ROWS.items()}

    def run(until, scorer):
        cycle.run_cycles(feeds, until, scorer, detector, schema)
        totals_df = read_table(spark, cycle.DASHBOARD_TABLE, schema).filter(
            "dimension = 'all'"
        )
        counts = collect_sorted_rows(
            totals_df,
            "n_calls",
            "n_anomalies",
            "n_masked",
            "n_surveyed",
            "n_negative_signals",
        )
        return counts, collect_sorted_rows(
            read_table(spark, cycle.ALERTS_TABLE, schema), "call_id", "reason"
        )

    assert run(at(-4), scorer) == ([], [])
    assert run(at(7.9), scorer) == ([(2, 1, 0, 0, 0)], [(1, "anomaly")])
    # Later runs use a different model, so each score identifies the run that produced it.
    new_scorer = Scorer(make_lexicon({"awful": -900}))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(cycle, "_publish", lambda *args: 1 / 0)
        run(None, new_scorer)
    assert (
        run(None, new_scorer)
        == run(None, new_scorer)
        == ([(3, 0, 1, 1, 1)], [(2, "masked_distress")])
    )
    assert_close(
        collect_sorted_rows(
            read_table(spark, cycle.CALLS_TABLE, schema), "summary", "average_score"
        ),
        [
            ("good", expected_confidence(800)),
            ("awful", expected_confidence(900)),
            ("great", expected_confidence(1500)),
        ],
    )
    assert collect_sorted_rows(
        read_table(spark, corrections.INVALID_TABLE, schema), "response_id"
    ) == [(2,)]

    feeds["surveys"] = feeds["surveys"].drop("nps")
    with pytest.raises(MissingColumnsError):
        run(None, new_scorer)


@pytest.mark.parametrize("job", ["cycle", "surveys"])
def test_transcripts_are_shuffled_once_across_joins_and_write(
    spark, schema, scorer, monkeypatch, job
):
    call_ids = range(-3, 27)
    # The last two IDs have no matching call and map to shards that contain no calls.
    referenced_ids = [*call_ids[::2], 55, 1070]
    signal = {"seq_no": 0, "tone": "NEGATIVE", "confidence": 0.9, "received_at": at(1)}
    response = {"nps": 9, "submitted_at": at(1), "received_at": at(1)}
    rows = {
        "calls": [
            {"call_id": i, "summary": f"good {i}", "nps": 5, "loaded_at": at(0)}
            for i in call_ids
        ],
        "call_updates": [],
        "sentiment_signals": [{"call_id": i, **signal} for i in referenced_ids],
        "surveys": [
            {"response_id": i, "call_id": i, **response} for i in referenced_ids
        ],
    }
    feeds = {feed: make_df(spark, feed, rows[feed]) for feed in cycle.FEEDS}
    calls_table = sharded.ShardedTable(
        f"{schema}.{cycle.CALLS_TABLE}", "(call_id + 3) div 10 * 4", 11, journaled=True
    )
    detector = Detector(
        IsolationForest.from_frame(
            create_local_df(spark, [(0, 1, "leaf", 0.0, 0.0, 256)], NODES_DDL)
        ),
        0.6,
    )
    if job == "cycle":
        calls_table.create(detector.flag(scorer.with_sentiment(feeds["calls"])))
        run = partial(cycle.run_cycles, feeds, None, scorer, detector, schema)
    else:
        calls_table.load(feeds["calls"])
        run = partial(corrections.merge_surveys, calls_table, feeds["surveys"], schema)

    shuffle_counts = []
    original_write_table = sharded.write_table

    def spy_write_table(df, *args, **options):
        if "summary" in df.columns:
            with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
                shuffle_counts.append(count_shuffles(df.select("*"), "summary"))
        return original_write_table(df, *args, **options)

    monkeypatch.setattr(sharded, "write_table", spy_write_table)
    monkeypatch.setattr(sharded, "FEW_SHARDS", 2)
    # Disable broadcast joins for both the responses and the signals.
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        run()
    assert shuffle_counts == [1]
    expected = [(i, f"good {i}", 9 if i in referenced_ids else 5) for i in call_ids]
    assert (
        collect_sorted_rows(calls_table.read(spark), "call_id", "summary", "nps")
        == expected
    )
    if job == "cycle":
        assert collect_sorted_rows(
            calls_table.read(spark), "call_id", "n_negative"
        ) == [(i, int(i in referenced_ids)) for i in call_ids]


def test_initial_load_skips_journal_and_recovers_from_partial_write(
    spark, schema, scorer, detector, monkeypatch
):
    feeds = {feed: make_df(spark, feed, rows) for feed, rows in ROWS.items()}
    original_write_table = sharded.write_table

    def fail_after_partial_write(df, *args, **options):
        if "summary" not in df.columns:
            return original_write_table(df, *args, **options)
        original_write_table(df.filter("call_id = 1"), *args, **options)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(sharded, "write_table", fail_after_partial_write)
        cycle.run_cycles(feeds, None, scorer, detector, schema)
    assert not [
        table
        for table in spark.catalog.listTables(schema)
        if table.name.endswith("_journal")
    ]

    cycle.run_cycles(feeds, None, scorer, detector, schema)
    calls = collect_sorted_rows(
        read_table(spark, cycle.CALLS_TABLE, schema),
        "call_id",
        "summary",
        "nps",
        "n_responses",
    )
    assert calls == [(1, "good", 7, 0), (2, "awful", None, 1), (3, "great", None, 0)]


def test_resumed_run_scans_each_feed_once(spark, schema, scorer, detector):
    feeds = {feed: make_df(spark, feed, rows) for feed, rows in ROWS.items()}
    cycle.run_cycles(feeds, at(0), scorer, detector, schema)
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(batch.num_rows)
            yield batch

    instrumented_feeds = {
        feed: df.mapInArrow(count_rows, df.schema) for feed, df in feeds.items()
    }
    cycle.run_cycles(instrumented_feeds, None, scorer, detector, schema)
    assert n_rows_read.value == sum(map(len, ROWS.values()))
    assert collect_sorted_rows(read_table(spark, cycle.PROGRESS_TABLE, schema)) == [
        (at(0),),
        (at(12),),
    ]


def test_deduplicates_across_runs_and_dropped_rows_advance_watermark(
    spark, schema, scorer, detector, tmp_path
):
    signal = {"call_id": 1, "seq_no": 0, "tone": "NEGATIVE", "confidence": 0.9}
    signals = [signal, signal | {"seq_no": None}, signal | {"call_id": None}]
    responses = [{"response_id": 1, "call_id": 1, "nps": 9}, {"response_id": 2}]

    def with_received_at(rows, *timestamps):
        return [
            row | {"received_at": timestamp} for row in rows for timestamp in timestamps
        ]

    rows = {
        "calls": [
            {"call_id": 1, "loaded_at": at(0)},
            *[{"call_id": 2, "loaded_at": at(5)}] * 2,
            {"call_id": 3},
        ],
        "call_updates": [],
        "sentiment_signals": with_received_at(signals, at(1), at(1), at(5), None)
        + with_received_at([signal | {"tone": None}], at(13)),
        "surveys": with_received_at(responses, at(1), at(1), None),
    }
    for feed in cycle.FEEDS:
        make_df(spark, feed, rows[feed]).write.parquet(str(tmp_path / feed))
    feeds = {feed: spark.read.parquet(str(tmp_path / feed)) for feed in cycle.FEEDS}
    for until in (at(4), None, None):
        cycle.run_cycles(feeds, until, scorer, detector, schema)

    load_table = partial(read_table, spark, schema=schema)
    calls = collect_sorted_rows(
        load_table(cycle.CALLS_TABLE),
        "call_id",
        "num_chunks",
        "n_responses",
        "n_negative",
    )
    assert calls == [(1, 0, 1, 2), (2, 0, 0, 0), (2, 0, 0, 0)]
    assert collect_sorted_rows(
        load_table(cycle.SIGNALS_TABLE), "call_id", "seq_no"
    ) == [(None, 0), (1, None), (1, 0)]
    assert collect_sorted_rows(
        load_table(corrections.INVALID_TABLE), "response_id", "reason"
    ) == [(2, "no_call_id")]
    assert collect_sorted_rows(load_table(cycle.PROGRESS_TABLE)) == [
        (at(4),),
        (at(16),),
        (at(16),),
    ]


def test_shuffle_files_are_cleaned_up_after_write(spark, schema):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(str(local_dir)).glob("*/shuffle_*.data")
        }

    table = sharded.ShardedTable(f"{schema}.calls", journaled=True)
    calls = spark.range(20).selectExpr("id AS call_id", "'good' AS summary")
    table.create(calls)
    placement = table.placement(calls)
    for _ in ("first load", "through the journal"):
        files_before = list_shuffle_files()
        table.replace_placed(placement.place(calls), [0])
        # Poll because Spark deletes shuffle files asynchronously.
        for _ in range(50):
            if list_shuffle_files() - files_before:
                time.sleep(0.1)
        assert not list_shuffle_files() - files_before
    assert collect_sorted_rows(table.read(spark)) == collect_sorted_rows(calls)


def test_placement_splits_large_shards_and_keeps_one_shard_per_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(sharded, "ROWS_PER_TASK", 100)
    table = sharded.ShardedTable("calls", "call_id div 1000", 8)
    calls = spark.range(400).union(spark.range(3000, 3010)).toDF("call_id")
    placement = table.placement(calls)
    partition_shards_df = (
        placement.place(calls)
        .selectExpr("spark_partition_id()", table.shard)
        .distinct()
    )
    assert collect_sorted_rows(partition_shards_df) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 3),
    ]

    unseen_shards_df = (
        spark.range(1000, 1100).union(spark.range(7000, 7100)).toDF("call_id")
    )
    assert (
        placement.place(unseen_shards_df)
        .selectExpr("spark_partition_id()", table.shard)
        .distinct()
        .count()
        == 10
    )
    assert table.placement(calls.limit(0)).place(unseen_shards_df).count() == 200
