"""Tests for batch job failure recovery and idempotency. All calls and survey responses are synthetic."""

import logging
import os
from itertools import count
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PythonException

from calltide.config import SCORE_COLUMNS
from calltide.functions.expressions import derive
from calltide.jobs import corrections, ingestion, scoring
from calltide.models.classifier import FunctionClassifier
from calltide.models.registry import Registry
from calltide.operators.corrections import with_update_columns
from calltide.operators.dashboards import compute_hourly_metrics
from calltide.operators.scoring import Scorer
from calltide.session import create_local_df, settings
from calltide.sources import sharded
from calltide.sources.catalog import read_table, write_table
from calltide.sources.schemas import SCHEMAS
from calltide.sources.sharded import BY_CALL_WEEK, ShardedTable
from calltide.sources.validation import MissingColumnsError
from tests.support import (
    assert_close,
    at,
    expected_confidence,
    make_df,
    make_lexicon,
    collect_sorted_rows,
    make_unloadable_model,
)

LARGE_ID = 2**30


class SimulatedInterruptError(Exception):
    pass


def stop(*args, **kwargs):
    raise SimulatedInterruptError


def update(update_id, call_id, hour, **attributes):
    return {
        "update_id": update_id,
        "call_id": call_id,
        "updated_at": at(hour),
        **attributes,
    }


@pytest.fixture
def registry(spark):
    versions = [
        {"model_version": n, "stage": "Staging", "artifact": f"v{n}"} for n in (1, 2)
    ]
    weights = [("base", "good", 500), ("v1", "good", 1000), ("v2", "good", 2000)]
    return Registry(
        make_df(spark, "model_versions", versions),
        create_local_df(spark, weights, SCHEMAS["model_weights"]),
    )


def test_scoring_and_rollback_overwrite_target_but_failed_write_does_not(
    spark, schema, registry, caplog
):
    calls = make_df(
        spark,
        "calls",
        [{"call_id": 1, "summary": "good", "lang": "en"}, {"call_id": 2}],
    )
    write_table(calls, "calls", schema)
    target = f"{schema}.scored_calls"

    def assert_scored_with(weight):
        scored = read_table(spark, target)
        assert scored.columns == [*calls.columns, *SCORE_COLUMNS]
        assert_close(
            collect_sorted_rows(scored, "lang", "average_score"),
            [("en", expected_confidence(weight)), (None, 0.0)],
        )

    with caplog.at_level(logging.WARNING):
        report = scoring.score_table(
            spark, registry, schema=schema, use_registered_model=False
        )
    assert (report.n_rows, report.n_columns, report.n_null_texts) == (
        2,
        17,
        1,
    ) and "null summary" in caplog.text
    assert_scored_with(500)
    scoring.score_table(spark, registry, schema=schema, version=1)
    assert_scored_with(1000)
    scoring.score_table(spark, registry, schema=schema, batch_size=1)
    assert_scored_with(2000)
    with pytest.raises(PythonException):
        scoring.write_scores(spark, Scorer(make_unloadable_model()), target, target)
    assert_scored_with(2000)
    scoring.roll_back(spark, registry, target)
    assert_scored_with(1000)


def test_task_retries_do_not_affect_output_or_counts(spark, schema):
    model = make_lexicon()

    def load():
        predict, batch_counter = model.load(), count()

        def flaky_predict(texts):
            if TaskContext.get().attemptNumber() == 0 and next(batch_counter) == 2:
                os._exit(1)
            return predict(texts)

        return flaky_predict

    calls = spark.range(0, 400, 1, 2).selectExpr(
        "id AS call_id", "IF(id % 4 = 0, NULL, 'good') AS summary"
    )
    write_table(calls, "calls", schema)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        report = scoring.write_scores(
            spark, Scorer(SimpleNamespace(load=load)), "calls", "scored", schema
        )
    assert (report.n_rows, report.n_null_texts) == (400, 100)
    assert collect_sorted_rows(
        read_table(spark, "scored", schema)
    ) == collect_sorted_rows(Scorer(model).with_scores(calls))


def test_scoring_raises_on_missing_source_table_or_text_column(spark, schema, registry):
    with pytest.raises(AnalysisException):
        scoring.score_table(spark, registry, schema=schema)
    write_table(spark.range(1), "calls", schema)
    with pytest.raises(MissingColumnsError):
        scoring.score_table(spark, registry, schema=schema)


def test_backfill_reprocesses_only_incomplete_dates(spark, schema, scorer, monkeypatch):
    calls = make_df(
        spark,
        "calls",
        [{"call_id": i, "summary": "good", "loaded_at": at(12 * i)} for i in range(6)],
    )
    tables = f"{schema}.scored", f"{schema}.ledger"
    dates = [at(days=day).date() for day in range(3)]

    assert scoring.backfill(calls, scorer, *tables, max_dates=1) == dates[:1]
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruptError):
        patch.setattr(scoring, "write_table", stop)
        scoring.backfill(calls, scorer, *tables, dates_per_step=1)
    assert scoring.backfill(calls, scorer, *tables) == dates[1:]
    assert scoring.backfill(calls, Scorer(make_unloadable_model()), *tables) == []
    assert collect_sorted_rows(
        read_table(spark, tables[0]), "call_id", "run_no"
    ) == list(enumerate([1, 1, 2, 2, 2, 2]))


def test_interrupted_load_resumes_without_duplicates(spark, schema, monkeypatch):
    arrivals = [(1, 7, 3.9), (1, 7, 3.9), (2, None, 4), (3, 7, 5), (4, 8, 13)]
    rows = [
        {"response_id": i, "call_id": call_id, "received_at": at(hour)}
        for i, call_id, hour in arrivals
    ]
    feeds = {"surveys": make_df(spark, "surveys", rows)}

    ingestion.load_cycles(feeds, at(6), schema)
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruptError):
        patch.setattr(ingestion, "write_table", stop)
        ingestion.load_cycles(feeds, None, schema)
    for until in (at(8), None, None):
        ingestion.load_cycles(feeds, until, schema)

    assert collect_sorted_rows(read_table(spark, "surveys", schema), "response_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted_rows(
        read_table(spark, ingestion.CYCLE_LOG_TABLE, schema)
    ) == [
        ("surveys", at(0), 1, 2, 1, 1, 1),
        ("surveys", at(4), 2, 2, 2, 1, 3),
        ("surveys", at(12), 3, 1, 1, 1, 4),
    ]
    with pytest.raises(MissingColumnsError):
        ingestion.load_cycles({"surveys": feeds["surveys"].drop("nps")}, None, schema)


def test_upsert_is_idempotent_and_handles_out_of_order_updates(spark, schema):
    calls = ShardedTable(f"{schema}.calls")
    initial_rows = [
        {"call_id": call_id, "nps": 5, "loaded_at": at(99)} for call_id in (1, 2)
    ]
    calls.load(with_update_columns(make_df(spark, "calls", initial_rows)))
    first_batch = make_df(
        spark,
        "call_updates",
        [update(5, 1, 2), update(4, 1, 2, nps=4), update(6, LARGE_ID, 1, nps=1)] * 2,
    )
    second_batch = make_df(
        spark, "call_updates", [update(9, 1, 1, nps=9), update(3, LARGE_ID, 2, nps=3)]
    )

    for updates in (first_batch, second_batch, first_batch):
        corrections.upsert_calls(calls, updates)
    assert collect_sorted_rows(
        calls.read(spark), "call_id", "outcome", "update_id", "nps", "loaded_at"
    ) == [
        (1, "updated", 5, None, at(99)),
        (2, "kept", None, 5, at(99)),
        (LARGE_ID, "inserted", 3, 3, None),
    ]
    with pytest.raises(MissingColumnsError):
        corrections.upsert_calls(calls, second_batch.drop("lang"))


def test_next_upsert_recovers_interrupted_partition_overwrite(
    spark, schema, monkeypatch
):
    calls = ShardedTable(f"{schema}.calls", journaled=True)
    calls.load(
        with_update_columns(
            make_df(
                spark, "calls", [{"call_id": call_id} for call_id in (1, 2, LARGE_ID)]
            )
        )
    )
    corrections.upsert_calls(
        calls, make_df(spark, "call_updates", [update(1, 2, 1, nps=2)])
    )

    def delete_old_files_and_fail(*args):
        for path in read_table(spark, calls.name).inputFiles():
            if "/shard=0/" in path:
                os.remove(urlparse(path).path)
        stop()

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruptError):
        patch.setattr(sharded, "replace_partitions", delete_old_files_and_fail)
        corrections.upsert_calls(
            calls, make_df(spark, "call_updates", [update(2, 1, 1, nps=7)])
        )
    corrections.upsert_calls(
        calls, make_df(spark, "call_updates", [update(3, LARGE_ID, 1, nps=9)])
    )
    assert collect_sorted_rows(calls.read(spark), "call_id", "nps") == [
        (1, 7),
        (2, 2),
        (LARGE_ID, 9),
    ]


def test_rescores_only_new_and_changed_texts(spark, schema, scorer):
    before = {1: "good", 2: "good", 3: None, 4: None}
    after = {1: "good", 2: "Good", 3: None, 4: "", 5: "good"}
    scored = ShardedTable(f"{schema}.scored")
    calls = make_df(
        spark,
        "calls",
        [{"call_id": call_id, "summary": text} for call_id, text in before.items()],
    )
    scored.load(with_update_columns(scorer.with_scores(calls)))
    updates = make_df(
        spark,
        "call_updates",
        [update(i, i, 1, summary=text, nps=3) for i, text in after.items()],
    )

    # Use a different model for each run so that a score identifies the run that produced it.
    for weight in (100, 200):
        corrections.rescore_changes(
            scored, updates, Scorer(make_lexicon({"good": weight}))
        )
    assert_close(
        collect_sorted_rows(
            scored.read(spark), "call_id", "score_outcome", "nps", "average_score"
        ),
        [
            (1, "kept", 3, expected_confidence(800)),
            (2, "rescored", 3, expected_confidence(100)),
            (3, "kept", 3, 0.0),
            (4, "rescored", 3, 0.0),
            (5, "new", 3, expected_confidence(100)),
        ],
    )


def test_refresh_deletes_empty_groups_and_recovers_from_interruption(
    spark, schema, scorer, monkeypatch
):
    times = {1: at(days=-30), 2: at(9), LARGE_ID: at(10), 4: at(11)}
    calls = make_df(
        spark,
        "calls",
        [
            {"call_id": i, "summary": "good", "datetime_stamp": t}
            for i, t in times.items()
        ],
    )
    scored = ShardedTable(f"{schema}.scored")
    metrics = ShardedTable(f"{schema}.figures", BY_CALL_WEEK)
    scored.load(with_update_columns(scorer.with_sentiment(calls)))
    metrics.load(derive(compute_hourly_metrics(scored.read(spark)), refreshed="false"))
    updates = make_df(
        spark,
        "call_updates",
        [update(1, 1, 1, summary="bad", datetime_stamp=at(10)), update(2, 2, 1)],
    )

    def replace_metrics_or_fail(
        table, rows, shards, original_replace=ShardedTable.replace
    ):
        return original_replace(table, rows, shards) if table == metrics else stop()

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruptError):
        patch.setattr(ShardedTable, "replace", replace_metrics_or_fail)
        corrections.refresh_hourly_metrics(metrics, scored, updates, scorer)
    for _ in range(2):
        corrections.refresh_hourly_metrics(metrics, scored, updates, scorer)
        assert collect_sorted_rows(
            metrics.read(spark), "call_hour", "n_calls", "n_negative", "refreshed"
        ) == [
            (at(10), 2, 1, True),
            (at(11), 1, 0, False),
        ]


def test_unmatched_survey_response_stays_pending_until_call_arrives(spark, schema):
    calls = ShardedTable(f"{schema}.calls")
    pending = ShardedTable(f"{schema}.{corrections.PENDING_TABLE}")
    calls.load(make_df(spark, "calls", [{"call_id": 1, "nps": 99, "ncr": 2}]))
    responses = [
        (1, 1, 5, None, 9),
        (2, 1, 4, 3, 3),
        (3, 1, 6, 11, 1),
        (4, None, 1, 5, 5),
        (5, LARGE_ID, 1, 7, None),
    ]
    columns = ["response_id", "call_id", "submitted_at", "nps", "ncr"]
    rows = [
        dict(zip(columns, (i, call_id, at(hour), *ratings)))
        for i, call_id, hour, *ratings in responses
    ]
    surveys = make_df(spark, "surveys", rows * 2)

    corrections.merge_surveys(calls, surveys, schema)
    assert collect_sorted_rows(pending.read(spark), "response_id") == [(5,)]

    corrections.upsert_calls(
        calls, make_df(spark, "call_updates", [update(1, LARGE_ID, 1)])
    )
    corrections.merge_surveys(calls, surveys.filter("response_id IN (2, 3)"), schema)
    assert collect_sorted_rows(
        calls.read(spark), "call_id", "nps", "ncr", "response_id", "n_responses"
    ) == [
        (1, 99, 9, 1, 2),
        (LARGE_ID, 7, None, 5, 1),
    ]
    assert pending.read(spark).isEmpty()
    invalid = read_table(spark, corrections.INVALID_TABLE, schema)
    assert collect_sorted_rows(invalid, "response_id", "reason") == [
        (3, "bad_nps"),
        (4, "no_call_id"),
    ]


def test_scoring_upserts_and_survey_merges_interleave_on_one_table(
    spark, schema, registry, scorer
):
    write_table(
        make_df(
            spark,
            "calls",
            [{"call_id": i, "summary": "good", "nps": 8} for i in (1, 2)],
        ),
        "calls",
        schema,
    )
    calls = ShardedTable.adopt(
        spark,
        scoring.score_table(spark, registry, schema=schema, polarities=True).table,
    )

    def merge_response(response_id, **ratings):
        response = {
            "response_id": response_id,
            "call_id": 1,
            "submitted_at": at(response_id),
            **ratings,
        }
        corrections.merge_surveys(calls, make_df(spark, "surveys", [response]), schema)
        return collect_sorted_rows(
            calls.read(spark).filter("call_id = 1"), "nps", "ncr", "n_responses"
        )

    assert merge_response(1, nps=3) == [(3, None, 1)]
    assert merge_response(2, ncr=9) == [(8, 9, 2)]
    updates = make_df(
        spark,
        "call_updates",
        [update(1, 1, 5, summary="bad", nps=6, ncr=1), update(2, 3, 5)],
    )
    corrections.upsert_calls(calls, updates)
    assert collect_sorted_rows(
        calls.read(spark).filter("average_polarity IS NOT NULL"), "call_id"
    ) == [(2,)]
    corrections.rescore_changes(calls, updates, scorer)
    assert_close(
        collect_sorted_rows(
            calls.read(spark),
            "call_id",
            "nps",
            "ncr",
            "n_responses",
            "score_outcome",
            "average_polarity",
        ),
        [
            (1, 6, 9, 2, "rescored", 1 - 2 * expected_confidence(800)),
            (2, 8, None, 0, "kept", 2 * expected_confidence(2000) - 1),
            (3, None, None, 0, "new", None),
        ],
    )
    scoring.roll_back(spark, registry, calls.name)
    assert ShardedTable.existing(spark, calls.name) == calls and merge_response(3) == [
        (6, 1, 3)
    ]


def test_rollback_updates_model_version_and_counts_failed_chunks(
    spark, schema, registry, caplog
):
    calls = make_df(
        spark,
        "calls",
        [{"call_id": 1, "summary": "good"}, {"call_id": 2, "summary": "123"}],
    )
    write_table(calls, "calls", schema)
    target = scoring.score_table(spark, registry, schema=schema, stamp=True).table
    assert collect_sorted_rows(read_table(spark, target), "model_version") == [
        (2,),
        (2,),
    ]
    with caplog.at_level(logging.WARNING):
        assert scoring.roll_back(spark, registry, target).n_failed_chunks == 1
    assert (
        collect_sorted_rows(read_table(spark, target), "model_version") == [(1,), (1,)]
        and "failed on 1 chunks" in caplog.text
    )

    def raise_memory_error(texts):
        raise MemoryError

    with pytest.raises(PythonException, match="MemoryError"):
        scoring.write_scores(
            spark, Scorer(FunctionClassifier(raise_memory_error)), target, target
        )
    assert_close(
        collect_sorted_rows(read_table(spark, target), "average_score"),
        [(0.5,), (expected_confidence(1000),)],
    )


def test_null_texts_and_failed_chunks_are_reported_without_failing(
    spark, scorer, caplog
):
    texts = [None, "\v ", "\xa0", "123"]
    calls = make_df(
        spark,
        "calls",
        [{"call_id": i, "summary": text} for i, text in enumerate(texts)],
    )
    with caplog.at_level(logging.WARNING):
        assert collect_sorted_rows(ingestion.audit_texts(calls)) == [
            (None, 4, 13, 1, 1, 3, True)
        ]
        assert collect_sorted_rows(
            scoring.report_failures(calls, scorer), "call_id"
        ) == [(3,)]
    assert "1 calls in 1 loads" in caplog.text and "failed on 1 chunks" in caplog.text


@pytest.mark.parametrize(
    "stages, new_version", [({2: "Production", 7: "Archived"}, 8), ({}, 1)]
)
def test_register_and_score_uses_base_model_as_next_version(
    spark, schema, stages, new_version
):
    versions, source, target = (
        f"{schema}.{name}" for name in ("versions", "calls", "scored")
    )
    existing_versions = [
        {"model_version": version, "stage": stage, "artifact": "tuned"}
        for version, stage in stages.items()
    ]
    write_table(make_df(spark, "model_versions", existing_versions), versions)
    write_table(
        make_df(
            spark, "calls", [{"call_id": 1, "summary": "good, good"}, {"call_id": 2}]
        ),
        source,
    )
    weights = create_local_df(
        spark,
        [("base", "good", 500), ("tuned", "good", 2000)],
        SCHEMAS["model_weights"],
    )

    scoring.register_and_score(spark, versions, weights, source, target)
    assert dict(
        collect_sorted_rows(read_table(spark, versions), "model_version", "stage")
    ) == stages | {new_version: "None"}
    assert_close(
        collect_sorted_rows(
            read_table(spark, target), "call_id", "model_version", *SCORE_COLUMNS
        ),
        [
            (1, new_version, *[expected_confidence(1000)] * 3, 1),
            (2, new_version, 0.0, None, None, 0),
        ],
    )
