"""Tests for the scoring jobs with a configured table format. All test data is synthetic."""

from calltide.operators import scoring
from calltide.plans import streams
from calltide.sources.catalog import read_table, stored_format
from tests.support import (
    assert_close,
    at,
    expected_confidence,
    make_df,
    collect_sorted_rows,
)

TEXTS = [
    (1, "good"),
    (1, "good"),
    (1, "good, göod"),
    (2, None),
    (3, ""),
    (None, "good"),
]
ROWS = {
    "calls": [
        {"call_id": i, "summary": text, "member_number": "007", "loaded_at": at(0)}
        for i, text in TEXTS
    ],
    "model_versions": [{"model_version": 1, "stage": "Production", "artifact": "new"}],
    "model_weights": [
        {"artifact": "base", "token": "good", "weight": 100},
        {"artifact": "new", "token": "good", "weight": 900},
    ],
}


def test_each_job_runs_inference_once_and_preserves_edge_case_rows(
    spark, tmp_path, monkeypatch
):
    for name, rows in ROWS.items():
        make_df(spark, name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    inference_calls = []
    classify_chunks = scoring.classify_chunks
    roll_back = streams.roll_back

    def classify_chunks_spy(*args):
        inference_calls.append(args)
        return classify_chunks(*args)

    def check_scores_and_roll_back(spark, registry, table, table_format):
        assert stored_format(spark, table) == "orc"
        expected_scores = [
            (i, expected_confidence(900) if text else 0.0) for i, text in TEXTS
        ]
        assert_close(
            collect_sorted_rows(read_table(spark, table), "call_id", "average_score"),
            expected_scores,
        )
        return roll_back(spark, registry, table, table_format)

    monkeypatch.setattr(scoring, "classify_chunks", classify_chunks_spy)
    monkeypatch.setattr(streams, "roll_back", check_scores_and_roll_back)
    result = streams.sink_table_format(spark, str(tmp_path))
    assert_close(
        collect_sorted_rows(
            result,
            "job",
            "call_id",
            "stored_format",
            "member_number",
            "n_chars",
            "average_score",
        ),
        [
            (
                job,
                i,
                "orc",
                "007",
                None if text is None else len(text),
                expected_confidence(weight) if text else 0.0,
            )
            for job, weight in [
                ("score_calls", 900),
                ("rollback_scores", 100),
                ("stream_ingest_score", 900),
            ]
            for i, text in TEXTS
        ],
    )
    assert len(inference_calls) == 3
