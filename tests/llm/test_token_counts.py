from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException

from calltide.llm.token_counts import TokenRollup
from calltide.llm.tokenizer import Tokenizer
from calltide.session import create_local_df
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    load_reference_tokenizer,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_close, collect_sorted_rows

TOKENIZER_VERSIONS = ["word_bpe_49k", "byte_bpe_50k"]
CHANGES_DDL = f"{DOCUMENTS_DDL}, change string"


def make_rollup(spark, folder, versions=TOKENIZER_VERSIONS):
    return TokenRollup(
        spark, str(folder), [Tokenizer.named(spark, version) for version in versions]
    )


def reference_token_counts(rows, versions=TOKENIZER_VERSIONS):
    totals = defaultdict(lambda: np.zeros(3, int))
    for version in versions:
        reference_tokenizer = load_reference_tokenizer(version)
        for _, text, lang, source, _ in rows:
            text = text or ""
            totals[source, lang, version] += (
                1,
                len(reference_tokenizer.encode(text, add_special_tokens=False)),
                len(text.encode()),
            )
    return [(*group_key, *sums.tolist()) for group_key, sums in totals.items()]


def test_incremental_totals_match_full_recount(spark, tmp_path):
    edge_case_rows = [
        (i, text, None, "odd", None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_rows = [(20, "same row", "en", None, "insert")] * 2
    superseded_rows = [(21, generate_prose(1), "de", "old", "insert")] * 2 + [
        (22, generate_prose(2), "en", "web", "insert")
    ]
    null_id_rows = [(None, "no id", "en", "web", "insert")]
    upserts = [
        (22, generate_prose(3), "fr", "web", "revise"),
        (23, "never seen before", "fr", "web", "revise"),
    ]
    deletes = [(doc_id, None, None, None, "delete") for doc_id in (21, 21, 99, None)]

    rollup = make_rollup(spark, tmp_path)
    assert rollup.totals().isEmpty()
    initial_rows = edge_case_rows + duplicate_rows + superseded_rows + null_id_rows
    for batch_id, rows in enumerate([initial_rows, upserts + deletes, deletes, []]):
        assert rollup.commit(
            with_conflicting_columns(
                create_local_df(spark, rows, CHANGES_DDL), "n_tokens", "tokenizer"
            ),
            batch_id,
        )
    assert_close(
        collect_sorted_rows(rollup.totals()),
        reference_token_counts(
            edge_case_rows + duplicate_rows + null_id_rows + upserts
        ),
    )
    assert_close(
        collect_sorted_rows(rollup.totals(as_of=0)),
        reference_token_counts(initial_rows),
    )


def test_commit_is_idempotent_across_replays_failures_and_restarts(
    spark, tmp_path, monkeypatch
):
    rows = [(1, generate_prose(1), "en", "web", "insert")]
    changes = create_local_df(spark, rows, CHANGES_DDL)
    rollup = make_rollup(spark, tmp_path, TOKENIZER_VERSIONS[:1])

    def simulate_failure():
        raise OSError("lost between the entries and the totals")

    monkeypatch.setattr(rollup, "totals", simulate_failure)
    with pytest.raises(OSError):
        rollup.commit(changes, 5)

    restarted = make_rollup(spark, tmp_path, TOKENIZER_VERSIONS[:1])
    assert [restarted.commit(changes, 5), restarted.commit(changes, 5)] == [True, False]
    with pytest.raises(ValueError, match="comes after batch 5"):
        restarted.commit(changes, 4)
    with pytest.raises(PySparkException, match="Unknown kind of change: upsert"):
        restarted.commit(
            create_local_df(spark, [(2, "x", "en", "web", "upsert")], CHANGES_DDL), 6
        )
    assert_close(
        collect_sorted_rows(restarted.totals()),
        reference_token_counts(rows, TOKENIZER_VERSIONS[:1]),
    )


def corrupt_entries(folder, batch_id):
    """Overwrite a batch's entry files with invalid Parquet data so that any read of them fails."""
    files = list(folder.glob(f"{batch_id}_*/entries/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"not parquet")


def test_inserts_do_not_read_earlier_entries(spark, tmp_path):
    rows = [(i, generate_prose(i), "en", "web", "insert") for i in range(2)]
    rollup = make_rollup(spark, tmp_path, TOKENIZER_VERSIONS[:1])
    for batch_id, row in enumerate(rows):
        rollup.commit(create_local_df(spark, [row], CHANGES_DDL), batch_id)
        corrupt_entries(tmp_path, batch_id)
    assert_close(
        collect_sorted_rows(rollup.totals()),
        reference_token_counts(rows, TOKENIZER_VERSIONS[:1]),
    )


def test_compacted_snapshot_replaces_earlier_entries(spark, tmp_path):
    rollup = TokenRollup(
        spark,
        str(tmp_path),
        [Tokenizer.named(spark, TOKENIZER_VERSIONS[0])],
        settle_every=1,
    )
    initial_rows = [(i, generate_prose(i), "en", "web", "insert") for i in range(4)]
    upserts = [(i, generate_prose(i + 9), "de", "web", "revise") for i in (1, 2)]
    for batch_id, rows in enumerate([initial_rows, upserts]):
        rollup.commit(create_local_df(spark, rows, CHANGES_DDL), batch_id)
    for batch_id in (0, 1):
        corrupt_entries(tmp_path, batch_id)

    restarted = make_rollup(spark, tmp_path, TOKENIZER_VERSIONS[:1])
    for batch_id, doc_ids in [(2, [0]), (3, [0, 2])]:
        restarted.commit(
            create_local_df(
                spark, [(i, None, None, None, "delete") for i in doc_ids], CHANGES_DDL
            ),
            batch_id,
        )
    assert_close(
        collect_sorted_rows(restarted.totals()),
        reference_token_counts([upserts[0], initial_rows[3]], TOKENIZER_VERSIONS[:1]),
    )


def test_streaming_upserts_migrate_documents_to_new_tokenizer(spark, tmp_path):
    rows = [(i, generate_prose(i), "en", "web", "revise") for i in range(3)]
    make_rollup(spark, tmp_path / "rollup", TOKENIZER_VERSIONS[:1]).commit(
        create_local_df(spark, rows, CHANGES_DDL), -1
    )
    create_local_df(spark, rows[:2], CHANGES_DDL).write.parquet(str(tmp_path / "inbox"))

    rollup = make_rollup(spark, tmp_path / "rollup", TOKENIZER_VERSIONS[1:])
    stream = (
        spark.readStream.schema(CHANGES_DDL)
        .parquet(str(tmp_path / "inbox"))
        .writeStream.foreachBatch(rollup.commit)
    )
    stream.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert_close(
        collect_sorted_rows(rollup.totals()),
        reference_token_counts(rows[2:], TOKENIZER_VERSIONS[:1])
        + reference_token_counts(rows[:2], TOKENIZER_VERSIONS[1:]),
    )
