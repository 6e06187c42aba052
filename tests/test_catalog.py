import logging

import pandas as pd
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from calltide.session import create_local_df, settings
from calltide.sources import catalog, sharded
from calltide.sources.catalog import (
    WriteRejectedError,
    get_property,
    read_table,
    replace_partitions,
    set_property,
    stored_format,
    write_table,
)
from calltide.sources.sharded import ShardedTable
from calltide.sources.validation import MissingColumnsError, require_columns
from tests.support import get_data_folder, collect_sorted_rows


@pytest.fixture
def table(spark, schema):
    return write_table(
        spark.sql("SELECT 1L AS id, 'old' AS summary"), "notes", schema
    ).table


def test_require_columns_reports_all_missing_columns_in_order(spark):
    df = spark.sql("SELECT 1 AS ncr")
    assert require_columns(df, ["ncr"]) is df
    with pytest.raises(MissingColumnsError, match="summary, NCR"):
        require_columns(df, ["summary", "ncr", "NCR"])


def test_read_table_applies_limit_and_raises_on_missing_table(spark, schema):
    write_table(spark.range(10), "numbers", schema)
    assert [
        read_table(spark, "numbers", schema, limit).count() for limit in (None, 3, 0)
    ] == [10, 3, 0]
    with pytest.raises(AnalysisException):
        read_table(spark, "absent", schema)


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("overwrite", [(2, "new")]),
        ("append", [(1, "old"), (2, "new")]),
        ("ignore", [(1, "old")]),
    ],
)
def test_save_modes(spark, table, mode, expected):
    write_table(spark.sql("SELECT 2L AS id, 'new' AS summary"), table, mode=mode)
    assert collect_sorted_rows(read_table(spark, table)) == expected


@pytest.mark.parametrize(
    ("query", "options", "error"),
    [
        ("SELECT 2L AS id", {"mode": "error"}, WriteRejectedError),
        ("SELECT 2L AS id", {"mode": "upsert"}, ValueError),
        ("SELECT 2L AS id", {"required": ["summary"]}, MissingColumnsError),
        (
            "SELECT 2L AS id, 3 AS extra",
            {"mode": "append", "merge_schema": False},
            WriteRejectedError,
        ),
        (
            "SELECT 2L AS id, 3 AS extra",
            {"overwrite_schema": False, "merge_schema": False},
            WriteRejectedError,
        ),
        ("SELECT 'two' AS id, 3 AS extra", {"mode": "append"}, WriteRejectedError),
    ],
)
def test_rejected_write_leaves_table_unchanged(spark, table, query, options, error):
    with pytest.raises(error):
        write_table(spark.sql(query), table, **options)
    assert collect_sorted_rows(read_table(spark, table)) == [(1, "old")]


def test_schema_evolution(spark, table):
    write_table(spark.sql("SELECT 3 AS extra, 2L AS id"), table, mode="append")
    assert collect_sorted_rows(read_table(spark, table)) == [
        (1, "old", None),
        (2, None, 3),
    ]
    write_table(
        spark.sql("SELECT 4L AS id, true AS more"), table, overwrite_schema=False
    )
    assert collect_sorted_rows(read_table(spark, table)) == [(4, None, None, True)]
    write_table(spark.sql("SELECT 0.5D AS id"), table)
    assert read_table(spark, table).dtypes == [("id", "double")]


def test_self_overwrite_succeeds_after_failed_attempt(spark, schema, table):
    with pytest.raises(SparkRuntimeException):
        write_table(
            read_table(spark, table).where("raise_error(summary) IS NULL"), table
        )
    write_table(read_table(spark, table).selectExpr("id + 1 AS id", "summary"), table)
    assert collect_sorted_rows(read_table(spark, table)) == [(2, "old")]
    assert [
        entry.name
        for entry in spark.catalog.listTables(schema)
        if not entry.isTemporary
    ] == ["notes"]


def test_pandas_write_preserves_nulls_and_large_integers(spark, schema, caplog):
    columns = {
        "id": pd.array([2**53 + 1, None], "Int64"),
        "summary": ["text", float("nan")],
        "team": [None, None],
    }
    with caplog.at_level(logging.WARNING):
        report = write_table(
            pd.DataFrame(columns, index=["a", "b"]), "staff", schema, required=["id"]
        )
    assert (report.n_rows, report.n_columns, report.n_null_texts) == (2, 3, 1)
    assert "null summary" in caplog.text
    assert collect_sorted_rows(read_table(spark, "staff", schema)) == [
        (None, None, None),
        (2**53 + 1, "text", None),
    ]


def test_replace_partitions_overwrites_only_listed_partitions(spark, schema):
    table = f"{schema}.parts"
    replace_partitions(
        spark.range(3).selectExpr("id AS part", "id"), table, "part", [0, 1, 2]
    )
    updated_df = (
        read_table(spark, table).where("part = 1").selectExpr("part", "id + 10 AS id")
    )
    replace_partitions(updated_df, table, "part", [1, 2, 3])
    assert collect_sorted_rows(read_table(spark, table), "part", "id") == [
        (0, 0),
        (1, 11),
    ]


@pytest.mark.parametrize("few_shards", [1, 16])
def test_merge_rewrites_only_affected_shards(spark, schema, monkeypatch, few_shards):
    monkeypatch.setattr(sharded, "FEW_SHARDS", few_shards)
    table = ShardedTable(f"{schema}.ids", "id div 10")
    table.load(spark.range(30))
    files_before = set(read_table(spark, table.name).inputFiles())

    assert sorted(
        table.merge(
            spark.range(28, 33), lambda existing, new: existing.union(new).distinct()
        )
    ) == [2, 3]
    assert table.merge(spark.range(0), lambda existing, new: new) == []
    assert collect_sorted_rows(table.read(spark)) == [(number,) for number in range(33)]
    replaced_files = files_before - set(read_table(spark, table.name).inputFiles())
    assert replaced_files and all("shard=2" in path for path in replaced_files)


@pytest.mark.parametrize("columns", [["*"], ["*", "1 AS extra"]])
def test_overwrite_preserves_partitioning_required_by_merge(spark, schema, columns):
    table = ShardedTable(f"{schema}.ids", "id div 10")
    table.load(spark.range(50))
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_table(
            read_table(spark, table.name).where("id < 30").selectExpr(*columns),
            table.name,
        )
    table.merge(
        spark.range(30, 31),
        lambda existing, new: existing.unionByName(new, allowMissingColumns=True),
    )
    assert table.read(spark).count() == 31

    write_table(spark.range(2), table.name)
    assert read_table(spark, table.name).columns == ["id"]


def test_replace_partitions_rejects_unpartitioned_table(spark, table):
    with pytest.raises(AnalysisException):
        replace_partitions(
            spark.sql("SELECT 2L AS id, 'new' AS summary"), table, "id", [2]
        )
    assert collect_sorted_rows(read_table(spark, table)) == [(1, "old")]


def test_sparse_ids_do_not_over_partition_small_table(spark, schema):
    calls = spark.range(1000).selectExpr("xxhash64(id) AS call_id")
    table = ShardedTable.fitted_to(f"{schema}.calls", calls)
    table.load(calls)
    assert (
        read_table(spark, table.name).select("shard").distinct().count()
        == sharded.MIN_SHARDS
    )


@pytest.mark.parametrize("feed", ["calls", "call_turns", "sentiment_signals"])
def test_single_late_row_leaves_most_files_of_fitted_table_unchanged(
    spark, schema, feed
):
    feed_df = spark.read.parquet(get_data_folder(f"sf0.01/{feed}.parquet"))
    table = ShardedTable.fitted_to(f"{schema}.{feed}", feed_df)
    table.load(feed_df)
    assert ShardedTable.fitted_to(table.name, feed_df.limit(5)) == table
    assert (
        max(
            n
            for _, n in collect_sorted_rows(
                read_table(spark, table.name).groupBy("shard").count()
            )
        )
        < 0.3 * feed_df.count()
    )

    files_before = set(read_table(spark, table.name).inputFiles())
    assert len(table.add_once(feed_df.limit(1))) == 1
    assert len(
        files_before & set(read_table(spark, table.name).inputFiles())
    ) >= 0.75 * len(files_before)


def test_add_once_is_append_only_and_deduplicates_rows_with_nulls(spark, schema):
    table = ShardedTable(f"{schema}.notes", "id div 10", journaled=True)
    first_batch = [(None, "a"), (1, None), (1, "a")]
    second_batch = [(1, "b"), (25, "")]
    assert table.add_once(
        create_local_df(spark, first_batch * 2, "id long, note string")
    ) == [0]
    files_before = set(table.read(spark).inputFiles())

    for rows in (first_batch + second_batch * 2, first_batch + second_batch, []):
        table.add_once(create_local_df(spark, rows, "id long, note string"))
        assert collect_sorted_rows(table.read(spark)) == first_batch + second_batch
    assert files_before < set(table.read(spark).inputFiles())
    assert [entry.name for entry in spark.catalog.listTables(schema)] == ["notes"]


@pytest.mark.parametrize(
    "left_in", ["ids", "ids/_temporary/0/task_20250505000000_0001_m_000000"]
)
def test_add_once_retry_after_partial_write_does_not_duplicate_rows(
    spark, schema, monkeypatch, left_in
):
    table = ShardedTable(f"{schema}.ids", "id div 10")

    def fail_after_partial_write(df, name, **options):
        folder = f"{spark.catalog.getDatabase(schema).locationUri}/{left_in}"
        df.where("id % 2 = 0").write.parquet(folder, mode="append", partitionBy="shard")
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(sharded, "write_table", fail_after_partial_write)
        table.add_once(spark.range(20))
    table.add_once(spark.range(20))
    assert collect_sorted_rows(table.read(spark)) == [(i,) for i in range(20)]


def test_overwrite_writes_once_and_preserves_table_properties(
    spark, table, monkeypatch
):
    set_property(spark, table, "steward", "it's \\ me")
    monkeypatch.setattr(catalog, "_staged", None)
    write_table(read_table(spark, table).selectExpr("id + 1 AS id", "summary"), table)
    assert (
        collect_sorted_rows(read_table(spark, table)) == [(2, "old")]
        and get_property(spark, table, "steward") == "it's \\ me"
    )


def test_table_format_changes_only_on_overwrite_with_explicit_format(spark, table):
    df = spark.sql("SELECT 2L AS id, 'new' AS summary")
    for table_format, mode in [
        ("ORC", "overwrite"),
        (None, "overwrite"),
        (None, "append"),
    ]:
        write_table(df, table, mode=mode, table_format=table_format)
        assert stored_format(spark, table) == "orc"
    with pytest.raises(WriteRejectedError):
        write_table(df, table, mode="append", table_format="parquet")
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        write_table(df, table, table_format="papyrus")
    assert collect_sorted_rows(read_table(spark, table)) == [(2, "new")] * 2
