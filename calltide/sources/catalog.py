"""Catalog table reads and validated writes with schema evolution."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from itertools import takewhile

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructField

from calltide.config import TABLE_FORMAT, TEXT_COLUMN
from calltide.functions.expressions import named, quoted
from calltide.session import create_local_df
from calltide.sources.validation import require_columns

log = logging.getLogger(__name__)

SAVE_MODES = ("overwrite", "append", "ignore", "error")


class WriteRejectedError(ValueError):
    """Raised when a write is rejected. The table is left unchanged."""


@dataclass(frozen=True)
class WriteReport:
    """Metrics for a single table write."""

    table: str
    n_rows: int
    n_columns: int
    n_null_texts: int = 0
    n_failed_chunks: int = 0


def qualified(name: str, schema: str | None = None) -> str:
    """Return the table name, qualified with ``schema`` if one is given."""
    return f"{schema}.{name}" if schema else name


def read_table(
    spark: SparkSession, name: str, schema: str | None = None, limit: int | None = None
) -> DataFrame:
    """Refresh and read a table, optionally limited to ``limit`` arbitrary rows. Raises if it does not exist."""
    table = qualified(name, schema)
    # Streaming queries write through their own sessions, which leaves this session's file listing stale.
    spark.catalog.refreshTable(table)
    df = spark.table(table)
    return df if limit is None else df.limit(limit)


def read_or_empty(spark: SparkSession, table: str, columns: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist (e.g. a ledger before the first run)."""
    return (
        read_table(spark, table)
        if spark.catalog.tableExists(table)
        else create_local_df(spark, [], columns)
    )


def write_table(
    data: DataFrame | pd.DataFrame,
    name: str,
    schema: str | None = None,
    *,
    mode: str = "overwrite",
    required: Sequence[str] = (),
    overwrite_schema: bool = True,
    merge_schema: bool = True,
    partition_by: Sequence[str] = (),
    table_format: str | None = None,
    stage: bool = True,
) -> WriteReport:
    """Validate a Spark or pandas DataFrame and save it as a catalog table.

    ``mode`` controls what happens if the table exists. An overwrite also replaces the schema, unless
    ``overwrite_schema`` is False. In that case, as in an append, columns are matched by name, missing
    columns are filled with nulls, and new columns are added only with ``merge_schema``. An existing
    table keeps its partitioning and format unless an overwrite specifies new ones; new tables default
    to Parquet. Rows and null texts are counted during the write.

    Spark truncates a Parquet table before computing its replacement, so an overwrite writes to a
    staging table first. This lets the new rows derive from the old ones and preserves the old ones if
    the computation fails. A managed, unpartitioned target is then swapped with the staging table by
    renaming, keeping its properties; for any other target the staged rows are copied in. Disable
    ``stage`` for transactional formats or tables that a rerun can rebuild.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"The save mode must be one of {SAVE_MODES}, not {mode!r}")
    require_columns(data, required)
    df = _pandas_to_spark(data) if isinstance(data, pd.DataFrame) else data
    spark = df.sparkSession
    table = qualified(name, schema)

    exists = spark.catalog.tableExists(table)
    if exists and mode == "error":
        raise WriteRejectedError(f"The table {table} exists already")
    if exists and mode == "ignore":
        return WriteReport(table, 0, 0)

    metadata = _describe_table(spark, table) if exists else {}
    existing_format = metadata.get("Provider", TABLE_FORMAT).lower()
    table_format = (table_format or existing_format).lower()
    if exists and mode == "append" and table_format != existing_format:
        raise WriteRejectedError(
            f"The table {table} is stored as {existing_format}, not {table_format}"
        )

    observation = Observation()
    is_null_text = f"{TEXT_COLUMN} IS NULL" if TEXT_COLUMN in df.columns else "false"
    df = df.observe(
        observation, *named(n_rows="count(*)", n_null_texts=f"count_if({is_null_text})")
    )

    if not exists:
        df.write.saveAsTable(table, table_format, mode, list(partition_by) or None)
    elif mode == "append":
        _align_schema(df, table, merge_schema).write.insertInto(table)
    else:
        df = df if overwrite_schema else _align_schema(df, table, merge_schema)
        partition_columns = get_partition_columns(spark, table)
        if (
            stage
            and metadata["Type"] == "MANAGED"
            and not (partition_by or partition_columns)
        ):
            _write_and_swap(df, table, table_format)
        else:
            needs_recreate = (
                partition_by
                or table_format != existing_format
                or df.dtypes != read_table(spark, table).dtypes
            )
            retained_partition_columns = [
                column for column in partition_columns if column in df.columns
            ]
            with (
                _staged(df, table, table_format) if stage else nullcontext(df)
            ) as source_df:
                if needs_recreate:
                    source_df.write.saveAsTable(
                        table,
                        table_format,
                        mode,
                        list(partition_by) or retained_partition_columns or None,
                    )
                else:
                    _insert_overwrite(source_df, table, "static")

    report = WriteReport(table, n_columns=len(df.columns), **observation.get)
    if report.n_null_texts:
        log.warning(
            "%d rows written to %s have a null %s",
            report.n_null_texts,
            table,
            TEXT_COLUMN,
        )
    log.info(
        "Wrote %d rows and %d columns to %s", report.n_rows, report.n_columns, table
    )
    return report


def create_table(
    like: DataFrame, table: str, partition_column: str, table_format: str | None = None
) -> None:
    """Create an empty partitioned table with the schema of ``like``, if it does not already exist."""
    like.sparkSession.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_table_name(table)} ({_fields_to_ddl(like.schema.fields)})"
        f" USING {table_format or TABLE_FORMAT} PARTITIONED BY ({quoted(partition_column)})"
    )


def add_columns(spark: SparkSession, table: str, columns: Mapping[str, str]) -> None:
    """Add any missing ``columns``, which map names to a type and optional default. No files are rewritten."""
    existing_columns = spark.table(table).columns
    if missing := [
        f"{quoted(name)} {definition}"
        for name, definition in columns.items()
        if name not in existing_columns
    ]:
        spark.sql(
            f"ALTER TABLE {_quote_table_name(table)} ADD COLUMNS ({', '.join(missing)})"
        )


def add_partitions(
    spark: SparkSession, table: str, column: str, values: Sequence[object]
) -> None:
    """Register any missing partitions in the catalog. Files in unregistered partitions are not read."""
    if partition_specs := [
        f"PARTITION ({quoted(column)} = {_quote_literal(str(value))})"
        for value in values
    ]:
        spark.sql(
            f"ALTER TABLE {_quote_table_name(table)} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )


def rotate_staging_folder(spark: SparkSession, table: str) -> None:
    """Switch to a new staging directory, so the next append does not commit files left by a killed one.

    Hadoop names the directory after the attempt ID, which Spark leaves at 0 unless the table options set it.
    """
    attempt_property = (
        f"'mapreduce.job.application.attempt.id' = '{uuid.uuid4().int % 2**31}'"
    )
    spark.sql(
        f"ALTER TABLE {_quote_table_name(table)} SET SERDEPROPERTIES ({attempt_property})"
    )


def stored_format(spark: SparkSession, table: str) -> str:
    """Return the table's storage format from the catalog, in lower case."""
    return _describe_table(spark, table)["Provider"].lower()


def get_partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Return the table's partition columns."""
    lines = [
        row.col_name
        for row in spark.sql(f"DESCRIBE TABLE {_quote_table_name(table)}").collect()
    ]
    return (
        list(takewhile(bool, lines[lines.index("# col_name") + 1 :]))
        if "# col_name" in lines
        else []
    )


def replace_partitions(
    rows: DataFrame, table: str, column: str, values: Sequence[object]
) -> None:
    """Overwrite the partitions where ``column`` is in ``values`` with ``rows``.

    The operation is idempotent and leaves other partitions untouched. The rows may derive from the
    target table, because Spark swaps the partitions in only after it has written all of them.
    """
    spark = rows.sparkSession
    observation = Observation()
    create_table(rows, table, column)
    observed_df = rows.observe(
        observation, *named(values=f"collect_set({quoted(column)})")
    )
    _insert_overwrite(observed_df, table, "dynamic", f"PARTITION ({quoted(column)})")
    # Dynamic overwrite skips partitions that receive no rows, so truncate those individually.
    if unwritten_partitions := {str(value) for value in values} - {
        str(value) for value in observation.get["values"]
    }:
        empty_df = create_local_df(
            spark, [], _fields_to_ddl(rows.drop(column).schema.fields)
        )
        for value in unwritten_partitions.intersection(
            _list_partition_values(spark, table)
        ):
            _insert_overwrite(
                empty_df, table, "static", f"PARTITION ({quoted(column)} = '{value}')"
            )


def set_property(spark: SparkSession, table: str, key: str, value: str) -> None:
    """Set a table property. Unlike changes to data files, this is atomic."""
    spark.sql(
        f"ALTER TABLE {_quote_table_name(table)} SET TBLPROPERTIES ({_quote_literal(key)} = {_quote_literal(value)})"
    )


def get_property(spark: SparkSession, table: str, key: str) -> str | None:
    """Return a table property, or None if the table or key does not exist."""
    return (
        _get_table_properties(spark, table).get(key)
        if spark.catalog.tableExists(table)
        else None
    )


def _write_and_swap(rows: DataFrame, table: str, table_format: str) -> None:
    """Write ``rows`` to a staging table and swap it in. A crash between the two renames leaves both tables intact."""
    spark = rows.sparkSession
    staging_table = f"{table}_staged_{uuid.uuid4().hex}"
    backup_table = _quote_table_name(f"{table}_retired_{uuid.uuid4().hex}")
    rows.write.saveAsTable(staging_table, table_format)
    for key, value in _get_table_properties(spark, table).items():
        set_property(spark, staging_table, key, value)
    spark.sql(f"ALTER TABLE {_quote_table_name(table)} RENAME TO {backup_table}")
    spark.sql(
        f"ALTER TABLE {_quote_table_name(staging_table)} RENAME TO {_quote_table_name(table)}"
    )
    spark.sql(f"DROP TABLE {backup_table}")


@contextmanager
def _staged(rows: DataFrame, table: str, table_format: str) -> Iterator[DataFrame]:
    """Write ``rows`` to a staging table and yield it. It is dropped on success and kept for recovery on failure."""
    staging_table = f"{table}_staged_{uuid.uuid4().hex}"
    rows.write.saveAsTable(staging_table, table_format)
    yield rows.sparkSession.table(staging_table)
    rows.sparkSession.sql(f"DROP TABLE {_quote_table_name(staging_table)}")


def _insert_overwrite(
    rows: DataFrame, table: str, partition_mode: str, partition_spec: str = ""
) -> None:
    """Overwrite rows without recreating the table, preserving its properties and grants."""
    target = f"{_quote_table_name(table)} WITH (partitionOverwriteMode = '{partition_mode}') {partition_spec}"
    rows.sparkSession.sql(
        f"INSERT OVERWRITE {target} BY NAME SELECT * FROM {{rows}}", rows=rows
    )


def _list_partition_values(spark: SparkSession, table: str) -> list[str]:
    """Return the partition values in the catalog for a table with a single partition column."""
    return [
        row.partition.partition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {_quote_table_name(table)}").collect()
    ]


def _describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {_quote_table_name(table)}").collect()
    }


def _get_table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {_quote_table_name(table)}").collect())


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _pandas_to_spark(pandas_df: pd.DataFrame) -> DataFrame:
    """Convert to a Spark DataFrame via Arrow, preserving nulls and 64-bit integers and dropping the index."""
    arrow_table = pa.Table.from_pandas(pandas_df, preserve_index=False)
    writable_fields = [
        field.with_type(pa.string()) if pa.types.is_null(field.type) else field
        for field in arrow_table.schema
    ]
    return SparkSession.active().createDataFrame(
        arrow_table.cast(pa.schema(writable_fields))
    )


def _align_schema(rows: DataFrame, table: str, merge_schema: bool) -> DataFrame:
    """Align ``rows`` with the table's schema, adding new columns to the table if ``merge_schema`` is set."""
    spark = rows.sparkSession
    table_types = {
        name.lower(): data_type for name, data_type in read_table(spark, table).dtypes
    }
    if mismatched_columns := [
        name
        for name, data_type in rows.dtypes
        if table_types.get(name.lower(), data_type) != data_type
    ]:
        raise WriteRejectedError(
            f"The table {table} has other types for {', '.join(mismatched_columns)}"
        )
    if new_fields := [
        field for field in rows.schema if field.name.lower() not in table_types
    ]:
        if not merge_schema:
            raise WriteRejectedError(
                f"The table {table} has no column {', '.join(field.name for field in new_fields)}"
            )
        spark.sql(
            f"ALTER TABLE {_quote_table_name(table)} ADD COLUMNS ({_fields_to_ddl(new_fields)})"
        )
    return rows.to(spark.table(table).schema)


def _quote_table_name(table: str) -> str:
    return ".".join(map(quoted, table.split(".")))


def _fields_to_ddl(fields: Sequence[StructField]) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )
