"""Shared test helpers."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from calltide.models.classifier import Classifier
from calltide.models.lexicon import Lexicon
from calltide.plans import sql
from calltide.session import create_local_df
from calltide.sources.schemas import SCHEMAS

WEIGHTS = {
    "good": 800,
    "great": 1500,
    "thanks": 300,
    "bad": -800,
    "awful": -2000,
    "late": -300,
}


def get_data_folder(name: str) -> str:
    """Return the path of ``name`` under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_lexicon(weights: Mapping[str, int] = WEIGHTS) -> Lexicon:
    """Build a small sentiment lexicon from word weights."""
    return Lexicon(pa.array(list(weights)), np.array(list(weights.values())))


def make_unloadable_model() -> Classifier:
    """Return a stub model whose ``load`` raises, failing any task that uses it."""

    def load() -> None:
        raise OSError("no weights")

    return SimpleNamespace(load=load)


def expected_confidence(total_weight: int) -> float:
    """Return the confidence score of a text whose word weights sum to ``total_weight``."""
    return 1 / (1 + math.exp(-abs(total_weight) / 1000))


def at(hours: float = 0, **more: float) -> datetime:
    """Return the timestamp at the given offset from midnight on Monday, 2025-05-05."""
    return datetime(2025, 5, 5) + timedelta(hours=hours, **more)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from a schema name or DDL string, filling omitted columns with nulls."""
    ddl = SCHEMAS.get(schema, schema)
    names = StructType.fromDDL(ddl).names
    return create_local_df(
        spark, [[row.get(name) for name in names] for row in rows], ddl
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, selecting only ``columns`` if given."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def exchanged_columns(df: DataFrame) -> set[str]:
    """Return the names of all columns that pass through an exchange. Adaptive query execution must be disabled."""
    columns = set()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
        if "Exchange" in node.nodeName():
            columns |= {
                node.output().apply(i).name() for i in range(node.output().size())
            }
    return columns


def count_shuffles(df: DataFrame, column: str) -> int:
    """Return the maximum number of shuffles of ``column`` on any plan path. Adaptive query execution must be disabled."""

    def count(node: Any) -> int:
        names = {node.output().apply(i).name() for i in range(node.output().size())}
        child_shuffles = max(
            (count(node.children().apply(i)) for i in range(node.children().size())),
            default=0,
        )
        return child_shuffles + (node.nodeName() == "Exchange" and column in names)

    return count(df._jdf.queryExecution().executedPlan())


def assert_close(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing floats to about nine decimal places."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows, ignoring row order."""
    assert _schema_signature(actual) == _schema_signature(
        expected
    ), f"{_schema_signature(actual)} instead of {_schema_signature(expected)}"
    assert_close(zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values()))


class DuckDbRunner:
    """Runs the plans' SQL statements in DuckDB, materializing each shared step once."""

    def __init__(self, folder: str) -> None:
        self.connection = duckdb.connect()
        for table in SCHEMAS:
            self.connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)

    def result(self, name: str) -> pa.Table:
        """Run the named statement and its dependencies, and return the result as an Arrow table."""
        for step, query in sql.resolve_steps(name).items():
            self.connection.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {query}")
        return self.connection.table(name).to_arrow_table()


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: Any) -> tuple:
        return (
            value is not None,
            round(value, 6) if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return got == wanted
