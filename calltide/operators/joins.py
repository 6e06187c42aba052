"""Join helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from calltide.functions.expressions import quoted
from calltide.session import materialize_with_count, materialize_with_metrics

MAX_BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 48

LeftJoin = Callable[[DataFrame, DataFrame, str], DataFrame]


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for use in joins, adding a broadcast hint if its measured size is small.

    Larger tables are shuffled but still benefit from materialization: Spark splits a skewed partition
    only if both join sides are freshly shuffled, which the output of an aggregation is not.
    """
    size_exprs = [str(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))] + [
        f"coalesce(octet_length(CAST({quoted(field.name)} AS STRING)), 0L)"
        for field in df.schema
        if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType))
    ]
    df, stats = materialize_with_metrics(
        df, n_bytes=f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    )
    return broadcast(df) if stats["n_bytes"] <= MAX_BROADCAST_BYTES else df


def left_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join ``rows`` to ``lookup`` on ``key``. Shuffles unless ``lookup`` is small enough to broadcast."""
    return rows.join(prepare_lookup(lookup), key, "left")


def upsert_rows(
    stored: DataFrame, rows: DataFrame, id_column: str = "call_id"
) -> DataFrame:
    """Upsert ``rows`` into ``stored``, matching on the integer ``id_column``.

    If the incoming ids are few enough to broadcast, ``stored`` is not shuffled.
    """
    rows, n_rows = materialize_with_count(rows.select(*stored.columns))
    ids_df = rows.select(id_column)
    can_broadcast = n_rows * _ROW_OVERHEAD_BYTES <= MAX_BROADCAST_BYTES
    return stored.join(
        broadcast(ids_df) if can_broadcast else ids_df, id_column, "left_anti"
    ).unionByName(rows)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``rows`` to a ``lookup`` with one row per key, broadcasting the lookup if it is small."""
    return join_null_safe(rows, prepare_lookup(lookup), keys, how)
