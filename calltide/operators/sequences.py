"""Skew-resistant window operations over ordered rows per key.

A plain window sorts all rows of a key in one task, which does not scale to hot keys such as a
broker's member number or a shared login. These operators split each key's rows into blocks, process
the blocks in parallel, and pass only one or two rows per block through a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from calltide.functions.expressions import derive, named, struct_of
from calltide.operators.joins import lookup_join
from calltide.session import materialize_with_metrics


def get_latest_records(
    df: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_columns``. Spark drops most older rows before the shuffle."""
    order_by = ", ".join(f"{column} DESC" for column in version_columns)
    ranked = derive(
        df, _rank=f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by})"
    )
    return ranked.filter("_rank = 1").drop("_rank")


def with_next_row(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add a ``next`` struct holding the key's following row, or null for its last row.

    ``order_by`` must have no ties within a key. Blocks are range partitions over all rows, so they
    stay balanced regardless of skew.
    """
    row_struct = struct_of(df.columns)
    sort_key = struct_of([key, *order_by])
    partitioned = derive(
        df.repartitionByRange(key, *order_by), _block="spark_partition_id()"
    )
    partitioned, metrics = materialize_with_metrics(
        partitioned, n_blocks="coalesce(max(_block), 0) + 1"
    )
    block_boundaries = (
        partitioned.groupBy("_block")
        .agg(
            *named(
                ends=f"array(min_by({row_struct}, {sort_key}), max_by({row_struct}, {sort_key}))"
            )
        )
        .selectExpr("_block", "posexplode(ends) AS (side, edge)")
        .transform(
            derive,
            _beyond=f"lead(edge) OVER (PARTITION BY edge.{key} ORDER BY _block, side)",
        )
        .filter("side = 1")
        .select(f"edge.{key}", "_block", "_beyond")
    )
    lead_expr = f"lead({row_struct}) OVER (PARTITION BY _block, {key} ORDER BY {', '.join(order_by)})"
    with_next = derive(
        partitioned.repartitionById(metrics["n_blocks"], "_block"), next=lead_expr
    )
    return (
        lookup_join(with_next, block_boundaries, [key, "_block"], "left")
        .transform(derive, next="coalesce(next, _beyond)")
        .drop("_block", "_beyond")
    )


def with_running_total(
    df: DataFrame, key: str, order_by: str, block: str, amount: str = "1"
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``amount`` per key, and the key's ``total``.

    ``block`` is a SQL expression that must be non-decreasing in ``order_by`` order.
    """
    df = derive(df, _block=block)
    block_offsets = (
        df.groupBy(key, "_block")
        .agg(*named(_amount=f"sum({amount})"))
        .selectExpr(
            key,
            "_block",
            f"sum(_amount) OVER (PARTITION BY {key} ORDER BY _block) - _amount AS _before",
            f"sum(_amount) OVER (PARTITION BY {key}) AS total",
        )
    )
    return (
        lookup_join(df, block_offsets, [key, "_block"])
        .transform(
            derive,
            running_total=f"_before + sum({amount}) OVER (PARTITION BY {key}, _block ORDER BY {order_by})",
        )
        .drop("_block", "_before")
    )
