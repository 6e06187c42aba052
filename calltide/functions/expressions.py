"""Helpers for writing DataFrame transformations with SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def struct_of(columns: Iterable[str]) -> str:
    """Build a struct expression from columns. Struct comparison is field by field and null-safe."""
    return f"struct({', '.join(map(quoted, columns))})"


def named(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select``, ``groupBy`` and ``agg``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def derive(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument. Can be chained with ``df.transform``."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def compute_once(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Expand an expensive struct expression into columns without downstream filters re-evaluating it.

    Predicate pushdown copies projected expressions, including model UDFs, into the filter. Spark
    cannot do that with the output of a generator.
    """
    return df.select("*", inline(array(struct_expr)))
