"""Schema validation that fails a job before it processes any data."""

from __future__ import annotations

from collections.abc import Iterable
from typing import TypeVar

import pandas as pd
from pyspark.sql import DataFrame

Table = TypeVar("Table", DataFrame, pd.DataFrame)


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns, all of which are listed in ``missing``."""

    def __init__(self, missing: list[str]) -> None:
        super().__init__(f"The table has no column {', '.join(missing)}")
        self.missing = missing


def missing_columns(df: Table, required: Iterable[str]) -> list[str]:
    """Return the required columns missing from ``df``, in the order given. Matching is case-sensitive."""
    existing_columns = set(df.columns)
    return [name for name in required if name not in existing_columns]


def require_columns(df: Table, required: Iterable[str]) -> Table:
    """Return ``df`` unchanged, or raise a ``MissingColumnsError`` listing every missing column."""
    if missing := missing_columns(df, required):
        raise MissingColumnsError(missing)
    return df
