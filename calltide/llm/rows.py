"""Late materialization helpers: select documents by row key, then join back to get the full rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from calltide.functions.expressions import quoted
from calltide.operators.joins import prepare_lookup, join_null_safe, lookup_join

# Ids may be null or duplicated, so the row key combines the id with a hash of all columns.
ROW_KEY = ("doc_id", "row_hash")


def row_hash(docs: DataFrame) -> Column:
    """Return a hash of all columns, regardless of their data types."""
    hash_inputs = (
        f"{quoted(name)} IS NULL, CAST({quoted(name)} AS STRING)"
        for name in docs.columns
    )
    return expr(f"xxhash64({', '.join(hash_inputs)}) AS row_hash")


def uniform(*keys: object) -> str:
    """Build SQL for a uniform value in [0, 1) hashed from ``keys``, so it is deterministic across task retries."""
    return (
        f"(shiftrightunsigned(xxhash64({', '.join(map(str, keys))}), 11) / {1 << 53}D)"
    )


def fetch_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Join each selected key to its row in ``docs``, added as the ``document`` struct.

    ``selected_keys`` must have the ``ROW_KEY`` columns and ``n_rows``, the number of rows with that key.
    Identical rows are deduplicated map-side before the join. The remaining rows are shuffled only if
    ``selected_keys`` is too large to broadcast.
    """
    keyed_docs = docs.select("doc_id", row_hash(docs), struct("*").alias("document"))
    selected_keys = prepare_lookup(selected_keys)
    unique_docs = join_null_safe(
        keyed_docs, selected_keys.filter("n_rows = 1"), ROW_KEY
    )
    duplicate_keys = selected_keys.filter("n_rows > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicated_docs = lookup_join(
        keyed_docs, duplicate_keys.select(*ROW_KEY).distinct(), ROW_KEY, "left_semi"
    )
    duplicated_docs = prepare_lookup(duplicated_docs.dropDuplicates(list(ROW_KEY)))
    return unique_docs.unionByName(
        join_null_safe(duplicate_keys, duplicated_docs, ROW_KEY)
    )
