"""Bin packing of tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from calltide.functions.expressions import named
from calltide.llm.arrays import sizes_to_offsets, to_binary_array, positions_in_row
from calltide.llm.bins import best_fit_decreasing, refine_packing
from calltide.llm.texts import blocks, text_of
from calltide.llm.tokenizer import BLOCK_BYTES, Tokenizer
from calltide.session import materialize_with_metrics

CAPACITY = 4096
END_ID = 1
# Cap the partition count to avoid tiny shuffle blocks. With more groups, each task packs several sequentially.
MAX_TASKS = 20_000


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces only if it exceeds ``capacity``.

    Returns ``doc_id``, the zero-based ``piece`` index, ``start`` (token offset in the document), ``length``
    and ``ids`` (token ids as little-endian uint32 bytes). A null or empty text produces one piece
    containing only ``end_id``. Each row is processed independently, even with a null or duplicate id.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch["text"], BLOCK_BYTES):
                ids = tokenizer.encode(batch["text"][rows])
                n_pieces = ids.sizes // capacity + 1
                doc_idx = np.repeat(np.arange(len(ids)), n_pieces)
                piece_idx = positions_in_row(n_pieces)
                lengths = np.minimum(
                    ids.sizes[doc_idx] + 1 - piece_idx * capacity, capacity
                )
                ids_with_eos = np.insert(ids.values, ids.bounds[1:], end_id).astype(
                    "<u4", copy=False
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": lengths,
                        "ids": to_binary_array(
                            ids_with_eos, 4 * sizes_to_offsets(lengths)
                        ),
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), text_of().alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    group_sequences: int = 4096,
    group_pieces: int = 200_000,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, laying pieces out contiguously from offset 0.

    Pieces are randomly partitioned into groups of about ``group_sequences`` sequences and at most about
    ``group_pieces`` pieces, which avoids skew by source, id or length. Each group is packed with best-fit
    decreasing, then refined by swaps between underfilled sequences. Grouping costs about one partially
    filled sequence per group. All other columns are shuffled too, so drop unneeded ones first.

    Duplicate rows are all packed, ties are broken by input order, and empty input produces no rows.
    Raises ``ValueError`` if any ``length`` is null or outside the range 1 to ``capacity``.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("piece"),
        col("length").cast("long"),
        monotonically_increasing_id().alias("row_no"),
    )
    rows, metrics = materialize_with_metrics(
        rows,
        n_pieces="count(*)",
        n_tokens="coalesce(sum(length), 0)",
        n_fitting=f"count_if(length BETWEEN 1 AND {capacity})",
    )
    if metrics["n_fitting"] < metrics["n_pieces"]:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    n_groups = math.ceil(
        max(
            1,
            metrics["n_tokens"] / (capacity * group_sequences),
            metrics["n_pieces"] / group_pieces,
        )
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("row_no")
        lengths = group["length"].to_numpy()
        bins = refine_packing(lengths, best_fit_decreasing(lengths, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        bins = bins[order]
        offsets = sizes_to_offsets(lengths[order])[:-1]
        return pa.table(
            {
                "piece": group["piece"].take(order),
                "sequence_id": bins * n_groups + group["group_no"][0].as_py(),
                "offset": offsets - offsets[np.searchsorted(bins, bins)],
            }
        )

    schema = (
        StructType()
        .add("piece", rows.schema["piece"].dataType)
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    groups = rows.withColumn(
        "group_no", expr(f"CAST(pmod(xxhash64(row_no), {n_groups}) AS INT)")
    )
    groups = groups.repartitionById(min(n_groups, MAX_TASKS), "group_no").groupBy(
        "group_no"
    )
    return groups.applyInArrow(pack_group, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = packed.groupBy("sequence_id").agg(
        *named(parts="sort_array(collect_list(struct(offset, doc_id, ids)))")
    )
    return parts.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
