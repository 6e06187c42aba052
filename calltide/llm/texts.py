"""Process texts with NumPy in small blocks, so that task memory scales only with the longest text."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, expr, inline
from pyspark.sql.types import StructType

from calltide.functions.expressions import quoted
from calltide.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    splitmix64,
    slice_by_budget,
)

BLOCK_BYTES = 1 << 18
_ROW_BYTES = 256

# Character classes, and the Unicode general categories (or their first letters) that map to them.
LOWER, UPPER, DIGIT, SPACE, PUNCTUATION, SYMBOL = range(6)
_CATEGORIES = {"Lu": UPPER, "L": LOWER, "M": LOWER, "N": DIGIT, "P": PUNCTUATION}

_HASH_BASE = 0x9E3779B97F4A7C15


def text_of(column: str = "text") -> Column:
    """Return ``column`` as a string, with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return expr(f"coalesce(make_valid_utf8(CAST({quoted(column)} AS STRING)), '')")


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` that cover all texts without splitting any of them."""
    return slice_by_budget(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES, max_bytes
    )


def add_struct_fields(docs: DataFrame, struct_col: Column, schema: str) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it once and replacing columns of the same name."""
    field_names = {name.lower() for name in StructType.fromDDL(schema).names}
    passthrough_columns = [
        quoted(name) for name in docs.columns if name.lower() not in field_names
    ]
    return docs.select(*passthrough_columns, inline(array(struct_col)))


def annotate(
    docs: DataFrame,
    compute_columns: Callable[[pa.Array], list],
    schema: str,
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_columns`` to each block of texts, without a shuffle."""
    field_names = StructType.fromDDL(schema).names

    @arrow_udf(schema)
    def annotate_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.StructArray.from_arrays(compute_columns(texts[block]), field_names)
            for block in blocks(texts, max_bytes)
        ]
        return pa.concat_arrays(results)

    return add_struct_fields(docs, annotate_batch(text_of()), schema)


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text."""
    strings = texts.to_pylist()
    return RaggedArray(
        np.frombuffer("".join(strings).encode("utf-32-le"), "<u4"),
        sizes_to_offsets(list(map(len, strings))),
    )


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    return (
        SPACE
        if char.isspace()
        else _CATEGORIES.get(category, _CATEGORIES.get(category[0], SYMBOL))
    )


_CHAR_CLASSES = np.array(
    [_classify_char(chr(code)) for code in range(1 << 16)], np.uint8
)


def classify_code_points(codes: np.ndarray) -> np.ndarray:
    """Return each code point's character class. Those outside the Basic Multilingual Plane (e.g. emoji) are symbols."""
    return _CHAR_CLASSES.take(codes, mode="clip")


def find_runs(symbols: RaggedArray, mask: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
    """Return the start and exclusive end offsets of each row's maximal runs where ``mask`` is true."""
    is_continuation = mask & np.roll(mask, 1) & ~symbols.is_first
    starts = np.flatnonzero(mask & ~is_continuation)
    return (
        RaggedArray(starts, np.searchsorted(starts, symbols.bounds)),
        np.flatnonzero(mask & ~np.roll(is_continuation, -1)) + 1,
    )


def make_span_hasher(
    symbols: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that maps start and end offsets to 64-bit hashes of those spans, in constant time per span."""
    powers = np.full(len(symbols) + 1, _HASH_BASE, np.uint64).cumprod()
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(powers[:-1] * (symbols + np.uint64(1)), out=prefix_sums[1:])
    inverse_power = np.uint64(pow(_HASH_BASE, -len(powers), 1 << 64))
    return lambda starts, ends: splitmix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(symbols) - starts]
        * inverse_power
    )
