"""Vectorized tokenization of text batches, operating directly on Arrow buffers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_CASE_BIT = 0x20


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded tokens of a batch: text ``i`` has ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def find_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenize texts into lowercased maximal runs of ASCII letters. Null texts produce no tokens."""
    # Append a space so the last word of one text does not merge with the first word of the next.
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()), "", " ", null_handling="replace"
    )
    _, offset_buffer, data_buffer = padded.buffers()
    text_offsets = np.frombuffer(offset_buffer, np.int32, len(padded) + 1)
    lowercased = np.frombuffer(data_buffer, np.uint8, text_offsets[-1]) | _CASE_BIT
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))

    # Spans between boundaries alternate between words and separators. Masking separators as null avoids a copy.
    boundaries = np.flatnonzero(np.diff(is_letter, prepend=False))
    validity_bitmap = bytes([0b01010101]) * (len(boundaries) // 8 + 1)
    buffers = [
        pa.py_buffer(data)
        for data in (
            validity_bitmap,
            np.append(boundaries, len(lowercased)),
            lowercased,
        )
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries), buffers
    ).dictionary_encode()
    codes = np.frombuffer(words.indices.buffers()[1], np.int32, len(boundaries))[::2]
    return TokenizedBatch(
        words.dictionary.cast(pa.string()),
        codes,
        np.searchsorted(boundaries, text_offsets) // 2,
    )


def find_phrases(texts: pa.Array) -> TokenizedBatch:
    """Return the distinct bigrams of each text, with the two words joined by a space."""
    words = find_words(texts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    is_same_text = text_indices[1:] == text_indices[:-1]
    bigrams = pa.array(
        pack_pairs(words.codes[:-1], words.codes[1:])[is_same_text]
    ).dictionary_encode()
    first, second = (
        words.vocabulary.take(codes)
        for codes in unpack_pairs(bigrams.dictionary.to_numpy())
    )

    occurrences = np.sort(
        pack_pairs(text_indices[1:][is_same_text], bigrams.indices.to_numpy())
    )
    text_indices, codes = unpack_pairs(
        occurrences[np.diff(occurrences, prepend=-1) > 0]
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return TokenizedBatch(
        pc.binary_join_element_wise(first, second, " "), codes, offsets
    )


def pack_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack two index arrays into int64 keys that sort and compare like the ``(high, low)`` pairs."""
    return high.astype(np.int64) << 32 | low


def unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack int64 keys into their high and low index arrays. Inverse of ``pack_pairs``."""
    return pairs >> 32, pairs & 0xFFFFFFFF


def extract_words(text_column: str) -> Column:
    """Return an array column with the words of each text."""
    return _apply_array_udf(find_words, text_column)


def extract_phrases(text_column: str) -> Column:
    """Return an array column with the distinct bigrams of each text."""
    return _apply_array_udf(find_phrases, text_column)


def _apply_array_udf(
    tokenize: Callable[[pa.Array], TokenizedBatch], text_column: str
) -> Column:
    @arrow_udf("array<string>")
    def tokenize_udf(texts: pa.Array) -> pa.Array:
        tokens = tokenize(texts)
        return pa.ListArray.from_arrays(
            tokens.offsets, tokens.vocabulary.take(tokens.codes)
        )

    return tokenize_udf(text_column)
