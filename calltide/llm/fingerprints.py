"""Document fingerprints based on locally consistent parsing.

A text is split into short phrases, which are recursively grouped into longer ones up to a single root.
Each boundary depends only on a few nearby symbols, so a passage yields the same interior phrases wherever
it appears (Mehlhorn, Sundar and Uhrig, "Maintaining Dynamic Sequences under Equality Tests", 1997).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from calltide.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    is_run_start,
    positions_in_row,
    splitmix64,
)
from calltide.llm.texts import annotate, add_struct_fields, blocks, code_points, text_of

_ROOT_DIGITS = 16
_PHRASE_HASH_DIGITS = 8
# Odd hash multipliers: one for the run length, and one for each position within a phrase.
_RUN_FACTOR, *_PLACE_FACTORS = splitmix64(np.arange(1, 18, dtype=np.uint64)) | 1


@dataclass(frozen=True)
class ParseLevel:
    """The phrases at one parse level of a text batch: row indices (``owners``), hashes (``names``) and code point spans."""

    owners: np.ndarray
    names: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    is_root: np.ndarray


def parse_levels(texts: pa.Array) -> Iterator[ParseLevel]:
    """Yield parse levels bottom-up until each text reaches its root. Each level at least halves the phrase count."""
    chars = code_points(texts)
    hashes = splitmix64(chars.values + np.uint64(1))
    is_first = chars.is_first
    starts = np.arange(len(hashes))
    while len(hashes):
        # Deterministic coin tossing requires adjacent symbols to differ, so collapse each run of equal hashes.
        run_starts = np.flatnonzero(is_run_start(hashes) | is_first)
        run_lengths = np.diff(run_starts, append=len(hashes))
        hashes = hashes[run_starts]
        is_first = is_first[run_starts]
        repeated = np.flatnonzero(run_lengths > 1)
        hashes[repeated] = splitmix64(
            hashes[repeated] + run_lengths[repeated].astype(np.uint64) * _RUN_FACTOR
        )

        boundaries = np.flatnonzero(_is_phrase_start(hashes, is_first))
        factors = np.take(
            _PLACE_FACTORS, positions_in_row(np.diff(boundaries, append=len(hashes)))
        )
        hashes = splitmix64(np.add.reduceat(hashes * factors, boundaries))
        is_first = is_first[boundaries]
        starts = starts[run_starts[boundaries]]

        is_last = np.roll(is_first, -1)
        row_indices = np.repeat(
            np.arange(len(chars)), np.diff(np.searchsorted(starts, chars.bounds))
        )
        ends = np.where(is_last, chars.bounds[1:][row_indices], np.roll(starts, -1))
        is_root = is_first & is_last
        yield ParseLevel(
            row_indices,
            hashes,
            starts - chars.bounds[row_indices],
            ends - starts,
            is_root,
        )
        hashes = hashes[~is_root]
        is_first = is_first[~is_root]
        starts = starts[~is_root]


def _is_phrase_start(hashes: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Mark phrase boundaries at the local maxima of a six-colouring, giving phrases of 2 to 12 symbols.

    The colouring uses Cole and Vishkin's deterministic coin tossing: a symbol's new colour combines the
    index of the lowest bit in which it differs from its left neighbour with its own value at that bit.
    """
    colours = hashes
    for _ in range(4):
        diff_bits = (colours ^ np.roll(colours, 1)) | is_first
        lowest_bit = diff_bits & -diff_bits
        colours = 2 * np.bitwise_count(lowest_bit - 1) + (colours & lowest_bit != 0)
    is_local_max = (colours > np.roll(colours, 1)) & (colours > np.roll(colours, -1))
    return is_first | (is_local_max & ~np.roll(is_first, 1) & ~np.roll(is_first, -1))


@dataclass(frozen=True)
class Fingerprinter:
    """Fingerprints whole texts using their root and their phrases of at least ``min_chars`` code points.

    A fingerprint is a hex string: the 64-bit root hash, which detects exact duplicates, followed by the
    ``sketch_size`` smallest 32-bit phrase hashes, which detect near-duplicates. Null text is treated as
    empty, and empty text has root hash 0 and no other phrases. All rows are kept, including duplicates.
    """

    min_chars: int = 5
    sketch_size: int = 128

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add a ``fingerprint`` column computed from ``text``."""
        return annotate(docs, lambda texts: [self._encode(texts)], "fingerprint string")

    def phrases(self, docs: DataFrame) -> DataFrame:
        """Return phrases of at least ``min_chars`` as ``doc_id``, ``level``, zero-based ``start``, ``length`` and ``name``.

        ``name`` is the phrase hash. Group by it to find passages shared between documents.
        """

        def extract_phrases(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                batch[rows] for batch in batches for rows in blocks(batch["text"])
            ):
                for level_number, level in enumerate(parse_levels(block["text"]), 1):
                    columns = {
                        "doc_id": block["doc_id"].take(level.owners),
                        "level": np.full(len(level.names), level_number, np.int32),
                        "start": level.starts,
                        "length": level.lengths,
                        "name": level.names.view(np.int64),
                    }
                    yield pa.record_batch(columns).filter(
                        level.lengths >= self.min_chars
                    )

        texts_df = docs.select(col("doc_id").cast("long"), text_of().alias("text"))
        return texts_df.mapInArrow(
            extract_phrases,
            "doc_id long, level int, start long, length long, name long",
        )

    def compare(self, docs: DataFrame, other_columns: Mapping[str, str]) -> DataFrame:
        """Compare ``text`` with other text columns of the same row, given as ``{name: column}``.

        Adds ``fingerprint``, plus ``<name>_fingerprint`` and ``near_<name>`` for each name. The latter is
        the Jaccard similarity over all phrase hashes of the two texts, not just those in the sketch.
        Texts are deduplicated across columns within a batch, so each distinct text is parsed once.
        """
        schema = "fingerprint string" + "".join(
            f", {name}_fingerprint string, near_{name} double" for name in other_columns
        )
        field_names = StructType.fromDDL(schema).names
        unbounded = replace(self, sketch_size=sys.maxsize)

        def truncate(fingerprints: pa.Array) -> pa.Array:
            return pc.utf8_slice_codeunits(
                fingerprints, 0, _ROOT_DIGITS + _PHRASE_HASH_DIGITS * self.sketch_size
            )

        @arrow_udf(schema)
        def compare_texts(*columns: pa.Array) -> pa.Array:
            texts = pa.chunked_array(columns).dictionary_encode()
            distinct_texts = texts.chunk(0).dictionary
            full_fingerprints = pa.concat_arrays(
                [
                    unbounded._encode(distinct_texts[rows])
                    for rows in blocks(distinct_texts)
                ]
            )
            reference, *others = (
                full_fingerprints.take(column.indices) for column in texts.chunks
            )
            results = [
                truncate(reference),
                *(
                    array
                    for other in others
                    for array in (truncate(other), unbounded.likeness(reference, other))
                ),
            ]
            return pa.StructArray.from_arrays(results, field_names)

        return add_struct_fields(
            docs,
            compare_texts(text_of(), *map(text_of, other_columns.values())),
            schema,
        )

    def likeness(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return the row-wise Jaccard similarity, from 0 to 1, of the phrase sets behind two fingerprints.

        This is the fraction of the ``sketch_size`` smallest hashes in the union that appear in both texts.
        For a larger union it is a bottom-k estimate, with a standard error of up to ``0.5 / sqrt(sketch_size)``.
        """
        similarities = [np.zeros(0)]
        for rows in blocks(left):
            keys = np.sort(
                np.concatenate(
                    [
                        _extract_sketch_keys(left[rows]),
                        _extract_sketch_keys(right[rows]),
                    ]
                )
            )
            run_starts = np.flatnonzero(is_run_start(keys))
            is_shared = np.diff(run_starts, append=len(keys)) > 1
            row_indices = keys[run_starts] >> 32
            in_sketch = positions_in_row(np.bincount(row_indices)) < self.sketch_size
            similarities.append(
                np.bincount(row_indices, is_shared & in_sketch)
                / np.bincount(row_indices, in_sketch)
            )
        return np.concatenate(similarities)

    def _encode(self, texts: pa.Array) -> pa.Array:
        root_hashes = np.zeros(len(texts), np.uint64)
        keys = []
        for level in parse_levels(texts):
            root_hashes[level.owners[level.is_root]] = level.names[level.is_root]
            long_phrases = np.flatnonzero(level.lengths >= self.min_chars)
            keys.append(
                level.owners[long_phrases] << 32
                | (level.names[long_phrases] >> 32).view(np.int64)
            )
        keys = np.sort(
            np.concatenate(
                [
                    *keys,
                    np.arange(len(texts)) << 32 | (root_hashes >> 32).view(np.int64),
                ]
            )
        )
        keys = keys[is_run_start(keys)]
        sketches = np.split(
            keys.astype(">u4"), np.flatnonzero(is_run_start(keys >> 32))[1:]
        )
        hex_sketches = (
            sketch[: self.sketch_size].tobytes().hex() for sketch in sketches
        )
        return pa.array(
            [
                f"{root:0{_ROOT_DIGITS}x}{sketch}"
                for root, sketch in zip(root_hashes.tolist(), hex_sketches)
            ]
        )


def _extract_sketch_keys(fingerprints: pa.Array) -> np.ndarray:
    """Return each fingerprint's phrase hashes as 64-bit keys, with the row index in the upper 32 bits."""
    sketches = [
        bytes.fromhex(fingerprint[_ROOT_DIGITS:])
        for fingerprint in fingerprints.to_pylist()
    ]
    hashes = RaggedArray(
        np.frombuffer(b"".join(sketches), ">u4"),
        sizes_to_offsets([len(sketch) // 4 for sketch in sketches]),
    )
    return hashes.owners << 32 | hashes.values
