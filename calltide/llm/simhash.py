"""Near-duplicate detection using SimHash, indexed by deletion-variant signatures."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from calltide.functions.expressions import derive, named
from calltide.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    positions_in_row,
    slice_by_budget,
)
from calltide.llm.components import reduce_to_star_edges
from calltide.llm.rows import ROW_KEY, fetch_documents, row_hash
from calltide.llm.texts import annotate, find_runs
from calltide.operators.components import connected_components
from calltide.operators.joins import prepare_lookup
from calltide.session import materialize, materialize_with_metrics

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_HOT_BUCKET_BLOCKS = 4
_PAIRS_PER_BATCH = 1 << 20
_SHINGLES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SimHash:
    """Clusters documents by transitively linking 64-bit fingerprints within Hamming distance ``max_distance``.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is 1 if it is set in more
    than half of the XXH64 hashes of the text's shingles, including duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle. Null or blank text has fingerprint zero, which is matched
    like any other value. ``block_size`` is the number of fingerprints per verification block.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    block_size: int = 256

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add a ``fingerprint`` column with the SimHash of the full text, as a signed 64-bit integer."""
        return annotate(
            docs, lambda texts: [self._fingerprints(texts)], "fingerprint long"
        )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in the cluster) for each row.

        Duplicate rows are preserved. Rows with a null id are clustered as usual; ``component_id`` is
        null only if every id in the cluster is null.
        """
        hashed_docs = materialize(
            self.fingerprints(docs.select("doc_id", "text")).drop("text")
        )
        distinct_fingerprints = materialize(
            hashed_docs.groupBy("fingerprint").agg(
                *named(first_id="min(doc_id)", n_rows="count(*)")
            )
        )
        clustered = distinct_fingerprints.join(
            self._groups(distinct_fingerprints), "fingerprint"
        )
        component_ids = prepare_lookup(
            clustered.groupBy("component").agg(*named(component_id="min(first_id)"))
        )
        component_lookup = (
            clustered.join(component_ids, "component")
            .select("fingerprint", "component_id")
            .union(
                distinct_fingerprints.filter("n_rows > 1").select(
                    "fingerprint", "first_id"
                )
            )
            .groupBy("fingerprint")
            .agg(*named(component_id="min(component_id)"))
        )
        labelled = hashed_docs.join(
            prepare_lookup(component_lookup), "fingerprint", "left"
        )
        return labelled.selectExpr(
            "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the row with the minimum id (nulls last) from each cluster, unchanged.

        Ties are broken by row hash, and only one copy of identical rows is kept.
        """
        hashed_docs = self.fingerprints(docs.select("doc_id", row_hash(docs), "text"))
        hashed_docs = hashed_docs.groupBy("fingerprint", *ROW_KEY).agg(
            *named(n_rows="count(*)")
        )
        min_row_agg = named(
            best="min(struct(doc_id IS NULL, doc_id, row_hash, n_rows))"
        )
        distinct_fingerprints = materialize(
            hashed_docs.groupBy("fingerprint").agg(*min_row_agg)
        )
        clustered = distinct_fingerprints.join(
            self._groups(distinct_fingerprints), "fingerprint", "left"
        )
        representatives = clustered.groupBy(coalesce("component", "fingerprint")).agg(
            *named(best="min(best)")
        )
        return fetch_documents(
            docs, representatives.select("best.doc_id", "best.row_hash", "best.n_rows")
        ).select("document.*")

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) that give the same connected components as all near-duplicate pairs.

        Distinct fingerprints are split into ``max_distance // 2 + 1`` segments, so any two within
        ``max_distance`` have a segment that differs in at most one bit. That segment matches once the bit
        is replaced by a wildcard, encoded as 0. Wildcarding a 0 is a no-op, so only one variant per set
        bit needs to be joined to the segments.

        The join runs on distinct segments, so each variant has at most one match, regardless of how many
        fingerprints share a segment. Candidates are then verified in block pairs distributed across the
        executors, and each task emits a spanning forest instead of all matching pairs.

        Two hot segments are never compared directly. Their members are reindexed with longer segments
        until no hot segments remain, which avoids quadratic work on large groups of near-duplicates.
        """
        boundaries = np.linspace(0, 64, self.max_distance // 2 + 2).astype(int).tolist()
        masks = _long_array_literal(
            (1 << stop) - (1 << start) for start, stop in pairwise(boundaries)
        )
        members = fingerprints.selectExpr("fingerprint", f"explode({masks}) AS mask")
        candidates = []
        # Below d^d members (d = max_distance), reindexing each one d times costs more than longer segments save.
        hot_threshold = max(
            _HOT_BUCKET_BLOCKS * self.block_size, self.max_distance**self.max_distance
        )
        while True:
            members = derive(members, segment="fingerprint & mask")
            segments, metrics = materialize_with_metrics(
                members.groupBy("mask", "segment")
                .agg(
                    *named(
                        n_members="count(*)", is_crowded=f"count(*) > {hot_threshold}D"
                    )
                )
                .transform(
                    derive, n_blocks=f"int(ceil(n_members / {self.block_size}))"
                ),
                crowded_masks="collect_set(IF(is_crowded, mask, NULL))",
            )
            blocks = _assign_blocks(members, segments)
            candidates.append(_candidates(segments, blocks.drop("is_crowded")))
            if not metrics["crowded_masks"]:
                return reduce(DataFrame.union, candidates).mapInArrow(
                    self._verify, "a long, b long"
                )
            extended_masks = ", ".join(
                f"{mask}L, {_long_array_literal(self._lengthened(mask))}"
                for mask in metrics["crowded_masks"]
            )
            hot_members = blocks.filter("is_crowded").selectExpr(
                "explode(members) AS fingerprint", "mask"
            )
            members = hot_members.selectExpr(
                "fingerprint", f"explode(map({extended_masks})[mask]) AS mask"
            ).distinct()

    def _lengthened(self, mask: int) -> Iterator[int]:
        """Extend ``mask`` so that near-duplicates within one bit under it stay so under at least one new mask.

        The unmasked bits are split into ``max_distance`` groups, and each new mask adds one group. By the
        pigeonhole principle, if one bit differs under ``mask`` then some group has no differences, and if
        none differs then some group has at most one.
        """
        unmasked_bits = [1 << i for i in range(64) if not mask >> i & 1]
        return (
            mask % (1 << 64) + sum(unmasked_bits[group :: self.max_distance])
            for group in range(self.max_distance)
        )

    def _groups(self, distinct_fingerprints: DataFrame) -> DataFrame:
        return connected_components(self.links(distinct_fingerprints)).toDF(
            "fingerprint", "component"
        )

    def _verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = RaggedArray.of(batch["members"])
            right = RaggedArray.of(batch["others"])
            n_pairs = left.sizes * right.sizes
            for chunk in slice_by_budget(n_pairs, _PAIRS_PER_BATCH):
                row_idx = np.repeat(np.arange(chunk.start, chunk.stop), n_pairs[chunk])
                i, j = np.divmod(positions_in_row(n_pairs[chunk]), right.sizes[row_idx])
                a = left.values[left.bounds[row_idx] + i]
                b = right.values[right.bounds[row_idx] + j]
                is_match = (
                    np.bitwise_count((a ^ b).view(np.uint64)) <= self.max_distance
                )
                yield pa.record_batch(
                    list(reduce_to_star_edges(a[is_match], b[is_match])), ["a", "b"]
                )

    def _fingerprints(self, texts: pa.Array) -> np.ndarray:
        hashes = self._shingle_hashes(texts)
        bin_offsets = 256 * hashes.owners
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ _BYTE_TO_BITS
            for byte in hashes.values.view(np.uint8).reshape(-1, 8).T
        ]
        return np.packbits(
            2 * np.hstack(bit_counts) > hashes.sizes[:, None], bitorder="little"
        ).view("<i8")

    def _shingle_hashes(self, texts: pa.Array) -> RaggedArray:
        normalized = [
            b" ".join(text.lower().split())
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data = b"".join(normalized)
        text_bytes = RaggedArray(
            np.frombuffer(data, np.uint8), sizes_to_offsets(list(map(len, normalized)))
        )
        words, word_ends = find_runs(text_bytes, text_bytes.values != ord(" "))
        widths = words.sizes.clip(1, self.shingle_words)
        n_shingles = words.sizes - widths + 1
        first_word_idx = np.repeat(words.bounds[:-1], n_shingles) + positions_in_row(
            n_shingles
        )
        starts = words.values[first_word_idx]
        ends = word_ends[first_word_idx + np.repeat(widths - 1, n_shingles)]

        hashes = np.empty(len(starts), "<u8")
        digest = xxhash.xxh64_intdigest
        seed = self.seed
        for offset in range(0, len(starts), _SHINGLES_PER_BATCH):
            chunk = slice(offset, offset + _SHINGLES_PER_BATCH)
            hashes[chunk] = [
                digest(data[i:j], seed)
                for i, j in zip(starts[chunk].tolist(), ends[chunk].tolist())
            ]
        return RaggedArray(hashes, sizes_to_offsets(n_shingles))


def _assign_blocks(members: DataFrame, segments: DataFrame) -> DataFrame:
    """Hash-partition the ``members`` of each segment into ``n_blocks`` blocks."""
    return materialize(
        members.join(
            prepare_lookup(segments.filter("n_blocks > 1")), ["mask", "segment"], "left"
        )
        .transform(
            derive, block="int(pmod(xxhash64(fingerprint), coalesce(n_blocks, 1)))"
        )
        .groupBy("mask", "segment", "block", "is_crowded")
        .agg(*named(members="collect_list(fingerprint)"))
    )


def _candidates(segments: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return block pairs (``members``, ``others``) whose segments differ in at most one bit and are not both hot."""
    other_columns = [
        "segment AS other",
        "n_blocks AS n_other_blocks",
        "is_crowded AS is_other_crowded",
    ]
    variants = (
        segments.selectExpr(
            "*", f"explode({_long_array_literal(1 << i for i in range(64))}) AS bit"
        )
        .filter("segment & bit != 0")
        .selectExpr("mask", "segment ^ bit AS segment", *other_columns)
    )
    block_pairs = (
        variants.join(segments, ["mask", "segment"])
        .unionByName(segments.filter("n_members > 1").selectExpr("*", *other_columns))
        .filter("NOT (is_crowded AND is_other_crowded)")
        .selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS block")
        .selectExpr(
            "*",
            "explode(sequence(IF(segment = other, block, 0), n_other_blocks - 1)) AS other_block",
        )
    )
    other_blocks = blocks.toDF("mask", "other", "other_block", "others")
    paired = block_pairs.join(blocks, ["mask", "segment", "block"]).join(
        other_blocks, other_blocks.columns[:3]
    )
    return paired.select("members", "others")


def _long_array_literal(bit_patterns: Iterator[int]) -> str:
    """Format 64-bit patterns as a SQL array literal of signed longs."""
    return f"array({', '.join(f'{pattern - (pattern >> 63 << 64)}L' for pattern in bit_patterns)})"
