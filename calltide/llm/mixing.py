"""Weighted mixing of data sources, using only DataFrame and SQL functions.

Each source is treated as an infinite stream that cycles through a random permutation of its documents.
The mixer reads each stream up to its target size, splits the result into blocks, assigns the blocks to
shards with a hypergeometric splitting tree, and shuffles each shard independently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, when

from calltide.config import SEED
from calltide.functions.expressions import derive, named
from calltide.llm.rows import ROW_KEY, fetch_documents, row_hash, uniform
from calltide.llm.splitting_tree import split_quotas
from calltide.operators.joins import prepare_lookup, join_null_safe
from calltide.session import (
    TooLargeError,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

MAX_SOURCES = 50_000
_WORD_COUNT_EXPR = r"bigint(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0))"
_BUCKET_ROWS = 100_000
_MIN_BUCKETS = 1024
_BUCKET_KEYS = ["source_no", "bucket"]

# Maps a source's name and zero-based index (in code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]


def weights_by_name(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a weight function that looks up sources by name. Unlisted sources get weight 0."""
    return lambda source, _: coalesce(
        *(
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ),
        lit(0.0),
    )


def round_robin_weights(*weights: float) -> WeightFunction:
    """Return a weight function that cycles through ``weights`` in source order."""
    return lambda _, source_no: lit([float(weight) for weight in weights])[
        source_no % len(weights)
    ]


@dataclass(frozen=True)
class MixPlan:
    """The documents sampled for a mix, with their repeat counts and shard assignments.

    ``sources`` has one row per source, ``ranked`` one row per document, keyed by ``source_no`` and
    ``rank``, and ``draws`` one row for each time a document is sampled.
    """

    docs: DataFrame
    sources: DataFrame
    ranked: DataFrame
    draws: DataFrame
    n_shards: int

    def documents(self) -> DataFrame:
        """Return the sampled rows unchanged, once per draw, with one shuffled partition per shard."""
        draw_keys = self.draws.select(*ROW_KEY, "n_rows", "shard", "place")
        shards = fetch_documents(self.docs, draw_keys).repartitionById(
            self.n_shards, "shard"
        )
        return shards.sortWithinPartitions("place").select("document.*")

    def usage(self) -> DataFrame:
        """Return sampling statistics for each input row.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled), ``source``, ``shards``.
        """
        doc_keys = ["source_no", "rank"]
        draw_stats = self.draws.groupBy(*doc_keys).agg(
            *named(taken="sum(size)", shards="sort_array(collect_list(shard))")
        )
        usage = self.ranked.join(draw_stats, doc_keys, "left").join(
            self.sources, "source_no"
        )
        usage = derive(
            usage, taken="coalesce(taken, 0)", shards="coalesce(shards, array())"
        )
        return usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "shards"
        )


@dataclass(frozen=True)
class Mixer:
    """Allocates a budget of ``volume`` times the total word count across sources according to ``weights``.

    A document's size is its word count, split on ASCII whitespace, or 0 for a null text. Each target is
    capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight. Documents
    are sampled whole, at most ``max_epochs`` times, and each source's total is within half a document
    of its target. A block holds ``block_docs`` documents. A shard holds about ``shard_words`` words, or
    more if the shard count would otherwise exceed ``max_shards``.

    A null source is treated as a regular source. Sources with no words or no positive weight contribute
    nothing. Duplicate rows are separate documents, ids may be null, and empty input produces an empty
    mix. The result is deterministic for the same rows and ``seed``, regardless of order or partitioning.
    """

    weights: WeightFunction
    volume: float = 1.0
    max_epochs: int = 3
    block_docs: int = 8
    shard_words: int = 4_000_000
    min_shards: int = 16
    max_shards: int = 100_000
    seed: int = SEED

    def mix(self, docs: DataFrame) -> MixPlan:
        """Plan the mix on a narrow projection of ``docs``. Raises an error above ``MAX_SOURCES`` sources."""
        doc_sizes = docs.select(
            "doc_id", row_hash(docs), "source", *named(size=_WORD_COUNT_EXPR)
        )
        doc_sizes = materialize(
            doc_sizes.groupBy(*doc_sizes.columns).agg(*named(n_rows="count(*)"))
        )
        sources, metrics = materialize_with_metrics(
            doc_sizes.groupBy("source").agg(
                *named(source_size="sum(size * n_rows)", n_docs="sum(n_rows)")
            ),
            n_sources="count(*)",
            n_words="coalesce(sum(source_size), 0)",
            n_docs="coalesce(sum(n_docs), 0)",
        )
        if metrics["n_sources"] > MAX_SOURCES:
            raise TooLargeError(f"More than {MAX_SOURCES} sources")
        budget = self.volume * metrics["n_words"]
        n_shards = min(
            max(self.min_shards, math.ceil(budget / self.shard_words)), self.max_shards
        )

        sources = prepare_lookup(self._with_targets(sources, budget))
        bucket_rows = min(_BUCKET_ROWS, 1 + metrics["n_docs"] // _MIN_BUCKETS)
        ranked = materialize(
            self._ranked(_explode_counts(doc_sizes), sources, bucket_rows)
        )
        prefixes = prepare_lookup(_compute_partial_epoch_prefix(ranked, sources))
        fillers = prepare_lookup(_select_gap_fillers(ranked, prefixes, bucket_rows))
        return MixPlan(
            docs,
            sources,
            ranked,
            self._draws(ranked, prefixes, fillers, n_shards),
            n_shards,
        )

    def _with_targets(self, sources: DataFrame, budget: float) -> DataFrame:
        """Compute each source's target word count by water-filling.

        With sources sorted by capacity per unit of weight, the water level (words per unit of weight)
        is the maximum obtained by capping any prefix of them.
        """
        order_by = "ORDER BY try_divide(room, weight) NULLS LAST, source_no"
        capped_words = f"sum(room) OVER ({order_by} ROWS UNBOUNDED PRECEDING) - room"
        uncapped_weight = f"sum(weight) OVER () - sum(weight) OVER ({order_by} ROWS UNBOUNDED PRECEDING) + weight"
        return (
            sources.transform(
                derive, source_no="row_number() OVER (ORDER BY source NULLS LAST) - 1"
            )
            .withColumn(
                "weight",
                greatest(self.weights(col("source"), col("source_no")), lit(0.0)),
            )
            .transform(derive, room=f"{self.max_epochs} * source_size")
            .transform(
                derive,
                level=f"IF(weight > 0, ({float(budget)}D - ({capped_words})) / ({uncapped_weight}), 0)",
            )
            .transform(
                derive, target="least(double(room), weight * max(level) OVER ())"
            )
            .transform(
                derive, n_epochs="coalesce(floor(try_divide(target, source_size)), 0)"
            )
            .transform(derive, rest="target - n_epochs * source_size")
            .select(
                "source_no",
                "source",
                "source_size",
                "n_docs",
                "target",
                "n_epochs",
                "rest",
            )
        )

    def _ranked(
        self, rows: DataFrame, sources: DataFrame, bucket_rows: int
    ) -> DataFrame:
        """Permute each source, adding a zero-based ``rank`` and the inclusive cumulative word count ``through``.

        Documents are ordered by a hash, whose leading digits split each source into evenly sized
        buckets. Only the bucket totals go through a per-source window.
        """
        rows = (
            join_null_safe(
                rows, sources.select("source", "source_no", "n_docs"), ["source"]
            )
            .transform(derive, lot=uniform(self.seed, "row_hash", "copy_no"))
            .transform(derive, bucket=f"floor(lot * ceil(n_docs / {bucket_rows}))")
        )
        window = "OVER (PARTITION BY source_no, bucket ORDER BY lot, row_hash, doc_id, copy_no)"
        position_cols = named(
            rank=f"docs_before + row_number() {window} - 1",
            through=f"words_before + sum(size) {window}",
        )
        return rows.join(
            prepare_lookup(_compute_bucket_offsets(rows)), _BUCKET_KEYS
        ).select(*ROW_KEY, "n_rows", "source_no", "size", *position_cols)

    def _draws(
        self, ranked: DataFrame, prefixes: DataFrame, fillers: DataFrame, n_shards: int
    ) -> DataFrame:
        quotas = prepare_lookup(_compute_quotas(prefixes, fillers))
        n_blocks = f"ceil((n_epochs * n_docs + n_taken) / {self.block_docs})"
        blocks = split_quotas(
            quotas.select("source_no", *named(n_blocks=n_blocks)), n_shards, self.seed
        )
        blocks = blocks.repartition("shard", "source_no").selectExpr(
            "shard",
            "source_no",
            "explode(sequence(first_block, first_block + n_blocks - 1)) AS block",
        )
        return (
            ranked.join(quotas, "source_no")
            .join(fillers.drop("size"), ["source_no", "rank"], "left")
            .selectExpr("*", "explode(sequence(0, n_epochs)) AS epoch")
            .transform(
                derive,
                turn="IF(epoch < n_epochs OR rank < n_leading, rank, closing_turn)",
            )
            .filter("turn IS NOT NULL")
            .transform(derive, block=f"(epoch * n_docs + turn) DIV {self.block_docs}")
            .join(prepare_lookup(blocks), ["source_no", "block"])
            .select(
                *ranked.columns,
                "epoch",
                "shard",
                *named(place=f"xxhash64({self.seed}, source_no, rank, epoch)"),
            )
        )


def _explode_counts(df: DataFrame) -> DataFrame:
    """Explode each row into ``n_rows`` numbered copies, spreading large counts across tasks to avoid skew."""
    chunks = df.filter("n_rows > 1").selectExpr(
        "*", f"explode(sequence(0, n_rows - 1, {_BUCKET_ROWS})) AS first"
    )
    copies = chunks.repartition("row_hash", "first").selectExpr(
        *df.columns,
        f"explode(sequence(first, least(first + {_BUCKET_ROWS}, n_rows) - 1)) AS copy_no",
    )
    return df.filter("n_rows = 1").selectExpr("*", "0L AS copy_no").union(copies)


def _compute_bucket_offsets(rows: DataFrame) -> DataFrame:
    """Return each bucket's offsets within its source, as ``docs_before`` and ``words_before``."""
    window = "OVER (PARTITION BY source_no ORDER BY bucket)"
    return (
        rows.groupBy(*_BUCKET_KEYS)
        .agg(*named(n="count(*)", words="sum(size)"))
        .select(
            *_BUCKET_KEYS,
            *named(
                docs_before=f"sum(n) {window} - n",
                words_before=f"sum(words) {window} - words",
            ),
        )
    )


def _compute_partial_epoch_prefix(ranked: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the length ``n_leading`` of the prefix that fits each source's partial epoch, and the ``gap`` left."""
    in_prefix = "rest > 0 AND through <= rest"
    return (
        ranked.join(sources, "source_no")
        .groupBy("source_no", "n_docs", "n_epochs", "rest")
        .agg(
            *named(
                n_leading=f"count_if({in_prefix})",
                gap=f"rest - sum(IF({in_prefix}, size, 0))",
            )
        )
    )


def _select_gap_fillers(
    ranked: DataFrame, prefixes: DataFrame, bucket_rows: int
) -> DataFrame:
    """Select documents to fill each source's gap, with their position ``closing_turn`` in the partial epoch.

    Greedily selects every non-empty document after the prefix that still fits, then adds the smallest
    skipped document if that brings the total closer to the target.
    """
    docs = ranked.filter("size > 0").select("source_no", "rank", "size")
    fillers = prepare_lookup(_fitting(docs, prefixes, bucket_rows))
    smallest_skipped = (
        docs.join(prepare_lookup(_compute_quotas(prefixes, fillers)), "source_no")
        .filter("rank >= n_leading AND size < 2 * gap")
        .join(fillers, ["source_no", "rank"], "left_anti")
        .groupBy("source_no", "n_taken")
        .agg(*named(spare="min(struct(size, rank))"))
    )
    return fillers.unionByName(
        smallest_skipped.selectExpr("source_no", "spare.*", "n_taken AS closing_turn")
    )


def _fitting(docs: DataFrame, prefixes: DataFrame, bucket_rows: int) -> DataFrame:
    """Greedily fill the gaps in rank order, skipping oversized documents, until no remaining document fits.

    Each iteration filters to the later documents that fit individually and selects them while their
    running sum fits. This selects at least one document per source with candidates, so the loop terminates.
    """
    window = "OVER (PARTITION BY source_no, bucket ORDER BY rank)"
    position_cols = named(
        closing_turn=f"n_taken + docs_before + row_number() {window} - 1",
        gap_after=f"gap - (words_before + sum(size) {window})",
    )
    gap_aggs = named(
        gap="min(gap_after)", next_rank="max(rank) + 1", n_taken="max(closing_turn) + 1"
    )
    fits_gap = expr("source_no = open_source AND rank >= next_rank AND size <= gap")

    fillers = docs.selectExpr("*", "0L AS closing_turn").limit(0)
    gaps = prefixes.selectExpr(
        "source_no", "gap", "n_leading AS next_rank", "n_leading AS n_taken"
    )
    docs = derive(docs, bucket=f"rank DIV {bucket_rows}")
    while True:
        # Use a semi join: an inner join would cube the planner's size estimate on every iteration,
        # until arithmetic on the huge number stalls query planning.
        open_gaps = gaps.withColumnRenamed("source_no", "open_source")
        docs, n_docs = materialize_with_count(
            docs.join(open_gaps, fits_gap, "left_semi")
        )
        if not n_docs:
            return fillers
        buckets = prepare_lookup(
            _compute_bucket_offsets(docs)
            .join(gaps, "source_no")
            .filter("words_before < gap")
        )
        selected = docs.join(buckets, _BUCKET_KEYS).select(
            "source_no", "rank", "size", *position_cols
        )
        selected = materialize(selected.filter("gap_after >= 0"))
        fillers = fillers.unionByName(selected.drop("gap_after"))
        gaps = prepare_lookup(selected.groupBy("source_no").agg(*gap_aggs))


def _compute_quotas(prefixes: DataFrame, fillers: DataFrame) -> DataFrame:
    """Return each source's partial-epoch document count ``n_taken`` (prefix plus fillers) and remaining ``gap``."""
    filler_stats = fillers.groupBy("source_no").agg(
        *named(n_closing="count(*)", words="sum(size)")
    )
    totals = named(
        n_taken="n_leading + coalesce(n_closing, 0)", gap="gap - coalesce(words, 0)"
    )
    return prefixes.join(filler_stats, "source_no", "left").select(
        "source_no", "n_docs", "n_epochs", "n_leading", *totals
    )
