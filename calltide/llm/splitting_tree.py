"""Allocate each source's blocks to shards with the distribution of a global shuffle, without moving the blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from calltide.functions.expressions import derive, named
from calltide.llm.rows import uniform

_LEVELS_PER_STAGE = 7
_SOURCES_PER_POOL = 128
# A pool groups sources for sampling. Its source_no is negative so its random draws are independent of any source's.
_POOLS_EXPR = f"""
    transform(
        transform(sequence(1, size(ranges), {_SOURCES_PER_POOL}), i -> slice(ranges, i, {_SOURCES_PER_POOL})),
        (own, i) -> named_struct(
            'source_no', -1 - i, 'n_blocks', aggregate(own, 0L, (n, r) -> n + r.n_blocks), 'ranges', own))"""


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split the ``n_blocks`` of each ``source_no`` across shards whose sizes differ by at most one block.

    Each tree node covers a range of shards and holds a range of each source's blocks. The left child
    gets a multivariate hypergeometric sample of those blocks and the right child gets the remainder.
    Returns ``shard``, ``source_no``, ``first_block`` and ``n_blocks``. Each source's ranges are disjoint
    and sum exactly to its quota.

    Sampling copies the array of counts once per source, so it runs in two stages: across pools of
    sources, then within each pool. This gives the same distribution and scales to thousands of sources.
    """
    nodes = quotas.filter("n_blocks > 0").agg(
        *named(
            shard="0",
            n_shards=str(n_shards),
            total="sum(n_blocks)",
            ranges="sort_array(collect_list(struct(source_no, 0L AS first_block, bigint(n_blocks) AS n_blocks)))",
        )
    )
    left_child = _child_node_expr("shard", "half", "wanted", "r.first_block", "n")
    right_child = _child_node_expr(
        "shard + half",
        "n_shards - half",
        "total - wanted",
        "r.first_block + n",
        "r.n_blocks - n",
    )
    pool_counts = _multivariate_hypergeometric_expr("pools", "total", "wanted", seed)
    source_counts = _multivariate_hypergeometric_expr(
        "pool.ranges", "pool.n_blocks", "quota", seed
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = (
            nodes.filter("total > 0")
            .transform(derive, half="int(n_shards DIV 2)", pools=_POOLS_EXPR)
            .transform(
                derive,
                wanted="total DIV n_shards * half + least(half, total % n_shards)",
            )
            .transform(
                derive,
                drawn=f"flatten(zip_with(pools, {pool_counts}, (pool, quota) -> {source_counts}))",
            )
            .selectExpr(f"inline(array({left_child}, {right_child}))")
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(1 << level, "shard")
    return nodes.selectExpr("shard", "inline(ranges)")


def _child_node_expr(
    shard: str, n_shards: str, total: str, first_block: str, n_blocks: str
) -> str:
    """Build SQL for a child node from each parent range ``r`` and the count ``n`` sampled from it."""
    child_range = f"named_struct('source_no', r.source_no, 'first_block', {first_block}, 'n_blocks', {n_blocks})"
    ranges = (
        f"filter(zip_with(ranges, drawn, (r, n) -> {child_range}), r -> r.n_blocks > 0)"
    )
    return f"named_struct('shard', {shard}, 'n_shards', {n_shards}, 'total', {total}, 'ranges', {ranges})"


def _multivariate_hypergeometric_expr(
    ranges: str, total: str, wanted: str, seed: int
) -> str:
    """Build SQL for the count from each of ``ranges`` when sampling ``wanted`` of ``total`` blocks without replacement.

    Each source's count is drawn in turn from a hypergeometric distribution over the remaining blocks.
    The draw is one pass of weighted reservoir sampling over the counts within nine standard deviations
    of the mean, with each weight derived from the previous one. The probability mass outside that
    interval is below double precision.
    """
    fraction = "(r.n_blocks / urn.total)"
    mean = f"urn.wanted * {fraction}"
    half_width = (
        f"(9 * sqrt({mean} * (1 - {fraction}) * (1 - urn.wanted / urn.total)) + 12)"
    )
    n_remaining = "(urn.total - r.n_blocks)"
    random_value = uniform(seed, "shard", "n_shards", "r.source_no", "k")
    return f"""
        aggregate(
            {ranges},
            named_struct('total', {total}, 'wanted', {wanted}, 'drawn', CAST(array() AS ARRAY<BIGINT>)),
            (urn, r) -> aggregate(
                sequence(
                    greatest(0L, urn.wanted - {n_remaining}, floor({mean} - {half_width})),
                    least(r.n_blocks, urn.wanted, ceil({mean} + {half_width}))),
                named_struct('weight', 1D, 'mass', 0D, 'kept', 0L),
                (walk, k) -> named_struct(
                    'weight',
                    walk.weight * (r.n_blocks - k) / (k + 1) * (urn.wanted - k) / ({n_remaining} - urn.wanted + k + 1),
                    'mass', walk.mass + walk.weight,
                    'kept', IF({random_value} * (walk.mass + walk.weight) < walk.weight, k, walk.kept)),
                walk -> named_struct(
                    'total', {n_remaining}, 'wanted', urn.wanted - walk.kept, 'drawn', concat(urn.drawn, array(walk.kept)))),
            urn -> urn.drawn)"""
