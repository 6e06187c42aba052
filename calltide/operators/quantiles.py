"""Exact quantiles for groups of any size.

Spark's ``percentile`` buffers a group's values in one task's memory, so it is used only for groups
that are known to be small. Otherwise each target rank is found by iterative histogram refinement:
a pass bins the values in an interval, and the bin containing the rank becomes the next interval.
Only bin statistics are shuffled, and three or four passes suffice for billions of values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from calltide.functions.expressions import derive, named
from calltide.operators.joins import join_null_safe, lookup_join
from calltide.session import materialize_with_metrics

# ``percentile`` is faster up to this group size. One task may hold many groups, so the total is capped too.
MAX_GROUP_IN_MEMORY = 500_000
MAX_TOTAL_IN_MEMORY = 5_000_000
N_BINS = 4096


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    aggregates: Mapping[str, str] | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Compute linearly interpolated ``quantiles`` of the ``value`` column, grouped by one or more ``keys``.

    ``values`` must have no null ``value`` and is read more than once, so it should be stored or
    materialized. ``aggregates`` are additional columns to compute per group. If the values come from
    a few columns of a table with a known row count, passing it as ``n_rows`` may save a pass.
    """
    aggregates = aggregates or {}
    if n_rows is None or n_rows > MAX_GROUP_IN_MEMORY:
        group_stats = values.groupBy(*keys).agg(
            *named(**aggregates, _n="count(*)", _min="min(value)", _max="max(value)")
        )
        group_stats, metrics = materialize_with_metrics(
            group_stats, largest="max(_n)", total="sum(_n)"
        )
        if (metrics["largest"] or 0) > MAX_GROUP_IN_MEMORY or (
            metrics["total"] or 0
        ) > MAX_TOTAL_IN_MEMORY:
            return _quantiles_by_histogram(values, group_stats, keys, quantiles).select(
                *keys, *aggregates, *quantiles
            )

    percentile_expr = (
        f"percentile(value, array({', '.join(f'{q}D' for q in quantiles.values())}))"
    )
    quantile_exprs = {
        name: f"{percentile_expr}[{index}]" for index, name in enumerate(quantiles)
    }
    return values.groupBy(*keys).agg(*named(**aggregates, **quantile_exprs))


def _quantiles_by_histogram(
    values: DataFrame,
    group_stats: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    positions = {name: f"({q}D * (_n - 1))" for name, q in quantiles.items()}
    ranks = ", ".join(
        f"floor({position}), ceil({position})" for position in positions.values()
    )
    # Invariant: the value at each target rank is in [low, high], and n_below values are less than low.
    intervals = group_stats.selectExpr(
        *keys,
        f"explode(array_distinct(array({ranks}))) AS rank",
        "_min AS low",
        "_max AS high",
        "0L AS n_below",
        "_n AS n_inside",
    )
    n_unresolved = 1
    while n_unresolved:
        narrowed = _narrow_search_intervals(
            values, intervals.filter("low < high"), keys
        ).union(intervals.filter("low = high"))
        intervals, metrics = materialize_with_metrics(
            narrowed, n_open="count_if(low < high)"
        )
        n_unresolved = metrics["n_open"]

    def interpolation_expr(position: str) -> str:
        low = f"at_rank[floor{position}]"
        high = f"at_rank[ceil{position}]"
        interpolated = f"(ceil{position} - {position}) * {low} + ({position} - floor{position}) * {high}"
        return f"IF({low} = {high}, {low}, {interpolated})"

    rank_values = intervals.groupBy(*keys).agg(
        *named(at_rank="map_from_entries(collect_list(struct(rank, low)))")
    )
    return derive(
        join_null_safe(group_stats, rank_values, keys),
        **{name: interpolation_expr(pos) for name, pos in positions.items()},
    )


def _narrow_search_intervals(
    values: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Narrow each interval to the bin containing its rank. When few values remain, each gets its own bin."""
    interval_keys = [*keys, "low", "high"]
    bin_expr = f"coalesce(CASE WHEN n_inside > {N_BINS} THEN width_bucket(value, low, high, {N_BINS}) END, value)"
    bins = (
        lookup_join(
            values.select(*keys, "value"),
            intervals.select(*interval_keys, "n_inside").distinct(),
            keys,
        )
        .filter("value BETWEEN low AND high")
        .groupBy(*interval_keys, *named(bin_no=bin_expr))
        .agg(*named(n="count(*)", least="min(value)", greatest="max(value)"))
        .transform(
            derive,
            n_before=f"sum(n) OVER (PARTITION BY {', '.join(interval_keys)} ORDER BY bin_no) - n",
        )
    )
    return (
        join_null_safe(intervals, bins, interval_keys)
        .filter("rank - n_below - n_before BETWEEN 0 AND n - 1")
        .selectExpr(
            *keys,
            "rank",
            "least AS low",
            "greatest AS high",
            "n_below + n_before AS n_below",
            "n AS n_inside",
        )
    )
