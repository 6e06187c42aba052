"""Per-topic anomaly detection, so that each call is compared only with calls on the same topic."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from calltide.config import CONTAMINATION, METRICS
from calltide.functions.expressions import derive, named
from calltide.models.trees import FlattenedForest
from calltide.operators.features import unpivot_metrics, select_features
from calltide.operators.forest import (
    NODE_COLUMNS,
    ForestSpec,
    fit_forests,
    isolation_score,
)
from calltide.operators.joins import prepare_lookup, join_null_safe, lookup_join
from calltide.operators.quantiles import exact_quantiles
from calltide.session import materialize, materialize_with_count

MIN_TOPIC_CALLS = 30
CALLS_PER_SLICE = 30_000


def flag_by_topic(
    scored: DataFrame,
    contamination: float = CONTAMINATION,
    spec: ForestSpec = ForestSpec(),
    min_calls: int = MIN_TOPIC_CALLS,
) -> DataFrame:
    """Fit and apply an isolation forest per ``app_tag``. Topics under ``min_calls`` are not scored or flagged.

    The number of topics is unbounded, so the forests are never collected to the driver. Each topic's calls
    are hash-partitioned into slices of bounded size, and each slice is cogrouped with a copy of its forest.
    """
    calls, n_calls = materialize_with_count(select_features(scored))
    topic_stats = prepare_lookup(_compute_topic_stats(calls, n_calls))
    imputed = derive(
        join_null_safe(calls, topic_stats, ["app_tag"]),
        **{
            metric: f"coalesce(nanvl({metric}, NULL), median_{metric}, 0D)"
            for metric in METRICS
        },
    )
    has_enough_calls = f"population >= {max(min_calls, 2)}"
    n_slices = f"(population div {CALLS_PER_SLICE} + 1)"

    sliced_calls = imputed.filter(has_enough_calls).selectExpr(
        "app_tag",
        f"pmod(xxhash64(call_id), {n_slices}) AS slice_no",
        "call_id",
        "population",
        *METRICS,
    )
    forests = derive(
        fit_forests(imputed.filter(has_enough_calls), METRICS, {}, spec, ["app_tag"]),
        fill_value="0D",
    )
    replicated_forests = join_null_safe(forests, topic_stats, ["app_tag"]).selectExpr(
        "app_tag", f"explode(sequence(0L, {n_slices} - 1)) AS slice_no", *NODE_COLUMNS
    )
    isolation_scores = materialize(
        sliced_calls.groupBy("app_tag", "slice_no")
        .cogroup(replicated_forests.groupBy("app_tag", "slice_no"))
        .applyInArrow(
            _walk,
            "call_id bigint, app_tag string, population bigint, mean_path double, typical_path double",
        )
        .select(
            "call_id",
            "app_tag",
            "population",
            *named(value=isolation_score("mean_path", "typical_path")),
        )
    )

    thresholds = exact_quantiles(
        isolation_scores, ["app_tag"], {"threshold": 1 - contamination}, n_rows=n_calls
    )
    unscored_calls = imputed.filter(f"NOT {has_enough_calls}").select(
        "call_id", "app_tag", "population"
    )
    return (
        lookup_join(isolation_scores, thresholds, ["app_tag"])
        .unionByName(unscored_calls, allowMissingColumns=True)
        .selectExpr(
            "call_id",
            "app_tag",
            "population AS topic_calls",
            "value AS isolation_score",
            "IF(value > threshold, 1, 0) AS anomaly_flag",
        )
    )


def _compute_topic_stats(calls: DataFrame, n_calls: int) -> DataFrame:
    """Return each topic's call count as ``population`` and the median of each metric."""
    medians = exact_quantiles(
        unpivot_metrics(calls, ["app_tag"]),
        ["app_tag", "metric"],
        {"median": 0.5},
        n_rows=n_calls,
    )
    call_counts = calls.groupBy("app_tag").agg(*named(population="count(*)"))
    median_exprs = {
        f"median_{metric}": f"max(median) FILTER (WHERE metric = '{metric}')"
        for metric in METRICS
    }
    combined = call_counts.unionByName(medians, allowMissingColumns=True)
    return combined.groupBy("app_tag").agg(
        *named(population="max(population)", **median_exprs)
    )


def _walk(calls: pa.Table, nodes: pa.Table) -> pa.Table:
    forest = FlattenedForest(nodes)
    return (
        calls.select(["call_id", "app_tag", "population"])
        .append_column("mean_path", pa.array(forest.mean_path(calls)))
        .append_column("typical_path", pa.repeat(forest.typical_path, len(calls)))
    )
