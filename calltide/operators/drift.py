"""Feature drift: compare each day's detector inputs with those of all previous days."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from calltide.functions.clock import CALL_DATE
from calltide.functions.expressions import derive, named
from calltide.operators.features import unpivot_metrics
from calltide.session import materialize_with_metrics


def feature_drift(scored_df: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from all earlier dates, per date and metric.

    Values are range-partitioned. Each partition gets its own values plus two tail counts per date:
    one for all values below its range and one for all values above. Both empirical CDFs are then
    exact within the range, so the distance is the maximum CDF difference across partitions.
    """
    dated_df = derive(
        scored_df.where("datetime_stamp IS NOT NULL"), call_date=CALL_DATE
    )
    values_df = derive(
        unpivot_metrics(dated_df, ["call_date"]), value="round(value, 9)"
    )
    counts = values_df.groupBy("metric", "call_date", "value").agg(*named(n="count(*)"))
    partitioned_df = derive(
        counts.repartitionByRange("metric", "value"), range_no="spark_partition_id()"
    )
    partitioned_df, stats = materialize_with_metrics(
        partitioned_df, last_range="coalesce(max(range_no), 0)"
    )

    keys = ["metric", "call_date", "range_no"]
    all_ranges_expr = f"explode(sequence(0, {stats['last_range']})) AS range_no"
    running_total = "sum(n) OVER (PARTITION BY metric, call_date ORDER BY range_no)"
    tail_counts_df = (
        partitioned_df.select(*keys, "n")
        .union(
            partitioned_df.select("metric", "call_date")
            .distinct()
            .selectExpr("*", all_ranges_expr, "0L AS n")
        )
        .groupBy(*keys)
        .agg(*named(n="sum(n)"))
        .transform(
            derive,
            below=f"{running_total} - n",
            above=f"sum(n) OVER (PARTITION BY metric, call_date) - {running_total}",
        )
        .selectExpr(
            *keys, "stack(2, double('-inf'), below, double('inf'), above) AS (value, n)"
        )
    )
    return (
        partitioned_df.unionByName(tail_counts_df)
        .groupBy("metric", "range_no")
        .applyInPandas(
            _max_cdf_differences,
            "call_date date, metric string, n_values bigint, n_earlier bigint, gap double",
        )
        .groupBy("call_date", "metric", "n_values", "n_earlier")
        .agg(*named(distance="max(gap)"))
    )


def _max_cdf_differences(counts: pd.DataFrame) -> pd.DataFrame:
    """Return the maximum difference between each date's CDF and that of earlier dates, within one range."""
    unique_values, value_indices = np.unique(counts["value"], return_inverse=True)
    metric = counts["metric"].iloc[0]
    weights = counts["n"].to_numpy()
    prior_cumsum = np.zeros(len(unique_values))
    results = []
    for date, row_indices in sorted(counts.groupby("call_date").indices.items()):
        date_cumsum = np.bincount(
            value_indices[row_indices], weights[row_indices], len(unique_values)
        ).cumsum()
        max_diff = (
            np.abs(
                date_cumsum / date_cumsum[-1] - prior_cumsum / prior_cumsum[-1]
            ).max()
            if prior_cumsum[-1]
            else None
        )
        results.append(
            (date, metric, int(date_cumsum[-1]), int(prior_cumsum[-1]), max_diff)
        )
        prior_cumsum += date_cumsum
    return pd.DataFrame(results)
