"""Feature preprocessing: imputation, scaling and encoding. Fitted parameters can be reused on new calls."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, lit

from calltide.config import FEATURES, METRICS
from calltide.functions.expressions import derive, named, quoted
from calltide.operators.joins import prepare_lookup
from calltide.operators.quantiles import exact_quantiles
from calltide.session import collect_bounded, create_local_df
from calltide.sources.validation import require_columns

MAX_CATEGORIES = 1_000_000

NUMERIC_DDL = "name string, median double, mean double, deviation double"
CATEGORICAL_DDL = "name string, categories array<string>, mode string"


class NumericFeature(NamedTuple):
    """A column's median, and its mean and population standard deviation after median imputation."""

    name: str
    median: float = 0.0
    mean: float = 0.0
    deviation: float = 0.0


class CategoricalFeature(NamedTuple):
    """A column's distinct values in code point order, and the mode used to impute nulls."""

    name: str
    categories: list[str]
    mode: str | None

    @property
    def redundant(self) -> str | None:
        """The category dropped from one-hot encoding: the first for a binary feature, otherwise None."""
        return self.categories[0] if len(self.categories) == 2 else None

    @property
    def indicated(self) -> list[str]:
        """The categories included in the one-hot encoding."""
        return [category for category in self.categories if category != self.redundant]


def select_features(scored_df: DataFrame) -> DataFrame:
    """Select ``call_id`` and the detector's six input features, raising if any is missing."""
    return require_columns(scored_df, ["call_id", *FEATURES]).select(
        "call_id", *FEATURES
    )


def unpivot_metrics(
    calls_df: DataFrame, keys: Sequence[str] = (), metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot metrics into rows of ``keys``, ``metric`` and ``value``, dropping missing values."""
    double_cols = named(
        **{metric: f"CAST({quoted(metric)} AS DOUBLE)" for metric in metrics}
    )
    return calls_df.unpivot(list(keys), double_cols, "metric", "value").dropna(
        subset="value"
    )


def fit_numeric(
    calls_df: DataFrame, n_calls: int, columns: Sequence[str] = METRICS
) -> list[NumericFeature]:
    """Fit imputation and scaling parameters per column on ``n_calls`` materialized calls. NaN is treated as null."""
    moments = {
        "n": "count(*)",
        "mean": "avg(value)",
        "variance": "IF(min(value) < max(value), var_pop(value), 0D)",
    }
    summary_df = exact_quantiles(
        unpivot_metrics(calls_df, metrics=columns),
        ["metric"],
        {"median": 0.5},
        moments,
        n_calls,
    )

    def compute_imputed_stats(stats: Row) -> NumericFeature:
        if stats.variance == 0:
            return NumericFeature(stats.metric, stats.median, stats.median)
        # The imputed column is a mixture of the observed values and a point mass at their median.
        observed_fraction = stats.n / n_calls
        offset = stats.mean - stats.median
        variance = (
            observed_fraction * stats.variance
            + observed_fraction * (1 - observed_fraction) * offset**2
        )
        return NumericFeature(
            stats.metric,
            stats.median,
            stats.median + observed_fraction * offset,
            math.sqrt(variance),
        )

    features_by_name = {
        row.metric: compute_imputed_stats(row) for row in summary_df.take(len(columns))
    }
    return [features_by_name.get(column, NumericFeature(column)) for column in columns]


def standardize(calls_df: DataFrame, features: Sequence[NumericFeature]) -> DataFrame:
    """Add ``<name>_z`` per feature: the z-score after median imputation, or 0 for a zero-variance feature."""

    def z_score_expr(feature: NumericFeature) -> str:
        imputed = f"coalesce(nanvl({quoted(feature.name)}, NULL), {feature.median}D)"
        return (
            f"({imputed} - {feature.mean}D) / {feature.deviation}D"
            if feature.deviation
            else "0D"
        )

    return derive(
        calls_df, **{f"{feature.name}_z": z_score_expr(feature) for feature in features}
    )


def fit_categorical(
    calls_df: DataFrame, columns: Sequence[str]
) -> list[CategoricalFeature]:
    """Fit the categories and mode of every column in a single pass."""
    counts_df = (
        calls_df.unpivot([], list(columns), "name", "category")
        .dropna()
        .groupBy("name", "category")
        .count()
    )
    count_rows = collect_bounded(counts_df, MAX_CATEGORIES, "categories").to_pylist()

    def fit_column(column: str) -> CategoricalFeature:
        frequency = {
            row["category"]: row["count"] for row in count_rows if row["name"] == column
        }
        categories = sorted(frequency)
        return CategoricalFeature(
            column, categories, max(categories, key=frequency.get, default=None)
        )

    return [fit_column(column) for column in columns]


def encode(calls_df: DataFrame, features: Sequence[CategoricalFeature]) -> DataFrame:
    """Add a one-hot ``<name>_vector`` per feature. Categories not seen during fitting encode as all zeros.

    Category indices come from a lookup table, which is broadcast only if its measured size is small.
    """
    for feature in features:
        index_rows = [
            (category, index) for index, category in enumerate(feature.indicated, 1)
        ]
        index_df = prepare_lookup(
            create_local_df(
                calls_df.sparkSession, index_rows, "_category string, _place int"
            )
        )
        zeros = f"array_repeat(0D, {len(index_rows)} - int(_place IS NOT NULL))"
        one_hot_expr = f"IF(_place IS NULL, {zeros}, array_insert({zeros}, _place, 1D))"
        calls_df = calls_df.join(
            index_df,
            coalesce(calls_df[feature.name], lit(feature.mode))
            == index_df["_category"],
            "left",
        )
        calls_df = derive(calls_df, **{f"{feature.name}_vector": one_hot_expr}).drop(
            *index_df.columns
        )
    return calls_df
