"""Anomaly detector: feature preprocessing, an isolation forest and a threshold, fitted and saved together."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit

from calltide.config import CONTAMINATION
from calltide.functions.expressions import derive
from calltide.operators.features import (
    CATEGORICAL_DDL,
    NUMERIC_DDL,
    CategoricalFeature,
    NumericFeature,
    fit_categorical,
    fit_numeric,
    unpivot_metrics,
    select_features,
)
from calltide.operators.forest import (
    NODES_DDL,
    IsolationForest,
    ForestSpec,
    fit_forests,
)
from calltide.operators.quantiles import exact_quantiles
from calltide.session import create_local_df, materialize_with_count, run_concurrently

_DETECTOR_DDL = (
    f"threshold double, numeric array<struct<{NUMERIC_DDL}>>,"
    f" categorical array<struct<{CATEGORICAL_DDL}>>, nodes array<struct<{NODES_DDL}>>"
)


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Numeric and categorical feature statistics fitted on the training calls."""

    numeric: list[NumericFeature]
    categorical: list[CategoricalFeature]

    @classmethod
    def fit(cls, features: DataFrame, n_calls: int) -> FeaturePreprocessor:
        """Fit on the materialized features of ``n_calls`` calls."""
        numeric, categorical = run_concurrently(
            features.sparkSession,
            lambda: fit_numeric(features, n_calls),
            lambda: fit_categorical(features, ["app_tag"]),
        )
        return cls(numeric, categorical)

    def grow_forest(
        self, features: DataFrame, n_calls: int, spec: ForestSpec = ForestSpec()
    ) -> DataFrame:
        """Fit an isolation forest and return its nodes, each with the value used to impute nulls.

        Splits are drawn uniformly between a feature's min and max, so scaling would produce the same
        trees. Features are left in their original units to keep the splits interpretable.
        """
        if n_calls < 2:
            raise ValueError(f"A forest needs at least two calls, not {n_calls}")
        medians = {feature.name: feature.median for feature in self.numeric}
        modes = {
            feature.name: feature.mode
            for feature in self.categorical
            if feature.mode is not None
        }
        double_casts = {name: f"CAST({name} AS DOUBLE)" for name in medians}
        imputed = derive(features, **double_casts, population=str(n_calls)).fillna(
            {**medians, **modes}
        )
        redundant = {feature.name: feature.redundant for feature in self.categorical}
        fill_values = {
            **medians,
            **{f"{name}={mode}": 1.0 for name, mode in modes.items()},
        }
        fill_value = from_json(lit(json.dumps(fill_values)), "map<string, double>")[
            col("feature")
        ]
        nodes = fit_forests(imputed, list(medians), redundant, spec)
        return nodes.withColumn("fill_value", coalesce(fill_value, lit(0.0)))


@dataclass(frozen=True)
class Detector:
    """An isolation forest with a fixed threshold, so each call is classified independently."""

    forest: IsolationForest
    threshold: float | None
    preparation: FeaturePreprocessor = FeaturePreprocessor([], [])

    @classmethod
    def fit(
        cls,
        scored: DataFrame,
        contamination: float = CONTAMINATION,
        spec: ForestSpec = ForestSpec(),
    ) -> Detector:
        """Fit on scored calls so that a ``contamination`` fraction of them is flagged. Reads the input once."""
        features, n_calls = materialize_with_count(select_features(scored))
        preprocessor = FeaturePreprocessor.fit(features, n_calls)
        forest = IsolationForest.from_frame(
            preprocessor.grow_forest(features, n_calls, spec)
        )
        return cls(
            forest,
            cls.calibrate(forest, features, contamination).threshold,
            preprocessor,
        )

    @classmethod
    def calibrate(
        cls,
        forest: IsolationForest,
        scored: DataFrame,
        contamination: float = CONTAMINATION,
    ) -> Detector:
        """Build a detector from an existing forest, calibrating its threshold on the scored calls."""
        isolation_scores, n_calls = materialize_with_count(
            forest.with_isolation(scored).select("isolation_score")
        )
        return cls(forest, compute_threshold(isolation_scores, contamination, n_calls))

    def flag(self, scored: DataFrame) -> DataFrame:
        """Add ``isolation_score`` and the ``with_anomaly_flags`` columns to a batch or streaming DataFrame."""
        return with_anomaly_flags(
            self.forest.with_isolation(scored).drop("mean_path"), self.threshold
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the detector to a single row so that it can be written atomically."""
        row = (
            self.threshold,
            self.preparation.numeric,
            self.preparation.categorical,
            self.forest.nodes.to_pylist(),
        )
        return create_local_df(spark, [row], _DETECTOR_DDL)

    @classmethod
    def from_frame(cls, df: DataFrame) -> Detector:
        """Deserialize a detector from the output of ``to_frame``."""
        row = df.drop("nodes").first()
        preprocessor = FeaturePreprocessor(
            [NumericFeature(*feature) for feature in row.numeric],
            [CategoricalFeature(*feature) for feature in row.categorical],
        )
        return cls(
            IsolationForest.from_frame(df.selectExpr("inline(nodes)")),
            row.threshold,
            preprocessor,
        )


def compute_threshold(
    isolation_scores: DataFrame, contamination: float, n_calls: int
) -> float | None:
    """Return the exact ``1 - contamination`` quantile of the isolation scores, or None if there are no calls."""
    if not 0 < contamination <= 0.5:
        raise ValueError(
            f"The contamination must be above 0 and at most 0.5, not {contamination}"
        )
    values = unpivot_metrics(isolation_scores, metrics=["isolation_score"])
    row = exact_quantiles(
        values, ["metric"], {"threshold": 1 - contamination}, n_rows=n_calls
    ).first()
    return row.threshold if row else None


def with_anomaly_flags(
    isolation_scores: DataFrame, threshold: float | None
) -> DataFrame:
    """Add ``anomaly_score``, ``prediction`` and ``anomaly_flag``, which are negative, -1 and 1 for an anomaly.

    Scores equal to the threshold are not flagged, so identical calls always get the same flag.
    """
    return (
        isolation_scores.withColumn("threshold", lit(threshold).cast("double"))
        .transform(derive, anomaly_score="threshold - isolation_score")
        .transform(
            derive,
            prediction="IF(anomaly_score < 0, -1, 1)",
            anomaly_flag="IF(anomaly_score < 0, 1, 0)",
        )
    )


def flag_by_contamination(
    isolation_scores: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Flag calls using a threshold computed from their own scores. Materializes the input, so drop the text first."""
    isolation_scores, n_calls = materialize_with_count(isolation_scores)
    return with_anomaly_flags(
        isolation_scores, compute_threshold(isolation_scores, contamination, n_calls)
    )
