"""Plans for preparing features, fitting and applying detectors, and evaluating them on a simulated incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltide.config import FEATURES, FLAGGED_TABLE, METRICS
from calltide.jobs import detection as jobs
from calltide.operators import delays, drift, emergence, features, triage
from calltide.operators.corrections import get_latest_updates
from calltide.operators.detector import (
    Detector,
    FeaturePreprocessor,
    flag_by_contamination,
)
from calltide.operators.incidents import with_incident_ids
from calltide.operators.topic_detectors import flag_by_topic
from calltide.plans.centre import CallCentreContext
from calltide.session import create_local_df
from calltide.sources.catalog import write_table


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Select the detector's six input features for each call: topic, ratings and the three scores."""
    return features.select_features(CallCentreContext(spark, folder).scored())


def prepare_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Impute and standardize the five numeric features, saving the fitted parameters to a table."""
    ctx = CallCentreContext(spark, folder)
    scored_df, n_calls = ctx.scored_once("call_id", *METRICS)
    fitted_params = features.fit_numeric(scored_df, n_calls)
    write_table(
        create_local_df(spark, fitted_params, features.NUMERIC_DDL),
        "numeric_features",
        ctx.schema,
    )
    return features.standardize(scored_df, fitted_params).drop(*METRICS)


def encode_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode topic and channel, saving the fitted categories to a table."""
    ctx = CallCentreContext(spark, folder)
    categories = features.fit_categorical(ctx["calls"], ["app_tag", "channel"])
    write_table(
        create_local_df(spark, categories, features.CATEGORICAL_DDL),
        "categorical_features",
        ctx.schema,
    )
    return features.encode(ctx["calls"], categories).select(
        "call_id", "app_tag_vector", "channel_vector"
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure daily feature drift against the historical baseline, to show when the detector needs refitting."""
    return drift.feature_drift(CallCentreContext(spark, folder).scored())


def iforest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a seeded Isolation Forest on the scored calls and save its nodes to a table."""
    ctx = CallCentreContext(spark, folder)
    scored_df, n_calls = ctx.scored_once("call_id", *FEATURES)
    nodes_df = FeaturePreprocessor.fit(scored_df, n_calls).grow_forest(
        scored_df, n_calls
    )
    return ctx.publish(nodes_df, "detector_nodes").drop("fill_value")


def iforest_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each call's mean path length and isolation score using the stored forest."""
    ctx = CallCentreContext(spark, folder)
    return ctx.forest.with_isolation(ctx.scored()).select(
        "call_id", "mean_path", "isolation_score"
    )


def iforest_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active detector's prediction for each call: -1 for an anomaly, 1 otherwise."""
    flagged_df = CallCentreContext(spark, folder).flagged("call_id")
    return flagged_df.select("call_id", "isolation_score", "threshold", "prediction")


def flag_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the most anomalous 1% of scored calls using the stored forest and write the flagged table."""
    ctx = CallCentreContext(spark, folder)
    ctx.write_scored()
    jobs.flag_with_forest(spark, ctx.forest, schema=ctx.schema)
    return ctx.read_back(FLAGGED_TABLE).select(
        "call_id", "threshold", "anomaly_score", "prediction", "anomaly_flag"
    )


def anomaly_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Explain which features contributed to each call being flagged."""
    ctx = CallCentreContext(spark, folder)
    return ctx.forest.explain(
        ctx.flagged("call_id", *FEATURES).filter("anomaly_flag = 1")
    )


def approx_anomaly_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the threshold and alert count for several contamination rates."""
    ctx = CallCentreContext(spark, folder)
    return triage.approximate_thresholds(ctx.forest.with_isolation(ctx.scored()))


def detect_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score the calls, fit a new forest on them, and flag the most anomalous 1%."""
    ctx = CallCentreContext(spark, folder)
    ctx.write_scored()
    jobs.detect_anomalies(spark, schema=ctx.schema)
    return ctx.read_back(FLAGGED_TABLE).select(
        "call_id", "isolation_score", "anomaly_score", "anomaly_flag"
    )


def explore_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full anomaly analysis and return the comparison of flagged and normal calls."""
    ctx = CallCentreContext(spark, folder)
    ctx.write_scored()
    jobs.explore_anomalies(spark, schema=ctx.schema)
    return ctx.read_back("flagged_against_normal")


def detect_new_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a detector on historical calls, then reload it and apply it to new calls."""
    ctx = CallCentreContext(spark, folder)
    history_df, _ = ctx.scored_once("call_id", *FEATURES)
    jobs.save_detector(spark, Detector.fit(history_df), ctx.schema)
    new_calls_df = get_latest_updates(ctx["call_updates"]).join(
        history_df, "call_id", "left_anti"
    )
    flagged_df = jobs.load_detector(spark, ctx.schema).flag(
        ctx.scorer.with_scores(new_calls_df)
    )
    return flagged_df.select("call_id", "isolation_score", "threshold", "anomaly_flag")


def detect_anomalies_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Detect anomalies within each topic, so that calls are not flagged just because their topic is rare."""
    return flag_by_topic(CallCentreContext(spark, folder).scored())


def inject_incident(spark: SparkSession, folder: str) -> DataFrame:
    """Combine regular and simulated incident calls, labelled so that detection can be evaluated."""
    ctx = CallCentreContext(spark, folder)
    return emergence.inject_incident(ctx["calls"], ctx.as_stored("incident_calls"))


def incident_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate how well the active detectors identify the injected incident."""
    ctx = CallCentreContext(spark, folder)
    scored_df = ctx.scorer.with_sentiment(
        emergence.inject_incident(ctx["calls"], ctx["incident_calls"])
    )
    columns = [
        "is_incident",
        "app_tag",
        "datetime_stamp",
        "nps",
        "ncr",
        "average_polarity",
        "isolation_score",
    ]
    return emergence.evaluate_detectors(
        flag_by_contamination(ctx.forest.with_isolation(scored_df).select(*columns))
    )


def detection_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hours from each incident's start until each detector would first have flagged one of its calls."""
    ctx = CallCentreContext(spark, folder)
    calls_df = with_incident_ids(
        ctx.forest.with_isolation(ctx.scored()), ctx["incidents"]
    )
    return delays.compute_detection_delay(calls_df, ctx["incidents"])


def incident_drill(spark: SparkSession, folder: str) -> DataFrame:
    """Inject the simulated incident, rerun scoring and detection, and report whether it is detected."""
    ctx = CallCentreContext(spark, folder)
    result_df = jobs.simulate_incident(
        ctx["calls"], ctx["incident_calls"], ctx.scorer, ctx.table("drill")
    )
    return result_df.drop("n_masked")
