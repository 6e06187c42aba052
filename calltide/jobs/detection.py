"""Detect anomalies in the scored table, and persist the detector for use on new calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltide.config import (
    CONTAMINATION,
    DETECTOR_TABLE,
    FLAGGED_TABLE,
    SCORED_TABLE,
    SEED,
)
from calltide.jobs.reporting import write_anomaly_analysis
from calltide.operators.detector import Detector
from calltide.operators.emergence import summarize_drill_detections, inject_incident
from calltide.operators.forest import IsolationForest, ForestSpec
from calltide.operators.scoring import Scorer
from calltide.sources.catalog import WriteReport, read_table, write_table


def detect_anomalies(
    spark: SparkSession,
    scored: str = SCORED_TABLE,
    target: str = FLAGGED_TABLE,
    schema: str | None = None,
    contamination: float = CONTAMINATION,
    seed: int = SEED,
    table_format: str | None = None,
) -> WriteReport:
    """Fit a detector on the scored table and write the calls with their anomaly flags to ``target``."""
    calls = read_table(spark, scored, schema)
    flagged = Detector.fit(calls, contamination, ForestSpec(seed=seed)).flag(calls)
    return write_table(flagged, target, schema, table_format=table_format)


def flag_with_forest(
    spark: SparkSession,
    forest: IsolationForest,
    scored: str = SCORED_TABLE,
    target: str = FLAGGED_TABLE,
    schema: str | None = None,
    contamination: float = CONTAMINATION,
) -> WriteReport:
    """Flag anomalies with a pretrained forest, calibrating only the threshold on the scored calls.

    The forest is evaluated twice, for the threshold and for the write, which is much cheaper than
    joining the predictions back to the transcripts.
    """
    calls = read_table(spark, scored, schema)
    return write_table(
        Detector.calibrate(forest, calls, contamination).flag(calls), target, schema
    )


def explore_anomalies(
    spark: SparkSession,
    scored: str = SCORED_TABLE,
    schema: str | None = None,
    contamination: float = CONTAMINATION,
    seed: int = SEED,
    table_format: str | None = None,
) -> list[WriteReport]:
    """Flag the scored calls once and write all anomaly analysis tables to ``schema``."""
    report = detect_anomalies(
        spark, scored, FLAGGED_TABLE, schema, contamination, seed, table_format
    )
    return [
        report,
        *write_anomaly_analysis(
            read_table(spark, FLAGGED_TABLE, schema),
            schema,
            report.n_rows,
            table_format,
        ),
    ]


def save_detector(
    spark: SparkSession, detector: Detector, schema: str | None = None
) -> None:
    """Persist a detector so that later jobs and restarted streams flag calls with the same model."""
    write_table(detector.to_frame(spark), DETECTOR_TABLE, schema)


def load_detector(spark: SparkSession, schema: str | None = None) -> Detector:
    """Load the detector most recently saved in ``schema``."""
    return Detector.from_frame(read_table(spark, DETECTOR_TABLE, schema))


def simulate_incident(
    calls: DataFrame, incident_calls: DataFrame, scorer: Scorer, target: str
) -> DataFrame:
    """Inject incident calls, rerun scoring and detection into ``target``, and summarize the detections."""
    spark = calls.sparkSession
    scored_table = f"{target}_scored"
    write_table(
        scorer.with_sentiment(inject_incident(calls, incident_calls)), scored_table
    )
    detect_anomalies(spark, scored_table, target)
    return summarize_drill_detections(read_table(spark, target))
