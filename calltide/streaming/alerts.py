"""Per-call streaming alerts, emitted in the first micro-batch in which they can be detected."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from calltide.functions.expressions import derive
from calltide.functions.rules import is_distressed, has_high_rating
from calltide.operators.detector import Detector
from calltide.operators.scoring import Scorer
from calltide.operators.triage import build_alerts
from calltide.streaming.runtime import Schedule, read_feed

# Keep unbounded state on disk instead of the JVM heap, with one state store per partition.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def anomaly_alerts(
    spark: SparkSession,
    folder: str,
    target: str,
    scorer: Scorer,
    detector: Detector,
    schedule: Schedule,
) -> list[StreamingQuery]:
    """Append an alert for each incoming call that is anomalous, or distressed despite a high rating.

    The model, forest and threshold are fixed for the run, so there is no per-batch anomaly quota.
    """
    flagged_df = detector.flag(scorer.with_sentiment(read_feed(spark, "calls", folder)))
    return [schedule.append_to(build_alerts(flagged_df), target)]


def survey_alerts(
    spark: SparkSession,
    calls_folder: str,
    surveys_folder: str,
    target: str,
    scorer: Scorer,
    schedule: Schedule,
    within_hours: int = 24,
    n_salts: int = 4,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Append an alert when a high rating is submitted within ``within_hours`` after a distressed call.

    Either side of the stream-stream join can arrive arbitrarily late, so no watermark can evict its state.
    To limit state size, only distressed calls and high ratings are kept, without their text columns. The
    join key is salted to spread each call's responses over ``n_salts`` partitions. ``state_partitions``
    defaults to the session's shuffle partition count and cannot be changed after the first run.
    """
    distressed_df = (
        scorer.with_sentiment(
            read_feed(spark, "calls", calls_folder).filter("datetime_stamp IS NOT NULL")
        )
        .filter(is_distressed())
        .selectExpr(
            "call_id",
            "agent_id",
            "datetime_stamp",
            "average_polarity",
            f"explode(sequence(0, {n_salts - 1})) AS salt",
        )
    )
    high_ratings_df = (
        read_feed(spark, "surveys", surveys_folder)
        .filter(f"call_id IS NOT NULL AND {has_high_rating()}")
        .select("response_id", "call_id", "nps", "ncr", "submitted_at")
        .transform(_deduplicate_stream, "response_id")
        .transform(derive, salt=f"pmod(hash(response_id), {n_salts})")
    )
    alerts_df = (
        high_ratings_df.join(distressed_df, ["call_id", "salt"])
        .filter(
            f"submitted_at BETWEEN datetime_stamp AND datetime_stamp + INTERVAL {within_hours} HOURS"
        )
        .select(
            "response_id",
            "call_id",
            "agent_id",
            "nps",
            "ncr",
            "submitted_at",
            "average_polarity",
        )
    )
    partition_conf = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    return [schedule.append_to(alerts_df, target, ROCKSDB_STATE_CONF | partition_conf)]


def _deduplicate_stream(stream: DataFrame, identity: str) -> DataFrame:
    """Deduplicate on ``identity``, map-side first because Spark shuffles all duplicates of a row to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[identity], return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [identity]
    )
