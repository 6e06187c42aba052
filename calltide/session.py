"""Spark session setup, the shared working directory, and checkpoint and bounded-collect helpers."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from calltide.functions.expressions import named

TUNING_CONF = {
    # Transcripts compress well and are expensive to score, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Limit the batch size: a Python worker holds several copies of each text batch outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "5m",
}


class TooLargeError(ValueError):
    """Raised when a table that must fit in a single process, such as a model, exceeds its size limit."""


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. Settings not specified here are left to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName("calltide").config(
        map={**defaults, **(conf or {})}
    )
    return apply_tuning((builder.master(master) if master else builder).getOrCreate())


def apply_tuning(spark: SparkSession) -> SparkSession:
    """Apply the ``TUNING_CONF`` settings that are not already set on the session."""
    for key, value in TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach: the one named by ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder that lasts as long as
    the process. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="calltide-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate global ``aggregates`` in the same pass."""
    observation = Observation()
    return materialize(df.observe(observation, *named(**aggregates))), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    df, metrics = materialize_with_metrics(df, n_rows="count(*)")
    return df, metrics["n_rows"]


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small DataFrame to the driver, raising instead of truncating if it exceeds ``limit`` rows."""
    arrow_table = df.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        raise TooLargeError(f"More than {limit} {description}")
    return arrow_table


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, with size statistics available to the planner."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
