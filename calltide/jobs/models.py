"""Add models to the registry. The versions and weights tables are append-only."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, localtimestamp

from calltide.config import CHUNK_WIDTH
from calltide.models.registry import LEXICON, TRANSFORMER
from calltide.models.transformer import read_model_files
from calltide.operators.training import train_lexicon
from calltide.session import create_local_df
from calltide.sources.catalog import read_table, write_table


def register_version(
    spark: SparkSession,
    versions_table: str,
    artifact: str,
    description: str,
    chunk_width: int = CHUNK_WIDTH,
    stage: str = "None",
    kind: str = LEXICON,
    max_tokens: float | None = None,
) -> int:
    """Register ``artifact`` as the next model version and return its number. Not safe to run concurrently.

    ``max_tokens`` overrides the model's default input limit and may be infinite.
    """
    version = (
        read_table(spark, versions_table)
        .selectExpr("coalesce(max(model_version), 0) + 1")
        .first()[0]
    )
    entry = create_local_df(
        spark,
        [(version, stage, artifact, description, chunk_width, kind, max_tokens)],
        "model_version bigint, stage string, artifact string, notes string,"
        " chunk_width int, kind string, max_tokens double",
    )
    write_table(
        entry.withColumn("registered_at", localtimestamp()),
        versions_table,
        mode="append",
    )
    return version


def register_transformer(
    spark: SparkSession,
    versions_table: str,
    folder: str,
    store: str,
    description: str,
    chunk_width: int = CHUNK_WIDTH,
) -> int:
    """Copy the ONNX export in ``folder`` to a unique path under ``store``, register it and return its version."""
    artifact = f"{store}/transformer-{uuid.uuid4().hex[:12]}"
    read_model_files(spark, folder).write.parquet(artifact)
    return register_version(
        spark, versions_table, artifact, description, chunk_width, kind=TRANSFORMER
    )


def train_and_register(
    labelled: DataFrame, versions_table: str, weights_table: str
) -> int:
    """Train word weights on labelled survey remarks, register them and return the new version.

    The weights are saved first under a unique artifact name, so no version references a partially written model.
    """
    artifact = f"remarks-{uuid.uuid4().hex[:12]}"
    write_table(
        train_lexicon(labelled).select(lit(artifact).alias("artifact"), "*"),
        weights_table,
        mode="append",
    )
    description = "Naive Bayes on rated survey remarks"
    return register_version(
        labelled.sparkSession,
        versions_table,
        artifact,
        description,
        max_tokens=math.inf,
    )
