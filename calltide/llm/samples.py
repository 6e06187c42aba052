"""Deterministic, size-limited sampling of labelled rows for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from calltide.functions.expressions import named, quoted
from calltide.llm.rows import uniform
from calltide.llm.texts import text_of
from calltide.operators.joins import prepare_lookup
from calltide.session import materialize_with_metrics


@dataclass(frozen=True)
class LabelledSample:
    """Sampled ``text`` and ``label`` rows, with the fraction of positive labels before sampling."""

    rows: DataFrame
    positive_share: float


def draw_labelled_sample(
    docs: DataFrame, labels: DataFrame, column: str, rows_per_class: int
) -> LabelledSample:
    """Sample up to ``rows_per_class`` documents for each label (0 and 1), using a hash of ``doc_id``.

    Null labels, conflicting labels and labels with no matching document are ignored. If an id has
    several texts, the lexicographically smallest is used. Texts are deduplicated within each label.
    """
    valid_labels = (
        labels.selectExpr("doc_id", f"CAST({quoted(column)} AS INT) AS label")
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .unionByName(docs.selectExpr("doc_id", "NULL AS label"))
        .groupBy("doc_id")
        .agg(
            *named(
                label="max(label)",
                is_usable="min(label) = max(label) AND any(label IS NULL)",
            )
        )
        .filter("is_usable")
        .select("doc_id", "label")
    )
    valid_labels, metrics = materialize_with_metrics(
        valid_labels, share="(count_if(label = 1) + 0.5D) / (count(*) + 1)"
    )
    negatives, positives = (
        valid_labels.filter(f"label = {label}")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(rows_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", text_of().alias("text")).join(
        broadcast(negatives.union(positives)), "doc_id"
    )
    sample_df = (
        texts.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
        .distinct()
    )
    return LabelledSample(sample_df, metrics["share"])


def downsample_by_bytes(df: DataFrame, bytes_per_label: int) -> DataFrame:
    """Downsample each ``label`` that exceeds ``bytes_per_label`` to roughly that size, using a hash of ``text``."""
    label_sizes = prepare_lookup(
        df.groupBy("label").agg(*named(label_bytes="sum(octet_length(text))"))
    )
    return (
        df.join(label_sizes, "label")
        .filter(f"{uniform('text')} * label_bytes < {bytes_per_label}")
        .drop("label_bytes")
    )


def compute_class_weights(labels: np.ndarray, positive_share: float) -> np.ndarray:
    """Return per-row weights that restore the sample's fraction of positive labels to ``positive_share``."""
    sample_share = (labels.sum() + 0.5) / (len(labels) + 1)
    return np.where(
        labels == 1,
        positive_share / sample_share,
        (1 - positive_share) / (1 - sample_share),
    )
