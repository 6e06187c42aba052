"""Pipeline that turns raw documents into packed training sequences.

Run it with ``spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT``.
Each stage takes the session, the previous stage's output, and the directory of input tables.
Stages pass rows through unmodified, including any extra columns, and return empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from calltide.llm import plans
from calltide.session import get_session
from calltide.sources.dataset import Dataset


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as toxic. Null and empty texts are treated as non-toxic and kept."""
    scored_df = plans.train_toxicity_tagger(Dataset(spark, sf_dir)).score(
        _nest_source_row(docs)
    )
    return scored_df.filter("predicted = 0").select("document.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as high quality. Null text is scored as an empty string."""
    scored_df = plans.train_quality_classifier(Dataset(spark, sf_dir)).score(
        _nest_source_row(docs)
    )
    return scored_df.filter("predicted = 1").select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. All blank texts form one cluster."""
    return plans.NEAR_DUPLICATES.deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their ID."""
    return plans.SOURCE_MIX.mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every document, including repeats, into 4096-token sequences."""
    return plans.build_sequence_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to shared storage and read back."""
    dataset = Dataset(spark, sf_dir)
    docs = dataset.as_stored("documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(dataset.path(name))
        docs = spark.read.parquet(dataset.path(name))
    return docs


def _nest_source_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a struct to avoid name collisions with the columns scoring adds."""
    return docs.select("text", struct("*").alias("document"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the layout of the sequences")
    arguments = parser.parse_args()
    run(get_session(), arguments.tables).write.parquet(arguments.output)
