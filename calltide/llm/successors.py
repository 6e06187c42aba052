"""Pair each document with the next one by id, using a single shuffle of the texts and no global window."""

from __future__ import annotations

import json
import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    crc32,
    from_json,
    get,
    lit,
    struct,
    when,
)

from calltide.config import SEED
from calltide.functions.expressions import derive, named
from calltide.llm.texts import text_of
from calltide.operators.joins import join_null_safe
from calltide.session import create_local_df

MAX_QUANTILES = 1 << 17
_SAMPLED_IDS_PER_RANGE = 32
_MAX_ID = (1 << 63) - 1


def with_next_text(docs: DataFrame, zone_rows: int = 100) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text``, the text of the next higher id, wrapping around to the lowest.

    Null texts become empty strings and null ids sort last. Rows that share an id get the same
    ``next_text``, and their text with the lowest CRC-32 is used as the preceding id's ``next_text``.

    Ids are range-partitioned by quantile into zones of about ``zone_rows`` rows, or more if that would
    exceed ``MAX_QUANTILES``. Each zone also receives the first text of the next zone. A heavily skewed id
    gets its own zone, which is salted across many tasks. Texts are compressed with Zstandard before the
    shuffle because Spark's default shuffle codec compresses prose poorly.
    """
    docs = docs.select(col("doc_id").cast("long"), text_of().alias("text"))
    n_rows = docs.count()
    zone_rows = max(zone_rows, math.ceil(n_rows / MAX_QUANTILES))
    zoned_docs = docs.withColumn(
        "zone", _range_index(_compute_range_bounds(docs, zone_rows))
    )

    zone_stats = sorted(
        zoned_docs.groupBy("zone")
        .agg(*named(low="min(doc_id)", high="max(doc_id)", n="count(*)"))
        .collect()
    )
    zone_lookup = [
        (
            zone.zone,
            math.ceil(zone.n / zone_rows) if zone.low == zone.high else 1,
            next_zone.low,
        )
        for zone, next_zone in zip(zone_stats, zone_stats[1:] + zone_stats[:1])
    ]
    zone_lookup = broadcast(
        create_local_df(
            docs.sparkSession, zone_lookup, "zone int, n_salts int, next_id long"
        )
    )

    salted_docs = (
        _compress_text(zoned_docs)
        .join(zone_lookup, "zone")
        .selectExpr(
            "zone",
            "int(pmod(xxhash64(text.checksum, spark_partition_id()), n_salts)) AS salt",
            f"coalesce(CAST(doc_id AS DECIMAL(20)), {_MAX_ID + 1}) AS turn",
            "doc_id",
            "text",
        )
    )
    boundary_rows = (
        join_null_safe(
            docs.withColumnRenamed("doc_id", "next_id"), zone_lookup, ["next_id"]
        )
        .transform(_compress_text)
        .groupBy("zone", "n_salts")
        .agg(*named(text="min(text)"))
        .selectExpr(
            "zone",
            "explode(sequence(0, n_salts - 1))",
            f"CAST({_MAX_ID + 2} AS DECIMAL(20))",
            "NULL",
            "text",
        )
    )
    higher_ids_window = "OVER (PARTITION BY zone, salt ORDER BY turn DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    paired = derive(
        salted_docs.union(boundary_rows),
        next_text=f"(min(struct(turn, text)) {higher_ids_window}).text",
    )
    return paired.filter(f"turn <= {_MAX_ID + 1}").select(
        "doc_id", _decompress_text("text"), _decompress_text("next_text")
    )


def _compress_text(rows: DataFrame) -> DataFrame:
    """Replace ``text`` with a struct of its CRC-32 ``checksum`` and compressed Zstandard ``frame``."""

    @arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(
            [compressor.compress(text.as_buffer()) for text in texts], pa.binary()
        )

    return rows.withColumn(
        "text", struct(crc32("text").alias("checksum"), compress("text").alias("frame"))
    )


def _decompress_text(column: str) -> Column:
    @arrow_udf("binary")
    def decompress(frames: pa.Array) -> pa.Array:
        decompressor = zstandard.ZstdDecompressor()
        return pa.array(
            [decompressor.decompress(frame.as_buffer()) for frame in frames],
            pa.binary(),
        )

    return decompress(f"{column}.frame").cast("string").alias(column)


def _compute_range_bounds(docs: DataFrame, zone_rows: int) -> list[int]:
    """Return sampled id quantiles, plus ``id + 1`` for any id spanning several quantiles to give it its own zone."""
    samples_per_zone = min(_SAMPLED_IDS_PER_RANGE, zone_rows)
    sample = (
        docs.select("doc_id")
        .dropna()
        .sample(samples_per_zone / zone_rows, SEED)
        .toArrow()
    )
    quantiles, counts = np.unique(
        np.sort(sample["doc_id"].to_numpy())[::samples_per_zone], return_counts=True
    )
    return np.union1d(
        quantiles, quantiles[(counts > 1) & (quantiles < _MAX_ID)] + 1
    ).tolist()


def _range_index(bounds: list[int]) -> Column:
    """Count the sorted ``bounds`` at or below ``doc_id`` by binary search. Null ids get a separate, final index."""
    bounds_array = from_json(lit(json.dumps(bounds)), "array<long>")
    steps = lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) <= col("doc_id"), index + step
        ).otherwise(index)

    return when(col("doc_id").isNull(), len(bounds) + 1).otherwise(
        aggregate(steps, lit(0), advance)
    )
