"""Detect bigrams whose daily frequency spikes, as keywords for unreported incidents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from calltide.config import TEXT_COLUMN
from calltide.functions.clock import CALL_DATE
from calltide.functions.expressions import derive, named
from calltide.functions.words import find_phrases, pack_pairs, unpack_pairs

TEXTS_PER_BATCH = 2000


def count_phrases(calls: DataFrame, group_column: str) -> DataFrame:
    """Count the calls containing each phrase, per value of ``group_column``, as ``n_calls``.

    A text yields hundreds of phrases, most of them shared with other texts. Pre-aggregating them as
    integer codes within each batch, before emitting rows, greatly reduces the final aggregation's input.
    """

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in pa.table(batch).to_batches(TEXTS_PER_BATCH):
                phrases = find_phrases(sub_batch[TEXT_COLUMN])
                groups = sub_batch[group_column].dictionary_encode(
                    null_encoding="encode"
                )
                group_codes = np.repeat(
                    groups.indices.to_numpy(), np.diff(phrases.offsets)
                )
                pairs, counts = np.unique(
                    pack_pairs(group_codes, phrases.codes), return_counts=True
                )
                group_codes, phrase_codes = unpack_pairs(pairs)
                columns = [
                    groups.dictionary.take(group_codes),
                    phrases.vocabulary.take(phrase_codes),
                    counts,
                ]
                yield pa.record_batch(columns, [group_column, "phrase", "n_calls"])

    schema = f"{group_column} {dict(calls.dtypes)[group_column]}, phrase string, n_calls bigint"
    partial_counts = calls.select(group_column, TEXT_COLUMN).mapInArrow(
        count_per_batch, schema
    )
    return partial_counts.groupBy(group_column, "phrase").agg(
        *named(n_calls="sum(n_calls)")
    )


def emerging_phrases(
    calls: DataFrame, top_n: int = 20, min_calls: int = 3
) -> DataFrame:
    """Return the ``top_n`` phrases for each date except the first.

    Phrases are ranked by their call count on that date relative to their total on all earlier dates.
    """
    dated_calls = derive(
        calls.filter("datetime_stamp IS NOT NULL"), call_date=CALL_DATE
    )
    first_date = dated_calls.selectExpr("min(call_date)").scalar()
    return (
        count_phrases(dated_calls, "call_date")
        .transform(
            derive,
            n_earlier="sum(n_calls) OVER (PARTITION BY phrase ORDER BY call_date) - n_calls",
        )
        .filter(f"n_calls >= {min_calls}")
        .transform(derive, surge="n_calls / (n_earlier + 1)")
        .transform(
            derive,
            place="row_number() OVER (PARTITION BY call_date ORDER BY surge DESC, n_calls DESC, phrase)",
        )
        .filter(f"place <= {top_n}")
        .filter(col("call_date") > first_date)
        .select("call_date", "phrase", "place", "n_calls", "n_earlier", "surge")
    )
