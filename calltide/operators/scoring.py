"""Sentiment scoring: split texts into chunks, classify the chunks and summarise per text.

A text's predictions stay in its row as an array, so scoring needs no shuffle and works unchanged on
streaming DataFrames. Only chunking and inference run in Python, together in a single Arrow UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import arrow_udf

from calltide.config import BATCH_SIZE, CHUNK_WIDTH, TEXT_COLUMN
from calltide.functions.chunking import TextSplitter
from calltide.functions.expressions import compute_once, derive, named, quoted
from calltide.functions.rules import polarity
from calltide.models.classifier import (
    PREDICTION_TYPE,
    PREDICTION_DDL,
    Classifier,
    PredictFunction,
    predict_with_fallback,
)
from calltide.models.registry import LoadedModel
from calltide.operators.joins import LeftJoin, left_join
from calltide.sources.validation import require_columns


def array_mean_expr(array_expr: str) -> str:
    """Return a SQL expression for the mean of an array, or null if the array is empty."""
    return f"try_divide(aggregate({array_expr}, 0D, (total, number) -> total + number), size({array_expr}))"


def average_score_expr(predictions: str) -> str:
    """Return a SQL expression for the unweighted mean confidence of a text's chunks, or 0 if it has none."""
    return f"coalesce({array_mean_expr(f'{predictions}.score')}, 0D)"


_POLARITIES = (
    f"transform(_predictions, chunk -> {polarity('chunk.label', 'chunk.score')})"
)

# Confidence ignores the label: a confidently negative chunk scores as high as a confidently positive one.
_CONFIDENCE_SUMMARY = {
    "average_score": average_score_expr("_predictions"),
    "first_chunk_score": "try_element_at(_predictions, 1).score",
    "last_chunk_score": "try_element_at(_predictions, -1).score",
    "num_chunks": "CAST(size(_predictions) AS BIGINT)",
}
# Round away floating-point error so that chunks which cancel out give exactly 0.
_POLARITY_SUMMARY = {
    "average_polarity": f"round({array_mean_expr('_polarities')}, 9)",
    "first_polarity": "round(try_element_at(_polarities, 1), 9)",
    "last_polarity": "round(try_element_at(_polarities, -1), 9)",
}


@dataclass(frozen=True)
class Scorer:
    """Applies a classifier to a text column, ``batch_size`` chunks of ``width`` characters at a time.

    Results do not depend on the batch size. A null or blank text has no chunks and keeps its row,
    unless ``fail_on_null`` makes a null text an error. If ``width`` is None, each text is a single chunk.
    An observation passed as ``failures`` receives ``n_failed_chunks`` from the first action on a result.
    """

    classifier: Classifier
    text_column: str = TEXT_COLUMN
    width: int | None = CHUNK_WIDTH
    batch_size: int = BATCH_SIZE
    fail_on_null: bool = False
    failures: Observation | None = None

    @classmethod
    def of(cls, model: LoadedModel, batch_size: int = BATCH_SIZE) -> Scorer:
        """Create a scorer from a registered model, using its registered chunk width."""
        return cls(model.classifier, width=model.chunk_width, batch_size=batch_size)

    def with_scores(self, rows: DataFrame) -> DataFrame:
        """Add or replace the mean, first and last chunk confidence and the number of chunks."""
        return summarize_predictions(self._predict(rows))

    def with_sentiment(self, rows: DataFrame) -> DataFrame:
        """Add the scores, the mean, first and last polarity, and ``trajectory`` (last minus first polarity)."""
        return _with_score_columns(self._predict(rows)).drop(
            "_predictions", "_polarities"
        )

    def renew(self, rows: DataFrame) -> DataFrame:
        """Add or replace the scores, and recompute any existing polarity columns so they do not go stale."""
        return (
            self.with_sentiment(rows)
            if "average_polarity" in rows.columns
            else self.with_scores(rows)
        )

    def with_failures(self, rows: DataFrame) -> DataFrame:
        """Add the scores, the count and first index of failed chunks, and the mean score excluding them."""
        return derive(
            self._predict(rows),
            **_CONFIDENCE_SUMMARY,
            n_failed="CAST(size(filter(_predictions, chunk -> chunk.failed)) AS BIGINT)",
            first_failed_index="CAST(nullif(array_position(_predictions.failed, true), 0) - 1 AS INT)",
            clean_score=array_mean_expr(
                "filter(_predictions, chunk -> NOT chunk.failed).score"
            ),
        ).drop("_predictions")

    def with_worst_chunk(self, rows: DataFrame) -> DataFrame:
        """Add the sentiment, and the index, text and polarity of the most negative chunk (the earliest on ties)."""
        return (
            _with_score_columns(self._predict(rows, keep_chunks=True))
            .transform(derive, _polarities="transform(_polarities, p -> round(p, 9))")
            .transform(
                derive,
                worst_index="CAST(array_position(_polarities, array_min(_polarities)) - 1 AS INT)",
            )
            .transform(
                derive,
                worst_chunk="get(_chunks, worst_index)",
                worst_polarity="get(_polarities, worst_index)",
            )
            .drop("_predictions", "_chunks", "_polarities")
        )

    def with_whole_prediction(self, rows: DataFrame) -> DataFrame:
        """Add ``label`` and ``score`` for the full text, falling back to the mean chunk score on failure."""
        unchunked = (
            replace(self, width=None)
            ._predict(rows)
            .withColumnRenamed("_predictions", "_whole")
        )
        with_fallback_text = derive(
            unchunked, used_fallback="coalesce(get(_whole, 0).failed, true)"
        ).transform(
            derive,
            _failed_text=f"CASE WHEN used_fallback THEN {quoted(self.text_column)} END",
        )
        return derive(
            replace(self, text_column="_failed_text", fail_on_null=False)._predict(
                with_fallback_text
            ),
            label="CASE WHEN NOT used_fallback THEN get(_whole, 0).label END",
            score=f"IF(used_fallback, {average_score_expr('_predictions')}, get(_whole, 0).score)",
        ).drop("_whole", "_failed_text", "_predictions")

    def chunk_predictions(
        self, rows: DataFrame, keys: Sequence[str] = ("call_id",), outer: bool = False
    ) -> DataFrame:
        """Return one row per chunk with ``keys``, ``chunk_index``, ``label`` and ``score``.

        With ``outer``, a text without chunks keeps a row in which the last three columns are null.
        """
        explode = "posexplode_outer" if outer else "posexplode"
        chunks = self._predict(rows).selectExpr(
            *keys, f"{explode}(_predictions) AS (chunk_index, chunk)"
        )
        return chunks.select(*keys, "chunk_index", "chunk.label", "chunk.score")

    def _predict(self, rows: DataFrame, keep_chunks: bool = False) -> DataFrame:
        if self.fail_on_null:
            rows = rows.filter(
                f"assert_true({quoted(self.text_column)} IS NOT NULL, 'A text is null') IS NULL"
            )
        classifiers = {"_predictions": self.classifier}
        rows = classify_chunks(
            rows,
            classifiers,
            self.text_column,
            self.width,
            self.batch_size,
            keep_chunks,
        )
        if self.failures is None:
            return rows
        n_failed_expr = (
            "coalesce(sum(size(array_remove(_predictions.failed, false))), 0)"
        )
        return rows.observe(self.failures, *named(n_failed_chunks=n_failed_expr))


def classify_chunks(
    rows: DataFrame,
    classifiers: Mapping[str, Classifier],
    text_column: str = TEXT_COLUMN,
    width: int | None = CHUNK_WIDTH,
    batch_size: int = BATCH_SIZE,
    keep_chunks: bool = False,
) -> DataFrame:
    """Split each text once and add an array column of predictions per classifier, named by its key.

    With ``keep_chunks``, the chunk texts are also added as the array column ``_chunks``.
    """
    require_columns(rows, [text_column])
    if batch_size < 1:
        raise ValueError(f"The batch size must be positive, not {batch_size}")
    splitter = _as_single_chunk if width is None else TextSplitter(width)
    fields = {name: f"array<{PREDICTION_DDL}>" for name in classifiers}
    if keep_chunks:
        fields["_chunks"] = "array<string>"

    @arrow_udf(", ".join(f"{quoted(name)} {dtype}" for name, dtype in fields.items()))
    def classify(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models = [classifier.load() for classifier in classifiers.values()]
        for texts in text_batches:
            columns = _classify_batch(texts, splitter, models, batch_size, keep_chunks)
            yield pa.StructArray.from_arrays(columns, list(fields))

    return compute_once(rows, classify(rows[text_column]))


def explode_chunks(
    rows: DataFrame,
    key: str = "call_id",
    text_column: str = TEXT_COLUMN,
    width: int = CHUNK_WIDTH,
) -> DataFrame:
    """Return one row per chunk with ``key``, a zero-based ``chunk_index`` and the ``chunk`` text."""
    chunked = classify_chunks(rows, {}, text_column, width, keep_chunks=True)
    return chunked.selectExpr(key, "posexplode(_chunks) AS (chunk_index, chunk)")


def summarize_predictions(rows: DataFrame) -> DataFrame:
    """Reduce each row's ``_predictions`` array to the four score columns."""
    return derive(rows, **_CONFIDENCE_SUMMARY).drop("_predictions")


def summarize_chunks(
    chunks: DataFrame, keys: Sequence[str] = ("call_id",)
) -> DataFrame:
    """Aggregate one-row-per-chunk predictions into the columns that ``Scorer.with_sentiment`` adds."""
    return (
        derive(
            chunks, polarity=f"IF(label IS NULL, NULL, {polarity('label', 'score')})"
        )
        .groupBy(*keys)
        .agg(
            *named(
                average_score="coalesce(avg(score), 0D)",
                first_chunk_score="min_by(score, chunk_index)",
                last_chunk_score="max_by(score, chunk_index)",
                num_chunks="count(score)",
                average_polarity="round(avg(polarity), 9)",
                first_polarity="round(min_by(polarity, chunk_index), 9)",
                last_polarity="round(max_by(polarity, chunk_index), 9)",
            )
        )
        .transform(derive, trajectory="last_polarity - first_polarity")
    )


def join_summaries(
    calls: DataFrame,
    summaries: DataFrame,
    defaults: Mapping[str, float],
    key: str = "call_id",
    join: LeftJoin = left_join,
) -> DataFrame:
    """Left-join per-call summaries onto the calls, replacing any columns of the same name."""
    summary_columns = [column for column in summaries.columns if column != key]
    return join(calls.drop(*summary_columns), summaries, key).fillna(dict(defaults))


def _with_score_columns(rows: DataFrame) -> DataFrame:
    return (
        derive(rows, **_CONFIDENCE_SUMMARY, _polarities=_POLARITIES)
        .transform(derive, **_POLARITY_SUMMARY)
        .transform(derive, trajectory="last_polarity - first_polarity")
    )


def _classify_batch(
    texts: pa.Array,
    splitter: Callable[[str | None], list[str]],
    models: Sequence[PredictFunction],
    batch_size: int,
    keep_chunks: bool,
) -> list[pa.ListArray]:
    """Return one array of per-text predictions for each model, followed by the chunks if ``keep_chunks``.

    Texts are decoded and split lazily to limit worker memory. Inference batches span text boundaries,
    so a long text cannot produce an oversized batch.
    """
    # Deduplicate texts before inference, since a boilerplate notice may make up much of a batch.
    index_by_text: dict[pa.Scalar, int] = {}
    text_indices = pa.array(
        [index_by_text.setdefault(text, len(index_by_text)) for text in texts],
        pa.int32(),
    )
    offsets = [0]

    def iter_chunks() -> Iterator[str]:
        for text in index_by_text:
            chunks = splitter(text.as_py())
            offsets.append(offsets[-1] + len(chunks))
            yield from chunks

    columns = [
        [pa.array([], dtype)]
        for dtype in [PREDICTION_TYPE] * len(models) + [pa.string()] * keep_chunks
    ]
    for chunks in batched(iter_chunks(), batch_size):
        batch = pa.array(chunks, pa.string())
        for column, model in zip(columns, models):
            column.append(predict_with_fallback(model, batch))
        if keep_chunks:
            columns[-1].append(batch)
    return [
        pa.ListArray.from_arrays(offsets, pa.concat_arrays(column)).take(text_indices)
        for column in columns
    ]


def _as_single_chunk(text: str | None) -> list[str]:
    return [text] if text and not text.isspace() else []
