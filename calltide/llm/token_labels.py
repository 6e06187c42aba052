"""Weak supervision: infer token labels from document labels, for corpora without span annotations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from calltide.functions.expressions import derive, named
from calltide.functions.words import pack_pairs, unpack_pairs
from calltide.llm.arrays import factorize
from calltide.llm.crf import NO_FEATURE, TokenBatch
from calltide.llm.texts import annotate, blocks
from calltide.operators.joins import prepare_lookup
from calltide.session import collect_bounded, materialize

SPANS_DDL = "spans array<struct<start: long, end: long, score: double>>"
MAX_CUE_MENTIONS = 20_000_000
# A token is labelled positive if its cues alone would trigger the document label with this probability.
_MIN_PROBABILITY = 0.25
# Noisy-OR leak term: the baseline hazard of a positive label that no cue in the text explains.
_LEAK_PROBABILITY = 0.01


def infer_spans(labelled_docs: DataFrame) -> DataFrame:
    """Convert rows of ``text`` and binary ``label`` to rows of ``text`` and the ``spans`` that explain the label.

    A cue is a word or prefix that appears in at least two positive texts and occurs mostly in positive
    texts. A prefix is excluded if a single word dominates its positive occurrences. A noisy-OR model then
    suppresses cues that merely co-occur with better predictors, and tokens with the remaining cues form
    the spans. Negative texts have no spans, and positive texts with no inferred spans are dropped.
    """
    labelled_docs = materialize(
        labelled_docs.select(xxhash64("text").alias("text_key"), "text", "label")
    )
    schema = "text_key long, label int, word long, feature long"
    cues = (
        labelled_docs.mapInArrow(_explode_word_features, schema)
        .groupBy("feature", "word")
        .agg(*named(n="count(*)", n_marked="sum(label)"))
        .groupBy("feature", *named(is_word="feature = word"))
        .agg(
            *named(
                n_uses="sum(n)", n_marked="sum(n_marked)", n_of_one_word="max(n_marked)"
            )
        )
        .filter(
            "n_marked >= 2 AND 3 * n_marked > 2 * n_uses AND (is_word OR 2 * n_of_one_word <= n_marked)"
        )
    )
    mentions = materialize(
        labelled_docs.filter("label = 1")
        .mapInArrow(_explode_word_features, schema)
        .join(prepare_lookup(cues), "feature")
        .groupBy("feature", "text_key")
        .agg(*named(n_words="count(*)", n_uses="max(n_uses)"))
        .transform(derive, n_texts="count(*) OVER (PARTITION BY feature)")
        .filter("n_texts >= 2")
        .drop("n_texts")
    )
    features, hazards = _fit_noisy_or(
        collect_bounded(mentions, MAX_CUE_MENTIONS, "mentions of cues")
    )

    def predict_spans(texts: pa.Array) -> list:
        tokens = TokenBatch.of(texts)
        return [
            tokens.spans(-np.expm1(-tokens.sums(features, hazards)), _MIN_PROBABILITY)
        ]

    annotated_docs = annotate(labelled_docs, predict_spans, SPANS_DDL).filter(
        "label = 0 OR size(spans) > 0"
    )
    return annotated_docs.selectExpr("text", "IF(label = 1, spans, array()) AS spans")


def _explode_word_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per feature of each distinct word in each text. A word's first feature serves as its id."""
    for batch in batches:
        for block in blocks(batch["text"]):
            tokens = TokenBatch.of(batch["text"][block])
            text_idx, word_ids = unpack_pairs(
                factorize(pack_pairs(tokens.words.owners, tokens.words.values))[0]
            )
            features = tokens.features[word_ids]
            word_idx, feature_idx = np.nonzero(features != NO_FEATURE)
            metadata = batch[block].drop_columns("text").take(text_idx[word_idx])
            columns = [
                *metadata.columns,
                features[word_idx, 0],
                features[word_idx, feature_idx],
            ]
            yield pa.record_batch(columns, [*metadata.column_names, "word", "feature"])


def _fit_noisy_or(
    mentions: pa.Table, n_iterations: int = 20, pseudocount: float = 4.0
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a noisy-OR model by EM, where each occurrence of a cue may trigger its text's label.

    Returns the cues and their hazards: the negative log probability that a cue's occurrences in a typical
    text do not trigger the label. Each cue is smoothed with ``pseudocount`` extra non-triggering
    occurrences, so cues with no independent explanatory power shrink towards zero.
    """
    mentions = mentions.sort_by([("feature", "ascending"), ("text_key", "ascending")])
    feature, text_key, n_words, n_uses = (
        column.to_numpy() for column in mentions.columns
    )
    features, first_idx, cue_idx = np.unique(
        feature, return_index=True, return_inverse=True
    )
    text_idx = factorize(text_key)[1]
    cue_probs = np.full(len(features), 1e-4)
    for _ in range(n_iterations):
        label_probs = -np.expm1(
            np.bincount(text_idx, n_words * np.log1p(-cue_probs)[cue_idx])
            - _LEAK_PROBABILITY
        )
        cue_probs = (
            cue_probs
            * np.bincount(cue_idx, n_words / label_probs[text_idx])
            / (n_uses[first_idx] + pseudocount)
        )
    return features, -np.log1p(-cue_probs) * np.bincount(
        cue_idx, n_words
    ) / np.bincount(cue_idx)
