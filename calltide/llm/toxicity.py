"""Toxic span detection and document scoring with a conditional random field (CRF)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from calltide.functions.expressions import named
from calltide.llm.arrays import sigmoid
from calltide.llm.crf import LinearChainCRF, TokenBatch, minimize_lbfgs
from calltide.llm.samples import (
    compute_class_weights,
    draw_labelled_sample,
    downsample_by_bytes,
)
from calltide.llm.texts import annotate, text_of
from calltide.llm.token_labels import SPANS_DDL, infer_spans
from calltide.session import materialize

THRESHOLD = 0.3
_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityTagger:
    """A CRF token tagger (``field``) and a logistic ``calibration`` that maps its marginals to a document score."""

    field: LinearChainCRF
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        toxic_share: float | None = None,
        bytes_per_class: int = 3 << 20,
    ) -> ToxicityTagger:
        """Train on rows of ``text`` and ``spans``, where ``start`` and ``end`` are zero-based code point offsets.

        A token is toxic if it overlaps a span, and a text is toxic if it has any span. About
        ``bytes_per_class`` of whole texts are sampled from each class. Scores are calibrated to a
        toxic base rate of ``toxic_share``, which defaults to the rate in the sample. Null spans are
        treated as empty and rows are deduplicated. With no training data, nothing is predicted toxic.
        """
        spans_expr = "transform(filter(coalesce(spans, array()), s -> s.start < s.end), s -> array(s.start, s.end))"
        examples = materialize(
            examples.select(
                text_of().alias("text"), *named(marked=spans_expr)
            ).distinct()
        )
        sample = downsample_by_bytes(
            examples.selectExpr("*", "int(size(marked) > 0) AS label"), bytes_per_class
        )
        sample = sample.toArrow().sort_by(
            [("text", "ascending"), ("label", "ascending")]
        )

        tokens = TokenBatch.of(sample["text"].combine_chunks())
        tags = np.zeros(len(tokens.starts), bool)
        for row, spans in enumerate(sample["marked"].to_pylist()):
            token_slice = slice(*tokens.words.bounds[row : row + 2])
            for start, end in spans:
                tags[token_slice] |= (tokens.starts[token_slice] < end) & (
                    tokens.ends[token_slice] > start
                )
        crf = LinearChainCRF.fit(tokens, tags)

        labels = sample["label"].to_numpy()
        weights = (
            np.ones(len(labels))
            if toxic_share is None
            else compute_class_weights(labels, toxic_share)
        )
        return cls(
            crf,
            _fit_calibration(
                _compute_calibration_features(tokens, crf.marginals(tokens)),
                labels,
                weights,
            ),
        )

    @classmethod
    def fit_on_documents(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        column: str = "toxic",
        rows_per_class: int = 2000,
    ) -> ToxicityTagger:
        """Train on the binary ``column`` of ``labels``, using at most ``rows_per_class`` documents per class.

        Token labels are derived with ``infer_spans``. See ``draw_labelled_sample`` for label edge cases.
        """
        sample = draw_labelled_sample(docs, labels, column, rows_per_class)
        return cls.fit(infer_spans(sample.rows), sample.positive_share)

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score``, ``predicted`` (1 if ``score >= threshold``, else 0) and toxic ``spans`` columns.

        A span is a run of consecutive tokens whose marginals exceed 0.5. It has ``start`` and ``end``
        offsets and its maximum marginal as ``score``. All rows are kept and identical texts get the
        same score. A text that is null or has no tokens gets no spans and the intercept-only score.
        """

        def score_batch(texts: pa.Array) -> list:
            tokens = TokenBatch.of(texts)
            marginals = self.field.marginals(tokens)
            # Round off floating-point noise, which depends on the text's position within the block.
            scores = sigmoid(
                _compute_calibration_features(tokens, marginals) @ self.calibration
            ).round(9)
            return [
                scores,
                (scores >= threshold).astype(np.int32),
                tokens.spans(marginals.round(9), 0.5),
            ]

        return annotate(
            docs, score_batch, f"score double, predicted int, {SPANS_DDL}", _BLOCK_BYTES
        )


def _compute_calibration_features(
    tokens: TokenBatch, marginals: np.ndarray
) -> np.ndarray:
    """Return per-text features: an intercept, the maximum marginal, and log1p of a soft count of toxic tokens.

    The count sums squared marginals so that small probabilities do not accumulate over very long texts.
    """
    max_marginals = tokens.words.reduce(marginals, np.maximum)
    soft_counts = tokens.words.reduce(marginals**2)
    return np.column_stack(
        [np.ones(len(max_marginals)), max_marginals, np.log1p(soft_counts)]
    )


def _fit_calibration(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, l2: float = 0.5
) -> np.ndarray:
    """Fit a logistic regression, L2-regularized towards a prior where one clearly toxic token makes a text toxic."""
    prior = np.array([-4.0, 3.0, 4.0])

    def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ coefficients
        deviation = coefficients - prior
        loss = (
            weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + l2 / 2 * deviation @ deviation
        )
        return (
            loss,
            (weights * (sigmoid(log_odds) - labels)) @ features + l2 * deviation,
        )

    return minimize_lbfgs(loss_and_gradient, prior, np.ones(len(prior)), 100)
