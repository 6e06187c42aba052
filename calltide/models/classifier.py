"""Sentiment classifier interface and fallback handling for failed predictions."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa

log = logging.getLogger(__name__)

# Default prediction for a text that the model fails on.
FALLBACK_LABEL = "NEUTRAL"
FALLBACK_SCORE = 0.5

PREDICTION_TYPE = pa.struct(
    [("label", pa.string()), ("score", pa.float64()), ("failed", pa.bool_())]
)
PREDICTION_DDL = "struct<label: string, score: double, failed: boolean>"

PredictFunction = Callable[[pa.Array], tuple[pa.Array, pa.Array]]


class Classifier(Protocol):
    """A picklable model specification, loaded once per task for batch inference."""

    def load(self) -> PredictFunction:
        """Return a function that predicts labels and confidences for a batch of texts.

        That function signals an unsupported text by raising or by returning a null label and confidence.
        An error raised by ``load`` itself fails the job.
        """


@dataclass(frozen=True)
class FunctionClassifier:
    """Adapts a plain function that maps a list of texts to ``(label, confidence)`` pairs."""

    classify: Callable[[list[str]], Sequence[tuple[str, float]]]

    def load(self) -> PredictFunction:
        def predict(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
            labels, scores = zip(*self.classify(texts.to_pylist()))
            return pa.array(labels, pa.string()), pa.array(scores, pa.float64())

        return predict


def predict_with_fallback(predict: PredictFunction, texts: pa.Array) -> pa.StructArray:
    """Classify a batch, bisecting it on errors so that only the failing texts get the fallback prediction.

    ``MemoryError`` and ``OSError`` indicate infrastructure problems rather than bad input, so they fail the task.
    """
    try:
        labels, scores = predict(texts)
    except (MemoryError, OSError):
        raise
    except Exception as error:
        if len(texts) > 1:
            middle = len(texts) // 2
            return pa.concat_arrays(
                [
                    predict_with_fallback(predict, half)
                    for half in (texts[:middle], texts[middle:])
                ]
            )
        log.warning("The model failed on one text: %s", type(error).__name__)
        labels, scores = pa.nulls(1, pa.string()), pa.nulls(1, pa.float64())
    if len(labels) != len(texts):
        raise ValueError(
            f"The model answered {len(texts)} texts with {len(labels)} labels"
        )
    columns = [
        labels.fill_null(FALLBACK_LABEL),
        scores.fill_null(FALLBACK_SCORE),
        labels.is_null(),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(PREDICTION_TYPE))
