"""Linear bag-of-words sentiment model."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from calltide.functions.words import TokenizedBatch, find_words
from calltide.models.classifier import PredictFunction

MAX_TOKENS = 512
WEIGHT_SCALE = 1000


class Tokenizer:
    """Caches the most recent batch so that lexicons sharing this instance tokenize each batch only once."""

    def __init__(self) -> None:
        self._texts: pa.Array | None = None
        self._words: TokenizedBatch | None = None

    def __call__(self, texts: pa.Array) -> TokenizedBatch:
        if texts is not self._texts:
            self._texts, self._words = texts, find_words(texts)
        return self._words


@dataclass(frozen=True)
class Lexicon:
    """Sums word weights (stored in thousandths) to get the log-odds that a text is positive.

    Like a neural classifier, it has an input limit: prediction fails for a text with no words
    or more than ``max_tokens`` words.
    """

    tokens: pa.Array
    weights: np.ndarray
    max_tokens: float = MAX_TOKENS
    tokenizer: Tokenizer = field(default_factory=Tokenizer)

    def load(self) -> PredictFunction:
        weights = np.append(self.weights, 0).astype(np.int64)
        oov_index = len(self.weights)
        labels = pa.array(["NEGATIVE", "POSITIVE"])

        def predict(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
            words = self.tokenizer(texts)
            weight_indices = (
                pc.index_in(words.vocabulary, self.tokens)
                .fill_null(oov_index)
                .to_numpy()
            )
            running_total = np.append(
                0, np.cumsum(weights[weight_indices].take(words.codes))
            )
            log_odds = np.diff(running_total[words.offsets]) / WEIGHT_SCALE
            n_words = np.diff(words.offsets)
            failed = (n_words == 0) | (n_words > self.max_tokens)
            return (
                labels.take(pa.array((log_odds >= 0).astype(np.int8), mask=failed)),
                pa.array(1 / (1 + np.exp(-np.abs(log_odds))), mask=failed),
            )

        return predict
