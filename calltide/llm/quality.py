"""Text quality classifier using gradient-boosted trees on document-level statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from calltide.llm.arrays import RaggedArray, is_run_start, splitmix64
from calltide.llm.boosting import BoostedTrees, BoostingTrainer
from calltide.llm.samples import compute_class_weights, draw_labelled_sample
from calltide.llm.texts import (
    DIGIT,
    LOWER,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    UPPER,
    annotate,
    code_points,
    classify_code_points,
    find_runs,
    make_span_hasher,
)

THRESHOLD = 0.7


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute length, character class, word shape and repetition features. Ratios with a zero denominator are 0."""
    chars = code_points(texts)
    char_classes = classify_code_points(chars.values)
    hash_spans = make_span_hasher(chars.values)
    words, word_ends = find_runs(chars, char_classes != SPACE)
    lines, line_ends = find_runs(chars, chars.values != ord("\n"))
    word_lengths = word_ends - words.values
    word_hashes = hash_spans(words.values, word_ends)
    prev_word_hashes = np.where(words.is_first, 0, np.roll(word_hashes, 1))
    bigram_hashes = splitmix64(prev_word_hashes) + word_hashes
    trigram_hashes = (
        splitmix64(np.where(words.is_first, 0, np.roll(bigram_hashes, 1))) + word_hashes
    )

    n_classes = SYMBOL + 1
    class_counts = np.bincount(
        chars.owners * n_classes + char_classes, minlength=len(chars) * n_classes
    ).reshape(-1, n_classes)
    class_ratios = class_counts.T / np.maximum(chars.sizes, 1)
    word_counts = _count_item_frequencies(words, word_hashes)
    word_probs = word_counts.values / words.sizes[word_counts.owners]

    def mean(items: RaggedArray, values: np.ndarray) -> np.ndarray:
        return items.reduce(values) / np.maximum(items.sizes, 1)

    def duplicate_ratio(items: RaggedArray, counts: RaggedArray) -> np.ndarray:
        return (items.sizes - counts.sizes) / np.maximum(items.sizes, 1)

    return {
        "n_chars": chars.sizes,
        "n_words": words.sizes,
        "words_per_line": words.sizes / np.maximum(lines.sizes, 1),
        "lower_case": class_ratios[LOWER],
        "upper_case": class_ratios[UPPER],
        "digits": class_ratios[DIGIT],
        "spaces": class_ratios[SPACE],
        "punctuation": class_ratios[PUNCTUATION],
        "symbols": class_ratios[SYMBOL],
        "signs": class_ratios[PUNCTUATION] + class_ratios[SYMBOL],
        "mean_word_length": mean(words, word_lengths),
        "longest_word": words.reduce(word_lengths, np.maximum),
        "short_words": mean(words, word_lengths <= 3),
        "capitalized_words": mean(words, char_classes[words.values] == UPPER),
        "words_ending_in_letter": mean(words, char_classes[word_ends - 1] <= UPPER),
        "lines_ending_in_punctuation": mean(
            lines, char_classes[line_ends - 1] == PUNCTUATION
        ),
        "stuttered_words": mean(words, word_hashes == prev_word_hashes),
        "top_word": word_counts.reduce(word_counts.values - 1, np.maximum)
        / np.maximum(words.sizes, 1),
        "word_entropy": word_counts.reduce(-word_probs * np.log2(word_probs)),
        "repeated_words": duplicate_ratio(words, word_counts),
        "repeated_pairs": duplicate_ratio(
            words, _count_item_frequencies(words, bigram_hashes)
        ),
        "repeated_triples": duplicate_ratio(
            words, _count_item_frequencies(words, trigram_hashes)
        ),
        "repeated_lines": duplicate_ratio(
            lines, _count_item_frequencies(lines, hash_spans(lines.values, line_ends))
        ),
    }


@dataclass(frozen=True)
class QualityClassifier:
    """Boosted trees on the features from ``compute_text_statistics``. Scores depend only on the text."""

    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        column: str = "quality",
        rows_per_class: int = 20_000,
        boosting: BoostingTrainer = BoostingTrainer(),
    ) -> QualityClassifier:
        """Train on the binary ``column`` of ``labels``, using at most ``rows_per_class`` documents per class.

        Features are computed on the executors, so the texts are never collected to the driver. See
        ``draw_labelled_sample`` for how invalid labels are handled. With no valid labels, every text scores 0.5.
        """

        def extract_features(texts: pa.Array) -> list:
            return [pa.array(list(_build_feature_matrix(texts)))]

        sample = draw_labelled_sample(docs, labels, column, rows_per_class)
        train_table = (
            annotate(sample.rows, extract_features, "statistics array<double>")
            .drop("text")
            .toArrow()
        )
        n_features = len(compute_text_statistics(pa.array([""])))
        features = RaggedArray.of(
            train_table["statistics"].combine_chunks()
        ).values.reshape(-1, n_features)
        targets = train_table["label"].to_numpy()
        order = np.lexsort([targets, *features.T])
        return cls(
            boosting.fit(
                features[order],
                targets[order],
                compute_class_weights(targets[order], sample.positive_share),
            )
        )

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

        All rows are preserved and identical texts get the same score. Null text is scored as an empty
        string, whose features are all 0.
        """

        def predict(texts: pa.Array) -> list:
            scores = self.trees.probabilities(_build_feature_matrix(texts))
            return [scores, (scores >= threshold).astype(np.int32)]

        return annotate(docs, predict, "score double, predicted int")


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))


def _count_item_frequencies(items: RaggedArray, hashes: np.ndarray) -> RaggedArray:
    """Count the occurrences of each distinct item within each row."""
    keys = np.sort(items.owners.astype(np.uint64) << 44 | hashes >> 20)
    starts = np.flatnonzero(is_run_start(keys))
    return RaggedArray(
        np.diff(starts, append=len(keys)), np.searchsorted(starts, items.bounds)
    )
