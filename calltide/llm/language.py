"""Language identification by prediction by partial matching (PPM).

Each text is assigned the language whose byte-level model compresses it best. The models use escape
method C with exclusions (Moffat, "Implementing the PPM Data Compression Scheme", 1990) and are frozen
after training, so each text's code length is independent of all other texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from calltide.llm.arrays import RaggedArray, factorize, find
from calltide.llm.samples import downsample_by_bytes
from calltide.llm.texts import annotate, blocks, text_of, utf8_bytes
from calltide.session import collect_bounded, materialize

UNDETERMINED = "und"
MAX_NGRAMS = 20_000_000
_BLOCK_BYTES = 1 << 21
# Left padding for every text; this byte never occurs in valid UTF-8.
_PAD = 0xFF


@dataclass(frozen=True)
class ContextLevel:
    """Code lengths in bits for all contexts of one length: per observed next byte, and per escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """One language's PPM contexts, shortest first. An n-gram is a context plus the next byte, packed big-endian."""

    depths: list[ContextLevel]

    @classmethod
    def from_counts(
        cls, ngrams: np.ndarray, ngram_counts: np.ndarray, order: int
    ) -> ContextTree:
        """Build a frozen tree from the highest-order n-gram counts, deriving the lower-order counts from them.

        Every byte observed in a context is also observed in its parent. Excluding those bytes after an
        escape rescales the parent's probabilities by a constant, which is included in the escape cost.
        """
        levels = []
        parent_grams = np.zeros(1, np.int64)
        parent_probs = np.full(1, 1 / 256)
        for depth in range(order + 1):
            grams, gram_idx = np.unique(
                ngrams & _byte_mask(depth + 1), return_inverse=True
            )
            counts = np.bincount(gram_idx, ngram_counts)
            contexts, context_idx, n_symbols = np.unique(
                grams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, counts) + n_symbols
            probs = counts / totals[context_idx]
            excluded = np.bincount(
                context_idx, parent_probs[find(parent_grams, grams & _byte_mask(depth))]
            )
            levels.append(
                ContextLevel(
                    grams,
                    -np.log2(probs),
                    contexts,
                    -np.log2(n_symbols / totals / (1 - excluded)),
                )
            )
            parent_grams, parent_probs = grams, probs
        return cls(levels)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the exact code length of each n-gram's last byte given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.depths, 1))):
            suffixes = ngrams[pending] & _byte_mask(length)
            gram_idx = find(level.grams, suffixes)
            bits[pending[gram_idx >= 0]] += level.gram_bits[gram_idx[gram_idx >= 0]]
            pending = pending[gram_idx < 0]
            context_idx = find(level.contexts, suffixes[gram_idx < 0] >> 8)
            bits[pending[context_idx >= 0]] += level.escape_bits[
                context_idx[context_idx >= 0]
            ]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one context tree per language and contexts of up to ``order`` bytes."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 3, bytes_per_language: int = 1 << 29
    ) -> LanguageIdentifier:
        """Train one model per ``lang`` by counting the byte n-grams of whole texts.

        A language with more than ``bytes_per_language`` of text is downsampled by document to about
        that size. Rows with a null language or no text are ignored, and duplicate rows are counted
        each time. Raises an error if there are more than ``MAX_NGRAMS`` distinct n-grams.
        """
        if not 0 <= order <= 6:
            raise ValueError("order must be from 0 to 6")

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lang in batch["label"].unique():
                    texts = batch["text"].filter(pc.equal(batch["label"], lang))
                    for rows in blocks(texts, 2 * _BLOCK_BYTES):
                        ngrams, counts = np.unique(
                            _extract_ngrams(texts[rows], order).values,
                            return_counts=True,
                        )
                        yield pa.record_batch(
                            {
                                "lang": pa.repeat(lang, len(ngrams)),
                                "gram": ngrams,
                                "n": counts,
                            }
                        )

        labelled = docs.filter("lang IS NOT NULL").select(
            text_of().alias("text"), expr("string(lang) AS label")
        )
        counts = downsample_by_bytes(labelled, bytes_per_language).mapInArrow(
            count_ngrams, "lang string, gram long, n long"
        )
        counts = materialize(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
        counts = collect_bounded(
            counts, MAX_NGRAMS, "byte grams; lower order or bytes_per_language"
        )
        trees = {}
        for lang in sorted(counts["lang"].unique().to_pylist()):
            lang_counts = counts.filter(pc.field("lang") == lang)
            trees[lang] = ContextTree.from_counts(
                lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
            )
        return cls(trees, order)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its posterior probability ``score`` and the text's ``code_bits`` under that model.

        Ties are broken by language name in code point order. Null texts and texts without letters get
        ``und``, score 0 and null bits, as does every text if the model is empty. No rows are dropped.
        """
        return annotate(
            docs,
            self._identify,
            "lang_pred string, score double, code_bits double",
            _BLOCK_BYTES,
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits for each language (row) and text (column)."""
        ngrams = _extract_ngrams(texts, self.order)
        distinct, inverse = factorize(ngrams.values)
        return np.array(
            [
                ngrams.reduce(tree.bits(distinct)[inverse])
                for tree in self.trees.values()
            ]
        )

    def _identify(self, texts: pa.Array) -> list:
        if not self.trees:
            return [
                pa.repeat(UNDETERMINED, len(texts)),
                np.zeros(len(texts)),
                pa.nulls(len(texts), pa.float64()),
            ]
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        return [
            pc.if_else(
                has_letter,
                pa.array(list(self.trees)).take(bits.argmin(axis=0)),
                UNDETERMINED,
            ),
            pc.if_else(has_letter, 1 / np.exp2(min_bits - bits).sum(axis=0), 0.0),
            pc.if_else(has_letter, min_bits, None),
        ]


def _byte_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _extract_ngrams(texts: pa.Array, order: int) -> RaggedArray:
    """Return one n-gram per byte of each text: the byte packed with the ``order`` preceding bytes."""
    data = utf8_bytes(texts)
    padded = np.concatenate([np.zeros(8, np.uint8), data.values])
    ngrams = np.ndarray(
        len(data.values), ">i8", padded, offset=1, strides=(1,)
    ) & _byte_mask(order + 1)
    for position in range(order):
        padding = int.from_bytes(bytes([_PAD] * (order - position))) << 8 * (
            position + 1
        )
        ngrams[data.bounds[:-1][data.sizes > position] + position] |= padding
    return RaggedArray(ngrams, data.bounds)
