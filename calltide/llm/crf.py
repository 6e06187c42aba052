"""A linear-chain conditional random field (CRF) that tags each token as inside or outside a span.

With two tags, the transition matrix reduces to a bias, a pairwise weight for adjacent tagged tokens
and one bias each for a text's first and last token. Each message is then a scalar odds value, and
the forward and backward passes over all tokens in a batch become prefix scans.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from calltide.llm.arrays import RaggedArray, factorize, find, slice_by_budget
from calltide.llm.texts import (
    DIGIT,
    code_points,
    classify_code_points,
    find_runs,
    make_span_hasher,
)

PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
NO_FEATURE = 0
# Prior log-odds: roughly one token in 10,000 is tagged.
_PRIOR_BIAS = -9.0
_MAX_LOG_ODDS = 40
_SCAN_TOKENS = 1 << 15


@dataclass(frozen=True)
class TokenBatch:
    """The lowercased alphanumeric tokens in a batch of texts.

    ``words`` maps each token to its row in ``features``, which holds hashes of the word and its proper
    prefixes. ``starts`` and ``ends`` are code point offsets from the start of the token's text.
    """

    words: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenBatch:
        """Tokenize whole texts."""
        chars = code_points(pc.utf8_lower(texts))
        tokens, ends = find_runs(chars, classify_code_points(chars.values) <= DIGIT)
        hash_spans = make_span_hasher(chars.values)
        word_hashes, word_ids = factorize(hash_spans(tokens.values, ends))
        representative_tokens = np.empty(len(word_hashes), np.intp)
        representative_tokens[word_ids] = np.arange(len(word_ids))
        start = tokens.values[representative_tokens, None]
        end = ends[representative_tokens, None]
        prefix_ends = start + PREFIX_LENGTHS
        prefix_hashes = np.where(
            prefix_ends < end,
            hash_spans(start, np.minimum(prefix_ends, end)),
            NO_FEATURE,
        )
        text_offsets = np.repeat(chars.bounds[:-1], tokens.sizes)
        features = np.column_stack([~word_hashes, prefix_hashes]).view(np.int64)
        return cls(
            RaggedArray(word_ids, tokens.bounds),
            tokens.values - text_offsets,
            ends - text_offsets,
            features,
        )

    def sums(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum each token's feature weights. ``features`` must be sorted; unknown features contribute 0."""
        return np.append(weights, 0)[find(features, self.features)].sum(axis=1)[
            self.words.values
        ]

    def spans(self, scores: np.ndarray, min_score: float) -> pa.Array:
        """Return each text's runs of tokens scoring at least ``min_score``, as start, end and maximum score."""
        in_span = scores >= min_score
        run_starts, run_ends = find_runs(self.words, in_span)
        max_scores = np.maximum.reduceat(
            np.where(in_span, scores, 0), run_starts.values
        )
        columns = [self.starts[run_starts.values], self.ends[run_ends - 1], max_scores]
        return pa.ListArray.from_arrays(
            run_starts.bounds,
            pa.StructArray.from_arrays(columns, ["start", "end", "score"]),
        )


@dataclass(frozen=True)
class LinearChainCRF:
    """Sorted ``features``, their ``weights``, and the ``chain`` weights: bias, pairwise, first and last token."""

    features: np.ndarray
    weights: np.ndarray
    chain: np.ndarray

    @classmethod
    def fit(
        cls, tokens: TokenBatch, tags: np.ndarray, l2: float = 0.05, n_steps: int = 30
    ) -> LinearChainCRF:
        """Maximize the L2-regularized conditional likelihood of the tokens' boolean ``tags``."""
        features, feature_ids = np.unique(tokens.features, return_inverse=True)
        words = tokens.words
        is_first = tokens.words.is_first
        is_valid_feature = features != NO_FEATURE
        is_last = np.roll(is_first, -1)
        chunks = [
            slice(words.bounds[rows.start], words.bounds[rows.stop])
            for rows in slice_by_budget(words.sizes, _SCAN_TOKENS)
        ]

        def count_features(tag_probs: np.ndarray, n_tagged_pairs: float) -> np.ndarray:
            word_counts = np.bincount(words.values, tag_probs, len(feature_ids))
            feature_counts = np.bincount(
                feature_ids.ravel(),
                np.repeat(word_counts, feature_ids.shape[1]),
                len(features),
            )
            chain_counts = [
                tag_probs.sum(),
                n_tagged_pairs,
                tag_probs[is_first].sum(),
                tag_probs[is_last].sum(),
            ]
            return np.concatenate([chain_counts, feature_counts * is_valid_feature])

        observed_counts = count_features(
            tags, np.count_nonzero(tags & np.roll(tags, 1) & ~is_first)
        )
        prior = np.append(_PRIOR_BIAS, np.zeros(len(observed_counts) - 1))

        def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            chain = params[:4]
            word_scores = params[4:][feature_ids].sum(axis=1)
            deviation = params - prior
            marginals = np.empty(len(tags))
            n_tagged_pairs = 0.0
            log_partition = 0.0
            for chunk in chunks:
                marginals[chunk], chunk_pairs, chunk_log_z = forward_backward(
                    word_scores[words.values[chunk]], is_first[chunk], chain
                )
                n_tagged_pairs = n_tagged_pairs + chunk_pairs
                log_partition = log_partition + chunk_log_z
            gradient = (
                count_features(marginals, n_tagged_pairs)
                - observed_counts
                + l2 * deviation
            )
            return (
                log_partition
                - params @ observed_counts
                + l2 / 2 * deviation @ deviation,
                gradient,
            )

        params = minimize_lbfgs(
            compute_loss, prior, 1 / np.sqrt(1 + observed_counts), n_steps
        )
        return cls(features, params[4:], params[:4])

    def marginals(self, tokens: TokenBatch) -> np.ndarray:
        """Return the marginal probability that each token is tagged, given its whole text."""
        return forward_backward(
            tokens.sums(self.features, self.weights), tokens.words.is_first, self.chain
        )[0]


def forward_backward(
    emissions: np.ndarray, is_first: np.ndarray, chain: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return token marginals, the expected count of adjacent tagged pairs, and the total log partition function."""
    bias, pair_weight, first_bias, last_bias = chain
    log_odds = (
        emissions + bias + first_bias * is_first + last_bias * np.roll(is_first, -1)
    )
    odds = np.exp(log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    ones = np.ones(len(emissions))
    transitions = np.where(is_first, 1, np.exp(min(pair_weight, _MAX_LOG_ODDS)))
    forward = _solve_recurrence(odds, odds * transitions, ones)
    backward = _solve_recurrence(
        odds[::-1], (odds * np.roll(transitions, -1))[::-1], ones
    )[::-1]
    message_product = forward * backward
    joint = forward[:-1] * transitions[1:] * backward[1:]
    n_tagged_pairs = (joint / (1 + forward[:-1] + backward[1:] + joint))[
        ~is_first[1:]
    ].sum()
    clip_correction = np.maximum(log_odds - _MAX_LOG_ODDS, 0).sum()
    return (
        message_product / (message_product + odds),
        n_tagged_pairs,
        np.log1p(forward).sum() + clip_correction,
    )


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] + b[t] x[t-1]) / (1 + c[t] x[t-1])`` with initial state 0, using a pairwise prefix scan."""
    x = a.copy()
    if len(a) > 1:
        (a1, b1, c1), (a2, b2, c2) = (
            [v[half] for v in (a, b, c)]
            for half in (slice(0, -1, 2), slice(1, None, 2))
        )
        scale = 1 / (1 + c2 * a1)
        x[1::2] = _solve_recurrence(
            (a2 + b2 * a1) * scale, (a2 * c1 + b2 * b1) * scale, (c1 + c2 * b1) * scale
        )
        x_prev = x[1:-1:2]
        x[2::2] = (a[2::2] + b[2::2] * x_prev) / (1 + c[2::2] * x_prev)
    return x


def minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    preconditioner: np.ndarray,
    n_steps: int,
) -> np.ndarray:
    """Minimize a strictly convex ``loss_fn``, which returns its value and gradient, with diagonally preconditioned L-BFGS."""
    (loss, gradient), history = loss_fn(params), deque(maxlen=6)
    gamma = 1 / max(1, np.abs(gradient * preconditioner).max())
    for _ in range(n_steps):
        step, alphas = -gradient, []
        for param_diff, grad_diff in reversed(history):
            alphas.append(param_diff @ step / (param_diff @ grad_diff))
            step -= alphas[-1] * grad_diff
        step *= gamma * preconditioner
        for param_diff, grad_diff in history:
            step += (
                alphas.pop() - grad_diff @ step / (param_diff @ grad_diff)
            ) * param_diff
        while (expected_decrease := -(gradient @ step)) > 1e-7 and (
            trial := loss_fn(params + step)
        )[0] > loss - 1e-4 * expected_decrease:
            step /= 2
        if expected_decrease <= 1e-7:
            break
        grad_diff = trial[1] - gradient
        history.append((step, grad_diff))
        params, (loss, gradient), gamma = (
            params + step,
            trial,
            step @ grad_diff / (grad_diff @ (preconditioner * grad_diff)),
        )
    return params
