"""Tests for conversation scoring. All turns are synthetic, and their irregular whitespace is intentional."""

import random
import zlib

import pytest

from calltide.config import SCORE_COLUMNS
from calltide.models.classifier import FunctionClassifier
from calltide.operators import conversations
from calltide.operators.scoring import Scorer
from calltide.session import create_local_df
from tests.support import (
    assert_close,
    expected_confidence,
    make_df,
    collect_sorted_rows,
)

TURNS_DDL = "call_id bigint, turn_no int, speaker string, utterance string"
SPEAKERS = ["member", "agent", None]
FRAGMENTS = [
    "a",
    "word",
    "co-op",
    "--",
    "x" * 15,
    " ",
    " ",
    " " * 14,
    "\t",
    "\n",
    "\xa0",
    "語",
]


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_conversation_score_matches_concatenated_text_for_any_block_size(
    spark, monkeypatch, block_size
):
    monkeypatch.setattr(conversations, "TURNS_PER_BLOCK", block_size)
    # Score by checksum so that any change to a chunk changes its score.
    checksum_classifier = FunctionClassifier(
        lambda texts: [
            ("POSITIVE", zlib.crc32(text.encode()) / 2**32) for text in texts
        ]
    )
    scorer = Scorer(checksum_classifier, width=12)
    rng = random.Random(block_size)

    turns, transcripts = [], []
    for call_id in range(300):
        fragments = rng.sample(FRAGMENTS, rng.randint(1, 8))
        call_turns = [
            (
                call_id,
                turn_no,
                rng.choice(SPEAKERS),
                "".join(rng.choices(fragments, k=rng.randint(0, 6))),
            )
            for turn_no in sorted(rng.sample(range(-3, 25), rng.randint(1, 14)))
        ]
        turns += [*call_turns, *call_turns[:2], (call_id, 25, "agent", None)]
        for scope in ("all", "member", "agent"):
            utterances = [
                utterance
                for _, _, speaker, utterance in call_turns
                if utterance and scope in ("all", speaker)
            ]
            transcripts.append((call_id, scope, len(utterances), " ".join(utterances)))
    rng.shuffle(turns)

    expected_df = scorer.with_sentiment(
        create_local_df(
            spark, transcripts, "call_id bigint, scope string, n bigint, summary string"
        )
    )
    assert_close(
        collect_sorted_rows(
            conversations.score_conversations(
                create_local_df(spark, turns, TURNS_DDL), scorer
            )
        ),
        collect_sorted_rows(
            expected_df,
            "call_id",
            "scope",
            "n",
            *SCORE_COLUMNS,
            "average_polarity",
            "trajectory"
        ),
    )


def test_sentiment_arc_assigns_phases_from_all_turns_but_aggregates_only_classified_turns(
    spark, monkeypatch, scorer
):
    monkeypatch.setattr(conversations, "TURNS_PER_BLOCK", 20)
    utterances = [
        ("system", "good"),
        ("member", "bad"),
        ("agent", None),
        ("agent", "good " * 513),
        ("agent", "good"),
    ]
    turns = [
        (call_id, 10 * index, *turn)
        for call_id in (1, 1, 2)
        for index, turn in enumerate(utterances)
    ]
    calls = make_df(spark, "calls", [{"call_id": 1}])

    arc = conversations.compute_sentiment_arc(
        create_local_df(spark, turns, TURNS_DDL), calls, scorer.classifier
    )
    polarity = 2 * expected_confidence(800) - 1
    assert_close(
        collect_sorted_rows(arc),
        [(None, "member", 1, 1, 1, -polarity), (None, "agent", 4, 1, 0, polarity)],
    )
