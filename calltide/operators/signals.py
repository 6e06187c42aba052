"""Operators for the caller tone signals that the contact platform emits every few seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from calltide.functions.clock import MINUTE, to_micros
from calltide.functions.expressions import derive, named
from calltide.functions.rules import POLARITY_THRESHOLD, polarity
from calltide.operators.joins import LeftJoin, prepare_lookup, left_join
from calltide.operators.scoring import Scorer, join_summaries
from calltide.operators.sequences import with_running_total

DISTRESS_CONFIDENCE = 0.9
MIN_EPISODE_SIGNALS = 3
SIGNALS_PER_BLOCK = 4096
# Types of the columns added by ``attach_signal_summary``, for call tables that store them.
SIGNAL_SUMMARY_TYPES = {
    **dict.fromkeys(["n_signals", "n_negative"], "bigint"),
    **dict.fromkeys(
        ["average_confidence", "first_confidence", "last_confidence"], "double"
    ),
}


def usable_signals(signals: DataFrame, drop_copies: bool = True) -> DataFrame:
    """Return signals with a known tone and a confidence in [0, 1], deduplicated if ``drop_copies`` is set."""
    valid_signals = signals.filter(
        "tone IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL') AND confidence BETWEEN 0 AND 1"
    )
    valid_signals = valid_signals.select("call_id", "seq_no", "tone", "confidence")
    return valid_signals.distinct() if drop_copies else valid_signals


def attach_signal_summary(
    calls: DataFrame,
    signals: DataFrame,
    join: LeftJoin = left_join,
    drop_copies: bool = True,
) -> DataFrame:
    """Add the counts and the mean, first and last confidence of each call's valid signals.

    If the signals are known to have no duplicates, disabling ``drop_copies`` saves a shuffle.
    """
    summary = (
        usable_signals(signals, drop_copies)
        .groupBy("call_id")
        .agg(
            *named(
                n_signals="count(*)",
                n_negative="count_if(tone = 'NEGATIVE')",
                average_confidence="avg(confidence)",
                first_confidence="min_by(confidence, seq_no)",
                last_confidence="max_by(confidence, seq_no)",
            )
        )
    )
    return join_summaries(
        calls,
        summary,
        {"n_signals": 0, "n_negative": 0, "average_confidence": 0.0},
        join=join,
    )


def find_tone_text_discrepancies(
    calls: DataFrame, signals: DataFrame, scorer: Scorer
) -> DataFrame:
    """Return calls whose tone and text have strong, opposite polarities.

    Texts are scored in the scan stage and never shuffled.
    """
    strong_tones = (
        usable_signals(signals)
        .groupBy("call_id")
        .agg(
            *named(
                n_signals="count(*)",
                tone_polarity=f"round(avg({polarity('tone', 'confidence')}), 9)",
            )
        )
        .filter(f"abs(tone_polarity) >= {POLARITY_THRESHOLD}D")
    )
    return (
        scorer.with_sentiment(calls)
        .select("call_id", "average_polarity")
        .join(prepare_lookup(strong_tones), "call_id")
        .filter(
            f"abs(average_polarity) >= {POLARITY_THRESHOLD}D AND tone_polarity * average_polarity < 0"
        )
        .select(
            *strong_tones.columns,
            "average_polarity",
            *named(negative_side="IF(tone_polarity < 0, 'tone', 'text')"),
        )
    )


def agent_distress_peaks(signals: DataFrame, minutes: int = 30) -> DataFrame:
    """Return, per agent and day, the peak negative signal count in a sliding window and when it occurred.

    Each signal adds 1 at its timestamp and subtracts 1 ``minutes`` later. This turns the sliding count
    into a running total, which can be partitioned by time to handle skew from the shared overflow login.
    """
    negative_signals = signals.filter(
        "agent_id IS NOT NULL AND tone = 'NEGATIVE' AND confidence BETWEEN 0 AND 1"
    )
    deltas = (
        negative_signals.select("call_id", "seq_no", "agent_id", "signal_at")
        .distinct()
        .selectExpr(
            "agent_id",
            f"stack(2, signal_at, 1, signal_at + INTERVAL {minutes} MINUTES, -1) AS (at, step)",
        )
        .groupBy("agent_id", "at")
        .agg(*named(change="sum(step)", n_signals="count_if(step = 1)"))
    )
    return (
        with_running_total(
            deltas,
            "agent_id",
            "at",
            block=f"{to_micros('at')} div {5 * MINUTE}",
            amount="change",
        )
        .filter("n_signals > 0")
        .groupBy("agent_id", *named(signal_date="CAST(at AS DATE)"))
        .agg(
            *named(
                n_negative="sum(n_signals)",
                peak_load="max(running_total)",
                peak_at="min(struct(-running_total, at)).at",
            )
        )
    )


def filter_distressed_signals(
    signals: DataFrame, min_confidence: float = DISTRESS_CONFIDENCE
) -> DataFrame:
    """Return high-confidence negative signals from a batch or streaming DataFrame, without deduplicating."""
    distressed = signals.filter(
        f"tone = 'NEGATIVE' AND confidence BETWEEN {min_confidence}D AND 1"
    )
    return distressed.select("call_id", "seq_no", "confidence", "signal_at")


def distress_episodes(
    distressed: DataFrame, min_signals: int = MIN_EPISODE_SIGNALS
) -> DataFrame:
    """Find runs of at least ``min_signals`` distressed signals with consecutive sequence numbers.

    ``alert_at`` is the time of the signal at which the run reached ``min_signals``. Runs are first found
    within blocks of sequence numbers; only those that touch a block boundary are merged per call.
    """
    signal_window = "OVER (PARTITION BY call_id, block ORDER BY seq_no)"
    runs = (
        derive(distressed.distinct(), block=f"floor(seq_no / {SIGNALS_PER_BLOCK})")
        .transform(
            derive,
            opening=f"IF(seq_no - 1L = lag(seq_no) {signal_window}, NULL, seq_no)",
        )
        .transform(derive, run_start=f"max(opening) {signal_window}")
        .groupBy("call_id", "block", "run_start")
        .agg(
            *named(
                run_end="max(seq_no) + 1L",
                confidence="sum(confidence)",
                head=f"collect_list(struct(seq_no, signal_at)) FILTER (WHERE seq_no - run_start < {min_signals})",
            )
        )
    )
    touches_boundary = (
        f"run_start % {SIGNALS_PER_BLOCK} = 0 OR run_end % {SIGNALS_PER_BLOCK} = 0"
    )
    run_window = "OVER (PARTITION BY call_id, block ORDER BY run_start)"
    alert_signal_expr = (
        f"filter(head, signal -> signal.seq_no = first_seq_no + {min_signals - 1}L)"
    )
    return (
        derive(runs, block=f"IF({touches_boundary}, NULL, block)")
        .transform(
            derive,
            opening=f"IF(run_start = lag(run_end) {run_window}, NULL, run_start)",
        )
        .transform(derive, first_seq_no=f"max(opening) {run_window}")
        .groupBy("call_id", "block", "first_seq_no")
        .agg(
            *named(
                n_signals="sum(run_end - run_start)",
                alert_at=f"max(get({alert_signal_expr}, 0).signal_at)",
                mean_confidence="sum(confidence) / sum(run_end - run_start)",
            )
        )
        .filter(f"n_signals >= {min_signals}")
        .drop("block")
    )
