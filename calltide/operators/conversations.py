"""Score and assemble conversations from call turns, which may arrive duplicated and out of order."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from calltide.config import SCORE_COLUMNS
from calltide.functions.expressions import derive, named
from calltide.functions.rules import polarity
from calltide.models.classifier import Classifier
from calltide.operators.joins import prepare_lookup, lookup_join
from calltide.operators.long_texts import predict_passages
from calltide.operators.scoring import Scorer, classify_chunks, summarize_chunks
from calltide.operators.sequences import with_running_total
from calltide.session import materialize

TURNS_PER_BLOCK = 16384

_SCOPE_KEYS = ["call_id", "speaker_scope"]
_SCOPE_SCORE_COLUMNS = ("n_turns", *SCORE_COLUMNS, "average_polarity", "trajectory")


def score_conversations(turns: DataFrame, scorer: Scorer) -> DataFrame:
    """Score each call's concatenated utterances for three speaker scopes: all, member and agent.

    Nearly all calls have turn numbers that fit in one block and are aggregated into a single row.
    Longer calls are never collected into one row; their blocks remain separate passages.
    """
    long_call_ids = turns.filter(
        f"turn_no NOT BETWEEN 0 AND {TURNS_PER_BLOCK - 1}"
    ).select("call_id")
    if long_call_ids.isEmpty():
        return _score_single_block_calls(turns, scorer)
    long_call_ids = prepare_lookup(long_call_ids.distinct())
    short_call_turns, long_call_turns = (
        turns.join(long_call_ids, "call_id", how) for how in ("left_anti", "left_semi")
    )
    return _score_single_block_calls(short_call_turns, scorer).union(
        _score_multi_block_calls(long_call_turns, scorer)
    )


def compute_sentiment_arc(
    turns: DataFrame, calls: DataFrame, classifier: Classifier, n_phases: int = 5
) -> DataFrame:
    """Return mean member and agent polarity per theme for each of ``n_phases`` equal parts of a call.

    Utterances are classified in the scan stage, so only their labels and scores are shuffled.
    """
    classified = materialize(
        classify_chunks(turns, {"predictions": classifier}, "utterance", width=None)
        .selectExpr("call_id", "turn_no", "speaker", "inline_outer(predictions)")
        .groupBy("call_id", "turn_no", "speaker", "label", "failed")
        .agg(*named(score="min(score)"))
    )
    return (
        with_running_total(
            classified, "call_id", "turn_no", block=f"turn_no div {TURNS_PER_BLOCK}"
        )
        .filter("speaker IN ('agent', 'member') AND NOT failed")
        .transform(
            derive, phase=f"CAST({n_phases} * (running_total - 1) div total AS INT)"
        )
        .transform(derive, polarity=polarity("label", "score"))
        .groupBy("call_id", "speaker", "phase")
        .agg(
            *named(
                n="count(*)",
                negative="count_if(label = 'NEGATIVE')",
                polarity="sum(polarity)",
            )
        )
        .join(calls.select("call_id", "theme"), "call_id")
        .groupBy("theme", "speaker", "phase")
        .agg(
            *named(
                n_turns="sum(n)",
                n_negative="sum(negative)",
                mean_polarity="round(sum(polarity) / sum(n), 9)",
            )
        )
    )


def assemble_transcripts(turns: DataFrame) -> DataFrame:
    """Return one row per call with its transcript in turn order and the number of missing turns.

    A transcript is a single value, so it must fit in one row. Turns are deduplicated, then sorted
    and concatenated per block in parallel; the final aggregation only concatenates the blocks.
    """
    line_expr = "CASE WHEN utterance != '' THEN concat(coalesce(speaker, 'unknown'), ': ', utterance) END"

    def ordered_concat_expr(order_column: str, text_column: str) -> str:
        return f"array_join(sort_array(collect_list(struct({order_column}, {text_column}))).{text_column}, '\\n')"

    return (
        turns.select("call_id", "turn_no", "spoken_at", *named(line=line_expr))
        .distinct()
        .groupBy("call_id", *named(block=f"turn_no div {TURNS_PER_BLOCK}"))
        .agg(
            *named(
                passage=f"nullif({ordered_concat_expr('turn_no', 'line')}, '')",
                turns="count(*)",
                first_no="min(turn_no)",
                last_no="max(turn_no)",
                first_at="min(spoken_at)",
                last_at="max(spoken_at)",
            )
        )
        .groupBy("call_id")
        .agg(
            *named(
                transcript=ordered_concat_expr("block", "passage"),
                n_turns="sum(turns)",
                n_missing="1L + max(last_no) - min(first_no) - sum(turns)",
                started_at="min(first_at)",
                ended_at="max(last_at)",
            )
        )
    )


def _build_passages(turns: DataFrame) -> DataFrame:
    """Return the concatenated utterances as ``text``, and their count, per call, speaker scope and block."""
    sorted_turns_expr = "sort_array(collect_set(struct(turn_no, speaker, utterance)) FILTER (WHERE utterance != ''))"
    return (
        turns.groupBy("call_id", *named(passage_no=f"turn_no div {TURNS_PER_BLOCK}"))
        .agg(*named(turns=sorted_turns_expr))
        .selectExpr("*", "explode(array('all', 'member', 'agent')) AS speaker_scope")
        .transform(
            derive,
            said="filter(turns, turn -> speaker_scope IN ('all', turn.speaker)).utterance",
        )
        .selectExpr(
            *_SCOPE_KEYS,
            "passage_no",
            "CAST(size(said) AS BIGINT) AS n_turns",
            "array_join(said, ' ') AS text",
        )
    )


def _score_single_block_calls(turns: DataFrame, scorer: Scorer) -> DataFrame:
    return (
        replace(scorer, text_column="text")
        .with_sentiment(_build_passages(turns))
        .select(*_SCOPE_KEYS, *_SCOPE_SCORE_COLUMNS)
    )


def _score_multi_block_calls(turns: DataFrame, scorer: Scorer) -> DataFrame:
    passages = materialize(_build_passages(turns))
    scope_stats = passages.groupBy(*_SCOPE_KEYS).agg(
        *named(
            n_turns="sum(n_turns)",
            first_no="min(passage_no) FILTER (WHERE n_turns > 0)",
        )
    )
    non_empty_passages = lookup_join(
        passages.filter("n_turns > 0"), scope_stats.drop("n_turns"), _SCOPE_KEYS
    ).selectExpr(
        *_SCOPE_KEYS,
        "passage_no",
        "IF(passage_no = first_no, text, concat(' ', text)) AS text",
    )
    scores = summarize_chunks(
        predict_passages(non_empty_passages, _SCOPE_KEYS, scorer), _SCOPE_KEYS
    )
    return (
        scope_stats.join(scores, _SCOPE_KEYS, "left")
        .fillna(0, ["average_score", "num_chunks"])
        .select(*_SCOPE_KEYS, *_SCOPE_SCORE_COLUMNS)
    )
