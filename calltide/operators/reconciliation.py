"""Find duplicate and missing calls in the call table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from calltide.config import TEXT_COLUMN
from calltide.functions.expressions import derive, named, struct_of
from calltide.functions.rules import valid_rating
from calltide.operators.corrections import UPDATE_VERSION_COLUMNS
from calltide.operators.joins import lookup_join
from calltide.session import materialize
from calltide.sources.schemas import DEDUP_KEYS


def find_duplicate_calls(calls: DataFrame) -> DataFrame:
    """Return calls that share their member, agent, non-null timestamp and text with another call.

    The first call loaded in each group is marked as the one to keep. Texts are compared by SHA-256
    hash to avoid shuffling them.
    """
    dedup_keys = ["member_number", "agent_id", "datetime_stamp", "digest"]
    hashed = derive(
        calls.filter("datetime_stamp IS NOT NULL"),
        digest=f"unhex(sha2({TEXT_COLUMN}, 256))",
    )
    candidates = materialize(hashed.select("call_id", "loaded_at", *dedup_keys))
    aggregates = named(
        kept_call_id="min(struct(loaded_at, call_id)).call_id", n_logged="count(*)"
    )
    return lookup_join(
        candidates,
        candidates.groupBy(*dedup_keys).agg(*aggregates).filter("n_logged > 1"),
        dedup_keys,
    ).selectExpr(
        "call_id",
        "kept_call_id",
        "n_logged",
        "call_id != kept_call_id AS is_extra",
        "member_number",
        "datetime_stamp",
        "loaded_at",
    )


def find_missing_transcripts(
    calls: DataFrame,
    updates: DataFrame,
    turns: DataFrame,
    signals: DataFrame,
    surveys: DataFrame,
) -> DataFrame:
    """Summarise the turns, signals and surveys of each call that is missing or has blank text after corrections."""

    def normalize_feed(
        feed: str, df: DataFrame, negative: str = "false", nps: str = "int(NULL)"
    ) -> DataFrame:
        derived_columns = named(feed=f"'{feed}'", is_negative=negative, nps=nps)
        return df.select(
            "call_id", DEDUP_KEYS[feed][-1], "received_at", *derived_columns
        ).filter("call_id IS NOT NULL")

    feeds = [
        normalize_feed("call_turns", turns),
        normalize_feed(
            "sentiment_signals",
            signals,
            negative="tone = 'NEGATIVE' AND confidence BETWEEN 0 AND 1",
        ),
        normalize_feed("surveys", surveys, nps=valid_rating("nps")),
    ]
    aggregates = {
        "n_turns": "count_if(feed = 'call_turns')",
        "n_signals": "count_if(feed = 'sentiment_signals')",
        "n_responses": "count_if(feed = 'surveys')",
        "n_negative_signals": "count_if(is_negative)",
        "lowest_nps": "min(nps)",
        "first_seen_at": "min(received_at)",
    }
    feed_summary = (
        reduce(DataFrame.union, feeds)
        .distinct()
        .groupBy("call_id")
        .agg(*named(**aggregates))
    )
    versions = derive(
        calls.unionByName(updates, allowMissingColumns=True),
        has_text=rf"{TEXT_COLUMN} RLIKE r'\S'",
    )
    latest_versions = versions.groupBy("call_id").agg(
        *named(latest=f"max({struct_of([*UPDATE_VERSION_COLUMNS, 'has_text'])})")
    )
    return (
        feed_summary.join(latest_versions, "call_id", "left")
        .filter("latest.has_text IS NOT TRUE")
        .select(
            "call_id",
            *named(reason="IF(latest IS NULL, 'no_call', 'no_text')"),
            *aggregates,
        )
    )
