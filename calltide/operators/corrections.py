"""Idempotent merges of late-arriving and corrected data into the call table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from calltide.config import POLARITY_COLUMNS, SCORE_COLUMNS, TEXT_COLUMN
from calltide.functions.expressions import derive, named, quoted, struct_of
from calltide.operators.joins import LeftJoin, left_join, upsert_rows
from calltide.operators.scoring import Scorer
from calltide.operators.sequences import get_latest_records
from calltide.sources.schemas import CALL_ATTRIBUTES
from calltide.sources.validation import require_columns

# The highest version of a call takes precedence. Calls from the initial load have nulls here, which sort lowest.
UPDATE_VERSION_COLUMNS = ("updated_at", "update_id")
UPDATE_COLUMNS = ("call_id", *CALL_ATTRIBUTES, *UPDATE_VERSION_COLUMNS)

SURVEY_ANSWERS = ("fcr", "nps", "ncr")
SURVEY_COLUMNS = ("response_id", "call_id", *SURVEY_ANSWERS, "submitted_at")

# Tracking columns for each type of merge. A job adds its own to the call table and preserves the others.
UPDATE_TRACKING_COLUMNS = {
    "updated_at": "timestamp_ntz",
    "update_id": "bigint",
    "outcome": "string DEFAULT 'kept'",
}
SCORE_TRACKING_COLUMNS = {"score_outcome": "string DEFAULT 'kept'"}
SURVEY_TRACKING_COLUMNS = {
    "response_id": "bigint",
    "n_responses": "bigint DEFAULT 0",
    **{
        f"{source}_{answer}": "int"
        for source in ("own", "survey")
        for answer in SURVEY_ANSWERS
    },
}


def with_update_columns(calls: DataFrame) -> DataFrame:
    """Add the update tracking columns, with default values, to calls from the initial load."""
    return derive(
        calls,
        updated_at="CAST(NULL AS TIMESTAMP_NTZ)",
        update_id="CAST(NULL AS BIGINT)",
        outcome="'kept'",
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each call, regardless of arrival order."""
    return get_latest_records(
        require_columns(updates, UPDATE_COLUMNS).select(*UPDATE_COLUMNS),
        "call_id",
        UPDATE_VERSION_COLUMNS,
    )


def filter_newer_changes(
    changes: DataFrame,
    stored: DataFrame,
    version_columns: Sequence[str] = UPDATE_VERSION_COLUMNS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Filter ``changes``, one row per call, to those newer than the stored version.

    Adds a ``stored`` struct with the stored call's version and ``carry`` columns; it is null for new calls.
    """
    existing = stored.select(
        "call_id", *named(stored=struct_of([*version_columns, *carry]))
    )
    stored_version = ", ".join(
        f"stored.{column} AS {column}" for column in version_columns
    )
    return changes.join(existing, "call_id", "left").filter(
        f"{struct_of(version_columns)} > struct({stored_version})"
    )


def apply_updates(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert each call's latest update into the call table, recording the action in ``outcome``.

    Columns missing from the update keep their stored values, except that scores are cleared when the
    text changes so that ``fill_in_scores`` recomputes them. Survey answers still override the call's own.
    """
    preserved_columns = [
        column for column in stored.columns if column not in winners.columns
    ]
    score_columns = [
        column
        for column in preserved_columns
        if column in (*SCORE_COLUMNS, *POLARITY_COLUMNS)
    ]
    text_hash_expr = f"sha2({TEXT_COLUMN}, 256)" if score_columns else "0"
    upserts = (
        filter_newer_changes(
            winners,
            derive(stored, _digest=text_hash_expr),
            carry=[*preserved_columns, "_digest"],
        )
        .transform(
            derive,
            **{column: f"stored.{quoted(column)}" for column in preserved_columns},
        )
        .transform(
            derive,
            **{
                column: f"IF(stored._digest <=> {text_hash_expr}, {column}, NULL)"
                for column in score_columns
            },
        )
        .transform(derive, outcome="IF(outcome != 'inserted', 'updated', 'inserted')")
    )
    if "response_id" in preserved_columns:
        own_answers = {f"own_{answer}": answer for answer in SURVEY_ANSWERS}
        upserts = _apply_survey_overrides(
            derive(upserts, **own_answers, n_responses="coalesce(n_responses, 0)")
        )
    return upsert_rows(stored, upserts)


def fill_in_scores(calls: DataFrame, scorer: Scorer) -> DataFrame:
    """Run the model on unscored calls only; ``score_outcome`` marks each as new or rescored."""
    scored = scorer.renew(calls.filter("num_chunks IS NULL"))
    scored = derive(scored, score_outcome="IF(outcome = 'inserted', 'new', 'rescored')")
    return calls.filter("num_chunks IS NOT NULL").union(scored.select(*calls.columns))


def validate_surveys(surveys: DataFrame, drop_copies: bool = True) -> DataFrame:
    """Add each response's rejection ``reason``, null if valid. Deduplicate first if ``drop_copies`` is set."""
    reason_expr = """CASE WHEN call_id IS NULL THEN 'no_call_id'
                     WHEN fcr NOT IN (0, 1) THEN 'bad_fcr'
                     WHEN nps NOT BETWEEN 1 AND 10 THEN 'bad_nps'
                     WHEN ncr NOT BETWEEN 1 AND 10 THEN 'bad_ncr' END"""
    require_columns(surveys, SURVEY_COLUMNS)
    return derive(surveys.distinct() if drop_copies else surveys, reason=reason_expr)


def apply_responses(
    calls: DataFrame, responses: DataFrame, join: LeftJoin = left_join
) -> DataFrame:
    """Apply the answers from each call's latest survey response.

    ``responses`` must hold all valid, deduplicated responses for these calls. A call's original answers
    are saved in the ``own_*`` columns as a fallback for nulls in this or any later response.
    """
    latest_responses = responses.groupBy("call_id").agg(
        *named(
            latest=f"max({struct_of(['submitted_at', 'response_id', *SURVEY_ANSWERS])})",
            n_valid="count(*)",
        )
    )
    enriched = derive(
        join(calls, latest_responses, "call_id"),
        **{
            f"own_{answer}": f"IF(response_id IS NULL, {answer}, own_{answer})"
            for answer in SURVEY_ANSWERS
        },
        **{f"survey_{answer}": f"latest.{answer}" for answer in SURVEY_ANSWERS},
        response_id="latest.response_id",
        n_responses="coalesce(n_valid, 0)",
    )
    return _apply_survey_overrides(enriched).drop("latest", "n_valid")


def _apply_survey_overrides(calls: DataFrame) -> DataFrame:
    return derive(
        calls,
        **{
            answer: f"coalesce(survey_{answer}, own_{answer})"
            for answer in SURVEY_ANSWERS
        },
    )
