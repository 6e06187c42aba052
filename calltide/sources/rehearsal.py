"""Synthetic calls for load tests and incident drills, modelled on a real call table.

Every random value is a hash of the seed and the generated call's ID, so the output is deterministic.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, format_string, lit, struct, xxhash64

from calltide.config import SEED
from calltide.functions.expressions import derive
from calltide.sources.schemas import CALL_COLUMNS

# Daily volume as (start hour, end hour, percent of calls): morning and lunch peaks, then a steady decline.
DAILY_VOLUME_PROFILE = (
    (8, 9, 5),
    (9, 10.5, 40),
    (10.5, 12, 7),
    (12, 13, 20),
    *((hour, hour + 1, 20 - hour) for hour in range(13, 20)),
)


class HandlingTier(NamedTuple):
    """Agent count, outcomes and dialogue for one level of call-handling quality in a drill."""

    n_agents: int
    lowest_rating: int
    highest_rating: int
    fcr: int
    answers: tuple[str, ...]
    endings: tuple[str, ...]


HANDLING_TIERS = (
    HandlingTier(
        n_agents=4,
        lowest_rating=9,
        highest_rating=10,
        fcr=1,
        answers=(
            "That was their error, and I have fixed it.",
            "You are covered.",
            "I have put it right for you.",
        ),
        endings=(
            "I am so relieved, thank you.",
            "That is wonderful news.",
            "Thanks, you were a great help.",
        ),
    ),
    HandlingTier(
        n_agents=6,
        lowest_rating=5,
        highest_rating=8,
        fcr=0,
        answers=(
            "It should be covered; I will ask.",
            "Somebody will ring you back.",
            "It may be a mistake.",
        ),
        endings=(
            "Okay, but I am still worried.",
            "I suppose I will wait.",
            "I hope so, but I am unsure.",
        ),
    ),
    HandlingTier(
        n_agents=3,
        lowest_rating=1,
        highest_rating=4,
        fcr=0,
        answers=(
            "There is nothing I can do.",
            "You will have to ask them.",
            "That is not our problem.",
        ),
        endings=(
            "This is awful, I am angry and upset.",
            "That is unacceptable.",
            "I am furious and will complain.",
        ),
    ),
)
DEFAULT_DRILL_CALLS = 90

_MAX_ID = 2**63 - 1
_DISTRESS_PHRASES = (
    "I am scared and upset.",
    "I am so stressed.",
    "I am terribly worried.",
    "I am really frustrated.",
)
_COMPLAINTS = (
    "I was refused and nobody warned me.",
    "They say I have to pay.",
    "I was told that I am not covered.",
)


def generate_calls(
    templates_df: DataFrame, day: datetime.date, copies: int = 1, seed: int = SEED
) -> DataFrame:
    """Generate one day of normal traffic, with ``copies`` calls per template.

    Each call keeps its template's agent, theme, transcript and ratings, preserving their joint
    distribution. It gets a new ID, a synthetic member number and a time sampled from ``DAILY_VOLUME_PROFILE``.
    The transcripts are not anonymized, so the output is as confidential as the templates.
    """
    cumulative_percents = accumulate(percent for _, _, percent in DAILY_VOLUME_PROFILE)
    second_of_day_cases = " ".join(
        f"WHEN {_random_int_expr(seed, 'period', 100)} < {threshold}"
        f" THEN {int(start * 3600)} + {_random_int_expr(seed, 'second', int((end - start) * 3600))}"
        for (start, end, _), threshold in zip(DAILY_VOLUME_PROFILE, cumulative_percents)
    )
    return derive(
        _with_synthetic_ids(templates_df, copies, seed),
        datetime_stamp=f"TIMESTAMP_NTZ '{day}' + CASE {second_of_day_cases} END * INTERVAL 1 SECOND",
    ).select(*CALL_COLUMNS)


def generate_incident(
    calls_df: DataFrame,
    agents_df: DataFrame,
    keywords: Sequence[str],
    app_tag: str,
    start: datetime.datetime,
    hours: int = 4,
    n: int = DEFAULT_DRILL_CALLS,
    seed: int = SEED,
) -> DataFrame:
    """Generate a burst of exactly ``n`` synthetic distressed calls that mention all ``keywords``.

    Calls are assigned round-robin to the ``HANDLING_TIERS``, then to the agents within each tier.
    Their theme is the most frequent one for ``app_tag`` in ``calls_df``.
    """
    n_tiers = len(HANDLING_TIERS)
    n_agents = sum(tier.n_agents for tier in HANDLING_TIERS)
    agent_ids = [
        row.agent_id
        for row in agents_df.orderBy(xxhash64(lit(seed), "agent_id")).take(n_agents)
    ]
    if len(agent_ids) < n_agents:
        raise ValueError(f"A drill needs {n_agents} agents, not {len(agent_ids)}")

    def random_choice(salt: str, phrases: Sequence[str]) -> Column:
        return lit(list(phrases))[expr(_random_int_expr(seed, salt, len(phrases)))]

    def build_tier_struct(tier: HandlingTier, tier_agent_ids: list[int]) -> Column:
        n_ratings = tier.highest_rating - tier.lowest_rating + 1
        closing_phrases = [
            random_choice("answer", tier.answers),
            random_choice("ending", tier.endings),
        ]
        agent_index = expr(f"int(id div {n_tiers} % {tier.n_agents})")
        return struct(
            lit(tier_agent_ids).cast("array<bigint>")[agent_index].alias("agent_id"),
            format_string(
                "Member: %s %s It is about %s.\nAgent: %s\nMember: %s",
                *opening_phrases,
                *closing_phrases,
            ).alias("summary"),
            lit(tier.fcr).alias("fcr"),
            *(
                expr(
                    f"{tier.lowest_rating} + {_random_int_expr(seed, name, n_ratings)} AS {name}"
                )
                for name in ("nps", "ncr")
            ),
        )

    opening_phrases = [
        random_choice("feeling", _DISTRESS_PHRASES),
        random_choice("complaint", _COMPLAINTS),
        lit(", ".join(keywords)),
    ]
    end_offsets = accumulate(tier.n_agents for tier in HANDLING_TIERS)
    tier_structs = [
        build_tier_struct(tier, agent_ids[end - tier.n_agents : end])
        for tier, end in zip(HANDLING_TIERS, end_offsets)
    ]
    theme = (
        calls_df.filter(col("app_tag") == app_tag)
        .selectExpr("mode(theme, true)")
        .first()[0]
    )
    return (
        derive(calls_df.sparkSession.range(n), call_id=f"{-_MAX_ID} + id")
        .withColumns({"theme": lit(theme).cast("string"), "app_tag": lit(app_tag)})
        .withColumn("tier", array(*tier_structs)[expr(f"int(id % {n_tiers})")])
        .select("*", "tier.*")
        .transform(
            derive,
            member_number=f"format_string('%08d', {_random_int_expr(seed, 'member', 10**8)})",
            datetime_stamp=f"TIMESTAMP_NTZ '{start}' + {_random_int_expr(seed, 'second', hours * 3600)} * INTERVAL 1 SECOND",
        )
        .select(*CALL_COLUMNS)
    )


def _with_synthetic_ids(calls_df: DataFrame, copies: int, seed: int) -> DataFrame:
    """Replicate calls with synthetic member numbers and call IDs. The IDs are negative to avoid colliding with real ones."""
    return (
        calls_df.selectExpr("*", f"explode(sequence(0, {copies - 1})) AS copy_no")
        .transform(
            derive,
            call_id=f"-1 - (pmod(call_id, {_MAX_ID // copies}) * {copies} + copy_no)",
        )
        .transform(
            derive,
            member_number=f"format_string('%08d', {_random_int_expr(seed, 'member', 10**8)})",
        )
    )


def _random_int_expr(seed: int, salt: str, below: int | str) -> str:
    return f"CAST(pmod(xxhash64({seed}, '{salt}', call_id), {below}) AS INT)"
