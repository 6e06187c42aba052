"""Match calls to known incidents by keyword, and report incident timelines and agent handling."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lower, struct

from calltide.config import TEXT_COLUMN
from calltide.functions.clock import HOUR, floor_hours, micros_between
from calltide.functions.expressions import compute_once, derive, named
from calltide.functions.rules import GOOD_RATING, valid_rating
from calltide.operators.distributions import with_call_hour
from calltide.session import collect_bounded

MAX_KEYWORDS = 500_000
ADEQUATE_RATING = 5


def with_incident_ids(calls_df: DataFrame, incidents_df: DataFrame) -> DataFrame:
    """Add ``incident_ids``: the incidents whose keywords all occur in the text (case-insensitive).

    An Aho-Corasick automaton finds all keywords in a single pass over each text, within the scan
    stage. Raises if there are more than ``MAX_KEYWORDS`` keywords.
    """
    keywords_df = incidents_df.selectExpr(
        "incident_id", "explode(keywords) AS keyword"
    ).filter("keyword != ''")
    keyword_table = collect_bounded(
        derive(keywords_df, keyword="lower(keyword)"), MAX_KEYWORDS, "incident keywords"
    )

    @arrow_udf("array<bigint>")
    def incident_ids_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        match = _build_incident_matcher(keyword_table)
        return (
            pa.array(map(match, texts.to_pylist()), pa.list_(pa.int64()))
            for texts in batches
        )

    return compute_once(
        calls_df.drop("incident_ids"),
        struct(incident_ids_udf(lower(TEXT_COLUMN)).alias("incident_ids")),
    )


def match_incidents(calls_df: DataFrame, incidents_df: DataFrame) -> DataFrame:
    """Return one row per call and matching incident, with ``incident_id`` and the call's columns."""
    return with_incident_ids(calls_df, incidents_df).selectExpr(
        "explode(incident_ids) AS incident_id", "* EXCEPT (incident_ids)"
    )


def incident_timeline(matches_df: DataFrame, incidents_df: DataFrame) -> DataFrame:
    """Count calls and newly affected members per incident and hour, with running totals."""
    member_counts_df = (
        with_call_hour(matches_df)
        .groupBy("incident_id", "member_number", "call_hour")
        .count()
    )
    first_hour = "min(call_hour) OVER (PARTITION BY incident_id, member_number)"
    running_window = "OVER (PARTITION BY incident_id ORDER BY call_hour)"
    return (
        derive(
            member_counts_df,
            is_new=f"member_number IS NOT NULL AND call_hour = {first_hour}",
        )
        .groupBy("incident_id", "call_hour")
        .agg(*named(n_calls="sum(count)", n_new_members="count_if(is_new)"))
        .join(incidents_df.select("incident_id", "began_at"), "incident_id")
        .transform(
            derive,
            total_calls=f"sum(n_calls) {running_window}",
            total_members=f"sum(n_new_members) {running_window}",
            hours_since_start=f"{micros_between(floor_hours('began_at'), 'call_hour')} div {HOUR}",
        )
        .drop("began_at")
    )


def incident_handling(scored_matches_df: DataFrame) -> DataFrame:
    """Count calls per incident and agent by member rating: good, adequate, bad or unrated."""
    nps = valid_rating("nps")
    ncr = valid_rating("ncr")
    return (
        derive(scored_matches_df, rating=f"coalesce(({nps} + {ncr}) / 2, {nps}, {ncr})")
        .groupBy("incident_id", "agent_id")
        .agg(
            *named(
                n_calls="count(*)",
                n_well=f"count_if(rating >= {GOOD_RATING})",
                n_adequate=f"count_if(rating >= {ADEQUATE_RATING} AND rating < {GOOD_RATING})",
                n_badly=f"count_if(rating < {ADEQUATE_RATING})",
                n_unrated="count_if(rating IS NULL)",
                mean_trajectory="avg(trajectory)",
            )
        )
    )


def _build_incident_matcher(
    keyword_table: pa.Table,
) -> Callable[[str | None], list[int]]:
    """Build a text-to-incident-ids matcher that checks an incident only if its longest keyword is present."""
    keywords_by_id = defaultdict(set)
    ids_by_longest_keyword = defaultdict(list)
    automaton = ahocorasick.Automaton()
    for incident_id, keyword in zip(*keyword_table.to_pydict().values()):
        keywords_by_id[incident_id].add(keyword)
        automaton.add_word(keyword, keyword)
    for incident_id, keywords in keywords_by_id.items():
        ids_by_longest_keyword[max(keywords, key=len)].append(incident_id)
    automaton.make_automaton()

    def match(text: str | None) -> list[int]:
        found = (
            {keyword for _, keyword in automaton.iter(text)}
            if text and keywords_by_id
            else set()
        )
        return sorted(
            i
            for keyword in found
            for i in ids_by_longest_keyword.get(keyword, ())
            if keywords_by_id[i] <= found
        )

    return match
