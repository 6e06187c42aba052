"""Discover unlabelled issues by clustering negative calls on distinctive phrases.

A phrase is distinctive if it is surging (far more frequent in one day's negative calls than in
those of other days) or recurring (far more frequent in negative calls than in the rest). A recurring
phrase must also be concentrated in one topic, which excludes generic complaint language.
Each call is assigned to its strongest phrase, with surging phrases ranked first, and clusters whose
phrases co-occur are merged. This needs neither pairwise call comparisons nor a preset cluster count.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode

from calltide.config import TEXT_COLUMN
from calltide.functions.clock import CALL_DATE
from calltide.functions.expressions import derive, named
from calltide.functions.rules import IS_NEGATIVE
from calltide.functions.words import extract_phrases
from calltide.operators.components import components_by_min_node
from calltide.operators.joins import prepare_lookup, join_null_safe
from calltide.operators.phrases import count_phrases
from calltide.operators.scoring import Scorer
from calltide.session import materialize, materialize_with_count

# Fallback issue for calls that have no distinctive phrase or whose cluster is too small.
OTHER_ISSUE = "(other)"
# Treated as stop words, since speaker labels carry no information about a transcript's subject.
SPEAKER_LABELS = ("agent", "member")


def discover_issues(
    calls_df: DataFrame,
    scorer: Scorer,
    min_lift: float = 3.0,
    min_calls: int = 5,
    n_phrases: int = 8,
    n_samples: int = 3,
) -> DataFrame:
    """Return one row per issue with its ``kind``, size, peak date, top phrases and most negative calls.

    Every negative call is counted in exactly one row. Rows are sorted by kind (surging first),
    then by descending size.
    """
    negative_df, n_negative = materialize_with_count(
        scorer.with_sentiment(calls_df)
        .filter(IS_NEGATIVE)
        .select(
            "call_id",
            "app_tag",
            "average_polarity",
            TEXT_COLUMN,
            *named(call_date=CALL_DATE),
        )
    )
    distinctive_df = prepare_lookup(
        _find_distinctive_phrases(calls_df, negative_df, n_negative, min_lift)
    )
    assignments_df = prepare_lookup(
        _assign_issues(negative_df, distinctive_df, min_calls)
    )
    issue_sizes_df = prepare_lookup(
        assignments_df.groupBy("issue").agg(*named(size="count(*)"))
    )
    labelled_df = negative_df.join(assignments_df, "call_id", "left").fillna(
        {"issue": OTHER_ISSUE, "kind": "other"}
    )

    # Score by recall * precision: a representative phrase occurs in most of the issue's calls and few others.
    phrase_scores_df = derive(
        count_phrases(labelled_df, "issue")
        .join(distinctive_df.select("phrase", "n_anywhere"), "phrase")
        .join(issue_sizes_df, "issue"),
        fit="n_calls / size * n_calls / n_anywhere",
    )
    # Keep each phrase for one issue only: the issue named after it, or else the one where it scores highest.
    best_issue = (
        "(max(struct(phrase = issue, fit, issue)) OVER (PARTITION BY phrase)).issue"
    )
    phrase_scores_df = derive(phrase_scores_df, owner=best_issue).filter(
        "issue = owner"
    )
    summary_df = labelled_df.groupBy("issue", "kind").agg(
        *named(
            n_calls="count(*)",
            peak_date="mode(call_date, true)",
            main_topic="mode(app_tag, true)",
            mean_polarity="round(avg(average_polarity), 9)",
        )
    )
    return (
        summary_df.join(
            _collect_top_n(
                phrase_scores_df,
                "phrase",
                "-fit, -length(phrase)",
                n_phrases,
                "phrases",
            ),
            "issue",
            "left",
        )
        .join(
            _collect_top_n(
                labelled_df, "call_id", "average_polarity", n_samples, "sample_call_ids"
            ),
            "issue",
        )
        .transform(derive, phrases="coalesce(phrases, array())")
        .orderBy(desc("kind"), desc("n_calls"), "issue")
    )


def _assign_issues(
    negative_df: DataFrame, distinctive_df: DataFrame, min_calls: int
) -> DataFrame:
    """Return the ``issue`` and ``kind`` of each assigned call. ``strength`` doubles as the phrase id.

    Calls are first clustered by their strongest phrase. A phrase's cluster merges into another that
    holds at least a quarter of the calls containing the phrase, provided that at least 90% of the
    target's calls contain it or the target's size is at most half the phrase's call count. This keeps
    a surge from absorbing its topic's routine phrases. Each issue is named after its strongest phrase.
    """
    call_phrases_df = negative_df.select(
        "call_id", explode(extract_phrases(TEXT_COLUMN)).alias("phrase")
    ).join(distinctive_df, "phrase")
    call_phrases_df = materialize(
        derive(
            call_phrases_df.select("call_id", "strength"),
            best="max(strength) OVER (PARTITION BY call_id)",
        )
    )
    cooccurrence_df = materialize(
        call_phrases_df.groupBy("best", "strength").agg(*named(n="count(*)"))
    )
    clusters_df = prepare_lookup(
        cooccurrence_df.filter(f"best = strength AND n >= {min_calls}").selectExpr(
            "best", "n AS size"
        )
    )
    edges_df = (
        derive(cooccurrence_df, total="sum(n) OVER (PARTITION BY strength)")
        .join(clusters_df, "best")
        .filter(
            "best != strength AND 4 * n >= total AND (10 * n >= 9 * size OR 2 * size <= total)"
        )
        .groupBy("strength")
        .agg(*named(best="max(struct(n, best)).best"))
        .union(clusters_df.select("best", "best"))
    )
    components_df = components_by_min_node(
        edges_df.selectExpr("-strength AS a", "-best AS b")
    )
    issue_names_df = prepare_lookup(
        components_df.selectExpr("-node AS best", "-component AS strength").join(
            distinctive_df, "strength"
        )
    )
    return (
        call_phrases_df.filter("best = strength")
        .join(issue_names_df, "best")
        .selectExpr("call_id", "phrase AS issue", "kind")
    )


def _find_distinctive_phrases(
    calls_df: DataFrame, negative_df: DataFrame, n_negative: int, min_lift: float
) -> DataFrame:
    def lift_expr(
        hits: str, trials: str, baseline_hits: str, baseline_trials: str
    ) -> str:
        """Build a conservative rate ratio, shifting each rate by two standard errors to discount noise."""
        lower_bound = f"({hits} - 2 * sqrt({hits}))"
        upper_bound = f"({baseline_hits} + 2 * sqrt({baseline_hits}) + 2)"
        return f"{lower_bound} / {trials} / {upper_bound} * ({baseline_trials})"

    daily_volumes_df = negative_df.groupBy("call_date").agg(*named(volume="count(*)"))
    stop_words_pattern = "|".join(
        [*StopWordsRemover.loadDefaultStopWords("english"), *SPEAKER_LABELS]
    )
    negative_phrases_df = (
        join_null_safe(
            count_phrases(negative_df, "call_date"), daily_volumes_df, ["call_date"]
        )
        .filter(
            ~col("phrase").rlike(
                rf"^(?:{stop_words_pattern}) | (?:{stop_words_pattern})$"
            )
        )
        .transform(derive, total="sum(n_calls) OVER (PARTITION BY phrase)")
        .groupBy("phrase", "total")
        .agg(
            *named(
                surge=f"max({lift_expr('n_calls', 'volume', 'total - n_calls', f'{n_negative} - volume')})"
            )
        )
    )
    overall_counts_df = count_phrases(
        derive(calls_df, everything="0"), "everything"
    ).selectExpr("phrase", "n_calls AS n_anywhere")
    recurrence_lift = lift_expr(
        "total",
        str(n_negative),
        "n_anywhere - total",
        str(calls_df.count() - n_negative),
    )
    # Rank surging phrases by lift to keep distinct faults separate. Rank recurring phrases by
    # frequency to keep different wordings of one complaint together. A hash breaks ties.
    priority = "IF(is_surge, 4096 + floor(100 * ln(surge)), floor(100 * ln(total)))"
    strength = f"shiftleft({priority}, 50) + shiftrightunsigned(xxhash64(phrase), 14)"
    main_topic_counts_df = (
        count_phrases(negative_df, "app_tag")
        .groupBy("phrase")
        .agg(*named(in_main_topic="max(n_calls)"))
    )
    return (
        negative_phrases_df.join(overall_counts_df, "phrase")
        .join(main_topic_counts_df, "phrase")
        .transform(derive, is_surge=f"surge >= {min_lift}")
        .filter(
            f"is_surge OR ({recurrence_lift} >= {min_lift} AND 2 * (in_main_topic - sqrt(total)) > total)"
        )
        .select(
            "phrase",
            "n_anywhere",
            *named(kind="IF(is_surge, 'surging', 'recurring')", strength=strength),
        )
    )


def _collect_top_n(
    df: DataFrame, column: str, order_by: str, n: int, output_col: str
) -> DataFrame:
    """Collect each issue's first ``n`` values of ``column``, sorted by ``order_by``, into ``output_col``."""
    ranked_df = derive(
        df,
        place=f"row_number() OVER (PARTITION BY issue ORDER BY {order_by}, {column})",
    )
    sorted_values = f"sort_array(collect_list(struct(place, {column}))).{column}"
    return (
        ranked_df.filter(f"place <= {n}")
        .groupBy("issue")
        .agg(*named(**{output_col: sorted_values}))
    )
