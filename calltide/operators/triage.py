"""Select flagged calls for review and estimate alert volumes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from calltide.config import TEXT_COLUMN
from calltide.functions.expressions import derive
from calltide.functions.rules import (
    POLARITY_THRESHOLD,
    GOOD_RATING,
    is_distressed,
    is_masked,
    preview,
    has_high_rating,
)
from calltide.session import materialize, materialize_with_metrics

ALERT_COLUMNS = (
    "agent_id",
    "app_tag",
    "datetime_stamp",
    "isolation_score",
    "average_polarity",
)
EVIDENCE_COLUMNS = ("datetime_stamp", "member_number", "app_tag", "nps", "ncr")
WORST_CHUNK_COLUMNS = ("worst_index", "worst_chunk", "worst_polarity")


def masked_distress(
    scored: DataFrame,
    min_rating: int = GOOD_RATING,
    max_polarity: float = -POLARITY_THRESHOLD,
) -> DataFrame:
    """Return calls with a high rating but a distressed transcript.

    The rating is a separate filter so that Spark can push it down ahead of model inference.
    """
    masked = scored.filter(has_high_rating(min_rating)).filter(
        is_distressed(max_polarity)
    )
    return masked.select(
        "call_id", "agent_id", "datetime_stamp", "nps", "ncr", "average_polarity"
    )


def build_alerts(flagged: DataFrame) -> DataFrame:
    """Return one row per call and alert ``reason``. A call can have 'anomaly', 'masked_distress' or both."""
    reasons = f"array(IF(anomaly_flag = 1, 'anomaly', NULL), IF({is_masked()}, 'masked_distress', NULL))"
    return flagged.selectExpr(
        "call_id", f"explode({reasons}) AS reason", *ALERT_COLUMNS
    ).filter("reason IS NOT NULL")


def recent_anomalies(
    flagged: DataFrame, calls: DataFrame, count: int = 20
) -> DataFrame:
    """Return the ``count`` most recent anomalies, each with a preview of its text from ``calls``."""
    recency_expr = "row_number() OVER (PARTITION BY anomaly_flag ORDER BY datetime_stamp DESC, call_id)"
    detail_columns = [
        "datetime_stamp",
        "member_number",
        "agent_id",
        "app_tag",
        "anomaly_score",
    ]
    latest_anomalies = (
        flagged.filter("anomaly_flag = 1 AND datetime_stamp IS NOT NULL")
        .orderBy(desc("datetime_stamp"), "call_id")
        .limit(count)
        .selectExpr("call_id", f"{recency_expr} AS recency", *detail_columns)
    )
    latest_anomalies, metrics = materialize_with_metrics(
        latest_anomalies, ids="collect_list(call_id)"
    )
    texts = calls.filter(col("call_id").isin(*metrics["ids"])).select(
        "call_id", TEXT_COLUMN
    )
    with_text = texts.join(broadcast(latest_anomalies), "call_id")
    return with_text.selectExpr(
        "call_id", "recency", *detail_columns, f"{preview(TEXT_COLUMN)} AS preview"
    )


def build_anomaly_evidence(flagged: DataFrame, agents: DataFrame) -> DataFrame:
    """Return each anomaly with its agent and its most negative chunk, as added by ``Scorer.with_worst_chunk``."""
    anomalies = flagged.filter("anomaly_flag = 1").join(agents, "agent_id", "left")
    return anomalies.select(
        "call_id",
        "anomaly_score",
        *EVIDENCE_COLUMNS,
        "agent_name",
        "team",
        *WORST_CHUNK_COLUMNS,
    )


def approximate_thresholds(
    df: DataFrame, per_mille: Sequence[int] = (5, 10, 20, 50)
) -> DataFrame:
    """Return an approximate score threshold per contamination rate and the exact number of calls above it."""
    scores = materialize(df.select("isolation_score"))
    thresholds = scores.approxQuantile(
        "isolation_score", [1 - rate / 1000 for rate in per_mille], 0.0001
    )
    literals = [f"{threshold}D" for threshold in thresholds] or ["double(NULL)"] * len(
        per_mille
    )
    rate_structs = ", ".join(
        f"struct({rate} AS per_mille, {threshold} AS threshold, count(*) AS n_calls,"
        f" count_if(isolation_score > {threshold}) AS n_flagged)"
        for rate, threshold in zip(per_mille, literals)
    )
    return scores.selectExpr(f"array({rate_structs}) AS rates").selectExpr(
        "inline(rates)"
    )


def with_preview(df: DataFrame, text_column: str = TEXT_COLUMN) -> DataFrame:
    """Add the text's ``preview`` and its full length as ``n_chars``."""
    return derive(df, preview=preview(text_column), n_chars=f"length({text_column})")
