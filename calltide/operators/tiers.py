"""Cluster calls that start with negative sentiment into tiers by handling quality."""

from __future__ import annotations

from pyspark.sql import DataFrame

from calltide.functions.expressions import named
from calltide.session import materialize

Point = tuple[float, float, float]

# Centroids for poor, adequate and good handling. Each feature is scaled to [-1, 1].
INITIAL_CENTROIDS: tuple[Point, ...] = (
    (-1.0, -1.0, -1.0),
    (0.0, 0.0, 0.0),
    (1.0, 1.0, 1.0),
)
_FEATURE_EXPRS = {
    "insurer": "(nps - 5.5D) / 4.5D",
    "agent": "(ncr - 5.5D) / 4.5D",
    "closing": "last_polarity",
}


def cluster_handling_tiers(scored: DataFrame, max_iterations: int = 20) -> DataFrame:
    """Return the k-means ``tier`` and centroid ``distance`` of each validly rated call that starts negative.

    The features are the two ratings and the closing polarity. MLlib's k-means does not accept initial
    centroids, which here define what each tier means. Each iteration is a single aggregation that
    returns one row per centroid.
    """
    eligible_calls = scored.filter(
        "nps BETWEEN 1 AND 10 AND ncr BETWEEN 1 AND 10"
    ).filter("first_polarity < 0")
    points = materialize(eligible_calls.select("call_id", *named(**_FEATURE_EXPRS)))

    centroids = list(INITIAL_CENTROIDS)
    tier_expr = "NULL"
    for _ in range(max_iterations):
        previous_tier_expr = tier_expr
        tier_expr = _nearest_centroid_expr(centroids)
        cluster_means = (
            points.selectExpr(
                *_FEATURE_EXPRS,
                f"{tier_expr} AS tier",
                f"{previous_tier_expr} AS previous",
            )
            .groupBy("tier")
            .agg(
                *named(
                    settled="every(tier <=> previous)",
                    **{feature: f"avg({feature})" for feature in _FEATURE_EXPRS},
                )
            )
            .take(len(centroids))
        )
        for row in cluster_means:
            centroids[row.tier] = tuple(row[feature] for feature in _FEATURE_EXPRS)
        if all(row.settled for row in cluster_means):
            break

    distance_expr = (
        f"sqrt(array({', '.join(_squared_distance_exprs(centroids))})[tier])"
    )
    return points.selectExpr("*", f"{tier_expr} AS tier").selectExpr(
        "call_id", "tier", f"{distance_expr} AS distance"
    )


def _squared_distance_exprs(centroids: list[Point]) -> list[str]:
    return [
        " + ".join(
            f"pow({feature} - {coord}D, 2)"
            for feature, coord in zip(_FEATURE_EXPRS, centroid)
        )
        for centroid in centroids
    ]


def _nearest_centroid_expr(centroids: list[Point]) -> str:
    """Return a SQL expression for the index of the nearest centroid (the lowest on ties)."""
    distances = _squared_distance_exprs(centroids)
    when_clauses = " ".join(
        f"WHEN {distance} THEN {index}" for index, distance in enumerate(distances)
    )
    return f"CASE least({', '.join(distances)}) {when_clauses} END"
