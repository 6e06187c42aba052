"""Train lexicon weights on survey remarks, using the members' own ratings as labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, explode

from calltide.functions.expressions import derive, named
from calltide.functions.rules import GOOD_RATING, POOR_RATING
from calltide.functions.words import extract_words
from calltide.models.lexicon import WEIGHT_SCALE
from calltide.session import materialize_with_metrics


def label_remarks(surveys: DataFrame) -> DataFrame:
    """Return deduplicated survey responses with a ``truth`` label derived from the rating.

    Only responses with a poor or good rating and at least one word in the remark are included.
    """
    label_expr = (
        f"CASE WHEN nps BETWEEN 1 AND {POOR_RATING} THEN 'NEGATIVE'"
        f" WHEN nps BETWEEN {GOOD_RATING} AND 10 THEN 'POSITIVE' END"
    )
    labelled = derive(surveys, truth=label_expr).filter(
        "truth IS NOT NULL AND remark RLIKE '[A-Za-z]'"
    )
    return labelled.select("response_id", "submitted_at", "remark", "truth").distinct()


def train_lexicon(labelled: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Compute a Naive Bayes weight for each word, as rows of ``token`` and ``weight``.

    Both labels get the same prior, so that class imbalance does not penalise the minority class.
    """
    token_counts = (
        labelled.select(
            "truth", explode(array_distinct(extract_words("remark"))).alias("token")
        )
        .groupBy("token")
        .agg(
            *named(
                positive=f"count_if(truth = 'POSITIVE') + {smoothing}D",
                negative=f"count_if(truth = 'NEGATIVE') + {smoothing}D",
            )
        )
    )
    token_counts, metrics = materialize_with_metrics(
        token_counts, odds="sum(positive) / sum(negative)"
    )
    if metrics["odds"] is None:
        raise ValueError("There are no labelled remarks to learn from")
    weight_expr = f"CAST(round({WEIGHT_SCALE} * ln(positive / negative / {metrics['odds']}D)) AS INT)"
    return token_counts.select("token", *named(weight=weight_expr))
