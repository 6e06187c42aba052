"""SQL expressions for business rules shared by several jobs."""

GOOD_RATING = 9
POOR_RATING = 4
POLARITY_THRESHOLD = 0.2
PREVIEW_LENGTH = 200

IS_NEGATIVE = "coalesce(average_polarity < 0, false)"


def polarity(label: str, confidence: str) -> str:
    """Convert a label and its confidence to signed sentiment, from -1 (negative) to 1 (positive)."""
    return (
        f"CASE {label} WHEN 'POSITIVE' THEN 2 * {confidence} - 1"
        f" WHEN 'NEGATIVE' THEN 1 - 2 * {confidence} ELSE 0D END"
    )


def valid_rating(rating: str) -> str:
    """Return the rating if it is between 1 and 10, or null for sentinel values such as -1 and 99."""
    return f"CASE WHEN {rating} BETWEEN 1 AND 10 THEN {rating} END"


def has_high_rating(min_rating: int = GOOD_RATING) -> str:
    """Check whether the member gave the insurer or the agent a valid rating of at least ``min_rating``."""
    return f"(nps BETWEEN {min_rating} AND 10 OR ncr BETWEEN {min_rating} AND 10)"


def is_distressed(max_polarity: float = -POLARITY_THRESHOLD) -> str:
    """Check whether the call's average polarity is at or below ``max_polarity``."""
    return f"average_polarity <= {max_polarity}D"


def is_masked(
    min_rating: int = GOOD_RATING, max_polarity: float = -POLARITY_THRESHOLD
) -> str:
    """Check whether a call has a high rating despite distressed sentiment. Never evaluates to null."""
    return f"coalesce({has_high_rating(min_rating)} AND {is_distressed(max_polarity)}, false)"


def preview(text: str, length: int = PREVIEW_LENGTH) -> str:
    """Truncate text to ``length`` characters for lists and alerts, always appending an ellipsis."""
    return f"concat(left({text}, {length}), '...')"
