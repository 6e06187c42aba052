"""Default settings and column groups shared across the package."""

SOURCE_TABLE = "calls"
SCORED_TABLE = "scored_calls"
FLAGGED_TABLE = "flagged_calls"
DETECTOR_TABLE = "detector"
TABLE_FORMAT = "parquet"

TEXT_COLUMN = "summary"
CHUNK_WIDTH = 500
BATCH_SIZE = 1000

CONTAMINATION = 0.01
SEED = 42

RATINGS = ("nps", "ncr")
SCORES = ("average_score", "first_chunk_score", "last_chunk_score")
SCORE_COLUMNS = (*SCORES, "num_chunks")
POLARITY_COLUMNS = ("average_polarity", "first_polarity", "last_polarity", "trajectory")

# Numeric features of the anomaly detector, also summarized in the reports.
METRICS = (*RATINGS, *SCORES)
FEATURES = ("app_tag", *METRICS)
