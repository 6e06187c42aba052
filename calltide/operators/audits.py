"""Data quality checks on input feeds: table shape, missing text, rejected lines and latency."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from calltide.config import TEXT_COLUMN
from calltide.functions.clock import SECOND, micros_between
from calltide.functions.expressions import derive, named, struct_of
from calltide.operators.quantiles import exact_quantiles
from calltide.session import create_local_df, materialize, materialize_with_count
from calltide.sources.deliveries import LINE_ORDER
from calltide.sources.schemas import ARRIVAL_TIME_COLUMNS, EXPORT_NAMES, DEDUP_KEYS
from calltide.sources.validation import missing_columns

LATENCY_SLA_SECONDS = 4 * 3600

# The event-time column of each feed.
EVENT_TIME_COLUMNS = {
    "calls": "datetime_stamp",
    "surveys": "submitted_at",
    "sentiment_signals": "signal_at",
    "call_turns": "spoken_at",
}


def find_missing_columns(
    tables: Mapping[str, DataFrame], required_columns: Sequence[str]
) -> DataFrame:
    """Return one row per table and missing column, numbered in ``required_columns`` order."""
    missing_rows = [
        (name, column, position)
        for name, df in tables.items()
        for position, column in enumerate(
            missing_columns(df, required_columns), start=1
        )
    ]
    spark = next(iter(tables.values())).sparkSession
    return create_local_df(
        spark, missing_rows, "table_name string, missing_column string, missing_no int"
    )


def compute_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    shapes = [
        df.select(
            lit(name).alias("table_name"),
            *named(n_rows="count(*)", n_columns=str(len(df.columns))),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, shapes)


def audit_text_column(calls: DataFrame, text_column: str = TEXT_COLUMN) -> DataFrame:
    """Return the shape, null and blank text counts, and maximum text length of each load."""
    return calls.groupBy("loaded_at").agg(
        *named(
            n_rows="count(*)",
            n_columns=str(len(calls.columns)),
            n_null=f"count_if({text_column} IS NULL)",
            n_blank=rf"count_if(ascii({text_column}) <= ascii(' ') AND {text_column} RLIKE r'\A\s*+\z')",
            max_chars=f"max(length({text_column}))",
            warned=f"any({text_column} IS NULL)",
        )
    )


def audit_deliveries(validated_lines: DataFrame) -> DataFrame:
    """Summarize each delivered file: line counts by validation result, duplicate calls and undeclared fields."""
    declared_fields = ", ".join(f"'{name}'" for name in EXPORT_NAMES)
    extra_fields_expr = f"CASE WHEN reason IS NULL THEN array_except(field_names, array({declared_fields})) END"
    lines = materialize(
        validated_lines.select(
            *LINE_ORDER, "call_id", "reason", *named(extras=extra_fields_expr)
        )
    )

    validation_counts = lines.groupBy("file_name").agg(
        *named(
            n_lines="count(*)",
            n_accepted="count_if(reason IS NULL)",
            **{
                f"n_{reason}": f"count_if(reason = '{reason}')"
                for reason in ("malformed", "bad_type", "no_id")
            },
        )
    )
    # Every accepted line after a call's first is a duplicate, so counting first occurrences is enough.
    first_occurrence_counts = (
        lines.filter("reason IS NULL")
        .groupBy("call_id")
        .agg(*named(file_name=f"min({struct_of(LINE_ORDER)}).file_name"))
        .groupBy("file_name")
        .agg(*named(n_first="count(*)"))
    )
    extra_fields = (
        lines.selectExpr("file_name", "explode(extras) AS field")
        .groupBy("file_name")
        .agg(*named(fields="sort_array(collect_set(field))"))
    )
    return (
        validation_counts.join(first_occurrence_counts, "file_name", "left")
        .join(extra_fields, "file_name", "left")
        .transform(
            derive,
            n_resent="n_accepted - coalesce(n_first, 0)",
            extra_fields="coalesce(fields, array())",
        )
        .drop("n_first", "fields")
    )


def compute_feed_latency(
    feeds: Mapping[str, DataFrame], sla_seconds: int = LATENCY_SLA_SECONDS
) -> DataFrame:
    """Return arrival latency statistics and the number of SLA breaches per feed and event date."""

    def compute_row_latency(feed: str) -> DataFrame:
        event_time_column = EVENT_TIME_COLUMNS[feed]
        arrival_time_column = ARRIVAL_TIME_COLUMNS[feed]
        df = feeds[feed].dropna(subset=event_time_column)
        if feed in DEDUP_KEYS:
            df = df.select(
                *DEDUP_KEYS[feed], event_time_column, arrival_time_column
            ).distinct()
        return df.selectExpr(
            f"'{feed}' AS feed",
            f"CAST({event_time_column} AS DATE) AS event_date",
            f"{micros_between(event_time_column, arrival_time_column)} / {SECOND} AS value",
        )

    keys = ["feed", "event_date"]
    latencies, n_rows = materialize_with_count(
        reduce(DataFrame.union, map(compute_row_latency, feeds))
    )
    aggs = {
        "n_rows": "count(*)",
        "n_late": f"count_if(value > {sla_seconds})",
        "max_delay": "max(value)",
    }
    summary = exact_quantiles(
        latencies, keys, {"median_delay": 0.5, "p95_delay": 0.95}, aggs, n_rows
    )
    return summary.select(
        *keys, "n_rows", "n_late", "median_delay", "p95_delay", "max_delay"
    )
