"""Ingest JSON Lines files, CSV exports and feeds into tables."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from calltide.config import SOURCE_TABLE
from calltide.functions.clock import floor_hours
from calltide.functions.expressions import derive, named
from calltide.operators.audits import audit_text_column
from calltide.session import materialize_with_metrics, run_concurrently
from calltide.sources.catalog import (
    WriteReport,
    qualified,
    read_or_empty,
    read_table,
    replace_partitions,
    write_table,
)
from calltide.sources.deliveries import (
    get_accepted_calls,
    parse_and_materialize,
    with_line_numbers,
    get_rejected_lines,
    scan_files,
)
from calltide.sources.schemas import SCHEMAS
from calltide.sources.spreadsheets import read_calls_csv
from calltide.sources.validation import require_columns

log = logging.getLogger(__name__)

CYCLE_HOURS = 4
CYCLE_LOG_TABLE = "load_ledger"
_CYCLE_LOG_DDL = (
    "feed string, cycle_start timestamp_ntz, run_no int,"
    " n_received bigint, n_loaded bigint, n_calls bigint, total_loaded bigint"
)


def ingest_folder(
    spark: SparkSession,
    folder: str,
    target: str,
    quarantine: str,
    mode: str = "overwrite",
) -> list[WriteReport]:
    """Run ``ingest_lines`` on all JSON Lines files in a folder."""
    return ingest_lines(
        with_line_numbers(scan_files(spark.read, folder)), target, quarantine, mode
    )


def ingest_lines(
    lines: DataFrame, target: str, quarantine: str, mode: str = "overwrite"
) -> list[WriteReport]:
    """Parse raw lines, writing valid ones to ``target`` as typed calls and the rest to ``quarantine``."""
    parsed = parse_and_materialize(lines)
    return run_concurrently(
        lines.sparkSession,
        partial(write_table, get_accepted_calls(parsed), target, mode=mode),
        partial(write_table, get_rejected_lines(parsed), quarantine, mode=mode),
    )


def import_csv(
    spark: SparkSession, folder: str, target: str = SOURCE_TABLE
) -> WriteReport:
    """Overwrite ``target`` with the calls from a CSV export."""
    return write_table(read_calls_csv(spark, folder), target)


def preview_table(
    spark: SparkSession, name: str, schema: str | None = None, limit: int | None = None
) -> DataFrame:
    """Read a table, optionally limited to ``limit`` arbitrary rows, and log the row count."""
    df = read_table(spark, name, schema, limit)
    log.info("Read %d rows of %s", df.count(), qualified(name, schema))
    return df


def audit_texts(calls: DataFrame) -> DataFrame:
    """Audit the text column for each load. Null texts log a warning and never fail the job."""
    audit, totals = materialize_with_metrics(
        audit_text_column(calls), n_null="sum(n_null)", n_loads="count_if(warned)"
    )
    if totals["n_null"]:
        log.warning("%(n_null)d calls in %(n_loads)d loads have a null text", totals)
    return audit


def load_cycles(
    feeds: Mapping[str, DataFrame],
    until: datetime.datetime | None,
    schema: str | None = None,
) -> None:
    """Append to each feed's table the four-hour cycles that have ended by ``until`` and are not yet loaded.

    Pass ``until=None`` only if the feeds will receive no more data, as their last cycle is then
    treated as complete. Each run writes one ``run_no`` partition per feed and then records its cycles
    in the cycle log. If it fails before that, the next run reuses the run number and overwrites those
    partitions, so no rows are duplicated.
    """
    for feed, df in feeds.items():
        require_columns(df, StructType.fromDDL(SCHEMAS[feed]).names)
    spark = next(iter(feeds.values())).sparkSession
    log_table = qualified(CYCLE_LOG_TABLE, schema)
    cycle_log = read_or_empty(spark, log_table, _CYCLE_LOG_DDL)
    latest_aggs = named(
        run_no="max(run_no)",
        cycle_start="max(cycle_start)",
        total_loaded="max(total_loaded)",
    )
    checkpoints = {
        entry.feed: entry
        for entry in cycle_log.groupBy("feed").agg(*latest_aggs).take(len(SCHEMAS))
    }
    run_no = max((entry.run_no for entry in checkpoints.values()), default=0) + 1

    def load_feed(feed: str) -> DataFrame:
        """Write the feed's new rows, and return an audit record for each row received and each row stored."""
        batch = feeds[feed]
        table = qualified(feed, schema)
        checkpoint = checkpoints.get(feed)
        if checkpoint:
            batch = batch.filter(
                f"received_at >= TIMESTAMP_NTZ '{checkpoint.cycle_start}' + INTERVAL {CYCLE_HOURS} HOURS"
            )
        if until:
            batch = batch.filter(
                "received_at < " + floor_hours(f"TIMESTAMP_NTZ '{until}'", CYCLE_HOURS)
            )
        replace_partitions(
            derive(batch.distinct(), run_no=str(run_no)), table, "run_no", [run_no]
        )
        stored = read_table(spark, table).filter(f"run_no = {run_no}")
        return batch.unionByName(stored, allowMissingColumns=True).selectExpr(
            f"'{feed}' AS feed",
            f"{checkpoint.total_loaded if checkpoint else 0}L AS loaded_before",
            f"{floor_hours('received_at', CYCLE_HOURS)} AS cycle_start",
            "call_id",
            "run_no IS NOT NULL AS is_stored",
        )

    audit_rows = reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(load_feed, feed) for feed in feeds)),
    )
    write_table(
        derive(_count_cycles(audit_rows), run_no=str(run_no)).select(
            *cycle_log.columns
        ),
        log_table,
        mode="append",
    )


def _count_cycles(audit_rows: DataFrame) -> DataFrame:
    counts = named(
        n_received="count_if(NOT is_stored)",
        n_loaded="count_if(is_stored)",
        n_calls="count(DISTINCT call_id)",
    )
    return (
        audit_rows.groupBy("feed", "loaded_before", "cycle_start")
        .agg(*counts)
        .transform(
            derive,
            total_loaded="loaded_before + sum(n_loaded) OVER (PARTITION BY feed ORDER BY cycle_start)",
        )
    )
