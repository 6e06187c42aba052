"""Scoring jobs for call tables: full refresh, incremental backfill by date, and model rollback."""

from __future__ import annotations

import datetime
import logging
from dataclasses import replace
from itertools import batched

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit

from calltide.config import BATCH_SIZE, SCORED_TABLE, SCORES, SOURCE_TABLE, TEXT_COLUMN
from calltide.functions.expressions import derive
from calltide.functions.rules import preview
from calltide.jobs.models import register_version
from calltide.models.registry import BASE_ARTIFACT, Registry
from calltide.operators.scoring import Scorer
from calltide.session import collect_bounded, create_local_df, materialize_with_metrics
from calltide.sources.catalog import (
    WriteReport,
    create_table,
    qualified,
    read_or_empty,
    read_table,
    replace_partitions,
    write_table,
)
from calltide.sources.sharded import ShardedTable
from calltide.sources.validation import require_columns

log = logging.getLogger(__name__)

MAX_LOAD_DATES = 100_000
_BACKFILL_LOG_DDL = "load_date date, run_no int"


def score_table(
    spark: SparkSession,
    registry: Registry,
    source: str = SOURCE_TABLE,
    target: str = SCORED_TABLE,
    schema: str | None = None,
    use_registered_model: bool = True,
    batch_size: int = BATCH_SIZE,
    version: int | None = None,
    polarities: bool = False,
    stamp: bool = False,
    table_format: str | None = None,
) -> WriteReport:
    """Score ``source`` with the current model, a pinned version or the base model, and overwrite ``target``."""
    if not use_registered_model:
        model = registry.base()
    else:
        model = registry.current() if version is None else registry.load(version)
    log.info("Scoring with version %s, artifact %s", model.version, model.artifact)
    options = {
        "polarities": polarities,
        "version": model.version,
        "stamp": stamp,
        "table_format": table_format,
    }
    return write_scores(
        spark, Scorer.of(model, batch_size), source, target, schema, **options
    )


def write_scores(
    spark: SparkSession,
    scorer: Scorer,
    source: str,
    target: str,
    schema: str | None = None,
    polarities: bool = False,
    version: int | None = None,
    stamp: bool = False,
    table_format: str | None = None,
) -> WriteReport:
    """Overwrite ``target`` with all columns of ``source`` plus the four scores from the given ``scorer``.

    ``polarities`` adds the polarity columns, and ``stamp`` writes ``version`` to ``model_version``. If the
    source already has these columns they are always recomputed, so they never go stale. A target sharded
    by earlier merges keeps its layout. Chunks on which the model fails are counted and logged as a warning.
    """
    calls = read_table(spark, source, schema)
    failure_observation = Observation()
    scorer = replace(scorer, failures=failure_observation)
    scored_df = scorer.with_sentiment(calls) if polarities else scorer.renew(calls)
    if stamp or "model_version" in calls.columns:
        scored_df = scored_df.withColumn("model_version", lit(version).cast("bigint"))
    if sharded_table := ShardedTable.existing(spark, qualified(target, schema)):
        report = replace(sharded_table, table_format=table_format).load(scored_df)
    else:
        report = write_table(
            scored_df,
            target,
            schema,
            required=[scorer.text_column, *SCORES],
            table_format=table_format,
        )

    report = replace(report, **failure_observation.get)
    log.info("Read and scored %d rows of %s", report.n_rows, source)
    if report.n_failed_chunks:
        log.warning(
            "The model failed on %d chunks, which count as neutral",
            report.n_failed_chunks,
        )
    return report


def roll_back(
    spark: SparkSession,
    registry: Registry,
    table: str = SCORED_TABLE,
    table_format: str | None = None,
) -> WriteReport:
    """Rescore a scored table in place with the previously served model version."""
    model = registry.previous()
    return write_scores(
        spark,
        Scorer.of(model),
        table,
        table,
        version=model.version,
        table_format=table_format,
    )


def register_and_score(
    spark: SparkSession,
    versions_table: str,
    weights: DataFrame,
    source: str = SOURCE_TABLE,
    target: str = SCORED_TABLE,
    description: str = "Base sentiment model for call transcripts",
) -> WriteReport:
    """Register the base model as a new version, score with it and record that version on each row."""
    calls = require_columns(read_table(spark, source), [TEXT_COLUMN])
    if log.isEnabledFor(logging.INFO):
        sample = [text for (text,) in calls.selectExpr(preview(TEXT_COLUMN)).head(1)]
        log.info(
            "%s has %d rows of %s. Its text reads like %s",
            source,
            calls.count(),
            calls.columns,
            sample,
        )

    register_version(spark, versions_table, BASE_ARTIFACT, description)
    return score_table(
        spark,
        Registry(read_table(spark, versions_table), weights),
        source,
        target,
        stamp=True,
    )


def report_failures(calls: DataFrame, scorer: Scorer) -> DataFrame:
    """Return the calls with at least one chunk that failed scoring, and log the total number of failed chunks."""
    columns = [
        "call_id",
        "num_chunks",
        "n_failed",
        "first_failed_index",
        "average_score",
        "clean_score",
    ]
    failed_df = scorer.with_failures(calls).filter("n_failed > 0").select(*columns)
    failed_df, metrics = materialize_with_metrics(
        failed_df, n_chunks="coalesce(sum(n_failed), 0)", n_calls="count(*)"
    )
    level = logging.WARNING if metrics["n_chunks"] else logging.INFO
    log.log(
        level, "The model failed on %(n_chunks)d chunks of %(n_calls)d calls", metrics
    )
    return failed_df


def backfill(
    calls: DataFrame,
    scorer: Scorer,
    target: str,
    log_table: str,
    max_dates: int | None = None,
    dates_per_step: int = 7,
) -> list[datetime.date]:
    """Score the load dates not yet recorded in ``log_table``, oldest first, and return them.

    ``target`` is partitioned by load date. Each step overwrites its partitions before recording their
    dates in the log, so after an interruption the next run repeats at most one step. Recorded dates
    are never reprocessed, so exclude any date that is still being loaded.
    """
    spark = calls.sparkSession
    completed = collect_bounded(
        read_or_empty(spark, log_table, _BACKFILL_LOG_DDL),
        MAX_LOAD_DATES,
        "finished dates",
    ).to_pydict()
    run_no = max(completed["run_no"], default=0) + 1

    dated_df = derive(calls, load_date="CAST(loaded_at AS DATE)")
    load_dates = collect_bounded(
        dated_df.select("load_date").distinct(), MAX_LOAD_DATES, "load dates"
    )["load_date"]
    pending_dates = sorted(set(load_dates.to_pylist()) - set(completed["load_date"]))[
        :max_dates
    ]

    scored_df = derive(scorer.with_scores(dated_df), run_no=str(run_no))
    create_table(scored_df, target, "load_date")
    for dates in batched(pending_dates, dates_per_step):
        # Redundant with the isin filter, but only a range predicate on the raw column enables file skipping.
        range_filter = f"loaded_at >= TIMESTAMP_NTZ '{dates[0]}' AND loaded_at < TIMESTAMP_NTZ '{dates[-1]}' + INTERVAL 1 DAY"
        replace_partitions(
            scored_df.filter(range_filter).filter(col("load_date").isin(*dates)),
            target,
            "load_date",
            dates,
        )
        write_table(
            create_local_df(
                spark, [(date, run_no) for date in dates], _BACKFILL_LOG_DDL
            ),
            log_table,
            mode="append",
        )
    return pending_dates
