"""Shared streaming utilities: feed readers, triggers and checkpoints, and historical replay."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from calltide.config import TABLE_FORMAT
from calltide.functions.clock import from_micros, to_micros
from calltide.functions.expressions import derive
from calltide.session import run_concurrently, settings
from calltide.sources.schemas import ARRIVAL_TIME_COLUMNS, SCHEMAS
from calltide.sources.validation import require_columns

INGESTION_INTERVAL = "4 hours"
# A delivery comes from only a few of a table's files. Small row groups keep it splittable across all tasks.
DELIVERY_ROW_GROUP_BYTES = 256 << 10

_MISSING_COLUMN_SENTINEL = "'absent column 6f1d0c5e-92b7-4a3e-8d41-c07be5a9f312'"


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger of a streaming job.

    If ``every`` is set, e.g. to ``INGESTION_INTERVAL``, the job keeps running at that interval. Otherwise it processes
    the available data and stops. Either way, it resumes from ``progress``, a checkpoint directory on shared storage.
    """

    progress: str
    every: str | None = None

    def append_to(
        self,
        df: DataFrame,
        table: str,
        conf: Mapping[str, str] | None = None,
        table_format: str = TABLE_FORMAT,
    ) -> StreamingQuery:
        """Start appending a stream to a table. Spark's file sink commits each batch exactly once."""
        with settings(df.sparkSession, conf or {}):
            return self._writer(df, table).format(table_format).toTable(table)

    def for_each_batch(
        self,
        df: DataFrame,
        table: str,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
        conf: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. ``write_batch`` updates ``table`` and must be idempotent."""
        with settings(df.sparkSession, conf or {}):
            return (
                self._writer(df, table)
                .outputMode(output_mode)
                .foreachBatch(write_batch)
                .start()
            )

    def _writer(self, df: DataFrame, table: str) -> DataStreamWriter:
        writer = df.writeStream.option("checkpointLocation", f"{self.progress}/{table}")
        return (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader for new files of any age. By default Spark skips files a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_feed(
    spark: SparkSession, feed: str, path: str, required: Sequence[str] = ()
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, using the feed's declared schema.

    Spark reads a declared column that is missing from a file as null. To detect this, each ``required``
    string column gets a sentinel default value that fails the batch before it commits. If files already
    exist, the schema of one is also validated up front.
    """
    if required and spark.read.schema(SCHEMAS[feed]).parquet(path).inputFiles():
        require_columns(spark.read.parquet(path), required)
    schema = StructType.fromDDL(SCHEMAS[feed])
    validation_exprs = {}
    for column in required:
        schema[column].metadata = {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINEL}
        error_expr = (
            f"raise_error(concat(_metadata.file_path, ' has no column {column}'))"
        )
        validation_exprs[column] = (
            f"IF({column} = {_MISSING_COLUMN_SENTINEL}, {error_expr}, {column})"
        )
    return derive(
        create_file_stream_reader(spark).schema(schema).parquet(path),
        **validation_exprs,
    )


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    queries = list(queries)
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def replay(
    feeds: Mapping[str, DataFrame],
    landing_dir: str,
    start_job: Callable[[], Iterable[StreamingQuery]],
    n_deliveries: int = 3,
) -> None:
    """Replay historical data through a streaming job as if it were arriving live.

    The feeds are split by arrival time into ``n_deliveries`` batches of roughly equal size. After each is
    written to ``<landing_dir>/<feed>``, the job is resumed from its checkpoint and run to completion.
    """
    arrival_dfs = [
        df.selectExpr(f"{to_micros(ARRIVAL_TIME_COLUMNS[feed])} AS at")
        for feed, df in feeds.items()
    ]
    arrivals_df = reduce(DataFrame.union, arrival_dfs)
    probs = ", ".join(f"{i / n_deliveries}D" for i in range(n_deliveries))
    split_points = arrivals_df.selectExpr(
        f"percentile_approx(at, array({probs}), 100)"
    ).first()[0] or [0]
    bounds = [
        None,
        *(from_micros(f"{micros}L") for micros in sorted(set(split_points))[1:]),
        None,
    ]

    def write_delivery(
        feed: str, lower_bound: str | None, upper_bound: str | None
    ) -> None:
        df = feeds[feed]
        arrival_col = ARRIVAL_TIME_COLUMNS[feed]
        df = df.filter(f"{arrival_col} >= {lower_bound}") if lower_bound else df
        df = df.filter(f"{arrival_col} < {upper_bound}") if upper_bound else df
        df.write.option("parquet.block.size", DELIVERY_ROW_GROUP_BYTES).parquet(
            f"{landing_dir}/{feed}", mode="append"
        )

    for lower_bound, upper_bound in zip(bounds, bounds[1:]):
        run_concurrently(
            arrivals_df.sparkSession,
            *(
                partial(write_delivery, feed, lower_bound, upper_bound)
                for feed in feeds
            ),
        )
        await_queries(start_job())
