"""Incremental merges into sharded Parquet tables, with cost proportional to the changes rather than the table size."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise
from math import ceil
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from calltide.functions.expressions import derive, named, quoted
from calltide.session import materialize_with_metrics, settings
from calltide.sources.catalog import (
    WriteReport,
    add_columns,
    add_partitions,
    create_table,
    get_property,
    get_partition_columns,
    read_table,
    rotate_staging_folder,
    replace_partitions,
    set_property,
    write_table,
)

MIN_SHARDS = 8
MAX_SHARDS = 65_536
ROWS_PER_SHARD = 1_000_000
# Writes to more shards than this are rebalanced first so that no task opens a file in every shard.
FEW_SHARDS = 16
# Approximate number of calls one task can sort in memory, including transcripts.
ROWS_PER_TASK = 50_000

# IDs increase over time, so the rows inserted or updated by one delivery fall into few ID ranges.
# These defaults assume dense IDs, for use when the distribution has not been measured.
IDS_PER_RANGE = ROWS_PER_SHARD
BY_CALL_RANGE = f"call_id div {IDS_PER_RANGE}"
BY_RESPONSE_RANGE = f"response_id div {IDS_PER_RANGE}"
BY_CALL_WEEK = "unix_date(CAST(call_hour AS DATE)) div 7"

_PENDING_SHARDS_PROPERTY = "pending_shards"
_LAYOUT_PROPERTY = "shard_layout"
_N_QUANTILES = 16
_CODEC_CONF_KEY = "spark.sql.parquet.compression.codec"


@dataclass(frozen=True)
class CallPartitioner:
    """Assigns calls to ``n_tasks`` partitions using ``task``, a SQL expression over the call ID.

    The partitioning is preserved across any number of joins, so only the other side is shuffled.
    """

    task: str
    n_tasks: int

    def place(self, rows: DataFrame) -> DataFrame:
        """Add the partition ID column ``_task`` to ``rows`` and repartition by it."""
        return derive(rows, _task=self.task).repartitionById(self.n_tasks, "_task")

    def left_join(
        self, partitioned_df: DataFrame, lookup_df: DataFrame, key: str
    ) -> DataFrame:
        """Left join ``partitioned_df`` to ``lookup_df`` with a sort-merge join, so the lookup can be any size."""
        return partitioned_df.join(
            self.place(lookup_df).hint("merge"), ["_task", key], "left"
        )


@dataclass(frozen=True)
class ShardedTable:
    """A catalog table partitioned by an extra ``shard`` column derived from each row's key.

    The shard is the integer SQL expression ``locality`` modulo ``n_shards``. Both are stored as a table
    property and fixed for the table's lifetime. Rows therefore never move between shards, and a merge
    reads and rewrites only the affected shards.

    Spark deletes a shard's old files just before moving the new ones in, so a crash at that point loses
    data. Set ``journaled`` for tables that cannot be rebuilt: new shards are first written to a journal
    table, from which the next merge completes an interrupted write. This writes each shard twice.
    """

    name: str
    locality: str = BY_CALL_RANGE
    n_shards: int = MAX_SHARDS
    journaled: bool = False
    table_format: str | None = None

    @classmethod
    def existing(
        cls, spark: SparkSession, name: str, journaled: bool = False
    ) -> ShardedTable | None:
        """Return the table with its stored shard layout, or None if no such sharded table exists."""
        layout = get_property(spark, name, _LAYOUT_PROPERTY)
        is_sharded = layout is not None and get_partition_columns(spark, name) == [
            "shard"
        ]
        return cls(name, *json.loads(layout), journaled) if is_sharded else None

    @classmethod
    def fitted_to(
        cls,
        name: str,
        rows: DataFrame,
        journaled: bool = False,
        growth_factor: float = 4,
    ) -> ShardedTable:
        """Return the existing table, or one sharded by call ID and sized for ``growth_factor`` times ``rows``.

        Each ID range is wide enough to fill one shard at the median ID density. A small table
        gets ``MIN_SHARDS`` smaller shards, and sparse IDs cannot fragment it into more.
        """
        if table := cls.existing(rows.sparkSession, name, journaled):
            return table
        probs = ", ".join(f"{i / _N_QUANTILES}D" for i in range(_N_QUANTILES + 1))
        n_rows, id_quantiles = rows.selectExpr(
            "count(call_id)", f"percentile_approx(call_id, array({probs}), 1000)"
        ).first()
        if not n_rows:
            return cls(name, journaled=journaled)
        ids_per_row = (
            median(high - low for low, high in pairwise(id_quantiles))
            * _N_QUANTILES
            / n_rows
        )
        range_width = max(
            1, round(ids_per_row * min(ROWS_PER_SHARD, n_rows / MIN_SHARDS))
        )
        n_shards = min(
            max(int(growth_factor * n_rows) // ROWS_PER_SHARD, MIN_SHARDS), MAX_SHARDS
        )
        return cls(
            name, f"call_id div {range_width} - int(call_id < 0)", n_shards, journaled
        )

    @classmethod
    def adopt(
        cls, spark: SparkSession, name: str, journaled: bool = False
    ) -> ShardedTable:
        """Open an existing calls table for merging, rewriting it once if it is not sharded yet."""
        if table := cls.existing(spark, name, journaled):
            return table
        table = cls.fitted_to(name, read_table(spark, name), journaled)
        table.load(read_table(spark, name))
        return table

    @property
    def shard(self) -> str:
        """The SQL expression that computes a row's shard."""
        return f"CAST(pmod({self.locality}, {self.n_shards}) AS INT)"

    def create(self, like: DataFrame) -> None:
        """Create an empty table with the schema of ``like`` if the table does not exist."""
        if not like.sparkSession.catalog.tableExists(self.name):
            create_table(
                derive(like, shard=self.shard), self.name, "shard", self.table_format
            )
            self._record_layout(like.sparkSession)

    def widen(self, spark: SparkSession, columns: Mapping[str, str]) -> None:
        """Add any missing ``columns`` to the table schema; see ``add_columns``."""
        add_columns(spark, self.name, columns)

    def load(self, rows: DataFrame) -> WriteReport:
        """Overwrite the entire table with ``rows``."""
        self.recover(rows.sparkSession)
        sharded_df = self._arranged(rows.drop("shard"), self.n_shards)
        report = write_table(
            sharded_df,
            self.name,
            partition_by=["shard"],
            table_format=self.table_format,
        )
        self._record_layout(rows.sparkSession)
        return report

    def read(
        self, spark: SparkSession, shards: Sequence[int | None] | None = None
    ) -> DataFrame:
        """Read the given shards, or all shards by default. Rows with a null key are in shard None."""
        df = read_table(spark, self.name)
        shard_col = col("shard")
        if shards is not None:
            df = df.filter(
                shard_col.isin(*shards) | shard_col.isNull()
                if None in shards
                else shard_col.isin(*shards)
            )
        return df.drop("shard")

    def locate(self, changes_df: DataFrame) -> tuple[DataFrame, list[int]]:
        """Start a merge: materialize ``changes_df`` and return it with the affected shards (at most ``n_shards``)."""
        self.recover(changes_df.sparkSession)
        changes_df, metrics = materialize_with_metrics(
            changes_df, shards=f"collect_set({self.shard})"
        )
        return changes_df, list(metrics["shards"])

    def replace(self, rows: DataFrame, shards: Sequence[int]) -> None:
        """Overwrite the given shards with ``rows``."""
        self._write_shards(self._arranged(rows, len(shards)), shards)

    def placement(self, *calls: DataFrame) -> CallPartitioner:
        """Build a partitioner that gives each shard dedicated tasks in proportion to its row count in ``calls``.

        A single shuffle then serves both the joins and the write of a merge; see ``replace_placed``.
        """
        shards_df = reduce(
            DataFrame.union, (df.selectExpr(f"{self.shard} AS shard") for df in calls)
        )
        row_counts = dict(
            shards_df.dropna().groupBy("shard").count().take(self.n_shards)
        )
        task_counts = (
            ceil(row_counts.get(shard, 0) / ROWS_PER_TASK)
            for shard in range(max(row_counts, default=0) + 1)
        )
        offsets = list(accumulate(task_counts, initial=0))
        start, end = (
            f"get(from_json('{offsets}', 'array<int>'), {self.shard} + {i})"
            for i in (0, 1)
        )
        n_tasks = max(offsets[-1], 1)
        # Rows in a shard with no calls, such as early-arriving signals, are hashed across all tasks.
        task_expr = f"coalesce({start} + pmod(hash(call_id), nullif({end} - {start}, 0)), pmod(hash(call_id), {n_tasks}))"
        return CallPartitioner(task_expr, n_tasks)

    def replace_placed(self, partitioned_df: DataFrame, shards: Sequence[int]) -> None:
        """Like ``replace``, but skip the shuffle and sort for calls already partitioned by this table's ``placement``.

        Transcripts dominate the output size, so the write uses Zstandard unless the session sets a codec.
        Shuffle files are cleaned up when the write ends instead of at the driver's next garbage collection.
        A table with no data files is not at risk of data loss, so it is written without the journal.
        """
        spark = partitioned_df.sparkSession
        conf = {
            _CODEC_CONF_KEY: spark.conf.get(_CODEC_CONF_KEY, None) or "zstd",
            "spark.sql.maxConcurrentOutputFileWriters": str(FEW_SHARDS),
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        }
        write_fn = (
            self._write_shards if self.read(spark).inputFiles() else self._add_to_shards
        )
        with settings(spark, conf):
            write_fn(derive(partitioned_df.drop("_task"), shard=self.shard), shards)

    def recover(self, spark: SparkSession) -> None:
        """Replay the journal if it is fully written and not yet marked as applied."""
        if self.journaled and (
            pending_shards := get_property(
                spark, self._journal, _PENDING_SHARDS_PROPERTY
            )
        ):
            replace_partitions(
                read_table(spark, self._journal),
                self.name,
                "shard",
                pending_shards.split(","),
            )
            set_property(spark, self._journal, _PENDING_SHARDS_PROPERTY, "")

    def append(self, rows: DataFrame, shards: Sequence[int]) -> None:
        """Append ``rows``, which belong to the given shards."""
        write_table(
            self._arranged(rows, len(shards)),
            self.name,
            mode="append",
            partition_by=["shard"],
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        append: bool = False,
    ) -> list[int]:
        """Overwrite the affected shards with ``merge_fn(stored_df, changes_df)`` and return their IDs.

        With ``append``, the result is appended instead, which rewrites no files and needs no journal.
        Appended rows are rebalanced first so that frequent merges do not accumulate small files.
        """
        changes_df, shards = self.locate(changes_df)
        if shards and append:
            inserts_df = merge_fn(
                self.read(changes_df.sparkSession, [*shards, None]), changes_df
            )
            self._add_to_shards(
                derive(inserts_df, shard=self.shard).hint("rebalance", "shard"), shards
            )
        elif shards:
            self.replace(
                merge_fn(self.read(changes_df.sparkSession, shards), changes_df), shards
            )
        return shards

    def add_once(self, rows: DataFrame) -> list[int]:
        """Append the ``rows`` not already stored, creating the table if needed, and return the affected shards."""
        self.create(rows)
        return self.merge(rows, _find_new_rows, append=True)

    def _add_to_shards(self, rows: DataFrame, shards: Sequence[int]) -> None:
        # Spark registers a new partition only after writing it. Register first so a retry sees a failed write's files.
        add_partitions(rows.sparkSession, self.name, "shard", shards)
        rotate_staging_folder(rows.sparkSession, self.name)
        write_table(rows, self.name, mode="append", partition_by=["shard"])

    def _write_shards(self, rows: DataFrame, shards: Sequence[int]) -> None:
        if self.journaled:
            write_table(rows, self._journal, stage=False)
            set_property(
                rows.sparkSession,
                self._journal,
                _PENDING_SHARDS_PROPERTY,
                ",".join(map(str, shards)),
            )
            self.recover(rows.sparkSession)
        else:
            replace_partitions(rows, self.name, "shard", shards)

    def _record_layout(self, spark: SparkSession) -> None:
        set_property(
            spark,
            self.name,
            _LAYOUT_PROPERTY,
            json.dumps([self.locality, self.n_shards]),
        )

    @property
    def _journal(self) -> str:
        return f"{self.name}_journal"

    def _arranged(self, rows: DataFrame, n_affected_shards: int) -> DataFrame:
        rows = derive(rows, shard=self.shard)
        return (
            rows.hint("rebalance", "shard") if n_affected_shards > FEW_SHARDS else rows
        )


def _find_new_rows(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Return the equivalent of ``new.subtract(stored)`` using one shuffle instead of a join plus a second shuffle."""
    union_df = derive(stored, _stored="true").unionByName(derive(new, _stored="false"))
    distinct_df = union_df.groupBy(*map(quoted, stored.columns)).agg(
        *named(_stored="bool_or(_stored)")
    )
    return distinct_df.filter("NOT _stored").drop("_stored")
