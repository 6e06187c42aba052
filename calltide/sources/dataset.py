"""Access to the contact centre's Parquet input tables, with an isolated location for job output."""

from __future__ import annotations

import os
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from calltide.session import get_shared_folder, apply_tuning
from calltide.sources.catalog import read_table, write_table
from calltide.sources.schemas import SCHEMAS
from calltide.sources.sharded import ShardedTable


class Dataset:
    """Read-only input tables stored at ``<folder>/<name>.parquet``.

    Output goes to a dedicated catalog schema, created in the shared directory on first use,
    so runs cannot read or overwrite each other's tables.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = apply_tuning(spark)
        self.folder = os.path.abspath(folder) if os.path.isdir(folder) else folder

    def __getitem__(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._input_path(name))

    def as_stored(self, name: str) -> DataFrame:
        """Read an input table with the schema inferred from its files."""
        return self.spark.read.parquet(self._input_path(name))

    def register(self, name: str) -> str:
        """Register an input table as an external catalog table and return its qualified name."""
        self.spark.catalog.createTable(
            self.table(name), self._input_path(name), "parquet"
        )
        return self.table(name)

    @cached_property
    def schema(self) -> str:
        """The catalog schema that holds the output tables."""
        name = f"calltide_{uuid.uuid4().hex}"
        location = f"{self._output_folder}/tables".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        self.spark.sql(f"CREATE SCHEMA {name} LOCATION '{location}'")
        return name

    def table(self, name: str) -> str:
        """Return the qualified name of an output table."""
        return f"{self.schema}.{name}"

    def sharded(self, name: str, like: str, journaled: bool = False) -> ShardedTable:
        """Return a sharded output table for merges, with its layout based on the IDs in input table ``like``."""
        return ShardedTable.fitted_to(self.table(name), self[like], journaled)

    def path(self, name: str) -> str:
        """Return a path for non-table output, such as an export or a streaming checkpoint."""
        return f"{self._output_folder}/{name}"

    def read_back(self, name: str) -> DataFrame:
        """Read an output table."""
        return read_table(self.spark, name, self.schema)

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite an output table and read it back."""
        write_table(df, name, self.schema)
        return self.read_back(name)

    @cached_property
    def _output_folder(self) -> str:
        return (
            f"{get_shared_folder(self.spark).rstrip('/')}/calltide-{uuid.uuid4().hex}"
        )

    def _input_path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
