"""Line numbering, parsing and schema validation for delivered JSON Lines call files."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from calltide.functions.expressions import compute_once, derive, named
from calltide.operators.joins import lookup_join
from calltide.session import materialize
from calltide.sources.call_json import judge_line
from calltide.sources.schemas import CALL_COLUMNS, CALL_DDL

LINE_COLUMNS = ("file_name", "line_no", "payload", "landed_at")
# Sort key that puts lines in arrival order.
LINE_ORDER = ("landed_at", "file_name", "line_no")

_PARSED_LINE_DDL = f"{CALL_DDL}, field_names array<string>, reason string"


def scan_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read raw lines from ``folder`` with ``spark.read`` or ``spark.readStream``, for ``with_line_numbers``."""
    return reader.text(folder, lineSep="\n").selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS payload",
        "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS landed_at",
    )


def with_line_numbers(raw_df: DataFrame) -> DataFrame:
    """Add 1-based line numbers within each file, even when a large file is split across tasks."""
    lines_df = materialize(derive(raw_df, position="monotonically_increasing_id()"))
    split_offsets_df = (
        lines_df.groupBy("file_name", "split_start")
        .agg(*named(first_position="min(position)", n_lines="count(*)"))
        .transform(
            derive,
            n_before="sum(n_lines) OVER (PARTITION BY file_name ORDER BY split_start) - n_lines",
        )
    )
    return (
        lookup_join(lines_df, split_offsets_df, ["file_name", "split_start"])
        .transform(
            derive, line_no="CAST(n_before + position - first_position + 1 AS INT)"
        )
        .select(*LINE_COLUMNS)
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line, adding typed call columns and ``field_names``, or a rejection ``reason``."""
    result_schema = StructType.fromDDL(_PARSED_LINE_DDL)
    arrow_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def parse_payloads(payloads: pa.Array) -> pa.Array:
        return pa.array(map(judge_line, payloads.to_pylist()), arrow_type)

    return compute_once(lines_df.select(*LINE_COLUMNS), parse_payloads("payload"))


def parse_and_materialize(lines_df: DataFrame) -> DataFrame:
    """Run ``parse_lines`` and materialize the result for reuse. Only rejected lines keep their raw payload."""
    return materialize(
        derive(parse_lines(lines_df), payload="IF(reason IS NULL, NULL, payload)")
    )


def get_accepted_calls(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as calls, with their source file, line number and arrival time."""
    return parsed_df.where("reason IS NULL").select(
        "file_name", "line_no", *CALL_COLUMNS, "landed_at"
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw payload and rejection reason."""
    return parsed_df.where("reason IS NOT NULL").select(*LINE_COLUMNS, "reason")
