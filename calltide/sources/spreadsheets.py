"""Read and write spreadsheet exports of calls: CSV files with each full transcript in a single cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from calltide.functions.expressions import derive, quoted
from calltide.sources.schemas import CALL_COLUMNS, CALL_FIELDS, EXPORT_NAMES
from calltide.sources.validation import require_columns

CALLS_PER_FILE = 100_000

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Spreadsheet CSV dialect: quotes are escaped by doubling; backslashes and leading/trailing whitespace are literal.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_calls_csv(calls_df: DataFrame, path: str) -> None:
    """Write the ten call columns as CSV to a new directory, using their export names."""
    export_df = (
        require_columns(calls_df, CALL_COLUMNS)
        .select(*CALL_COLUMNS)
        .toDF(*EXPORT_NAMES)
    )
    export_df.write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat=_TIME_FORMAT,
        maxRecordsPerFile=CALLS_PER_FILE,
    ).csv(path)


def read_calls_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported calls using their declared column types.

    Columns may be in any order and extra columns are ignored, but all files must have the same header.
    A missing column or a value of the wrong type raises an error. Multiline CSV is not splittable,
    so each file is read by a single task: split large exports into many files.
    """

    def create_reader() -> DataFrameReader:
        return spark.read.options(
            **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
        )

    *leading_cols, last_col = create_reader().csv(path).columns
    column_types = {field: data_type for field, _, data_type in CALL_FIELDS}
    ddl_fields = [
        f"{quoted(name)} {column_types.get(name, 'string')}"
        for name in (*leading_cols, last_col)
    ]
    raw_df = create_reader().schema(", ".join(ddl_fields)).csv(path)
    if last_col.endswith("\r"):
        # Rows end in CRLF. Strip the CR here, since setting lineSep would also convert CRLF inside cells to LF.
        name = last_col.removesuffix("\r")
        stripped_expr = rf"nullif(regexp_replace({quoted(last_col)}, r'\r\z', ''), '')"
        raw_df = derive(
            raw_df,
            **{name: f"CAST({stripped_expr} AS {column_types.get(name, 'string')})"},
        )
    return normalize_export_columns(
        require_columns(raw_df, EXPORT_NAMES).select(*EXPORT_NAMES)
    )


def normalize_export_columns(export_df: DataFrame) -> DataFrame:
    """Rename export columns such as ``AppTag`` and ``NPS`` to the names used in this package.

    If there is no ``CallId`` column, IDs are generated. They are stable only after the result is written.
    """
    calls_df = export_df.withColumnsRenamed(dict(zip(EXPORT_NAMES, CALL_COLUMNS)))
    return (
        calls_df
        if "call_id" in calls_df.columns
        else calls_df.selectExpr("monotonically_increasing_id() AS call_id", "*")
    )
