import gzip
import hashlib
import random
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark import TaskContext

from calltide.llm import plans, warc
from calltide.llm.warc import read_archives, resolve_revisits, write_archives
from calltide.llm.warc_format import (
    GZIP_MAGIC,
    ArchiveReader,
    DamagedArchiveError,
    encode_record,
)
from calltide.session import create_local_df
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import assert_close, assert_same_rows, collect_sorted_rows

PAGES_DDL = "page_id long, url string, html string"
COMMON, SHORT = "é" * 50, "x" * 99
# The second URL is synthetic and simulates a header injection attempt.
ROWS = [
    (5, "https://example.org/é", COMMON),
    (9, "https://example.org/a\r\nWARC-Type: revisit", COMMON),
    (None, None, COMMON),
    *((i, None, COMMON) for i in range(100, 140)),
    *[(-1, "https://example.org/twice", generate_prose(1))] * 2,
    *(
        (i, "https://example.org/", html)
        for i, html in enumerate([SHORT, SHORT, None, "", "\r\n\r\nWARC/1.1\r\n"])
    ),
    (50, "https://example.org/long", generate_prose(2, 60_000)),
]


def read_in_ranges(data, split_bytes):
    reader = ArchiveReader(pa.BufferReader(data), "test")
    ranges = (
        (start, min(start + split_bytes, len(data)))
        for start in range(0, len(data), split_bytes)
    )
    return [
        record.block for start, stop in ranges for record in reader.records(start, stop)
    ]


@pytest.mark.parametrize("width", [1, 97, 5000, 10**9])
def test_splits_read_each_record_once_even_with_nested_archives(width):
    nested_archive = encode_record({"WARC-Type": "resource"}, b"inner") * 3
    noise = random.Random(1).randbytes(70_000)
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        nested_archive,
        gzip.compress(b"no record"),
        noise + nested_archive,
        nested_archive,
    ]
    data = b"".join(
        encode_record({"WARC-Type": "resource"}, block, level=0) for block in blocks
    )
    assert read_in_ranges(data, width) == blocks


@pytest.mark.parametrize("width", [300, 50_000, 10**9])
@pytest.mark.parametrize("at", [0, 20, 100_000, -3])
def test_corrupt_archive_raises_for_any_split_size(width, at):
    # Deliberately corrupt one byte of a valid archive.
    data = bytearray(
        b"".join(encode_record({}, random.Random(i).randbytes(4000)) for i in range(50))
    )
    data[at] ^= 0xFF
    with pytest.raises(DamagedArchiveError):
        read_in_ranges(bytes(data), width)


def test_write_read_round_trip_preserves_pages(spark, tmp_path, any_size):
    folder = tmp_path / "an archive 100%"
    pages = with_conflicting_columns(
        create_local_df(spark, ROWS, PAGES_DDL), "digest", "payload"
    )
    write_summary = write_archives(pages, str(folder), datetime(2025, 5, 5, tzinfo=UTC))
    assert sum(n for _, n in collect_sorted_rows(write_summary)) == len(ROWS)

    records = resolve_revisits(read_archives(spark, str(folder), split_bytes=3000))
    expected = [(page_id, (html or "").encode()) for page_id, _, html in ROWS]
    assert_close(collect_sorted_rows(records, "page_id", "payload"), expected)
    assert all(
        row.stated_digest == f"sha256:{hashlib.sha256(row.payload).hexdigest()}"
        for row in records.collect()
    )
    assert collect_sorted_rows(
        records.filter("page_id = 9"), "url", "date", "refers_to"
    ) == [
        ("https://example.org/a%0D%0AWARC-Type:%20revisit", "2025-05-05T00:00:00Z", 5)
    ]
    assert (
        b"".join(gzip.decompress(file.read_bytes()) for file in folder.iterdir()).count(
            COMMON.encode()
        )
        == 1
    )
    with pytest.raises(FileExistsError):
        write_archives(pages, str(folder))


def test_write_task_retry_does_not_duplicate_records(spark, tmp_path, monkeypatch):
    original_page_record = warc._page_record

    def flaky_page_record(page, date):
        if page["page_id"] == 30 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")
        return original_page_record(page, date)

    monkeypatch.setattr(warc, "_page_record", flaky_page_record)
    pages = spark.range(0, 40, 1, 2).selectExpr(
        "id AS page_id", "'u' AS url", "'h' AS html"
    )
    write_archives(pages, str(tmp_path))
    assert len(list(tmp_path.glob("_*"))) == 1
    assert collect_sorted_rows(read_archives(spark, str(tmp_path)), "page_id") == [
        (i,) for i in range(40)
    ]


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_archive_report_matches_reference_sql(spark, tmp_path, rows):
    pages = create_local_df(spark, rows, PAGES_DDL)
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    expected = (
        duckdb.connect()
        .register("pages", pages.toArrow())
        .sql(plans.ARCHIVED_PAGES_SQL)
        .to_arrow_table()
    )
    assert_same_rows(plans.archive_pages(spark, str(tmp_path)).toArrow(), expected)
