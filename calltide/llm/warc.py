"""Write web pages to deduplicated WARC archives, and read archives of any size in parallel.

Tasks access files through PyArrow, so a folder may be a shared mount or an ``hdfs``, ``s3`` or ``gs`` URI.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from calltide.functions.expressions import derive, named, quoted
from calltide.llm.warc_format import BLANK_LINE, ArchiveReader, Record, encode_record
from calltide.operators.joins import prepare_lookup, lookup_join
from calltide.session import materialize, materialize_with_metrics

MIN_REVISIT_BYTES = 100
RECORDS_DDL = (
    "path string, offset long, record_type string, record_id string, refers_to_record string, url string, "
    "date string, stated_digest string, page_id long, payload binary"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1024
_BATCH_ROWS = 256


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``; return ``path`` and ``n_records`` per file.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is
    written as a response and the rest as revisit records. Rows tied for that id are all responses,
    and null ids sort last. Null html becomes an empty payload, a null URL becomes ``about:blank``,
    and empty input writes no files.

    ``folder`` must be new or empty. Each task commits by renaming a completed temporary file, and a
    retry overwrites the committed file, so executor loss does not produce duplicate records.
    """
    fs, path = _resolve_filesystem(folder)
    if fs.get_file_info(pyarrow.fs.FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")
    fs.create_dir(path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + _BATCH_ROWS]
            for batch in batches
            for i in range(0, len(batch), _BATCH_ROWS)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        tmp_name = f"_{uuid.uuid4().hex}"
        n_records = 0
        with fs.open_output_stream(
            f"{path}/{tmp_name}", compression=None, buffer_size=1 << 20
        ) as out:
            for row in chain([first_row], rows):
                out.write(_page_record(row, date))
                n_records += 1
        fs.move(f"{path}/{tmp_name}", f"{path}/{name}")
        yield pa.record_batch(
            {"path": [f"{folder.rstrip('/')}/{name}"], "n_records": [n_records]}
        )

    return materialize(
        _plan_records(pages, min_revisit_bytes).mapInArrow(
            write_partition, "path string, n_records long"
        )
    )


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = 64 << 20
) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files under ``folder``, with the schema ``RECORDS_DDL``.

    Files are divided into splits of ``split_bytes`` and need no index: a task scans its split for the
    gzip magic bytes, validates candidates by decoding them, and reads the records that start in the split.
    ``payload`` is the content block without its HTTP headers, and is null for revisits. Missing headers
    are null. The job fails if a file is corrupt or is not compressed record by record.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_DDL))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            fs, path = _resolve_filesystem(split["path"])
            rows, n_bytes = [], 0
            with fs.open_input_file(path) as file:
                for record in ArchiveReader(file, path).records(
                    split["start"], split["stop"]
                ):
                    rows.append(_record_to_row(split["path"], record))
                    n_bytes += len(record.block) + _ROW_BYTES
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    split_starts = files.where("length > 0").selectExpr(
        "path", "length", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    )
    splits = split_starts.selectExpr(
        "path", "start", f"least(start + {split_bytes}L, length) AS stop"
    )
    splits, metrics = materialize_with_metrics(
        splits, n_splits="count(*)", n_bytes="coalesce(sum(stop - start), 0)"
    )
    n_tasks = min(
        metrics["n_splits"],
        spark.sparkContext.defaultParallelism + metrics["n_bytes"] // split_bytes,
    )
    return splits.repartition(max(1, n_tasks)).mapInArrow(read_splits, RECORDS_DDL)


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its original record, and add the original's ``page_id`` as ``refers_to``.

    Both are null if the original is missing. ``records`` is materialized once, so reduce payloads to
    the values you need before calling this.
    """
    records = materialize(records.drop("refers_to"))
    revisits = records.where("record_type = 'revisit'")
    non_revisits = records.where("NOT record_type <=> 'revisit'")
    referenced_ids = prepare_lookup(
        revisits.selectExpr("refers_to_record AS record_id").distinct()
    )
    originals = non_revisits.join(referenced_ids, "record_id").dropDuplicates(
        ["record_id"]
    )
    originals = originals.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *map(quoted, columns)
    )
    resolved = revisits.drop(*columns).join(
        prepare_lookup(originals), "refers_to_record", "left"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Classify pages as responses (with ``payload``) or revisits (with ``original``).

    Payloads are dropped before grouping by digest to keep them out of that shuffle.
    """
    pages = pages.selectExpr(
        "CAST(page_id AS BIGINT)", "url", "binary(coalesce(html, '')) AS payload"
    ).transform(
        derive,
        url="coalesce(make_valid_utf8(string(url)), 'about:blank')",
        digest="sha2(payload, 256)",
        n_bytes="octet_length(payload)",
    )
    digest_index = materialize(
        pages.drop("payload").where(f"n_bytes >= {min_revisit_bytes}")
    )
    first_page_expr = "min(struct(page_id, url)) FILTER (WHERE page_id IS NOT NULL)"
    originals = digest_index.groupBy("digest").agg(
        *named(original=first_page_expr, n_pages="count(*)")
    )
    originals = prepare_lookup(
        originals.where("n_pages > 1 AND original IS NOT NULL").drop("n_pages")
    )
    revisits = digest_index.join(originals, "digest").where(
        "NOT page_id <=> original.page_id"
    )
    responses = lookup_join(
        pages,
        revisits.select("page_id", "digest").distinct(),
        ["page_id", "digest"],
        "left_anti",
    )
    return responses.unionByName(
        revisits.repartition("page_id", "url"), allowMissingColumns=True
    )


def _page_record(page: dict, date: str) -> bytes:
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, page["digest"], date),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return encode_record(
        headers,
        _HTTP_HEADER_TEMPLATE.format(page["n_bytes"]).encode()
        + (page["payload"] or b""),
    )


def _record_to_row(path: str, record: Record) -> dict:
    get_header = record.headers.get
    payload = record.block
    if get_header("content-type", "").startswith("application/http"):
        payload = payload.partition(BLANK_LINE)[2]
    return {
        "path": path,
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to_record": get_header("warc-refers-to"),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "stated_digest": get_header("warc-payload-digest"),
        "page_id": (
            int(get_header("page-id"))
            if get_header("page-id", "").removeprefix("-").isdecimal()
            else None
        ),
        "payload": None if get_header("warc-type") == "revisit" else payload,
    }


def _make_record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_url(url: str) -> str:
    """Percent-encode spaces and control characters to prevent header injection."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the filesystem and path for a local path or Spark-style URI (one that is not percent-encoded)."""
    if not re.match(r"\w+:/", uri):
        return pyarrow.fs.LocalFileSystem(), uri.rstrip("/")
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", uri).rstrip("/"), safe="/:@")
    )
