"""Encode WARC records (ISO 28500) as gzip members, and read them starting from any byte offset."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
_SIGNATURE = b"WARC/"
_GZIP_WBITS = 31
_MAX_STORED_BLOCK = 65_535
_CHUNK_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 21


class DamagedArchiveError(ValueError):
    """Raised when an archive contains bytes that are not part of a well-formed record."""


@dataclass(frozen=True)
class Record:
    """A WARC record spanning bytes ``offset`` to ``end`` of its file. Header names are lowercased."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def encode_record(headers: Mapping[str, object], block: bytes, level: int = 3) -> bytes:
    """Encode a record as a standalone gzip member, omitting headers whose value is ``None``."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        b"".join([header_bytes, BLANK_LINE, block, BLANK_LINE]), level, _GZIP_WBITS
    )


class ArchiveReader:
    """Random-access reader for the records of a single WARC file."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, stop: int) -> Iterator[Record]:
        """Yield the records that start in the byte range, even if they end beyond it.

        The first record after the range is also validated, so corruption that would make the
        next split's reader skip a valid record raises ``DamagedArchiveError`` here.
        """
        offset = (
            0
            if start == 0
            else next(filter(self._is_confirmed, self._candidates(start, stop)), None)
        )
        if offset is None:
            return
        while offset < min(stop, self._size) and (record := self._decode(offset)):
            yield record
            offset = record.end
        if not self._is_confirmed(offset):
            raise DamagedArchiveError(
                f"{self._name} is damaged at or soon after byte {offset}"
            )

    def _candidates(self, start: int, stop: int) -> Iterator[int]:
        for chunk_start in range(start, stop, _CHUNK_BYTES):
            data = self._read(
                chunk_start, min(_CHUNK_BYTES, stop - chunk_start) + len(GZIP_MAGIC) - 1
            )
            pos = -1
            while (pos := data.find(GZIP_MAGIC, pos + 1)) >= 0:
                yield chunk_start + pos

    def _is_confirmed(self, offset: int) -> bool:
        """Check that contiguous records run from ``offset`` to EOF or past the maximum stored block length.

        A nested archive in a payload appears verbatim in deflate's stored (uncompressed) blocks and
        decodes as valid records. Such a sequence of false positives breaks at the end of its block.
        """
        lookahead_end = min(offset + _MAX_STORED_BLOCK + 1, self._size)
        while offset < lookahead_end and (record := self._decode(offset)):
            offset = record.end
        return offset >= lookahead_end

    def _decode(self, offset: int) -> Record | None:
        """Decode the record at ``offset``, or return ``None`` if its checksum, header or length is invalid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        data = bytearray()
        end = offset
        while not decompressor.eof:
            chunk = self._read(end, _CHUNK_BYTES)
            try:
                data += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _SIGNATURE.startswith(data[: len(_SIGNATURE)]):
                return None
            end += len(chunk) - len(decompressor.unused_data)
        header_bytes, _, body = bytes(data).partition(BLANK_LINE)
        unfolded = (
            header_bytes.decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
        )
        fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        length = headers.get("content-length", "")
        if not length.isdecimal() or body[int(length) :] != BLANK_LINE:
            return None
        return Record(offset, end, headers, body[: int(length)])

    def _read(self, offset: int, n_bytes: int) -> bytes:
        stop = min(offset + n_bytes, self._size)
        if offset < self._buffer_start or stop > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self._file.read_at(min(_BUFFER_BYTES, self._size - offset), offset),
                offset,
            )
        return self._buffer[offset - self._buffer_start : stop - self._buffer_start]
