"""Encode and decode WARC 1.1 archives (ISO 28500) with one gzip member per record."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_SIGNATURE = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 1 << 20
_STEP_BYTES = 1 << 13


class WarcRecord(NamedTuple):
    """A WARC record with its start and end offsets in the file. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def build_message(
    first_line: str, headers: Mapping[str, object], body: bytes = b""
) -> bytes:
    """Serialize a WARC or HTTP message, omitting headers whose value is None."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def split_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its headers and body."""
    head, _, body = data.partition(_BLANK_LINE)
    lines = (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }, body


def gzip_record(headers: Mapping[str, object], block: bytes, level: int = 6) -> bytes:
    """Serialize a WARC record as a single gzip member."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    record = build_message(
        "WARC/1.1", {**headers, "Content-Length": len(block)}, block + _BLANK_LINE
    )
    return compressor.compress(record) + compressor.flush()


class ArchiveReader:
    """Reads records from any byte range of an archive without scanning the preceding bytes."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffered_at, self._buffer = 0, b""

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield records that start in a split, even if they end beyond it. Corrupt bytes yield a headerless record.

        Each record is yielded exactly once however the file is split: a split starts at its first verified record
        boundary, and the previous split reads up to that same offset.
        """
        offset = (
            next(filter(self._is_sure_start, self._magic_offsets(start, end)), None)
            if start
            else 0
        )
        while (
            offset is not None
            and offset < self._size
            and (offset < end or not self._is_sure_start(offset))
        ):
            record = self._record_at(offset)
            if record is None:
                next_offset = next(
                    filter(
                        self._record_at, self._magic_offsets(offset + 1, self._size)
                    ),
                    self._size,
                )
                record = WarcRecord(offset, next_offset, {}, b"")
            yield record
            offset = record.end

    def _is_sure_start(self, offset: int) -> bool:
        """Check that ``offset`` is a top-level record boundary rather than part of an archive nested in a payload.

        Deflate may store a nested archive verbatim, but only in blocks of up to 65,535 bytes. A boundary is verified
        if consecutive records extend beyond that length or reach the end of the file.
        """
        target_offset = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < target_offset and (record := self._record_at(offset)):
            offset = record.end
        return offset >= target_offset

    def _magic_offsets(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, end, _STEP_BYTES):
            data = self._read(
                chunk_start, min(_STEP_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1
            )
            index = -1
            while (index := data.find(_GZIP_MAGIC, index + 1)) >= 0:
                yield chunk_start + index

    def _record_at(self, offset: int) -> WarcRecord | None:
        """Parse the record at ``offset``, or return None if its gzip member, headers or block length are invalid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        data = bytearray()
        position = offset
        while not decompressor.eof:
            compressed = self._read(position, _STEP_BYTES)
            position += len(compressed)
            try:
                data += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _SIGNATURE.startswith(data[: len(_SIGNATURE)]):
                return None
        headers, body = split_message(bytes(data))
        length = headers.get("content-length", "")
        if (
            "warc-type" not in headers
            or not length.isdecimal()
            or int(length) > len(body)
        ):
            return None
        if body[int(length) :].strip(b"\r\n"):
            return None
        return WarcRecord(
            offset,
            position - len(decompressor.unused_data),
            headers,
            body[: int(length)],
        )

    def _read(self, offset: int, count: int) -> bytes:
        count = min(count, self._size - offset)
        if (
            not self._buffered_at
            <= offset
            <= self._buffered_at + len(self._buffer) - count
        ):
            self._buffered_at, self._buffer = offset, self._file.read_at(
                min(_READ_BYTES, self._size - offset), offset
            )
        return self._buffer[
            offset - self._buffered_at : offset - self._buffered_at + count
        ]
