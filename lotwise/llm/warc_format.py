"""Serialize and parse WARC records (ISO 28500), one per gzip member, and locate them from any byte offset."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
SIGNATURE = b"WARC/"
BLANK_LINE = b"\r\n\r\n"

# Maximum size of a DEFLATE stored block, which holds incompressible bytes verbatim.
MAX_STORED_BYTES = 65_535

READ_BUFFER_BYTES = 4 * 1024 * 1024
DECOMPRESS_CHUNK_BYTES = 8 * 1024


def serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header with its trailing blank line, omitting fields that are None."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def serialize_member(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    header = serialize_header("WARC/1.1", {**fields, "Content-Length": len(block)})
    return zlib.compress(header + block + BLANK_LINE, level, GZIP_FORMAT)


@dataclass(frozen=True)
class GzipMember:
    """The byte range from ``start`` to ``end`` of an archive. ``fields`` is None if it is not a valid record."""

    start: int
    end: int
    fields: dict[str, str] | None = None
    block: bytes = b""


class ArchiveReader:
    """WARC reader that buffers an open file to make fewer, larger requests to remote storage."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._window, self._window_start = b"", 0

    def _read(self, offset: int) -> bytes:
        """Read ``DECOMPRESS_CHUNK_BYTES`` bytes from ``offset``, or fewer at the end of the file."""
        chunk_end = min(offset + DECOMPRESS_CHUNK_BYTES, self._size)
        if offset < self._window_start or chunk_end > self._window_start + len(
            self._window
        ):
            self._window, self._window_start = (
                self._file.read_at(min(READ_BUFFER_BYTES, self._size - offset), offset),
                offset,
            )
        return self._window[
            offset - self._window_start : chunk_end - self._window_start
        ]

    def _record_at(self, start: int) -> GzipMember | None:
        """Return the record at ``start``, or None if its signature, gzip checksum or content length is invalid."""
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            chunk = self._read(offset)
            offset += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not SIGNATURE.startswith(content[: len(SIGNATURE)]):
                return None
        fields, body = parse_header(bytes(content))
        length = fields.get("content-length", "")
        if (
            "warc-type" not in fields
            or not length.isdecimal()
            or body[int(length) :] != BLANK_LINE
        ):
            return None
        return GzipMember(
            start, offset - len(decompressor.unused_data), fields, body[: int(length)]
        )

    def _is_foothold(self, offset: int) -> bool:
        """Check for a sync point: an offset from which valid records continue past ``MAX_STORED_BYTES`` or to EOF.

        A payload that is itself an archive may be stored verbatim in the file. Its nested records are valid, but
        the sequence breaks within one stored block of the outer member.
        """
        lookahead_end = min(offset + MAX_STORED_BYTES + 1, self._size)
        while offset < lookahead_end:
            if (record := self._record_at(offset)) is None:
                return False
            offset = record.end
        return True

    def _next_foothold(self, offset: int, end: int) -> int:
        """Return the first sync point in ``[offset, end)``, or ``end`` if there is none."""
        while offset < end:
            magic_idx = self._read(offset).find(GZIP_MAGIC)
            if magic_idx < 0:
                offset += DECOMPRESS_CHUNK_BYTES - len(GZIP_MAGIC) + 1
            elif offset + magic_idx < end and self._is_foothold(offset + magic_idx):
                return offset + magic_idx
            else:
                offset += magic_idx + 1
        return end

    def members(self, start: int, end: int) -> Iterator[GzipMember]:
        """Yield the records that start in a byte range. Ranges that partition the file yield each exactly once.

        A range is read from its first sync point to the first one at or after its end. In a valid file, every record
        starts at a sync point. Corrupt bytes, and the records just before them, belong to the preceding sync point.
        """
        end = min(end, self._size)
        offset = self._next_foothold(start, end) if start else 0
        if offset >= end:
            return
        while offset < end or (offset < self._size and not self._is_foothold(offset)):
            member = self._record_at(offset) or GzipMember(
                offset, self._next_foothold(offset + 1, self._size)
            )
            yield member
            offset = member.end
