"""Encode WARC records (ISO 28500) as gzip members and scan for them from any file offset."""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
# Maximum size of a DEFLATE stored (uncompressed) block; longer data needs another block header.
_STORED_BLOCK_BYTES = 65535
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13


class GzipMember(NamedTuple):
    """A gzip member spanning byte offsets ``start`` to ``end`` of a file.

    Field names are lowercase. A corrupt byte range is represented as a member with no fields.
    """

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def encode_gzip_record(
    fields: Mapping[str, object], block: bytes, level: int = 6
) -> bytes:
    """Encode one WARC record as a gzip member, omitting fields whose value is None."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(header + _BLANK_LINE + block + _BLANK_LINE, level, mtime=0)


class Archive:
    """A ``.warc.gz`` reader that holds one read buffer and one record in memory at a time."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def members_starting_in(self, start: int, stop: int) -> Iterator[GzipMember]:
        """Yield the records that start in a byte range and any corrupt ranges that follow them.

        Regardless of how the file is split, each byte belongs to exactly one result.
        """
        prev_end = 0 if start == 0 else None
        for member in self._members_from(self._safe_start(start, stop)):
            if prev_end is not None and prev_end < member.start:
                yield GzipMember(prev_end, member.start, {}, b"")
            if member.start >= stop:
                return
            if member.start >= start:
                yield member
                prev_end = member.end
        if prev_end is not None and prev_end < self._size:
            yield GzipMember(prev_end, self._size, {}, b"")

    def _safe_start(self, start: int, stop: int) -> int:
        """Return an offset from which a scan finds the range's records without false positives.

        An archive nested in a payload can appear verbatim, but only within one stored block. A
        member is therefore top-level if it starts a contiguous run of members that exceeds the
        stored block size or reaches EOF. The scan backtracks until it can confirm this.
        """
        lookback = 0
        while lookback < start:
            first = next(self._members_from(start - lookback, stop), None)
            if first is None:
                return self._size
            end = first.end
            while end - first.start <= _STORED_BLOCK_BYTES and (
                next_member := self._member_at(end)
            ):
                end = next_member.end
            if end - first.start > _STORED_BLOCK_BYTES or end == self._size:
                return first.start
            lookback = 2 * lookback or _STORED_BLOCK_BYTES
        return 0

    def _members_from(
        self, offset: int, stop: int | None = None
    ) -> Iterator[GzipMember]:
        stop = self._size if stop is None else min(stop, self._size)
        while offset < stop:
            chunk = self._read(offset, _INFLATE_BYTES)
            magic_pos = chunk.find(_GZIP_MAGIC)
            if magic_pos:
                offset += (
                    magic_pos
                    if magic_pos > 0
                    else max(1, len(chunk) - len(_GZIP_MAGIC) + 1)
                )
            elif member := self._member_at(offset):
                yield member
                offset = member.end
            else:
                offset += 1

    def _member_at(self, start: int) -> GzipMember | None:
        """Decompress the candidate member at ``start``.

        Returns None unless it passes the gzip checksum and contains exactly one WARC record.
        """
        decompressor = zlib.decompressobj(wbits=31)
        record = bytearray()
        offset = start
        while not decompressor.eof:
            chunk = self._read(offset, _INFLATE_BYTES)
            try:
                record += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _VERSION.startswith(record[: len(_VERSION)]):
                return None
            offset += len(chunk)
        header, _, body = bytes(record).partition(_BLANK_LINE)
        lines = (
            line.partition(":")
            for line in header.decode(errors="replace").split("\r\n")[1:]
        )
        fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
        block = body.removesuffix(_BLANK_LINE)
        if not _MANDATORY_FIELDS <= fields.keys() or fields["content-length"] != str(
            len(block)
        ):
            return None
        return GzipMember(start, offset - len(decompressor.unused_data), fields, block)

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        if not 0 <= offset - self._buffer_start <= len(self._buffer) - length:
            self._buffer, self._buffer_start = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
            )
        buffer_offset = offset - self._buffer_start
        return self._buffer[buffer_offset : buffer_offset + length]
