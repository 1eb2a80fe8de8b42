"""Detect and parse WARC records at arbitrary offsets of an uncompressed or per-record gzipped archive."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

RECORD_END = b"\r\n\r\n"
MAX_HEADER_BYTES = 1 << 20
INFLATE_BYTES = 1 << 14

_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n((?:(?:[^\s:]+:|[ \t])[^\r\n]*\r\n)+)\r\n"
)
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})[ \t]*\r$")


@dataclass(frozen=True)
class Record:
    """A parsed WARC record: ``headers`` keyed by lower-case name, followed by the content ``block``."""

    headers: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> Record:
        header = _HEADER_PATTERN.match(data)
        lines = (
            re.sub(rb"\r\n[ \t]+", b" ", header[1])
            .decode(errors="replace")
            .split("\r\n")[:-1]
        )
        fields = (line.partition(":") for line in lines)
        return cls(
            {name.lower(): value.strip() for name, _, value in fields},
            data[header.end() : -len(RECORD_END)],
        )

    @property
    def payload(self) -> bytes:
        """The content block, without the HTTP header if it is an HTTP message."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(b"\r\n\r\n")[2] if is_http else self.block


class PlainRange:
    """Reader for candidate records that start in one byte range of an open archive. They may end beyond the range."""

    magic = b"WARC/1."

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self.file = file
        self.start = start
        self.stop = stop
        self.size = file.size()
        self.data = file.read_at(min(stop + MAX_HEADER_BYTES, self.size) - start, start)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each well-formed record, including any embedded in a payload."""
        limit = self.stop - self.start + len(self.magic) - 1
        for match in re.compile(re.escape(self.magic)).finditer(self.data, 0, limit):
            successor = self.successor(self.start + match.start())
            if successor is not None:
                yield self.start + match.start(), successor

    def successor(self, offset: int) -> int | None:
        end = _declared_end(self.data, offset - self.start)
        if end is None or self.start + end > self.size:
            return None
        end += self.start
        return end if self.read(end - len(RECORD_END), end) == RECORD_END else None

    def record(self, offset: int, successor: int) -> Record:
        return Record.parse(self.read(offset, successor))

    def read(self, start: int, stop: int) -> bytes:
        if min(stop, self.size) <= self.start + len(self.data):
            return self.data[start - self.start : stop - self.start]
        return self.file.read_at(min(stop, self.size) - start, start)


class GzipRange(PlainRange):
    """Byte-range reader for archives that store each record as a separate gzip member."""

    magic = b"\x1f\x8b\x08"

    def successor(self, offset: int) -> int | None:
        inflater = zlib.decompressobj(wbits=31)
        head = b""
        length = 0
        try:
            while not inflater.eof and offset < self.size:
                compressed = self.read(offset, offset + INFLATE_BYTES)
                chunk = inflater.decompress(compressed)
                head += chunk[: MAX_HEADER_BYTES - len(head)]
                offset, length = offset + len(compressed), length + len(chunk)
        except zlib.error:
            return None
        return (
            offset - len(inflater.unused_data)
            if inflater.eof and _declared_end(head, 0) == length
            else None
        )

    def record(self, offset: int, successor: int) -> Record:
        return Record.parse(zlib.decompress(self.read(offset, successor), wbits=31))


def _declared_end(data: bytes, start: int) -> int | None:
    header = _HEADER_PATTERN.match(data, start, start + MAX_HEADER_BYTES)
    length = header and _CONTENT_LENGTH_PATTERN.search(header[1])
    return header.end() + int(length[1]) + len(RECORD_END) if length else None
