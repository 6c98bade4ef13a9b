"""Serialise WARC 1.1 records and parse them from a stream."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

_VERSION_PREFIX = b"WARC/"
_LINE_END = b"\r\n"
_BLANK_LINES = (b"\r\n", b"\n")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_HEADER_BYTES = 1 << 24
_COPY_BUFFER_BYTES = 1 << 20


def build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete record, omitting fields whose value is ``None``."""
    header_fields = {**fields, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in header_fields.items()
        if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, _LINE_END * 2])


def read_header(stream: BinaryIO) -> bytes | None:
    """Read the next record's header, including its trailing blank line. Return ``None`` at EOF."""
    line = _LINE_END
    while line in _BLANK_LINES:
        line = stream.readline(_MAX_HEADER_BYTES)
    if not line:
        return None
    if not line.startswith(_VERSION_PREFIX):
        raise ValueError(f"expected a WARC record, found {line[:40]!r}")
    header = bytearray(line)
    while line not in _BLANK_LINES:
        line = stream.readline(_MAX_HEADER_BYTES)
        header += line
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise ValueError("a WARC header does not end")
    return bytes(header)


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase name. Duplicates keep the last value."""
    fields, name = {}, None
    for line in header.decode(errors="replace").split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the content block that follows a header in chunks, so it need not fit in memory."""
    content_length = fields.get("content-length", "")
    if not content_length.isdecimal():
        raise ValueError("a WARC record does not state its length")
    remaining = int(content_length)
    while remaining:
        chunk = stream.read(min(remaining, _COPY_BUFFER_BYTES))
        if not chunk:
            raise ValueError("a WARC record is cut short")
        remaining -= len(chunk)
        yield chunk


def compress_member(
    header: bytes, block: Iterable[bytes], level: int
) -> Iterator[bytes]:
    """Compress a record as a standalone gzip member, yielding the output in chunks."""
    compressor = create_compressor(level)
    for chunks in ([header], block, [_LINE_END * 2]):
        yield from filter(None, map(compressor.compress, chunks))
    yield compressor.flush()


def create_compressor(level: int):
    return zlib.compressobj(level, wbits=_GZIP_WBITS)


def decompress_member(member: bytes) -> bytes:
    return zlib.decompress(member, wbits=_GZIP_WBITS)
