"""Serialization and parsing of WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_LINE_END = b"\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_MAX_LINE_BYTES = 2**24
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    header_items = {**headers, "Content-Length": len(block)}.items()
    lines = [
        f"{name}: {value}".encode() for name, value in header_items if value is not None
    ]
    record = _LINE_END.join([b"WARC/1.1", *lines, b"", block, b"", b""])
    return zlib.compress(record, 1, _GZIP_WBITS)


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record, with header names lowercased."""
    while version := archive.readline(_MAX_LINE_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {version[:40]!r}")
        headers, name = {}, ""
        while (
            line := archive.readline(_MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if line[0] in " \t":
                value = f"{headers.get(name, '')} {line.lstrip()}"
            else:
                name, _, value = line.partition(":")
                name = name.lower()
            headers[name] = value.strip(" \t")
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := archive.read(int(length))) < int(
            length
        ):
            raise ValueError("a record lacks its length or is cut off")
        yield headers, block


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Wrap the payload in an HTTP response with chunked transfer encoding."""
    chunks = (payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes))
    return b"".join(
        [_HTTP_HEAD, *(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks), b"0\r\n\r\n"]
    )


def parse_http_payload(response: bytes) -> bytes | None:
    """Return the response body without chunk framing or trailers, or None if it is malformed."""
    header_end = _HEAD_END.search(response)
    if not header_end:
        return None
    offset, chunks = header_end.end(), []
    if not _IS_CHUNKED.search(response, 0, header_end.start()):
        return response[offset:]
    while size_line := _CHUNK_SIZE.match(response, offset):
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        chunk_end = _CHUNK_END.match(response, size_line.end() + size)
        if not chunk_end:
            break
        chunks.append(response[size_line.end() : chunk_end.start()])
        offset = chunk_end.end()
    return None
