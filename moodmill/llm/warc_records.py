"""Serialize and parse WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_LINE_END = b"\r\n"
_GZIP_WBITS = 31


def format_warc_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_warc_digest(digest_header: str) -> str | None:
    """Parse a digest header into lowercase hex, or return None if it is not SHA-1."""
    algorithm, _, value = digest_header.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as its own gzip member so readers can seek to it. Omit null headers."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": format_warc_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    record = b"".join(
        [b"WARC/1.1\r\n", header_text.encode(), _LINE_END, block, _LINE_END * 2]
    )
    return zlib.compress(record, level, _GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (lowercase names) and block. Raise ValueError on corrupt data."""
    for version_line in stream:
        if version_line.isspace():
            continue
        headers, name = {}, ""
        while (line := stream.readline().decode(errors="replace")).strip():
            if line[0] in " \t":
                headers[name] = f"{headers.get(name, '')} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                headers[name] = value.strip()
        length = headers.get("content-length", "")
        if not (version_line.startswith(b"WARC/") and length.isdecimal()):
            raise ValueError(f"expected a WARC record but found {version_line[:40]!r}")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError(f"the record {headers.get('warc-record-id')} is cut off")
        yield headers, block


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP status line and headers for an HTML payload of the given size."""
    lines = (
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {payload_bytes}",
    )
    return "\r\n".join(lines).encode() + _LINE_END * 2


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return the payload of a response block, stripping HTTP headers if present."""
    is_http = headers.get("content-type", "").startswith("application/http")
    return block.partition(_LINE_END * 2)[2] if is_http else block
