"""Parse and serialize WARC records (ISO 28500), and decode the HTTP responses they contain."""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass

RECORD_END = b"\r\n\r\n"
# Guards against decompression bombs: a body that exceeds this size is reported as malformed.
MAX_INFLATED_BYTES = 2**28

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_CHUNK_HEADER_PATTERN = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII
)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


class MalformedRecordError(ValueError):
    """Raised when a WARC record or HTTP response cannot be parsed or decoded."""


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP message, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the value of the first header matching ``name``, ignoring case."""
        name = name.lower()
        for key, value in self.fields:
            if key.lower() == name:
                return value
        return default


def parse_message(data: bytes, protocol: str) -> Message:
    """Parse a message into its start line, headers and body. ``protocol`` is WARC or HTTP."""
    separator = (
        _BLANK_LINE_PATTERN.search(data)
        if data.startswith(f"{protocol}/".encode())
        else None
    )
    if separator is None:
        raise MalformedRecordError(f"no {protocol} header")
    header = _HEADER_FOLD_PATTERN.sub(
        " ", data[: separator.start()].decode(errors="replace")
    )
    first_line, *lines = header.replace("\r", "").split("\n")
    split_lines = (line.partition(":") for line in lines)
    fields = [
        (name.strip(), value.strip()) for name, colon, value in split_lines if colon
    ]
    return Message(first_line, fields, data[separator.end() :])


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, trimming its body to the declared ``Content-Length``."""
    record = parse_message(data, "WARC")
    length = record.get("Content-Length", "")
    if not re.fullmatch("[0-9]{1,18}", length) or int(length) > len(record.body):
        raise MalformedRecordError("the block does not have the stated length")
    return Message(record.first_line, record.fields, record.body[: int(length)])


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, adding ``Content-Length`` and omitting empty fields."""
    lines = [f"{name}: {value}" for name, value in fields if value]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), RECORD_END, block, RECORD_END])


def compute_digest(data: bytes) -> str:
    """Return a Base32-encoded SHA-1 digest, the conventional format for WARC."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def verify_digest(data: bytes, expected: str | None) -> bool | None:
    """Verify a Base32 or hex digest. Return ``None`` for a missing digest or unknown algorithm."""
    algorithm, _, value = (expected or "").lower().replace("sha-", "sha").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    if value == actual.hex():
        return True
    return value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def decode_response_body(response: Message) -> str:
    """Decode an HTTP response body to text, handling chunked encoding and compression.

    The charset comes from a byte order mark, the header, or a declaration near the start of the
    body, in that order of precedence. It defaults to UTF-8. Invalid bytes become U+FFFD.
    """
    body = response.body
    if "chunked" in response.get("Transfer-Encoding", "").lower():
        body = _decode_chunked_body(body)
    content_encoding = response.get("Content-Encoding", "").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        body = _decompress_body(body)
    elif content_encoding not in ("", "identity"):
        raise MalformedRecordError(f"unknown content encoding {content_encoding}")

    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    header_charsets = _CHARSET_PATTERN.findall(response.get("Content-Type", ""))
    for encoding in (
        bom_charsets
        or header_charsets
        or _CHARSET_PATTERN.findall(body[:1024].decode("latin-1"))
    ):
        try:
            return body.decode(encoding, errors="replace")
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, returning the body unchanged if it is not chunked.

    Some crawlers store the dechunked body but keep the ``Transfer-Encoding`` header.
    """
    chunks, offset = [], 0
    while (header := _CHUNK_HEADER_PATTERN.match(body, offset)) and (
        size := int(header[1], 16)
    ):
        offset = header.end() + size
        chunks.append(body[header.end() : offset])
    return b"".join(chunks) if chunks or header else body


def _decompress_body(body: bytes) -> bytes:
    # Try gzip or zlib first, then fall back to raw deflate.
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            decompressed = decompressor.decompress(body, MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        if decompressor.unconsumed_tail:
            raise MalformedRecordError("the body inflates beyond all measure")
        return decompressed
    raise MalformedRecordError("the body is not compressed as stated")
