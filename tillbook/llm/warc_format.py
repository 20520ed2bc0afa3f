"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_READ_CHUNK_BYTES = 1 << 20
_STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})")
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class FormatError(ValueError):
    """Raised for malformed WARC or HTTP data. The message describes the error."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is ``None``."""
    header = "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header.encode(),
        len(block),
        block,
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields, keyed by lowercase name, and the block of each record in a decompressed stream."""
    while line := stream.readline(_READ_CHUNK_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise FormatError("no record starts here")
        fields, name = {}, ""
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {line.strip()}".lstrip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip(" \t")
        length = parse_int64(fields.get("content-length"))
        if (
            length is None
            or length < 0
            or len(block := _read_up_to(stream, length)) < length
        ):
            raise FormatError("a record is cut short")
        yield fields, block


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, since a corrupt length may exceed the stream size or available memory."""
    parts = []
    while length and (part := stream.read(min(length, _READ_CHUNK_BYTES))):
        parts.append(part)
        length -= len(part)
    return b"".join(parts)


def parse_int64(value: str | None) -> int | None:
    """Parse a header value as a 64-bit integer, returning ``None`` if it is missing or invalid."""
    if value is None or not value.removeprefix("-").isdecimal() or len(value) > 20:
        return None
    return int(value) if -(2**63) <= int(value) < 2**63 else None


def encode_chunks(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join([b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b"")])


def decode_chunks(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailers."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : end])
        offset = end + 2
    raise FormatError("broken chunk framing")


def split_response(block: bytes) -> tuple[int, bool, bytes]:
    """Split an HTTP response into ``(status_code, is_chunked, body)``."""
    status = _STATUS_LINE.match(block)
    separator = _END_OF_HEAD.search(block)
    if not status or not separator:
        raise FormatError("broken HTTP header")
    return (
        int(status[1]),
        bool(_IS_CHUNKED.search(block, 0, separator.start())),
        block[separator.end() :],
    )
