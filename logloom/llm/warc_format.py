"""Streaming reader and writer for individual WARC 1.1 records."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

_LINE_END = b"\r\n"
_MAX_LINE_BYTES = 1 << 20
_GZIP_WBITS = 31


class Chunk(NamedTuple):
    """A payload chunk, with the cumulative size and digest up to and including this chunk."""

    chunk_no: int
    is_last: bool
    bytes_so_far: int
    digest_so_far: str
    data: bytes


def iter_chunks(stream: BinaryIO, length: int, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield ``length`` bytes as chunks with base32 SHA-1 digests. An empty payload yields one empty chunk."""
    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        end = min(start + chunk_bytes, length)
        if len(data := stream.read(end - start)) < end - start:
            raise EOFError("The archive ends inside a payload.")
        digest.update(data)
        yield Chunk(
            chunk_no,
            end == length,
            end,
            base64.b32encode(digest.digest()).decode(),
            data,
        )


def iter_verified_data(chunks: Iterable[Chunk]) -> Iterator[bytes]:
    """Yield the data of a payload's sorted chunks, skipping duplicates. Raise on a missing or corrupt chunk."""
    digest, previous = hashlib.sha1(), None
    for chunk in chunks:
        if previous is None or chunk.chunk_no != previous.chunk_no:
            digest.update(chunk.data)
            yield chunk.data
        if base64.b32encode(digest.digest()).decode() != chunk.digest_so_far:
            raise ValueError(
                f"The payload does not match its digest at chunk {chunk.chunk_no}."
            )
        previous = chunk
    if previous is None or not previous.is_last:
        raise ValueError("The last chunk of a payload is lacking.")


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP status line and response headers for an HTML payload."""
    return _fields(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_bytes},
    )


def write_record(
    stream: BinaryIO,
    headers: Mapping[str, object],
    block: Iterable[bytes],
    block_bytes: int,
    compression_level: int,
) -> None:
    """Write one record as a separate gzip member so readers can seek to it. Headers set to None are omitted."""
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    stream.write(
        compressor.compress(
            _fields("WARC/1.1", {**headers, "Content-Length": block_bytes})
        )
    )
    for data in block:
        stream.write(compressor.compress(data))
    stream.write(compressor.compress(2 * _LINE_END) + compressor.flush())


def read_records(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[dict[str, str], Chunk]]:
    """Yield ``(headers, chunk)`` for each payload chunk of each record, with lowercase header names.

    For HTTP records, the payload is the raw body after the HTTP headers. Otherwise it is the whole content block.
    """
    while version := stream.readline(_MAX_LINE_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, but found {version[:40]!r}.")
        headers = _read_fields(stream)
        remaining = int(headers["content-length"])
        in_http_header = (
            headers.get("content-type", "").lower().startswith("application/http")
        )
        while in_http_header and remaining:
            line = stream.readline(min(remaining, _MAX_LINE_BYTES))
            remaining -= len(line)
            in_http_header = bool(line.strip(_LINE_END))
        for chunk in iter_chunks(stream, remaining, chunk_bytes):
            yield headers, chunk


def _fields(first_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
        "",
        "",
    ]
    return _LINE_END.join(map(str.encode, lines))


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] = f"{headers[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("A WARC record states no length.")
    return headers
