"""Encode and sequentially parse WARC records (ISO 28500), one gzip member per record."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_LINE_END = b"\r\n"
_BLANK_LINE = 2 * _LINE_END
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 14
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class Record:
    """A parsed WARC record with the byte range of its gzip member and any validation error.

    Header names are lowercase. The payload is the content block without its HTTP headers.
    """

    offset: int
    length: int
    problem: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    http_status: int | None = None
    payload: bytes | None = None


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member with its length and block digest, omitting None headers."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    return gzip.compress(
        encode_head("WARC/1.1", fields) + block + _BLANK_LINE, 6, mtime=0
    )


def encode_head(first_line: str, headers: Mapping[str, object]) -> bytes:
    """Encode WARC or HTTP headers, percent-encoding line breaks to prevent header injection."""
    lines = [
        first_line,
        *(f"{k}: {v}" for k, v in headers.items() if v is not None),
        "",
        "",
    ]
    return "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    ).encode()


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield records from a seekable stream in order, holding one in memory at a time.

    A member that fails to decompress is reported, and reading resumes at the next gzip header.
    """
    offset = 0
    while chunk := _read_at(stream, offset):
        try:
            content, unused_bytes = _inflate(stream, chunk, max_record_bytes)
        except (zlib.error, EOFError) as error:
            end = _find_next_member(stream, offset + 1)
            problem = "truncated" if isinstance(error, EOFError) else "bad gzip"
            yield Record(offset, end - offset, problem)
        else:
            end = stream.tell() - unused_bytes
            yield _parse_record(content, offset, end - offset)
        offset = end


def _read_at(stream: BinaryIO, offset: int) -> bytes:
    stream.seek(offset)
    return stream.read(_CHUNK_BYTES)


def _inflate(
    stream: BinaryIO, compressed: bytes, max_bytes: int
) -> tuple[bytes | None, int]:
    """Return a member's content (None if too large) and the number of bytes read past its end."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    chunks = []
    size = 0
    while True:
        # Deflate's maximum compression ratio is about 1000:1, which bounds each output chunk.
        chunk = decompressor.decompress(compressed)
        size += len(chunk)
        if size <= max_bytes:
            chunks.append(chunk)
        if decompressor.eof:
            return b"".join(chunks) if size <= max_bytes else None, len(
                decompressor.unused_data
            )
        if not (compressed := stream.read(_CHUNK_BYTES)):
            raise EOFError


def _find_next_member(stream: BinaryIO, offset: int) -> int:
    """Return the offset of the next gzip header, or the end of the stream if there is none."""
    while len(chunk := _read_at(stream, offset)) >= len(_GZIP_MAGIC):
        if (index := chunk.find(_GZIP_MAGIC)) >= 0:
            return offset + index
        offset += len(chunk) - len(_GZIP_MAGIC) + 1
    return offset + len(chunk)


def _parse_record(content: bytes | None, offset: int, length: int) -> Record:
    if content is None:
        return Record(offset, length, "too large")
    head, _, rest = content.partition(_BLANK_LINE)
    version, headers = _parse_head(head)
    if not version.startswith("WARC/"):
        return Record(offset, length, "not a record")
    content_length = _parse_unsigned_int(
        headers.get("content-length", ""), most_digits=18
    )
    if content_length is None or rest[content_length:] != _BLANK_LINE:
        return Record(offset, length, "bad content length", headers)

    payload = block = rest[:content_length]
    status, http_headers = None, {}
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
        status_line, http_headers = _parse_head(http_head)
        status = _parse_unsigned_int("".join(status_line.split()[1:2]), most_digits=3)

    # Revisit and segmented records declare the digest of a payload they do not fully contain.
    is_partial = (
        headers.get("warc-type") == "revisit" or "warc-segment-number" in headers
    )
    problem = _check_digest("block", headers, block)
    if not (problem or is_partial):
        problem = _check_digest("payload", headers, payload)
    return Record(offset, length, problem, headers, http_headers, status, payload)


def _parse_head(head: bytes) -> tuple[str, dict[str, str]]:
    """Parse the first line and headers, unfolding lines and comma-joining repeated headers."""
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    first_line, *lines = unfolded.split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return first_line, headers


def _parse_unsigned_int(text: str, most_digits: int) -> int | None:
    return (
        int(text)
        if text.isascii() and text.isdigit() and len(text) <= most_digits
        else None
    )


def _check_digest(part: str, headers: Mapping[str, str], content: bytes) -> str | None:
    """Verify the declared block or payload digest (hex or base32), returning any error message."""
    if (declared := headers.get(f"warc-{part}-digest")) is None:
        return None
    algorithm, _, value = declared.lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return f"unknown {part} digest"
    digest = hashlib.new(algorithm, content).digest()
    encoded_digests = (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
    return None if value.rstrip("=") in encoded_digests else f"bad {part} digest"
