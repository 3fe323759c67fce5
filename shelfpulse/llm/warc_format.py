"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import md5, sha1, sha256, sha512
from typing import BinaryIO, NamedTuple

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 24
_ALGORITHMS = {"md5": md5, "sha1": sha1, "sha256": sha256, "sha512": sha512}


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one well-formed record."""


class Record(NamedTuple):
    """The record at byte `offset`. Header names are lowercase; `error` is None if it is valid."""

    offset: int
    headers: dict[str, str]
    http_head: bytes | None
    payload: bytes | None
    error: str | None


def compute_digest(content: bytes) -> str:
    return f"sha1:{b32encode(sha1(content).digest()).decode()}"


def compress_record(headers: dict[str, object], block: bytes, level: int = 1) -> bytes:
    """Encode a record as one gzip member, omitting None headers and adding length and block digest."""
    headers = headers | {
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(["WARC/1.1", *fields]).encode()
    return zlib.compress(header_bytes + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records in order, holding only one in memory at a time.

    A corrupt byte range yields one record with only an `error`; reading resumes at the next member.
    """
    offset, buffer, in_corrupt_range = 0, b"", False
    while buffer := buffer or stream.read(_READ_BYTES):
        reader = _GzipMemberReader(stream, buffer)
        try:
            record = _build_verified_record(offset, *reader.read_record())
        except (CorruptRecordError, zlib.error) as exc:
            if not in_corrupt_range:
                yield Record(offset, {}, None, None, str(exc))
            buffer, in_corrupt_range = _find_next_member(stream, offset + 1), True
        else:
            yield record
            buffer, in_corrupt_range = reader.beyond, False
        offset = stream.tell() - len(buffer)


class _GzipMemberReader:
    """Decompresses one gzip member incrementally, only as far as the record framing requires."""

    def __init__(self, stream: BinaryIO, compressed: bytes):
        self._stream = stream
        self._compressed = compressed
        self._inflater = zlib.decompressobj(_GZIP)
        self._content = bytearray()

    @property
    def beyond(self) -> bytes:
        """Bytes already read from the stream that belong to the next member."""
        return self._inflater.unused_data

    def read_record(self) -> tuple[dict[str, str], bytes]:
        while (header_end := self._content.find(_BLANK_LINE)) < 0:
            if len(self._content) > _MAX_HEADER_BYTES or not self._inflate():
                raise CorruptRecordError("the header does not end")
        headers = _parse_headers(self._content[:header_end].decode(errors="replace"))
        if not headers.get("content-length", "").isdecimal():
            raise CorruptRecordError("no valid Content-Length")
        start = header_end + len(_BLANK_LINE)
        end = start + int(headers["content-length"])
        while len(self._content) <= end + len(_BLANK_LINE) and self._inflate():
            pass
        if self._content[end:] != _BLANK_LINE:
            raise CorruptRecordError("the block does not match its Content-Length")
        return headers, bytes(self._content[start:end])

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        compressed = self._compressed or self._stream.read(_READ_BYTES)
        if not compressed:
            raise CorruptRecordError("the archive ends inside a record")
        self._content += self._inflater.decompress(compressed, _READ_BYTES)
        self._compressed = self._inflater.unconsumed_tail
        return True


def _find_next_member(stream: BinaryIO, start: int) -> bytes:
    """Scan from `start` for a gzip signature; return the bytes read from there, or empty at EOF."""
    stream.seek(start)
    buffer = b""
    while chunk := stream.read(_READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_index := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[magic_index:]
    return b""


def _parse_headers(header_text: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header_text).split("\r\n")
    if not version.startswith("WARC/"):
        raise CorruptRecordError("not a WARC record")
    fields = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def _build_verified_record(
    offset: int, headers: dict[str, str], block: bytes
) -> Record:
    http_head, payload, error = None, block, None
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    # Revisit and segmented records declare the digest of a payload they don't contain in full.
    is_partial = (
        headers.get("warc-type") == "revisit" or "warc-segment-number" in headers
    )
    if _is_digest_mismatch(headers.get("warc-block-digest", ""), block):
        error = "the block does not match its digest"
    elif not is_partial and _is_digest_mismatch(
        headers.get("warc-payload-digest", ""), payload
    ):
        error = "the payload does not match its digest"
    return Record(offset, headers, http_head, payload, error)


def _is_digest_mismatch(declared_digest: str, content: bytes) -> bool:
    """Return True if `algorithm:value` (base32 or hex) uses a known algorithm and doesn't match."""
    name, _, value = declared_digest.partition(":")
    if not (algorithm := _ALGORITHMS.get(name.lower().replace("-", ""))):
        return False
    digest = algorithm(content).digest()
    encoded_digests = b32encode(digest).decode().rstrip("="), digest.hex().upper()
    return value.upper().rstrip("=") not in encoded_digests
