"""Serialize and parse WARC records (ISO 28500), and recover them from corrupt archives."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

GZIP_WBITS = 16 + zlib.MAX_WBITS
# Spark cannot hold a larger value.
MAX_RECORD_BYTES = (1 << 31) - 1024
MAX_HEADER_BYTES = 64 << 20
GAP_BYTES = 4 << 20

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE_PATTERN.pattern
)
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_DECOMPRESS_CHUNK_BYTES = 1 << 14


class CorruptRecordError(ValueError):
    """Raised when a record or gzip member fails validation."""


class Record(NamedTuple):
    """A valid record and its byte range in the archive. Field names are lowercase."""

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A byte range that contains no valid record, with its first validation error."""

    offset: int
    length: int
    reason: str
    content: bytes


class _ArchiveBuffer:
    """An in-memory sliding window over an archive. Positions are relative to ``offset``."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self.data, self.offset = bytearray(), 0

    def reaches(self, end: int) -> bool:
        """Fill the buffer up to ``end`` and return whether enough bytes were available."""
        while len(self.data) < end and (chunk := next(self._chunks, None)) is not None:
            self.data += chunk
        return len(self.data) >= end

    def read(self, start: int, length: int) -> bytes:
        self.reaches(start + length)
        return bytes(memoryview(self.data)[start : start + length])

    def find(self, pattern: bytes, start: int, end: int) -> int:
        """Search like ``bytes.find``, reading more chunks only as needed."""
        while (index := self.data.find(pattern, start, end)) < 0 and len(
            self.data
        ) < end:
            start = max(start, len(self.data) - len(pattern))
            if not self.reaches(len(self.data) + 1):
                break
        return index

    def advance(self, length: int) -> None:
        del self.data[:length]
        self.offset += length

    def quarantine(self, length: int, reason: str) -> Gap:
        """Consume ``length`` bytes and return them as a gap."""
        gap = Gap(self.offset, length, reason, self.read(0, length))
        self.advance(length)
        return gap


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its length and block digest. Fields set to None are omitted."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}"
        for name, value in (fields | integrity_fields).items()
        if value is not None
    )
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def recover_records(
    chunks: Iterable[bytes], gzipped: bool = True, gap_bytes: int = GAP_BYTES
) -> Iterator[Record | Gap]:
    """Yield all valid records in a plain or gzipped archive, and the gaps between them.

    After a validation error, parsing resumes at the next gzip member or version line that passes
    all checks. Every byte of the archive belongs to a record or a gap, and long gaps are split
    every ``gap_bytes``. If ``gzipped`` is false, only uncompressed records are recognized.

    ``chunks`` may split the archive at any byte. Only the current member or record is buffered.
    """
    window = _ArchiveBuffer(chunks)
    start_pattern = _RECORD_START_PATTERN if gzipped else _VERSION_LINE_PATTERN
    skipped, reason = 0, None
    while window.reaches(skipped + 1):
        try:
            is_member = (
                gzipped and window.read(skipped, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            )
            items, length = (_read_member if is_member else _read_record)(
                window, skipped
            )
        except CorruptRecordError as error:
            reason = reason or str(error)
            skipped = _find_next_record_start(window.data, start_pattern, skipped + 1)
            while skipped >= gap_bytes:
                yield window.quarantine(gap_bytes, reason)
                skipped -= gap_bytes
            continue
        if skipped:
            yield window.quarantine(skipped, reason)
        window.advance(length)
        yield from items
        skipped, reason = 0, None
    if skipped:
        yield window.quarantine(skipped, reason)


def _find_next_record_start(
    data: bytearray, start_pattern: re.Pattern, position: int
) -> int:
    if candidate := start_pattern.search(data, position):
        return candidate.start()
    # Rescan the last few bytes, since a start marker may span the chunk boundary.
    return max(position, len(data) - _VERSION_BYTES)


def _read_member(
    window: _ArchiveBuffer, start: int
) -> tuple[Iterator[Record | Gap], int]:
    """Return a gzip member's records and gaps, each with its full byte range, and its length."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    content = []
    length = decompressed_bytes = 0
    while not decompressor.eof:
        if not (chunk := window.read(start + length, _DECOMPRESS_CHUNK_BYTES)):
            raise CorruptRecordError("truncated gzip member")
        try:
            content.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        if (
            decompressed_bytes := decompressed_bytes + len(content[-1])
        ) > MAX_RECORD_BYTES:
            raise CorruptRecordError("oversized gzip member")
        length += len(chunk) - len(decompressor.unused_data)
    offset = window.offset + start
    items = recover_records(content, gzipped=False)
    return (item._replace(offset=offset, length=length) for item in items), length


def _read_record(window: _ArchiveBuffer, start: int) -> tuple[list[Record], int]:
    if not _VERSION_LINE_PATTERN.match(window.read(start, _VERSION_BYTES)):
        raise CorruptRecordError("no version line")
    if (header_end := window.find(_BLANK_LINE, start, start + MAX_HEADER_BYTES)) < 0:
        raise CorruptRecordError("truncated header")
    fields = _parse_fields(window.data[start + _VERSION_BYTES : header_end])
    block_start = header_end + len(_BLANK_LINE)
    size = int(fields["content-length"])
    if (
        size > MAX_RECORD_BYTES
        or window.read(block_start + size, len(_BLANK_LINE)) != _BLANK_LINE
    ):
        raise CorruptRecordError("wrong content length")

    payload = block = window.read(block_start, size)
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    if "warc-block-digest" in fields:
        _verify_digest(block, fields["warc-block-digest"])
    elif fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _verify_digest(payload, fields.get("warc-payload-digest", ""))
    length = block_start + size + len(_BLANK_LINE) - start
    return [Record(window.offset + start, length, fields, payload)], length


def _parse_fields(header: bytearray) -> dict[str, str]:
    """Parse a header into fields, joining the values of a repeated field with commas."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    ):
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        # A truncated header runs into the next one, which duplicates the mandatory fields.
        if not colon or (name in fields and name in _MANDATORY_FIELDS):
            raise CorruptRecordError("malformed header")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not all(map(fields.get, _MANDATORY_FIELDS)):
        raise CorruptRecordError("missing mandatory field")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("wrong content length")
    return fields


def _verify_digest(content: bytes, labelled_digest: str) -> None:
    """Verify a hex or base32 digest. Digests with an unknown algorithm are skipped."""
    label, _, expected = labelled_digest.lower().partition(":")
    if (algorithm := label.replace("-", "")) in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        is_hex = len(expected.rstrip("=")) == 2 * len(digest)
        actual = digest.hex() if is_hex else base64.b32encode(digest).decode().lower()
        if expected.rstrip("=") != actual.rstrip("="):
            raise CorruptRecordError("digest mismatch")
