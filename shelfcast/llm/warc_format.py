"""Serialize and parse WARC records (ISO 28500), with recovery from corrupt data."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field, replace
from itertools import takewhile
from math import inf
from typing import BinaryIO

# Records above this uncompressed size are quarantined. Only one record is buffered at a time, regardless of member size.
MAX_RECORD_BYTES = 1 << 30

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_ANY_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_VERSION_BYTES = 10
_FIELD = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)\r\n")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_CHUNK_BYTES = 1 << 13
# A member is decompressed once to validate it and find its end. Content up to this size is cached; larger content is decompressed again.
_KEPT_BYTES = 1 << 22
_CORRUPT = "corrupt gzip member"
_TRUNCATED = "truncated gzip member"


class _CorruptDataError(Exception):
    """Raised when the data at the current offset is not a valid record or gzip member."""


@dataclass(frozen=True)
class WarcEntry:
    """A byte range in a file: either a record with lowercase header names, or an unreadable gap with its ``problem``."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None
    in_damaged_member: bool = False


class _GzipMemberReader:
    """A file-like reader that streams a gzip member's decompressed content. Its buffer starts at the current record."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = filter(None, chunks)
        self._held = bytearray()
        self._read = 0
        self.start = 0

    def tell(self) -> int:
        return self.start + self._read

    def read(self, size: int) -> bytes:
        while len(self._held) < self._read + size and self._grow():
            pass
        data = bytes(self._held[self._read : self._read + size])
        self._read += len(data)
        return data

    def readline(self, size: int) -> bytes:
        search_start = self._read
        while (end := self._held.find(b"\n", search_start)) < 0:
            if (
                search_start := len(self._held)
            ) >= self._read + size or not self._grow():
                return self.read(size)
        return self.read(min(end + 1 - self._read, size))

    def advance(self) -> bool:
        """Discard the bytes already read and return whether any data remains."""
        self._forget(self._read)
        return bool(self._held) or self._grow()

    def skip_to_next_version_line(self) -> None:
        self._forget(1)
        while not (match := _VERSION_LINE.search(self._held)):
            self._forget(max(len(self._held) - _VERSION_BYTES, 0))
            if not self._grow():
                break
        self._forget(match.start() if match else len(self._held))

    def _forget(self, size: int) -> None:
        del self._held[:size]
        self._read, self.start = 0, self.start + size

    def _grow(self) -> bool:
        self._held += (chunk := next(self._chunks, b""))
        return bool(chunk)


def format_record(
    headers: Mapping[str, object], block: bytes, compress: bool = True
) -> bytes:
    """Serialize one record, by default as its own gzip member. Headers whose value is ``None`` are omitted."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    record = "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
    return zlib.compress(record, 4, wbits=31) if compress else record


def read_entries(
    stream: BinaryIO,
    size: int,
    max_record_bytes: int = MAX_RECORD_BYTES,
    part: tuple[int, int] | None = None,
) -> Iterator[WarcEntry]:
    """Read uncompressed and gzipped records, reporting all remaining bytes as gaps.

    When validation fails, reading resumes at the next gzip header or WARC version line that yields a record. The gap
    extends to that offset and reports its first error. Entries inside a gzip member use the member's byte range. A
    corrupt member yields the records before the corruption, and its gap starts where the last of them ends.

    If ``part`` (start, stop) is given, only records and corrupt members that start in that range are read, each in full.
    """
    (position, stop), gap = part or (0, size), None
    scan_end = stop
    while position < scan_end:
        try:
            end, entries, member_error = _read_at(
                stream, position, size, max_record_bytes
            )
        except _CorruptDataError as error:
            gap = gap or WarcEntry(position, 0, problem=str(error))
            position = _find_next_start(stream, position + 1, scan_end)
            continue
        if gap:
            yield replace(gap, length=position - gap.offset)
        if position >= stop:
            return
        for entry in entries:
            yield WarcEntry(
                position,
                end - position,
                entry.headers,
                entry.payload,
                entry.problem,
                bool(member_error),
            )
        gap = (
            WarcEntry(end, 0, problem=member_error, in_damaged_member=True)
            if member_error
            else None
        )
        position = end
        scan_end = size if member_error else stop
    if gap:
        yield replace(gap, length=scan_end - gap.offset)


def _read_at(
    stream: BinaryIO, start: int, size: int, limit: int
) -> tuple[int, Iterable[WarcEntry], str | None]:
    """Return the end offset of the readable data at ``start``, its entries, and any error in the rest of the member."""
    stream.seek(start)
    if stream.read(len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        stream.seek(start)
        record = _read_record(stream, limit, available=size - start)
        return stream.tell(), [record], None
    cached_chunks, total_bytes = [], 0
    try:
        for chunk in _inflate(stream, start):
            if (total_bytes := total_bytes + len(chunk)) <= _KEPT_BYTES:
                cached_chunks.append(chunk)
    except _CorruptDataError as error:
        return *_recover_member(stream, start, limit, error), str(error)
    return (
        stream.tell(),
        _parse_member_entries(
            (
                iter(cached_chunks)
                if total_bytes <= _KEPT_BYTES
                else _inflate(stream, start)
            ),
            limit,
        ),
        None,
    )


def _recover_member(
    stream: BinaryIO, start: int, limit: int, error: _CorruptDataError
) -> tuple[int, Iterable[WarcEntry]]:
    """Reread a member that just failed to decompress, up to its last valid record.

    If the member is corrupt rather than truncated, a record must have a matching digest to count as valid.
    """
    last_chunk_offset = stream.tell() - _CHUNK_BYTES

    def iter_chunks() -> Iterator[bytes]:
        with suppress(_CorruptDataError):
            yield from _inflate(stream, start, last_chunk_offset)

    def iter_entries() -> Iterator[WarcEntry]:
        return _parse_member_entries(
            iter_chunks(), limit, needs_digest=str(error) == _CORRUPT
        )

    last_valid_end = max(
        (entry.offset + entry.length for entry in iter_entries() if not entry.problem),
        default=0,
    )
    if not last_valid_end:
        raise error
    # Stop one byte early so that zlib does not read ahead into the corrupt data.
    stream.seek(start)
    decompressor = zlib.decompressobj(wbits=31)
    remaining = last_valid_end - 1
    while remaining:
        remaining -= len(decompressor.decompress(stream.read(_CHUNK_BYTES), remaining))
    return stream.tell() - len(decompressor.unconsumed_tail), takewhile(
        lambda entry: entry.offset < last_valid_end, iter_entries()
    )


def _find_next_start(stream: BinaryIO, position: int, stop: int) -> int:
    for start in range(position, stop, _CHUNK_BYTES):
        stream.seek(start)
        if match := _ANY_START.search(stream.read(_CHUNK_BYTES + _VERSION_BYTES)):
            return start + match.start()
    return stop


def _inflate(
    stream: BinaryIO, start: int, bytewise_from: float = inf
) -> Iterator[bytes]:
    """Yield a gzip member's decompressed content, leaving the stream positioned at the end of the member.

    A chunk that fails to decompress yields nothing, so input from ``bytewise_from`` onward is read one byte at a time.
    """
    stream.seek(start)
    decompressor = zlib.decompressobj(wbits=31)
    while not decompressor.eof:
        chunk = stream.read(1 if stream.tell() >= bytewise_from else _CHUNK_BYTES)
        if not chunk:
            raise _CorruptDataError(_TRUNCATED)
        try:
            yield decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptDataError(_CORRUPT) from error
    stream.seek(stream.tell() - len(decompressor.unused_data))


def _parse_member_entries(
    chunks: Iterator[bytes], limit: int, needs_digest: bool = False
) -> Iterator[WarcEntry]:
    """Yield each record and the start of each gap in a member, with offsets relative to its decompressed content."""
    reader, in_gap = _GzipMemberReader(chunks), False
    while reader.advance():
        try:
            yield _read_record(reader, limit, needs_digest)
            in_gap = False
        except _CorruptDataError as error:
            if not in_gap:
                yield WarcEntry(reader.start, 0, problem=str(error))
            in_gap = True
            reader.skip_to_next_version_line()


def _read_record(
    stream: BinaryIO | _GzipMemberReader,
    limit: int,
    needs_digest: bool = False,
    available: float = inf,
) -> WarcEntry:
    start = stream.tell()
    headers = _read_headers(stream, limit)
    if (
        not re.fullmatch("[0-9]{1,18}", headers["content-length"])
        or int(headers["content-length"]) > available
    ):
        raise _CorruptDataError("impossible content length")
    if stream.tell() - start + int(headers["content-length"]) > limit:
        raise _CorruptDataError("record too large")
    block = stream.read(int(headers["content-length"]))
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptDataError("record does not end at its content length")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    # A payload digest may refer to a decoded or absent payload, so use it only as a fallback.
    use_payload_digest = (
        headers["warc-type"] == "response"
        and not {"warc-block-digest", "warc-truncated"} & headers.keys()
    )
    digest_type, content = (
        ("payload", payload) if use_payload_digest else ("block", block)
    )
    digest_matches = _verify_digest(headers.get(f"warc-{digest_type}-digest"), content)
    if digest_matches is False:
        raise _CorruptDataError(f"wrong {digest_type} digest")
    if digest_matches is None and needs_digest:
        raise _CorruptDataError(_CORRUPT)
    return WarcEntry(start, stream.tell() - start, headers, payload)


def _read_headers(stream: BinaryIO | _GzipMemberReader, limit: int) -> dict[str, str]:
    if not _VERSION_LINE.fullmatch(stream.read(_VERSION_BYTES)):
        raise _CorruptDataError("no version line")
    header_lines, name, remaining = {}, None, limit
    while (raw_line := stream.readline(remaining)) != b"\r\n":
        line = raw_line.decode(errors="replace")
        remaining = remaining - len(raw_line)
        if not remaining:
            raise _CorruptDataError("record too large")
        if name and line.startswith((" ", "\t")):
            header_lines[name].append(line.strip())
        elif match := _FIELD.fullmatch(line):
            name = match[1].lower()
            if name in header_lines and name in _MANDATORY_FIELDS:
                raise _CorruptDataError("header runs into the next record")
            header_lines[name] = [match[2].strip(" \t")]
        else:
            raise _CorruptDataError("malformed header")
    if not _MANDATORY_FIELDS <= header_lines.keys():
        raise _CorruptDataError("mandatory field missing")
    return {name: " ".join(value_lines) for name, value_lines in header_lines.items()}


def _verify_digest(expected_digest: str | None, content: bytes) -> bool | None:
    """Return whether a hex or Base32 digest matches the content, or ``None`` if it is missing or its algorithm is unknown."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
