"""Scan a WARC archive for valid records and the corrupt byte ranges between them.

Records are stored either uncompressed or in gzip members. When validation fails, the scan resumes at
the next gzip signature or version line, and all bytes up to the next valid record are reported as
one corrupt range. Together, records and corrupt ranges cover every byte of the file.

An entire archive may be compressed as a single member. It is read a few megabytes at a time, and if it is
truncated or corrupt, records before that point are recovered when their block digests match.
"""

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"
WINDOW_BYTES = 4 << 20
MAX_HEADER_BYTES = 16 << 20
# Spark's maximum size for a single value.
MAX_BLOCK_BYTES = (1 << 31) - 16

_GZIP_SIGNATURE = b"\x1f\x8b\x08"
_GZIP_WINDOW_BITS = 31
_MEMBER_START_PATTERN = re.compile(_GZIP_SIGNATURE)
_VERSION_LINE_PATTERN = re.compile(rb"WARC/\d\.\d\d?\r\n")
_RECORD_START_PATTERN = re.compile(
    _GZIP_SIGNATURE + b"|" + _VERSION_LINE_PATTERN.pattern
)
_HEADER_END_PATTERN = re.compile(BLANK_LINE)
_HEADER_FIELD_PATTERN = re.compile(r"([!-9;-~]+):(.*)", re.DOTALL)
_CHUNK_BYTES = 16 << 10
_MAX_MARKER_BYTES = 16


class Record(NamedTuple):
    """A valid record with lowercased header field names. Offsets refer to its gzip member, if it has one.

    A record recovered from a corrupt member has that member's ``problem`` and the enclosing corrupt range's offsets.
    """

    start: int
    end: int
    fields: dict[str, str]
    block: bytes
    problem: str | None = None


class CorruptRange(NamedTuple):
    """A byte range with no valid record, and the validation error at its start."""

    start: int
    end: int
    problem: str


class _CorruptDataError(Exception):
    """Raised when a record or gzip member fails validation."""


class _BufferedFileReader:
    """A random-access file reader that buffers a few megabytes in memory."""

    def __init__(self, file: "pa.NativeFile | _Member"):
        self._file = file
        self.size = file.size()
        self.is_unpacked = isinstance(file, _GzipMemberReader)
        self._start, self._content = 0, b""

    def read(self, start: int, length: int) -> bytes:
        end = min(start + length, self.size)
        if start >= end:
            return b""
        if start < self._start or end > self._start + len(self._content):
            self._start = start
            self._content = self._file.read_at(
                min(max(length, WINDOW_BYTES), self.size - start), start
            )
        return self._content[start - self._start : end - self._start]

    def find(self, mark: re.Pattern, start: int, end: int) -> int | None:
        for offset in range(start, min(end, self.size), _CHUNK_BYTES):
            if match := mark.search(
                self.read(offset, _CHUNK_BYTES + _MAX_MARKER_BYTES)
            ):
                return offset + match.start()
        return None


class _GzipMemberReader:
    """A random-access reader over a gzip member's decompressed content, up to its end or first error.

    An initial pass validates the member and checkpoints the decompressor state every few megabytes. Only the
    first window is cached; other reads decompress again from the preceding checkpoint.
    """

    def __init__(self, source: _BufferedFileReader, start: int, limit: int):
        self._source, self._limit = source, limit
        self._marks = [(0, start, zlib.decompressobj(_GZIP_WINDOW_BITS))]
        self._head = bytearray()
        self._size = 0
        self.end = start
        decompressor = zlib.decompressobj(_GZIP_WINDOW_BITS)
        try:
            for position, content in self._inflate(decompressor, start):
                if self._size < WINDOW_BYTES:
                    self._head += content
                self._size = self._size + len(content)
                self.end = position
                if (
                    self._size - self._marks[-1][0] >= WINDOW_BYTES
                    and not decompressor.eof
                ):
                    self._marks.append((self._size, position, decompressor.copy()))
            self.problem = None if decompressor.eof else "truncated_member"
        except zlib.error:
            self.problem = "corrupt_member"

    def size(self) -> int:
        return self._size

    def read_at(self, length: int, start: int) -> bytes:
        if start + length <= len(self._head):
            return bytes(self._head[start : start + length])
        offset, position, decompressor = self._marks[
            bisect_right(self._marks, start, key=itemgetter(0)) - 1
        ]
        chunks = self._inflate(decompressor.copy(), position)
        content = bytearray()
        while offset + len(content) < start + length:
            content += next(chunks)[1]
        return bytes(content[start - offset : start - offset + length])

    def _inflate(self, decompressor, position: int) -> Iterator[tuple[int, bytes]]:
        """Decompress incrementally, yielding the compressed offset reached and each decompressed chunk."""
        while not decompressor.eof and (
            compressed := self._source.read(
                position, min(_CHUNK_BYTES, self._limit - position)
            )
        ):
            content = decompressor.decompress(compressed)
            position += len(compressed) - len(decompressor.unused_data)
            yield position, content


def scan_archive(
    file: pa.NativeFile | _GzipMemberReader,
) -> Iterator[Record | CorruptRange]:
    """Yield an archive's records and corrupt ranges in file order."""
    source = _BufferedFileReader(file)
    position = 0
    corrupt_range = None
    while position < source.size:
        is_member = (
            not source.is_unpacked
            and source.read(position, len(_GZIP_SIGNATURE)) == _GZIP_SIGNATURE
        )
        try:
            first, rest = (
                _read_member(source, position)
                if is_member
                else (_read_record(source, position), ())
            )
        except _CorruptDataError as error:
            corrupt_range = corrupt_range or CorruptRange(
                position, source.size, str(error)
            )
            position = (
                source.find(_RECORD_START_PATTERN, position + 1, source.size)
                or source.size
            )
            continue
        if corrupt_range:
            yield from _recover_records(source, corrupt_range._replace(end=position))
        yield first
        yield from rest
        position, corrupt_range = first.end, None
    if corrupt_range:
        yield from _recover_records(source, corrupt_range)


def _read_member(
    source: _BufferedFileReader, start: int
) -> tuple[Record | CorruptRange, Iterable[Record | CorruptRange]]:
    """Return a gzip member's first entry and an iterable of the rest. Most members contain a single record."""
    member = _GzipMemberReader(source, start, source.size)
    if member.problem:
        raise _CorruptDataError(member.problem)
    entries = (
        entry._replace(start=start, end=member.end) for entry in scan_archive(member)
    )
    # Corrupt ranges are never consecutive, so if the member has any records, one is among the first two entries.
    head = list(islice(entries, 2))
    if not any(isinstance(entry, Record) for entry in head):
        raise _CorruptDataError(head[0].problem if head else "empty_member")
    return head[0], chain(head[1:], entries)


def _recover_records(
    source: _BufferedFileReader, corrupt_range: CorruptRange
) -> Iterator[Record | CorruptRange]:
    """Yield digest-verified records from the range's gzip members, except each one's last entry, then the range."""
    start = (
        None
        if source.is_unpacked
        else source.find(_MEMBER_START_PATTERN, corrupt_range.start, corrupt_range.end)
    )
    while start is not None and start < corrupt_range.end:
        member = _GzipMemberReader(source, start, corrupt_range.end)
        for entry, _ in pairwise(scan_archive(member)):
            if isinstance(entry, Record) and _parse_block_digest(entry.fields):
                yield entry._replace(
                    start=corrupt_range.start,
                    end=corrupt_range.end,
                    problem=member.problem,
                )
        start = source.find(_MEMBER_START_PATTERN, start + 1, corrupt_range.end)
    yield corrupt_range


def _read_record(source: _BufferedFileReader, start: int) -> Record:
    if not _VERSION_LINE_PATTERN.match(source.read(start, _MAX_MARKER_BYTES)):
        raise _CorruptDataError("no_record_start")
    header_end = source.find(_HEADER_END_PATTERN, start, start + MAX_HEADER_BYTES)
    if header_end is None:
        raise _CorruptDataError("truncated_header")
    fields = _parse_fields(
        source.read(start, header_end - start).decode(errors="replace")
    )
    block_start = header_end + len(BLANK_LINE)
    length = int(fields["content-length"])
    end = block_start + length + len(BLANK_LINE)
    if end > source.size:
        raise _CorruptDataError("truncated_record")
    if source.read(block_start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptDataError("wrong_length")
    if length > MAX_BLOCK_BYTES:
        raise _CorruptDataError("oversized_record")
    block = source.read(block_start, length)
    if (digest := _parse_block_digest(fields)) and not _digest_matches(block, *digest):
        raise _CorruptDataError("wrong_digest")
    return Record(start, end, fields, block)


def _parse_fields(header: str) -> dict[str, str]:
    """Parse the fields after the version line. Reject a truncated header that runs into the next record's header."""
    lines = re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")[1:]
    matches = list(map(_HEADER_FIELD_PATTERN.fullmatch, lines))
    if not all(matches):
        raise _CorruptDataError("bad_header")
    pairs = [
        (match[1].lower(), match[2].strip(" \t"))
        for match in matches
        if match[1].lower() != "warc-concurrent-to"
    ]
    fields = dict(pairs)
    is_valid = {"warc-type", "warc-record-id"} <= fields.keys() and len(fields) == len(
        pairs
    )
    if not is_valid or not re.fullmatch(
        "[0-9]{1,18}", fields.get("content-length", "")
    ):
        raise _CorruptDataError("bad_header")
    return fields


def _parse_block_digest(fields: dict[str, str]) -> tuple[str, str] | None:
    """Return the block digest's algorithm and value, or None if it is missing or the algorithm is unsupported."""
    algorithm, _, expected = (
        fields.get("warc-block-digest", "").lower().replace("-", "").partition(":")
    )
    return (
        (algorithm, expected)
        if algorithm in ("md5", "sha1", "sha256", "sha512")
        else None
    )


def _digest_matches(block: bytes, algorithm: str, expected: str) -> bool:
    """Return whether the block's digest matches the expected hex or Base32 value."""
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
