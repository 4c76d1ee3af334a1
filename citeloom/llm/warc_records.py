"""The WARC record format (ISO 28500): record serialisation and recovery of intact records from corrupt files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n")
_MEMBER_START = re.compile(re.escape(_GZIP_MAGIC))
_RECORD_START = re.compile(_MEMBER_START.pattern + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/0.18\r\n")
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "content-length")
_READ_BYTES = 16 << 10
_MAX_HEADER_BYTES = 1 << 20
_MAX_CACHED_BYTES = 4 << 20


class CorruptRecordError(Exception):
    """Raised when the bytes at an offset fail format validation."""


@dataclass(frozen=True)
class Record:
    """An intact record and the byte range that contains it in the file. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class CorruptRange:
    """A corrupt byte range of a file and its first validation error."""

    start: int
    end: int
    reason: str


def gzip_member(content: bytes, level: int) -> bytes:
    """Compress ``content`` into a single gzip member."""
    return zlib.compress(content, level, _GZIP_WBITS)


def format_record(fields: dict[str, str], block: bytes) -> bytes:
    """Serialise a record, adding the block's length and digest to the header fields."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in (fields | integrity_fields).items()
    )
    return b"".join([b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _read_at(file: BinaryIO, start: int, length: int) -> bytes:
    file.seek(start)
    return file.read(length)


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int, int]:
    """Parse the header at ``start`` and return its fields, the block start offset and the record end offset."""
    version = _VERSION_LINE.match(data, start)
    if not version:
        raise CorruptRecordError("no version line")
    end = data.find(_BLANK_LINE, start, start + _MAX_HEADER_BYTES)
    if end < 0:
        raise CorruptRecordError("unfinished header")
    fields = {}
    for line in re.sub(
        r"\r\n[ \t]+", " ", data[version.end() : end].decode(errors="replace")
    ).split("\r\n"):
        name, colon, value = line.partition(":")
        name = name.lower()
        if not colon or name in _REQUIRED_FIELDS and name in fields:
            raise CorruptRecordError("malformed header")
        fields[name] = value.strip()
    if not all(map(fields.get, _REQUIRED_FIELDS)) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptRecordError("malformed header")
    block_start = end + len(_BLANK_LINE)
    return (
        fields,
        block_start,
        block_start + int(fields["content-length"]) + len(_BLANK_LINE),
    )


def _validate_block(fields: dict[str, str], block: bytes) -> bytes:
    algorithm, _, expected = fields.get("warc-block-digest", "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, block).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptRecordError("wrong block digest")
    return block


def _read_plain_record(file: BinaryIO, start: int, file_size: int) -> Record:
    header_bytes = _read_at(file, start, _READ_BYTES)
    if _BLANK_LINE not in header_bytes:
        header_bytes = _read_at(file, start, _MAX_HEADER_BYTES)
    fields, block_start, length = _parse_header(header_bytes, 0)
    end = start + length
    if (
        end > file_size
        or _read_at(file, end - len(_BLANK_LINE), len(_BLANK_LINE)) != _BLANK_LINE
    ):
        raise CorruptRecordError("wrong content length")
    block = _read_at(file, start + block_start, int(fields["content-length"]))
    return Record(start, end, fields, _validate_block(fields, block))


class _GzipMember:
    """A gzip member, validated from ``start`` to ``end``. Small members are cached; others are decompressed again."""

    def __init__(self, file: BinaryIO, start: int):
        self._file = file
        self.start = start
        self.end = start
        self.cut_off = False
        self._kept, n_bytes = [], 0
        for chunk in self._inflate():
            n_bytes += len(chunk)
            if n_bytes <= _MAX_CACHED_BYTES:
                self._kept.append(chunk)
            else:
                self._kept = None

    def _inflate(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        position = self.start
        while not decompressor.eof and (
            compressed := _read_at(self._file, position, _READ_BYTES)
        ):
            position += len(compressed)
            try:
                yield decompressor.decompress(compressed)
            except zlib.error as error:
                raise CorruptRecordError("corrupt gzip member") from error
        self.end, self.cut_off = (
            position - len(decompressor.unused_data),
            not decompressor.eof,
        )

    def entries(self) -> Iterator[Record | CorruptRange]:
        """Yield the intact records, then one corrupt range spanning the member if it is complete but has invalid data.

        A truncated member has no checksum, so its records are accepted only if followed by the start of another.
        """
        chunks = self._inflate() if self._kept is None else iter(self._kept)
        buffer, reason = bytearray(), None

        def fill_buffer(length: int) -> int:
            while len(buffer) < length and (chunk := next(chunks, None)) is not None:
                buffer.extend(chunk)
            return len(buffer)

        while fill_buffer(_MAX_HEADER_BYTES):
            try:
                fields, block_start, record_end = _parse_header(buffer, 0)
                fill_buffer(record_end + _MAX_START_MARKER_BYTES)
                block_end = record_end - len(_BLANK_LINE)
                if buffer[block_end:record_end] != _BLANK_LINE:
                    raise CorruptRecordError("wrong content length")
                block = _validate_block(fields, bytes(buffer[block_start:block_end]))
                if not self.cut_off or _VERSION_LINE.match(buffer, record_end):
                    yield Record(self.start, self.end, fields, block)
                del buffer[:record_end]
            except CorruptRecordError as error:
                reason = reason or str(error)
                next_header = _VERSION_LINE.search(buffer, 1)
                del buffer[
                    : (
                        next_header.start()
                        if next_header
                        else max(1, len(buffer) - _MAX_START_MARKER_BYTES)
                    )
                ]
        if reason and not self.cut_off:
            yield CorruptRange(self.start, self.end, reason)


def _find_next_start(
    file: BinaryIO, position: int, file_size: int, start_pattern: re.Pattern
) -> int:
    for start in range(position, file_size, _READ_BYTES):
        match = start_pattern.search(
            _read_at(file, start, _READ_BYTES + _MAX_START_MARKER_BYTES)
        )
        if match:
            return start + match.start()
    return file_size


def recover_records(file: BinaryIO, file_size: int) -> Iterator[Record | CorruptRange]:
    """Yield an archive's records and corrupt ranges in file order.

    The archive may be uncompressed, compressed per record or compressed as a whole. After a validation error,
    scanning resumes at the next gzip member or version line; false matches only extend the corrupt range. A
    truncated member is reported as corrupt, but the records before the truncation are recovered. Memory use is
    limited to one record at a time plus some buffers.
    """
    position = 0
    corrupt_start = 0
    reason = None
    start_pattern = _RECORD_START
    while position < file_size:
        try:
            if _read_at(file, position, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                member = _GzipMember(file, position)
                entries, end = member.entries(), member.end
                if member.cut_off:
                    for record in entries:
                        # A member may store its records uncompressed, so skip version lines to avoid duplicates.
                        start_pattern = _MEMBER_START
                        yield record
                    raise CorruptRecordError("unfinished gzip member")
            else:
                entries = [_read_plain_record(file, position, file_size)]
                end = entries[0].end
        except CorruptRecordError as error:
            reason = reason or str(error)
            position = _find_next_start(file, position + 1, file_size, start_pattern)
            continue
        if reason:
            yield CorruptRange(corrupt_start, position, reason)
        yield from entries
        position = end
        corrupt_start = end
        reason = None
        start_pattern = _RECORD_START
    if reason:
        yield CorruptRange(corrupt_start, file_size, reason)
