"""Split an uncompressed or gzipped WARC file into records, resynchronizing after corrupt regions."""

import io
import re
import zlib
from collections.abc import Iterator
from itertools import groupby
from typing import BinaryIO

from stocktide.llm.warc_format import RECORD_END, block_length, parse_message

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_NON_PADDING_PATTERN = rb"[^\x00]"
_READ_BYTES = 1 << 14


def iter_records(file: BinaryIO) -> Iterator[bytes | None]:
    """Yield the records of a seekable file, with a single None for each corrupt region.

    Crawlers compress each record as a separate gzip member, so only the corrupted records are lost. If the whole file
    is a single member, all subsequent records are lost too.
    """
    is_gzip = _read_at(file, 0).startswith(_GZIP_MAGIC)
    file.seek(0)
    for is_readable, group in groupby(
        _iter_gzip_records(file) if is_gzip else _iter_uncompressed_records(file), bool
    ):
        yield from group if is_readable else [None]


class _GzipMemberReader(io.RawIOBase):
    """Stream that decompresses consecutive gzip members. `member` is the start offset of the current member."""

    def __init__(self, file: BinaryIO, offset: int):
        self.packed = file
        self.member = offset
        self.position = offset
        self.unpacker = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data:
            if self.unpacker.eof:
                if (
                    offset := _find_pattern(
                        self.packed, _NON_PADDING_PATTERN, self.position
                    )
                ) is None:
                    return 0
                self.member, self.position, self.unpacker = (
                    offset,
                    offset,
                    zlib.decompressobj(_GZIP_WBITS),
                )
            compressed = _read_at(self.packed, self.position)
            data = self.unpacker.decompress(compressed, len(buffer))
            self.position += len(compressed) - len(
                self.unpacker.unused_data or self.unpacker.unconsumed_tail
            )
            if not (compressed or data or self.unpacker.eof):
                raise EOFError("the gzip member is cut short")
        buffer[: len(data)] = data
        return len(data)


def _iter_gzip_records(file: BinaryIO) -> Iterator[bytes | None]:
    offset = 0
    while offset is not None:
        reader = _GzipMemberReader(file, offset)
        try:
            yield from _iter_uncompressed_records(
                io.BufferedReader(reader, _READ_BYTES)
            )
            return
        except (EOFError, zlib.error):
            yield None
            offset = _find_pattern(file, _GZIP_MAGIC, reader.member + 1)


def _read_at(file: BinaryIO, offset: int) -> bytes:
    file.seek(offset)
    return file.read(_READ_BYTES)


def _find_pattern(file: BinaryIO, pattern: bytes, offset: int) -> int | None:
    """Return the offset of the next match, or None. Matches must be no longer than the gzip magic bytes."""
    while chunk := _read_at(file, offset):
        if match := re.search(pattern, chunk):
            return offset + match.start()
        offset += max(len(chunk) - len(_GZIP_MAGIC), 1)
    return None


def _iter_uncompressed_records(stream: BinaryIO) -> Iterator[bytes | None]:
    while line := stream.readline():
        if line.strip():
            yield _read_record(line, stream) if line.startswith(b"WARC/") else None


def _read_record(first_line: bytes, stream: BinaryIO) -> bytes | None:
    """Read one record. The block is read in chunks so that a corrupt length cannot allocate more than the file size."""
    parts = [first_line]
    while parts[-1].strip():
        parts.append(stream.readline())
    try:
        remaining = block_length(parse_message(b"".join(parts)))
    except ValueError:
        return None
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        parts.append(chunk)
        remaining -= len(chunk)
    return b"".join(parts if remaining else [*parts, RECORD_END])
