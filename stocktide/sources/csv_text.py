"""Determine which commas and line breaks in a CSV byte range are inside quotes.

Only odd-length runs of quotes affect the quote state. At the start of a field, such a run toggles it: it opens a quoted
field or closes the open one. Anywhere else it resets the state to unquoted: it either closes a field or is literal
text, as in `5" pipe`. So a position is quoted if the number of toggles since the last reset is odd.
"""

import codecs
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_QUOTE, _COMMA, _RETURN, _NEWLINE = b'",\r\n'
_LINE_END = re.compile(rb"[\r\n]")
_EMPTY_LINE = r"\A[\r\n]?\z"
_EMPTY_CELLS = r'\A(""|)(,(""|))*[\r\n]?\z'
_QUOTED_FIELD = r'\A"([^"]|"")*"\z'
_PEEK_BYTES = 1 << 14


class RangeScan(NamedTuple):
    """A byte range's first record offset, the number of records that start in it, and whether it ends inside quotes."""

    first_record: int | None
    n_records: int
    ends_quoted: int


def scan_byte_range(
    file: pa.NativeFile, start: int, end: int, verbatim: bool, record_bytes: int
) -> list[RangeScan]:
    """Scan the lines that start in a byte range, once assuming they begin outside quotes and once inside.

    The header and the records that `csv_records` skips are not counted.
    """
    scan_start = _find_line_start(file, start, end)
    # The first line belongs to the first range, even if that range ends inside the byte-order mark.
    end = end if start else max(end, scan_start + 1)
    scan_end = (
        scan_start
        if scan_start >= end
        else _find_line_start(file, end, min(end + record_bytes, file.size()))
    )
    text = np.frombuffer(file.read_at(scan_end - scan_start, scan_start), np.uint8)
    line_offsets = np.unique(
        np.concatenate([[0], np.flatnonzero(_is_line_end(text)) + 1, [len(text)]])
    )
    is_counted = _should_keep_records(text, line_offsets, verbatim) & (
        (line_offsets[:-1] > 0) | (start > 0)
    )
    scans = []
    for starts_quoted in (False, True):
        quoted = _is_quoted_at(text, line_offsets, starts_quoted)
        record_starts = (scan_start + line_offsets[:-1][~quoted[:-1]][:1]).tolist()
        scans.append(
            RangeScan(
                min(record_starts, default=None),
                int(is_counted[~quoted[:-1]].sum()),
                int(quoted[-1]),
            )
        )
    return scans


def read_split(file: pa.NativeFile, start: int, end: int) -> bytes:
    """Read a record-aligned byte range as a standalone CSV file, with the header and any byte-order mark prepended."""
    header, peek_bytes = b"", _PEEK_BYTES
    while start and not header:
        header_start = _find_line_start(file, 0, start)
        text = np.frombuffer(
            file.read_at(min(peek_bytes, start - header_start), header_start), np.uint8
        )
        line_ends = np.flatnonzero(_is_line_end(text))
        record_ends = line_ends[~_is_quoted_at(text, line_ends)]
        if len(record_ends) or peek_bytes >= start:
            header = file.read_at(header_start + int(record_ends[0]) + 1, 0)
        peek_bytes *= 4
    return header + file.read_at(end - start, start)


def csv_records(content: bytes, verbatim: bool = False) -> pa.ListArray:
    """Parse UTF-8 CSV, keeping the first record and every later one with a non-empty cell. Empty cells are null.

    `verbatim` mode skips only empty lines, reads `""` as an empty string, and leaves a field with text after its
    closing quote unchanged instead of raising an error. An unclosed quote is always an error.
    """
    text = np.frombuffer(content.removeprefix(codecs.BOM_UTF8) + b"\n", np.uint8)
    separators = np.flatnonzero(_is_line_end(text) | (text == _COMMA))
    quoted = _is_quoted_at(text, separators)
    if quoted[-1] or len(text) == 1:
        raise ValueError("The file is empty, or ends within a quoted field.")
    ends = separators[~quoted]
    fields = _slice_by_offsets(
        np.delete(text, ends), np.append(0, ends - np.arange(len(ends)))
    ).cast(pa.string())
    last_fields = np.flatnonzero(text[ends] != _COMMA)
    records = pa.ListArray.from_arrays(
        np.append(0, last_fields + 1).astype(np.int32),
        _unquote_fields(fields, verbatim),
    )
    return records.filter(
        np.append(True, _should_keep_records(text, ends[last_fields] + 1, verbatim))
    )


def _is_quoted_at(
    text: np.ndarray, offsets: np.ndarray, starts_quoted: bool = False
) -> np.ndarray:
    quotes = np.flatnonzero(text == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
    odd_runs = quotes[run_starts[np.diff(run_starts, append=len(quotes)) % 2 == 1]]
    at_field_start = (
        (odd_runs == 0)
        | _is_line_end(text[odd_runs - 1])
        | (text[odd_runs - 1] == _COMMA)
    )
    flips = np.cumsum(np.append(starts_quoted, at_field_start))
    flips_at_reset = np.maximum.accumulate(
        np.where(np.append(True, at_field_start), 0, flips)
    )
    return ((flips - flips_at_reset) % 2 == 1)[odd_runs.searchsorted(offsets)]


def _unquote_fields(fields: pa.Array, verbatim: bool) -> pa.Array:
    is_quoted = pc.starts_with(fields, '"')
    quoted = fields.filter(is_quoted)
    is_valid = pc.match_substring_regex(quoted, _QUOTED_FIELD)
    if not verbatim and is_valid.false_count:
        raise ValueError("A field goes on after its closing quote.")
    unquoted = pc.if_else(
        is_valid,
        pc.replace_substring(pc.utf8_slice_codeunits(quoted, 1, -1), '""', '"'),
        quoted,
    )
    cells = pc.replace_with_mask(fields, is_quoted, unquoted) if len(quoted) else fields
    return pc.if_else(pc.equal(fields if verbatim else cells, ""), None, cells)


def _find_line_start(file: pa.NativeFile, start: int, limit: int) -> int:
    """Return the offset of the first line that begins at or after `start`, or `limit` if none begins before it."""
    if not start:
        return len(codecs.BOM_UTF8) * (
            file.read_at(len(codecs.BOM_UTF8), 0) == codecs.BOM_UTF8
        )
    for offset in range(start - 1, limit, _PEEK_BYTES):
        if match := _LINE_END.search(file.read_at(_PEEK_BYTES, offset)):
            return min(offset + match.end(), limit)
    return limit


def _should_keep_records(
    text: np.ndarray, offsets: np.ndarray, verbatim: bool
) -> np.ndarray:
    is_blank = pc.match_substring_regex(
        _slice_by_offsets(text, offsets), _EMPTY_LINE if verbatim else _EMPTY_CELLS
    )
    return ~is_blank.to_numpy(zero_copy_only=False)


def _is_line_end(text: np.ndarray) -> np.ndarray:
    """Return a mask of CR and LF bytes. Both bytes of a CRLF match, which only adds an empty line."""
    return (text == _NEWLINE) | (text == _RETURN)


def _slice_by_offsets(text: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
