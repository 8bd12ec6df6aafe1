"""Stream the cell values of an XLSX workbook. Spark has no built-in reader for this format."""

import math
import posixpath
import re
from collections.abc import Callable, Iterator
from decimal import Decimal
from itertools import chain, islice
from string import digits
from xml.etree import ElementTree
from zipfile import ZipFile

from stocktide.sources.limits import ReadLimits

# Prefix of an unresolved shared string reference. The character is illegal in XML, so it never occurs in real text.
SHARED_STRING_MARKER = "\uffff"

_MAX_SHEET_COLUMNS = 16_384
_PARSE_CHUNK_BYTES = 1 << 16
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-F]|005F)_")

# A row's cells (None where empty) and the positions of those that the workbook stores as numbers.
Record = tuple[list[str | None], list[int]]


def read_sheet_rows(
    archive: ZipFile, limits: ReadLimits = ReadLimits()
) -> Iterator[Record]:
    """Yield the rows of a workbook's first sheet in tab order, starting with row 1 even if it is blank.

    If `has_large_shared_strings` is true, the strings are not kept in memory, and a cell that uses one holds
    `SHARED_STRING_MARKER` followed by the string's index.
    """
    string_lookup = _build_string_lookup(archive, limits)
    rows = _iter_elements(
        archive, _find_first_sheet(archive)[0], "sheetData", "row", limits
    )
    head = list(islice(rows, 1))
    if not head or head[0].get("r", "1") != "1":
        yield [], []
    for row in chain(head, rows):
        yield _parse_sheet_row(row, string_lookup)


def read_shared_strings(archive: ZipFile, limits: ReadLimits) -> Iterator[str]:
    """Iterate over a workbook's shared strings in index order."""
    member = _find_first_sheet(archive)[1]
    return map(
        _parse_rich_text,
        _iter_elements(archive, member, "sst", "si", limits) if member else (),
    )


def has_large_shared_strings(archive: ZipFile, limits: ReadLimits) -> bool:
    """Return whether the shared string table is too large to keep in memory.

    The size declared in the archive is safe to use, because reads stop at that size.
    """
    oversized = [
        member.filename
        for member in archive.infolist()
        if member.file_size > limits.string_bytes
    ]
    return bool(oversized) and _find_first_sheet(archive)[1] in oversized


def read_date_system(archive: ZipFile) -> int:
    """Return the workbook's declared date system: 1904 if the `date1904` flag is set, otherwise 1900."""
    flags = [
        settings.get("date1904")
        for settings in _iter_elements(
            archive, "xl/workbook.xml", "workbook", "workbookPr"
        )
    ]
    return 1904 if {"1", "true"} & set(flags) else 1900


def _build_string_lookup(archive: ZipFile, limits: ReadLimits) -> Callable[[int], str]:
    if not has_large_shared_strings(archive, limits):
        return list(read_shared_strings(archive, limits)).__getitem__
    is_non_empty = bytearray(map(bool, read_shared_strings(archive, limits)))
    return lambda index: (
        f"{SHARED_STRING_MARKER}{index % len(is_non_empty)}"
        if is_non_empty[index]
        else ""
    )


def _find_first_sheet(archive: ZipFile) -> tuple[str, str | None]:
    """Return the archive member names of the first sheet and the shared string table, if any."""
    targets = {}
    for rel in _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationships", "Relationship"
    ):
        member = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            member
        )
    sheets = _iter_elements(archive, "xl/workbook.xml", "sheets", "sheet")
    rel_ids = [
        value
        for sheet in sheets
        for name, value in sheet.items()
        if name.endswith("}id")
    ]
    return targets[rel_ids[0]], targets.get("sharedStrings")


def _iter_elements(
    archive: ZipFile,
    member: str,
    parent_tag: str,
    child_tag: str,
    limits: ReadLimits = ReadLimits(),
) -> Iterator[ElementTree.Element]:
    """Stream the `child_tag` children of a member's first `parent_tag`, removing each from the tree once parsed."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    buffered_bytes = 0
    path = ".//{*}" + parent_tag
    tag_suffix = "}" + child_tag
    with archive.open(member) as stream:
        while chunk := stream.read(_PARSE_CHUNK_BYTES):
            parser.feed(chunk)
            children, buffered_bytes = document.find(path), buffered_bytes + len(chunk)
            if children is not None and len(children) > 1:
                yield from (
                    child for child in children[:-1] if child.tag.endswith(tag_suffix)
                )
                del children[:-1]
                buffered_bytes = 0
            if buffered_bytes > limits.record_bytes:
                raise ValueError(f"An element of {member} is too long to hold.")
    parser.close()
    yield from document.iterfind(f"{path}/{{*}}{child_tag}")


def _parse_sheet_row(
    row: ElementTree.Element, string_lookup: Callable[[int], str]
) -> Record:
    namespace, cells, numeric_positions, position = (
        row.tag.removesuffix("row"),
        {},
        [],
        -1,
    )
    for cell in row.findall(namespace + "c"):
        cell_ref = cell.get("r")
        cell_type = cell.get("t", "n")
        text = cell.findtext(namespace + "v")
        position = (
            _column_position(cell_ref.rstrip(digits)) if cell_ref else position + 1
        )
        if cell_type == "inlineStr":
            text = "".join(map(_parse_rich_text, cell.findall(namespace + "is")))
        elif text and cell_type == "s":
            text = string_lookup(int(text))
        elif text and cell_type == "b":
            text = "TRUE" if text == "1" else "FALSE"
        elif text and cell_type == "n" and math.isfinite(number := float(text)):
            numeric_positions.append(position)
            text = str(round(Decimal(text))) if number.is_integer() else text
        if text:
            cells[position] = text
    return [
        cells.get(position) for position in range(max(cells, default=-1) + 1)
    ], numeric_positions


def _column_position(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= _MAX_SHEET_COLUMNS:
        raise ValueError(f"{letters} names no column")
    return number - 1


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Concatenate plain text and formatted runs, skipping phonetic guides."""
    nodes = (
        node
        for child in item
        for node in (child if child.tag.endswith("}r") else [child])
    )
    text = "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
