"""Test helpers for building small inputs and comparing tables."""

import io
import itertools
import math
import zipfile
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from pathlib import Path
from unittest import mock
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from stocktide.sources import versions

TABLES = (
    "requisitions",
    "requisition_updates",
    "raw_requisitions",
    "ledger_files",
    "raw_workbooks",
)
LEDGER_SCHEMA = (
    "row_id bigint, ts timestamp_ntz, material bigint, qty double, item_class string"
)
FILE_HEADER = ["requisition date", "Material", "x1_Quantity", "x3_Class"]

_STOP_MESSAGE = "stopped by the test"
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def run_sql(sql: str, data_dir: str | None = None, **views) -> pa.Table:
    """Run a DuckDB query over the tables in `data_dir` and any tables passed as named views."""
    with duckdb.connect() as connection:
        for name in TABLES if data_dir else ():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in views.items():
            connection.register(name, as_arrow(table))
        return connection.sql(sql).to_arrow_table()


def sql_value(sql: str, data_dir: str | None = None, **views):
    """Run a DuckDB query and return its scalar result."""
    [(value,)] = collect_sorted_rows(run_sql(sql, data_dir, **views))
    return value


def as_arrow(table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def collect_sorted_rows(table) -> list[tuple]:
    """Collect a table's rows in a deterministic order, with nulls first."""
    return sorted(
        zip(*(column.to_pylist() for column in as_arrow(table).columns)), key=_sort_key
    )


def read_stored_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of a Parquet table, ordered by file name and row index."""
    return [
        row[2:]
        for row in collect_sorted_rows(
            df.select("_metadata.file_name", "_metadata.row_index", *columns)
        )
    ]


def column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, from_arrow_type(f.type, prefer_timestamp_ntz=True).simpleString())
        for f in table.schema
    ]


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual = as_arrow(actual)
    expected = as_arrow(expected)
    assert column_types(actual) == column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def make_ledger(spark, *series: tuple) -> DataFrame:
    """Build a ledger from `(material, last_day, quantities, item_class)` tuples, one row per consecutive day."""
    rows = [
        (
            at_hour(last_day - timedelta(days=day_offset)),
            material,
            float(qty),
            item_class,
        )
        for material, last_day, quantities, item_class in series
        for day_offset, qty in enumerate(reversed(quantities))
    ]
    return spark.createDataFrame(
        [(row_id, *row) for row_id, row in enumerate(rows)], LEDGER_SCHEMA
    )


def at_hour(day: date, hour: int = 9) -> datetime:
    return datetime.combine(day, time(hour))


@contextmanager
def stop_before_commit(successful_commits: int = 0):
    """Allow `successful_commits` commits, then inject a failure and assert that the enclosed job raises it.

    The failure occurs after the next version's files are written but before they are committed.
    """
    original_commit = versions.create_marker
    commit_counter = itertools.count()

    def commit_or_fail(spark, location):
        if next(commit_counter) == successful_commits:
            raise RuntimeError(_STOP_MESSAGE)
        original_commit(spark, location)

    with mock.patch.object(versions, "create_marker", commit_or_fail), pytest.raises(
        Exception, match=_STOP_MESSAGE
    ):
        yield


@contextmanager
def stop_after_commit():
    """Inject a failure immediately after the first commit and assert that the enclosed job raises it."""
    original_commit = versions.create_marker

    def commit_and_fail(spark, location):
        original_commit(spark, location)
        raise RuntimeError(_STOP_MESSAGE)

    with mock.patch.object(versions, "create_marker", commit_and_fail), pytest.raises(
        Exception, match=_STOP_MESSAGE
    ):
        yield


@contextmanager
def unreadable(files: Iterable[Path]):
    """Temporarily overwrite files with zeros so that any job that reads them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def workbook(rows: list[list], shared: bool = True) -> bytes:
    """Build an XLSX workbook with `rows` in its first tab, preserving text and numeric types and omitting None cells."""
    shared_strings = []

    def render_cell(address, value):
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number, values):
        cells = (
            render_cell(f"{chr(ord('A') + col_index)}{row_number}", value)
            for col_index, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    rows_xml = "".join(
        render_row(row_number, values)
        for row_number, values in enumerate(rows, start=1)
    )
    return workbook_from_xml(rows_xml, "".join(shared_strings))


def workbook_from_xml(rows: str, shared_strings: str = "") -> bytes:
    """Build a two-tab XLSX workbook from row XML, storing the first tab as `sheet2.xml`."""
    targets = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
    ]
    targets += [("sharedStrings", "sharedStrings.xml")] if shared_strings else []
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(targets, start=1)
    )
    sheets_xml = '<sheet name="Ledger" sheetId="2" r:id="rId2"/><sheet name="Notes" sheetId="1" r:id="rId1"/>'
    members = {
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{relationships}</Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData><row/></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def repack_workbook(
    workbook_bytes: bytes,
    compression: int = zipfile.ZIP_DEFLATED,
    date1904: str | None = None,
) -> bytes:
    """Rewrite a workbook with the given ZIP compression method, optionally setting its `date1904` flag."""
    properties_xml = (
        f'<workbookPr date1904="{date1904}"/>'.encode() if date1904 else b""
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook_bytes)) as source, zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name in source.namelist():
            archive.writestr(
                name,
                source.read(name).replace(b"<sheets>", properties_xml + b"<sheets>"),
            )
    return buffer.getvalue()


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (0,) if value is None else (1, value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
