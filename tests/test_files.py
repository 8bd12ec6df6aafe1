"""Tests for reading CSV files and workbooks. All input files, including the corrupt ones, are synthetic."""

import csv
import io
import tracemalloc
import zipfile
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat_ws, spark_partition_id

from stocktide.errors import InputError
from stocktide.operators.cleaning import (
    RawLayout,
    clean_ledger,
    normalize_headers,
    resolve_columns,
)
from stocktide.operators.series import daily_demand
from stocktide.plans import ingest
from stocktide.queries import ledgers
from stocktide.session import session_settings
from stocktide.sources import blocks, formats
from stocktide.sources.csv_text import csv_records
from stocktide.sources.ledger_files import load_files, validate_files
from stocktide.sources.limits import ReadLimits
from stocktide.sources.raw_workbooks import LAYOUT_COLUMNS
from stocktide.sources.reports import read_report
from stocktide.sources.scan import scan_directory, scan_ledger, scan_raw_ledger
from stocktide.sources.tables import ledger_files, raw_workbooks, read_requisitions
from tests.awkward import RAW_HEADER
from tests.support import (
    FILE_HEADER,
    repack_workbook,
    collect_sorted_rows,
    workbook,
    workbook_from_xml,
)

HEADER = ",".join(FILE_HEADER).encode() + b"\n"
GOOD_ROW = b"2024-01-01,7,1,A\n"
GRIDS = st.lists(
    st.lists(st.none() | st.text('a ,"\n<&ก\t', min_size=1), max_size=5),
    min_size=1,
    max_size=5,
)


def make_files_df(spark, *files):
    rows = [
        (file_id, "store", name, content)
        for file_id, (name, content) in enumerate(files)
    ]
    return spark.createDataFrame(
        rows, "file_id long, folder string, file_name string, file_bytes binary"
    )


def sheet_rows(content):
    return list(formats.read_sheet_rows(zipfile.ZipFile(io.BytesIO(content))))


def as_csv(rows, encoding="utf-8", **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode(encoding)


@given(GRIDS, st.booleans())
@settings(deadline=None)
def test_cells_round_trip_through_csv_and_xlsx(grid, variant):
    def non_empty_cells(rows):
        return [{index: cell for index, cell in enumerate(row) if cell} for row in rows]

    csv_bytes = as_csv(
        grid,
        "utf-8-sig" if variant else "utf-8",
        lineterminator="\r\n" if variant else "\n",
    )
    assert non_empty_cells(csv_records(csv_bytes).to_pylist()) == non_empty_cells(
        [grid[0], *filter(any, grid[1:])]
    )
    assert non_empty_cells(
        row for row, _ in sheet_rows(workbook(grid, shared=variant))
    ) == non_empty_cells(grid)


def test_parses_all_sheet_cell_types():
    row_xml = """
        <row r="1"><c t="s"><v>0</v></c><c><v>4.000117591E9</v></c><c t="b"><v>1</v></c><c s="1"/>
        <c t="str"><f>A1</f><v>sum</v></c><c t="e"><v>#N/A</v></c><c r="AA1"><v>-0.25</v></c></row>
    """
    strings_xml = "<si><r><rPr/><t>two</t></r><r><t>_x000D_runs</t></r><rPh><t>reading aid</t></rPh></si>"
    assert sheet_rows(workbook_from_xml(row_xml, strings_xml)) == [
        (
            [
                "two\rruns",
                "4000117591",
                "TRUE",
                None,
                "sum",
                "#N/A",
                *[None] * 20,
                "-0.25",
            ],
            [1, 26],
        )
    ]


def test_validation_assigns_first_matching_status(spark):
    many_rows = GOOD_ROW * (2 * blocks.BLOCK_ROWS)
    cases = [
        ("a.CSV", HEADER, "ignored", None, None),
        ("a.csv", b"", "unreadable", None, None),
        ("a.csv", HEADER + b"2024-01-01,\xff,1,A\n", "unreadable", None, None),
        (
            "a.csv",
            HEADER + many_rows + b'2024-01-01,"cut off',
            "unreadable",
            None,
            None,
        ),
        (
            "a.csv",
            HEADER + 10 * many_rows + b"\xff\n" + many_rows,
            "unreadable",
            None,
            None,
        ),
        ("a.xlsx", HEADER, "unreadable", None, None),
        ("a.xlsx", workbook([FILE_HEADER])[:-30], "unreadable", None, None),
        (
            "a.xlsx",
            workbook_from_xml('<row><c t="s"><v>9</v></c></row>'),
            "unreadable",
            None,
            None,
        ),
        ("a.xlsx", workbook_from_xml("<row><c>"), "unreadable", None, None),
        (
            "a.csv",
            HEADER.replace(b"Material", b"material") + b"pending,7,1,A\n",
            "missing_column",
            None,
            None,
        ),
        ("a.xlsx", workbook([]), "missing_column", None, None),
        ("a.csv", b"\n" + HEADER, "missing_column", None, None),
        (
            "a.csv",
            HEADER + b"pending,7,2d,A\n2024-01-01,7, ,A\n" + GOOD_ROW,
            "bad_value",
            3,
            2,
        ),
        ("a.csv", HEADER + b"45292,7,1,A\n", "bad_value", 1, 1),
        ("a.xlsx", workbook([FILE_HEADER, ["45292", 7, 1, "A"]]), "bad_value", 1, 1),
        (
            "a.xlsx",
            workbook([FILE_HEADER, [1e9, 7, 1, "A"], [], [None, ""]]),
            "ok",
            1,
            0,
        ),
        ("a.csv", HEADER, "ok", 0, 0),
        ("a.csv", HEADER + many_rows, "ok", 2 * blocks.BLOCK_ROWS, 0),
        (
            "a.csv",
            HEADER.strip() + b',x1_Quantity\n2024-01-01,7,1,A,oops\n,7\n"",,\n',
            "ok",
            2,
            0,
        ),
        ("a.csv", HEADER + b"2024-01-01,7,1," + b"A" * 300_000, "ok", 1, 0),
    ]
    status_df = validate_files(
        make_files_df(spark, *(case[:2] for case in cases))
    ).drop("folder", "file_name")
    assert collect_sorted_rows(status_df) == [
        (file_id, *case[2:]) for file_id, case in enumerate(cases)
    ]


def test_corrupt_byte_in_one_workbook_does_not_affect_other_files(spark):
    methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    valid = [
        repack_workbook(workbook([FILE_HEADER, [45292, 7, 1, "A"]]), method)
        for method in methods
    ]
    corrupt = [
        xlsx[:i] + bytes([xlsx[i] ^ 0x21]) + xlsx[i + 1 :]
        for xlsx in valid
        for i in range(len(xlsx))
    ]
    files_df = make_files_df(spark, *(("a.xlsx", xlsx) for xlsx in valid + corrupt))
    statuses = dict(
        collect_sorted_rows(validate_files(files_df).select("file_id", "status"))
    )
    assert (
        len(statuses) == len(valid + corrupt)
        and [statuses[file_id] for file_id in range(4)] == ["ok"] * 4
    )
    assert list(statuses.values()).count("unreadable") > len(corrupt) / 2


def test_shared_string_join_fallback_matches_in_memory_lookup(spark):
    rows = [
        [f"2024-01-{1 + n % 28:02}", f"M{n}", n, ["A", "", None][n % 3]]
        for n in range(700)
    ]
    many_strings = workbook([[*FILE_HEADER, ""], *rows[:300], ["", ""], *rows[300:]])
    dangling_ref = workbook_from_xml(
        '<row><c t="s"><v>900</v></c></row>', "<si><t>text</t></si>" * 900
    )
    malformed = workbook_from_xml("<row/>", "<si><t>text</t></si>" * 900 + "<si>")
    oversized_record = workbook([FILE_HEADER, [45292, "M" * 300_000, 1, "A"]])
    workbooks = [
        many_strings,
        workbook([FILE_HEADER, rows[0]]),
        dangling_ref,
        malformed,
    ]
    files = [("a.csv", HEADER + GOOD_ROW), *(("a.xlsx", xlsx) for xlsx in workbooks)]
    in_memory_rows = collect_sorted_rows(load_files(make_files_df(spark, *files))[0])
    with session_settings(
        spark,
        {"spark.stocktide.string_bytes": 2000, "spark.stocktide.record_bytes": 100_000},
    ):
        joined_df, status_df = load_files(
            make_files_df(spark, *files, ("a.xlsx", oversized_record))
        )
    assert (
        collect_sorted_rows(joined_df) == in_memory_rows and len(in_memory_rows) == 702
    )
    assert [row[3] for row in collect_sorted_rows(status_df)] == ["ok"] * 3 + [
        "unreadable"
    ] * 3


def test_large_shared_string_table_is_not_loaded_into_memory():
    archive = zipfile.ZipFile(
        io.BytesIO(workbook([[f"{n:2000}"] for n in range(10_000)]))
    )
    tracemalloc.start()
    rows = formats.read_sheet_rows(archive, ReadLimits(string_bytes=1 << 20))
    reference_count = sum(
        cells[0][0] == formats.SHARED_STRING_MARKER for cells, _ in rows
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        reference_count == 10_000
        and peak_bytes < archive.getinfo("xl/sharedStrings.xml").file_size / 5
    )


def test_date_audit_reports_date1904_flag_without_changing_dates(spark, output):
    prepared = workbook(
        [FILE_HEADER, [45292, 7, 1, "A"], ["2024-03-01", 7, 1, "A"], [None, 7, 1, "A"]]
    )
    workbooks = [
        prepared,
        *(repack_workbook(prepared, date1904=flag) for flag in ("0", "1")),
        workbook([FILE_HEADER]),
        b"damaged",
    ]
    raw = repack_workbook(
        workbook([RAW_HEADER, [*[1] * 6, 45292, 1], [*[1] * 6, "pending", 1]]),
        date1904="true",
    )
    raw_df = make_files_df(
        spark, ("raw.xlsx", raw), ("b.xlsx", prepared)
    ).withColumnRenamed("file_id", "workbook_id")
    files_df = make_files_df(
        spark, *(("a.xlsx", xlsx) for xlsx in workbooks), ("a.csv", HEADER)
    )
    report = ingest.audit_dates(files_df, raw_df, output)
    january = datetime(2024, 1, 1)
    march = datetime(2024, 3, 1)
    assert collect_sorted_rows(report[ingest.DATES_TABLE].drop("file_name")) == [
        *(
            ("ledger_files", file_id, 1900, 3, 1, 1, 0, january, march)
            for file_id in (0, 1)
        ),
        ("ledger_files", 2, 1904, 3, 1, 1, 1, january, march),
        ("ledger_files", 3, 1900, 0, 0, 0, 0, None, None),
        ("raw_workbooks", 0, 1904, 2, 1, 0, 1, january, january),
    ]
    expected_shifted = [
        ("a.xlsx", "ledger_files", 2, 1),
        ("raw.xlsx", "raw_workbooks", 0, 1),
    ]
    assert collect_sorted_rows(report[ingest.SHIFTED_TABLE]) == expected_shifted


@pytest.mark.parametrize(
    "count", [2 * blocks.BLOCK_ROWS + 5, 65_541], ids=["blocks", "pieces"]
)
def test_row_numbers_are_consecutive_in_large_file(spark, count):
    content = HEADER + b"".join(
        b"2024-01-01,7,%d,A\n\n" % (n + 1) for n in range(count)
    )
    loaded_df, _ = load_files(make_files_df(spark, ("a.csv", content)))
    assert collect_sorted_rows(loaded_df.select("row_no", "qty")) == [
        (n + 1, n + 1) for n in range(count)
    ]


def test_ledger_round_trips_through_all_file_formats(spark, small_dir):
    ledger_df = read_requisitions(spark, small_dir).select(
        "ts", col("material").cast("string"), "qty", "item_class"
    )
    rows = collect_sorted_rows(ledger_df)
    text_rows = [
        [ts and str(ts), material, qty, item_class]
        for ts, material, qty, item_class in rows
    ]
    numeric_rows = [
        [
            ts and (ts - datetime(1899, 12, 30)).total_seconds() / 86_400,
            material and int(material),
            qty,
            item_class,
        ]
        for ts, material, qty, item_class in rows
    ]
    files_df = make_files_df(
        spark,
        ("plain.csv", as_csv([FILE_HEADER, *text_rows], lineterminator="\n")),
        (
            "quoted.csv",
            as_csv(
                [row[::-1] for row in [FILE_HEADER, *text_rows]],
                "utf-8-sig",
                quoting=csv.QUOTE_ALL,
            ),
        ),
        ("text.xlsx", workbook([FILE_HEADER, *text_rows], shared=False)),
        (
            "numbers.xlsx",
            workbook([["other", *row] for row in [FILE_HEADER, *numeric_rows]]),
        ),
    )
    df = load_files(files_df)[0].drop("folder", "file_name")
    assert collect_sorted_rows(df) == [
        (file_id, n + 1, *row) for file_id in range(4) for n, row in enumerate(rows)
    ]


def test_consolidated_workbook_takes_precedence_in_folder_even_if_rejected(
    spark, awkward_dir, output
):
    report = ingest.ingest_folders(ledger_files(spark, awkward_dir), output)
    assert collect_sorted_rows(
        report[ingest.LEDGER_TABLE].groupBy("folder", "file_name").count()
    ) == [
        ("lower", "c.csv", 3),
        ("lower", "ready.xlsx", 2),
        ("plain", "a.csv", 2),
        ("plain", "b.xlsx", 2),
        ("ready", "Ready.xlsx", 4),
    ]
    rejected_df = read_report(spark, output, ingest.REFUSED_TABLE).select(
        "file_name", "status"
    )
    assert collect_sorted_rows(rejected_df) == [
        ("Ready.xlsx", "unreadable"),
        ("bad.csv", "bad_value"),
        ("empty.csv", "unreadable"),
    ]
    assert collect_sorted_rows(read_report(spark, output, ingest.UNUSABLE_TABLE)) == [
        ("broken", 2),
        ("stray", 1),
    ]


def test_loaded_rows_match_validation_counts(sample):
    statuses = collect_sorted_rows(sample(ledgers.validate_ledger_files))
    loaded = collect_sorted_rows(
        sample(ledgers.ingest_csv_ledgers)
    ) + collect_sorted_rows(sample(ledgers.ingest_workbook_ledgers))
    expected_keys = [
        (file_id, n + 1)
        for file_id, status, n_rows, _ in statuses
        if status == "ok"
        for n in range(n_rows)
    ]
    assert sorted(row[:2] for row in loaded) == expected_keys
    assert {
        row[2:] for row in collect_sorted_rows(sample(ledgers.scan_ledger_folders))
    } < set(loaded)


def test_resolves_raw_workbook_columns_by_header_or_position(spark, awkward_dir):
    by_header, unresolved = ("Item", "requisition date", "#Requisition"), (None,) * 6
    assert collect_sorted_rows(
        ledgers.resolve_workbook_columns(spark, awkward_dir)
    ) == [
        (1, "ok", *by_header, 6, 7, RAW_HEADER[:6]),
        (2, "ok", *by_header, 3, 1, ["Item"]),
        (3, "ok", "Item", "Posted", "Amount", 6, 7, RAW_HEADER[:6]),
        (4, "duplicate_header", *unresolved),
        *((workbook_id, "missing_column", *unresolved) for workbook_id in (5, 6, 7)),
        *((workbook_id, "unreadable", *unresolved) for workbook_id in (8, 9)),
        (10, "ok", *by_header, 6, 7, RAW_HEADER[:6]),
    ]


def test_retains_raw_workbook_rows_with_unparseable_values(spark, awkward_dir, output):
    report = ingest.ingest_workbooks(raw_workbooks(spark, awkward_dir), output)
    details = ["4000000001", " valve ", None, "EA", "1.5", "A"]
    assert collect_sorted_rows(report[ingest.LEDGER_TABLE].drop(*LAYOUT_COLUMNS)) == [
        (1, 1, "4000000001", details, datetime(2024, 1, 1, 6), 3),
        (1, 2, None, [None, "x", None, None, None, None], None, None),
        (2, 1, "I1", ["I1"], datetime(2024, 1, 2), 2),
        (3, 1, "4000000001", details, None, 10),
    ]
    assert [row[0] for row in collect_sorted_rows(report[ingest.REFUSED_TABLE])] == [
        4,
        5,
        6,
        7,
        8,
        9,
    ]


def test_resolves_raw_table_columns_by_header_or_position(spark):
    roles = resolve_columns(
        [*"abcdef", "Posted", "Amount", "Data Type", "g"], RawLayout()
    )
    assert (roles.details, roles.date, roles.qty, roles.tag) == (
        tuple("abcdefg"),
        "Posted",
        "Amount",
        "Data Type",
    )
    for headers in (
        list("abcdefg"),
        ["requisition date", "a", "#Requisition"],
        [*"abcdef", "#Requisition"],
    ):
        with pytest.raises(InputError):
            resolve_columns(headers, RawLayout())
    with pytest.raises(InputError, match="twice"):
        normalize_headers(spark.range(1).select("id", col("id").alias(" id")))


def test_scan_directory_includes_empty_files(spark, tmp_path):
    contents = {
        "store 1/เบิก 100%.csv": HEADER,
        "store 1/Ready.xlsx": b"",
        "store 2/deep/a+b.csv": HEADER + GOOD_ROW,
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    (tmp_path / "store 1" / "_unfinished.csv").write_bytes(HEADER)
    files_df = scan_directory(spark, str(tmp_path), f"{tmp_path}/store {{1,3}}/*")
    sizes_df = files_df.select(concat_ws("/", "folder", "file_name"), "size")
    assert collect_sorted_rows(sizes_df) == sorted(
        (f"file:{tmp_path}/{name}", len(content)) for name, content in contents.items()
    )
    assert [row[3:5] for row in collect_sorted_rows(validate_files(files_df))] == [
        ("unreadable", None),
        ("ok", 0),
        ("ok", 1),
    ]


@pytest.mark.parametrize("name", ["ledger.csv", "ledger.xlsx"])
def test_single_file_scan_preserves_row_order_and_rejects_invalid_values(
    spark, tmp_path, name
):
    path = tmp_path / name
    encode = as_csv if name.endswith(".csv") else workbook
    rows = [
        FILE_HEADER,
        ["2024-01-01", "7", "-1", "C"],
        ["2024-01-01", "7", "3", 'B,\n"'],
        [None, "7", None, None],
    ]
    path.write_bytes(encode(rows))
    assert collect_sorted_rows(
        daily_demand(scan_ledger(spark, str(path))).drop("day")
    ) == [("7", 2, 2, 'B,\n"')]
    path.write_bytes(encode([*rows, ["17/03/2023", "7", "1", "A"]]))
    with pytest.raises((InputError, PySparkException), match="17/03/2023|bad_value"):
        scan_ledger(spark, str(path)).collect()


def test_large_csv_is_split_across_partitions_by_default(spark, tmp_path):
    (tmp_path / "ledger.csv").write_bytes(
        HEADER + (GOOD_ROW + b'2024-01-01,5" pipe,1,"a,""b"\n') * 5000
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        partition_sizes = collect_sorted_rows(
            scan_ledger(spark, f"{tmp_path}/ledger.csv")
            .groupBy(spark_partition_id())
            .count()
        )
    assert (
        len(partition_sizes) > 4
        and sum(count for _, count in partition_sizes) == 10_000
    )


def test_raw_workbook_scan_aligns_columns_by_header(spark, tmp_path):
    role_headers = ["requisition date", "#Requisition"]
    (tmp_path / "a.xlsx").write_bytes(
        workbook([["Item", "Plant", *role_headers], [1, "north", 45292, -2]])
    )
    (tmp_path / "b.xlsx").write_bytes(
        workbook(
            [["Part", *role_headers, "Unit", " Plant"], [2, "x", 3, "EA", "south"]]
        )
    )
    cleaned_df = clean_ledger(*scan_raw_ledger(spark, f"{tmp_path}/*.xlsx"))
    assert cleaned_df.columns == ["Item", "Unit", "Plant", "ts", "qty"]
    assert collect_sorted_rows(cleaned_df) == [
        ("1", None, "north", datetime(2024, 1, 1), 2),
        ("2", "EA", "south", None, 3),
    ]
