"""Read a ledger from store folders, a CSV file, a workbook or a Parquet table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, struct, substring_index

from stocktide.errors import InputError
from stocktide.operators.cleaning import (
    RAW_TABLE_LAYOUT,
    LedgerLayout,
    RawLayout,
    parse_dates,
    parse_line_numbers,
    parse_numbers,
    require_columns,
)
from stocktide.operators.partitioning import column
from stocktide.sources.bucketed import BucketedTable
from stocktide.sources.byte_ranges import list_files
from stocktide.sources.csv_tables import (
    FILE_POSITION_COLUMN,
    read_csv,
    with_file_position,
)
from stocktide.sources.ledger_files import (
    as_ledger,
    is_workbook,
    load_files,
    get_rejected_files,
)
from stocktide.sources.raw_workbooks import as_raw_ledger, load_workbooks

# Matches a line that is a complete CSV record, with no unclosed quoted field.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+'
_CSV_RECORD_PATTERN = rf"\A\x{{FEFF}}?+{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"


def scan_directory(spark: SparkSession, *locations: str) -> DataFrame:
    """Recursively list the files under `locations` without opening them, using each path as `file_id`."""
    return list_files(spark, locations).select(
        col("path").alias("file_id"),
        regexp_replace("path", "/[^/]*$", "").alias("folder"),
        substring_index("path", "/", -1).alias("file_name"),
        "*",
    )


def scan_workbooks(spark: SparkSession, *locations: str) -> DataFrame:
    """Recursively list the workbooks under `locations`, using each path as `workbook_id`."""
    return (
        scan_directory(spark, *locations)
        .filter(is_workbook())
        .withColumnRenamed("file_id", "workbook_id")
    )


def scan_ledger(
    spark: SparkSession,
    path: str,
    layout: LedgerLayout = LedgerLayout(),
    multiline: bool | None = None,
) -> DataFrame:
    """Read a prepared ledger based on its file extension. An unparseable date or quantity is an error.

    Columns are resolved by their canonical name if present, otherwise by their header in `layout`.
    A CSV file of any size is split across tasks: by `read_csv` if a field contains a line break, otherwise by Spark's
    built-in reader. Pass `multiline` to skip the scan that detects this.
    """
    if path.endswith(".xlsx"):
        rows, statuses = load_files(scan_directory(spark, path), layout)
        _raise_if_rejected(get_rejected_files(statuses))
        return as_ledger(rows)
    bucketed_table = BucketedTable(spark, path, "material")
    df = (
        bucketed_table.read()
        if not path.endswith(".csv") and bucketed_table.exists()
        else _read(spark, path, multiline)
    )
    column_names = [
        name if name in df.columns else header
        for name, header in layout.headers.items()
    ]
    require_columns(df, column_names)
    ts, material, qty, item_class = column_names
    if "row_id" in df.columns:
        row_id = parse_line_numbers(df, "row_id")
    elif {"file_id", "row_no"} <= set(df.columns):
        row_id = struct("file_id", "row_no")
    else:
        row_id = col(FILE_POSITION_COLUMN)
    return df.select(
        row_id.alias("row_id"),
        parse_dates(df, ts, layout.date_format).alias("ts"),
        column(material).alias("material"),
        parse_numbers(df, qty).alias("qty"),
        column(item_class).cast("string").alias("item_class"),
    )


def scan_raw_ledger(
    spark: SparkSession,
    path: str,
    date_format: str | None = None,
    multiline: bool | None = None,
) -> tuple[DataFrame, RawLayout]:
    """Read a raw ledger based on its file extension, and return it with the layout for resolving its columns."""
    layout = RawLayout(date_format=date_format)
    if path.endswith(".xlsx"):
        rows, rejected = load_workbooks(scan_workbooks(spark, path), layout)
        _raise_if_rejected(rejected)
        return as_raw_ledger(rows, layout), layout
    df = _read(spark, path, multiline).drop(FILE_POSITION_COLUMN)
    if RAW_TABLE_LAYOUT.date in df.columns:
        layout = replace(RAW_TABLE_LAYOUT, date_format=date_format)
    return df, layout


def _read(spark: SparkSession, path: str, multiline: bool | None) -> DataFrame:
    """Read a CSV file or Parquet table, adding each row's position as `FILE_POSITION_COLUMN`."""
    if not path.endswith(".csv"):
        file_paths = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
            .select("path")
        )
        if (
            file_paths.isEmpty()
            or not file_paths.filter(col("path").rlike(r"\.(csv|xlsx)\z")).isEmpty()
        ):
            raise InputError(
                f"{path} is no Parquet table. Name CSV files and workbooks by ending, or as folders."
            )
        return with_file_position(spark.read.parquet(path))
    if multiline is None:
        line = col("value")
        multiline = (
            not spark.read.text(path)
            .filter(line.contains('"') & ~line.rlike(_CSV_RECORD_PATTERN))
            .isEmpty()
        )
    if multiline:
        return read_csv(spark, path, keep_empty_text=False)
    return with_file_position(
        spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    )


def _raise_if_rejected(rejected: DataFrame) -> None:
    first = rejected.first()
    if first:
        raise InputError(f"{first['file_name']} cannot be loaded: {first['status']}.")
