"""Ingestion jobs that load source data into tables and publish rejected inputs with their rejection reasons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit, monotonically_increasing_id

from stocktide.operators.cleaning import (
    RAW_TABLE_LAYOUT,
    LedgerLayout,
    RawLayout,
    require_columns,
    split_usable,
)
from stocktide.operators.partitioning import column
from stocktide.sources.ledger_files import (
    OK,
    audit_file_dates,
    select_files,
    load_files,
    get_rejected_files,
    validate_files,
)
from stocktide.sources.raw_workbooks import audit_workbook_dates, load_workbooks
from stocktide.sources.reports import Report, write_report
from stocktide.sources.scratch import materialize

LEDGER_TABLE = "ledger"
REFUSED_TABLE = "refused_files"
UNUSABLE_TABLE = "unusable_folders"
QUARANTINE_TABLE = "quarantine"
DATES_TABLE = "workbook_dates"
SHIFTED_TABLE = "workbooks_from_1904"


def check_files(
    files: DataFrame, output_dir: str, layout: LedgerLayout = LedgerLayout()
) -> DataFrame:
    """Validate files without loading them, publish the list of rejected files and return every file's status."""
    statuses = materialize(validate_files(files, layout), "file-statuses")
    write_report({REFUSED_TABLE: get_rejected_files(statuses)}, output_dir)
    return statuses


def audit_dates(
    files: DataFrame,
    workbooks: DataFrame,
    output_dir: str,
    layout: LedgerLayout = LedgerLayout(),
    raw_layout: RawLayout = RawLayout(),
) -> Report:
    """Publish the date system and date range of each accepted workbook in the prepared and raw ledgers.

    A second table lists the workbooks saved with the 1904 date system, whose numeric dates load 1,462 days early.
    """
    prepared = audit_file_dates(files, layout).select(
        lit("ledger_files").alias("source"), "*"
    )
    raw = audit_workbook_dates(workbooks, raw_layout).select(lit("raw_workbooks"), "*")
    audited = materialize(prepared.union(raw), "workbook-dates")
    shifted = audited.filter("date_system = 1904").select(
        "file_name", "source", "file_id", "early_rows"
    )
    return write_report(
        {DATES_TABLE: audited, SHIFTED_TABLE: shifted.orderBy(*shifted.columns)},
        output_dir,
    )


def ingest_files(
    files: DataFrame, output_dir: str, layout: LedgerLayout = LedgerLayout()
) -> Report:
    """Publish the rows of all valid CSV files and workbooks. A file with any invalid date or quantity is rejected."""
    rows, statuses = load_files(files, layout)
    return write_report(
        {LEDGER_TABLE: rows, REFUSED_TABLE: get_rejected_files(statuses)}, output_dir
    )


def ingest_folders(
    files: DataFrame, output_dir: str, layout: LedgerLayout = LedgerLayout()
) -> Report:
    """Ingest each folder's selected files as in `ingest_files`, and list the folders where none of them is valid."""
    rows, statuses = load_files(select_files(files), layout)
    folders = files.groupBy("folder").agg(count_distinct("file_id").alias("n_files"))
    unusable = folders.join(
        statuses.filter(col("status") == OK).select("folder").distinct(),
        "folder",
        "left_anti",
    )
    return write_report(
        {
            LEDGER_TABLE: rows,
            REFUSED_TABLE: get_rejected_files(statuses),
            UNUSABLE_TABLE: unusable,
        },
        output_dir,
    )


def ingest_workbooks(
    workbooks: DataFrame, output_dir: str, layout: RawLayout = RawLayout()
) -> Report:
    """Publish the leniently cleaned rows of all usable raw workbooks."""
    rows, rejected = load_workbooks(workbooks, layout)
    return write_report({LEDGER_TABLE: rows, REFUSED_TABLE: rejected}, output_dir)


def prepare_ledger(
    raw: DataFrame,
    output_dir: str,
    layout: RawLayout = RAW_TABLE_LAYOUT,
    class_column: str = "item_class",
    extra_columns: Sequence[str] = ("site",),
) -> Report:
    """Convert a raw ledger to the prepared schema and publish it, quarantining rows with no material or parseable date.

    The item ID becomes `material`, `class_column` becomes `item_class`, and `extra_columns` are passed through.
    """
    valid, rejected = split_usable(raw, layout)
    require_columns(valid, [class_column, *extra_columns])
    ledger = valid.select(
        monotonically_increasing_id().alias("row_id"),
        "ts",
        column(valid.columns[0]).alias("material"),
        "qty",
        column(class_column).alias("item_class"),
        *map(column, extra_columns),
    )
    return write_report({LEDGER_TABLE: ledger, QUARANTINE_TABLE: rejected}, output_dir)
