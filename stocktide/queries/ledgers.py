"""Queries that ingest, clean, update and export ledgers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocktide.operators.cleaning import clean_ledger, cleaning_losses
from stocktide.plans import ingest, upkeep
from stocktide.sources import tables
from stocktide.sources.ledger_files import is_csv, is_workbook
from stocktide.sources.raw_workbooks import LAYOUT_COLUMNS, resolve_workbooks
from stocktide.sources.reports import read_in_order, report_path
from stocktide.sources.scratch import new_scratch_path


def validate_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input file's validation status, with the reason for any failure."""
    status_df = ingest.check_files(
        tables.ledger_files(spark, data_dir), new_scratch_path(spark, "report")
    )
    return status_df.drop("folder", "file_name")


def ingest_csv_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid CSV files into typed rows, each with its source file and row number."""
    return _ingest_ledger(tables.ledger_files(spark, data_dir).filter(is_csv()))


def ingest_workbook_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid workbooks into typed rows, each with its source file and row number."""
    return _ingest_ledger(tables.ledger_files(spark, data_dir).filter(is_workbook()))


def scan_ledger_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all store folders into one ledger, preferring a folder's consolidated workbook over its extracts."""
    report = ingest.ingest_folders(
        tables.ledger_files(spark, data_dir), new_scratch_path(spark, "report")
    )
    return report[ingest.LEDGER_TABLE]


def resolve_workbook_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the ID, date, quantity and detail columns of each raw workbook."""
    return resolve_workbooks(tables.raw_workbooks(spark, data_dir)).drop("file_name")


def ingest_raw_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the usable raw workbooks, with detail columns and leniently parsed dates and quantities."""
    report = ingest.ingest_workbooks(
        tables.raw_workbooks(spark, data_dir), new_scratch_path(spark, "report")
    )
    return report[ingest.LEDGER_TABLE].drop(*LAYOUT_COLUMNS)


def audit_workbook_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each accepted workbook's date system, date range and number of dates parsed four years too early."""
    files_df = tables.ledger_files(spark, data_dir)
    workbooks_df = tables.raw_workbooks(spark, data_dir)
    return ingest.audit_dates(
        files_df, workbooks_df, new_scratch_path(spark, "report")
    )[ingest.DATES_TABLE].drop("file_name")


def clean_raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw ledger with parsed dates and absolute quantities, without dropping any rows."""
    return clean_ledger(tables.raw_requisitions(spark, data_dir))


def raw_ledger_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that lenient cleaning would silently discard or change, per site."""
    return cleaning_losses(tables.raw_requisitions(spark, data_dir), ["site"])


def prepare_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw rows that belong to a series to the backtest and forecast input schema."""
    report = ingest.prepare_ledger(
        tables.raw_requisitions(spark, data_dir), new_scratch_path(spark, "report")
    )
    return report[ingest.LEDGER_TABLE]


def write_sorted_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger to CSV in date order, then read it back with each row's sort position."""
    ledger_df = tables.read_requisitions(spark, data_dir)
    export_dir = new_scratch_path(spark, "export")
    upkeep.export_ledger(ledger_df, export_dir)
    exported_df = read_in_order(
        spark, f"{report_path(spark, export_dir)}/csv", ledger_df.schema, "csv"
    )
    return exported_df.select("sort_order", *ledger_df.columns)


def merge_ledger_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections and new rows into the stored ledger, and return it with each row's merge outcome."""
    ledger_table = upkeep.stored_ledger(
        spark,
        new_scratch_path(spark, "ledger"),
        tables.read_requisitions(spark, data_dir),
    )
    upkeep.merge_updates(ledger_table, tables.requisition_updates(spark, data_dir))
    return ledger_table.read().drop("loaded_at")


def refresh_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ledger updates to the stored daily panel, and return it with each day's pre-update quantity."""
    ledger_table = upkeep.stored_ledger(
        spark,
        new_scratch_path(spark, "ledger"),
        tables.read_requisitions(spark, data_dir),
    )
    panel_table = upkeep.stored_panel(
        spark, new_scratch_path(spark, "panel"), ledger_table
    )
    previous_df = panel_table.read().select(
        "material", "day", col("qty").alias("previous_qty")
    )
    upkeep.refresh_panel(
        ledger_table, panel_table, tables.requisition_updates(spark, data_dir)
    )
    return panel_table.read().join(previous_df, ["material", "day"], "left")


def _ingest_ledger(files_df: DataFrame) -> DataFrame:
    report = ingest.ingest_files(
        files_df, new_scratch_path(files_df.sparkSession, "report")
    )
    return report[ingest.LEDGER_TABLE].drop("folder", "file_name")
