"""Readers for the five Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_requisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prepared ledger: `row_id, ts, material, qty, item_class, site, note, loaded_at`."""
    return spark.read.parquet(f"{data_dir}/requisitions.parquet")


def requisition_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read updates to ledger lines: `update_id` and the ledger's columns."""
    return spark.read.parquet(f"{data_dir}/requisition_updates.parquet")


def raw_requisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ledger: six detail columns, date and quantity as strings, and an existing provenance tag."""
    return spark.read.parquet(f"{data_dir}/raw_requisitions.parquet")


def ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger files sent by the stores: `file_id, folder, file_name, modified_at, file_bytes`."""
    return spark.read.parquet(f"{data_dir}/ledger_files.parquet")


def raw_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ledger workbooks: `workbook_id, file_name, modified_at, file_bytes`."""
    return spark.read.parquet(f"{data_dir}/raw_workbooks.parquet")
