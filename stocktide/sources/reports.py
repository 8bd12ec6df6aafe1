"""Write result tables as Parquet or CSV, individually or together as a report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, length
from pyspark.sql.types import StructType

from stocktide.errors import InputError
from stocktide.operators.partitioning import add_row_number_from_runs
from stocktide.sources.csv_tables import (
    FILE_POSITION_COLUMN,
    read_csv,
    with_file_position,
)
from stocktide.sources.versions import list_committed_versions, new_version

Report = dict[str, DataFrame]

# A CSV dialect that round-trips losslessly: null is an empty field and an empty string is "".
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_table(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Write a DataFrame to a new folder and return the written copy. Part files are ordered by `order_by`."""
    if file_format == "csv":
        options = {**_CSV_DIALECT, "timestampNTZFormat": _CSV_TIME_FORMAT, **options}
    ordered = df.orderBy(*order_by) if order_by else df
    ordered.write.format(file_format).options(**options).save(path)
    return read_table(df.sparkSession, path, df.schema, file_format)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table written by `write_table`. Without a schema, CSV columns are read as strings."""
    if file_format == "csv":
        return read_csv(spark, path, schema).drop(FILE_POSITION_COLUMN)
    return spark.read.format(file_format).load(path, schema=schema)


def read_in_order(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table like `read_table`, adding `sort_order`: a row number by file name, then position in the file."""
    if file_format == "csv":
        with_position = read_csv(spark, path, schema)
    else:
        with_position = with_file_position(read_table(spark, path, schema, file_format))
    # Part numbers can exceed their five zero-padded digits, so sort by path length first.
    run_key = format_string(
        "%06d %s %020d",
        length(f"{FILE_POSITION_COLUMN}.path"),
        f"{FILE_POSITION_COLUMN}.path",
        f"{FILE_POSITION_COLUMN}.part",
    )
    return add_row_number_from_runs(
        with_position.withColumn("_run", run_key).drop(FILE_POSITION_COLUMN),
        col("_run"),
        "sort_order",
    )


def write_report(
    tables: Mapping[str, DataFrame],
    folder: str,
    file_format: str = "parquet",
    label: str | None = None,
    **options,
) -> Report:
    """Atomically publish named tables as the folder's current report, and return the written copies."""
    spark = next(iter(tables.values())).sparkSession
    with new_version(spark, folder, label) as version:
        return {
            name: write_table(
                df, f"{version.path}/{name}", file_format=file_format, **options
            )
            for name, df in tables.items()
        }


def report_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of a folder's latest committed report, or None if there is none."""
    versions = list_committed_versions(spark, folder)
    return versions[-1].path if versions else None


def read_report(
    spark: SparkSession, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read one table from a folder's latest committed report."""
    path = report_path(spark, folder)
    if path is None:
        raise InputError(f"There is no finished report in {folder}.")
    return read_table(spark, f"{path}/{name}", None, file_format)
