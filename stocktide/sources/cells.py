"""Parse headers, timestamps and numbers from the cells returned by `blocks.read_blocks`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    count,
    count_if,
    get,
    nullifzero,
    posexplode_outer,
    when,
)

from stocktide.functions.text import read_number, read_timestamp, serial_timestamp


def explode_records(blocks: DataFrame) -> DataFrame:
    """Return one row per `record`, numbered from 1 per file. An empty block yields one row with a null `row_no`."""
    records = blocks.select(
        "*", posexplode_outer("records").alias("position", "record")
    )
    numbered = records.withColumn("row_no", col("rows_before") + col("position") + 1)
    return numbered.drop("records", "rows_before", "position")


def text_cell(position: Column) -> Column:
    """Return the record's cell at a zero-based position, or null if it is empty or missing."""
    return get(col("record.cells"), position)


def parse_number_cell(position: Column) -> Column:
    """Parse the cell as a signed number."""
    return read_number(text_cell(position))


def is_numeric_cell(position: Column) -> Column:
    return array_contains(col("record.numeric"), position)


def parse_timestamp_cell(
    position: Column, date_format: str | None = None, fractional_seconds: bool = False
) -> Column:
    """Parse the cell as a timestamp, from either an Excel serial date or text."""
    text = text_cell(position)
    from_serial = when(
        is_numeric_cell(position), serial_timestamp(text.try_cast("double"))
    )
    return from_serial.otherwise(read_timestamp(text, date_format, fractional_seconds))


def date_audit_aggregates() -> list[Column]:
    """Return date audit aggregates over a workbook's `row_no`, `ts`, `is_numeric_date` and `date_system` columns.

    Serial dates are always read with the 1899 epoch, so those in the 1904 date system are counted as `early_rows`.
    """
    date_system = F.max("date_system")
    n_numeric = count_if(col("ts").isNotNull() & col("is_numeric_date"))
    return [
        date_system.alias("date_system"),
        count("row_no").alias("n_rows"),
        n_numeric.alias("numeric_dates"),
        (count("ts") - n_numeric).alias("text_dates"),
        when(date_system == 1904, n_numeric).otherwise(0).alias("early_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ]


def header_position(header: Column, name: str) -> Column:
    """Return the zero-based position of the first occurrence of `name` in the header, or null if it is missing."""
    return (nullifzero(array_position(header, name)) - 1).cast("int")
