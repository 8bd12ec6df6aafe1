"""Select and strictly validate the prepared ledger's input files, and parse them into typed rows.

A files DataFrame has `file_id` (sortable), `folder` and `file_name`. It has either one row per file, with its
`file_bytes`, or one row per byte range from `scan_directory`, which tasks read directly from storage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from stocktide.operators.cleaning import VALUE_COLUMNS, LedgerLayout
from stocktide.sources import cells
from stocktide.sources.blocks import read_blocks
from stocktide.sources.scratch import Materializer, materialize

# The consolidated workbook that supersedes all other files in its folder.
PREFERRED_FILE = "Ready.xlsx"
SOURCE_COLUMNS = ("folder", "file_name", "file_id")
OK = "ok"


def is_csv() -> Column:
    return col("file_name").endswith(".csv")


def is_workbook() -> Column:
    return col("file_name").endswith(".xlsx")


def find_consolidated_folders(
    files: DataFrame, preferred: str = PREFERRED_FILE
) -> DataFrame:
    """Return the folders that contain the preferred file, whether or not it is valid."""
    return files.filter(col("file_name") == preferred).select("folder")


def select_files(
    files: DataFrame,
    consolidated: DataFrame | None = None,
    preferred: str = PREFERRED_FILE,
) -> DataFrame:
    """Select only the preferred file from consolidated folders, and every CSV file and workbook from the others."""
    if consolidated is None:
        consolidated = find_consolidated_folders(files, preferred)
    is_superseded = (col("folder") == col("consolidated")) & (
        col("file_name") != preferred
    )
    return files.filter(is_csv() | is_workbook()).join(
        consolidated.toDF("consolidated"), is_superseded, "left_anti"
    )


def validate_files(
    files: DataFrame, layout: LedgerLayout = LedgerLayout()
) -> DataFrame:
    """Return each file's `status`, `n_rows` and `bad_rows`. Only CSV files and workbooks are opened."""
    ignored = files.filter(~(is_csv() | is_workbook())).select(
        *SOURCE_COLUMNS, lit("ignored").alias("status")
    )
    return _compute_file_statuses(_parse_records(files, layout)).unionByName(
        ignored, allowMissingColumns=True
    )


def audit_file_dates(
    files: DataFrame, layout: LedgerLayout = LedgerLayout()
) -> DataFrame:
    """Compute the `date_audit_aggregates` for each valid workbook."""
    workbooks = _parse_records(files.filter(is_workbook()), layout).groupBy(
        "file_id", "file_name"
    )
    is_valid = bool_and(col("readable") & ~col("lacks_column") & ~col("is_bad"))
    return (
        workbooks.agg(is_valid.alias("is_valid"), *cells.date_audit_aggregates())
        .filter("is_valid")
        .drop("is_valid")
    )


def load_files(
    files: DataFrame,
    layout: LedgerLayout = LedgerLayout(),
    store: Materializer = materialize,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of all valid files, and the status of every CSV file and workbook. Each file is decoded once."""
    records = store(_parse_records(files, layout), "file-records")
    statuses = store(_compute_file_statuses(records), "file-statuses")
    valid_rows = records.filter(col("row_no").isNotNull()).join(
        get_rejected_files(statuses), "file_id", "left_anti"
    )
    return valid_rows.select(*SOURCE_COLUMNS, "row_no", *VALUE_COLUMNS), statuses


def get_rejected_files(statuses: DataFrame) -> DataFrame:
    """Return the files excluded from the load, with the reason in `status`."""
    return statuses.filter(col("status") != OK)


def as_ledger(df: DataFrame) -> DataFrame:
    """Convert loaded rows to a prepared ledger, whose `row_id` breaks timestamp ties by file and then row number."""
    return df.select(struct("file_id", "row_no").alias("row_id"), *VALUE_COLUMNS)


def _parse_records(files: DataFrame, layout: LedgerLayout) -> DataFrame:
    positions = {
        f"{name}_at": cells.header_position(col("header"), text)
        for name, text in layout.headers.items()
    }
    blocks = read_blocks(
        files.filter(is_csv() | is_workbook()), SOURCE_COLUMNS, is_csv()
    ).withColumns(positions)
    ts_pos, material_pos, qty_pos, class_pos = map(col, positions)
    parsed = cells.explode_records(blocks).withColumns(
        {
            "ts": cells.parse_timestamp_cell(
                ts_pos, layout.date_format, layout.fractional_seconds
            ),
            "material": cells.text_cell(material_pos),
            "qty": cells.parse_number_cell(qty_pos),
            "item_class": cells.text_cell(class_pos),
        }
    )
    has_missing_column = (
        ts_pos.isNull() | material_pos.isNull() | qty_pos.isNull() | class_pos.isNull()
    )
    invalid_ts = (
        col("ts").isNull()
        & cells.text_cell(ts_pos).isNotNull()
        & ~cells.is_numeric_cell(ts_pos)
    )
    invalid_qty = col("qty").isNull() & cells.text_cell(qty_pos).isNotNull()
    flags = [
        "readable",
        has_missing_column.alias("lacks_column"),
        (invalid_ts | invalid_qty).alias("is_bad"),
    ]
    date_audit_columns = [
        "date_system",
        cells.is_numeric_cell(ts_pos).alias("is_numeric_date"),
    ]
    return parsed.select(
        *SOURCE_COLUMNS, "row_no", *VALUE_COLUMNS, *flags, *date_audit_columns
    )


def _compute_file_statuses(records: DataFrame) -> DataFrame:
    file_error = when(~bool_and("readable"), "unreadable").when(
        bool_or("lacks_column"), "missing_column"
    )
    return records.groupBy(*SOURCE_COLUMNS).agg(
        file_error.when(bool_or("is_bad"), "bad_value").otherwise(OK).alias("status"),
        when(file_error.isNull(), count("row_no")).alias("n_rows"),
        when(file_error.isNull(), count_if("is_bad")).alias("bad_rows"),
    )
