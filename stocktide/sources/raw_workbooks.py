"""Load raw ledger workbooks, which have varying layouts and are parsed leniently.

The input DataFrame has `workbook_id` (unique), `file_name` and `file_bytes`, or comes from `scan_workbooks`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_compact,
    array_distinct,
    bool_and,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from stocktide.errors import InputError
from stocktide.functions.text import strip_whitespace
from stocktide.operators.cleaning import RawLayout
from stocktide.sources import cells
from stocktide.sources.blocks import read_blocks
from stocktide.sources.ledger_files import OK
from stocktide.sources.limits import read_limits
from stocktide.sources.scratch import materialize

SOURCE_COLUMNS = ("workbook_id", "file_name")
LAYOUT_COLUMNS = ("detail_columns", "date_column", "qty_column")


def resolve_workbooks(
    workbooks: DataFrame, layout: RawLayout = RawLayout()
) -> DataFrame:
    """Return each workbook's `status` and, for valid workbooks, the id, date, quantity and detail columns."""
    id_column = get("header", 0).alias("id_column")
    roles = struct(
        id_column,
        "date_column",
        "qty_column",
        "date_position",
        "qty_position",
        "detail_columns",
    )
    resolved = (
        _resolve_block_columns(workbooks, layout)
        .groupBy(*SOURCE_COLUMNS)
        .agg(_status_column(), any_value(roles).alias("roles"))
    )
    valid_roles = when(col("status") == OK, col("roles"))
    return resolved.withColumn("roles", valid_roles).select(
        *SOURCE_COLUMNS, "status", "roles.*"
    )


def load_workbooks(
    workbooks: DataFrame, layout: RawLayout = RawLayout()
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of all valid workbooks, and the rejected workbooks with their status.

    `details` holds a row's detail cells in sheet order, and `LAYOUT_COLUMNS` hold its workbook's headers.
    Each workbook is decoded once. Unparseable dates and quantities become null.
    """
    records = materialize(_parse_records(workbooks, layout), "workbook-records")
    invalid_records = records.filter(col("fault").isNotNull())
    rejected = materialize(
        invalid_records.groupBy(*SOURCE_COLUMNS).agg(_status_column()),
        "refused-workbooks",
    )
    rows = records.filter(col("row_no").isNotNull()).join(
        rejected, "workbook_id", "left_anti"
    )
    item_id = get("details", 0).alias("item_id")
    return (
        rows.select(
            "workbook_id", "row_no", item_id, "details", "ts", "qty", *LAYOUT_COLUMNS
        ),
        rejected,
    )


def audit_workbook_dates(
    workbooks: DataFrame, layout: RawLayout = RawLayout()
) -> DataFrame:
    """Compute `date_audit_aggregates` for each valid workbook."""
    audited = (
        _parse_records(workbooks, layout)
        .groupBy(*SOURCE_COLUMNS)
        .agg(_status_column(), *cells.date_audit_aggregates())
    )
    return audited.filter(col("status") == OK).drop("status")


def as_raw_ledger(rows: DataFrame, layout: RawLayout = RawLayout()) -> DataFrame:
    """Expand loaded rows to one column per detail header, with null where a row's workbook lacks the header."""
    max_headers = read_limits(rows.sparkSession).headers
    headers = (
        rows.select(posexplode("detail_columns").alias("position", "name"))
        .groupBy("name")
        .agg(F.max("position").alias("position"))
        .orderBy("position", "name")
        .take(max_headers + 1)
    )
    if not 0 < len(headers) <= max_headers:
        raise InputError(
            f"The workbooks must have rows, and at most {max_headers} different headers."
        )
    details_by_header = map_from_arrays("detail_columns", "details")
    other_details = [
        try_element_at(details_by_header, lit(name)).alias(name)
        for name, position in headers[1:]
        if position
    ]
    item_id = col("item_id").alias(headers[0]["name"])
    return rows.select(
        item_id,
        *other_details,
        col("ts").alias(layout.date),
        col("qty").alias(layout.qty),
    )


def _parse_records(workbooks: DataFrame, layout: RawLayout) -> DataFrame:
    return cells.explode_records(_resolve_block_columns(workbooks, layout)).select(
        *SOURCE_COLUMNS,
        "readable",
        "fault",
        "date_system",
        "row_no",
        *LAYOUT_COLUMNS,
        transform("detail_positions", cells.text_cell).alias("details"),
        cells.parse_timestamp_cell(col("date_position"), layout.date_format).alias(
            "ts"
        ),
        cells.is_numeric_cell(col("date_position")).alias("is_numeric_date"),
        F.abs(cells.parse_number_cell(col("qty_position"))).alias("qty"),
    )


def _resolve_block_columns(workbooks: DataFrame, layout: RawLayout) -> DataFrame:
    """Read record blocks, resolve their column positions and set `fault` where the header is invalid."""
    header = col("header")
    date_pos = col("date_position")
    qty_pos = col("qty_position")
    positions = {
        "date_position": coalesce(
            cells.header_position(header, layout.date), lit(layout.date_position)
        ),
        "qty_position": coalesce(
            cells.header_position(header, layout.qty), lit(layout.qty_position)
        ),
    }
    has_valid_positions = (
        (greatest(date_pos, qty_pos) < size(header))
        & (least(date_pos, qty_pos) > 0)
        & (date_pos != qty_pos)
    )
    rejection_reason = (
        when(~col("readable") | (size(header) == 0), "unreadable")
        .when(size(array_distinct(header)) < size(header), "duplicate_header")
        .when(~has_valid_positions, "missing_column")
    )
    detail_positions = transform(
        header,
        lambda name, pos: when(
            (pos != date_pos) & (pos != qty_pos) & (name != layout.tag), pos
        ),
    )
    return (
        read_blocks(workbooks, SOURCE_COLUMNS)
        .withColumn(
            "header",
            transform(header, lambda name: coalesce(strip_whitespace(name), lit(""))),
        )
        .withColumns(positions)
        .withColumns(
            {"date_column": get(header, date_pos), "qty_column": get(header, qty_pos)}
        )
        .withColumns(
            {
                "fault": rejection_reason,
                "detail_positions": array_compact(detail_positions),
            }
        )
        .withColumn(
            "detail_columns",
            transform("detail_positions", lambda pos: get(header, pos)),
        )
    )


def _status_column() -> Column:
    return (
        when(bool_and("readable"), coalesce(F.max("fault"), lit(OK)))
        .otherwise("unreadable")
        .alias("status")
    )
