"""Resolve ledger columns and cast dates and quantities to their target types."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import StringType

from stocktide.errors import InputError
from stocktide.functions.numbers import finite_or_null
from stocktide.functions.text import read_number, read_timestamp
from stocktide.operators.partitioning import column

VALUE_COLUMNS = ("ts", "material", "qty", "item_class")
LEDGER_COLUMNS = ("row_id", *VALUE_COLUMNS)


@dataclass(frozen=True)
class LedgerLayout:
    """Column headers of a prepared ledger, and its date format if it is not year-month-day.

    With `fractional_seconds`, input timestamps may have up to nine fractional digits, truncated to microseconds.
    """

    ts: str = "requisition date"
    material: str = "Material"
    qty: str = "x1_Quantity"
    item_class: str = "x3_Class"
    date_format: str | None = None
    fractional_seconds: bool = False

    @property
    def headers(self) -> dict[str, str]:
        return {name: getattr(self, name) for name in VALUE_COLUMNS}


@dataclass(frozen=True)
class RawLayout:
    """Column headers of a raw ledger, with zero-based fallback positions for missing headers."""

    date: str = "requisition date"
    qty: str = "#Requisition"
    tag: str = "Data Type"
    date_position: int = 6
    qty_position: int = 7
    date_format: str | None = None


# Layout of a raw ledger stored as a table, where column names have no spaces.
RAW_TABLE_LAYOUT = RawLayout(
    date="requisition_date", qty="requisition_qty", tag="data_type"
)


@dataclass(frozen=True)
class RawColumns:
    """Resolved column names of a raw ledger. The first detail column is the item id."""

    details: tuple[str, ...]
    date: str
    qty: str
    tag: str | None


def require_columns(df: DataFrame, required: Sequence[str] = LEDGER_COLUMNS) -> None:
    """Fail fast with `InputError` if any required column is missing."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise InputError(f"The input lacks the columns {missing}; it has {df.columns}.")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from column names."""
    col_names = [name.strip() for name in df.columns]
    duplicates = [name for name, count in Counter(col_names).items() if count > 1]
    if duplicates:
        raise InputError(
            f"The headers {duplicates} occur twice once their padding is removed."
        )
    return df.toDF(*col_names)


def resolve_columns(
    col_names: Sequence[str], layout: RawLayout = RAW_TABLE_LAYOUT
) -> RawColumns:
    """Resolve date and quantity by header, falling back to position. All other columns except the tag are details."""

    def resolve(header: str, position: int) -> str:
        if header not in col_names and position >= len(col_names):
            raise InputError(
                f"There is neither a column {header!r} nor one at position {position}."
            )
        return header if header in col_names else col_names[position]

    date = resolve(layout.date, layout.date_position)
    qty = resolve(layout.qty, layout.qty_position)
    tag = (
        layout.tag
        if layout.tag in col_names and layout.tag not in (date, qty)
        else None
    )
    if date == qty or col_names[0] in (date, qty, tag):
        raise InputError(
            "The item id, which comes first, the date and the quantity must be three different columns."
        )
    return RawColumns(
        tuple(name for name in col_names if name not in (date, qty, tag)),
        date,
        qty,
        tag,
    )


def raw_columns(raw_df: DataFrame, layout: RawLayout = RAW_TABLE_LAYOUT) -> RawColumns:
    """Resolve a raw ledger's columns after normalizing its headers."""
    return resolve_columns(normalize_headers(raw_df).columns, layout)


def coerce_dates(
    df: DataFrame,
    col_name: str,
    date_format: str | None = None,
    fractions: bool = False,
) -> Column:
    """Convert a column to `timestamp_ntz`. Unparseable strings become null."""
    if _is_string_column(df, col_name):
        return read_timestamp(column(col_name), date_format, fractions)
    return column(col_name).cast("timestamp_ntz")


def coerce_numbers(df: DataFrame, col_name: str) -> Column:
    """Convert a column to signed doubles. Unparseable and non-finite values become null."""
    return (
        read_number(column(col_name))
        if _is_string_column(df, col_name)
        else finite_or_null(column(col_name).cast("double"))
    )


def coerce_quantity(df: DataFrame, col_name: str) -> Column:
    """Convert a column to absolute quantities, since stock issues are often booked as negative."""
    return F.abs(coerce_numbers(df, col_name))


def parse_dates(df: DataFrame, col_name: str, date_format: str | None = None) -> Column:
    """Like `coerce_dates`, but fail the job on unparseable strings and accept the fractional seconds in exports."""
    return _raise_if_unparsed(
        df, col_name, coerce_dates(df, col_name, date_format, fractions=True)
    )


def parse_numbers(df: DataFrame, col_name: str) -> Column:
    """Like `coerce_numbers`, but fail the job on unparseable strings."""
    return _raise_if_unparsed(df, col_name, coerce_numbers(df, col_name))


def parse_line_numbers(df: DataFrame, col_name: str) -> Column:
    """Cast string line numbers to long, so that line 10 does not sort before line 9."""
    return (
        _raise_if_unparsed(df, col_name, column(col_name).try_cast("long"))
        if _is_string_column(df, col_name)
        else column(col_name)
    )


def clean_ledger(raw_df: DataFrame, layout: RawLayout = RAW_TABLE_LAYOUT) -> DataFrame:
    """Select the detail columns, typed `ts` and `qty`, and the existing tag column, if any. No rows are dropped."""
    raw_df = normalize_headers(raw_df)
    cols = resolve_columns(raw_df.columns, layout)
    return raw_df.select(
        *map(column, cols.details),
        coerce_dates(raw_df, cols.date, layout.date_format).alias("ts"),
        coerce_quantity(raw_df, cols.qty).alias("qty"),
        *([column(cols.tag)] if cols.tag else []),
    )


def split_usable(
    raw_df: DataFrame, layout: RawLayout = RAW_TABLE_LAYOUT
) -> tuple[DataFrame, DataFrame]:
    """Split a ledger into cleaned rows with an item id and a valid date, and rejected raw rows with a `reason`."""
    raw_df = normalize_headers(raw_df)
    cols = resolve_columns(raw_df.columns, layout)
    item_id = column(cols.details[0])
    ts = coerce_dates(raw_df, cols.date, layout.date_format)
    reason = when(item_id.isNull(), "no_material").when(ts.isNull(), "no_date")
    valid_df = clean_ledger(raw_df, layout).filter(
        item_id.isNotNull() & col("ts").isNotNull()
    )
    return valid_df, raw_df.withColumn("reason", reason).filter(
        col("reason").isNotNull()
    )


def cleaning_losses(
    raw_df: DataFrame, keys: Sequence[str], layout: RawLayout = RAW_TABLE_LAYOUT
) -> DataFrame:
    """Count missing values, unparseable values, negative quantities and duplicate rows per group."""
    raw_df = normalize_headers(raw_df)
    cols = resolve_columns(raw_df.columns, layout)
    distinct_df = raw_df.groupBy(*map(column, raw_df.columns)).agg(
        F.count("*").alias("_copies")
    )
    ts = coerce_dates(raw_df, cols.date, layout.date_format)
    typed_df = distinct_df.withColumns(
        {"_ts": ts, "_qty": coerce_numbers(raw_df, cols.qty)}
    )
    quality_checks = {
        "missing_material": column(cols.details[0]).isNull(),
        "missing_date": column(cols.date).isNull(),
        "bad_date": column(cols.date).isNotNull() & col("_ts").isNull(),
        "missing_qty": column(cols.qty).isNull(),
        "bad_qty": column(cols.qty).isNotNull() & col("_qty").isNull(),
        "negative_qty": col("_qty") < 0,
    }
    return typed_df.groupBy(*keys).agg(
        F.sum("_copies").alias("n_rows"),
        *(
            F.sum(when(condition, col("_copies")).otherwise(0)).alias(name)
            for name, condition in quality_checks.items()
        ),
        F.sum(col("_copies") - 1).alias("repeated_rows"),
    )


def _is_string_column(df: DataFrame, col_name: str) -> bool:
    return isinstance(df.schema[col_name].dataType, StringType)


def _raise_if_unparsed(df: DataFrame, col_name: str, parsed: Column) -> Column:
    if not _is_string_column(df, col_name):
        return parsed
    error_message = concat(
        lit(f"Unreadable value in column {col_name!r}: "), column(col_name)
    )
    return coalesce(parsed, when(column(col_name) != "", raise_error(error_message)))
