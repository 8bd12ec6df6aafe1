"""Read CSV files into one DataFrame in parallel. Spark's built-in reader cannot split files with multiline fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    forall,
    get,
    ifnull,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    raise_error,
    size,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from stocktide.sources.blocks import read_blocks
from stocktide.sources.byte_ranges import list_files

# Sort key for file order: the file's `path`, the split (`part`) that one task read, and the `row` within that split.
FILE_POSITION_COLUMN = "_place_in_file"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    keep_empty_text: bool = True,
) -> DataFrame:
    """Read the data rows of every file matching `path`, adding `FILE_POSITION_COLUMN`.

    Columns follow `schema`, or default to the header's columns as strings. An empty field is null, and `""` is an empty
    string unless `keep_empty_text` is false. Missing cells are null, and extra cells are dropped. The job fails if a
    file is not valid UTF-8, ends inside quotes or has a different header from the others.
    """
    files = list_files(spark, [path])
    if schema is None:
        schema = spark.read.csv(path, header=True, escape='"', multiLine=True).schema
    blocks = read_blocks(
        files.filter("size > 0") if "size" in files.columns else files,
        ["path"],
        verbatim=True,
    )
    # Match by prefix, because the names Spark generates for empty or duplicate headers start with the original.
    matches = zip_with(
        lit(schema.names),
        "header",
        lambda name, raw: name.startswith(ifnull(raw, lit(""))),
    )
    header_ok = (size("header") == len(schema)) & forall(
        matches, lambda is_match: is_match
    )
    error = when(~col("readable"), "is no readable CSV file").when(
        ~header_ok, "has other headers than expected"
    )
    records = when(error.isNull(), col("records.cells")).otherwise(
        raise_error(concat_ws(" ", "path", error))
    )
    rows = blocks.select(
        "path",
        col("rows_before").alias("part"),
        posexplode(records).alias("row", "cells"),
    )
    cells = [get("cells", position) for position in range(len(schema))]
    values = cells if keep_empty_text else [nullif(cell, lit("")) for cell in cells]
    typed_columns = [
        value.cast(field.dataType).alias(field.name)
        for value, field in zip(values, schema)
    ]
    return rows.select(
        *typed_columns, struct("path", "part", "row").alias(FILE_POSITION_COLUMN)
    )


def with_file_position(df: DataFrame) -> DataFrame:
    """Add `FILE_POSITION_COLUMN` to a DataFrame that comes directly from one of Spark's built-in file readers."""
    split_keys = [
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("part"),
    ]
    return df.withColumn(
        FILE_POSITION_COLUMN,
        struct(*split_keys, monotonically_increasing_id().alias("row")),
    )
