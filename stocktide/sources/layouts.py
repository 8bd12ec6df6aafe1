"""Write rows with different layouts as one CSV ledger per layout, in a single job regardless of the layout count."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    monotonically_increasing_id,
    spark_partition_id,
    transform,
    when,
)

from stocktide.functions.text import quoted


def layout_name(headers: Column) -> Column:
    """Return the partition folder name for an array of headers. Readers detect the format by its `.csv` suffix."""
    return concat(md5(_format_csv_line(headers)), lit(".csv"))


def write_by_layout(df: DataFrame, headers: Column, cells: Column, path: str) -> None:
    """Write each row's string `cells` to `path/layout=<name>`, sorted by `ts` with nulls last.

    Every file starts with the `headers` of its layout.
    """
    lines = df.select(
        layout_name(headers).alias("layout"),
        "ts",
        headers.alias("headers"),
        cells.alias("cells"),
    )
    # Break ties by source partition, so that a skewed timestamp can be spread across many tasks.
    ordered = lines.withColumn("source", spark_partition_id()).orderBy(
        "layout", asc_nulls_last("ts"), "source"
    )
    schema = (
        "layout string, headers array<string>, cells array<string>, opens_file boolean"
    )
    flagged = ordered.select("layout", "headers", "cells").mapInArrow(
        _mark_first_rows, schema
    )
    text = concat_ws(
        "\n",
        when(col("opens_file"), _format_csv_line(col("headers"))),
        _format_csv_line(col("cells")),
    )
    indexed = flagged.select(
        "layout", text.alias("text"), monotonically_increasing_id().alias("place")
    )
    indexed.sortWithinPartitions("layout", "place").drop("place").write.partitionBy(
        "layout"
    ).text(path)


def _format_csv_line(cells: Column) -> Column:
    """Format cells as a CSV line. Null becomes an empty field and an empty string "", as in the other CSV output."""
    return array_join(transform(cells, quoted), ",", "")


def _mark_first_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    previous_layout = None
    for batch in batches:
        layouts = batch["layout"].to_numpy(zero_copy_only=False)
        yield batch.append_column(
            "opens_file", pa.array(layouts != np.append(previous_layout, layouts[:-1]))
        )
        previous_layout = layouts[-1]
