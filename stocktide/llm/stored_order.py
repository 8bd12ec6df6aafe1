"""Capture the storage order of rows in a column so that it survives later shuffles."""

import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, spark_partition_id, struct

from stocktide.operators.partitioning import column, add_row_number_from_runs


def add_storage_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number in Parquet storage order, regardless of how tasks split or combine the files.

    Input rows are not shuffled. Falls back to partition order for rows that are not read from Parquet files.
    An existing `output_col` is replaced, duplicate rows each get their own number, and empty input gives empty output.
    """
    row = struct(*map(column, df.drop(output_col).columns)).alias("row")
    try:
        metadata = df.metadataColumn("_metadata")
        indexed = df.select(
            row,
            metadata["file_path"].alias("file"),
            (metadata["row_index"] + 1).alias("in_file"),
        )
    except AnalysisException:
        return add_row_number_from_runs(
            df.select(row), spark_partition_id(), output_col
        ).select("row.*", output_col)
    # Collect and broadcast one row per file, which is no more than the scan already lists.
    # Sort by path length first, since a longer file name has a higher part number.
    row_counts = (
        indexed.groupBy("file")
        .agg(F.max("in_file").alias("rows"))
        .withColumn("length", length("file"))
    )
    files = row_counts.toArrow().sort_by(
        [("length", "ascending"), ("file", "ascending")]
    )
    preceding_rows = pc.subtract(pc.cumulative_sum(files["rows"]), files["rows"])
    offsets = df.sparkSession.createDataFrame(
        files.select(["file"]).append_column("earlier", preceding_rows)
    )
    return indexed.join(broadcast(offsets), "file").select(
        "row.*", (col("earlier") + col("in_file")).alias(output_col)
    )
