"""Partitioning, row numbering and join helpers that stay parallel under key skew."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from stocktide.session import task_count
from stocktide.sources.scratch import Materializer, materialize

EXPANSION_CHUNK = 65_536
TASKS_PER_SMALL_FILE = 16


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key with an explicit partition count, so adaptive execution won't coalesce small partitions."""
    return df.repartition(task_count(df.sparkSession), *keys)


def repartition_small_output(df: DataFrame) -> DataFrame:
    """Repartition a result that is much smaller than the job's input, to avoid writing many small files."""
    spark = df.sparkSession
    return df.repartition(
        max(
            spark.sparkContext.defaultParallelism,
            task_count(spark) // TASKS_PER_SMALL_FILE,
        )
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from the left side."""
    right_keys = {key: f"_right_key_{position}" for position, key in enumerate(keys)}
    join_conditions = [
        column(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_keys), join_conditions, how
    ).drop(*right_keys.values())


def join_salted(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Run `join_null_safe` on skewed keys, salting the left side with a hash of `id_col`.

    Lookup rows are replicated only for the salts that their key uses, so rare keys add no overhead.
    """
    salted_df = skewed_df.withColumn(
        "_salt", pmod(xxhash64(id_col), lit(task_count(skewed_df.sparkSession)))
    )
    replicated_df = join_null_safe(
        salted_df.select(*keys, "_salt").distinct(), lookup_df, keys
    )
    return join_null_safe(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping the dots and backticks that file headers may contain."""
    return col("`" + name.replace("`", "``") + "`")


def expand_counts(
    df: DataFrame, id_cols: Sequence[str], count_col: str, index_col: str
) -> DataFrame:
    """Explode each row into `count_col` rows, numbered from 1 in `index_col`.

    Large counts are split into chunks and shuffled before the final explode, to spread the work across tasks.
    """
    chunk_starts = sequence(lit(1).cast("long"), col(count_col), lit(EXPANSION_CHUNK))
    chunks_df = df.filter(col(count_col) > 0).withColumn(
        "_start", explode(chunk_starts)
    )
    indices = sequence(
        "_start", least(col("_start") + (EXPANSION_CHUNK - 1), col(count_col))
    )
    return (
        repartition_by_keys(chunks_df, *id_cols, "_start")
        .withColumn(index_col, explode(indices))
        .drop("_start", count_col)
    )


def add_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Add a global row number, starting at 1 in `order_by` order, without moving all rows to a single partition."""
    # A global sort samples its input first. Shuffling beforehand keeps that pass from recomputing the DataFrame.
    return add_row_number_from_runs(
        df.hint("rebalance").orderBy(*order_by),
        spark_partition_id(),
        name,
        materializer,
    )


def add_row_number_from_runs(
    df: DataFrame, run_id: Column, name: str, materializer: Materializer = materialize
) -> DataFrame:
    """Add a row number across sorted runs, such as sorted files. Each run must lie within a single partition.

    The row number is the row's position in its run plus the total size of the preceding runs. Only the
    run sizes, one per partition or file, are collected to the driver.
    """
    indexed_df = materializer(
        df.withColumns({"_run": run_id, "_place": monotonically_increasing_id()}),
        "numbered",
    )
    run_sizes_df = indexed_df.groupBy("_run").agg(
        count("*").alias("size"), F.max("_place").alias("last_place")
    )
    runs = run_sizes_df.toArrow().sort_by("_run")
    offsets = pc.subtract(pc.cumulative_sum(runs["size"]), runs["last_place"])
    run_offsets = runs.select(["_run"]).append_column("_shift", offsets)
    joined_df = indexed_df.join(df.sparkSession.createDataFrame(run_offsets), "_run")
    return joined_df.withColumn(name, col("_place") + col("_shift")).drop(
        "_run", "_place", "_shift"
    )
