"""Demand profiling with exact statistics and approximate sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    date_format,
    datediff,
    element_at,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    max_by,
    percentile_approx,
    stddev_samp,
    trunc,
    when,
)

from stocktide.functions.dates import month_label
from stocktide.functions.policy import service_level
from stocktide.functions.text import normalize_class
from stocktide.operators.series import series_length, filter_series_rows
from stocktide.operators.totals import exact_totals
from stocktide.settings import ServicePolicy

QUANTILE_ACCURACY = 1000  # Rank error is at most 0.1 percent of the number of days.
DISTINCT_SKETCH_BITS = (
    14  # Gives a standard error of 0.8 percent using at most 16 KB per group.
)
MAX_TRACKED_ITEMS = 10_000  # Count error is at most about 0.02 percent of all rows.


def monthly_demand(ledger_df: DataFrame) -> DataFrame:
    """Sum `qty` per material and month."""
    rows_df = filter_series_rows(ledger_df).withColumn(
        "month", trunc(col("ts").cast("date"), "month")
    )
    return (
        exact_totals(rows_df, ["material", "month"])
        .withColumn("month", month_label(col("month")))
        .drop("bands")
    )


def demand_intermittency(daily_df: DataFrame, ledger_end: Column) -> DataFrame:
    """Measure sparsity, lumpiness and staleness per series. Idle runs use gaps between demand days, without gap filling."""
    demand_size = when(col("qty") > 0, col("qty"))
    preceding_window = (
        Window.partitionBy("material")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = coalesce(
        date_add(
            F.max(when(demand_size.isNotNull(), col("day"))).over(preceding_window), 1
        ),
        F.min("day").over(preceding_window),
        "day",
    )
    runs_df = daily_df.withColumn(
        "idle_run", datediff("day", run_start) + demand_size.isNull().cast("long")
    )
    stats_df = runs_df.groupBy("material").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count(demand_size).alias("demand_days"),
        avg(demand_size).alias("mean_size"),
        stddev_samp(demand_size).alias("size_std"),
        F.max("idle_run").alias("longest_idle_run"),
    )
    return stats_df.select(
        "material",
        series_length().alias("n_days"),
        "demand_days",
        ((series_length() - col("demand_days")) / series_length()).alias("idle_share"),
        "mean_size",
        "size_std",
        "longest_idle_run",
        datediff(ledger_end, "last_day").cast("long").alias("stale_days"),
    )


def demand_quantiles(
    panel_df: DataFrame, policy: ServicePolicy = ServicePolicy()
) -> DataFrame:
    """Estimate each material's daily demand quantiles at every service level (e.g. `p95`) and at its class's level."""
    levels = sorted({*policy.levels.values(), policy.default_level})
    stats_df = panel_df.groupBy("material").agg(
        count("*").alias("n_days"),
        normalize_class(max_by("day_class", "day")).alias("item_class"),
        percentile_approx("qty", levels, QUANTILE_ACCURACY).alias("quantiles"),
    )
    class_quantile = element_at(
        map_from_arrays(lit(levels), "quantiles"),
        service_level(col("item_class"), policy),
    )
    quantile_cols = [
        get("quantiles", i).alias(f"p{level * 100:g}") for i, level in enumerate(levels)
    ]
    return stats_df.select(
        "material",
        "n_days",
        "item_class",
        *quantile_cols,
        class_quantile.alias("class_quantile"),
    )


def active_materials(ledger_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate distinct materials per group by month, year and `all`. Longer periods merge the monthly HLL sketches."""
    monthly_df = (
        filter_series_rows(ledger_df)
        .groupBy(*keys, trunc(col("ts").cast("date"), "month").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("material", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    periods = array(month_label(col("month")), date_format("month", "yyyy"), lit("all"))
    # Union the sketch with itself so that the estimate depends only on its registers, not on row order.
    merged_sketch = hll_union_agg("sketch")
    estimate = greatest(
        hll_sketch_estimate(hll_union(merged_sketch, merged_sketch)), lit(1)
    )
    return (
        monthly_df.withColumn("period", explode(periods))
        .groupBy(*keys, "period")
        .agg(F.sum("n_rows").alias("n_rows"), estimate.alias("active_materials"))
    )


def frequent_materials(ledger_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the materials with at least `min_share` of the rows, using one fixed-size top-k sketch per task.

    The threshold is 10 percent below `min_share`, so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    k = math.ceil(1 / threshold)
    top_k = call_function(
        "approx_top_k", col("material"), lit(k), lit(max(MAX_TRACKED_ITEMS, 50 * k))
    )
    summary_df = ledger_df.filter(col("material").isNotNull()).agg(
        top_k.alias("top"), count("*").alias("total_rows")
    )
    counts_df = summary_df.select(
        inline("top").alias("material", "est_rows"), "total_rows"
    )
    share = (col("est_rows") / col("total_rows")).alias("est_share")
    return counts_df.select("material", "est_rows", share, "total_rows").filter(
        col("est_share") >= threshold
    )
