"""Daily activity metrics for a cleaned raw ledger, and sizing of its synthetic backfill.

`keys` are the grouping columns, such as site; null keys form their own group. Everything here is derived from one
aggregation by group and day, so downstream steps do not scale with the number of rows in a group.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    greatest,
    lead,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from stocktide.functions.dates import count_days, elapsed_days, seconds_since_midnight
from stocktide.functions.numbers import INTEGER_DECIMAL_TYPE, integer_divide
from stocktide.operators.series import densify_calendar
from stocktide.operators.totals import merge_totals, exact_totals
from stocktide.settings import AugmentSettings

_AGGREGATIONS = {
    "n_rows": F.sum,
    "n_quantities": F.sum,
    "first_ts": F.min,
    "last_ts": F.max,
}


def daily_activity(cleaned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate row counts, `exact_totals` and min/max timestamps by group and day.

    Rows without a timestamp are grouped under a null day. `n_timed` counts rows timestamped after midnight.
    """
    agg_inputs = {
        "day": col("ts").cast("date"),
        "n_rows": lit(1),
        "n_quantities": col("qty").isNotNull().cast("int"),
        "n_timed": (zeroifnull(seconds_since_midnight(col("ts"))) > 0).cast("int"),
        "first_ts": col("ts"),
        "last_ts": col("ts"),
    }
    return exact_totals(
        cleaned.withColumns(agg_inputs), [*keys, "day"], n_timed=F.sum, **_AGGREGATIONS
    )


def daily_counts(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's daily row counts from its first day through its last, zero-filling missing days."""
    dated = activity.filter(col("day").isNotNull()).select(*keys, "day", "n_rows")
    return densify_calendar(dated, keys, {"n_rows": 0})


def minmax_scale(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Min-max scale the counts per group, adding `min_rows`, `max_rows` and `scaled`. A constant series maps to 0."""
    window = Window.partitionBy(*keys)
    bounds = counts.withColumns(
        {
            "min_rows": F.min("n_rows").over(window),
            "max_rows": F.max("n_rows").over(window),
        }
    )
    return bounds.withColumn(
        "scaled", (col("n_rows") - col("min_rows")) / _count_range()
    )


def minmax_inverse(scaled: Column) -> Column:
    """Invert `minmax_scale` without clipping. Requires the `min_rows` and `max_rows` columns."""
    return scaled * _count_range() + col("min_rows")


def sliding_windows(scaled: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Return the window of `size` scaled counts starting on each day, if at least one more day follows the window."""
    by_day = Window.partitionBy(*keys).orderBy("day")
    windows = scaled.select(
        *keys,
        col("day").alias("start_day"),
        (row_number().over(by_day) - 1).alias("window_no"),
        collect_list("scaled")
        .over(by_day.rowsBetween(0, size - 1))
        .alias("scaled_counts"),
        "min_rows",
        "max_rows",
        lead("day", size).over(by_day).alias("_day_after"),
    )
    return windows.filter(col("_day_after").isNotNull()).drop("_day_after")


def ledger_profile(activity: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each group's row count, time span, mean quantity and rows per day. The rate includes undated rows."""
    profile = merge_totals(activity, keys, **_AGGREGATIONS).select(
        *keys,
        zeroifnull("n_rows").alias("n_rows"),
        "first_ts",
        "last_ts",
        try_divide("qty", "n_quantities").alias("mean_qty"),
    )
    span_days = elapsed_days(col("first_ts"), col("last_ts")) + 1
    return profile.withColumns(
        {"span_days": span_days, "rows_per_day": col("n_rows") / span_days}
    )


def backfill_plan(
    profile: DataFrame, settings: AugmentSettings = AugmentSettings()
) -> DataFrame:
    """Add the number of days, segments and rows to backfill, and flag groups with a gap and enough training history."""
    window_size = settings.diffusion.window
    multiplier = Fraction(str(settings.multiplier))
    gap_days = datediff(col("first_ts").cast("date"), lit(settings.start)).cast("long")
    fill_days = when(gap_days < 0, 0).otherwise(gap_days)
    dividend = (
        col("n_rows").cast(INTEGER_DECIMAL_TYPE) * fill_days * multiplier.numerator
    )
    has_enough_history = (
        count_days(col("first_ts").cast("date"), col("last_ts").cast("date"))
        > window_size
    )
    return profile.withColumns(
        {
            "fill_days": fill_days,
            "n_segments": integer_divide(fill_days, lit(window_size)) + 1,
            "target_rows": integer_divide(
                dividend,
                col("span_days").cast(INTEGER_DECIMAL_TYPE) * multiplier.denominator,
            ),
            "can_fill": has_enough_history & (fill_days > 0),
        }
    )


def _count_range() -> Column:
    return greatest(col("max_rows") - col("min_rows"), lit(1))
