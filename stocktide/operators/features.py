"""The eleven model features: three calendar features, the item class, four lags and three rolling statistics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    element_at,
    greatest,
    lit,
    stddev_samp,
    when,
)

from stocktide.functions.arrays import array_mean, array_std, take_last
from stocktide.functions.dates import calendar_features
from stocktide.operators.series import (
    can_forecast,
    can_validate,
    chunked_panel,
    series_tails,
)
from stocktide.settings import (
    LAGS,
    ROLLING_MEAN_WINDOWS,
    ROLLING_STD_WINDOW,
    WARMUP_DAYS,
    ForecastSettings,
)

CALENDAR_FEATURES = ("day_of_week", "is_weekend", "month_sin")
HISTORY_FEATURES = (
    *(f"lag_{lag}" for lag in LAGS),
    *(f"mean_{size}" for size in ROLLING_MEAN_WINDOWS),
    f"std_{ROLLING_STD_WINDOW}",
)
FEATURE_COLUMNS = (*CALENDAR_FEATURES, "day_class", *HISTORY_FEATURES)
_SERIES_KEYS = ("material",)


def lag_features(
    lags: Sequence[int] = LAGS, within: Sequence[str] = _SERIES_KEYS
) -> dict[str, Column]:
    """Return lagged `qty` columns for a daily panel. Lags that precede the start of the series are null."""
    return {
        f"lag_{lag}": F.lag("qty", lag).over(_day_ordered_window(within))
        for lag in lags
    }


def rolling_mean(
    window_sizes: Sequence[int] = ROLLING_MEAN_WINDOWS,
    within: Sequence[str] = _SERIES_KEYS,
) -> dict[str, Column]:
    """Return rolling means of a panel's `qty` over the preceding days, null until the window is full."""
    return {
        f"mean_{size}": _rolling_aggregate(F.sum("qty"), size, within) / size
        for size in window_sizes
    }


def rolling_std(
    window_size: int = ROLLING_STD_WINDOW, within: Sequence[str] = _SERIES_KEYS
) -> dict[str, Column]:
    """Return the sample standard deviation of a panel's `qty` over the preceding days, null until the window is full."""
    return {
        f"std_{window_size}": _rolling_aggregate(
            stddev_samp("qty"), window_size, within
        )
    }


def model_features(
    panel_df: DataFrame,
    carry_class: bool = False,
    since: Column | None = None,
    within: Sequence[str] = _SERIES_KEYS,
) -> DataFrame:
    """Add `FEATURE_COLUMNS` to a gap-free panel and drop each series' warm-up days.

    No feature uses the current day's quantity. With `since`, only rows from that date on are returned,
    and the windows are computed over just those rows and their lookback period.
    """
    start_day = date_add("first_day", WARMUP_DAYS)
    if since is not None:
        start_day = greatest(start_day, since)
        panel_df = panel_df.filter(col("day") >= date_sub(since, WARMUP_DAYS))
    if carry_class:
        panel_df = panel_df.withColumn("day_class", col("carried_class"))
    history_cols = (
        lag_features(within=within)
        | rolling_mean(within=within)
        | rolling_std(within=within)
    )
    return panel_df.withColumns(calendar_features(col("day")) | history_cols).filter(
        col("day") >= start_day
    )


def feature_table(daily_df: DataFrame, carry_class: bool = False) -> DataFrame:
    """Compute `model_features` from daily demand in chunks, so that a long series cannot overload a single task."""
    features_df = model_features(
        chunked_panel(daily_df, WARMUP_DAYS),
        carry_class,
        within=(*_SERIES_KEYS, "chunk"),
    )
    return features_df.filter(~col("is_context")).drop("chunk", "is_context")


def split_by_date(features_df: DataFrame, split_date: date) -> DataFrame:
    """Add a `split` column: train before `split_date`, test on or after it."""
    return features_df.withColumn(
        "split", when(col("day") < lit(split_date), "train").otherwise("test")
    )


def holdout_features(
    panel_df: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Return the features for each material's trailing holdout period, numbered by `holdout_no`."""
    holdout_start = date_sub("last_day", settings.holdout_days - 1)
    holdout_df = model_features(
        panel_df.filter(can_validate(settings)),
        settings.carry_class,
        since=holdout_start,
    )
    return holdout_df.withColumn("holdout_no", datediff("day", holdout_start) + 1)


def tail_features(tail: Column) -> dict[str, Column]:
    """Compute the next day's `HISTORY_FEATURES` from an array of quantities, using 0 where the array is too short."""
    feature_specs = [
        *((lag, element_at(tail, -lag)) for lag in LAGS),
        *((size, array_mean(take_last(tail, size))) for size in ROLLING_MEAN_WINDOWS),
        (
            ROLLING_STD_WINDOW,
            array_std(take_last(tail, ROLLING_STD_WINDOW), sample=True),
        ),
    ]
    return dict(
        zip(
            HISTORY_FEATURES,
            (
                when(F.size(tail) >= min_days, value).otherwise(0.0)
                for min_days, value in feature_specs
            ),
        )
    )


def next_step_features(
    daily_df: DataFrame,
    ledger_end: Column,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Return each eligible material's features for the day after `ledger_end`, skipping its `idle_days`."""
    tails_df = (
        series_tails(daily_df, WARMUP_DAYS)
        .filter(can_forecast(settings))
        .withColumn("day", date_add(ledger_end, 1))
    )
    feature_cols = calendar_features(col("day")) | tail_features(col("tail"))
    idle_days = (datediff("day", "last_day") - 1).alias("idle_days")
    return tails_df.withColumns(feature_cols).select(
        "material", "day", idle_days, *FEATURE_COLUMNS
    )


def _day_ordered_window(within: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*within).orderBy("day")


def _rolling_aggregate(
    agg_expr: Column, window_size: int, within: Sequence[str]
) -> Column:
    return when(
        col("day_no") > window_size,
        agg_expr.over(_day_ordered_window(within).rowsBetween(-window_size, -1)),
    )
