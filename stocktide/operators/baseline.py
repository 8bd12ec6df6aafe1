"""Same-weekday average baseline forecast. It needs no training and uses only built-in array expressions.

Each day's prediction is the mean of the values at lags of one, two and four weeks.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    ceil,
    col,
    concat,
    count,
    date_add,
    date_sub,
    datediff,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

from stocktide.functions.arrays import array_std, array_sum, drop_last, take_last
from stocktide.functions.policy import gate_forecast, not_negative
from stocktide.functions.text import normalize_class
from stocktide.operators.metrics import error_metrics
from stocktide.operators.recursion import number_steps, pad_tail
from stocktide.operators.series import can_forecast, can_validate, series_tails
from stocktide.operators.stock import with_safety_stock
from stocktide.settings import WARMUP_DAYS, ForecastSettings, ForecastFilter

DAYS_PER_WEEK = 7
WEEKDAY_LAGS = (7, 14, 28)


def weekday_average(values: Column, index: Column) -> Column:
    """Predict the value at a zero-based `index`, which may be up to a week past the end of the array."""
    return reduce(add, (get(values, index - lag) for lag in WEEKDAY_LAGS)) / len(
        WEEKDAY_LAGS
    )


def recursive_forecast(
    history: Column,
    last_day: Column,
    n_steps: Column,
    forecast_filter: ForecastFilter = ForecastFilter(),
) -> Column:
    """Forecast the `n_steps` days after `last_day`, feeding each prediction back as that day's value.

    Every lag is at least a week, so each iteration can append a full week.
    """

    def append_week(values: Column, _: Column) -> Column:
        def forecast_day(offset: Column) -> Column:
            prediction = weekday_average(values, size(values) + offset)
            return gate_forecast(
                prediction, date_add(last_day, offset + 1), forecast_filter
            ).cast("double")

        return concat(
            values, transform(sequence(lit(0), lit(DAYS_PER_WEEK - 1)), forecast_day)
        )

    max_lag = max(WEEKDAY_LAGS)
    weeks = array_repeat(lit(0), ceil(n_steps / DAYS_PER_WEEK).cast("int"))
    return F.slice(
        aggregate(weeks, take_last(history, max_lag), append_week), max_lag + 1, n_steps
    )


def baseline_safety_stock(
    daily: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Return each eligible material's series tail, `sigma` (one-step holdout error) and resulting safety stock."""
    tail = col("tail")
    holdout_indices = sequence(size(tail) - settings.holdout_days, size(tail) - 1)
    residuals = transform(
        holdout_indices, lambda i: get(tail, i) - not_negative(weekday_average(tail, i))
    )
    sigma = when(can_validate(settings), array_std(residuals)).otherwise(
        settings.default_sigma
    )
    tails = series_tails(daily, WARMUP_DAYS + settings.holdout_days).filter(
        can_forecast(settings)
    )
    return with_safety_stock(
        tails.withColumns({"validated": can_validate(settings), "sigma": sigma}),
        settings.service,
    )


def baseline_forecast(
    daily: DataFrame,
    ledger_end: Column,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Return `forecast_qty` and `safety_stock` for each reported day, zero-padding idle days up to `ledger_end`."""
    series = baseline_safety_stock(daily, settings).withColumn("ledger_end", ledger_end)
    forecasts = _forecast_from_ledger_end(pad_tail(col("tail"), _idle_days()), settings)
    keep_cols = ["material", "item_class", "safety_stock", "ledger_end"]
    daily_forecasts = series.select(
        *keep_cols, posexplode(forecasts).alias("position", "qty")
    )
    return (
        number_steps(daily_forecasts, settings)
        .filter("reported")
        .select(
            "day",
            "material",
            "item_class",
            col("qty").cast("long").alias("forecast_qty"),
            "safety_stock",
        )
    )


def idle_tail_effect(
    daily: DataFrame,
    ledger_end: Column,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Compare each material's reported forecast total with trailing idle days zero-padded versus skipped."""

    def sum_reported_forecast(history: Column) -> Column:
        first_step = greatest(datediff(lit(settings.start), "ledger_end"), lit(1))
        window_days = (settings.end - settings.start).days + 1
        return array_sum(
            F.slice(
                _forecast_from_ledger_end(history, settings), first_step, window_days
            )
        ).cast("long")

    tails = (
        series_tails(daily, WARMUP_DAYS)
        .filter(can_forecast(settings))
        .withColumn("ledger_end", ledger_end)
    )
    totals = tails.select(
        "material",
        _idle_days().alias("idle_days"),
        sum_reported_forecast(pad_tail(col("tail"), _idle_days())).alias("padded_qty"),
        sum_reported_forecast(col("tail")).alias("spliced_qty"),
    )
    return totals.withColumn("excess_qty", col("spliced_qty") - col("padded_qty"))


def horizon_error(
    daily: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Forecast each material's holdout fully out of sample and report error metrics by class and horizon step."""
    horizon = settings.holdout_days
    tail = col("tail")
    preds = recursive_forecast(
        drop_last(tail, horizon),
        date_sub("last_day", horizon),
        lit(horizon),
        settings.gate,
    )
    errors = zip_with(
        take_last(tail, horizon), preds, lambda actual, forecast: actual - forecast
    )
    return (
        series_tails(daily, WARMUP_DAYS + horizon)
        .filter(can_validate(settings))
        .withColumn("item_class", normalize_class(col("day_class")))
        .select("item_class", posexplode(errors).alias("position", "error"))
        .groupBy("item_class", (col("position") + 1).alias("step_no"))
        .agg(
            count("*").alias("n_materials"),
            avg("error").alias("bias"),
            *reversed(error_metrics(col("error")))
        )
    )


def _idle_days() -> Column:
    return datediff("ledger_end", "last_day")


def _forecast_from_ledger_end(history: Column, settings: ForecastSettings) -> Column:
    n_steps = greatest(datediff(lit(settings.end), "ledger_end"), lit(0))
    return recursive_forecast(history, col("ledger_end"), n_steps, settings.gate)
