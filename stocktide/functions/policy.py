"""Inventory policy rules that convert predictions and forecast error into integer stock quantities.

The rounding functions require a `material` column, which is reported in the error if a quantity overflows a long.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    format_string,
    lit,
    raise_error,
    rint,
    weekday,
    when,
)

from stocktide.settings import ForecastFilter, ServicePolicy

_ROUNDING_TOLERANCE = 1e-9


def service_factor(
    item_class: Column, policy: ServicePolicy = ServicePolicy()
) -> Column:
    """Look up the service factor z for a normalized item class."""
    return _lookup(item_class, policy.factors, policy.default_factor)


def service_level(
    item_class: Column, policy: ServicePolicy = ServicePolicy()
) -> Column:
    """Look up the target service level (fraction of days covered) for a normalized item class."""
    return _lookup(item_class, policy.levels, policy.default_level)


def not_negative(value: Column) -> Column:
    """Clip negative values to 0. Unlike `greatest`, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def to_long_quantity(value: Column) -> Column:
    """Cast an integer-valued quantity to long, raising an error on overflow."""
    return _check_long_range(value).cast("long")


def round_prediction(prediction: Column) -> Column:
    """Convert a prediction to an integer quantity by clipping at 0 and rounding half to even."""
    return to_long_quantity(rint(not_negative(prediction)))


def is_closed(day: Column, config: ForecastFilter = ForecastFilter()) -> Column:
    """Check whether the date falls on a closed weekday, when no stock is issued."""
    return weekday(day).isin(list(config.closed_days))


def gate_forecast(
    prediction: Column, day: Column, config: ForecastFilter = ForecastFilter()
) -> Column:
    """Return the rounded prediction, or 0 on closed days and for predictions below the threshold."""
    return when(is_closed(day, config) | (prediction < config.threshold), 0).otherwise(
        round_prediction(prediction)
    )


def safety_stock(z: Column, sigma: Column) -> Column:
    """Compute safety stock as z times the one-day forecast error, rounded up. There is no lead-time term."""
    return _ceil_with_tolerance(z * sigma)


def recommended_plan(prediction: Column, z: Column, sigma: Column) -> Column:
    """Add the unrounded prediction and the unrounded safety stock, then round up once."""
    return _ceil_with_tolerance(prediction + z * sigma)


def _ceil_with_tolerance(value: Column) -> Column:
    """Round up with a tolerance, so floating-point error just above an integer does not add a unit."""
    return ceil(_check_long_range(value) - _ROUNDING_TOLERANCE)


def _check_long_range(value: Column) -> Column:
    error_msg = format_string(
        "Material %s needs more than can be counted; look for a mistyped quantity.",
        "material",
    )
    return when(F.abs(value) >= 2.0**63, raise_error(error_msg)).otherwise(value)


def _lookup(key: Column, mapping: Mapping[str, float], default: float) -> Column:
    return coalesce(
        *(when(key == name, float(value)) for name, value in mapping.items()),
        lit(float(default))
    )
