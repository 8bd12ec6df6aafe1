"""Expressions for exact integer arithmetic and handling non-finite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, when

INTEGER_DECIMAL_TYPE = "decimal(38, 0)"


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, discarding the remainder."""
    return call_function("div", dividend, divisor)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)
