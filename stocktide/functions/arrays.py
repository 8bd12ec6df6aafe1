"""Statistics over arrays of doubles, for tables with one row per series."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    greatest,
    lit,
    size,
    sqrt,
    struct,
    try_divide,
)


def take_last(values: Column, count: int) -> Column:
    """Return the last `count` elements, or the whole array if it is shorter."""
    return F.slice(values, greatest(size(values) - count + 1, lit(1)), count)


def drop_last(values: Column, count: int) -> Column:
    """Return all but the last `count` elements."""
    return F.slice(values, 1, greatest(size(values) - count, lit(0)))


def array_sum(values: Column) -> Column:
    """Return the sum, or 0 for an empty array."""
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def array_mean(values: Column) -> Column:
    """Return the mean, or null for an empty array."""
    return try_divide(array_sum(values), size(values))


def array_std(values: Column, sample: bool = False) -> Column:
    """Compute the standard deviation with Welford's algorithm, which gives exactly 0 when all values are equal."""

    def make_state(n: Column, mean: Column, m2: Column) -> Column:
        return struct(n.alias("n"), mean.alias("mean"), m2.alias("squares"))

    def update_state(acc: Column, value: Column) -> Column:
        n, delta = acc["n"] + 1, value - acc["mean"]
        return make_state(
            n, acc["mean"] + delta / n, acc["squares"] + delta * (delta - delta / n)
        )

    def finish(acc: Column) -> Column:
        return sqrt(
            try_divide(acc["squares"], greatest(acc["n"] - int(sample), lit(0.0)))
        )

    zero = lit(0.0)
    return aggregate(values, make_state(zero, zero, zero), update_state, finish)
