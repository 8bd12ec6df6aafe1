"""Quantile binning: compute the candidate split thresholds of each ordered feature for a series' trees.

A bin ends wherever the cumulative row count over a feature's distinct values crosses the next quantile. Equal values
are never split across bins, so all the zeros of an intermittent series fall into one bin. No shuffle is needed because
each series is already a single row, with its size bounded by the calendar.

Each step operates on whole arrays, because a fold would copy the accumulated edges for every element.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    array_repeat,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from stocktide.functions.numbers import integer_divide

MIN_BIN_ROWS = 3


def feature_bin_edges(
    rows: Column, feature_names: Sequence[str], max_bins: int
) -> Column:
    """Apply `compute_bin_edges` to each named field of an array of structs."""
    columns = array(*(rows[name].cast("array<float>") for name in feature_names))
    return transform(columns, lambda values: compute_bin_edges(values, max_bins))


def compute_bin_edges(values: Column, max_bins: int) -> Column:
    """Return ascending edges that split a float array into at most `max_bins` bins.

    Each edge is the midpoint of two adjacent distinct values. The target bin size is at least `MIN_BIN_ROWS`. An empty
    or constant array has no edges.
    """

    def find_candidates(ordered: Column) -> Column:
        shifted = F.slice(ordered, 2, size(ordered))
        midpoints = zip_with(
            ordered,
            shifted,
            lambda lo, hi: when(hi > lo, (lo / 2 + hi / 2).cast("float")),
        )
        candidates = array_compact(transform(midpoints, _with_cumulative_count))
        # Pass the total as an array: Spark cannot plan a UDF whose argument has a lambda capturing another's variable.
        total = greatest(size(ordered), lit(MIN_BIN_ROWS * max_bins))
        return struct(candidates.alias("rises"), total.alias("whole"))

    def assign_quantiles(state: Column) -> Column:
        totals = array_repeat(state["whole"], size(state["rises"]))
        quantiles = zip_with(
            state["rises"]["rows"],
            totals,
            lambda n, total: integer_divide(n * max_bins, total),
        )
        return struct(
            state["rises"]["border"].alias("borders"), quantiles.alias("shares")
        )

    def select_edges(state: Column) -> Column:
        prev_quantiles = array_prepend(state["shares"], lit(0).cast("long"))
        edge_mask = zip_with(
            state["shares"],
            prev_quantiles,
            lambda current, previous: current > previous,
        )
        return array_compact(
            zip_with(
                edge_mask,
                state["borders"],
                lambda is_edge, border: when(is_edge, border),
            )
        )

    return _apply_steps(
        sort_array(values), find_candidates, assign_quantiles, select_edges
    )


def _with_cumulative_count(border: Column, position: Column) -> Column:
    return when(
        border.isNotNull(),
        struct(border.alias("border"), (position + 1).cast("long").alias("rows")),
    )


def _apply_steps(value: Column, *steps: Callable[[Column], Column]) -> Column:
    """Apply `steps` in order, evaluating each step's input only once no matter how often it is referenced."""
    return reduce(transform, steps, array(value))[0]
