"""Deterministic quantity sums that are independent of row order.

Floating-point addition rounds at every step, so summing 0.1, 0.2 and -0.3 leaves an order-dependent error that a tree
model would split on. Here each quantity is treated as the decimal it was entered as and split into four seven-digit
limbs, stored as longs, which a hash aggregate sums exactly for hundreds of billions of rows. Reversals cancel exactly.

The 28 digits can represent any double within a band of eleven orders of magnitude. Most ledger quantities are in band 0
(below 1e8) with at most six decimal places, so their digits are extracted arithmetically. Only the remaining values
need a string conversion. The per-band totals are converted to doubles and summed in ascending band order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    posexplode,
    rint,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from stocktide.functions.arrays import array_sum
from stocktide.functions.numbers import (
    INTEGER_DECIMAL_TYPE,
    finite_or_null,
    integer_divide,
)

_LOWEST_POWER = -3
_BAND_POWERS = 11
_DECIMALS = 20
_LIMB = 10**7
_LIMBS = ("limb_0", "limb_1", "limb_2", "limb_3")
_MILLION = 1e6
_BAND_END = 1e8
_EXACT_DOUBLES = 2**53

# An aggregate function, such as `sum` or `max`, that can be reapplied to merge its partial results.
Aggregator = Callable[[str], Column]


def exact_totals(rows: DataFrame, keys: Sequence[str], **aggs: Aggregator) -> DataFrame:
    """Sum `qty` per key, with its per-band totals in `bands`, and aggregate each column in `aggs` with its function.

    Null, NaN and infinite quantities are treated as zero.
    """
    return merge_subtotals(subtotals(rows, keys, **aggs), keys, **aggs)


def merge_totals(
    totals: DataFrame, keys: Sequence[str], **aggs: Aggregator
) -> DataFrame:
    """Merge `exact_totals` rows by key, giving the same result as a single sum over all their quantities."""
    by_band = totals.select("*", posexplode("bands").alias("_nth", "_band")).select(
        "*", "_band.*"
    )
    first_band_only = {name: when(col("_nth") == 0, col(name)) for name in aggs}
    return merge_subtotals(
        _aggregate_by_band(by_band.withColumns(first_band_only), keys, aggs),
        keys,
        **aggs
    )


def subtotals(rows: DataFrame, keys: Sequence[str], **aggs: Aggregator) -> DataFrame:
    """Aggregate by key and band, the first stage of `exact_totals`. Needs no sort if `aggs` columns are fixed-width."""
    qty, qty_str = col("_qty"), col("_printed")
    use_fast_path = (F.abs(qty) < _BAND_END) & (rint(qty * _MILLION) / _MILLION == qty)
    band = (
        floor((_exponent(qty_str) - _LOWEST_POWER) / _BAND_POWERS) * _BAND_POWERS
    ).cast("int")
    high = coalesce(
        integer_divide(col("_digits"), lit(_LIMB**2)),
        rint(qty * _MILLION).try_cast("long"),
    )
    halves = {
        "_high": high,
        "_low": zeroifnull((col("_digits") % _LIMB**2).cast("long")),
    }
    limbs = [
        limb
        for half in map(col, halves)
        for limb in (integer_divide(half, lit(_LIMB)), half % _LIMB)
    ]
    decomposed = (
        rows.withColumn(
            "_qty", coalesce(finite_or_null(col("qty").cast("double")), lit(0.0))
        )
        .withColumn("_printed", when(~use_fast_path, qty.cast("string")))
        .withColumn("band", band)
        .withColumn(
            "_digits",
            _times_power_of_ten(qty_str, _DECIMALS - col("band")).cast(
                INTEGER_DECIMAL_TYPE
            ),
        )
        .withColumns(halves)
    )
    return _aggregate_by_band(
        decomposed.withColumns(dict(zip(_LIMBS, limbs))), keys, aggs
    )


def merge_subtotals(
    parts: DataFrame, keys: Sequence[str], **aggs: Aggregator
) -> DataFrame:
    """Merge `subtotals` by key, the second stage of `exact_totals`. Expects a few rows per key; bands may repeat."""
    collected_bands = collect_list(struct("band", *_LIMBS)).alias("bands")
    totals = parts.groupBy(*keys).agg(
        collected_bands, *(agg(name).alias(name) for name, agg in aggs.items())
    )

    def sum_band(band: Column) -> Column:
        def add_limbs(acc: Column, part: Column) -> Column:
            return struct(
                band.alias("band"),
                *((acc[limb] + part[limb]).alias(limb) for limb in _LIMBS)
            )

        zero = struct(
            band.alias("band"), *(lit(0).cast("long").alias(limb) for limb in _LIMBS)
        )
        return aggregate(
            F.filter("bands", lambda part: part["band"] == band), zero, add_limbs
        )

    is_single = size("bands") == 1
    merged = transform(sort_array(array_distinct("bands.band")), sum_band)
    totals = totals.withColumn("bands", when(is_single, col("bands")).otherwise(merged))
    return totals.withColumn("qty", array_sum(transform("bands", _as_double)))


def _aggregate_by_band(
    rows: DataFrame, keys: Sequence[str], aggs: dict[str, Aggregator]
) -> DataFrame:
    agg_exprs = (
        agg(name).alias(name)
        for name, agg in (dict.fromkeys(_LIMBS, F.sum) | aggs).items()
    )
    return rows.groupBy(*keys, "band").agg(*agg_exprs)


def _as_double(part: Column) -> Column:
    """Convert a band's total to the nearest double, with one division if its value in millionths is an exact double."""
    limb_0, limb_1, limb_2, limb_3 = (part[limb] for limb in _LIMBS)
    fits_double = (F.abs(limb_0) < _EXACT_DOUBLES // 2 // _LIMB) & (
        F.abs(limb_1) < _EXACT_DOUBLES // 2
    )
    use_fast_path = (part["band"] == 0) & (limb_2 == 0) & (limb_3 == 0) & fits_double
    unscaled = (
        (limb_0.cast(INTEGER_DECIMAL_TYPE) * _LIMB + limb_1) * _LIMB + limb_2
    ) * _LIMB + limb_3
    parsed = _times_power_of_ten(unscaled, part["band"] - _DECIMALS).cast("double")
    return when(use_fast_path, (limb_0 * _LIMB + limb_1) / _MILLION).otherwise(parsed)


def _times_power_of_ten(number: Column, power: Column) -> Column:
    """Return `number * 10**power` as a string to preserve precision. `number` may already use scientific notation."""
    text = number.cast("string")
    return concat(
        substring_index(text, "E", 1),
        lit("E"),
        (_exponent(text) + power).cast("string"),
    )


def _exponent(text: Column) -> Column:
    return when(
        text.contains("E"), substring_index(text, "E", -1).cast("int")
    ).otherwise(0)
