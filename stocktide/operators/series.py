"""From a ledger to one daily series per material.

A ledger has `row_id, ts, material, qty, item_class`; the higher `row_id` is later among equal times.
It is summed to material-days, on the map side first, before anything is grouped by material. So a
series is bounded by the calendar, however many requisitions its material has.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    ifnull,
    lead,
    least,
    lit,
    map_from_entries,
    max_by,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import IntegralType

from stocktide.functions.dates import count_days, date_range, seconds_since_midnight
from stocktide.functions.numbers import integer_divide
from stocktide.functions.policy import service_factor
from stocktide.functions.text import normalize_class
from stocktide.operators.cleaning import require_columns
from stocktide.operators.partitioning import repartition_by_keys
from stocktide.operators.totals import merge_totals, merge_subtotals, subtotals
from stocktide.settings import (
    NO_CLASS,
    WARMUP_DAYS,
    BacktestSettings,
    ForecastSettings,
    ServicePolicy,
)

PANEL_COLUMNS = ("material", "day", "day_no", "qty", "day_class", "carried_class")
DAILY_COLUMNS = ("material", "day", "qty", "n_rows", "stated.item_class")
CHUNK_DAYS = 4096
_IDLE_DAY_DEFAULTS = {"qty": 0.0, "day_class": NO_CLASS}


def filter_series_rows(ledger: DataFrame) -> DataFrame:
    """The rows that belong to a series: those with a material and a time."""
    return ledger.filter(col("material").isNotNull() & col("ts").isNotNull())


def ledger_last_day(ledger: DataFrame) -> Column:
    """The last day of any series, as a scalar subquery."""
    return filter_series_rows(ledger).select(F.max("ts").cast("date")).scalar()


def daily_totals(ledger: DataFrame, spread_by: str | None = None) -> DataFrame:
    """The `exact_totals` per material and day, with `n_rows` and `stated`: the day's last class and its place.

    The rows are first summed per spelling of the class, which leaves only numbers to aggregate, so they are hashed and
    not sorted. `spread_by` names a key by which to partition the result, which costs no further shuffle.
    """
    rows = filter_series_rows(ledger).withColumns(
        {"day": col("ts").cast("date"), "n_rows": lit(1)}
    )
    rows = rows.withColumn("place", _intraday_sort_key(ledger))
    by_class = subtotals(
        rows, ["material", "day", "item_class"], n_rows=F.sum, place=F.max
    )
    parts = by_class.withColumn(
        "stated", when(col("item_class").isNotNull(), struct("place", "item_class"))
    )
    parts = repartition_by_keys(parts, spread_by) if spread_by else parts
    return merge_subtotals(parts, ["material", "day"], n_rows=F.sum, stated=F.max)


def combine_daily_totals(totals: DataFrame) -> DataFrame:
    """Merge the `daily_totals` of separate parts of a ledger into those of the whole."""
    return merge_totals(totals, ["material", "day"], n_rows=F.sum, stated=F.max)


def daily_demand(ledger: DataFrame) -> DataFrame:
    """Per material and day with requisitions: `qty`, `n_rows` and the last stated `item_class`, as written."""
    return daily_totals(ledger).select(*DAILY_COLUMNS)


def partitioned_daily_demand(
    ledger: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """The `daily_demand` of a checked ledger, partitioned by material for all the per-series steps that follow.

    `only` lists distinct materials to keep. They are joined to the days, where no material is a hot key.
    """
    require_columns(ledger)
    days = daily_totals(ledger, spread_by="material").select(*DAILY_COLUMNS)
    return (
        days
        if only is None
        else days.join(only.select("material"), "material", "left_semi")
    )


def densify_calendar(
    daily: DataFrame, keys: Sequence[str], idle: Mapping[str, object]
) -> DataFrame:
    """Add the days between each series' rows, without a join.

    On an added day the columns in `idle` have the given values, and all others keep those of the row before.
    """
    return _fill_gaps(_with_gap_days(daily, keys), lit(0), col("_gap"), idle)


def daily_panel(daily: DataFrame) -> DataFrame:
    """The gap-free series of each material: `PANEL_COLUMNS`, and its `first_day` and `last_day`.

    `day_class` is the class stated on that very day. `carried_class` falls back on the nearest
    earlier and then the nearest later statement. Both are `NO_CLASS` where there is none.
    A series stays in the task that has its days, as a model of it needs.
    """
    return _with_day_number(
        densify_calendar(_with_class_columns(daily), ["material"], _IDLE_DAY_DEFAULTS)
    )


def chunked_panel(daily: DataFrame, overlap: int = 0) -> DataFrame:
    """`daily_panel`, partitioned by material and `chunk`: a stretch of `CHUNK_DAYS`, counted back from the last day.

    Gaps are cut at the chunks' borders and dealt out before they are filled. An ordinary series is one chunk, and one
    that a mistyped year stretches over centuries is shared by all tasks. For windows over earlier days, every chunk
    also repeats the `overlap` days before it, marked as `is_context`.
    """
    age = datediff("last_day", "day")
    newest = col("chunk") * CHUNK_DAYS
    ends = (greatest(age - col("_gap") - overlap, lit(0)), age)
    chunks = sequence(
        *(integer_divide(end, lit(CHUNK_DAYS)).cast("int") for end in ends)
    )
    cut = _with_gap_days(_with_class_columns(daily), ["material"]).withColumn(
        "chunk", explode(chunks)
    )
    first = greatest(age - (newest + CHUNK_DAYS + overlap - 1), lit(0))
    last = least(age - newest, col("_gap"))
    panel = _fill_gaps(
        repartition_by_keys(cut, "material", "chunk"), first, last, _IDLE_DAY_DEFAULTS
    )
    return _with_day_number(
        panel, col("chunk"), (age >= newest + CHUNK_DAYS).alias("is_context")
    )


def series_tails(daily: DataFrame, days: int) -> DataFrame:
    """One row per material, with its last `days` quantities in `tail`, idle days as 0, oldest first.

    It also has `first_day`, `last_day`, the last `day_class` and `kept`, the daily rows that all this rests on.
    """
    by_material = Window.partitionBy("material")
    is_recent = datediff(F.max("day").over(by_material), "day") < days
    needed = daily.withColumn(
        "_needed", is_recent | (col("day") == F.min("day").over(by_material))
    ).filter("_needed")
    values = [name for name in daily.columns if name not in ("material", "day")]
    series = needed.groupBy("material").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        coalesce(max_by("item_class", "day"), lit(NO_CLASS)).alias("day_class"),
        collect_list(struct("day", *values)).alias("kept"),
        map_from_entries(collect_list(struct("day", "qty"))).alias("_by_day"),
    )
    calendar = date_range(
        greatest("first_day", date_sub("last_day", days - 1)), col("last_day")
    )
    tail = transform(
        calendar, lambda day: coalesce(try_element_at("_by_day", day), lit(0.0))
    )
    return series.withColumn("tail", tail).drop("_by_day")


def series_catalog(
    ledger: DataFrame, policy: ServicePolicy = ServicePolicy()
) -> DataFrame:
    """Each material's span and size, the class stated on its last day and the last class ever stated."""
    stated = when(col("item_class").isNotNull(), struct("ts", "row_id", "item_class"))
    is_current = col("stated.ts").cast("date") == col("last_day")
    classes = {
        "item_class": when(is_current, col("stated.item_class")),
        "known_class": col("stated.item_class"),
    }
    return (
        _aggregate_date_ranges(
            ledger, count("*").alias("n_rows"), F.max(stated).alias("stated")
        )
        .withColumns(
            {
                name: normalize_class(coalesce(value, lit(NO_CLASS)))
                for name, value in classes.items()
            }
        )
        .select(
            "material",
            "first_day",
            "last_day",
            series_length().alias("n_days"),
            "n_rows",
            "item_class",
            service_factor(col("item_class"), policy).alias("z"),
            "known_class",
            service_factor(col("known_class"), policy).alias("known_z"),
        )
    )


def series_eligibility(
    ledger: DataFrame,
    backtest: BacktestSettings = BacktestSettings(),
    forecast: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """How each material's days divide into training, test and holdout, and which jobs it qualifies for."""
    holdout_start = date_sub("last_day", forecast.holdout_days - 1)
    return _aggregate_date_ranges(ledger).select(
        "material",
        series_length().alias("n_days"),
        train_days(backtest).alias("train_days"),
        (_count_days_after_warmup() - train_days(backtest)).alias("test_days"),
        can_backtest(backtest).alias("can_backtest"),
        can_forecast(forecast).alias("can_forecast"),
        holdout_start.alias("holdout_start"),
        least(series_length(), lit(forecast.holdout_days)).alias("holdout_days"),
        _count_days_after_warmup(before=holdout_start).alias("fit_days"),
        can_validate(forecast).alias("can_validate"),
    )


# The expressions below read a series' `first_day` and `last_day`, so they filter panels and tails alike.


def series_length() -> Column:
    """The length of the series, idle days included."""
    return count_days(col("first_day"), col("last_day"))


def train_days(settings: BacktestSettings) -> Column:
    """The days after the warm-up and before the split."""
    return _count_days_after_warmup(before=lit(settings.split_date))


def can_backtest(settings: BacktestSettings) -> Column:
    """Whether the series has enough training days and a day to test on."""
    return (train_days(settings) >= settings.min_train_days) & (
        col("last_day") >= lit(settings.split_date)
    )


def can_forecast(settings: ForecastSettings) -> Column:
    """Whether the series is long enough to forecast from."""
    return series_length() >= settings.min_days


def can_validate(settings: ForecastSettings) -> Column:
    """Whether enough days precede the holdout to fit a model on."""
    return series_length() >= settings.min_validated_days


def _intraday_sort_key(ledger: DataFrame) -> Column:
    """What orders a day's rows by time and line. With whole line numbers it is one number, of a fixed width."""
    if not isinstance(ledger.schema["row_id"].dataType, IntegralType):
        return struct("ts", "row_id")
    line = ifnull(col("row_id").cast("long"), lit(-(2**63)))
    return seconds_since_midnight(col("ts")) * lit(Decimal(10**6 * 2**64)) + line


def _with_gap_days(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    next_day = lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    return daily.withColumn("_gap", coalesce(datediff(next_day, "day") - 1, lit(0)))


def _fill_gaps(
    spaced: DataFrame, first: Column, last: Column, idle: Mapping[str, object]
) -> DataFrame:
    """Turn each row into the days from `first` through `last` after its own, which is day 0."""
    filled = {
        name: when(col("_offset") > 0, value).otherwise(col(name))
        for name, value in idle.items()
    }
    return (
        spaced.withColumn("_offset", explode(sequence(first, last)))
        .withColumns({"day": date_add("day", col("_offset")), **filled})
        .drop("_gap", "_offset")
    )


def _with_class_columns(daily: DataFrame) -> DataFrame:
    so_far = (
        Window.partitionBy("material")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    whole = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    nearest = [
        F.last("item_class", True).over(so_far),
        F.first("item_class", True).over(whole),
    ]
    return daily.select(
        "material",
        "day",
        "qty",
        coalesce("item_class", lit(NO_CLASS)).alias("day_class"),
        coalesce(*nearest, lit(NO_CLASS)).alias("carried_class"),
        F.min("day").over(whole).alias("first_day"),
        F.max("day").over(whole).alias("last_day"),
    )


def _with_day_number(panel: DataFrame, *others: Column) -> DataFrame:
    numbered = panel.withColumn("day_no", datediff("day", "first_day") + 1)
    return numbered.select(*PANEL_COLUMNS, "first_day", "last_day", *others)


def _count_days_after_warmup(before: Column | None = None) -> Column:
    last = col("last_day") if before is None else least("last_day", date_sub(before, 1))
    return count_days(date_add("first_day", WARMUP_DAYS), last)


def _aggregate_date_ranges(ledger: DataFrame, *others: Column) -> DataFrame:
    ends = [
        F.min("ts").cast("date").alias("first_day"),
        F.max("ts").cast("date").alias("last_day"),
    ]
    return filter_series_rows(ledger).groupBy("material").agg(*ends, *others)
