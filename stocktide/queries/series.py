"""Queries for the prepared ledger's daily time series, model features and demand profiles."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.operators import features, models, profiles, recursion, series
from stocktide.settings import BacktestSettings
from stocktide.sources.tables import read_requisitions


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requisitions by material and day into total quantity, row count and last non-null class."""
    return series.daily_demand(read_requisitions(spark, data_dir))


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's gap-filled daily series from its first day through its last."""
    return _load_daily_panel(spark, data_dir).select(*series.PANEL_COLUMNS)


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's date range, current service class and service factor."""
    return series.series_catalog(read_requisitions(spark, data_dir))


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which materials have enough history for backtesting, forecasting and validation."""
    return series.series_eligibility(read_requisitions(spark, data_dir))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table: each day's quantity, eleven features and train/test split."""
    features_df = features.split_by_date(
        features.feature_table(_load_daily_demand(spark, data_dir)),
        BacktestSettings().split_date,
    )
    return features_df.select(
        "material", "day", "qty", "split", *features.FEATURE_COLUMNS
    )


def holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 91 days, with features, of each material that has enough history for validation."""
    holdout_df = features.holdout_features(
        series.daily_panel(_load_daily_demand(spark, data_dir))
    )
    return holdout_df.select(
        "material", "day", "holdout_no", "qty", *features.FEATURE_COLUMNS
    )


def next_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features for each material's first forecast step."""
    ledger_df = read_requisitions(spark, data_dir)
    return features.next_step_features(
        series.daily_demand(ledger_df), series.ledger_last_day(ledger_df)
    )


def class_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's class categories with their codes and day counts."""
    return models.class_codes(_load_daily_panel(spark, data_dir))


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per eligible material and day in the forecast horizon."""
    ledger_df = read_requisitions(spark, data_dir)
    calendar_df = recursion.future_calendar(
        series.series_catalog(ledger_df), series.ledger_last_day(ledger_df)
    )
    return calendar_df.select(
        "material",
        "day",
        "step_no",
        "reported",
        *features.CALENDAR_FEATURES,
        "item_class",
        "z"
    )


def demand_intermittency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the sparsity, size variability and recency of each material's demand."""
    ledger_df = read_requisitions(spark, data_dir)
    return profiles.demand_intermittency(
        series.daily_demand(ledger_df), series.ledger_last_day(ledger_df)
    )


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 90th, 95th and 99th percentiles of daily demand per material."""
    return profiles.demand_quantiles(_load_daily_panel(spark, data_dir))


def approx_active_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's approximate distinct count of requested materials by month, by year and overall."""
    return profiles.active_materials(read_requisitions(spark, data_dir), ["site"])


def _load_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.chunked_panel(_load_daily_demand(spark, data_dir))


def _load_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.partitioned_daily_demand(read_requisitions(spark, data_dir))
