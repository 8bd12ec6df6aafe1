"""Backtests, forecasts and model evaluations with boosted trees."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stocktide.operators.models import feature_importance
from stocktide.operators.recursion import STEP_FIELDS
from stocktide.operators.series import (
    ledger_last_day,
    partitioned_daily_demand,
    filter_series_rows,
)
from stocktide.plans import (
    backtest,
    chains,
    evaluation,
    forecast,
    replanning,
    scoring,
    upkeep,
)
from stocktide.settings import BacktestSettings, ForecastSettings
from stocktide.sources.scratch import new_scratch_path
from stocktide.sources.tables import (
    ledger_files,
    raw_requisitions,
    requisition_updates,
    read_requisitions,
)


def backtest_daily_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test day's actual, predicted and recommended quantity, with safety stock by service class."""
    return backtest.run_backtest(
        read_requisitions(spark, data_dir), new_scratch_path(spark, "report")
    )[backtest.PLAN_TABLE]


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backtest error metrics and safety stock per material, ranked by class and error."""
    return backtest.run_backtest(
        read_requisitions(spark, data_dir), new_scratch_path(spark, "report")
    )[backtest.METRICS_TABLE]


def backtest_carried_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backtest plan with the class forward-filled over idle days to prevent target leakage."""
    ledger_df = read_requisitions(spark, data_dir)
    settings = BacktestSettings(carry_class=True)
    return backtest.run_backtest(
        ledger_df, new_scratch_path(spark, "report"), settings
    )[backtest.PLAN_TABLE]


def backtest_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ledger from the store folders and return its backtest plan."""
    files_df = ledger_files(spark, data_dir)
    report = chains.run_from_files(
        files_df, new_scratch_path(spark, "report"), backtest.run_backtest
    )
    return report[backtest.PLAN_TABLE]


def forecast_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's forecast and safety stock for every day of the forecast window."""
    return forecast.run_forecast(
        read_requisitions(spark, data_dir), new_scratch_path(spark, "report")
    )[forecast.DAILY_TABLE]


def forecast_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast totals per material and month, for purchasing."""
    return forecast.run_forecast(
        read_requisitions(spark, data_dir), new_scratch_path(spark, "report")
    )[forecast.MONTHLY_TABLE]


def forecast_padded_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily forecast with the class forward-filled and trailing idle days zero-padded.

    This avoids overstocking dormant materials.
    """
    ledger_df = read_requisitions(spark, data_dir)
    settings = ForecastSettings(carry_class=True, pad_tail=True)
    return forecast.run_forecast(
        ledger_df, new_scratch_path(spark, "report"), settings
    )[forecast.DAILY_TABLE]


def forecast_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ledger from the store folders and return its daily forecast."""
    files_df = ledger_files(spark, data_dir)
    report = chains.run_from_files(
        files_df, new_scratch_path(spark, "report"), forecast.run_forecast
    )
    return report[forecast.DAILY_TABLE]


def forecast_from_augmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augment the raw ledger with synthetic history and return its daily forecast."""
    report = chains.forecast_from_augmented(
        raw_requisitions(spark, data_dir), new_scratch_path(spark, "report")
    )
    return report[forecast.DAILY_TABLE]


def forecast_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial forecast, resume it to completion, and summarise the stored table per material."""
    ledger_df = read_requisitions(spark, data_dir)
    forecast_dir = new_scratch_path(spark, "stored-forecast")
    forecast.resume_forecast(ledger_df, forecast_dir, parts=2, stop_after=1)
    forecast.resume_forecast(ledger_df, forecast_dir, parts=2)
    return (
        forecast.stored_forecast(spark, forecast_dir)
        .read()
        .groupBy("material", "item_class")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("forecast_days"),
            F.sum("forecast_qty").alias("total_qty"),
            F.max("safety_stock").alias("safety_stock"),
        )
    )


def refresh_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updates into the ledger and return the changes to each material's monthly forecast and safety stock."""
    ledger_table = upkeep.stored_ledger(
        spark, new_scratch_path(spark, "ledger"), read_requisitions(spark, data_dir)
    )
    report = replanning.refresh_forecast(
        ledger_table,
        requisition_updates(spark, data_dir),
        new_scratch_path(spark, "report"),
    )
    return report[replanning.CHANGES_TABLE]


def validation_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's holdout error on its last 91 days and the resulting safety stock."""
    return forecast.validation_sigma(_load_daily_demand(spark, data_dir))


def recursive_forecast_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every forecast step with its features and raw prediction, for auditing."""
    ledger_df = read_requisitions(spark, data_dir)
    trace_df = forecast.forecast_trace(
        partitioned_daily_demand(ledger_df), ledger_last_day(ledger_df)
    )
    return trace_df.select("material", "day", "step_no", "reported", *STEP_FIELDS)


def fit_series_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one model per material, and return the training metrics."""
    return scoring.save_models(
        read_requisitions(spark, data_dir), new_scratch_path(spark, "models")
    ).drop("settings", "model")


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the models, then return their unrounded predictions and residuals on the test set."""
    ledger_df = read_requisitions(spark, data_dir)
    model_dir = new_scratch_path(spark, "models")
    scoring.save_models(ledger_df, model_dir)
    report = scoring.run_scoring(
        ledger_df,
        scoring.load_models(spark, model_dir),
        new_scratch_path(spark, "report"),
    )
    return report[scoring.SCORES_TABLE]


def model_input_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split-count importance of the eleven features in each material's saved model."""
    return feature_importance(
        scoring.save_models(
            read_requisitions(spark, data_dir), new_scratch_path(spark, "models")
        )
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the forecast on the ledger's last 91 days, with `carry_class` and `pad_tail` enabled."""
    ledger_df = read_requisitions(spark, data_dir)
    settings = ForecastSettings(carry_class=True, pad_tail=True)
    end_date = (
        filter_series_rows(ledger_df).select(F.max("ts").cast("date")).first()[0]
        or settings.end
    )
    holdout_settings = replace(
        settings,
        start=end_date - timedelta(days=settings.holdout_days - 1),
        end=end_date,
    )
    return evaluation.forecast_accuracy(ledger_df, holdout_settings)


def pooled_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set predictions from a single model pooled across all materials."""
    return scoring.pooled_predictions(_load_daily_demand(spark, data_dir))


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's error in four consecutive quarters, refitting the model for each quarter."""
    return evaluation.rolling_origin_backtest(_load_daily_demand(spark, data_dir))


def compare_model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout errors of the three tree presets per material and flag the best preset."""
    return evaluation.compare_settings(_load_daily_demand(spark, data_dir))


def model_versus_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each material's model outperforms the moving-average and zero-forecast baselines."""
    return evaluation.model_versus_baseline(_load_daily_demand(spark, data_dir))


def augmentation_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each material's backtest error with and without synthetic history, on the same actual test days."""
    return chains.augmentation_benefit(raw_requisitions(spark, data_dir))


def _load_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return partitioned_daily_demand(read_requisitions(spark, data_dir))
