"""Baseline plans and forecasts that use simple averages and require no training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stocktide.functions.policy import safety_stock
from stocktide.operators import baseline
from stocktide.operators.metrics import order_metrics, plan_metrics
from stocktide.operators.series import ledger_last_day, partitioned_daily_demand
from stocktide.operators.stock import (
    monthly_summary,
    service_attainment,
    with_last_year,
)
from stocktide.plans.backtest import moving_average_plan
from stocktide.plans.evaluation import COMPARED_DECIMALS
from stocktide.settings import ServicePolicy
from stocktide.sources.tables import read_requisitions


def baseline_backtest_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily plan and safety stock for the test period using a seven-day moving average."""
    return _build_baseline_plan(spark, data_dir).drop("sigma")


def baseline_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving-average plan's error metrics per material, ranked by class and error."""
    return order_metrics(
        plan_metrics(_build_baseline_plan(spark, data_dir)).drop(
            "zero_rmse", "zero_mae"
        ),
        COMPARED_DECIMALS,
    )


def service_level_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the moving-average plan's attained service level with the target, per class and month."""
    return service_attainment(_build_baseline_plan(spark, data_dir))


def baseline_safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute safety stock from recent same-weekday average errors, for the material's class and each service level."""
    policy = ServicePolicy()
    stock_columns = [
        safety_stock(lit(policy.factors[name]), col("sigma")).alias(
            f"stock_{policy.levels[name] * 100:g}"
        )
        for name in sorted(policy.levels, key=policy.levels.get)
    ]
    stock = baseline.baseline_safety_stock(
        partitioned_daily_demand(read_requisitions(spark, data_dir))
    )
    return stock.select(
        "material",
        "validated",
        "sigma",
        "item_class",
        "z",
        "safety_stock",
        *stock_columns,
    )


def baseline_forecast_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily demand using the same-weekday average."""
    ledger = read_requisitions(spark, data_dir)
    return baseline.baseline_forecast(
        partitioned_daily_demand(ledger), ledger_last_day(ledger)
    )


def baseline_forecast_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the baseline forecast by month and add actual demand for the same month of the prior year."""
    return with_last_year(
        monthly_summary(baseline_forecast_daily(spark, data_dir)),
        read_requisitions(spark, data_dir),
    )


def idle_tail_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a material's forecast is inflated by omitting the idle days since its last requisition."""
    ledger = read_requisitions(spark, data_dir)
    return baseline.idle_tail_effect(
        partitioned_daily_demand(ledger), ledger_last_day(ledger)
    )


def horizon_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recursive baseline's error per class and forecast horizon."""
    return baseline.horizon_error(
        partitioned_daily_demand(read_requisitions(spark, data_dir))
    )


def _build_baseline_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return moving_average_plan(
        partitioned_daily_demand(read_requisitions(spark, data_dir))
    )
