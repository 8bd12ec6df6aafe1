"""Compute safety stock and daily plans from predictions and their errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    inline,
    lit,
    transform,
)

from stocktide.functions.arrays import array_std
from stocktide.functions.dates import month_label
from stocktide.functions.policy import (
    not_negative,
    recommended_plan,
    round_prediction,
    safety_stock,
    service_factor,
    service_level,
)
from stocktide.functions.text import normalize_class
from stocktide.operators.profiles import monthly_demand
from stocktide.settings import ServicePolicy


def with_safety_stock(
    series: DataFrame, policy: ServicePolicy = ServicePolicy()
) -> DataFrame:
    """Add `item_class`, `z` and `safety_stock`, derived from each material's last `day_class` and its `sigma`."""
    return (
        series.withColumn("item_class", normalize_class(col("day_class")))
        .withColumn("z", service_factor(col("item_class"), policy))
        .withColumn("safety_stock", safety_stock(col("z"), col("sigma")))
    )


def stock_plan(series: DataFrame, policy: ServicePolicy = ServicePolicy()) -> DataFrame:
    """Build each material's daily plan from `scored`, an ordered array of `day, qty, day_class, prediction` structs.

    A material's sigma is the standard deviation of its unrounded residuals over the same days, so the
    plan shows what would have been sufficient in hindsight.
    """
    residuals = transform(
        "scored", lambda day: day["qty"] - not_negative(day["prediction"])
    )
    stock_inputs = {
        "sigma": array_std(residuals),
        "day_class": element_at("scored", -1)["day_class"],
    }
    daily = (
        with_safety_stock(series.withColumns(stock_inputs), policy)
        .drop("day_class")
        .select("*", inline("scored"))
    )
    return daily.select(
        "day",
        "material",
        col("qty").alias("actual_qty"),
        round_prediction(col("prediction")).alias("predicted_qty"),
        "item_class",
        "safety_stock",
        recommended_plan(not_negative(col("prediction")), col("z"), col("sigma")).alias(
            "recommended_qty"
        ),
        "sigma",
    )


def monthly_summary(forecast: DataFrame) -> DataFrame:
    """Sum a daily forecast and count its days with demand per material and month, excluding safety stock."""
    return forecast.groupBy(
        "material", "item_class", month_label(col("day")).alias("month")
    ).agg(
        F.sum("forecast_qty").alias("forecast_qty"),
        count_if(col("forecast_qty") > 0).alias("demand_days"),
    )


def with_last_year(monthly: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add `last_year_qty`: the material's actual demand in the same month of the prior year, or 0 if it had none."""
    shifted_month = month_label(add_months(col("month").try_cast("date"), 12))
    prior_year = monthly_demand(ledger).select(
        "material", shifted_month.alias("month"), "qty"
    )
    last_year_qty = coalesce("qty", lit(0.0)).alias("last_year_qty")
    return monthly.join(prior_year, ["material", "month"], "left").select(
        *monthly.columns, last_year_qty
    )


def service_attainment(
    plan: DataFrame, policy: ServicePolicy = ServicePolicy()
) -> DataFrame:
    """Compute how often the plan covered daily demand per class and month. Stock does not carry over between days."""
    net_surplus = col("recommended_qty") - col("actual_qty")
    per_material = plan.groupBy(
        "material", "item_class", month_label(col("day")).alias("month")
    ).agg(
        count("*").alias("days"),
        count_if(net_surplus >= 0).alias("covered"),
        F.sum(not_negative(-net_surplus)).alias("shortfall"),
        F.sum(not_negative(net_surplus)).alias("surplus"),
    )
    return per_material.groupBy("item_class", "month").agg(
        service_level(col("item_class"), policy).alias("target_level"),
        count("*").alias("n_materials"),
        F.sum("days").alias("plan_days"),
        F.sum("covered").alias("covered_days"),
        (F.sum("covered") / F.sum("days")).alias("attained_level"),
        F.sum("shortfall").alias("shortfall_qty"),
        F.sum("surplus").alias("surplus_qty"),
    )
