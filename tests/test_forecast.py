"""Tests for the recursive forecast: per-step calculations, safety stock and resuming an interrupted run."""

import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from stocktide.operators.series import ledger_last_day, partitioned_daily_demand
from stocktide.queries import planning
from stocktide.queries.series_sql import (
    DAILY_PANEL,
    FUTURE_CALENDAR,
    HOLDOUT_FEATURES,
    SERIES_CATALOG,
    SERIES_ELIGIBILITY,
)
from stocktide.settings import ForecastSettings, TreeSettings
from stocktide.sources.tables import requisition_updates, read_requisitions
from tests.support import (
    assert_same_rows,
    at_hour,
    make_ledger,
    collect_sorted_rows,
    run_sql,
    sql_value,
)

TREES = TreeSettings(n_trees=20, max_depth=3, max_leaves=6)
FAST_SETTINGS = ForecastSettings(
    end=date(2025, 6, 30), validation_trees=TREES, final_trees=TREES
)


def test_step_features_derive_from_history_and_prior_filtered_forecasts(
    sample, sample_dir
):
    trace = sample(planning.recursive_forecast_trace)
    expected_sql = f"""
        WITH joined AS (
            SELECT material, day, qty FROM ({DAILY_PANEL}) UNION ALL SELECT material, day, forecast_qty FROM trace
        ),
        inputs AS (
            SELECT material, day, lag(qty, 1) OVER w AS lag_1, lag(qty, 7) OVER w AS lag_7,
                   lag(qty, 14) OVER w AS lag_14, lag(qty, 28) OVER w AS lag_28,
                   avg(qty) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_7,
                   avg(qty) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS mean_30,
                   stddev_samp(qty) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS std_30
            FROM joined WINDOW w AS (PARTITION BY material ORDER BY day)
        )
        SELECT material, day, calendar.step_no, calendar.reported, inputs.* EXCLUDE (material, day), prediction,
               if(is_weekend = 1 OR prediction < 0.6, 0, round_even(prediction, 0))::BIGINT AS forecast_qty
        FROM ({FUTURE_CALENDAR}) AS calendar
        LEFT JOIN inputs USING (material, day) LEFT JOIN trace USING (material, day)
    """
    assert_same_rows(trace, run_sql(expected_sql, sample_dir, trace=trace))


def test_daily_and_monthly_forecasts_match_trace_and_validation(sample):
    daily_sql = """
        SELECT day, material, item_class, forecast_qty, safety_stock
        FROM trace JOIN errors USING (material) WHERE reported
    """
    expected = run_sql(
        daily_sql,
        trace=sample(planning.recursive_forecast_trace),
        errors=sample(planning.validation_sigma),
    )
    assert_same_rows(sample(planning.forecast_daily), expected)
    monthly_sql = """
        SELECT material, item_class, strftime(day, '%Y-%m') AS month, sum(forecast_qty)::BIGINT AS forecast_qty
        FROM daily GROUP BY ALL
    """
    assert_same_rows(
        sample(planning.forecast_monthly), run_sql(monthly_sql, daily=expected)
    )


def test_validation_error_is_below_holdout_stddev(sample, sample_dir):
    errors = sample(planning.validation_sigma)
    expected_sql = f"""
        SELECT material, fit_days AS fit_rows, can_validate AS validated, spread AS holdout_std,
               CASE WHEN can_validate THEN sigma ELSE 1 END AS sigma, catalog.item_class, catalog.z,
               ceil(catalog.z * sigma - 1e-9)::BIGINT AS safety_stock
        FROM ({SERIES_ELIGIBILITY}) JOIN ({SERIES_CATALOG}) AS catalog USING (material)
        LEFT JOIN errors USING (material)
        LEFT JOIN (SELECT material, stddev_pop(qty) AS spread FROM ({HOLDOUT_FEATURES}) GROUP BY 1) USING (material)
        WHERE can_forecast
    """
    assert_same_rows(errors, run_sql(expected_sql, sample_dir, errors=errors))
    assert (
        0.3
        <= sql_value(
            "SELECT sum(sigma) / sum(holdout_std) FROM errors WHERE validated",
            errors=errors,
        )
        <= 0.99
    )


@pytest.mark.parametrize(
    ("query", "low", "high"),
    [(planning.forecast_daily, 0.3, 8), (planning.forecast_padded_tail, 0.1, 2)],
)
def test_forecast_to_historical_demand_ratio_is_within_bounds(
    sample, sample_dir, query, low, high
):
    means_sql = f"SELECT avg(qty) AS mean FROM ({DAILY_PANEL}) GROUP BY material HAVING count(*) >= 60"
    historical_mean_sql = f"SELECT avg(mean) FROM ({means_sql})"
    assert (
        low
        <= sql_value(
            f"SELECT avg(forecast_qty) / ({historical_mean_sql}) FROM days",
            sample_dir,
            days=sample(query),
        )
        <= high
    )


def test_safety_stock_uses_last_known_class_when_forward_filled(sample, sample_dir):
    checks_sql = f"""
        SELECT count(day) = 214 AND count(DISTINCT safety_stock) = 1
               AND bool_and(days.item_class = known_class AND (forecast_qty = 0 OR isodow(day) <= 5)
                            AND (n_days >= 132 OR safety_stock = ceil(known_z)))
        FROM (SELECT * FROM ({SERIES_CATALOG}) WHERE n_days >= 60) FULL JOIN days USING (material)
        GROUP BY material
    """
    assert set(
        collect_sorted_rows(
            run_sql(checks_sql, sample_dir, days=sample(planning.forecast_padded_tail))
        )
    ) == {(True,)}


def test_forecast_accuracy_evaluates_last_91_days_of_ledger(spark, output):
    ledger_df = make_ledger(
        spark, (1, date(2025, 5, 31), [4] * 140 + [1000] + [6] * 90, "A")
    )
    ledger_df.write.parquet(f"{output}/requisitions.parquet")
    totals_df = planning.forecast_accuracy(spark, output).select(
        "actual_total", "forecast_total"
    )
    assert collect_sorted_rows(totals_df) == [(1000 + 6 * 90, 4 * 5 * 13)]


def test_resumed_forecast_matches_uninterrupted_run(sample):
    expected_sql = """
        SELECT material, item_class, min(day) AS first_day, max(day) AS last_day, count(*) AS forecast_days,
               sum(forecast_qty)::BIGINT AS total_qty, safety_stock
        FROM daily GROUP BY ALL
    """
    assert_same_rows(
        sample(planning.forecast_resume),
        run_sql(expected_sql, daily=sample(planning.forecast_daily)),
    )
