"""Compare every query that has an exact result with its reference SQL, on sample and edge-case tables."""

import shutil

import pyarrow.parquet as pq
import pytest

from stocktide.queries import (
    augmentation,
    augmentation_sql,
    baselines,
    baselines_sql,
    ledgers,
    ledgers_sql,
    series,
    series_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql

QUERY_SQL_PAIRS = [
    (series.daily_demand, series_sql.DAILY_DEMAND),
    (series.daily_panel, series_sql.DAILY_PANEL),
    (series.series_catalog, series_sql.SERIES_CATALOG),
    (series.series_eligibility, series_sql.SERIES_ELIGIBILITY),
    (series.model_features, series_sql.MODEL_FEATURES),
    (series.holdout_features, series_sql.HOLDOUT_FEATURES),
    (series.next_step_features, series_sql.NEXT_STEP_FEATURES),
    (series.class_codes, series_sql.CLASS_CODES),
    (series.future_calendar, series_sql.FUTURE_CALENDAR),
    (series.demand_intermittency, series_sql.DEMAND_INTERMITTENCY),
    (baselines.baseline_backtest_plan, baselines_sql.BASELINE_BACKTEST_PLAN),
    (baselines.baseline_backtest_metrics, baselines_sql.BASELINE_BACKTEST_METRICS),
    (baselines.service_level_attainment, baselines_sql.SERVICE_LEVEL_ATTAINMENT),
    (baselines.baseline_safety_stock, baselines_sql.BASELINE_SAFETY_STOCK),
    (baselines.baseline_forecast_daily, baselines_sql.BASELINE_FORECAST_DAILY),
    (baselines.baseline_forecast_monthly, baselines_sql.BASELINE_FORECAST_MONTHLY),
    (baselines.idle_tail_effect, baselines_sql.IDLE_TAIL_EFFECT),
    (baselines.horizon_error, baselines_sql.HORIZON_ERROR),
    (ledgers.clean_raw_ledger, ledgers_sql.CLEAN_RAW_LEDGER),
    (ledgers.raw_ledger_quality, ledgers_sql.RAW_LEDGER_QUALITY),
    (ledgers.write_sorted_ledger, ledgers_sql.SORTED_LEDGER),
    (ledgers.merge_ledger_updates, ledgers_sql.MERGED_LEDGER),
    (ledgers.refresh_daily_panel, ledgers_sql.REFRESHED_DAILY_PANEL),
    (augmentation.daily_transaction_counts, augmentation_sql.DAILY_TRANSACTION_COUNTS),
    (augmentation.count_windows, augmentation_sql.COUNT_WINDOWS),
    (augmentation.backfill_plan, augmentation_sql.BACKFILL_PLAN),
    (augmentation.calibrate_volume, augmentation_sql.CALIBRATED_VOLUME),
    (augmentation.item_weights, augmentation_sql.ITEM_WEIGHTS),
    (streams.stream_daily_demand, series_sql.DAILY_DEMAND),
    (streams.stream_next_step_features, series_sql.SERIES_ENDS),
    (streams.stream_plan_breaches, streams_sql.PLAN_BREACHES),
    (streams.stream_transaction_counts, streams_sql.TRANSACTION_COUNTS),
    (streams.stream_ledger_updates, streams_sql.CORRECTED_MONTHLY_DEMAND),
]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(answer, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(answer(query, data_dir), expected)


@pytest.mark.parametrize(
    "days",
    [-400, 100, 222, 300],
    ids=["long before", "inside", "on the last day", "after"],
)
def test_forecasts_match_sql_when_ledger_ends_before_within_or_after_window(
    spark, awkward_dir, output, days
):
    shutil.copytree(awkward_dir, output)
    shifted_table = run_sql(
        f"SELECT * REPLACE (ts + INTERVAL ({days}) DAY AS ts) FROM requisitions",
        awkward_dir,
    )
    pq.write_table(shifted_table, f"{output}/requisitions.parquet")
    for query in (
        series.future_calendar,
        baselines.baseline_forecast_monthly,
        baselines.idle_tail_effect,
    ):
        assert_same_rows(
            query(spark, output), run_sql(dict(QUERY_SQL_PAIRS)[query], output)
        )


def test_no_backfill_when_ledger_begins_before_start_date(spark, awkward_dir, output):
    shutil.copytree(awkward_dir, output)
    backdate_sql = "SELECT * REPLACE (replace(requisition_date, '2020-', '2016-') AS requisition_date) FROM raw_requisitions"
    raw_table = run_sql(backdate_sql, awkward_dir)
    pq.write_table(raw_table, f"{output}/raw_requisitions.parquet")
    assert_same_rows(
        augmentation.backfill_plan(spark, output),
        run_sql(augmentation_sql.BACKFILL_PLAN, output),
    )
    assert augmentation.sample_weighted_items(spark, output).isEmpty()
    assert augmentation.augment_history(spark, output).count() == raw_table.num_rows
