"""Tests for the distributions, invariants and reproducibility of the stochastic augmentation stages."""

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from stocktide.queries import augmentation, ledgers, planning
from stocktide.queries.augmentation_sql import (
    BACKFILL_PLAN,
    CALIBRATED_VOLUME,
    COUNT_WINDOWS,
    DAILY_TRANSACTION_COUNTS,
    ITEM_WEIGHTS,
)
from stocktide.queries.ledgers_sql import CLEAN_RAW_LEDGER
from stocktide.queries.series_sql import SERIES_CATALOG, SERIES_ELIGIBILITY
from stocktide.settings import SYNTHETIC, AugmentSettings, DiffusionSettings
from stocktide.sources.tables import raw_requisitions
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, sql_value

FAST_SETTINGS = AugmentSettings(diffusion=DiffusionSettings(hidden=(16,), max_epochs=3))
RECORD_COLUMNS_SQL = "(material, description, material_group, uom, site, item_class)"
REAL_LEDGER = f"FROM (SELECT *, item_class AS row_id FROM ({CLEAN_RAW_LEDGER}))"


def assert_sampled_proportionally(
    samples_sql: str, weights_sql: str, data_dir: str, **views
):
    """Assert that outcome frequencies are proportional to their weights, within sampling error.

    `samples_sql` selects one `outcome` per sample. `weights_sql` selects each possible `outcome` and its `weight`.
    """
    check_sql = f"""
        WITH seen AS (SELECT outcome, count(*) AS n FROM ({samples_sql}) GROUP BY outcome),
        shares AS (SELECT outcome, sum(weight) / sum(sum(weight)) OVER () AS share FROM ({weights_sql}) GROUP BY outcome)
        SELECT bool_and(share IS NOT NULL AND abs(coalesce(n, 0) - share * total) <= 6 * sqrt(share * total) + 6)
        FROM (SELECT *, sum(n) OVER () AS total
              FROM seen FULL JOIN shares ON seen.outcome IS NOT DISTINCT FROM shares.outcome)
    """
    assert sql_value(check_sql, data_dir, **views)


def test_training_pairs_apply_noise_schedule_to_count_windows(sample, sample_dir):
    join_sql = f"""
        SELECT replica, noise_step, model_input, noise, scaled_counts FROM pairs FULL JOIN ({COUNT_WINDOWS}) AS windows
        ON pairs.site IS NOT DISTINCT FROM windows.site AND pairs.start_day = windows.start_day
    """
    table = run_sql(
        join_sql, sample_dir, pairs=sample(augmentation.noise_training_pairs)
    )
    replica, step, model_input, noise, scaled_counts = (
        np.array(column.to_pylist()) for column in table.columns
    )
    alpha_bar = np.cumprod(1 - np.linspace(0.0001, 0.02, 30))[step, None]
    n = len(step)
    expected = np.column_stack(
        [np.sqrt(alpha_bar) * scaled_counts + np.sqrt(1 - alpha_bar) * noise, step / 30]
    )
    assert np.abs(model_input - expected).max() < 1e-9
    assert np.bincount(replica).tolist() == [0] + [n // 10] * 10
    assert (
        np.abs(np.bincount(step, minlength=30) - n / 30).max()
        <= 6 * np.sqrt(n / 30) + 6
    )
    assert (noise.mean(), noise.var()) == pytest.approx((0, 1), abs=3 / np.sqrt(n))
    assert len(np.unique(noise)) == noise.size


def test_denoisers_outperform_zero_baseline_on_unseen_pairs(sample, sample_dir):
    models = sample(augmentation.fit_denoisers)
    expected_sizes_sql = f"""
        SELECT site, count(*) AS n_windows, 10 * count(*) AS n_pairs, 20623 AS n_parameters
        FROM ({COUNT_WINDOWS}) GROUP BY site
    """
    assert_same_rows(
        models.select(["site", "n_windows", "n_pairs", "n_parameters"]),
        run_sql(expected_sizes_sql, sample_dir),
    )
    check_sql = """
        SELECT bool_and(epochs <= 500 AND greatest(train_mse, fresh_mse) < 0.6) FROM models WHERE n_windows >= 500
    """
    assert sql_value(check_sql, models=models)


def test_sampled_counts_cover_backfill_days_and_approximate_real_distribution(
    sample, sample_dir
):
    series = sample(augmentation.sample_count_series)
    real_stats_sql = f"""
        SELECT site, min(min_rows) AS low, greatest(max(max_rows - min_rows), 1) AS width, avg(scaled) AS mean,
               sum(n_rows) AS n_rows, count(*) AS n_days
        FROM ({DAILY_TRANSACTION_COUNTS}) GROUP BY site
    """
    expected_sql = f"""
        SELECT days.site, DATE '2020-01-01' + n AS day, n // 15 AS segment_no, scaled_value,
               scaled_value * width + low AS count_value
        FROM (SELECT site, unnest(range(fill_days))::INT AS n
              FROM ({BACKFILL_PLAN}) WHERE scope = 'site' AND can_fill) AS days
        JOIN ({real_stats_sql}) AS real ON days.site IS NOT DISTINCT FROM real.site
        LEFT JOIN series ON days.site IS NOT DISTINCT FROM series.site AND series.day = DATE '2020-01-01' + n
    """
    assert_same_rows(series, run_sql(expected_sql, sample_dir, series=series))
    check_sql = f"""
        SELECT abs(avg(scaled_value) - mean) <= 0.2 AND stddev(scaled_value) BETWEEN 0.03 AND 0.6
        FROM series JOIN ({real_stats_sql}) USING (site) WHERE n_rows >= 500 AND n_days >= 515 GROUP BY site, mean
    """
    assert set(collect_sorted_rows(run_sql(check_sql, sample_dir, series=series))) == {
        (True,)
    }


def test_jitter_increments_counts_on_30_percent_of_days(sample, sample_dir):
    jittered = sample(augmentation.jitter_counts)
    calibrated = run_sql(CALIBRATED_VOLUME, sample_dir)
    assert_same_rows(
        jittered.drop_columns("jittered_rows"), calibrated.drop_columns("curve_value")
    )
    check_sql = """
        SELECT bool_and(raised IN (0, 1)) AND abs(sum(raised) - 0.3 * count(*)) <= 3 * sqrt(count(*)) + 1
        FROM (SELECT *, jittered_rows - calibrated_rows AS raised FROM days)
        GROUP BY GROUPING SETS ((site), (calibrated_rows = 0), ())
    """
    assert set(collect_sorted_rows(run_sql(check_sql, days=jittered))) == {(True,)}


def test_volumes_expand_to_rows_with_uniform_quantities(sample, sample_dir):
    synthetic_rows = sample(augmentation.expand_synthetic_rows)
    expected_sql = f"""
        SELECT site, day, unnest(generate_series(1, calibrated_rows)) AS row_no, day::TIMESTAMP AS ts,
               '{SYNTHETIC}' AS provenance
        FROM ({CALIBRATED_VOLUME})
    """
    assert_same_rows(
        synthetic_rows.drop_columns("qty"), run_sql(expected_sql, sample_dir)
    )
    uniform_grid_sql = f"""
        SELECT greatest(floor(mean_qty * (0.5 + 1.3 * unnest(range(100001)) / 100000)), 1) AS outcome, 1 AS weight
        FROM ({BACKFILL_PLAN}) WHERE scope = 'ledger'
    """
    assert_sampled_proportionally(
        "SELECT qty AS outcome FROM made",
        uniform_grid_sql,
        sample_dir,
        made=synthetic_rows,
    )


@pytest.mark.parametrize("outcome", [RECORD_COLUMNS_SQL, "material", "site"])
@pytest.mark.parametrize("weighting", ["id", "record"])
def test_items_are_sampled_in_proportion_to_weight(
    sample, sample_dir, weighting, outcome
):
    items, from_clause = (
        sample(augmentation.sample_weighted_items),
        f"FROM items WHERE weighting = '{weighting}'",
    )
    target_rows = sql_value(
        f"SELECT target_rows FROM ({BACKFILL_PLAN}) WHERE scope = 'ledger'", sample_dir
    )
    assert collect_sorted_rows(
        run_sql(f"SELECT draw_no {from_clause}", items=items)
    ) == [(n + 1,) for n in range(target_rows)]
    weights_sql = f"SELECT {outcome} AS outcome, {weighting}_weight AS weight FROM ({ITEM_WEIGHTS})"
    assert_sampled_proportionally(
        f"SELECT {outcome} AS outcome {from_clause}",
        weights_sql,
        sample_dir,
        items=items,
    )


@pytest.mark.parametrize(
    ("query", "scope"),
    [
        (augmentation.augment_history, "ledger"),
        (augmentation.augment_history_by_site, "site"),
    ],
)
def test_augmented_ledger_preserves_real_rows_and_backfills_history(
    sample, sample_dir, query, scope
):
    ledger = sample(query)
    assert_same_rows(
        run_sql(
            "SELECT * EXCLUDE (provenance) FROM ledger WHERE provenance = 'Actual'",
            ledger=ledger,
        ),
        run_sql(CLEAN_RAW_LEDGER, sample_dir).drop_columns("data_type"),
    )
    check_sql = f"""
        SELECT CASE WHEN can_fill THEN abs(count(ts) - target_rows) <= fill_days AND bool_and(
                   ts = ts::DATE AND ts::DATE - DATE '2020-01-01' BETWEEN 0 AND fill_days - 1 AND qty = floor(qty)
                   AND qty BETWEEN greatest(floor(0.5 * mean_qty), 1) AND greatest(1.8 * mean_qty, 1))
               ELSE count(ts) = 0 END
        FROM (SELECT * FROM ({BACKFILL_PLAN}) WHERE scope = '{scope}') AS plan
        LEFT JOIN (SELECT * FROM ledger WHERE provenance = '{SYNTHETIC}') AS made
        ON scope = 'ledger' OR plan.site IS NOT DISTINCT FROM made.site
        GROUP BY plan.site, can_fill, target_rows, fill_days
    """
    assert set(collect_sorted_rows(run_sql(check_sql, sample_dir, ledger=ledger))) == {
        (True,)
    }


def test_synthetic_rows_follow_per_site_volume_curve_and_item_mix(sample, sample_dir):
    ledger = sample(augmentation.augment_history_by_site)
    series = sample(augmentation.sample_count_series)
    extra_rows_sql = f"""
        SELECT coalesce(n, 0) - floor(abs(count_value) * target_rows / sum(abs(count_value)) OVER (PARTITION BY site))
        FROM series JOIN ({BACKFILL_PLAN}) USING (site)
        LEFT JOIN (SELECT site, ts::DATE AS day, count(*) AS n FROM ledger GROUP BY ALL) USING (site, day)
    """
    assert set(
        collect_sorted_rows(
            run_sql(extra_rows_sql, sample_dir, ledger=ledger, series=series)
        )
    ) == {(0,), (1,)}
    largest_site_filter = "site = (SELECT mode(site) FROM raw_requisitions)"
    weights_sql = f"""
        SELECT {RECORD_COLUMNS_SQL} AS outcome, if(material IS NULL, 1, sum(record_weight) OVER (PARTITION BY material)) AS weight
        FROM ({ITEM_WEIGHTS}) WHERE {largest_site_filter}
    """
    samples_sql = f"SELECT {RECORD_COLUMNS_SQL} AS outcome FROM ledger WHERE provenance = '{SYNTHETIC}' AND {largest_site_filter}"
    assert_sampled_proportionally(samples_sql, weights_sql, sample_dir, ledger=ledger)


def test_provenance_totals_match_augmented_ledger(sample, sample_dir):
    ledger = sample(augmentation.augment_history)
    expected_sql = f"""
        SELECT *, (SELECT sum(id_share) FROM ({ITEM_WEIGHTS}) AS items
                   WHERE scope = 'ledger' OR items.site IS NOT DISTINCT FROM counts.site) AS expected_share
        FROM (
            SELECT if(grouping(site) = 1, 'ledger', 'site') AS scope, site,
                   count(*) FILTER (provenance = 'Actual') AS actual_rows,
                   count(*) FILTER (provenance = '{SYNTHETIC}') AS synthetic_rows, count(*) AS total_rows
            FROM ledger GROUP BY ROLLUP (site)
        ) AS counts
    """
    assert_same_rows(
        sample(augmentation.provenance_totals),
        run_sql(expected_sql, sample_dir, ledger=ledger),
    )
    weights_sql = f"SELECT {RECORD_COLUMNS_SQL} AS outcome, id_weight AS weight FROM ({ITEM_WEIGHTS})"
    samples_sql = f"SELECT {RECORD_COLUMNS_SQL} AS outcome FROM ledger WHERE provenance = '{SYNTHETIC}'"
    assert_sampled_proportionally(samples_sql, weights_sql, sample_dir, ledger=ledger)


def test_augmented_workbooks_preserve_real_rows_and_sample_by_item_frequency(
    sample, sample_dir
):
    ledger = sample(augmentation.augment_from_workbooks)
    ingested = sample(ledgers.ingest_raw_workbooks)
    real_rows_clause = "FROM ledger WHERE provenance = 'Actual'"
    real_rows = run_sql(
        f"SELECT item_id, details, ts, qty {real_rows_clause}", ledger=ledger
    )
    assert_same_rows(real_rows, ingested.drop_columns(["workbook_id", "row_no"]))
    outcome_expr = "(item_id, detail_columns, details, date_column, qty_column)::VARCHAR AS outcome"
    weights_sql = f"SELECT DISTINCT {outcome_expr}, if(item_id IS NULL, 1, count(*) OVER (PARTITION BY item_id)) AS weight {real_rows_clause}"
    samples_sql = f"SELECT {outcome_expr} FROM ledger WHERE provenance = '{SYNTHETIC}'"
    assert_sampled_proportionally(samples_sql, weights_sql, sample_dir, ledger=ledger)


def test_forecast_from_augmented_history_covers_real_materials(sample, sample_dir):
    check_sql = f"""
        SELECT CASE WHEN count(day) = 0 THEN n_days < 60 ELSE count(DISTINCT day) = 214 AND count(*) = 214
               AND count(DISTINCT safety_stock) = 1
               AND bool_and(days.item_class = catalog.item_class AND (forecast_qty = 0 OR isodow(day) <= 5)) END
        FROM ({SERIES_CATALOG.replace("FROM requisitions", REAL_LEDGER)}) AS catalog FULL JOIN days USING (material)
        GROUP BY material, n_days
    """
    assert set(
        collect_sorted_rows(
            run_sql(
                check_sql, sample_dir, days=sample(planning.forecast_from_augmented)
            )
        )
    ) == {(True,)}


def test_augmentation_benefit_is_evaluated_on_real_test_days(sample, sample_dir):
    benefit = sample(planning.augmentation_benefit)
    eligibility_sql = SERIES_ELIGIBILITY.replace("FROM requisitions", REAL_LEDGER)
    expected_sql = (
        f"SELECT material, test_days FROM ({eligibility_sql}) WHERE can_backtest"
    )
    assert_same_rows(
        benefit.select(["material", "test_days"]), run_sql(expected_sql, sample_dir)
    )
    check_sql = "SELECT bool_and((winner = 'augmented') = (rmse_gain > 1e-6)) AND bool_or(rmse_gain != 0) FROM benefit"
    assert sql_value(check_sql, benefit=benefit)
