"""Example and invariant tests for daily series, model features and approximate aggregations."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, desc, lit, when

from stocktide.errors import InputError
from stocktide.operators import features, series
from stocktide.operators.profiles import active_materials, frequent_materials
from stocktide.queries import augmentation
from stocktide.queries import series as queries
from stocktide.queries.series_sql import DAILY_PANEL, SERIES_CATALOG
from tests.support import (
    LEDGER_SCHEMA,
    make_ledger,
    collect_sorted_rows,
    run_sql,
    sql_value,
)


def make_panel(ledger):
    return series.daily_panel(series.partitioned_daily_demand(ledger))


def test_panel_fills_missing_days_and_uses_last_non_null_class(spark):
    rows = [
        (2, datetime(2024, 1, 1, 9), 1, 3.0, "B"),
        (1, datetime(2024, 1, 1, 9), 1, 2.0, "C"),
        (3, datetime(2024, 1, 1, 15), 1, None, None),
        (4, datetime(2024, 1, 4, 8), 1, 4.0, " a "),
    ]
    panel = make_panel(spark.createDataFrame(rows, LEDGER_SCHEMA)).select(
        "day_no", "qty", "day_class", "carried_class"
    )
    assert collect_sorted_rows(panel) == [
        (1, 5, "B", "B"),
        (2, 0, "0", "B"),
        (3, 0, "0", "B"),
        (4, 4, " a ", " a "),
    ]


def test_model_features_exclude_warm_up_period(spark):
    features_df = features.model_features(
        make_panel(make_ledger(spark, (1, date(2024, 1, 31), range(1, 32), "A")))
    )
    assert collect_sorted_rows(features_df.select(*features.FEATURE_COLUMNS)) == [
        (2, 0, 0.5, "A", 30, 24, 17, 3, 27, 15.5, pytest.approx(8.803408))
    ]


def test_custom_lag_and_rolling_features_are_null_without_enough_history(spark):
    columns = (
        features.lag_features([3])
        | features.rolling_mean([2])
        | features.rolling_std(3)
    )
    panel = make_panel(make_ledger(spark, (1, date(2024, 1, 4), [1, 3, 5, 0], "A")))
    assert collect_sorted_rows(
        panel.withColumns(columns).select("day_no", *columns)
    ) == [
        (1, None, None, None),
        (2, None, None, None),
        (3, None, 2, None),
        (4, 1, 4, 2),
    ]


def test_features_do_not_leak_current_or_future_quantities(spark):
    def collect_features(quantities):
        features_df = features.model_features(
            make_panel(make_ledger(spark, (1, date(2024, 3, 1), quantities, "A")))
        )
        return collect_sorted_rows(
            features_df.select("day_no", *features.FEATURE_COLUMNS)
        )

    before = collect_features([1] * 50)
    after = collect_features([1] * 39 + [99] + [1] * 10)
    assert [old[0] for old, new in zip(before, after) if old != new] == list(
        range(41, 51)
    )


def test_ledger_missing_required_column_fails_fast(spark):
    with pytest.raises(InputError, match="item_class"):
        series.partitioned_daily_demand(make_ledger(spark).drop("item_class"))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approx_quantiles_are_daily_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    quantile_checks = " AND ".join(
        f"bool_or(qty = p{n}) AND avg((qty <= p{n})::INT) >= {n / 100 - 0.005}"
        f" AND avg((qty < p{n})::INT) <= {n / 100 + 0.005}"
        for n in (90, 95, 99)
    )
    validation_sql = f"""
        SELECT {quantile_checks} AND count(*) = min(got.n_days) AND bool_and(got.item_class = catalog.item_class
               AND class_quantile = CASE got.item_class WHEN 'A' THEN p99 WHEN 'C' THEN p90 ELSE p95 END)
        FROM ({DAILY_PANEL}) JOIN ({SERIES_CATALOG}) AS catalog USING (material) FULL JOIN got USING (material)
        GROUP BY material
    """
    assert set(
        collect_sorted_rows(
            run_sql(
                validation_sql,
                data_dir,
                got=queries.approx_demand_quantiles(spark, data_dir),
            )
        )
    ) == {(True,)}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approx_active_materials_match_exact_counts_within_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    exact_counts_sql = """
        SELECT site, period, count(*), count(DISTINCT material)
        FROM (SELECT *, unnest([strftime(ts, '%Y-%m'), strftime(ts, '%Y'), 'all']) AS period FROM requisitions)
        WHERE material IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
    """
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2))
        for row in collect_sorted_rows(run_sql(exact_counts_sql, data_dir))
    ]
    assert (
        collect_sorted_rows(queries.approx_active_materials(spark, data_dir))
        == expected
    )


def test_approx_frequent_materials_apply_one_percent_threshold(sample, sample_dir):
    validation_sql = """
        WITH exact AS (
            SELECT material, count(*) AS n, sum(count(*)) OVER () AS total
            FROM raw_requisitions WHERE material IS NOT NULL GROUP BY material
        )
        SELECT bool_and(CASE WHEN est_rows IS NULL THEN n < 0.01 * total ELSE n >= 0.008 * total
                        AND abs(est_rows - n) <= 0.001 * total
                        AND total_rows = total AND est_share = est_rows / total END)
        FROM exact LEFT JOIN got USING (material)
    """
    assert sql_value(
        validation_sql, sample_dir, got=sample(augmentation.approx_frequent_materials)
    )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    material = (
        when(col("id") % 3 == 0, -1).when(col("id") % 99 == 1, -2).otherwise(col("id"))
    )
    ts = lit("2024-01-01").cast("timestamp_ntz")
    ledger = spark.range(297_000).select(material.alias("material"), ts.alias("ts"))
    counts = dict(
        collect_sorted_rows(frequent_materials(ledger).select("material", "est_rows"))
    )
    assert counts == pytest.approx({-1: 99_000, -2: 3000}, abs=297)
    assert [
        row[-1] for row in collect_sorted_rows(active_materials(ledger, []))
    ] == pytest.approx([195_002] * 3, rel=0.05)


@pytest.mark.parametrize("n_materials", [1000, 1536, 1537, 20_000])
def test_distinct_estimate_is_invariant_to_duplicates_and_row_order(spark, n_materials):
    ts = lit("2024-01-01").cast("timestamp_ntz")
    unique_df = spark.range(n_materials, numPartitions=1).select(
        col("id").alias("material"), ts.alias("ts")
    )
    ledgers = [
        unique_df,
        unique_df.union(unique_df).repartition(3),
        unique_df.sortWithinPartitions(desc("material")),
    ]
    assert (
        len(
            {
                row[-1]
                for ledger in ledgers
                for row in collect_sorted_rows(active_materials(ledger, []))
            }
        )
        == 1
    )
