"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, spark_partition_id, xxhash64
from stocktide.operators import partitioning
from stocktide.operators.activity import daily_activity
from stocktide.operators.features import feature_table, model_features
from stocktide.operators.models import fit_series_models
from stocktide.operators.series import (
    CHUNK_DAYS,
    daily_panel,
    ledger_last_day,
    partitioned_daily_demand,
)
from stocktide.queries import augmentation, baselines, planning, series
from stocktide.session import session_settings
from stocktide.settings import BACKTEST_TREES
from stocktide.sources.blocks import read_blocks
from stocktide.sources.reports import write_table
from stocktide.sources.tables import raw_requisitions, read_requisitions
from tests.support import make_ledger, collect_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SINGLE_KEY_EXCHANGE_PATTERN = (
    r"Exchange hashpartitioning\((coalesce\([^()]*\), isnull\([^()]*\)|[\w#]+), \d+\)"
)


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df):
        capsys.readouterr()
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def largest_partition_fraction(df):
    sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def nodes_between(plan, start_pattern, end_pattern):
    """Yield the plan text from each line matching `start_pattern` through the next line matching `end_pattern`."""
    lines = plan.splitlines()
    for start in (
        index for index, line in enumerate(lines) if re.search(start_pattern, line)
    ):
        end = next(
            index
            for index in range(start + 1, len(lines))
            if re.search(end_pattern, lines[index])
        )
        yield "\n".join(lines[start : end + 1])


def test_model_fitting_and_in_sample_scoring_run_in_one_udf(spark, small_dir, plan_of):
    features_df = model_features(
        daily_panel(partitioned_daily_demand(read_requisitions(spark, small_dir)))
    )
    plan = plan_of(fit_series_models(features_df, BACKTEST_TREES))
    assert (plan.count("ArrowEvalPython"), plan.count("fit_and_score(")) == (1, 1)


@pytest.mark.parametrize(
    "query",
    [
        series.model_features,
        series.next_step_features,
        baselines.baseline_forecast_daily,
    ],
)
def test_features_and_baselines_use_no_python_udfs_or_joins(
    spark, small_dir, plan_of, query
):
    assert not re.search("Python|Arrow|Join", plan_of(query(spark, small_dir)))


def test_site_totals_join_weights_without_broadcast(
    spark, empty_dir, capsys, monkeypatch
):
    monkeypatch.setattr(
        augmentation, "materialize", lambda df, purpose: df.explain() or df
    )
    augmentation.provenance_totals(spark, empty_dir)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_augmentation_benefit_does_not_broadcast_materials_or_errors(
    spark, empty_dir, capsys
):
    planning.augmentation_benefit(spark, empty_dir).explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan
    assert (
        all(
            "Aggregate" in nodes
            for nodes in nodes_between(plan, "LeftSemi", "Exchange")
        )
        and "LeftSemi" in plan
    )


def test_material_filter_is_applied_after_daily_aggregation(spark, small_dir, plan_of):
    plan = plan_of(
        partitioned_daily_demand(
            read_requisitions(spark, small_dir), only=spark.range(5).toDF("material")
        )
    )
    stages = nodes_between(plan, "Exchange", "Exchange|FileScan|Range")
    [scan_stage] = [stage for stage in stages if "FileScan" in stage]
    assert "partial_sum" in scan_stage and re.search(
        r"hashpartitioning\(material#\w+, day#", scan_stage
    )


def test_large_count_is_expanded_across_partitions(spark):
    count = 40 * partitioning.EXPANSION_CHUNK + 1
    counts_df = spark.createDataFrame([(1, count), (2, 0)], "key int, n long")
    expanded_df = partitioning.expand_counts(counts_df, ["key"], "n", "number")
    assert tuple(expanded_df.agg(F.count("*"), F.sum("number")).first()) == (
        count,
        count * (count + 1) // 2,
    )
    assert largest_partition_fraction(expanded_df) < 0.5


def test_large_csv_is_decoded_across_partitions(spark):
    files_df = spark.createDataFrame(
        [(1, b"1,2,3,4\n" * 50_000)], "file_id long, file_bytes binary"
    )
    with session_settings(spark, {"spark.stocktide.range_bytes": 10_000}):
        assert (
            largest_partition_fraction(
                read_blocks(files_df, ["file_id"], is_csv=lit(True))
            )
            < 0.5
        )


def test_mistyped_year_does_not_skew_gap_filling_and_windowing(spark):
    boundary = date(2024, 1, 1) - timedelta(days=CHUNK_DAYS)
    segments = [
        (1, date(202, 1, 1), [3], "A"),
        (1, boundary + timedelta(days=35), range(70), None),
    ]
    daily_df = partitioned_daily_demand(
        make_ledger(
            spark,
            *segments,
            (1, date(2024, 1, 1), [1, 2], "B"),
            (2, boundary, [5] * 40, "C"),
        )
    )
    chunked_df = feature_table(daily_df)
    unchunked_df = model_features(daily_panel(daily_df))
    agg_exprs = [
        F.count("*"),
        F.sum(xxhash64(*unchunked_df.columns).cast("decimal(38, 0)")),
    ]
    _, counts, checksums = zip(
        *collect_sorted_rows(chunked_df.groupBy(spark_partition_id()).agg(*agg_exprs))
    )
    assert [(sum(counts), sum(checksums))] == collect_sorted_rows(
        unchunked_df.agg(*agg_exprs)
    )
    assert sum(counts) == (
        date(2024, 1, 1) - date(202, 1, 1)
    ).days + 1 - 30 + 10 and max(counts) < 0.4 * sum(counts)


def test_rows_are_numbered_in_order_across_partitions(spark):
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df = partitioning.add_global_row_number(
            spark.range(1000), [desc("id")], "place"
        )
        assert collect_sorted_rows(numbered_df) == [(n, 1000 - n) for n in range(1000)]
        assert largest_partition_fraction(numbered_df) < 0.5
