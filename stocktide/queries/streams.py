"""Queries that replay a data directory's tables through the streaming jobs and return the final results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stocktide.operators.cleaning import LEDGER_COLUMNS
from stocktide.operators.series import partitioned_daily_demand
from stocktide.plans.backtest import moving_average_plan
from stocktide.sources import tables
from stocktide.sources.scratch import materialize, new_scratch_path
from stocktide.streaming.demand import (
    LiveDailyDemand,
    LiveNextStepFeatures,
    LivePlanBreaches,
    LiveTransactionCounts,
)
from stocktide.streaming.ledger import LiveFileLedger, LiveMonthlyDemand
from stocktide.streaming.live_table import LiveTable
from stocktide.streaming.replay import replay


def stream_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily demand per material, with no cutoff for late-arriving requisitions."""
    return _replay_requisitions(
        spark, data_dir, LiveDailyDemand(spark, new_scratch_path(spark, "stream"))
    )


def stream_next_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each material's latest lag and rolling features for scoring."""
    return _replay_requisitions(
        spark, data_dir, LiveNextStepFeatures(spark, new_scratch_path(spark, "stream"))
    )


def stream_plan_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which incoming requisitions exceed the materialized moving-average plan."""
    plan_df = moving_average_plan(
        partitioned_daily_demand(tables.read_requisitions(spark, data_dir))
    )
    stored_plan_df = materialize(
        plan_df.select("material", "day", "item_class", "recommended_qty"), "plan"
    )
    return _replay_requisitions(
        spark,
        data_dir,
        LivePlanBreaches(spark, new_scratch_path(spark, "stream"), stored_plan_df),
    )


def stream_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the row count and mean quantity per site and day.

    The raw ledger has no arrival timestamp, so it is replayed in arbitrary order.
    """
    raw_df = tables.raw_requisitions(spark, data_dir)
    job = LiveTransactionCounts(spark, new_scratch_path(spark, "stream"))
    return replay(raw_df, F.hash("site", "requisition_date"), job)


def stream_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ledger files as they arrive and return totals per folder and material."""
    job = LiveFileLedger(spark, new_scratch_path(spark, "stream"))
    replay(tables.ledger_files(spark, data_dir), col("modified_at"), job)
    return job.summary()


def stream_ledger_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly demand per material as updates are merged into the stored ledger."""
    job = LiveMonthlyDemand(
        spark,
        new_scratch_path(spark, "stream"),
        tables.read_requisitions(spark, data_dir),
    )
    return replay(tables.requisition_updates(spark, data_dir), col("loaded_at"), job)


def _replay_requisitions(
    spark: SparkSession, data_dir: str, job: LiveTable
) -> DataFrame:
    return replay(
        tables.read_requisitions(spark, data_dir).select(*LEDGER_COLUMNS, "loaded_at"),
        col("loaded_at"),
        job,
    )
