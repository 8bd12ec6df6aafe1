"""Streaming requisition views. Each aggregates a batch by day and merges it into the stored totals exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, inline, lit, try_divide

from stocktide.functions.dates import quarter_number
from stocktide.operators.cleaning import clean_ledger
from stocktide.operators.features import HISTORY_FEATURES, tail_features
from stocktide.operators.series import (
    DAILY_COLUMNS,
    combine_daily_totals,
    daily_totals,
    series_length,
    filter_series_rows,
    series_tails,
)
from stocktide.operators.totals import merge_totals, exact_totals
from stocktide.session import task_count
from stocktide.settings import WARMUP_DAYS
from stocktide.sources.bucketed import BucketedTable
from stocktide.sources.scratch import Materializer
from stocktide.streaming.live_table import LiveTable, union_with_stored

_BUSY_QUARTERS = 4


class _LiveDailyTable(LiveTable):
    """A table with one row per key and day, partitioned by quarter and key bucket.

    A late row rewrites one bucket of one quarter, and a batch that spans a year gives every task a partition.
    """

    keys = ("material", "day")

    def open_table(self, spark: SparkSession, folder: str) -> BucketedTable:
        num_buckets = max(2, task_count(spark) // _BUSY_QUARTERS)
        return BucketedTable(
            spark, folder, self.keys[0], quarter_number(col("day")), num_buckets
        )


class LiveDailyDemand(_LiveDailyTable):
    """Daily quantity, row count and last reported item class per material."""

    def update(self, batch: DataFrame, label: str, materialize: Materializer) -> None:
        if self.table.last_label() != label:
            batch_keys = filter_series_rows(batch).select(
                "material", col("ts").cast("date").alias("day")
            )
            self.table.write(
                combine_daily_totals(
                    union_with_stored(self.table, daily_totals(batch), batch_keys)
                ),
                label,
            )

    def read(self) -> DataFrame:
        return self.table.read().select(*DAILY_COLUMNS)


class LiveTransactionCounts(_LiveDailyTable):
    """Daily row count and mean quantity per site, from the raw ledger. Undated rows are grouped under a null day."""

    keys = ("site", "day")

    def update(self, batch: DataFrame, label: str, materialize: Materializer) -> None:
        if self.table.last_label() != label:
            count_columns = {
                "n_rows": lit(1),
                "n_quantities": col("qty").isNotNull().cast("int"),
            }
            rows = clean_ledger(batch).withColumns(
                count_columns | {"day": col("ts").cast("date")}
            )
            aggregations = dict.fromkeys(count_columns, F.sum)
            batch_totals = materialize(
                exact_totals(rows, self.keys, **aggregations), "days"
            )
            self.table.write(
                merge_totals(
                    union_with_stored(self.table, batch_totals),
                    self.keys,
                    **aggregations,
                ),
                label,
            )

    def read(self) -> DataFrame:
        mean_qty = try_divide("qty", "n_quantities").alias("mean_qty")
        return self.table.read().select(*self.keys, "n_rows", "n_quantities", mean_qty)


class LiveNextStepFeatures(LiveTable):
    """Lag and rolling features for the day after each material's last observed day.

    Only the first day and the last thirty days are retained per material, so the table does not grow over time.
    """

    def open_table(self, spark: SparkSession, folder: str) -> BucketedTable:
        return BucketedTable(spark, folder, "material")

    def update(self, batch: DataFrame, label: str, materialize: Materializer) -> None:
        if self.table.last_label() == label:
            return
        daily = daily_totals(batch)
        materials = filter_series_rows(batch).select("material").distinct()
        if self.table.exists():
            affected_rows = self.table.around(materials).join(
                materials, "material", "left_semi"
            )
            stored_daily = affected_rows.select("material", inline("kept")).drop(
                "item_class"
            )
            daily = combine_daily_totals(daily.unionByName(stored_daily))
        tails = series_tails(
            daily.withColumn("item_class", col("stated.item_class")), WARMUP_DAYS
        )
        feature_columns = {
            "next_day": date_add("last_day", 1),
            "n_days": series_length(),
        } | tail_features(col("tail"))
        self.table.upsert(
            tails.withColumns(feature_columns).drop("tail"),
            materials,
            ["material"],
            label,
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "material", "next_day", "n_days", "day_class", *HISTORY_FEATURES
        )


class LivePlanBreaches(_LiveDailyTable):
    """Planned days whose demand so far exceeds the recommended quantity.

    A second table holds totals for the planned days only. It is committed last, so after a failure between the two
    commits, the retried batch reads the same totals and writes the same breaches.
    """

    def __init__(self, spark: SparkSession, folder: str, plan: DataFrame):
        super().__init__(spark, folder)
        self.plan = plan.select(*self.keys, "item_class", "recommended_qty")
        self.totals = self.open_table(spark, f"{folder}/totals")

    def update(self, batch: DataFrame, label: str, materialize: Materializer) -> None:
        if self.totals.last_label() == label:
            return
        keys = list(self.keys)
        excess = col("actual_qty") - col("recommended_qty")
        # Force a sort-merge join: consecutive days compress so well that the planner, estimating from file sizes,
        # would broadcast millions of rows.
        plan = self.plan.hint("merge")
        planned_days = materialize(
            daily_totals(batch).join(plan, keys, "left_semi"), "planned-days"
        )
        totals = materialize(
            combine_daily_totals(union_with_stored(self.totals, planned_days)), "totals"
        )
        actuals = totals.select(*keys, col("qty").alias("actual_qty"), "n_rows")
        changed_actuals = actuals.join(planned_days.hint("merge"), keys, "left_semi")
        breaches = (
            plan.join(changed_actuals, keys)
            .filter(excess > 0)
            .withColumn("excess_qty", excess)
        )
        self.table.upsert(breaches, planned_days, keys)
        self.totals.write(totals, label)
