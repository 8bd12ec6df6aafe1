"""Streaming ledgers: one ingests incoming files, and the other applies corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index

from stocktide.operators.totals import merge_totals, exact_totals
from stocktide.operators.updates import (
    add_balances,
    line_movements,
    monthly_balances,
    touched_materials,
)
from stocktide.plans.upkeep import commit_changes, pending_changes, stored_ledger
from stocktide.sources.bucketed import BucketedTable
from stocktide.sources.ledger_files import (
    OK,
    PREFERRED_FILE,
    select_files,
    find_consolidated_folders,
    load_files,
)
from stocktide.sources.scratch import Materializer
from stocktide.streaming.live_table import LiveTable, union_with_stored


class LiveFileLedger(LiveTable):
    """Rows ingested from incoming ledger files. A folder's consolidated workbook supersedes its other files.

    Rows are partitioned by ingestion batch and folder bucket, so each batch adds its own partitions and rewrites only
    those that contain a superseded or redelivered file.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.statuses = BucketedTable(spark, f"{folder}/files", "folder")

    def open_table(self, spark: SparkSession, folder: str) -> BucketedTable:
        return BucketedTable(
            spark, folder, "folder", substring_index("batch", "-", -1).cast("long")
        )

    def update(self, batch: DataFrame, label: str, materialize: Materializer) -> None:
        rows, statuses = (
            df.withColumn("batch", lit(label))
            for df in load_files(batch, store=materialize)
        )
        stored_statuses = (
            self.statuses.around(statuses)
            if self.statuses.exists()
            else statuses.limit(0)
        )
        newly_consolidated = find_consolidated_folders(statuses)
        loaded_files = stored_statuses.filter(col("status") == OK)
        superseded_files = loaded_files.filter(col("file_name") != PREFERRED_FILE).join(
            newly_consolidated, "folder", "left_semi"
        )
        replaced_files = statuses.unionByName(superseded_files).unionByName(
            loaded_files.join(statuses, "file_id", "left_semi")
        )
        selected_rows = select_files(
            rows, newly_consolidated.union(find_consolidated_folders(stored_statuses))
        )
        self.table.upsert(
            selected_rows, materialize(replaced_files, "replaced-files"), ["file_id"]
        )
        self.statuses.upsert(statuses, statuses, ["file_id"])

    def read(self) -> DataFrame:
        return self.table.read().drop("batch")

    def refused_files(self) -> DataFrame:
        """Return the files that failed validation at ingestion, with the reason."""
        return self.statuses.read().filter(col("status") != OK).drop("batch")

    def summary(self) -> DataFrame:
        """Return the stored ledger's file count, row count, quantity and time range per folder and material."""
        aggregations = {"n_rows": F.sum, "first_ts": F.min, "last_ts": F.max}
        rows = self.read().withColumns(
            {"n_rows": lit(1), "first_ts": col("ts"), "last_ts": col("ts")}
        )
        file_totals = exact_totals(
            rows, ["folder", "material", "file_id"], **aggregations
        ).withColumn("n_files", lit(1))
        totals = merge_totals(
            file_totals, ["folder", "material"], n_files=F.sum, **aggregations
        )
        return totals.select(
            "folder", "material", "n_files", "n_rows", "qty", "first_ts", "last_ts"
        )


class LiveMonthlyDemand(LiveTable):
    """Monthly demand per material, over a stored ledger seeded from `export` and updated by a stream.

    Each batch adds its lines to the monthly totals and retracts their previous versions. The totals are committed
    first, under the batch's label, so a retry after that commit repeats only the ledger write.
    """

    keys = ("material", "month")

    def __init__(
        self, spark: SparkSession, folder: str, export: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        self.ledger = stored_ledger(spark, f"{folder}/ledger", export)
        if not self.table.exists():
            self.table.write(
                monthly_balances(self.ledger.read().withColumn("sign", lit(1)))
            )

    def open_table(self, spark: SparkSession, folder: str) -> BucketedTable:
        return BucketedTable(spark, folder, "material")

    def update(self, batch: DataFrame, label: str, materialize: Materializer) -> None:
        changes = materialize(pending_changes(self.ledger, batch), "changes")
        if self.table.last_label() != label:
            affected_materials = touched_materials(changes)
            monthly_totals = add_balances(
                union_with_stored(
                    self.table,
                    monthly_balances(line_movements(changes)),
                    affected_materials,
                )
            )
            self.table.write(
                monthly_totals.filter("n_rows > 0"), label, clearing=affected_materials
            )
        commit_changes(self.ledger, changes)

    def read(self) -> DataFrame:
        return self.table.read().select(*self.keys, "n_rows", "updated_rows", "qty")
