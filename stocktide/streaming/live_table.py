"""Base class for streaming jobs that incrementally update a stored table."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stocktide.session import SHUFFLE_PARTITIONS, session_settings, task_count
from stocktide.sources.bucketed import BucketedTable
from stocktide.sources.scratch import Materializer, temporary_tables


class LiveTable(ABC):
    """A stored table that a stream upserts into on each micro-batch.

    The table is the job's only state, so executors stay stateless however long the history grows. There is
    no watermark, because a requisition that arrives a year late must still be counted.

    The folder holds the table and the stream's checkpoint, so a job restarted on it resumes where it
    stopped. Spark may then redeliver the last batch, so `update` must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = self.open_table(spark, f"{folder}/table")

    @abstractmethod
    def open_table(self, spark: SparkSession, folder: str) -> BucketedTable:
        """Return the target table, partitioned so that a small batch affects few partitions."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running at a `trigger_interval` such as "5 minutes"."""
        writer = stream.writeStream.foreachBatch(self.apply)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with session_settings(
            stream.sparkSession, {SHUFFLE_PARTITIONS: task_count(stream.sparkSession)}
        ):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the table and clean up its temporary tables."""
        with temporary_tables(self.table.spark) as materialize:
            self.update(batch, f"batch-{batch_id}", materialize)

    @abstractmethod
    def update(self, batch: DataFrame, label: str, materialize: Materializer) -> None:
        """Process one micro-batch. Commit non-idempotent writes under `label` so that a retry can skip them."""

    def read(self) -> DataFrame:
        """Return the current result."""
        return self.table.read()


def union_with_stored(
    table: BucketedTable, totals: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Union a batch's totals with all stored rows in the same partitions.

    Pass `keys` to identify those partitions when `totals` is expensive to compute.
    """
    return (
        totals.unionByName(table.around(totals if keys is None else keys))
        if table.exists()
        else totals
    )
