"""Shared scratch storage for intermediate results that several downstream steps read."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stocktide.session import is_local, session_settings
from stocktide.sources.folders import get_filesystem_and_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Once a table is written, its upstream shuffle files are never read again, so executors can delete them immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame, str], DataFrame]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the cluster's checkpoint directory."""
    return f"{_checkpoint_root(spark)}/stocktide/{spark.sparkContext.applicationId}/{_unique_name(prefix)}"


def materialize(table: DataFrame, prefix: str) -> DataFrame:
    """Compute a table once and truncate its lineage by writing it to shared storage.

    The copy survives executor loss, supports column pruning and gives the planner accurate size statistics.
    """
    return _materialize(table, new_scratch_path(table.sparkSession, prefix))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `materialize` function whose tables are deleted when the context exits.

    The tables are written to a dedicated folder for this context, and only that folder is deleted.
    """
    folder = new_scratch_path(spark, "temporary")
    try:
        yield lambda table, prefix: _materialize(
            table, f"{folder}/{_unique_name(prefix)}"
        )
    finally:
        fs, path = get_filesystem_and_path(spark, folder)
        fs.delete(path, True)


def _materialize(table: DataFrame, path: str) -> DataFrame:
    with session_settings(table.sparkSession, _SHUFFLE_CLEANUP_CONF):
        table.write.parquet(path, compression="zstd")
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def _checkpoint_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()
