"""Helpers for Spark session creation, configuration and stage parallelism."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Performance tuning only; the jobs also run with Spark's defaults. A job plans more stages than the default
# codegen cache holds, and recording the Python call site of every expression doubles the planning time.
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Return the session configured by `spark-submit`, or a local session sized for `local_cores`."""
    builder = SparkSession.builder.appName("stocktide").config(map=_DEFAULTS)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config(SHUFFLE_PARTITIONS, local_cores)
            .config("spark.driver.memory", f"{local_cores}g")
            .config("spark.ui.showConsoleProgress", "false")
        )
    return builder.config(map=conf or {}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a compute-bound stage, regardless of its data size.

    Local mode uses one task per core. A cluster may scale up mid-job, so it uses at least the shuffle partition count.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
