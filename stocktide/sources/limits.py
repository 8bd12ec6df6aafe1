"""Limits on how much of a file the readers hold in memory."""

from typing import NamedTuple

from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.stocktide."


class ReadLimits(NamedTuple):
    """Reader limits, each set by a session config such as `spark.stocktide.range_bytes`.

    A task is assigned about `task_bytes` of files and reads CSV files in chunks of `range_bytes`. A workbook's shared
    strings are held in task memory up to `string_bytes`, and resolved with a Spark join beyond that.

    Only the last two limits can change a result. A file is rejected as unreadable if a single record exceeds
    `record_bytes`, which usually indicates an unclosed quote. Raw workbooks cannot be combined into one table if they
    have more than `headers` distinct headers.
    """

    task_bytes: int = 128 << 20
    range_bytes: int = 8 << 20
    string_bytes: int = 64 << 20
    record_bytes: int = 256 << 20
    headers: int = 1000


def read_limits(spark: SparkSession) -> ReadLimits:
    defaults = ReadLimits()._asdict()
    return ReadLimits(
        *(
            int(spark.conf.get(SETTING_PREFIX + name, str(value)))
            for name, value in defaults.items()
        )
    )
