"""Helpers that keep a task's working set small, regardless of the size of its input Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit

Item = TypeVar("Item")

_CONVERSION_CHUNK_BYTES = 1 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB for this session, unless a limit is already configured.

    Spark's default suits narrow rows. With full documents, each task holds several off-heap copies of a 64 MB batch.
    """
    spark.conf.set(
        _BATCH_BYTES_CONFIG_KEY, spark.conf.get(_BATCH_BYTES_CONFIG_KEY, "8m")
    )


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def values(array: pa.Array) -> Iterator:
    """Iterate over an Arrow array as Python objects, converting about 1 MB at a time."""
    step = max(1, len(array) * _CONVERSION_CHUNK_BYTES // max(array.nbytes, 1))
    return chain.from_iterable(
        array.slice(offset, step).to_pylist() for offset in range(0, len(array), step)
    )


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of all batches as tuples."""
    for batch in batches:
        yield from zip(*map(values, batch.columns))


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch as soon as its total size reaches `target_size`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
