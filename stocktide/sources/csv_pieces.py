"""Split CSV files on record boundaries, even when quoted fields contain line breaks.

A task that starts mid-file cannot know whether it is inside quotes, so it scans its byte range for both states.
A running sum of the ranges' quote parities then determines the actual state, and with it the offset of each range's
first record and the number of preceding records. Only these statistics are shuffled, a few per several megabytes.
"""

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    get,
    lead,
    lit,
    when,
    zeroifnull,
)

from stocktide.sources.byte_ranges import RANGE_COLUMNS, FileSystemCache
from stocktide.sources.csv_text import RangeScan, read_split, scan_byte_range
from stocktide.sources.limits import ReadLimits

SHUFFLED_SPLIT_BYTES = 1 << 20
_RANGE_SCANS_TYPE = (
    "array<struct<first_record: long, n_records: long, ends_quoted: long>>"
)


def align_ranges(ranges: DataFrame, verbatim: bool, limits: ReadLimits) -> DataFrame:
    """Align each range's `start` and `end` to record boundaries, and add `rows_before`, the preceding record count.

    A range in which no record starts is merged into the previous one. Single-range files are not read.
    """

    def scan_ranges(*columns: pa.Array) -> pa.Array:
        fs_cache, scans = FileSystemCache(), []
        for path, size, start, end in zip(*(column.to_pylist() for column in columns)):
            if end - start == size:
                scans.append([RangeScan(0, 0, 0)] * 2)
                continue
            with fs_cache.open(path) as file:
                scans.append(
                    scan_byte_range(file, start, end, verbatim, limits.record_bytes)
                )
        return pa.array(
            scans, pa.list_(pa.struct(dict.fromkeys(RangeScan._fields, pa.int64())))
        )

    file_window = Window.partitionBy("path").orderBy("start")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    state_if_unquoted, state_if_quoted = (
        col("surveys")[start_state]["ends_quoted"] for start_state in (0, 1)
    )
    # A range whose end state is the same for both start states resets the parity, so count from the last such range.
    flips_at_reset = zeroifnull(
        F.max(when(state_if_unquoted == state_if_quoted, col("flips"))).over(preceding)
    )
    is_first = col("start") == 0
    first_record = col("own.first_record")
    aligned_bounds = {
        "start": when(is_first, 0).otherwise(first_record),
        "end": coalesce(lead(first_record).over(file_window), "size"),
    }
    return (
        ranges.withColumn(
            "surveys",
            arrow_udf(scan_ranges, _RANGE_SCANS_TYPE).asNondeterministic()(
                *RANGE_COLUMNS
            ),
        )
        .withColumn("flips", zeroifnull(F.sum(state_if_unquoted).over(preceding)))
        .withColumn(
            "own", get("surveys", ((col("flips") - flips_at_reset) % 2).cast("int"))
        )
        .withColumn("rows_before", zeroifnull(F.sum("own.n_records").over(preceding)))
        .filter(is_first | first_record.isNotNull())
        .withColumns(aligned_bounds)
        .drop("surveys", "flips", "own")
    )


def split_file_contents(
    files: DataFrame, verbatim: bool, limits: ReadLimits
) -> DataFrame:
    """Split large `file_bytes` where `is_csv` is true into standalone CSV files, each with its `rows_before`.

    A single task already holds the whole value, so it scans the ranges sequentially.
    """
    split_size = min(limits.range_bytes, SHUFFLED_SPLIT_BYTES)

    def iter_splits(content: bytes) -> Iterator[dict]:
        file = pa.BufferReader(content)
        starts = [(0, 0)]
        quoted = 0
        n_records = 0
        for start in range(0, len(content), split_size):
            scan = scan_byte_range(
                file,
                start,
                min(start + split_size, len(content)),
                verbatim,
                limits.record_bytes,
            )[quoted]
            if start and scan.first_record is not None:
                starts.append((scan.first_record, n_records))
            quoted = scan.ends_quoted
            n_records = n_records + scan.n_records
        for (start, rows_before), (end, _) in pairwise(
            [*starts, (len(content), n_records)]
        ):
            yield {
                "file_bytes": read_split(file, start, end),
                "rows_before": rows_before,
            }

    def split_large_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_large_csv = pc.and_(
                batch["is_csv"],
                pc.greater(pc.binary_length(batch["file_bytes"]), split_size),
            )
            yield batch.filter(pc.invert(is_large_csv))
            for file in batch.filter(is_large_csv).to_pylist():
                for split in iter_splits(file["file_bytes"]):
                    yield pa.RecordBatch.from_pylist([file | split], batch.schema)

    unsplit_files = files.withColumn("rows_before", lit(0).cast("long"))
    return unsplit_files.mapInArrow(split_large_files, unsplit_files.schema)
