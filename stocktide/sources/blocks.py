"""Decode a DataFrame of CSV files and workbooks into blocks of string cells, in parallel and with bounded memory.

Python only decodes the files. Header matching, type conversion and validation happen in Spark.
"""

import io
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count, islice
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stocktide.operators.partitioning import repartition_by_keys
from stocktide.session import task_count
from stocktide.sources.byte_ranges import RANGE_COLUMNS, FileSystemCache
from stocktide.sources.csv_pieces import align_ranges, split_file_contents
from stocktide.sources.csv_text import csv_records, read_split
from stocktide.sources.formats import (
    SHARED_STRING_MARKER,
    Record,
    read_date_system,
    has_large_shared_strings,
    read_shared_strings,
    read_sheet_rows,
)
from stocktide.sources.limits import ReadLimits, read_limits
from stocktide.sources.scratch import materialize

BLOCK_ROWS = 4096
_MAX_BLOCK_CHARS = 8 << 20
_MAX_CELL_CHARS = 32_767  # Excel's limit on characters per cell.
_RECORD_TYPE = pa.struct(
    {"cells": pa.list_(pa.string()), "numeric": pa.list_(pa.int32())}
)
_BLOCK_COLUMNS = """
    readable boolean, date_system int, header array<string>, rows_before bigint, wanted array<bigint>,
    records array<struct<cells: array<string>, numeric: array<int>>>
"""

# A block's metadata columns and its records.
Block = tuple[dict, pa.StructArray]


class _StorageError(Exception):
    """A storage I/O failure rather than a corrupt file, so the task must be retried."""


def read_blocks(
    files: DataFrame,
    file_keys: Sequence[str],
    is_csv: Column | None = None,
    verbatim: bool = False,
) -> DataFrame:
    """Read blocks of non-blank `records`, each with its file's identifying `file_keys` columns and `header`.

    `files` holds either `file_bytes` or the byte ranges from `list_files`. Files are read as workbooks unless `is_csv`
    is true, and all are CSV in `verbatim` mode (see `csv_records`). Every file yields at least one block; an empty or
    corrupt file yields one with `readable` set to false. Large CSV files are decoded by multiple tasks.
    """
    spark = files.sparkSession
    on_disk = "file_bytes" not in files.columns
    limits = read_limits(spark)
    content_columns = RANGE_COLUMNS if on_disk else ["file_bytes"]
    csv_flag = lit(verbatim) if is_csv is None else is_csv
    inputs = files.select(
        *dict.fromkeys([*file_keys, *content_columns]), csv_flag.alias("is_csv")
    )
    if is_csv is None and not verbatim:
        splits = repartition_by_keys(
            inputs.withColumn("rows_before", lit(0)), *file_keys
        )
    elif on_disk:
        splits = align_ranges(inputs, verbatim, limits).repartition(task_count(spark))
    else:
        splits = repartition_by_keys(
            split_file_contents(inputs, verbatim, limits), *file_keys, "rows_before"
        )
    blocks = _decode_splits(splits, file_keys, verbatim, limits)
    shared_strings = _read_oversized_shared_strings(
        inputs.where(~col("is_csv")), file_keys, limits
    )
    if verbatim or shared_strings.count() == 0:
        return blocks.drop("wanted")
    return _resolve_shared_strings(
        materialize(blocks, "blocks"), shared_strings, file_keys
    )


def _decode_splits(
    splits: DataFrame, file_keys: Sequence[str], verbatim: bool, limits: ReadLimits
) -> DataFrame:
    schema = StructType(
        [*splits.select(*file_keys).schema, *StructType.fromDDL(_BLOCK_COLUMNS)]
    )
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(blocks: list[Block]) -> pa.RecordBatch:
        metadata, records = zip(*blocks)
        offsets = np.cumsum([0, *map(len, records)], dtype=np.int32)
        metadata_batch = pa.RecordBatch.from_pylist(
            metadata, arrow_schema
        ).drop_columns("records")
        return metadata_batch.append_column(
            "records", pa.ListArray.from_arrays(offsets, pa.concat_arrays(records))
        )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        pending = []
        n_rows = 0
        n_bytes = 0
        for split in _iter_rows(batches):
            for metadata, records in _blocks(split, fs_cache, verbatim, limits):
                pending.append(
                    ({name: split[name] for name in file_keys} | metadata, records)
                )
                n_rows = n_rows + 1 + len(records)
                n_bytes = n_bytes + records.nbytes
                if n_rows >= BLOCK_ROWS or n_bytes >= _MAX_BLOCK_CHARS:
                    yield to_record_batch(pending)
                    pending, n_rows, n_bytes = [], 0, 0
        if pending:
            yield to_record_batch(pending)

    return splits.mapInArrow(decode, schema)


def _read_oversized_shared_strings(
    workbooks: DataFrame, file_keys: Sequence[str], limits: ReadLimits
) -> DataFrame:
    """Return one row (`number`, `text`) per entry of each shared string table that exceeds the memory limit."""
    schema = StructType(
        [
            *workbooks.select(*file_keys).schema,
            *StructType.fromDDL("first long, texts array<string>"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    chunk_size = _MAX_BLOCK_CHARS // _MAX_CELL_CHARS

    def extract_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        for workbook in _iter_rows(batches):
            with _suppress_corrupt_file_errors(), _open_archive(
                workbook, fs_cache, limits
            ) as archive:
                texts = (
                    read_shared_strings(archive, limits)
                    if has_large_shared_strings(archive, limits)
                    else iter(())
                )
                for offset, chunk in zip(
                    count(step=chunk_size),
                    iter(lambda: list(islice(texts, chunk_size)), []),
                ):
                    yield pa.RecordBatch.from_pylist(
                        [workbook | {"first": offset, "texts": chunk}], arrow_schema
                    )

    exploded = workbooks.mapInArrow(extract_strings, schema).select(
        *file_keys, "first", posexplode("texts")
    )
    return exploded.select(
        *file_keys,
        (col("first") + col("pos")).alias("number"),
        col("col").alias("text"),
    )


def _resolve_shared_strings(
    blocks: DataFrame, shared_strings: DataFrame, file_keys: Sequence[str]
) -> DataFrame:
    """Replace shared string references with their text. Each index in `wanted` is joined per block, not per cell."""
    block_keys = [*file_keys, "rows_before"]
    references = blocks.select(
        *block_keys, posexplode("wanted").alias("slot", "number")
    )
    texts = sort_array(collect_list(struct("slot", "text")))["text"].alias("texts")
    lookup = (
        references.join(shared_strings.hint("merge"), [*file_keys, "number"])
        .groupBy(*block_keys)
        .agg(texts)
    )

    def resolve(cell: Column) -> Column:
        slot = substring(cell, 2, _MAX_CELL_CHARS).try_cast("int")
        return when(
            cell.startswith(SHARED_STRING_MARKER), get("texts", slot)
        ).otherwise(cell)

    records = transform(
        "records",
        lambda record: record.withField("cells", transform(record["cells"], resolve)),
    )
    joined = blocks.join(lookup.hint("merge"), block_keys, "left")
    return joined.withColumns(
        {"header": transform("header", resolve), "records": records}
    ).drop("wanted", "texts")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _blocks(
    split: dict, fs_cache: FileSystemCache, verbatim: bool, limits: ReadLimits
) -> Iterator[Block]:
    with _suppress_corrupt_file_errors():
        if split["is_csv"]:
            yield from _iter_csv_blocks(
                csv_records(_read_content(split, fs_cache, limits), verbatim),
                split["rows_before"],
            )
        else:
            with _open_archive(split, fs_cache, limits) as archive:
                yield from _iter_sheet_blocks(archive, limits)
        return
    yield {"readable": False}, pa.array([], _RECORD_TYPE)


def _iter_csv_blocks(cells: pa.ListArray, rows_before: int) -> Iterator[Block]:
    header = cells[0].as_py()
    empty_numeric = pa.repeat(pa.scalar([], pa.list_(pa.int32())), len(cells))
    records = pa.StructArray.from_arrays(
        [cells, empty_numeric], fields=list(_RECORD_TYPE)
    )[1:]
    for offset in range(0, max(len(records), 1), BLOCK_ROWS):
        yield {
            "readable": True,
            "header": header,
            "rows_before": rows_before + offset,
        }, records[offset:][:BLOCK_ROWS]


def _iter_sheet_blocks(archive: ZipFile, limits: ReadLimits) -> Iterator[Block]:
    rows = read_sheet_rows(archive, limits)
    has_references = has_large_shared_strings(archive, limits)
    rows_before = 0
    header = next(rows)
    metadata = {"readable": True, "date_system": read_date_system(archive)}
    for records in _batch_records(row for row in rows if any(row[0])):
        string_ids, ((names, _), *records) = (
            _reindex_string_references([header, *records])
            if has_references
            else (None, [header, *records])
        )
        yield metadata | {
            "header": names,
            "rows_before": rows_before,
            "wanted": string_ids,
        }, pa.array(records, _RECORD_TYPE)
        rows_before += len(records)


def _batch_records(records: Iterator[Record]) -> Iterator[list[Record]]:
    """Yield batches bounded by row and character count. The last batch may be empty.

    A shared string reference counts as a maximum-length cell, since it may resolve to one.
    """
    batch, n_chars = [], 0
    for record in records:
        batch.append(record)
        n_chars += sum(
            _MAX_CELL_CHARS if cell[0] == SHARED_STRING_MARKER else len(cell)
            for cell in record[0]
            if cell
        )
        if len(batch) == BLOCK_ROWS or n_chars >= _MAX_BLOCK_CHARS:
            yield batch
            batch, n_chars = [], 0
    yield batch


def _reindex_string_references(records: list[Record]) -> tuple[list[int], list[Record]]:
    """Return the distinct shared string indices in use, and the records with references remapped into that list."""
    slots = {}

    def reindex_cell(cell: str | None) -> str | None:
        return (
            f"{SHARED_STRING_MARKER}{slots.setdefault(int(cell[1:]), len(slots))}"
            if cell and cell[0] == SHARED_STRING_MARKER
            else cell
        )

    records = [(list(map(reindex_cell, cells)), numeric) for cells, numeric in records]
    return list(slots), records


def _read_content(split: dict, fs_cache: FileSystemCache, limits: ReadLimits) -> bytes:
    """Return the bytes of a CSV split or a whole workbook."""
    if "file_bytes" in split:
        return split["file_bytes"]
    if (
        split["is_csv"]
        and split["end"] - split["start"] > limits.range_bytes + limits.record_bytes
    ):
        raise ValueError("A record is too long to hold.")
    try:
        with fs_cache.open(split["path"]) as file:
            return read_split(file, split["start"], split["end"])
    except OSError as error:
        raise _StorageError(split["path"]) from error


def _open_archive(
    split: dict, fs_cache: FileSystemCache, limits: ReadLimits
) -> ZipFile:
    return ZipFile(io.BytesIO(_read_content(split, fs_cache, limits)))


@contextmanager
def _suppress_corrupt_file_errors() -> Iterator[None]:
    """Suppress errors from corrupt files. The catch is broad because each zip, XML and CSV codec raises its own."""
    try:
        yield
    except (MemoryError, _StorageError):
        raise
    except Exception:
        return
