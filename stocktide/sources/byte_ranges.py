"""A data source that lists files as byte ranges, which tasks then read directly from storage.

Rows hold only metadata, so files are filtered, joined and partitioned by name and size alone. A file that is filtered
out is never opened, and no file is too large for a row.
"""

import json
import logging
import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from stocktide.errors import InputError
from stocktide.sources.folders import glob_paths
from stocktide.sources.limits import read_limits

RANGE_COLUMNS = ("path", "size", "start", "end")

_URI_PATTERN = re.compile(r"(?P<store>[^:/]+:(?://[^/]*)?)(?P<path>/.*)", re.DOTALL)
_HIDDEN_PATH_PATTERN = re.compile(
    r"/(?:\.|_(?![^/]*=))"
)  # Like Spark's readers, skip markers, checksums and uncommitted output.
_OPEN_COST_BYTES = (
    1 << 16
)  # Opening a file takes about as long as reading this many bytes.
_MIN_TASK_BYTES = 1 << 20
_LISTING_THREADS = 16

log = logging.getLogger(__name__)


class ByteRange(NamedTuple):
    path: str
    modified_at: datetime
    size: int
    start: int
    end: int

    def cut(self, max_bytes: int) -> Iterator["ByteRange"]:
        """Split into subranges. Only CSV is splittable, and an empty file keeps one range so that it is not dropped."""
        if not self.size or not self.path.endswith(".csv"):
            yield self
            return
        for start in range(self.start, self.end, max_bytes):
            yield self._replace(start=start, end=min(start + max_bytes, self.end))


class FileRanges(DataSource):
    """Lists the files under `addresses` recursively, one row per `ByteRange`, in partitions balanced by byte size."""

    @classmethod
    def name(cls) -> str:
        return "stocktide_file_ranges"

    def schema(self) -> str:
        return "path string, modified_at timestamp, size long, start long, end long"

    def reader(self, schema: StructType) -> DataSourceReader:
        sizing_options = (
            int(self.options[name]) for name in ("cores", "task_bytes", "range_bytes")
        )
        return _RangeReader(json.loads(self.options["addresses"]), *sizing_options)


class FileSystemCache(dict):
    """Lazy cache of the Arrow file system and root path for each store, such as `s3a://bucket`."""

    def open(self, uri: str) -> pa.NativeFile:
        store, path = _URI_PATTERN.fullmatch(uri).groups()
        fs, root = self[store]
        return fs.open_input_file(root + path)

    def create(self, uri: str) -> pa.NativeFile:
        store, path = _URI_PATTERN.fullmatch(uri).groups()
        fs, root = self[store]
        return fs.open_output_stream(root + path, compression=None)

    def files_at(self, uri: str) -> list[ByteRange]:
        """List the non-hidden files at or under a URI, each as a single range."""
        store, path = _URI_PATTERN.fullmatch(uri).groups()
        fs, root = self[store]
        info = fs.get_file_info(root + path)
        entries = (
            [info]
            if info.is_file
            else fs.get_file_info(FileSelector(info.path, recursive=True))
        )
        prefix_length = info.path.rindex("/") if info.is_file else len(info.path)
        files = (
            file
            for file in entries
            if file.is_file
            and not _HIDDEN_PATH_PATTERN.search(file.path, prefix_length)
        )
        return [
            ByteRange(
                store + file.path[len(root) :], file.mtime, file.size, 0, file.size
            )
            for file in files
        ]

    def __missing__(self, store: str) -> tuple[FileSystem, str]:
        fs, root = FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", store) + "/")
        fs.get_file_info(root)
        self[store] = fs, root.rstrip("/")
        return self[store]


def list_files(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """List the given files, folders or glob patterns as `FileRanges` rows.

    If only the JVM can open a store, fall back to one row per file with its full content in `file_bytes`. Files must
    then be smaller than 2 GB, and empty ones are skipped.
    """
    matches = {location: glob_paths(spark, location) for location in locations}
    if not all(matches.values()):
        raise InputError(f"{min(matches, key=matches.get)} does not exist.")
    addresses = sorted(chain(*matches.values()))
    limits = read_limits(spark)
    if not _can_open(addresses):
        binary_files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(list(locations))
        )
        return binary_files.select("path", "modificationTime", "content").toDF(
            "path", "modified_at", "file_bytes"
        )
    spark.dataSource.register(FileRanges)
    options = {
        "addresses": json.dumps(addresses),
        "cores": spark.sparkContext.defaultParallelism,
    }
    return (
        spark.read.format(FileRanges.name())
        .options(**options, **limits._asdict())
        .load()
    )


class _RangeReader(DataSourceReader):
    def __init__(
        self, addresses: list[str], cores: int, task_bytes: int, range_bytes: int
    ):
        self._addresses = addresses
        self._cores = cores
        self._task_bytes = task_bytes
        self._range_bytes = range_bytes

    def partitions(self) -> list[InputPartition]:
        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            files = sorted(
                set(
                    chain.from_iterable(
                        pool.map(FileSystemCache().files_at, self._addresses)
                    )
                )
            )
        bytes_per_core = (
            sum(file.size + _OPEN_COST_BYTES for file in files) // self._cores
        )
        target_bytes = min(self._task_bytes, max(bytes_per_core, _MIN_TASK_BYTES))
        tasks = [[]]
        current_bytes = 0
        for byte_range in chain.from_iterable(file.cut(target_bytes) for file in files):
            if current_bytes >= target_bytes:
                tasks.append([])
                current_bytes = 0
            tasks[-1].append(tuple(byte_range))
            current_bytes += byte_range.end - byte_range.start + _OPEN_COST_BYTES
        return list(map(InputPartition, tasks))

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for byte_range in partition.value:
            yield from map(tuple, ByteRange(*byte_range).cut(self._range_bytes))


def _can_open(addresses: list[str]) -> bool:
    fs_cache = FileSystemCache()
    try:
        return all(fs_cache[_URI_PATTERN.fullmatch(uri)["store"]] for uri in addresses)
    except (OSError, pa.ArrowException) as error:
        log.warning(
            "Files are read whole, since Arrow cannot open their store: %s", error
        )
        return False
