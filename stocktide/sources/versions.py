"""Versioned output folders with atomic commits.

Every write goes to a new numbered subfolder and becomes visible only once it has a commit marker.
Readers use the latest committed version, so a job that fails midway leaves the previous output
current, and nothing is ever renamed or deleted. A folder supports one writer at a time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from stocktide.sources.folders import create_marker, list_names, glob_paths

COMMIT_MARKER = "_COMMITTED"
_VERSION_PATTERN = re.compile(r"v(?P<number>[0-9]{6,})(?:-(?P<label>.+))?")


class Version(NamedTuple):
    """One version of an output folder. A restarted job uses `label` to detect work it has already committed."""

    number: int
    path: str
    label: str | None


def list_committed_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List a folder's committed versions, oldest first."""
    return _parse_versions(
        folder,
        [
            marker.split("/")[-2]
            for marker in glob_paths(spark, f"{folder}/v[0-9]*/{COMMIT_MARKER}")
        ],
    )


def list_superseded_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the subfolders older than the latest committed version, for a retention job to remove."""
    latest_number = max(
        (version.number for version in list_committed_versions(spark, folder)),
        default=0,
    )
    return [
        version.path
        for version in _parse_versions(folder, list_names(spark, folder))
        if version.number < latest_number
    ]


@contextmanager
def new_version(
    spark: SparkSession, folder: str, label: str | None = None
) -> Iterator[Version]:
    """Yield the next version to write to, and commit it unless the block raises."""
    number = 1 + max(
        (
            version.number
            for version in _parse_versions(folder, list_names(spark, folder))
        ),
        default=0,
    )
    path = f"{folder}/v{number:06d}" + (f"-{label}" if label else "")
    yield Version(number, path, label)
    create_marker(spark, f"{path}/{COMMIT_MARKER}")


def _parse_versions(folder: str, names: list[str]) -> list[Version]:
    matches = filter(None, map(_VERSION_PATTERN.fullmatch, names))
    return sorted(
        Version(int(match["number"]), f"{folder}/{match[0]}", match["label"])
        for match in matches
    )
