"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage the session can reach: HDFS, object store or local disk.
"""

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    return [uri.rpartition("/")[2] for uri in glob_paths(spark, f"{folder}/*")]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified URIs of the files and folders matching a path or glob pattern."""
    fs, path = get_filesystem_and_path(spark, pattern)
    statuses = fs.globStatus(path)
    if not statuses:
        return []
    # Fetch all paths as a single string, since every JVM call costs a round trip.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return (
        spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = get_filesystem_and_path(spark, location)
    fs.mkdirs(path)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, path = get_filesystem_and_path(spark, location)
    fs.create(path, False).close()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as an absolute URI, including its scheme."""
    fs, path = get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def get_filesystem_and_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
