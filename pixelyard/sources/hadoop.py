"""Hadoop FileSystem helpers for small files and listings. Driver-only; not for use inside tasks."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def locate(spark: SparkSession, location: str):
    """Resolve a location to its Hadoop ``FileSystem`` and ``Path`` JVM objects."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI, so that it resolves the same way on every node."""
    filesystem, path = locate(spark, location)
    return filesystem.makeQualified(path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, path = locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or ()
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = locate(spark, location)
    return filesystem.exists(path)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read an entire file as bytes."""
    filesystem, path = locate(spark, location)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write bytes to a new file, creating parent folders as needed. Fails if the file already exists."""
    filesystem, path = locate(spark, location)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(bytearray(content))


def make_new_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and any missing parents. Raises ``FileExistsError`` if the path already exists."""
    filesystem, path = locate(spark, location)
    if filesystem.exists(path):
        raise FileExistsError(location)
    filesystem.mkdirs(path)
