"""List, read and write individual image files on executors.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and no built-in sink
writes one file per row. Tasks therefore use Arrow file systems, which support mounted folders, HDFS
and the common object stores. Paths are treated literally, with no escaping or glob expansion.
"""

from __future__ import annotations

import errno
import math
import os
import posixpath
import re
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat_ws,
    inline,
    lit,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pixelyard.functions.paths import MOUNT_SCHEME, PREPARED_FOLDER
from pixelyard.operators.partitioning import REPARTITIONED_METADATA
from pixelyard.session import create_local_dataframe, materialize
from pixelyard.sources import hadoop

# Target bytes per read task, counting a fixed open cost for each file.
BYTES_PER_TASK = 128 << 20
FILE_OPEN_COST_BYTES = 64 << 10
# Concurrent requests per task to a remote store, where requests are latency-bound.
REMOTE_THREADS = 8

_LOCATION_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9]*):(?://(?P<authority>[^/]*))?)?(?P<path>.*)",
    re.DOTALL,
)
_LISTING_SCHEMA = pa.schema(
    {"folder": pa.string(), "name": pa.string(), "is_file": pa.bool_()}
)
_FILE_STATUS_TYPE = pa.struct(
    {"size_bytes": pa.int64(), "modified_at": pa.timestamp("us")}
)
# Path-specific errors. Any other error, such as a full disk, fails the task so that Spark retries it.
_PATH_ERRORS = {
    errno.ENAMETOOLONG,
    errno.EISDIR,
    errno.ENOTDIR,
    errno.EEXIST,
    errno.EINVAL,
    errno.EILSEQ,
}


def absolute(spark: SparkSession, root: str) -> str:
    """Return the root as a fully qualified URI.

    As with tables, a path without a scheme resolves against the session's default file system.
    If that is not the local file system, use the ``file:`` prefix for a folder mounted on every node.
    """
    return (
        root.rstrip("/")
        if _LOCATION_PATTERN.fullmatch(root)["scheme"]
        else hadoop.qualify_path(spark, root)
    )


class FileSystemClient:
    """Client for accessing files by path or URI. It caches one connection per file system, so create one per task."""

    def __init__(self) -> None:
        self._local = fs.LocalFileSystem()
        self._remote: dict[str, tuple[fs.FileSystem, str]] = {}
        self._staging: dict[tuple[str, int], tuple[fs.FileSystem, str]] = {}
        self._folders: set[str] = set()

    def locate(self, location: str) -> tuple[fs.FileSystem, str]:
        """Resolve a location to its Arrow file system and path."""
        scheme, authority, path = _LOCATION_PATTERN.fullmatch(location).groups()
        if scheme in (None, "file"):
            return self._local, path
        if scheme == MOUNT_SCHEME:
            return self._local, f"/{scheme}{path}"
        base_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
        if base_uri not in self._remote:
            self._remote[base_uri] = fs.FileSystem.from_uri(base_uri)
        filesystem, prefix = self._remote[base_uri]
        return filesystem, prefix.rstrip("/") + path

    def list(self, folder: str) -> Iterator[tuple[str, bool]]:
        """Yield ``(name, is_file)`` for each direct child of a folder, or nothing if the folder is missing."""
        filesystem, path = self.locate(folder)
        if filesystem is not self._local:
            file_infos = filesystem.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
            yield from ((info.base_name, info.is_file) for info in file_infos)
        elif os.path.isdir(path):
            with os.scandir(path) as entries:
                for entry in entries:
                    if entry.is_file() or entry.is_dir(follow_symlinks=False):
                        yield entry.name, entry.is_file()

    def status(self, location: str) -> tuple[int, int] | None:
        """Return a file's size in bytes and modification time in microseconds, or None if it is missing."""
        filesystem, path = self.locate(location)
        info = filesystem.get_file_info(path)
        return (info.size, info.mtime_ns // 1000) if info.is_file else None

    def read(self, location: str) -> bytes:
        filesystem, path = self.locate(location)
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()

    def write(self, root: str, relative_path: str, content: bytes) -> None:
        """Atomically write a file under ``root``, creating parent folders as needed."""
        if ".." in f"{root}/{relative_path}".split("/"):
            raise ValueError("The path leads out of its root")
        filesystem, path = self.locate(f"{root}/{relative_path}")
        if filesystem.type_name not in ("local", "hdfs"):
            # Object store uploads are already atomic, so no staging is needed.
            self._put(filesystem, path, content)
            return
        if (folder := posixpath.dirname(path)) not in self._folders:
            filesystem.create_dir(folder)
            self._folders.add(folder)
        if (writer_key := (root, threading.get_ident())) not in self._staging:
            _, staging_folder = self.locate(f"{root}/_staging-{uuid.uuid4().hex}")
            filesystem.create_dir(staging_folder)
            self._staging[writer_key] = filesystem, staging_folder
        staged_path = f"{self._staging[writer_key][1]}/file"
        self._put(filesystem, staged_path, content)
        filesystem.move(staged_path, path)

    def close(self) -> None:
        """Delete the staging folders created by this client."""
        for filesystem, staging_folder in self._staging.values():
            filesystem.delete_dir(staging_folder)

    @staticmethod
    def _put(filesystem: fs.FileSystem, path: str, content: bytes) -> None:
        with filesystem.open_output_stream(path, compression=None) as stream:
            stream.write(content)


def _check_labels(labels: Sequence[str]) -> None:
    if any(label in ("", PREPARED_FOLDER) or "/" in label for label in labels):
        raise ValueError(
            f"A label is the name of a folder other than {PREPARED_FOLDER}, got {list(labels)}"
        )


def _for_each_file(
    func: Callable[..., object], locations: pa.Array, *extra_columns: pa.Array
) -> list:
    """Call ``func(client, location, ...)`` for each row of a batch, concurrently if the files are remote."""
    columns = [column.to_pylist() for column in (locations, *extra_columns)]
    with closing(FileSystemClient()) as client, ThreadPoolExecutor(
        REMOTE_THREADS
    ) as pool:
        is_remote = any(
            client.locate(location)[0].type_name != "local"
            for location in columns[0][:1]
        )
        return list((pool.map if is_remote else map)(partial(func, client), *columns))


def _list_folders(folders_df: DataFrame) -> DataFrame:
    """List the entries of each ``folder`` as ``folder``, ``name``, ``is_file`` and ``path``.

    Listing a folder cannot be split across tasks, so each task emits only names, in batches.
    """

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = FileSystemClient()
        folders = (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        )
        for page in batched(
            ((folder, *entry) for folder in folders for entry in client.list(folder)),
            10_000,
        ):
            yield pa.record_batch(list(zip(*page)), _LISTING_SCHEMA)

    entries_df = folders_df.mapInArrow(list_entries, from_arrow_schema(_LISTING_SCHEMA))
    num_partitions = int(
        folders_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return entries_df.withColumn("path", concat_ws("/", "folder", "name")).repartition(
        num_partitions, "path"
    )


def with_file_status(listing_df: DataFrame) -> DataFrame:
    """Add ``size_bytes`` and ``modified_at`` for each ``path``. Both are null if the file is missing."""

    @arrow_udf("size_bytes bigint, modified_at timestamp_ntz")
    def get_file_status(paths: pa.Array) -> pa.Array:
        return pa.array(
            _for_each_file(FileSystemClient.status, paths), _FILE_STATUS_TYPE
        )

    return listing_df.select("*", inline(array(get_file_status("path"))))


def list_label_folders(
    spark: SparkSession, root: str, env: str, labels: Sequence[str]
) -> DataFrame:
    """List the files directly in ``<root>/<label>``, without content. Every evaluation repeats the listing."""
    _check_labels(labels)
    root = absolute(spark, root).replace("{env}", env)
    folders_df = create_local_dataframe(
        spark,
        [(f"{root}/{label}",) for label in dict.fromkeys(labels)],
        "folder string",
    )
    label = substring_index("folder", "/", -1).alias("label")
    return with_file_status(
        _list_folders(folders_df)
        .where("is_file")
        .select(lit(env).alias("env"), label, "name", "path")
    )


def read_label_folders(
    spark: SparkSession, root: str, env: str, labels: Sequence[str]
) -> DataFrame:
    """Read the files directly in ``<root>/<label>``, with the same columns as ``manifest.get_labelled_files``.

    The listing is materialized, so downstream steps and retries see the same files. The files are then
    repartitioned evenly and opened only by steps that use ``content``.
    """
    return with_content(materialize(list_label_folders(spark, root, env, labels)))


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """Traverse ``root`` breadth-first and return each file's ``path``, ``size_bytes``, ``modified_at`` and ``content``."""
    level_df = entries_df = materialize(
        _list_folders(
            create_local_dataframe(spark, [(absolute(spark, root),)], "folder string")
        )
    )
    while not (folders_df := level_df.where(~col("is_file"))).isEmpty():
        level_df = materialize(
            _list_folders(folders_df.select(col("path").alias("folder")))
        )
        entries_df = entries_df.union(level_df)
    return with_content(
        materialize(with_file_status(entries_df.where("is_file").select("path")))
    )


def with_content(listing_df: DataFrame) -> DataFrame:
    """Repartition the listing based on its total ``size_bytes`` and add the ``content`` of each ``path``.

    The content is null if the file was deleted after listing or read permission is denied.
    """

    def try_read(client: FileSystemClient, path: str) -> bytes | None:
        try:
            return client.read(path)
        except (FileNotFoundError, PermissionError):
            return None

    @arrow_udf("binary")
    def read_files(paths: pa.Array) -> pa.Array:
        return pa.array(_for_each_file(try_read, paths), pa.binary())

    total_cost_bytes = (
        listing_df.agg(
            F.sum(col("size_bytes").cast("bigint") + FILE_OPEN_COST_BYTES)
        ).first()[0]
        or 0
    )
    num_partitions = max(
        listing_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_cost_bytes / BYTES_PER_TASK),
    )
    return listing_df.repartition(num_partitions, "path").select(
        "*", read_files("path").alias("content", metadata=REPARTITIONED_METADATA)
    )


def write_file(root: Column, relative_path: Column, content: Column) -> Column:
    """Write each non-null ``content`` to a file. The column holds the error message for an invalid path, else null.

    Files are written every time the column is evaluated, so materialize the result before reusing it.
    Task retries are idempotent because they write the same bytes.
    """

    def try_write(
        client: FileSystemClient, root: str, relative_path: str, content: bytes | None
    ) -> str | None:
        try:
            if content is not None:
                client.write(root, relative_path, content)
        except (OSError, ValueError) as error:
            if isinstance(error, OSError) and error.errno not in _PATH_ERRORS:
                raise
            return str(error)
        return None

    @arrow_udf("string")
    def write_files(
        roots: pa.Array, relative_paths: pa.Array, contents: pa.Array
    ) -> pa.Array:
        return pa.array(
            _for_each_file(try_write, roots, relative_paths, contents), pa.string()
        )

    return write_files.asNondeterministic()(root, relative_path, content)
