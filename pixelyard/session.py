"""The Spark session and the shared folder in which jobs keep intermediate data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelyard.sources import hadoop

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 2 << 20
MAX_CONCURRENT_JOBS = 6

Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults. All jobs also accept an externally created session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("pixelyard").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, used for data that must survive executor loss.

    It may be unset only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="pixelyard-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """The full URI of a new, unused folder inside the shared folder."""
    return hadoop.qualify_path(
        spark, f"{get_shared_folder(spark)}/pixelyard/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute the rows once, into the shared folder, and continue from there."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write to Parquet and read back. Unlike ``checkpoint``, this enables column pruning and accurate size stats."""
    folder = new_scratch_folder(rows.sparkSession, "stage")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        # When several threads set the same value, only the one that changed it restores the original.
        if previous_value != value:
            spark.conf.set(name, previous_value)


def use_small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size within a ``with`` block, for jobs that send wide rows to Python.

    Each batch is copied several times in transit, all in off-heap memory.
    """
    return setting(spark, BATCH_BYTES_SETTING, str(SMALL_BATCH_BYTES))


class StagingArea:
    """Temporary storage for a job's intermediate tables, deleted when the ``with`` block exits.

    The job's result must not depend on these tables, so call ``materialize`` on it inside the block.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_scratch_folder(spark, prefix)

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *error) -> None:
        filesystem, path = hadoop.locate(self._spark, self._folder)
        filesystem.delete(path, True)

    def new_folder(self) -> str:
        """Return a unique path for a subfolder that is deleted with the staging area."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def write(self, rows: DataFrame, **options: str) -> DataFrame:
        """Stage the DataFrame as Parquet and read it back. Upstream shuffle files are cleaned up immediately."""
        folder = self.new_folder()
        with setting(self._spark, SHUFFLE_CLEANUP_SETTING, "true"):
            rows.write.options(**options).parquet(folder)
        return self._spark.read.schema(rows.schema).parquet(folder)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as a model, using Arrow to avoid Python tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
