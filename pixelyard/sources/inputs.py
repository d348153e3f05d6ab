"""Readers for the input tables, each stored at ``<folder>/<name>.parquet`` as a Parquet file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelyard.schemas import TABLE_SCHEMAS
from pixelyard.sources import hadoop

BYTES_PER_BATCH = 256 << 30


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read a table as a file stream, processing any backlog in size-limited micro-batches."""
    # The streaming file source requires a folder or a glob; a single-alternative glob also matches a single file.
    pattern = table_path(folder, "{" + name + "}")
    if not hadoop.glob(spark, pattern):
        raise FileNotFoundError(table_path(folder, name))
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(pattern)
    )
