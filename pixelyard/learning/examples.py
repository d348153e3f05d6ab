"""Distributed training data and aggregation passes over it.

Every trainer follows the same pattern: it sends the current weights to the shards, each shard returns a
fixed-size partial sum (gradient, curvature, locally trained weights, metrics), and Spark tree-aggregates them.
The application only ever holds the model. A lost shard is recovered from the shared folder.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from pixelyard.functions.pictures import ImageFunctions
from pixelyard.operators.images import decode_images, measure_images
from pixelyard.schemas import DOG, LABELS, SPLITS, TRAIN
from pixelyard.session import StagingArea, checkpoint, use_small_arrow_batches
from pixelyard.sources.table import WIDE_ROW_OPTIONS

# Default shard size in bytes, used unless a trainer specifies one. A task holds one shard in memory at a time.
MAX_SHARD_BYTES = 8 << 20
BYTES_PER_TASK = 512 << 20
# Maximum number of partial sums merged by one task or by the application.
FAN_IN = 32

Sums = dict[str, np.ndarray]
_SUMS_SCHEMA = "name string, numbers binary"


@dataclass(frozen=True)
class Shard:
    """A group of examples processed together, in a deterministic order independent of input order."""

    number: int
    pixels: np.ndarray
    is_dog: np.ndarray
    split: np.ndarray

    def of(self, split: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the pixels and targets for one split, without copying if its rows are contiguous."""
        indices = np.flatnonzero(self.split == SPLITS.index(split))
        if len(indices) and indices[-1] - indices[0] < len(indices):
            indices = slice(indices[0], indices[-1] + 1)
        return self.pixels[indices], self.is_dog[indices]


@dataclass(frozen=True)
class Examples:
    """Labelled images of uniform size, shuffled into shards. ``counts`` is keyed by (split, label)."""

    rows: DataFrame
    height: int
    width: int
    tasks: int
    counts: dict[tuple[str, str], int]

    def count(self, split: str) -> int:
        return sum(self.counts.get((split, label), 0) for label in LABELS)

    @property
    def can_learn(self) -> bool:
        """Whether the training split contains both labels."""
        return all((TRAIN, label) in self.counts for label in LABELS)

    def total(self, shard_fn: Callable[[Shard], Sums]) -> Sums:
        """Apply ``shard_fn`` to every shard and sum the results in one pass. Returned arrays may be flattened."""
        size = self.height * self.width * 3
        if not self.counts:
            return shard_fn(
                Shard(
                    0,
                    np.empty((0, size), np.uint8),
                    np.empty(0, bool),
                    np.empty(0, int),
                )
            )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sums = (
                _to_batch(shard_fn(shard)) for shard in _read_shards(batches, size)
            )
            yield from merge_batches(partial_sums)

        def merge_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _to_batch(
                _merge_sums(row for batch in batches for row in batch.to_pylist())
            )

        sums_df = self.rows.mapInArrow(aggregate_partition, _SUMS_SCHEMA)
        num_partitions = self.tasks
        while num_partitions > FAN_IN:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            tagged_df = sums_df.withColumn("part", spark_partition_id())
            sums_df = tagged_df.repartitionById(num_partitions, "part").mapInArrow(
                merge_batches, _SUMS_SCHEMA
            )
        with use_small_arrow_batches(sums_df.sparkSession):
            return _merge_sums(sums_df.collect())


def _to_batch(sums: Sums) -> pa.RecordBatch:
    buffers = [np.asarray(array, np.float64).tobytes() for array in sums.values()]
    return pa.record_batch(
        {
            "name": pa.array(list(sums), pa.string()),
            "numbers": pa.array(buffers, pa.binary()),
        }
    )


def _merge_sums(rows: Iterable[Mapping]) -> Sums:
    sums: Sums = {}
    for row in rows:
        sums[row["name"]] = sums.get(row["name"], 0) + np.frombuffer(row["numbers"])
    return sums


def _read_shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Shard]:
    def split_by_shard(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(
            np.diff(batch["shard"].to_numpy(), prepend=-1, append=-1)
        )
        return (batch[start:stop] for start, stop in pairwise(boundaries))

    for shard_id, chunks in groupby(
        (chunk for batch in batches for chunk in split_by_shard(batch)),
        lambda chunk: chunk["shard"][0].as_py(),
    ):
        yield _to_shard(shard_id, pa.Table.from_batches(chunks), size)


def _to_shard(shard_id: int, rows: pa.Table, size: int) -> Shard:
    pixels = np.concatenate(
        [np.frombuffer(value.as_buffer(), np.uint8) for value in rows["pixels"]]
    )
    return Shard(
        shard_id,
        pixels.reshape(-1, size),
        rows["is_dog"].to_numpy(),
        rows["split"].to_numpy(),
    )


def shard_images(
    images_df: DataFrame,
    key: str,
    height: int,
    width: int,
    shard_rows: int | None = None,
) -> Examples:
    """Build sharded examples from rows with a valid ``image``, a Cat or Dog ``label``, a ``split`` and a ``key`` column.

    Each shard has about ``shard_rows`` examples. A hash of key and label determines shard assignment and row order,
    so the shards are identical on any cluster; cluster size only affects how many shards each task processes.
    """
    pixels = ImageFunctions(images_df.sparkSession).model_input(
        col("image"), height, width
    )
    return _shuffle_into_shards(
        images_df,
        key,
        height,
        width,
        shard_rows,
        pixels.alias("pixels"),
        lambda rows: rows,
    )


def shard_image_files(
    files_df: DataFrame,
    key: str,
    height: int,
    width: int,
    shard_rows: int | None = None,
) -> Examples:
    """Build the same examples as ``shard_images``, at the given size, from files whose ``content`` can be decoded.

    Use this when the decoded pixels are larger than the file: files are staged, shuffled and sorted while compressed.
    This costs an extra decoding pass, whose pixels are discarded, because sharding depends on the valid file count.
    """

    def decode_pixels(rows: DataFrame) -> DataFrame:
        return (
            decode_images(rows, (height, width))
            .filter(is_decoded)
            .withColumn("pixels", col("image.data"))
        )

    is_decoded = col("error").isNull()
    return _shuffle_into_shards(
        measure_images(files_df).filter(is_decoded),
        key,
        height,
        width,
        shard_rows,
        col("content"),
        decode_pixels,
    )


def _shuffle_into_shards(
    source_df: DataFrame,
    key: str,
    height: int,
    width: int,
    shard_rows: int | None,
    payload_col: Column,
    with_pixels: Callable[[DataFrame], DataFrame],
) -> Examples:
    """Shuffle ``payload_col`` into shards, then apply ``with_pixels`` to produce the ``pixels`` column."""
    spark = source_df.sparkSession
    row_bytes = height * width * 3
    hashed_df = source_df.select(
        "split", "label", xxhash64("label", key).alias("order"), payload_col
    )
    with StagingArea(spark, "examples") as staging:
        staged_df = staging.write(hashed_df, **WIDE_ROW_OPTIONS)
        counts = {
            (split, label): count
            for split, label, count in staged_df.groupBy("split", "label")
            .count()
            .collect()
        }

        num_rows = max(1, sum(counts.values()))
        num_shards = math.ceil(
            num_rows / (shard_rows or math.ceil(MAX_SHARD_BYTES / row_bytes))
        )
        num_tasks = min(
            num_shards,
            max(
                spark.sparkContext.defaultParallelism,
                math.ceil(num_rows * row_bytes / BYTES_PER_TASK),
            ),
        )
        sharded_df = staged_df.withColumn(
            "shard", pmod("order", lit(num_shards)).cast("int")
        ).repartitionById(num_tasks, "shard")
        indexed_df = sharded_df.withColumn(
            "split", array_position(lit(list(SPLITS)), col("split")) - 1
        )
        sorted_df = with_pixels(
            indexed_df.sortWithinPartitions("shard", "split", "order")
        )
        examples_df = checkpoint(
            sorted_df.select(
                "shard", "split", (col("label") == DOG).alias("is_dog"), "pixels"
            )
        )
    return Examples(examples_df, height, width, num_tasks, counts)
