"""Ranking and running aggregates over arbitrarily large groups.

A window partitioned by group sends the whole group to one task. This module splits each group into contiguous
blocks instead. One window runs within each block, a second runs over one summary row per block, and the two
results are combined for each row. The result is exact, and no task has to process more than a block at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
    substring,
)

from pixelyard.session import checkpoint

# Blocks are hash-partitioned, so several are needed per partition to balance the load.
BLOCKS_PER_PARTITION = 8

_BLOCK, _HASH = "_block", "_hash"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` from the start of the group to the frame bound ``end``; None means the whole group."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    end: int | None = Window.currentRow

    def before(self) -> RunningAggregate:
        """Return the same aggregate excluding the current row. It is null for the first row of a group."""
        return replace(self, end=-1)


def _add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, _add)


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def position() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within the group."""
    return running_sum(lit(1))


def group_size() -> RunningAggregate:
    """Return an aggregate for the total number of rows in the group."""
    return replace(position(), end=None)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows with a total ordering within each group. Grouping columns must not be null."""

    blocked: DataFrame
    group: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def by_range(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[Column | str],
    ) -> OrderedGroups:
        """Range-partition the groups into blocks of similar size, regardless of the sort key distribution."""
        # Spark resamples the range boundaries on every evaluation, so checkpoint to keep block assignments stable.
        blocked = df.repartitionByRange(*group_cols, *order_cols).withColumn(
            _BLOCK, spark_partition_id()
        )
        return cls(checkpoint(blocked), group_cols, order_cols)

    @classmethod
    def by_hash(
        cls, df: DataFrame, group_cols: Sequence[str], hex_hash: Column, tie: str
    ) -> OrderedGroups:
        """Order each group by a hash. The hash prefix gives evenly sized blocks, so no extra pass is needed."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        prefix_length = math.ceil(math.log(BLOCKS_PER_PARTITION * num_partitions, 16))
        blocked = df.withColumn(_HASH, hex_hash).withColumn(
            _BLOCK, substring(_HASH, 1, prefix_length)
        )
        return cls(blocked, group_cols, [_HASH, tie])

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop(_BLOCK, _HASH)

    def scan(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Compute each running aggregate and add it as a column named after its keyword."""
        block_key = [*self.group, _BLOCK]
        block_window = Window.partitionBy(*block_key).orderBy(*self.order)
        group_window = Window.partitionBy(*self.group)
        preceding_blocks = group_window.orderBy(_BLOCK).rowsBetween(
            Window.unboundedPreceding, -1
        )

        block_aggs = []
        carry_cols = []
        local_cols = {}
        combined_cols = {}
        for name, spec in aggregates.items():
            carry = col(f"_carried_{name}")
            block_aggs.append(spec.aggregate(spec.value).alias(name))
            carry_window = group_window if spec.end is None else preceding_blocks
            carry_cols.append(
                spec.aggregate(col(name)).over(carry_window).alias(f"_carried_{name}")
            )
            if spec.end is None:
                combined_cols[name] = carry
            else:
                frame = block_window.rowsBetween(Window.unboundedPreceding, spec.end)
                local_cols[name] = spec.aggregate(spec.value).over(frame)
                combined_cols[name] = spec.combine(carry, col(name))

        block_carries = (
            self.blocked.groupBy(*block_key)
            .agg(*block_aggs)
            .select(*block_key, *carry_cols)
        )
        joined = (
            self.blocked.withColumns(local_cols)
            .join(block_carries, block_key)
            .withColumns(combined_cols)
        )
        return replace(self, blocked=joined.select(*self.blocked.columns, *aggregates))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Up to the session's ``windowGroupLimitThreshold``, Spark applies the limit before the shuffle, so a group's
    task receives at most ``n`` rows from each input partition. Larger limits fall back to block-wise ranking.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "place",
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
        )
    else:
        ranked = (
            OrderedGroups.by_range(df, group_cols, order_cols)
            .scan(place=position())
            .rows
        )
    return ranked.filter(col("place") <= n).withColumn(
        "place", col("place").cast("int")
    )
