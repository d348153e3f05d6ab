"""Shard a corpus by byte size using a fixed set of virtual slots.

Records are assigned to slots by text hash, so duplicate texts share a shard. A small, versioned map assigns slots to
shards. Rebalancing or changing the shard count updates that map and moves only the reassigned slots. The map also
lists skewed texts, whose duplicates together exceed the mean shard size; those are salted by document id.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pixelyard.operators.ordered import OrderedGroups, position
from pixelyard.session import StagingArea, create_local_dataframe, materialize
from pixelyard.sources.table import Table

N_SLOTS = 4096
# The map is collected to the driver and broadcast, so its size is capped.
MAX_SLOTS = 1 << 18
RECORD_OVERHEAD_BYTES = 16
FILE_BYTES = 128 << 20

_MAP_SCHEMA = "version int, n_shards int, shards array<int>, slot_bytes array<bigint>, spread_texts array<bigint>"


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping, with each slot's size in bytes when the version was created."""

    version: int
    n_shards: int
    shards: list[int]
    slot_bytes: list[int]
    spread_texts: list[int]

    def moved_since(self, previous: SlotMap) -> list[int]:
        """Return the slots assigned to a different shard than in a previous version."""
        return [
            slot
            for slot, (old, new) in enumerate(zip(previous.shards, self.shards))
            if old != new
        ]


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus a fixed per-record overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES


def _text_group_key() -> Column:
    """Return the hash used to group identical texts. Null texts form one group."""
    return xxhash64("text")


def _assign_slot(group_key: Column, n_slots: int, skewed_keys: Sequence[int]) -> Column:
    salt = when(group_key.isin(list(skewed_keys)), col("doc_id").cast("long"))
    return pmod(xxhash64(group_key, salt), lit(n_slots)).cast("int")


def read_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Read a slot map version from a folder, defaulting to the latest. Return None if it does not exist."""
    versions = Table(spark, folder, _MAP_SCHEMA).read()
    candidates = (
        versions if version is None else versions.filter(col("version") == version)
    )
    row = candidates.orderBy(desc("version")).first()
    return row and SlotMap(*row)


def rebalance(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    n_slots: int = N_SLOTS,
    tolerance: float = 0.01,
) -> SlotMap:
    """Compute slot sizes over all documents and write the next slot map version to the folder.

    Slots keep their previous assignment unless shard sizes differ by more than ``tolerance`` times the mean.
    ``n_slots`` applies only to the first version. For empty input, unassigned slots are distributed round-robin.
    """
    spark = docs.sparkSession
    previous = read_slot_map(spark, folder)
    n_slots = len(previous.shards) if previous else n_slots
    if not 0 < n_shards <= n_slots <= MAX_SLOTS:
        raise ValueError(f"Need 0 < shards <= slots <= {MAX_SLOTS}")
    slot_bytes = [0] * n_slots
    with StagingArea(spark, "slots") as staging:
        records = staging.write(
            docs.select(
                "doc_id", _text_group_key().alias("group"), record_size().alias("size")
            )
        )
        skewed_keys = _find_skewed_groups(records, n_shards)
        for slot, n_bytes in (
            records.groupBy(_assign_slot(col("group"), n_slots, skewed_keys))
            .sum("size")
            .collect()
        ):
            slot_bytes[slot] = n_bytes
    shards = assign_slots_to_shards(
        slot_bytes, n_shards, previous.shards if previous else None, tolerance
    )
    new_map = SlotMap(
        previous.version + 1 if previous else 1,
        n_shards,
        shards,
        slot_bytes,
        skewed_keys,
    )
    Table(spark, folder, _MAP_SCHEMA).append(
        create_local_dataframe(spark, [tuple(vars(new_map).values())], _MAP_SCHEMA)
    )
    return new_map


def _find_skewed_groups(records: DataFrame, n_shards: int) -> list[int]:
    """Return the text hashes whose total size exceeds the mean shard size. There are fewer than ``n_shards``."""
    group_sizes = records.groupBy("group").agg(F.sum("size").alias("n_bytes"))
    oversized = group_sizes.filter(
        col("n_bytes") > group_sizes.agg(F.sum("n_bytes") / n_shards).scalar()
    )
    return sorted(row.group for row in oversized.collect())


def assign_slots_to_shards(
    slot_bytes: Sequence[int],
    n_shards: int,
    previous: Sequence[int] | None,
    tolerance: float,
) -> list[int]:
    """Greedily assign slots to shards to balance their sizes.

    Unassigned slots go to the least-loaded shard, largest first. Slots are then moved one at a time from overloaded
    shards to the least-loaded one.
    """
    sizes = np.array(slot_bytes, np.int64)
    shards = np.full(len(sizes), n_shards) if previous is None else np.array(previous)
    loads = np.bincount(shards, sizes, n_shards)[:n_shards]
    for slot in sorted(
        np.flatnonzero(shards >= n_shards), key=lambda slot: -sizes[slot]
    ):
        shards[slot] = loads.argmin() if sizes[slot] else slot % n_shards
        loads[shards[slot]] += sizes[slot]

    while True:
        load_gaps = loads[shards] - loads.min()
        # Moving a slot smaller than its load gap reduces the sum of squared loads, so the loop terminates.
        movable = np.flatnonzero(
            (sizes > 0) & (sizes < load_gaps) & (load_gaps > tolerance * loads.mean())
        )
        if not len(movable):
            return shards.tolist()
        candidates = movable[load_gaps[movable] == load_gaps[movable].max()]
        target_shard = loads.argmin()
        target_bytes = min(loads.mean() - loads.min(), load_gaps[candidates[0]] / 2)
        slot = candidates[np.abs(sizes[candidates] - target_bytes).argmin()]
        loads[shards[slot]] -= sizes[slot]
        loads[target_shard] += sizes[slot]
        shards[slot] = target_shard


def write_shards(
    docs: DataFrame, slot_map: SlotMap, folder: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write all rows, including duplicates, to ``<folder>/shard=<n>`` sorted by slot, and return the written rows.

    Adds ``virtual_slot`` and ``shard`` to the input columns, replacing any with those names. Each shard is split
    across tasks that write about ``file_bytes`` each, and each file holds a range of slots.
    """
    shard_offsets = [0] * slot_map.n_shards
    layout = []
    for slot, (shard, n_bytes) in enumerate(zip(slot_map.shards, slot_map.slot_bytes)):
        layout.append((slot, shard, shard_offsets[shard], n_bytes + 1))
        shard_offsets[shard] += n_bytes
    slots = create_local_dataframe(
        docs.sparkSession,
        layout,
        "virtual_slot int, shard int, offset bigint, extent bigint",
    )

    virtual_slot = _assign_slot(
        _text_group_key(), len(layout), slot_map.spread_texts
    ).alias("virtual_slot")
    rows = docs.drop("virtual_slot", "shard").select(
        struct("*").alias("row"), virtual_slot
    )
    byte_offset = col("offset") + pmod(
        xxhash64("row.doc_id", spark_partition_id()), col("extent")
    )
    assigned = rows.join(broadcast(slots), "virtual_slot").withColumn(
        "file", floor(byte_offset / file_bytes)
    )
    output = assigned.repartition("shard", "file").select(
        "row.*", "virtual_slot", "shard"
    )
    output.sortWithinPartitions("shard", "virtual_slot", "doc_id").write.partitionBy(
        "shard"
    ).parquet(folder)
    return docs.sparkSession.read.schema(output.schema).parquet(folder)


def read_shard(
    sharded_docs: DataFrame, write_slot_map: SlotMap, slot_map: SlotMap, shard: int
) -> DataFrame:
    """Read one shard from ``write_shards`` output using any slot map version, so rebalancing needs no file rewrites.

    Only partitions containing the shard's slots are read. Rows keep the slot they were written with, so each belongs
    to exactly one shard. A shard that is not in the map returns no rows.
    """
    if len(write_slot_map.shards) != len(slot_map.shards):
        raise ValueError("Both maps must have the same slots")
    slots = [
        slot
        for slot, assigned_shard in enumerate(slot_map.shards)
        if assigned_shard == shard
    ]
    partitions = sorted({write_slot_map.shards[slot] for slot in slots})
    rows = sharded_docs.filter(
        col("shard").isin(partitions) & col("virtual_slot").isin(slots)
    )
    return rows.withColumn("shard", lit(shard))


def shard_manifest(sharded_docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``virtual_slot`` and ``position`` for each stored row.

    Positions are zero-based within each shard, ordered by slot and id. Null text has the same checksum as empty text.
    """
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    rows = sharded_docs.select(
        "doc_id", record_size().alias("size"), checksum, "shard", "virtual_slot"
    )
    rows = materialize(rows.withColumn("copy", monotonically_increasing_id()))
    ordered = OrderedGroups.by_range(
        rows, ["shard"], ["virtual_slot", "doc_id", "text_crc32", "copy"]
    )
    return (
        ordered.scan(position=position())
        .rows.drop("copy")
        .withColumn("position", col("position") - 1)
    )
