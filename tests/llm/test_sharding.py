import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from pixelyard.llm import queries
from pixelyard.llm.sharding import (
    assign_slots_to_shards,
    read_shard,
    read_slot_map,
    rebalance,
    shard_manifest,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_rows, read_rows

ROWS = [*((i, str(i) + "x" * (i % 3 * i % 500)) for i in range(3000)), *EDGE_CASE_ROWS]


def digest(doc_id, text):
    content = (text or "").encode()
    return doc_id, len(content) + 16, zlib.crc32(content)


def compute_imbalance(shards, sizes):
    loads = np.bincount(shards, sizes)
    return np.ptp(loads) / loads.mean()


def assert_contiguous_positions(shards_and_positions):
    positions_by_shard = defaultdict(list)
    for shard, position in shards_and_positions:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_rebalance_retains_versions_and_limits_data_moved_for_new_shard(
    spark, tmp_path
):
    docs = documents(spark, ROWS)
    folder = str(tmp_path)
    initial_map, unchanged_map, expanded_map = (
        rebalance(docs, folder, n_shards) for n_shards in (8, 8, 9)
    )
    assert [
        slot_map.version for slot_map in (initial_map, unchanged_map, expanded_map)
    ] == [1, 2, 3]
    assert unchanged_map.moved_since(initial_map) == []
    moved_slots = expanded_map.moved_since(unchanged_map)
    assert (
        sum(expanded_map.slot_bytes[slot] for slot in moved_slots)
        < 1.05 * sum(expanded_map.slot_bytes) / 9
    )
    assert (
        max(
            compute_imbalance(slot_map.shards, slot_map.slot_bytes)
            for slot_map in (initial_map, expanded_map)
        )
        <= 0.01
    )
    assert [read_slot_map(spark, folder, version) for version in (1, None, 4)] == [
        initial_map,
        expanded_map,
        None,
    ]


def test_reassigns_slots_only_from_overloaded_or_removed_shards():
    rng = random.Random(1)
    sizes = [rng.randint(50, 150) for _ in range(2000)]
    before = assign_slots_to_shards(sizes, 10, None, 0.01)
    skewed_sizes = [
        size * (2 if shard == 0 else 1) for size, shard in zip(sizes, before)
    ]
    for new_sizes, n_shards, source_shard in ((skewed_sizes, 10, 0), (sizes, 9, 9)):
        after = assign_slots_to_shards(new_sizes, n_shards, before, 0.01)
        assert {old for old, new in zip(before, after) if old != new} == {source_shard}
        assert compute_imbalance(after, new_sizes) <= 0.01


def test_isolates_oversized_slot_and_balances_remaining_slots():
    shards = assign_slots_to_shards([1000, *[1] * 90], 4, [0] * 91, 0.0)
    assert sorted(np.bincount(shards)) == [1, 30, 30, 30]


def test_writes_each_row_once_to_its_assigned_shard(spark, tmp_path, as_if_large):
    rows = [*ROWS, (5000, "é" * 1_000_000)]
    docs = documents(spark, rows)
    slot_map = rebalance(docs, f"{tmp_path}/map", 3, n_slots=64)
    stored_df = write_shards(docs, slot_map, f"{tmp_path}/data", file_bytes=50_000)
    assert set(stored_df.columns) == {*docs.columns, "virtual_slot"}
    manifest = shard_manifest(stored_df).collect()
    assert_rows([row[:3] for row in manifest], [digest(*row) for row in rows])
    assert all(row.shard == slot_map.shards[row.virtual_slot] for row in manifest)
    assert_contiguous_positions((row.shard, row.position) for row in manifest)
    assert len(list(tmp_path.glob("data/shard=*/*.parquet"))) > 3


def test_reading_with_newer_slot_map_matches_rewritten_shards(spark, tmp_path):
    docs = documents(spark, ROWS)
    initial_map, expanded_map = (
        rebalance(docs, f"{tmp_path}/map", n_shards, n_slots=64) for n_shards in (2, 3)
    )
    stored_df, rewritten_df = (
        write_shards(docs, slot_map, f"{tmp_path}/{slot_map.version}")
        for slot_map in (initial_map, expanded_map)
    )
    for shard in range(4):
        assert_rows(
            read_shard(stored_df, initial_map, expanded_map, shard),
            rewritten_df.filter(f"shard = {shard}").collect(),
        )


def test_colocates_duplicates_unless_they_would_overload_a_shard(spark, tmp_path):
    duplicates = [(10_000 + i, "y" * 200 if i >= 20 else "few") for i in range(1500)]
    docs = documents(spark, ROWS + duplicates)
    slot_map = rebalance(docs, f"{tmp_path}/map", 8)
    stored_df = (
        write_shards(docs, slot_map, f"{tmp_path}/data")
        .filter("doc_id >= 10000")
        .select("text", "shard")
    )
    assert_rows(
        stored_df.distinct().groupBy("text").count(), [("few", 1), ("y" * 200, 8)]
    )
    assert compute_imbalance(slot_map.shards, slot_map.slot_bytes) <= 0.01


def test_empty_table_returns_valid_slot_map_and_no_rows(spark, tmp_path):
    docs = documents(spark, [])
    slot_map = rebalance(docs, f"{tmp_path}/map", 2, n_slots=4)
    assert slot_map.shards == [0, 1, 0, 1]
    assert shard_manifest(write_shards(docs, slot_map, f"{tmp_path}/data")).count() == 0
    with pytest.raises(ValueError, match="shards <= slots"):
        rebalance(docs, f"{tmp_path}/map", 5)


def test_balanced_shards_query_fills_forty_shards_evenly(spark, tables):
    actual = queries.balanced_shards(spark, tables).collect()
    expected = [
        digest(row["doc_id"], row["text"]) for row in read_rows(tables, "documents")
    ]
    assert_rows([row[:3] for row in actual], expected)
    assert {row.shard for row in actual} == set(range(40))
    assert (
        compute_imbalance([row.shard for row in actual], [row.size for row in actual])
        < 0.02
    )
    assert_contiguous_positions((row.shard, row.slot) for row in actual)
