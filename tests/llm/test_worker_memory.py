"""Tests for Python worker memory usage during and after corpus processing. All texts are synthetic."""

import subprocess
import sys
import tracemalloc
from pathlib import Path

import pyarrow as pa

from pixelyard.llm import jaccard_join
from pixelyard.llm.batches import text_blocks
from pixelyard.llm.pieces import load_transducer
from tests.llm.corpus import documents, generate_text

# The small retained arrays fragment the heap, which prevents the allocator from simply shrinking it.
HIGH_MEMORY_SCRIPT = """
import re
from pathlib import Path
import numpy as np
from pixelyard.llm.batches import releasing_memory

def resident_mb():
    return int(re.search(r"RssAnon:\\s+(\\d+)", Path("/proc/self/status").read_text())[1]) >> 10

def task(batches):
    for size in batches:
        yield [np.ones(size) for _ in range(2000)][99::100]

for run in (releasing_memory(task), task):
    before, results = resident_mb(), list(run([8000]))
    print(resident_mb() - before)
"""


def test_completed_task_releases_memory():
    command = [sys.executable, "-c", HIGH_MEMORY_SCRIPT]
    with_release_mb, baseline_mb = map(
        int, subprocess.check_output(command, cwd=Path(__file__).parents[2]).split()
    )
    assert with_release_mb < 20 and baseline_mb > 100


def test_encoding_many_distinct_words_uses_bounded_memory():
    transducer = load_transducer()
    texts = pa.array([generate_text(1000, seed) for seed in range(100)])
    tracemalloc.start()
    try:
        token_ids = transducer.encode(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert transducer.decode(token_ids) == texts
    assert peak_bytes < 40 << 20


def test_large_partition_is_shingled_in_small_batches(spark, monkeypatch):
    def size_checked_text_blocks(batches, max_bytes):
        for batch in batches:
            if batch.nbytes > 2 * max_bytes:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield from text_blocks([batch], max_bytes)

    monkeypatch.setattr(jaccard_join, "text_blocks", size_checked_text_blocks)
    monkeypatch.setattr(jaccard_join, "spread", lambda df: df.coalesce(1))
    text = generate_text(10_000, 0)
    groups_df = jaccard_join.find_near_duplicate_groups(
        documents(spark, [(doc_id, text) for doc_id in range(120)])
    )
    assert [row.component_id for row in groups_df.collect()] == [0] * 120
