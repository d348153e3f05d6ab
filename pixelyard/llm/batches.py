"""Helpers for processing Arrow text batches as flat NumPy arrays in Spark tasks. Null texts are treated as empty."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 64


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS, since their allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a task function so that it calls ``release_memory`` after its last batch.

    Spark reuses Python workers. Without this, each worker would stay at its peak memory usage, even while idle
    during a later stage that needs the executor's entire heap.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        release_memory()

    return wrapper


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices of total size at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Group texts into slices of at most ``max_bytes`` to bound memory usage. Individual texts are never split."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, max_bytes
    )


def text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into size-bounded blocks using ``text_slices``."""
    for batch in batches:
        for row_slice in text_slices(batch[column], max_bytes):
            yield batch[row_slice]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array in which element i holds the raw bytes of the next ``lengths[i]`` values."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def flat_bytes(texts: pa.Array, terminator: bytes) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts, each followed by ``terminator``, and the text offsets."""
    values = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return terminator.join([*values, b""]), lengths_to_offsets(
        [len(value) + len(terminator) for value in values]
    )


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, and the text offsets."""
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets([len(text) for text in texts])


class Words(NamedTuple):
    """Dictionary-encoded words: ``codes`` indexes into ``vocabulary``, and ``counts`` holds each text's word count."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Lowercase ASCII letters and split the texts on runs of the given ASCII separators."""
    data, offsets = flat_bytes(texts, separators[:1])
    data = data.lower()
    is_word_byte = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts, stops = boundaries[::2], boundaries[1::2]
    words = to_binary_array(
        np.frombuffer(data.translate(None, separators), np.uint8), stops - starts
    ).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.diff(np.searchsorted(starts, offsets)),
    )
