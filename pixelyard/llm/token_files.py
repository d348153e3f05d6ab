"""Write flat token files and count the tokens in each of their documents.

A token file contains only little-endian token ids, with no header or index. An end-of-document id follows each
document. For counting, files are split into blocks that tasks scan independently. A prefix scan over per-block
summaries gives each block the number of preceding documents and the start offset of its first document. Tokens are
never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    inline,
    lit,
    sequence,
    struct,
    transform,
)

from pixelyard.llm.batches import to_list_array, text_blocks
from pixelyard.llm.columns import select_id_and_text
from pixelyard.llm.piece_transducer import PieceTransducer
from pixelyard.llm.pieces import BLOCK_BYTES
from pixelyard.operators.ordered import OrderedGroups, running_max, running_sum
from pixelyard.operators.partitioning import spread
from pixelyard.session import materialize
from pixelyard.sources import hadoop
from pixelyard.sources.file_tree import FileSystemClient

BLOCK_TOKENS = 4 << 20
BLOCKS_PER_TASK = 16


@dataclass(frozen=True)
class TokenFormat:
    """Token file format: the end-of-document id and the token width in bytes."""

    end_of_document: int
    token_bytes: int = 2

    def __post_init__(self):
        if (
            self.token_bytes not in (1, 2, 4, 8)
            or not 0 <= self.end_of_document < 256**self.token_bytes
        ):
            raise ValueError(
                "Tokens take 1, 2, 4 or 8 bytes, and the end-of-document id must fit in one"
            )

    @classmethod
    def of(cls, transducer: PieceTransducer, end_piece: str = "</s>") -> TokenFormat:
        """Return the narrowest format (2 or 4 bytes per token) that fits the vocabulary."""
        return cls(
            transducer.ids[end_piece], 2 if transducer.vocabulary_size <= 1 << 16 else 4
        )

    @property
    def dtype(self) -> str:
        return f"<u{self.token_bytes}"


def write_token_files(
    docs: DataFrame, transducer: PieceTransducer, folder: str
) -> DataFrame:
    """Encode the documents into a new folder of flat files, and return each row's ``doc_id``, ``path`` and ``ordinal``.

    Null or empty text produces a zero-token document. Each file is written to a temporary path and renamed when
    complete, and a retried task writes the same file.
    """
    folder, token_format = hadoop.qualify_path(
        docs.sparkSession, folder
    ), TokenFormat.of(transducer)
    hadoop.make_new_folder(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, (filesystem, root) = TaskContext.get(), FileSystemClient().locate(folder)
        filename = f"part-{task.partitionId():07d}.bin"
        tmp_path = f"{root}/_attempt-{task.taskAttemptId()}"
        n_docs = 0
        with filesystem.open_output_stream(tmp_path) as stream:
            for block in text_blocks(batches, BLOCK_BYTES):
                ids = transducer.encode(block["text"])
                tokens = ids.flatten().to_numpy().astype(token_format.dtype)
                stream.write(
                    np.insert(
                        tokens, ids.offsets.to_numpy()[1:], token_format.end_of_document
                    )
                )
                paths, ordinals = pa.repeat(
                    f"{folder}/{filename}", len(block)
                ), n_docs + np.arange(len(block))
                n_docs += len(block)
                yield pa.record_batch(
                    {"doc_id": block["doc_id"], "path": paths, "ordinal": ordinals}
                )
        filesystem.move(tmp_path, f"{root}/{filename}")

    sorted_docs = spread(select_id_and_text(docs)).sortWithinPartitions(
        "doc_id", "text"
    )
    return materialize(
        sorted_docs.mapInArrow(
            write_partition, "doc_id bigint, path string, ordinal bigint"
        )
    )


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of matching files without reading their contents."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup="true"
    )
    return reader.load(folder).select("path", "length")


def count_tokens(
    files: DataFrame, token_format: TokenFormat, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Return ``path``, ``ordinal``, ``start`` offset, ``n_tokens`` and ``terminated`` for each document in the files.

    ``files`` has a full URI in ``path`` and its ``length`` in bytes. End-of-document ids are not counted, so two in a
    row delimit an empty document. Tokens after a file's last separator form a document that is not ``terminated``.
    Files are deduplicated by path. Empty files, rows with nulls and a trailing partial token are ignored.
    """
    blocks = materialize(_find_separators(files, token_format, block_tokens))
    summaries = blocks.select("path", "first", "n_ends", "last_end")
    prefix_scan = OrderedGroups.by_range(summaries, ["path"], ["first"]).scan(
        ends_before=running_sum(col("n_ends")).before(),
        end_before=running_max(col("last_end")).before(),
    )
    blocks_with_prefix = blocks.join(
        prefix_scan.rows.drop("n_ends", "last_end"), ["path", "first"]
    )

    def build_document_struct(end, index):
        start = coalesce(get("ends", index - 1), "end_before", lit(-1)) + 1
        return struct(
            (coalesce("ends_before", lit(0)) + index).alias("ordinal"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (end < col("file_tokens")).alias("terminated"),
        )

    return blocks_with_prefix.select(
        "path", inline(transform("ends", build_document_struct))
    )


def token_totals(counts: DataFrame) -> DataFrame:
    """Aggregate ``count_tokens`` output into each file's document count, token count and maximum document length."""
    n_tokens = col("n_tokens")
    totals = (
        count("*").alias("n_docs"),
        F.sum(n_tokens).alias("n_tokens"),
        F.max(n_tokens).alias("max_tokens"),
    )
    return counts.groupBy("path").agg(*totals)


def _find_separators(
    files: DataFrame, token_format: TokenFormat, block_tokens: int
) -> DataFrame:
    """Find the document end offsets in each block. EOF counts as an end if the file has no trailing separator."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_client = FileSystemClient()
        for path, start, file_tokens in (
            block.values() for batch in batches for block in batch.to_pylist()
        ):
            filesystem, location = fs_client.locate(path)
            n_tokens = min(block_tokens, file_tokens - start)
            with filesystem.open_input_file(location) as file:
                content = file.read_at(
                    n_tokens * token_format.token_bytes,
                    start * token_format.token_bytes,
                )
            is_end = (
                np.frombuffer(content, token_format.dtype, n_tokens)
                == token_format.end_of_document
            )
            ends = start + np.flatnonzero(is_end)
            if start + n_tokens == file_tokens and not is_end[-1]:
                ends = np.append(ends, file_tokens)
            if len(ends):
                summary = {
                    "path": [path],
                    "first": [start],
                    "file_tokens": [file_tokens],
                    "n_ends": [len(ends)],
                }
                yield pa.record_batch(
                    {
                        **summary,
                        "last_end": ends[-1:],
                        "ends": to_list_array(ends, [len(ends)]),
                    }
                )

    sizes = files.select(
        "path", floor(col("length") / token_format.token_bytes).alias("file_tokens")
    ).dropna()
    sizes = (
        sizes.filter(col("file_tokens") > 0)
        .groupBy("path")
        .agg(F.max("file_tokens").alias("file_tokens"))
    )
    block_starts = explode(sequence(lit(0), col("file_tokens") - 1, lit(block_tokens)))
    blocks = materialize(
        sizes.select("path", block_starts.alias("first"), "file_tokens")
    )
    n_tasks = max(
        blocks.count() // BLOCKS_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    schema = "path string, first bigint, file_tokens bigint, n_ends bigint, last_end bigint, ends array<bigint>"
    return blocks.repartition(n_tasks).mapInArrow(scan_partition, schema)
