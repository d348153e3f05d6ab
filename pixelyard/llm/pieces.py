"""SentencePiece encoding and decoding of a corpus. Texts are processed in small blocks by the task that reads them."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pixelyard.llm.batches import (
    ROW_BYTES,
    bounded_slices,
    releasing_memory,
    text_blocks,
)
from pixelyard.llm.columns import select_id_and_text
from pixelyard.llm.piece_model import PieceModel
from pixelyard.llm.piece_transducer import PieceTransducer
from pixelyard.operators.partitioning import spread

DEFAULT_MODEL = "piece_bpe_32k.model"
BLOCK_BYTES = 1 << 20


def load_transducer(path: str | None = None) -> PieceTransducer:
    """Load and compile a local model file. Defaults to ``$TOKENIZER_DIR/piece_bpe_32k.model``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a SentencePiece model, or set TOKENIZER_DIR")
    return _compile(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


@lru_cache(maxsize=2)
def _compile(content: bytes) -> PieceTransducer:
    return PieceTransducer(PieceModel.parse(content))


def encode_documents(
    docs: DataFrame, transducer: PieceTransducer, verify: bool = False
) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id``, ``n_tokens`` and ``token_ids`` without BOS or EOS tokens.

    With ``verify``, the ids are decoded and ``round_trip`` reports whether the result equals the input. It does unless
    encoding was lossy: a literal U+2581, a character changed by normalization, or an unknown one without byte fallback.
    Null text is treated as empty and has no tokens. ``doc_id`` is passed through, so it may be null or duplicated.
    """

    @releasing_memory
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, BLOCK_BYTES):
            ids = transducer.encode(block["text"])
            columns = {
                "doc_id": block["doc_id"],
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "token_ids": ids,
            }
            if verify:
                columns["round_trip"] = pc.equal(
                    transducer.decode(ids), block["text"].fill_null("")
                )
            yield pa.record_batch(columns)

    schema = "doc_id bigint, n_tokens bigint, token_ids array<int>" + (
        ", round_trip boolean" if verify else ""
    )
    return spread(select_id_and_text(docs)).mapInArrow(encode_partition, schema)


def decode_documents(encoded: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``text``. See ``PieceTransducer.decode`` for invalid ids."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_sizes = (
                batch["token_ids"].value_lengths().fill_null(0).to_numpy() + ROW_BYTES
            )
            for block in (
                batch[rows] for rows in bounded_slices(row_sizes, BLOCK_BYTES)
            ):
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "text": transducer.decode(block["token_ids"]),
                    }
                )

    tokens_df = encoded.select(
        col("doc_id").cast("long"), col("token_ids").cast("array<int>")
    )
    return tokens_df.mapInArrow(decode_partition, "doc_id bigint, text string")
