import random

import numpy as np
import pyarrow as pa
import pytest

from pixelyard.llm.pieces import load_transducer
from pixelyard.llm.token_files import (
    TokenFormat,
    count_tokens,
    list_token_files,
    token_totals,
    write_token_files,
)
from pixelyard.session import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, write_tree

FILES_SCHEMA = "path string, length bigint"


def brute_force(tokens, separator_id):
    start, doc_spans = 0, []
    for offset, token in enumerate(tokens):
        if token == separator_id:
            doc_spans.append((len(doc_spans), start, offset - start, True))
            start = offset + 1
    return doc_spans + [(len(doc_spans), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(("token_bytes", "block_tokens"), [(2, 7), (4, 1)])
def test_merges_documents_across_block_boundaries(
    spark, tmp_path, token_bytes, block_tokens
):
    token_format = TokenFormat(2, token_bytes)
    # Adjacent tokens 512 and 0 contain the separator's byte pattern, so an unaligned search would find a false match.
    tokens_by_file = {
        "mixed 100%.bin": random.Random(1).choices([2, 512, 0, 5], k=60),
        "long.bin": [5] * 40 + [2],
        "separators.bin": [2] * 15,
        "deeper/open.bin": [5] * 14,
        "empty.bin": [],
    }
    write_tree(
        tmp_path,
        {
            name: np.array(ids, token_format.dtype).tobytes() + b"\x02"
            for name, ids in tokens_by_file.items()
        },
    )
    listing_df = list_token_files(spark, str(tmp_path))
    files_df = listing_df.union(listing_df).union(
        create_local_dataframe(spark, [(None, 8), ("file:/gone", None)], FILES_SCHEMA)
    )
    expected = [
        (f"file:{tmp_path}/{name}", *row)
        for name, ids in tokens_by_file.items()
        for row in brute_force(ids, 2)
    ]
    counts_df = count_tokens(files_df, token_format, block_tokens)
    assert_rows(counts_df, expected)
    assert (f"file:{tmp_path}/long.bin", 1, 40, 40) in token_totals(counts_df).collect()


def test_token_counts_match_written_documents(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(50_000, seed=1)), (2, "</s>")]
    transducer = load_transducer()
    folder = f"{tmp_path}/t"
    index_df = write_token_files(documents(spark, rows), transducer, folder)
    counts_df = count_tokens(
        list_token_files(spark, folder), TokenFormat.of(transducer), block_tokens=10_000
    )
    lengths = (
        transducer.encode(pa.array([text for _, text in rows]))
        .value_lengths()
        .to_pylist()
    )
    expected = [(doc_id, length, True) for (doc_id, _), length in zip(rows, lengths)]
    assert_rows(
        counts_df.join(index_df, ["path", "ordinal"], "full").select(
            "doc_id", "n_tokens", "terminated"
        ),
        expected,
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), transducer, folder)


def test_empty_table_returns_no_documents(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), load_transducer(), f"{tmp_path}/t"
        ).count()
        == 0
    )
    assert (
        count_tokens(list_token_files(spark, f"{tmp_path}/t"), TokenFormat(2)).count()
        == 0
    )
