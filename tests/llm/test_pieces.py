import os
import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from pixelyard.llm import queries
from pixelyard.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from pixelyard.llm.piece_transducer import PieceTransducer
from pixelyard.llm.pieces import (
    DEFAULT_MODEL,
    decode_documents,
    encode_documents,
    load_transducer,
)
from pixelyard.session import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, read_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "the",
    "ing",
    "=",
    "-",
    "a",
    "é",
    "日本",
    "😀",
    "▁",
    "<s>",
    "<0x41>",
    "7",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def model_file(
    scores,
    model_type,
    collapse_spaces=False,
    byte_fallback=True,
    rules=None,
    user_pieces=(),
):
    """Serialize a synthetic SentencePiece model with the given pieces and the normalization map named by ``rules``."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 0x80
            else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
        )

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2]) + encode_varint(len(payload)) + payload

    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256) if byte_fallback]
    pieces += [(text, 0, USER_DEFINED) for text in user_pieces]
    pieces += [(text, score, NORMAL) for text, score in scores.items()]
    entries = (
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    )
    trainer_spec = bytes([0x18, model_type, 0x98, 0x02, byte_fallback])
    normalizer_spec = bytes([0x20, collapse_spaces])
    if rules:
        normalizer_spec = (
            SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec()
            + normalizer_spec
        )
    return (
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
        max_size=8,
    )
)
def test_encode_and_decode_match_sentencepiece_on_arbitrary_text(library, texts):
    transducer = load_transducer()
    ids = transducer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert transducer.decode(ids).to_pylist() == [
        library.decode(row) for row in ids.to_pylist()
    ]


@pytest.mark.parametrize(("model_type", "seed"), list(product([1, 2], range(8))))
def test_unigram_and_bpe_with_tied_and_unordered_merges_match_sentencepiece(
    model_type, seed
):
    rng = random.Random(seed)
    multi_char_pieces = [
        "".join(chars) for size in (2, 3, 4) for chars in product("ab▁", repeat=size)
    ]
    vocab = [*"ab▁", *rng.sample(multi_char_pieces, 60)]
    scores = {piece: -rng.randint(1, 6 if model_type == 2 else 4000) for piece in vocab}
    model_bytes = model_file(scores, model_type, collapse_spaces=seed % 2)
    samples = [
        "".join(rng.choices("aaabbb  é", k=length % 40)) for length in range(300)
    ]
    samples.append("".join(rng.choices("ab", k=1000)))
    ids = PieceTransducer(PieceModel.parse(model_bytes)).encode(pa.array(samples))
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model_bytes).encode(
        samples
    )


@pytest.mark.parametrize("rules", [None, "nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize(
    "user_pieces", [(), ("<T>", "<T>>", ">ab", "bab", "▁▁▁", "Ａ", "\n")]
)
@pytest.mark.parametrize(
    ("model_type", "collapse_spaces", "byte_fallback"),
    list(product([1, 2], [0, 1], [0, 1])),
)
def test_normalization_user_pieces_and_unknown_characters_match_sentencepiece(
    model_type, collapse_spaces, byte_fallback, rules, user_pieces
):
    rng = random.Random(model_type)
    vocab = [*"ab▁é<>", *map("".join, product("ab▁é>", repeat=2))]
    scores = {piece: -rng.randint(1, 4000) / 256 for piece in vocab}
    model_bytes = model_file(
        scores, model_type, collapse_spaces, byte_fallback, rules, user_pieces
    )
    # Full-width letters, ligatures, a combining accent, decomposed Hangul, unusual whitespace and control characters.
    fragments = [*"ab ▁>AÉＡｂﬁ㍿¨😀\n\t\x00\x01\xa0\u3000\u200b\u0301"]
    fragments += ["  ", "e", "\u1112\u1161", "\u11ab", "<T>", "bab"]
    samples = ["".join(rng.choices(fragments, k=length % 12)) for length in range(600)]
    transducer = PieceTransducer(PieceModel.parse(model_bytes))
    reference_tokenizer = SentencePieceProcessor(model_proto=model_bytes)
    ids = transducer.encode(pa.array(samples))
    assert ids.to_pylist() == reference_tokenizer.encode(samples)
    assert transducer.decode(ids).to_pylist() == [
        reference_tokenizer.decode(row) for row in ids.to_pylist()
    ]


def test_applies_every_normalization_rule():
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc").decompile()
    model_bytes = model_file({"a": -1}, 1, rules="nmt_nfkc")
    text = "".join(source for source, _ in rules)
    ids = PieceTransducer(PieceModel.parse(model_bytes)).encode(pa.array([text]))
    assert ids.to_pylist() == [
        SentencePieceProcessor(model_proto=model_bytes).encode(text)
    ]


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="other than BPE or unigram"):
        PieceModel.parse(model_file({"a": -1}, model_type=3))


def test_edge_case_and_very_long_documents_round_trip(spark, library):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(500_000, seed=1)),
        (2, "a" * 100_000 + " " * 999),
    ]
    encoded_df = encode_documents(
        documents(spark, rows), load_transducer(), verify=True
    )
    expected = [
        (doc_id, len(ids := library.encode(text or "")), ids, True)
        for doc_id, text in rows
    ]
    assert_rows(encoded_df, expected)
    assert_rows(
        decode_documents(encoded_df, load_transducer()),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_decode_handles_null_control_and_invalid_token_ids(spark, library):
    rows = [
        (1, None),
        (2, [1, *library.encode("a b"), 2]),
        (3, [None, -1, 10**6]),
        (4, [library["<0xC3>"]]),
    ]
    decoded_df = decode_documents(
        create_local_dataframe(spark, rows, "doc_id int, token_ids array<int>"),
        load_transducer(),
    )
    assert_rows(
        decoded_df,
        [(1, ""), (2, "a b"), (3, library.decode([library.unk_id()] * 3)), (4, "�")],
    )


def test_encoded_pieces_query_matches_sentencepiece(spark, tables, library):
    expected = {
        row["doc_id"]: library.encode(row["text"])
        for row in read_rows(tables, "documents")
    }
    assert_rows(
        queries.encoded_pieces(spark, tables),
        [(doc_id, len(ids), ids, True) for doc_id, ids in expected.items()],
    )
