"""Test request and reply JSON handling against Python's JSON parser. All malformed inputs are synthetic."""

import json
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from pixelyard.functions import payloads, replies
from pixelyard.functions.pictures import ImageFunctions
from pixelyard.functions.scores import argmax_class, class_label, decision_margin
from pixelyard.operators.scoring import validate_requests
from pixelyard.schemas import IMAGE_STRUCT
from pixelyard.session import create_local_dataframe
from tests import brute_force
from tests.brute_force import as_struct, noise
from tests.odd_tables import EDGE_CASE_BODIES, EDGE_CASE_PAYLOADS
from tests.support import NAN

JSON_FRAGMENTS = [
    *"[]{},:\"'\\ \n\t-+.e01",
    "null",
    "[]",
    "true",
    "NaN",
    '"data"',
    '"1"',
    "é",
    "\x00",
    "\x0b",
    "/**/",
    "[1]",
]
TRICKY_PAYLOADS = [
    '{"data": [[1], [2]]}, {"seal": 0}]',
    '{"data": [[1], [2]]}{"data": [[1], [2]]}',
    '{"data": [[1], [2]], "seal": {"a": 1, "a": 2}}',
    '{"data": "first", "data": [[1], [2]]}',
    '{"d\\u0061ta": [[1], [2]]}',
    "{'data': [[1], [2]]}",
    '{"data": [["NaN"], [2]]}',
    '{"data": [[Infinity], [2]]}',
    '{"data": [[1], [2],]}',
    '{"data": [[123456789012345678901234567890], [1e400]]}',
    '[{"data": [[1], [2]]}]',
]


def generate_mutations(texts, count):
    """Yield randomly chosen texts, each mutated by one or two insertions, deletions or substitutions."""
    rng = random.Random(0)
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(["", *JSON_FRAGMENTS])
                + text[offset + rng.choice([0, 0, 1, 3]) :]
            )
        yield text


@pytest.fixture(scope="module")
def fuzzed():
    shapes = [(2, 1), (2, 1, 1), (1, 2, 1, 1), (2, 2, 1, 1), (2, 1, 2)]
    arrays = [np.ones(shape, int).tolist() for shape in shapes]
    valid_payloads = [
        json.dumps({"data": data} | extra)
        for data in arrays
        for extra in ({}, {"x": [1]})
    ]
    return [
        *valid_payloads,
        *EDGE_CASE_PAYLOADS,
        *TRICKY_PAYLOADS,
        *generate_mutations(valid_payloads, 6000),
    ]


def evaluate(spark, data_type, values, column_fn):
    return (
        create_local_dataframe(spark, [(value,) for value in values], f"x {data_type}")
        .select("x", column_fn(col("x")))
        .collect()
    )


@pytest.mark.parametrize(
    "model", [("pytorch", 2, 1, 1), ("pytorch", 2, 1, 2), ("keras", 2, 1, 1)]
)
def test_error_codes(spark, fuzzed, model):
    schema = "sent string, payload string, framework string, height int, width int, channels int"
    validated = validate_requests(
        create_local_dataframe(
            spark, [(payload, payload, *model) for payload in fuzzed], schema
        )
    ).collect()
    assert {row.error for row in validated} == {None, "bad_payload", "bad_shape"}
    assert [
        (row.sent, row.error)
        for row in validated
        if row.error != brute_force.expected_request_error(row.sent, *model)
    ] == []
    assert all((row.error is None) == (row.values is not None) for row in validated)


def test_decode_request_without_model(spark, fuzzed):
    for payload, tensor in evaluate(spark, "string", fuzzed, payloads.decode_request):
        data = brute_force.extract_payload_data(payload)
        shape = brute_force.infer_shape(data) or ()
        expected = None
        if 2 <= len(shape) <= 4:
            expected = list(shape), [
                float(value) for _, value in brute_force.flatten_with_depth(data)
            ]
        assert tensor == expected, payload


def test_decode_response_matches_brute_force(spark):
    long_bodies = [json.dumps("\n" * 100_000), json.dumps([1] * 100_000)]
    bodies = [
        *EDGE_CASE_BODIES,
        *long_bodies,
        "-0",
        "-2147483648",
        "007",
        *generate_mutations(["0", "[10, 1]", r'"a\né"'], 4000),
    ]
    for body, decoded in evaluate(spark, "string", bodies, replies.decode_response):
        assert tuple(decoded) == brute_force.reply(body), body


@pytest.mark.parametrize("as_list", [False, True])
def test_response_round_trips(spark, as_list):
    responses = [
        {"class_ids": [3], "error": None},
        {"class_ids": None, "error": 'no "0"\n'},
    ]

    def round_trip(response):
        return replies.decode_response(
            replies.encode_response(response["class_ids"], response["error"], as_list)
        )

    for response, decoded in evaluate(
        spark, "struct<class_ids: array<int>, error: string>", responses, round_trip
    ):
        assert decoded == response


def test_request_matches_json_dumps_and_round_trips(spark):
    images = [
        np.arange(256, dtype=np.uint8).reshape(4, 16, 4),
        noise(1, 1, 1),
        noise(3, 2, 1),
        noise(2, 5),
    ]

    def round_trip(image):
        payload = payloads.encode_request(ImageFunctions(spark), image)
        values = payloads.decode_request(payload)["values"]
        return struct(
            payload, payloads.to_chw_tensor(values, image["channels"], scale=0.5)
        )

    for image, (payload, tensor) in evaluate(
        spark, IMAGE_STRUCT, map(as_struct, images), round_trip
    ):
        pixels = brute_force.to_pixel_array(image)
        assert payload == json.dumps({"data": pixels.tolist()})
        assert tensor == (pixels.transpose(2, 0, 1).ravel() / 2).tolist()


def test_converts_scores_to_labels(spark):
    def build_prediction(scores):
        return struct(
            argmax_class(scores),
            class_label(argmax_class(scores)),
            decision_margin(scores),
        )

    predictions = [
        tuple(row[1])
        for row in evaluate(
            spark, "array<double>", [[5, 1], [1, 3, 3], [2], [], None], build_prediction
        )
    ]
    assert predictions == [
        (0, "Cat", 4),
        (1, "Dog", 0),
        (0, "Cat", None),
        (None, None, None),
        (None, None, None),
    ]
    assert evaluate(spark, "array<double>", [[1, NAN, 3]], argmax_class)[0][1] == 1
    labelled_rows = evaluate(
        spark,
        "int",
        [-1, 1, 2],
        lambda class_id: class_label(class_id, ["a", "b"], "other"),
    )
    assert [label for _, label in labelled_rows] == ["other", "b", "other"]
