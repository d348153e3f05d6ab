"""Tests for model loading, scoring job output tables, and user-supplied models."""

import json
import re
from contextlib import suppress

import numpy as np
import pytest
from pyspark.sql.functions import col

from pixelyard.learning.loaders import load_onnx
from pixelyard.learning.models import ModelError, ModelInput
from pixelyard.operators import scoring
from pixelyard.operators.versions import with_as_of_version
from pixelyard.plans import score
from pixelyard.queries import serving
from pixelyard.schemas import SINGLE_MODEL, TABLE_SCHEMAS
from pixelyard.sources.inputs import read_tables
from pixelyard.sources.registry import ModelRegistry, NetworkFiles, load_model
from pixelyard.sources.table import Table
from tests import brute_force
from tests.support import (
    assert_rows,
    at,
    create_table_df,
    read_rows,
    stopping_before_commit,
    write_tree,
)

ARTIFACTS = [
    ("brighter", "pytorch", 1, 2, 1, [[1, 0], [0, 1]]),
    ("darker", "pytorch", 1, 2, 1, [[-1, 0], [0, -1]], [0, 5]),
    ("batches", "keras", 1, 2, 1, [[1, 0], [0, 1]]),
    ("ragged", "pytorch", 1, 2, 1, [[1, 0], [1]]),
]
VERSIONS = [
    ("m", 1, "brighter"),
    ("m", 3, "darker"),
    ("b", 1, "batches"),
    ("broken", 1, "ragged"),
]
VERSIONS += [("lost", 1, "brighter"), ("lost", 2, "nowhere")]


@pytest.fixture(scope="module")
def registry(spark):
    versions = [(name, version, None, uri, at()) for name, version, uri in VERSIONS]
    return create_table_df(spark, "model_versions", versions), create_table_df(
        spark, "model_artifacts", ARTIFACTS
    )


def requests(spark, model_name, *inputs):
    rows = [
        (request_id, None, model_name, at(), json.dumps({"data": data}))
        for request_id, data in enumerate(inputs)
    ]
    return create_table_df(spark, "score_requests", rows + rows[:1])


def test_scoring_defaults_to_latest_version(spark, registry, tmp_path):
    requests_df = requests(spark, "m", [[[9], [1]]], [[1, 9]], [[1, 2]], [1])
    latest_df, v1_df = (
        score.score_images(requests_df, *registry, str(tmp_path), "m", version)
        for version in (None, 1)
    )
    bad_payload = (None, None, "bad_payload")
    assert_rows(
        latest_df,
        [
            (0, 3, 1, "Dog", None),
            (1, 3, 0, "Cat", None),
            (2, 3, 1, "Dog", None),
            (3, 3, *bad_payload),
        ],
    )
    assert_rows(
        v1_df,
        [
            (0, 1, 0, "Cat", None),
            (1, 1, 1, "Dog", None),
            (2, 1, 1, "Dog", None),
            (3, 1, *bad_payload),
        ],
    )


@pytest.mark.parametrize(
    "name, version",
    [("unknown", None), ("m", 2), ("lost", None), ("broken", None), ("b", None)],
)
def test_unusable_model_raises_model_error(spark, registry, tmp_path, name, version):
    with pytest.raises(ModelError):
        score.score_images(
            requests(spark, name), *registry, str(tmp_path), name, version
        )


def test_routing_fails_only_when_broken_model_is_requested(spark, registry):
    assert (
        scoring.score_routed_models(requests(spark, "m", [[1, 2]]), *registry)
        .first()
        .top_score
        == 3
    )
    with pytest.raises(Exception, match="weights of ragged"):
        scoring.score_routed_models(
            requests(spark, "broken", [[1, 2]]), *registry
        ).collect()


def test_unused_artifacts_do_not_affect_plan_or_scores(spark, registry, as_if_large):
    versions_df, artifacts_df = registry
    unused_df = create_table_df(
        spark,
        "model_artifacts",
        [(f"big{n}", "keras", 200, 200, 1, [[0.5] * 40_000]) for n in range(3)],
    )
    requests_df = requests(spark, "m", [[1, 2]])
    scored_dfs = [
        scoring.score_routed_models(requests_df, versions_df, df)
        for df in (artifacts_df, artifacts_df.union(unused_df))
    ]
    base_plan, plan_with_unused = (
        df._jdf.queryExecution().executedPlan().toString() for df in scored_dfs
    )
    assert (
        re.findall(r"- (\w+)", base_plan) == re.findall(r"- (\w+)", plan_with_unused)
        and "weights" not in plan_with_unused
    )
    assert [df.first().top_score for df in scored_dfs] == [3, 3]


def test_batch_gets_one_reply_and_invalid_image_fails_only_its_request(
    spark, registry, tmp_path
):
    left_bright = [[[9], [1]]]
    right_bright = [[[1], [9]]]
    requests_df = requests(
        spark,
        "b",
        [right_bright, left_bright, right_bright],
        [left_bright, [[[1]]]],
        [left_bright],
    )
    score.score_batches(requests_df, *registry, str(tmp_path), "b")
    replies_df = Table(spark, str(tmp_path), "request_id bigint, body string").read()
    assert_rows(replies_df, [(0, "[1, 0, 1]"), (1, '"bad_shape"'), (2, "[0]")])


def test_valid_and_invalid_requests_are_written_to_separate_tables(
    spark, registry, tmp_path
):
    requests_df = requests(spark, "m", [[1, 2]], [[1]])
    quarantined_df = score.quarantine_bad_requests(
        requests_df, *registry, str(tmp_path / "bad"), str(tmp_path / "good")
    )
    assert_rows(quarantined_df, [(1, None, "m", at(), '{"data": [[1]]}', "bad_shape")])
    valid_df = Table(
        spark, str(tmp_path / "good"), TABLE_SCHEMAS["score_requests"]
    ).read()
    assert_rows(valid_df, [(0, None, "m", at(), '{"data": [[1, 2]]}')])


def test_upsert_is_atomic_and_idempotent(spark, registry, tmp_path):
    requests_df = requests(spark, "m", [[1, 9]], [[1, 2]], [])
    predictions = score.predictions_table(spark, str(tmp_path / "kept"))
    score.upsert_predictions(
        requests_df.filter("request_id = 0"), load_model(*registry, "m", 1), predictions
    )
    with stopping_before_commit("kept"):
        score.upsert_predictions(requests_df, load_model(*registry, "m"), predictions)
    assert_rows(predictions.read(), [(0, 0, 1, 1)])
    for _ in range(2):
        score.upsert_predictions(requests_df, load_model(*registry, "m"), predictions)
        assert_rows(predictions.read(), [(0, 0, 3, 0), (1, 0, 3, 1)])


def test_as_of_version_is_independent_of_history_threshold(
    spark, odd_tables, as_if_large
):
    requests_df, versions_df = read_tables(
        spark, odd_tables, "score_requests", "model_versions"
    )
    assert_rows(
        with_as_of_version(requests_df, versions_df, short_history=2),
        with_as_of_version(requests_df, versions_df).collect(),
    )


def test_user_model_errors_are_isolated_per_request(spark, registry, tmp_path):
    def loader(model_path):
        assert model_path == "/models/darker"

        def predict(images):
            assert images.shape[1:] == (2, 1, 1) and images.dtype == np.float32
            if (images == 13).any():
                raise ArithmeticError("unlucky")
            return np.where(images == 66, np.nan, images)[:, :, 0, 0]

        return predict

    requests_df = requests(spark, "m", *([[[50, i]]] for i in range(100)), [])
    model_files = NetworkFiles(loader, ModelInput("pytorch", 1, 1, 2), "/models")
    scored_df = score.score_images(
        requests_df, registry[0], model_files, str(tmp_path), "m"
    )
    errors = {13: "model_error", 66: "model_error", 100: "bad_shape"}
    expected = [
        (i, None if i in errors else int(i > 50), errors.get(i)) for i in range(101)
    ]
    assert_rows(scored_df.select("request_id", "class_id", "error"), expected)


@pytest.mark.parametrize(
    "error, message",
    [(MemoryError, "MemoryError"), (ValueError, "every trial picture")],
)
def test_job_fails_on_memory_error_or_always_failing_model(
    spark, registry, tmp_path, error, message
):
    def predict(images):
        if error is ValueError or (images == 1000).any():
            raise error
        return images[:, :, 0, 0]

    model_files = NetworkFiles(
        lambda model_path: predict, ModelInput("pytorch", 1, 1, 2)
    )
    with pytest.raises(Exception, match=message):
        score.score_images(
            requests(spark, "m", [[[1000, 1]]]),
            registry[0],
            model_files,
            str(tmp_path),
            "m",
        )


@pytest.fixture(scope="module")
def networks(tables):
    """Return the loadable generated networks keyed by URI, each with its own inference session."""
    ort = pytest.importorskip("onnxruntime")
    ort_errors = ort.capi.onnxruntime_pybind11_state
    networks_by_uri = {}
    for row in read_rows(tables, "saved_networks"):
        with suppress(ort_errors.InvalidProtobuf, ort_errors.InvalidArgument):
            networks_by_uri[row["model_uri"]] = row | {
                "session": ort.InferenceSession(row["content"])
            }
    return networks_by_uri


@pytest.fixture(scope="module")
def answer_alone(tables, networks):
    """Return a local reference scorer that maps a model URI and payload to (pos, class_id, error) rows."""
    artifacts = {row["model_uri"]: row for row in read_rows(tables, "model_artifacts")}

    def score_payload(uri, payload):
        model = networks.get(uri) or artifacts.get(uri)
        if model is None:
            return [(0, None, "unknown_model")]
        axes = (0, 1, 2, 3) if model["framework"] == "keras" else (0, 3, 1, 2)
        if session := model.get("session"):
            shape = [
                session.get_inputs()[0].shape[axes.index(axis)] for axis in (1, 2, 3)
            ]
        else:
            shape = [model[name] for name in ("height", "width", "channels")]
        if error := brute_force.expected_request_error(
            payload, model["framework"], *shape
        ):
            return [(0, None, error)]
        images = (
            np.array(brute_force.extract_payload_data(payload), np.float32)
            .reshape(-1, *shape)
            .transpose(axes)
            .copy()
        )
        if not session:
            scores = images.reshape(len(images), -1) @ np.array(model["weights"]).T
        else:
            try:
                [scores] = session.run(None, {session.get_inputs()[0].name: images})
            except Exception:
                return [(0, None, "model_error")]
        return [
            (pos, int(class_id), None)
            for pos, class_id in enumerate(scores.argmax(axis=1))
        ]

    return score_payload


def read_distinct_requests(tables_dir):
    return {
        row["request_id"]: (row["model_name"], row["payload"])
        for row in read_rows(tables_dir, "score_requests")
    }


def test_user_model_returns_model_errors_alongside_predictions(
    spark, tables, answer_alone
):
    model_versions = [
        row
        for row in read_rows(tables, "model_versions")
        if row["model_name"] == SINGLE_MODEL
    ]
    uri = max(model_versions, key=lambda row: row["version"])["model_uri"]
    distinct_requests = read_distinct_requests(tables).items()
    expected = [
        (key, *answer_alone(uri, payload)[0][1:])
        for key, (name, payload) in distinct_requests
        if name == SINGLE_MODEL
    ]
    assert {None, "model_error"} <= {error for *_, error in expected}
    assert_rows(
        serving.score_with_user_model(spark, tables).select(
            "request_id", "class_id", "error"
        ),
        expected,
    )


def test_deployed_networks_and_linear_models_match_local_inference(
    spark, tables, networks, answer_alone
):
    versions = [
        (row["model_name"], row["version"], row["model_uri"])
        for row in read_rows(tables, "model_versions")
    ]
    latest = {name: (version, uri) for name, version, uri in sorted(versions)}
    for _, uri, name in sorted(
        (row["saved_at"], uri, row["model_name"]) for uri, row in networks.items()
    ):
        if name and (name, uri) not in {row[::2] for row in versions}:
            latest[name] = latest.get(name, [0])[0] + 1, uri
    expected = []
    for request_id, (name, payload) in read_distinct_requests(tables).items():
        version, uri = latest.get(name, (None, None))
        expected += [
            (request_id, pos, name, version, uri, *outcome)
            for pos, *outcome in answer_alone(uri, payload)
        ]
    assert_rows(serving.deploy_user_models(spark, tables), expected)


def test_register_folder_is_idempotent_and_model_is_served_by_name(
    spark, networks, answer_alone, tmp_path
):
    uri, network = next(
        (uri, row) for uri, row in networks.items() if row["framework"] == "keras"
    )
    # The truncated file is synthetic test data.
    write_tree(
        tmp_path / "models",
        {"good.onnx": network["content"], "cut.onnx": network["content"][:99]},
    )
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    for _ in range(2):
        [rejected] = registry.register_folder(
            str(tmp_path / "models"), "mine", "keras"
        ).collect()
        assert "cut.onnx" in rejected.model_uri
    assert_rows(
        registry.versions.read().select("model_name", "version", "run_id"),
        [("mine", 1, None)],
    )

    model_input = registry.load("mine").model.input
    data = [
        brute_force.noise(
            model_input.height, model_input.width, model_input.channels, seed
        ).tolist()
        for seed in range(3)
    ]
    scored_df = score.score_by_name(
        requests(spark, "mine", data), registry, str(tmp_path / "scores")
    )
    assert_rows(
        scored_df.select("pos", "class_id", "error"),
        answer_alone(uri, json.dumps({"data": data})),
    )


def build_onnx_network(hidden_weights, output_weights):
    """Serialize a Flatten -> MatMul -> ReLU -> MatMul ONNX model by encoding its protobuf fields directly."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_message(*fields):
        return b"".join(
            (
                encode_varint(tag * 8) + encode_varint(value)
                if isinstance(value, int)
                else encode_varint(tag * 8 + 2) + encode_varint(len(value)) + value
            )
            for tag, value in fields
        )

    def make_node(op_type, output, *inputs):
        return 1, encode_message(
            *((1, name) for name in inputs), (2, output), (4, op_type)
        )

    def make_initializer(name, matrix):
        return 5, encode_message(
            *((1, dim) for dim in matrix.shape),
            (2, 1),
            (8, name),
            (9, matrix.astype("<f4").tobytes()),
        )

    def make_float_value_info(name):
        return encode_message(
            (1, name), (2, encode_message((1, encode_message((1, 1)))))
        )

    nodes = (
        make_node(b"Flatten", b"a", b"x"),
        make_node(b"MatMul", b"b", b"a", b"v"),
        make_node(b"Relu", b"c", b"b"),
    )
    graph_fields = (
        *nodes,
        make_node(b"MatMul", b"y", b"c", b"w"),
        make_initializer(b"v", hidden_weights),
        make_initializer(b"w", output_weights),
    )
    graph = encode_message(
        *graph_fields,
        (2, b"network"),
        (11, make_float_value_info(b"x")),
        (12, make_float_value_info(b"y")),
    )
    return encode_message((1, 8), (7, graph), (8, encode_message((2, 13))))


def test_onnx_network_scores_batches(spark, registry, tmp_path):
    pytest.importorskip("onnxruntime")
    rng = np.random.default_rng(0)
    hidden_weights = rng.integers(-3, 4, (12, 6))
    output_weights = rng.integers(-3, 4, (6, 4))
    batches = rng.integers(-128, 128, (20, 3, 2, 2, 3))
    model_files = NetworkFiles(load_onnx, ModelInput("keras", 2, 2, 3), str(tmp_path))

    def run_scoring():
        return score.score_batches(
            requests(spark, "b", *batches.tolist()),
            registry[0],
            model_files,
            str(tmp_path),
            "b",
        )

    with pytest.raises(Exception, match="FileNotFoundError"):
        run_scoring().collect()
    (tmp_path / "batches").write_bytes(
        build_onnx_network(hidden_weights, output_weights)
    )
    class_ids = (
        np.maximum(batches.reshape(20, 3, 12) @ hidden_weights, 0) @ output_weights
    ).argmax(axis=2)
    expected = [
        (*index, int(class_id)) for index, class_id in np.ndenumerate(class_ids)
    ]
    assert_rows(
        run_scoring()
        .filter(col("error").isNull())
        .select("request_id", "pos", "class_id"),
        expected,
    )
