"""Generate small edge-case tables that still satisfy the documented key constraints.

All data is synthetic, including the corrupted files and payloads.
"""

import json
import random

import numpy as np

from pixelyard.schemas import EPOCH_METRICS, PARAMS
from tests.brute_force import as_struct, bmp, noise, png
from tests.support import INF, NAN, at

EDGE_CASE_NAMES = [
    "_a.jpg",
    ".b.jpg",
    "c d%20+[1].jpg",
    "é猫.jpg",
    "é.jpg",
    "f.jpg.bak",
    "g.JPG",
    "dbfs:h.jpg",
    "i\n.jpg",
]
EDGE_CASE_VALUES = [0.0, 0.25, 0.5, 0.5, 0.75, 0.75, 1.0, NAN, INF, -INF]

# Name, framework, input size and number of classes of the models that have artifacts.
MODELS = [
    ("torch-catdog-model", "pytorch", (2, 3, 3), 2),
    ("tf-catdog-model", "keras", (3, 2, 3), 3),
    ("grey-model", "pytorch", (2, 2, 1), 1),
]

EDGE_CASE_PAYLOADS = [
    None,
    "",
    "junk",
    "null",
    "[]",
    "{}",
    '{"Data": [[[1]]]}',
    '{"data": null}',
    '{"data": 1}',
    '{"data": "[[[1]]]"}',
    '{"data": []}',
    '{"data": [1, 2]}',
    '{"data": [[[]]]}',
    '{"data": [[[[[]]]]]}',
    '{"data": [null]}',
    '{"data": [[[1, null]]]}',
    '{"data": [[[1, []]]]}',
    '{"data": [[[1], 2]]}',
    '{"data": [[["1"]]]}',
    '{"data": [[[true]]]}',
    '{"data": [[[1, 2], [3]]]}',
    '{"data": [[1, 2], [3, 4]]}',
    '{"data": [[[1]]]',
    '{"data": [[[1]]]} x',
    '{"x": {"data": [[[1]]]}}',
    '{"data": [[[[[1]]]]]}',
    '{"data": [[[1e2, -0.5]]]}',
]

EDGE_CASE_BODIES = [
    "0",
    "0",
    "1",
    "1",
    " 2\n",
    "-1",
    "[0]",
    "[1, 0]",
    "[0,0,1]",
    "[]",
    "[0, null]",
    "[[0]]",
    "0.0",
    "1e0",
    "null",
    None,
    "",
    '"0"',
    '""',
    r'"délai \"x\""',
    "2147483648",
    "[1, 2147483648]",
    "<html>",
    "[0",
    '{"a": 1}',
]


def generate_edge_case_rows(seed=0):
    """Return shuffled rows for every table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "image_files": _generate_file_rows(rng),
        "image_arrays": _generate_array_rows(rng),
        **_generate_tracking_tables(rng),
        **_generate_serving_tables(rng),
    }
    tables["model_versions"] += _generate_experiment_versions(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_file_rows(rng):
    valid_images = [
        png(noise(3, 5)),
        png(noise(4, 2, 1)),
        png(noise(2, 2, 4)),
        bmp(noise(5, 3)),
    ]
    contents = [
        *valid_images,
        *valid_images,
        b"",
        b"<html>",
        valid_images[0][:-1],
        valid_images[3][:-1],
    ]
    label_counts = {"Cat": 14, "Dog": 9, "cat": 2, "Guinea pig": 1}
    paths = [
        f"dbfs:/mnt/{env}/images/{label}/{name}"
        for env in ("dev", "prod")
        for label, count in label_counts.items()
        for name in [f"{i}.jpg" for i in range(count)]
        + (EDGE_CASE_NAMES if label == "Cat" else [])
        if rng.random() < 0.85
    ]
    paths += [
        "dbfs:/mnt/qa/images/Dog/0.jpg",
        "dbfs:/mnt/dev/images/0.jpg",
        "dbfs:/mnt/dev/images//0.jpg",
    ]
    paths += ["dbfs:/mnt/dev/images/Cat/", "/mnt/dev/images/Cat/0.jpg"]
    paths += ["dbfs:/mnt/dev/images/Preprocessed/Test/Cat/0.jpg"]
    return [
        (path, at(days=rng.choice([10, 58, 59, 70])), rng.choice(contents))
        for path in paths
    ]


def _generate_array_rows(rng):
    shapes = [(2, 3, 3)] * 4 + [(3, 2, 3), (2, 3, 1), (1, 1, 4), (7, 5, 3)]
    images = [as_struct(noise(*rng.choice(shapes), seed=i % 40)) for i in range(130)]
    images += [as_struct(np.full((2, 3, 3), value, np.uint8)) for value in (0, 255)]
    images += [
        None,
        dict.fromkeys(images[0]),
        images[0] | {"data": b""},
        images[0] | {"channels": None},
    ]
    images += [
        {"height": -1, "width": -1, "channels": 1, "data": b"x"},
        as_struct(noise(2, 2, 2)),
    ]
    images += [
        {"height": 2**31 - 1, "width": 2**31 - 1, "channels": 4, "data": b"xxxx"}
    ]
    ids = rng.sample(range(-200, 200), len(images) - 2) + [2**63 - 1, -(2**63)]
    labels = ["Cat"] * 6 + ["Dog"] * 4 + ["cat", "Dog ", "", None]
    return [
        (image_id, rng.choice(labels), image) for image_id, image in zip(ids, images)
    ]


def _generate_tracking_tables(rng):
    experiments = [
        (f"e{i}", name, at())
        for i, name in enumerate(["hot", "Hot", "hot ", "", "empty"])
    ]
    runs, params, metrics = [], [], []
    for i in range(70):
        run_id = f"r{i}"
        start = at(3600 * rng.randrange(3), days=67)
        end = rng.choice(
            [None, *(at(9000.5 + 3600 * hours, days=67) for hours in range(5))]
        )
        status = rng.choice(["FINISHED"] * 4 + ["FAILED", "RUNNING"])
        stage = rng.choice(["active"] * 6 + ["deleted", "Active"])
        experiment_id = rng.choice(["e0"] * 5 + ["e1", "e2", "e3", "unknown"])
        if i < 64:
            runs.append(
                (
                    run_id,
                    experiment_id,
                    start,
                    end,
                    status,
                    stage,
                    rng.choice([None] + [f"runs/{run_id}"] * 4),
                )
            )
        for name in [*PARAMS, "framework", "notes"]:
            if rng.random() < 0.95:
                params.append((run_id, name, rng.choice(["0.5"] * 12 + ["0.50", ""])))
        steps = [0, *range(1, 300, 2), 2**40] if i == 0 else range(1, rng.randrange(10))
        metric_keys = [
            (name, step) for step in steps for name in [*EPOCH_METRICS, "Val_Acc"]
        ] + [("test_acc", 0)]
        for name, step in metric_keys + [("test_acc", 3)] * (i % 9 == 2):
            for _ in range(rng.choice([0] + [1] * 30 + [2, 3])):
                metrics.append(
                    (
                        run_id,
                        name,
                        step,
                        rng.choice(EDGE_CASE_VALUES),
                        at(rng.randrange(2)),
                    )
                )
    results = [_generate_training_result(rng, f"r{i}") for i in range(60, 110)]
    return {
        "experiments": experiments,
        "runs": runs,
        "run_params": params,
        "run_metrics": metrics + metrics[:1] * 300,
        "training_results": results + results[:5] + results[-1:] * 25,
    }


def _generate_training_result(rng, run_id):
    def maybe_inject_edge_case(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.1 else default

    epochs = rng.randrange(4)
    history = {}
    for name in EPOCH_METRICS.values():
        values = rng.choices(EDGE_CASE_VALUES, k=epochs)
        history[name] = maybe_inject_edge_case(
            values, None, values[1:], [*values, None], [None, *values[1:]]
        )
    param_entries = [
        (name, maybe_inject_edge_case("x", "", "", None)) for name in PARAMS
    ] + [("framework", "keras"), ("batch_norm", "x")]
    name = rng.choice(["hot"] * 4 + ["HOT", "nëw", "empty", "", None])
    test_acc = maybe_inject_edge_case(rng.choice(EDGE_CASE_VALUES), None)
    params = maybe_inject_edge_case(param_entries, None, param_entries[1:])
    uri = maybe_inject_edge_case(f"new/{run_id}", None)
    return (
        run_id,
        name,
        at(rng.randrange(3), days=68),
        maybe_inject_edge_case(history, None),
        test_acc,
        params,
        uri,
    )


def _generate_experiment_versions(rng):
    names = (
        ["hot-model"] * 12
        + ["Hot-model", "nëw-model"]
        + [f"other-{i}" for i in range(25)]
    )
    run_ids = [None, "gone", *(f"r{i}" for i in range(40, 75))]
    return [
        (name, 2 * i + 1, rng.choice(run_ids), "nowhere", at())
        for i, name in enumerate(names)
    ]


def _generate_serving_tables(rng):
    versions, artifacts = [], []
    for name, framework, input_shape, n_classes in MODELS:
        # Version 2 is registered after version 4, and version 3 has no artifact.
        for version, day in [(1, 60), (2, 66), (3, 63), (4, 65), (7, 67)]:
            versions.append(
                (name, version, None, f"{name}/{version}", at(9000, days=day))
            )
            weights = [
                [float(rng.randint(-2, 2)) for _ in range(np.prod(input_shape))]
                for _ in range(n_classes)
            ]
            if version != 3:
                artifacts.append(
                    (f"{name}/{version}", framework, *input_shape, weights)
                )

    calls = [(name, payload) for name, *_ in MODELS for payload in EDGE_CASE_PAYLOADS]
    calls += [
        (name, '{"data": [[[1]]]}') for name in ("hot-model", "Torch-Catdog-Model", "")
    ]
    for i in range(150):
        name, framework, input_shape, _ = rng.choice([MODELS[0], *MODELS])
        images = np.stack(
            [
                noise(*input_shape, seed=i + offset)
                for offset in range(rng.randint(1, 3))
            ]
        )
        images = images * rng.choice([1, 1, 0, 1.5, -0.25])
        data = (images if framework == "keras" else images[0]).tolist()
        calls.append(
            (
                name,
                json.dumps(
                    {"note": "é: [[0", "data": data}, indent=rng.choice([None, 1])
                ),
            )
        )

    requests, replies = [], [(-1, at(), "0")]
    for request_id, (name, payload) in enumerate(rng.sample(calls, len(calls))):
        # 02:30 on day 67 falls in the daylight saving time gap of the test session's time zone.
        second = rng.choice([0, 7199.999999, 7200, 9000])
        day = rng.choice([59, 62, 64, 66, 67, 67, 68])
        requests.append(
            (
                request_id,
                rng.choice([1, 1, 1, 2, 3, None]),
                name,
                at(second, day),
                payload,
            )
        )
        for latency in rng.choices(
            [-1, 0, 0.000123, 5, 60, 60.000001, 4000], k=rng.choice([0, 1, 1, 2, 3])
        ):
            replies.append(
                (request_id, at(second + latency, day), rng.choice(EDGE_CASE_BODIES))
            )
    return {
        "model_versions": versions,
        "model_artifacts": artifacts,
        "score_requests": requests + requests[:20] + requests[:1] * 100,
        "score_replies": replies + replies[-1:] * 100,
    }
