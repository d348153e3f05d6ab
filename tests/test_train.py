"""Tests for training, using an exact single-node reference where possible and held-out accuracy otherwise."""

import json
import tracemalloc
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pixelyard.learning import examples
from pixelyard.learning.network import (
    BLOCKS,
    OPTIMIZERS,
    NetworkSettings,
    ForwardPass,
    initialize_weights,
)
from pixelyard.learning.neural import train_on_shard
from pixelyard.learning.run_accuracy import predict_run_accuracy
from pixelyard.operators.images import decode_images, assign_file_splits
from pixelyard.operators.manifest import get_labelled_files
from pixelyard.plans import release, score, train
from pixelyard.queries import training
from pixelyard.sources.inputs import read_table, read_tables
from pixelyard.sources.workspace import Workspace
from tests import brute_force
from tests.brute_force import to_pixel_array, as_struct, md5, noise, png, three_channels
from tests.support import (
    assert_rows,
    at,
    create_table_df,
    read_rows,
    stopping_before_commit,
    write_rows,
)

SMALL_NETWORK = NetworkSettings(img_size=8, grid_size=4, shard_rows=50)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path))


def make_pet_image(label, index, size=8):
    """Generate a noise image that is darker at the top for Cat and at the bottom for Dog."""
    pixels = noise(size, size, seed=index + 1000 * (label == "Dog"))
    pixels[: size // 2] //= 3
    return pixels if label == "Cat" else pixels[::-1]


def create_pet_files_df(spark, files_per_label, labels=("Cat", "Dog")):
    file_specs = (
        (f"dbfs:/mnt/dev/images/{label}/{n}.jpg", label, n)
        for label in labels
        for n in range(files_per_label)
    )
    return get_labelled_files(
        create_table_df(
            spark,
            "image_files",
            [(path, at(), png(make_pet_image(*args))) for path, *args in file_specs],
        )
    )


def compute_accuracy(rows):
    return np.mean(
        [
            row.label == row.predicted_label
            for row in rows
            if row.label in ("Cat", "Dog")
        ]
    )


def train_local_baseline(tables_dir, epochs):
    rows = [
        row
        for row in read_rows(tables_dir, "image_arrays")
        if row["label"] in ("Cat", "Dog")
    ]
    rows = [row for row in rows if to_pixel_array(row["image"]) is not None]
    pixels = [
        brute_force.resize(three_channels(to_pixel_array(row["image"])), 6, 8).ravel()
        for row in rows
    ]
    features = np.column_stack([np.array(pixels) / 255 - 0.5, np.ones(len(rows))])
    is_dog = np.array([row["label"] == "Dog" for row in rows])
    split_bucket = np.array([row["image_id"] % 5 for row in rows])
    weights = np.zeros(145)
    split_masks = (split_bucket > 1, split_bucket == 1)
    for step in range(1, epochs + 1):
        errors = 1 / (1 + np.exp(-features @ weights)) - is_dog
        weights -= 0.5 * (errors[:, None] * features)[split_bucket > 1].mean(axis=0)
        p_dog = 1 / (1 + np.exp(-features @ weights))
        correct, losses = (p_dog > 0.5) == is_dog, -np.log(
            np.where(is_dog, p_dog, 1 - p_dog)
        )
        yield step, *(
            metric[mask].mean() for metric in (correct, losses) for mask in split_masks
        )


def test_baseline_matches_local_gradient_descent(spark, odd_tables):
    assert_rows(
        training.train_logistic_history(spark, odd_tables),
        train_local_baseline(odd_tables, 20),
    )


def test_tree_aggregation_over_many_shards_matches_local_baseline(
    spark, tables, workspace, monkeypatch
):
    monkeypatch.setattr(examples, "MAX_SHARD_BYTES", 6000)
    monkeypatch.setattr(examples, "FAN_IN", 3)
    result_df = train.train_baseline(
        read_table(spark, tables, "image_arrays"), workspace, epochs=2
    )
    assert_rows(
        list(zip([1, 2], *result_df.first().history)), train_local_baseline(tables, 2)
    )
    release.log_runs(result_df, workspace.tracking)
    assert workspace.tracking.runs().first().status == "FINISHED"


def test_empty_splits_produce_null_metrics(spark, tmp_path):
    write_rows(
        tmp_path,
        "image_arrays",
        [(2, "Cat", as_struct(noise(2, 2))), (3, None, as_struct(noise(2, 2)))],
    )
    trials_df = training.tune_image_classifier(spark, str(tmp_path)).drop("settings")
    assert_rows(
        trials_df, [(trial, 1, 0, 0, None, None, trial == 1) for trial in range(1, 7)]
    )
    assert_rows(
        training.train_image_classifier(spark, str(tmp_path)).drop("p_dog"),
        [(3, None, "Cat")],
    )


def test_classifier_labels_held_out_images(spark, larger_tables):
    predictions = training.train_image_classifier(spark, larger_tables).collect()
    valid_rows = [
        row
        for row in read_rows(larger_tables, "image_arrays")
        if to_pixel_array(row["image"]) is not None
    ]
    held_out_ids = [
        row["image_id"]
        for row in valid_rows
        if row["image_id"] % 5 == 0 or row["label"] not in ("Cat", "Dog")
    ]
    assert sorted(row.image_id for row in predictions) == sorted(held_out_ids)
    assert all(
        0 <= row.p_dog <= 1 and (row.p_dog > 0.5) == (row.predicted_label == "Dog")
        for row in predictions
    )
    assert compute_accuracy(predictions) >= 0.85


def test_sweep_logs_all_trials_and_registers_best_model(
    spark, larger_tables, workspace
):
    trials = train.tune_classifier(
        read_table(spark, larger_tables, "image_arrays"), workspace
    ).collect()
    [best] = [trial for trial in trials if trial.is_best]
    assert (
        best == max(trials, key=lambda trial: trial.val_acc) and best.test_acc >= 0.85
    )
    assert len({trial.settings for trial in trials}) == 6

    store = workspace.tracking
    assert (
        store.experiments().count() == 1
        and store.params().filter("param_name = 'l2'").count() == 6
    )
    registered_df = workspace.registry.versions.read().join(
        store.metrics().filter("metric_name = 'test_acc'"), "run_id"
    )
    assert_rows(
        registered_df.select("model_name", "version", "metric_value"),
        [("sweep-model", 1, best.test_acc)],
    )
    assert workspace.registry.load("sweep-model").model.weights.shape == (2, 144)


def test_end_to_end_pipeline_labels_test_files(spark, larger_tables):
    rows = training.train_release_score(spark, larger_tables).collect()
    assert {(row.model_name, row.version) for row in rows} == {
        ("dev-catdog-model", 1),
        ("prod-catdog-model", 1),
    }
    assert compute_accuracy([row for row in rows if row.env == "dev"]) >= 0.85


def test_end_to_end_pipeline_resumes_and_increments_versions(
    spark, workspace, tmp_path
):
    def run_pipeline(job_id):
        return train.train_release_score(
            create_pet_files_df(spark, 10), workspace.root, job_id
        ).collect()

    with stopping_before_commit("model_versions"):
        run_pipeline("a")
    existing_markers = set(tmp_path.rglob("_COMMITTED"))
    rows = run_pipeline("a")
    assert len(rows) == 4 and compute_accuracy(rows) == 1 and rows[0].version == 1
    new_markers = set(tmp_path.rglob("_COMMITTED")) - existing_markers
    assert sorted(marker.parents[1].name for marker in new_markers) == [
        "model_versions",
        "predictions",
    ]
    preprocessed = sorted(
        path.read_bytes() for path in tmp_path.rglob("Preprocessed/*/Cat/*.jpg")
    )
    assert preprocessed == sorted(png(make_pet_image("Cat", i)) for i in range(10))
    assert run_pipeline("b")[0].version == 2


def test_single_class_dataset_produces_no_model(spark, workspace):
    assert train.train_release_score(
        create_pet_files_df(spark, 5, ["Cat"]), workspace.root, "a"
    ).isEmpty()
    assert workspace.registry.versions.read().isEmpty()


@pytest.mark.parametrize("bath_norm", [False, True])
@pytest.mark.parametrize("model_type", BLOCKS)
def test_network_gradients_match_finite_differences(model_type, bath_norm):
    settings = NetworkSettings(
        model_type, img_size=15, grid_size=8, dense_units=5, bath_norm=bath_norm
    )
    weights = {
        name: array.astype(float)
        for name, array in initialize_weights(settings, seed=0).items()
    }
    images = np.stack([noise(15, 15, seed=seed) for seed in range(4)])
    is_dog = np.array([0, 1, 1, 0])

    def forward(weights):
        return ForwardPass(settings, weights, images, np.random.default_rng(0))

    def compute_loss(weights):
        return np.logaddexp(0, forward(weights).logits * (1 - 2 * is_dog)).mean()

    gradients = forward(weights).gradients(is_dog)
    assert set(gradients) == set(weights) - {"mean", "variance"}
    for name, gradient in gradients.items():
        delta = np.random.default_rng(1).normal(0, 1e-7, gradient.shape)
        loss_diff = compute_loss(
            weights | {name: weights[name] + delta}
        ) - compute_loss(weights | {name: weights[name] - delta})
        assert loss_diff / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4, abs=1e-14
        ), name


def test_network_learns_texture_lost_by_downsampling():
    stripes = np.broadcast_to(
        (np.arange(200) % 2 * 128).astype(np.uint8)[:, None, None], (200, 200, 3)
    )
    textures = stripes, stripes.swapaxes(0, 1)
    np.testing.assert_array_equal(
        *(brute_force.resize(texture, 20, 20) for texture in textures)
    )
    settings = NetworkSettings()
    is_dog = np.arange(250) % 2 == 1
    images = np.stack(
        [textures[i % 2] + noise(200, 200, seed=i) // 2 for i in range(250)]
    )
    initial_weights = initialize_weights(settings, seed=0)
    weights = train_on_shard(
        settings, initial_weights, images[50:], is_dog[50:], np.random.default_rng(0)
    )
    assert (
        np.mean((ForwardPass(settings, weights, images[:50]).logits > 0) == is_dog[:50])
        >= 0.95
    )


def test_repeated_inference_peak_memory_is_below_one_float32_batch():
    settings = NetworkSettings()
    images = np.stack([noise(200, 200, seed=seed) for seed in range(32)])
    weights = initialize_weights(settings, seed=0)
    tracemalloc.start()
    try:
        for _ in range(10):
            ForwardPass(settings, weights, images)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * images.size


def test_file_shards_match_image_shards_without_shuffling_pixels(spark, tables):
    def get_shard_contents(shard):
        return {
            f"{shard.number}": np.column_stack(
                [shard.pixels, shard.is_dog, shard.split]
            )
        }

    files_df = assign_file_splits(
        get_labelled_files(read_table(spark, tables, "image_files")), "prod"
    )
    with mock.patch.object(
        examples, "checkpoint", wraps=examples.checkpoint
    ) as checkpoint_spy:
        actual = examples.shard_image_files(files_df, "name", 6, 8, 50)
    expected = examples.shard_images(
        decode_images(files_df, (6, 8)).filter("error IS NULL"), "name", 6, 8, 50
    )
    assert (
        actual.counts == expected.counts
        and 50 < sum(actual.counts.values()) < files_df.count()
    )
    np.testing.assert_equal(
        actual.total(get_shard_contents), expected.total(get_shard_contents)
    )
    post_sort_plan, pre_sort_plan = (
        checkpoint_spy.call_args.args[0]
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .split("Sort ")
    )
    assert "DecodeResized" in post_sort_plan and "DecodeResized" not in pre_sort_plan


def test_network_settings_are_parsed_from_logged_params():
    params = {
        "model_type": "mlp ",
        "optimizer": "SGD",
        "dense_units": "128.0",
        "augment": "False",
        "bath_norm": "",
    }
    expected = NetworkSettings("mlp", optimizer="sgd", dense_units=128, augment=False)
    assert NetworkSettings.from_params(params | {"notes": "ignored"}) == expected
    with pytest.raises(ValueError, match="model type"):
        NetworkSettings.from_params({"model_type": "forest"})


@pytest.mark.parametrize("optimizer", OPTIMIZERS)
def test_optimizer_reaches_target_accuracy(optimizer):
    settings = NetworkSettings(
        img_size=8,
        grid_size=8,
        optimizer=optimizer,
        lr=0.05 if optimizer == "sgd" else 0.003,
    )
    is_dog = np.arange(640) % 2 == 1
    images = np.stack(
        [make_pet_image("Dog" if dog else "Cat", i) for i, dog in enumerate(is_dog)]
    )
    initial_weights = initialize_weights(settings, seed=0)
    weights = train_on_shard(
        settings, initial_weights, images[100:], is_dog[100:], np.random.default_rng(0)
    )
    assert (
        np.mean(
            (ForwardPass(settings, weights, images[:100]).logits > 0) == is_dog[:100]
        )
        >= 0.95
    )


def test_training_history_is_independent_of_parallelism(spark, workspace):
    for cores in (1, 4):
        with mock.patch.object(type(spark.sparkContext), "defaultParallelism", cores):
            train.train_network(
                create_pet_files_df(spark, 100), workspace, SMALL_NETWORK, epochs=2
            )
    serial_history, parallel_history = (
        np.array(row.history) for row in workspace.results.read().collect()
    )
    np.testing.assert_allclose(serial_history, parallel_history, rtol=1e-4)


def test_network_trained_on_shards_is_logged_and_served_by_name(spark, workspace):
    train.train_network(
        create_pet_files_df(spark, 100), workspace, SMALL_NETWORK, epochs=5
    )
    assert workspace.tracking.metrics().count() == 4 * 5 + 1
    release.register_best_runs(workspace, "val_acc")

    payloads = [
        json.dumps({"data": make_pet_image(label, 500).tolist()})
        for label in ("Cat", "Dog")
    ]
    requests_df = create_table_df(
        spark,
        "score_requests",
        [
            (n, 1, "dev-network-model", at(), payload)
            for n, payload in enumerate(payloads)
        ],
    )
    versions_df = workspace.registry.versions.read()
    model_files = workspace.registry.saved()
    scored_df = score.score_images(
        requests_df,
        versions_df,
        model_files,
        workspace.folder("predictions"),
        "dev-network-model",
    )
    assert_rows(scored_df.select("request_id", "label"), [(0, "Cat"), (1, "Dog")])


def test_network_reaches_target_accuracy_on_generated_files(spark, larger_tables):
    history = (
        training.train_neural_classifier(spark, larger_tables)
        .filter("env = 'dev'")
        .orderBy("step")
        .collect()
    )
    assert history[-1].train_loss < history[0].train_loss
    assert history[-1].val_acc >= 0.85 and history[-1].test_acc >= 0.85


def test_run_accuracy_prediction_outperforms_mean_baseline(spark, tables):
    actual, predicted = np.array(
        training.predict_run_accuracy(spark, tables).drop("run_id").dropna().collect()
    ).T
    assert np.sqrt(np.mean((predicted - actual) ** 2)) <= 0.4 * actual.std()


def test_rare_value_of_high_cardinality_param_affects_prediction(spark):
    lr_by_run = {
        f"r{i}": "rare" if i < 12 else f"common{i % 600}" for i in range(12_000)
    }
    runs_df = create_table_df(
        spark,
        "runs",
        [(run_id, "e", at(), None, "FINISHED", "active", None) for run_id in lr_by_run],
    )
    params_df = create_table_df(
        spark,
        "run_params",
        [(run_id, "lr", value) for run_id, value in lr_by_run.items()],
    )
    metric_rows = [
        (run_id, "test_acc", 0, 0.9 if value == "rare" else 0.5, at())
        for run_id, value in lr_by_run.items()
    ]
    predictions = predict_run_accuracy(
        runs_df, params_df, create_table_df(spark, "run_metrics", metric_rows)
    ).collect()
    rare_predictions = [
        row.predicted_test_acc for row in predictions if lr_by_run[row.run_id] == "rare"
    ]
    assert rare_predictions and min(rare_predictions) > 0.8


@pytest.mark.parametrize("without", ["nothing", "test_acc", "features"])
def test_every_held_out_run_gets_a_prediction(spark, odd_tables, without):
    runs_df, params_df, metrics_df = read_tables(
        spark, odd_tables, "runs", "run_params", "run_metrics"
    )
    if without != "nothing":
        metrics_df = metrics_df.filter(
            (col("metric_name") == "test_acc") == (without == "features")
        )
    predictions = predict_run_accuracy(
        runs_df, params_df.filter(lit(without != "features")), metrics_df
    ).collect()
    active_ids = [
        row["run_id"]
        for row in read_rows(odd_tables, "runs")
        if row["lifecycle_stage"] == "active"
    ]
    held_out_ids = {run_id for run_id in active_ids if md5(run_id.encode())[0] in "012"}
    assert held_out_ids <= {row.run_id for row in predictions}
    assert all(
        row.run_id in held_out_ids or row.test_acc is None for row in predictions
    )
    assert all(0 <= row.predicted_test_acc <= 1 for row in predictions)
