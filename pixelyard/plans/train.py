"""Training jobs. Each job saves its models and records a training result per fit that can be logged as a run."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, lit, pmod, when

from pixelyard.functions.numbers import nan_to_null
from pixelyard.learning.examples import shard_images, shard_image_files
from pixelyard.learning.loaders import NETWORK_FILE, serialize_network
from pixelyard.learning.logistic import (
    FRAMEWORK,
    GRADIENT_DESCENT,
    FitResult,
    LogisticSettings,
    fit_logistic,
)
from pixelyard.learning.network import NetworkSettings
from pixelyard.learning.neural import fit_network
from pixelyard.operators.evaluation import classify_images
from pixelyard.operators.images import filter_valid_images, assign_file_splits
from pixelyard.operators.partitioning import spread
from pixelyard.plans.prepare import (
    REPORT_FOLDER,
    load_finished_preparation,
    preprocess_images,
    read_written_images,
)
from pixelyard.plans.release import log_runs, register_results
from pixelyard.schemas import (
    CAT,
    DOG,
    LABELS,
    PARAMS,
    SPLITS,
    TABLE_SCHEMAS,
    TEST,
    TRAIN,
    VALIDATION,
)
from pixelyard.session import create_local_dataframe
from pixelyard.sources import hadoop
from pixelyard.sources.registry import load_artifact
from pixelyard.sources.table import Table
from pixelyard.sources.workspace import Workspace

# Linear models use the same input size as the deployed models, so the same services can serve them.
INPUT_SIZE = (6, 8)
NEWTON_EPOCHS = 3
NETWORK_EPOCHS = 8
DEFAULT_NETWORK = NetworkSettings()
BASELINE_SETTINGS = LogisticSettings(GRADIENT_DESCENT, lr=0.5, l2=0.0)
SWEEP_SETTINGS = tuple(
    LogisticSettings(l2=penalty) for penalty in (1e-1, 1e-2, 3e-3, 1e-3, 3e-4, 1e-4)
)
_LOGISTIC_PARAMS = (*PARAMS, "lr", "l2")


def split_by_id() -> Column:
    """Assign splits by ``image_id`` modulo 5: 20% Test, 20% Validation and 60% Train."""
    remainder = pmod("image_id", lit(5))
    return when(remainder == 0, TEST).when(remainder == 1, VALIDATION).otherwise(TRAIN)


def _save_models_and_results(
    fits: Sequence[FitResult],
    workspace: Workspace,
    exp_name: str,
    run_ids: Sequence[str],
    tag: str = "",
) -> DataFrame:
    """Save the models, append their training results to the workspace, and return the appended rows."""
    uris = [f"runs/{run_id}/models" for run_id in run_ids]
    workspace.registry.save({uri: fit.model for uri, fit in zip(uris, fits)})
    rows = [
        fit.history.to_result(run_id, exp_name, fit.params, uri)
        for fit, run_id, uri in zip(fits, run_ids, uris)
    ]
    return workspace.results.append(
        create_local_dataframe(
            workspace.spark, rows, TABLE_SCHEMAS["training_results"]
        ),
        tag,
    )


def train_baseline(
    images_df: DataFrame,
    workspace: Workspace,
    exp_name: str = "baseline",
    epochs: int = 20,
) -> DataFrame:
    """Fit the reproducible baseline with plain gradient descent, and return its training result."""
    split_df = spread(filter_valid_images(images_df, LABELS)).withColumn(
        "split", split_by_id()
    )
    examples = shard_images(split_df, "image_id", *INPUT_SIZE)
    fits = fit_logistic(examples, [BASELINE_SETTINGS], epochs)
    return _save_models_and_results(fits, workspace, exp_name, [uuid.uuid4().hex])


def train_and_label(
    images_df: DataFrame, workspace: Workspace, exp_name: str = "labeller"
) -> DataFrame:
    """Train on Cat and Dog images outside the Test split, then label all other valid images with the saved model."""
    valid_df = filter_valid_images(images_df)
    is_training = coalesce(
        col("label").isin(*LABELS) & (split_by_id() != TEST), lit(False)
    )
    train_df = spread(valid_df.filter(is_training)).withColumn("split", lit(TRAIN))
    fits = fit_logistic(
        shard_images(train_df, "image_id", *INPUT_SIZE),
        [LogisticSettings()],
        NEWTON_EPOCHS,
    )
    result_df = _save_models_and_results(fits, workspace, exp_name, [uuid.uuid4().hex])

    model = load_artifact(
        workspace.registry.artifacts.read(), result_df.first().model_uri
    )
    p_dog = 1 / (1 + exp(col("scores")[0] - col("scores")[1]))
    return classify_images(spread(valid_df.filter(~is_training)), model).select(
        "image_id",
        "label",
        p_dog.alias("p_dog"),
        when(p_dog > 0.5, DOG).otherwise(CAT).alias("predicted_label"),
    )


def tune_classifier(
    images_df: DataFrame,
    workspace: Workspace,
    exp_name: str = "sweep",
    trials: Sequence[LogisticSettings] = SWEEP_SETTINGS,
) -> DataFrame:
    """Log a run per trial and register the one with the best validation accuracy, choosing the first on ties.

    All trials are trained in the same passes over the data. Returns one row per trial.
    """
    split_df = spread(filter_valid_images(images_df, LABELS)).withColumn(
        "split", split_by_id()
    )
    examples = shard_images(split_df, "image_id", *INPUT_SIZE)
    fits = fit_logistic(examples, trials, NEWTON_EPOCHS)
    run_ids = [uuid.uuid4().hex for _ in fits]
    results_df = _save_models_and_results(fits, workspace, exp_name, run_ids)
    log_runs(results_df, workspace.tracking, _LOGISTIC_PARAMS, FRAMEWORK)

    accuracies = [fit.history.val_accuracy[-1] for fit in fits]
    best_index = 0 if math.isnan(accuracies[0]) else accuracies.index(max(accuracies))
    register_results(
        results_df.filter(col("run_id") == run_ids[best_index]), workspace.registry
    )

    rows = [
        (
            i + 1,
            str(trials[i]),
            *map(examples.count, SPLITS),
            accuracies[i],
            fit.history.test_acc,
            i == best_index,
        )
        for i, fit in enumerate(fits)
    ]
    schema = (
        "trial int, settings string, n_train bigint, n_validation bigint, n_test bigint, "
        "val_acc double, test_acc double, is_best boolean"
    )
    metric_cols = {name: nan_to_null(col(name)) for name in ("val_acc", "test_acc")}
    return create_local_dataframe(workspace.spark, rows, schema).withColumns(
        metric_cols
    )


def train_release_score(
    labelled_df: DataFrame, root: str, job_id: str, env: str = "dev"
) -> DataFrame:
    """Run the full pipeline for one environment: preprocess, train, log, register, and score the Test split.

    Images are preprocessed at their original size and resized only when read for the model.
    The model is registered as ``<env>-catdog-model`` and reloaded for scoring. If the Train split lacks either label,
    no model is trained and the result is empty. Rerunning with the same ``job_id`` skips completed stages.
    """
    spark = labelled_df.sparkSession
    workspace = Workspace(spark, root, env)
    tag = f"train-{job_id}"
    run_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{env}/{job_id}").hex
    output_root = workspace.folder(f"jobs/{tag}/prepared")
    schema = "env string, label string, name string, model_name string, version int, predicted_label string"
    predictions_table = Table(
        spark, workspace.folder(f"jobs/{tag}/predictions"), schema
    )

    roots = output_root, f"{output_root}/{REPORT_FOLDER}"
    preparation = load_finished_preparation(spark, *roots) or preprocess_images(
        labelled_df, *roots, env
    )

    def read_splits(*splits: str) -> DataFrame:
        return read_written_images(
            preparation.files.filter(col("split").isin(*splits)),
            preparation.root,
            INPUT_SIZE,
        )

    if not workspace.results.commits.has(tag):
        examples = shard_images(read_splits(*SPLITS), "name", *INPUT_SIZE)
        if not examples.can_learn:
            return predictions_table.read()
        fits = fit_logistic(examples, [LogisticSettings()], NEWTON_EPOCHS)
        _save_models_and_results(fits, workspace, f"{env}-catdog", [run_id], tag)
    result_df = workspace.results.read().filter(col("run_id") == run_id)

    if not workspace.tracking.commits.has(tag):
        log_runs(result_df, workspace.tracking, _LOGISTIC_PARAMS, FRAMEWORK, tag)
    if not workspace.registry.versions.commits.has(tag):
        register_results(result_df, workspace.registry, tag)

    if not predictions_table.commits.has(tag):
        version_row = (
            workspace.registry.versions.read().filter(col("run_id") == run_id).first()
        )
        served_model = workspace.registry.load(
            version_row.model_name, version_row.version
        )
        scored_df = classify_images(read_splits(TEST), served_model.model)
        model_cols = {
            "model_name": lit(served_model.name),
            "version": lit(served_model.version),
        }
        predictions_table.replace(scored_df.withColumns(model_cols), tag)
    return predictions_table.read()


def train_network(
    labelled_df: DataFrame,
    workspace: Workspace,
    settings: NetworkSettings = DEFAULT_NETWORK,
    epochs: int = NETWORK_EPOCHS,
) -> None:
    """Train the network on the workspace environment's images resized to ``img_size``, save it and log the run.

    Nothing is logged if the Train split lacks either label.
    """
    spark = workspace.spark
    img_size = settings.img_size
    examples = shard_image_files(
        assign_file_splits(labelled_df, workspace.env),
        "name",
        img_size,
        img_size,
        settings.shard_rows,
    )
    if not examples.can_learn:
        return
    weights, history = fit_network(examples, settings, epochs)

    run_id = uuid.uuid4().hex
    model_uri = hadoop.qualify_path(
        spark, workspace.folder(f"runs/{run_id}/{NETWORK_FILE}")
    )
    hadoop.write_bytes(spark, model_uri, serialize_network(settings, weights))
    row = history.to_result(
        run_id, f"{workspace.env}-network", asdict(settings), model_uri
    )
    result_df = workspace.results.append(
        create_local_dataframe(spark, [row], TABLE_SCHEMAS["training_results"])
    )
    log_runs(result_df, workspace.tracking, list(asdict(settings)), FRAMEWORK)
