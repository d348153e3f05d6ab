"""Queries that train classifiers on image arrays and files, and an accuracy predictor on past runs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, lit, posexplode

from pixelyard.functions.numbers import nan_to_null
from pixelyard.learning import run_accuracy
from pixelyard.operators.manifest import get_labelled_files
from pixelyard.plans import train
from pixelyard.schemas import ENVIRONMENTS, EPOCH_METRICS
from pixelyard.session import run_concurrently, new_scratch_folder
from pixelyard.sources.inputs import read_table, read_tables
from pixelyard.sources.workspace import Workspace

# Each environment runs as a separate job that the driver has to coordinate.
MAX_ENVIRONMENTS = 100


def _create_scratch_workspace(spark: SparkSession) -> Workspace:
    return Workspace(spark, new_scratch_folder(spark, "training"))


def _explode_epochs(results_df: DataFrame, *columns: str) -> DataFrame:
    """Explode training results into one row per epoch, with null metrics for empty splits."""
    metric_arrays = (
        col("history")[field].alias(metric) for metric, field in EPOCH_METRICS.items()
    )
    epochs_df = results_df.select(
        *columns, posexplode(arrays_zip(*metric_arrays)).alias("at", "epoch")
    )
    metric_columns = (
        nan_to_null(col("epoch")[metric]).alias(metric) for metric in EPOCH_METRICS
    )
    return epochs_df.select(*columns, (col("at") + 1).alias("step"), *metric_columns)


def _run_per_environment(
    spark: SparkSession, folder: str, job: Callable[[DataFrame, Workspace], DataFrame]
) -> DataFrame:
    """Run a job concurrently for every environment that has files, each in its own workspace."""
    labelled_df = get_labelled_files(read_table(spark, folder, "image_files"))
    root = new_scratch_folder(spark, "training")
    environments = [
        row.env
        for row in labelled_df.select("env").distinct().take(MAX_ENVIRONMENTS + 1)
    ] or ENVIRONMENTS[:1]
    if len(environments) > MAX_ENVIRONMENTS:
        raise ValueError(
            f"More than {MAX_ENVIRONMENTS} environments; run the job for each by itself"
        )
    jobs = [
        partial(job, labelled_df, Workspace(spark, root, env)) for env in environments
    ]
    return reduce(DataFrame.union, run_concurrently(spark, jobs))


def train_logistic_history(spark: SparkSession, folder: str) -> DataFrame:
    """Train the baseline classifier for 20 epochs and return its four metrics per epoch."""
    return _explode_epochs(
        train.train_baseline(
            read_table(spark, folder, "image_arrays"), _create_scratch_workspace(spark)
        )
    )


def train_image_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a Cat/Dog classifier and predict labels for the held-out and unlabelled images."""
    return train.train_and_label(
        read_table(spark, folder, "image_arrays"), _create_scratch_workspace(spark)
    )


def tune_image_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Sweep six hyperparameter sets, log each as a run, and register the best model by validation accuracy."""
    return train.tune_classifier(
        read_table(spark, folder, "image_arrays"), _create_scratch_workspace(spark)
    )


def train_release_score(spark: SparkSession, folder: str) -> DataFrame:
    """For every environment: prepare, train, log, register, and score the Test files with the new model version."""

    def run_pipeline(labelled_df: DataFrame, workspace: Workspace) -> DataFrame:
        workspace.registry.adopt(folder, ["model_versions"])
        return train.train_release_score(
            labelled_df, workspace.root, "1", workspace.env
        )

    return _run_per_environment(spark, folder, run_pipeline)


def train_neural_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train and log the neural network on each environment's 200 x 200 images, returning one row per epoch."""

    def run_pipeline(labelled_df: DataFrame, workspace: Workspace) -> DataFrame:
        train.train_network(labelled_df, workspace)
        return workspace.results.read().withColumn("env", lit(workspace.env))

    results_df = _run_per_environment(spark, folder, run_pipeline).withColumn(
        "test_acc", nan_to_null(col("test_acc"))
    )
    return _explode_epochs(results_df, "env", "test_acc").select(
        "env", "step", *EPOCH_METRICS, "test_acc"
    )


def predict_run_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Predict test accuracy for held-out and unscored runs from their hyperparameters and first three epochs."""
    return run_accuracy.predict_run_accuracy(
        *read_tables(spark, folder, "runs", "run_params", "run_metrics")
    )
