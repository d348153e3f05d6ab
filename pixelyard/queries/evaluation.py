"""Queries that classify images and image files with the deployed models and evaluate those models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col

from pixelyard.functions.scores import decision_margin
from pixelyard.learning.models import ServedModel
from pixelyard.operators import evaluation
from pixelyard.operators.images import filter_valid_images
from pixelyard.operators.partitioning import spread
from pixelyard.plans import score
from pixelyard.schemas import DEPLOYED_MODELS, SINGLE_MODEL
from pixelyard.session import new_scratch_folder
from pixelyard.sources.inputs import read_table, read_tables
from pixelyard.sources.registry import load_model


def _load_deployed_model(spark: SparkSession, folder: str) -> ServedModel:
    return load_model(
        *read_tables(spark, folder, "model_versions", "model_artifacts"), SINGLE_MODEL
    )


def argmax_class(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deployed model's predicted class, top score and decision margin for each valid image."""
    images_df = spread(filter_valid_images(read_table(spark, folder, "image_arrays")))
    scores = col("scores")
    return evaluation.classify_images(
        images_df, _load_deployed_model(spark, folder).model
    ).select(
        "image_id",
        "class_id",
        array_max(scores).alias("top_score"),
        decision_margin(scores).alias("margin"),
    )


def score_image_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode, resize and classify every image file with the deployed model."""
    files_df = read_table(spark, folder, "image_files")
    return score.score_image_files(
        files_df,
        _load_deployed_model(spark, folder),
        new_scratch_folder(spark, "predictions"),
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the confusion matrix of true labels against the deployed model's predictions."""
    return evaluation.confusion_matrix(
        read_table(spark, folder, "image_arrays"),
        _load_deployed_model(spark, folder).model,
    )


def worst_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deployed model's 20 most confident misclassifications per class."""
    return evaluation.get_worst_predictions(
        read_table(spark, folder, "image_arrays"),
        _load_deployed_model(spark, folder).model,
    )


def sampled_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the deployed model's per-class accuracy from a sample of 1,000 images per class."""
    return evaluation.compute_sampled_accuracy(
        read_table(spark, folder, "image_arrays"),
        _load_deployed_model(spark, folder).model,
    )


def evaluate_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the accuracy of every version of both deployed models on the Train, Validation and Test splits."""
    tables = read_tables(
        spark, folder, "image_arrays", "model_versions", "model_artifacts"
    )
    return evaluation.evaluate_model_versions(*tables, DEPLOYED_MODELS)
