"""Queries for encoding, validating and scoring requests, and for monitoring the scoring services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, transform

from pixelyard.functions.arrays import array_sum
from pixelyard.operators import monitoring, requests, scoring
from pixelyard.plans import score
from pixelyard.schemas import DEPLOYED_MODELS, SINGLE_MODEL
from pixelyard.session import new_scratch_folder
from pixelyard.sources.inputs import read_table, read_tables
from pixelyard.sources.registry import (
    ModelRegistry,
    get_last_release,
    load_model,
    load_models,
)
from pixelyard.sources.saved_models import SavedModels
from pixelyard.sources.table import overwrite_table


def _read_requests_and_registry(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(
        spark, folder, "score_requests", "model_versions", "model_artifacts"
    )


def encode_request(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each image as a JSON request body for the single-image service."""
    return requests.encode_requests(read_table(spark, folder, "image_arrays"))


def encode_batch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode batches of up to four same-shape images as JSON request bodies for the batch service."""
    return requests.encode_batch_requests(read_table(spark, folder, "image_arrays"))


def decode_request(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shape and value range of each request's array without loading a model."""
    return requests.describe_requests(read_table(spark, folder, "score_requests"))


def to_chw_tensor(spark: SparkSession, folder: str) -> DataFrame:
    """Write single-image requests as channel-first tensors and return each tensor's shape and two checksums."""
    tensors = requests.to_chw_tensors(read_table(spark, folder, "score_requests"))
    weighted_values = transform(
        "tensor", lambda value, index: value.cast("double") * (index + 1)
    )
    return overwrite_table(tensors, new_scratch_folder(spark, "tensors")).select(
        "request_id",
        array_join(col("shape").cast("array<string>"), "x").alias("shape"),
        array_sum(col("tensor")).alias("sum_value"),
        array_sum(weighted_values).alias("weighted_sum"),
    )


def decode_response(spark: SparkSession, folder: str) -> DataFrame:
    """Decode logged responses into labels, with errors in a separate column."""
    responses = requests.decode_replies(
        read_table(spark, folder, "score_replies").distinct()
    )
    return responses.select(
        "request_id", "replied_at", "pos", "class_id", "label", "error"
    )


def class_label(spark: SparkSession, folder: str) -> DataFrame:
    """Count the predictions returned to callers by class ID and label."""
    predictions = decode_response(spark, folder).filter(col("class_id").isNotNull())
    return predictions.groupBy("class_id", "label").agg(count("*").alias("n_answers"))


def flag_bad_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and invalid requests to separate tables and return the invalid ones with their error codes."""
    output_dir = new_scratch_folder(spark, "requests")
    invalid_requests = score.quarantine_bad_requests(
        *_read_requests_and_registry(spark, folder),
        f"{output_dir}/quarantine",
        f"{output_dir}/accepted",
    )
    return invalid_requests.select("request_id", "caller_id", "model_name", "error")


def score_images(spark: SparkSession, folder: str) -> DataFrame:
    """Score the single-image service's requests with its latest model."""
    return score.score_images(
        *_read_requests_and_registry(spark, folder),
        new_scratch_folder(spark, "predictions"),
    )


def score_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Score the batch service's requests with its latest model, returning one row per image."""
    return score.score_batches(
        *_read_requests_and_registry(spark, folder),
        new_scratch_folder(spark, "replies"),
    )


def score_with_user_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score the single-image service's requests with a user-supplied model, flagging failures as ``model_error``."""
    request_log, versions, artifacts = _read_requests_and_registry(spark, folder)
    saved_models = SavedModels(artifacts, read_table(spark, folder, "saved_networks"))
    return score.score_images(
        request_log, versions, saved_models, new_scratch_folder(spark, "predictions")
    )


def deploy_user_models(spark: SparkSession, folder: str) -> DataFrame:
    """Register user-supplied models under their given names, then score all requests, routing by model name only."""
    root = new_scratch_folder(spark, "deployment")
    registry = ModelRegistry(spark, f"{root}/registry").adopt(folder)
    overwrite_table(
        registry.register_networks(read_table(spark, folder, "saved_networks")),
        f"{root}/rejected",
    )
    return score.score_by_name(
        read_table(spark, folder, "score_requests"), registry, f"{root}/predictions"
    )


def score_routed_models(spark: SparkSession, folder: str) -> DataFrame:
    """Score each logged request with the latest version of the requested model."""
    return scoring.score_routed_models(*_read_requests_and_registry(spark, folder))


def score_as_of_version(spark: SparkSession, folder: str) -> DataFrame:
    """Score each logged request with the latest model version as of the time it was sent."""
    return scoring.score_as_of_version(*_read_requests_and_registry(spark, folder))


def rescore_after_release(
    spark: SparkSession, folder: str, model_name: str = SINGLE_MODEL
) -> DataFrame:
    """Write predictions from before the latest release, upsert the new version's predictions and report the changes."""
    request_log, versions, artifacts = _read_requests_and_registry(spark, folder)
    predictions = score.predictions_table(
        spark, new_scratch_folder(spark, "predictions")
    )
    previous_version, released_at = get_last_release(versions, model_name)
    if previous_version is not None:
        pre_release_requests = request_log.filter(col("sent_at") < released_at)
        score.upsert_predictions(
            pre_release_requests,
            load_model(versions, artifacts, model_name, previous_version),
            predictions,
        )
    return score.upsert_predictions(
        request_log, load_model(versions, artifacts, model_name), predictions
    ).drop("pos")


def predict_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a label for each image with the single-image service's model, without preprocessing."""
    image_arrays, versions, artifacts = read_tables(
        spark, folder, "image_arrays", "model_versions", "model_artifacts"
    )
    return scoring.predict_labels(
        image_arrays, load_model(versions, artifacts, SINGLE_MODEL)
    )


def caller_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each caller's invalid request counts and longest streak of consecutive errors."""
    return monitoring.build_caller_error_report(
        *_read_requests_and_registry(spark, folder)
    )


def input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly drift in request pixel values, using the labelled images as the baseline."""
    request_log, versions, artifacts = _read_requests_and_registry(spark, folder)
    image_arrays = read_table(spark, folder, "image_arrays")
    return monitoring.compute_input_drift(
        request_log, image_arrays, load_model(versions, artifacts, SINGLE_MODEL)
    )


def replay_against_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Replay requests against the latest models and report daily agreement with the logged responses."""
    request_log, versions, artifacts = _read_requests_and_registry(spark, folder)
    responses = read_table(spark, folder, "score_replies")
    return monitoring.replay_against_replies(
        request_log, responses, load_models(versions, artifacts, DEPLOYED_MODELS)
    )


def reply_latency_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail latency per service and week."""
    return monitoring.estimate_reply_latency(
        *read_tables(spark, folder, "score_requests", "score_replies")
    )


def request_traffic_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct request, caller and payload counts per service, by month and overall."""
    return monitoring.estimate_request_traffic(
        read_table(spark, folder, "score_requests")
    )
