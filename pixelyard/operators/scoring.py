"""Score requests in three steps shared by all batch and streaming jobs.

*Routing* adds the model version, URI and input shape to each request. *Validation* checks the payload
against that shape. *Inference* runs the model. An invalid request gets an error code without affecting others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_max,
    coalesce,
    col,
    lit,
    raise_error,
    struct,
    transform,
    when,
)

from pixelyard.functions.arrays import bind
from pixelyard.functions.inference import model_scores
from pixelyard.functions.payloads import numeric_nesting_depth, read_tensor
from pixelyard.functions.replies import encode_response
from pixelyard.functions.scores import argmax_class, decision_margin
from pixelyard.learning.models import ModelInput, ServedModel
from pixelyard.operators.images import BAD_IMAGE
from pixelyard.operators.partitioning import (
    skew_aware_join,
    spread,
    with_column_computed_once,
)
from pixelyard.operators.requests import (
    decode_replies,
    encode_requests,
    deduplicate_requests,
    explode_class_ids,
)
from pixelyard.operators.versions import with_latest_version, with_as_of_version
from pixelyard.schemas import BATCH_FRAMEWORK
from pixelyard.sources.saved_models import (
    DESCRIPTION_COLUMNS,
    SavedModels,
    describe_artifacts,
    load_model_file,
)

UNKNOWN_MODEL = "unknown_model"
BAD_PAYLOAD = "bad_payload"
BAD_SHAPE = "bad_shape"
MODEL_ERROR = "model_error"


def route_to_models(requests: DataFrame, models: Sequence[ServedModel]) -> DataFrame:
    """Route requests to the given models by name, dropping requests for any other model.

    Routes are literals, so Spark can optimize away the validation steps that these models do not need.
    """

    def build_route_literal(served_model: ServedModel) -> Column:
        route = {
            "version": served_model.version,
            "model_uri": served_model.uri,
            **asdict(served_model.model.input),
        }
        return struct(*(lit(value).alias(column) for column, value in route.items()))

    model_name, route = col("model_name"), build_route_literal(models[0])
    for served_model in models[1:]:
        route = when(
            model_name == served_model.name, build_route_literal(served_model)
        ).otherwise(route)
    matched_requests = spread(
        requests.filter(model_name.isin([served_model.name for served_model in models]))
    )
    return matched_requests.withColumn("route", route).select(
        *requests.columns, "route.*"
    )


def _route(versioned_requests: DataFrame, models: DataFrame) -> DataFrame:
    """Join model metadata to requests on ``model_uri``. A request for a model that cannot be loaded fails the job."""
    load_error = col("problem")
    framework = when(load_error.isNotNull(), raise_error(load_error)).otherwise(
        col("framework")
    )
    return (
        skew_aware_join(versioned_requests, models, ["model_uri"], "left")
        .withColumn("framework", framework)
        .drop("problem")
    )


def route_to_latest(
    requests: DataFrame, versions: DataFrame, artifacts: DataFrame
) -> DataFrame:
    """Route each request to the latest version of its model, for validation but not scoring."""
    return _route(
        with_latest_version(spread(requests), versions),
        describe_artifacts(artifacts).select(*DESCRIPTION_COLUMNS),
    )


def validate_requests(routed_requests: DataFrame) -> DataFrame:
    """Replace the payload and input shape with ``values`` and ``n_images``, or with an ``error`` if invalid.

    ``bad_payload`` means malformed JSON or incorrect nesting; ``bad_shape`` means that only the dimensions are
    wrong, or that a value is null. Batch models accept a list of images. Other models accept a single image,
    whose channel dimension is optional for single-channel models.
    """
    passthrough_columns = [
        name
        for name in routed_requests.columns
        if name not in ("payload", "framework", "height", "width", "channels")
    ]
    return with_column_computed_once(
        routed_requests, "findings", _validation_result()
    ).select(*passthrough_columns, "findings.*")


@cache
def _validation_result() -> Column:
    """Build the validation result struct. Cached because streaming jobs use it in every micro-batch."""
    payload = col("payload")
    channels = col("channels")
    is_batch = col("framework") == BATCH_FRAMEWORK
    allowed_depths = (
        when(is_batch, lit([0, 4]))
        .when(channels == 1, lit([0, 2, 3]))
        .otherwise(lit([0, 3]))
    )

    def validate_tensor(tensor: Column) -> Column:
        # Append 1 in case the channel dimension was omitted; otherwise the slice discards it.
        image_shape = F.slice(
            array_append(tensor["shape"], 1), when(is_batch, 2).otherwise(1), 3
        )
        shape_matches = image_shape == array("height", "width", "channels")
        error = (
            when(col("framework").isNull(), UNKNOWN_MODEL)
            .when(tensor.isNotNull(), when(~shape_matches, BAD_SHAPE))
            .when(
                array_contains(allowed_depths, numeric_nesting_depth(payload)),
                BAD_SHAPE,
            )
            .otherwise(BAD_PAYLOAD)
        )
        n_images = when(
            shape_matches, when(is_batch, tensor["shape"][0]).otherwise(1)
        ).alias("n_images")
        return struct(
            when(shape_matches, tensor["values"]).alias("values"),
            n_images,
            error.alias("error"),
        )

    single_image = coalesce(
        read_tensor(payload, 3), when(channels == 1, read_tensor(payload, 2))
    )
    return bind(
        when(is_batch, read_tensor(payload, 4)).when(~is_batch, single_image),
        validate_tensor,
    )


def _build_predictions(validated_requests: DataFrame, scores: Column) -> DataFrame:
    scored = validated_requests.withColumn("scores", scores).drop(
        "values", "model_file"
    )
    error = coalesce("error", when(col("scores").isNull(), MODEL_ERROR))
    return deduplicate_requests(scored).withColumns(
        {"error": error, "class_ids": transform("scores", argmax_class)}
    )


def predict_requests(requests: DataFrame, models: Sequence[ServedModel]) -> DataFrame:
    """Return one row per request to these models: ``version``, ``error``, and per-image ``scores`` and ``class_ids``."""
    scores = model_scores(
        col("values"),
        col("model_uri"),
        {served_model.uri: served_model.model for served_model in models}.get,
    )
    return _build_predictions(
        validate_requests(route_to_models(requests, models)), scores
    ).drop("model_uri")


def predict_by_model_uri(
    versioned_requests: DataFrame, saved_models: SavedModels
) -> DataFrame:
    """Score requests like ``predict_requests``, resolving ``model_uri`` against any number of saved models.

    Only model metadata is joined to the requests. Each task loads the models it needs from their files.
    """
    validated_requests = validate_requests(
        _route(versioned_requests, saved_models.export(versioned_requests))
    )
    return _build_predictions(
        validated_requests,
        model_scores(col("values"), col("model_file"), load_model_file),
    )


def predict_by_model_name(
    requests: DataFrame, versions: DataFrame, saved_models: SavedModels
) -> DataFrame:
    """Score each request with the latest version of its model, regardless of model type."""
    request_payloads = spread(requests.select("request_id", "model_name", "payload"))
    return predict_by_model_uri(
        with_latest_version(request_payloads, versions), saved_models
    )


def score_routed_models(
    requests: DataFrame, versions: DataFrame, artifacts: DataFrame
) -> DataFrame:
    """Score a multi-model request log with each model's latest version, and include the decision margins."""
    scores = col("scores")[col("pos")]
    score_columns = [
        array_max(scores).alias("top_score"),
        decision_margin(scores).alias("margin"),
    ]
    predictions = explode_class_ids(
        predict_by_model_name(requests, versions, SavedModels(artifacts))
    )
    return predictions.select(
        "request_id",
        "pos",
        "model_name",
        "version",
        "class_id",
        *score_columns,
        "error",
    )


def score_as_of_version(
    requests: DataFrame, versions: DataFrame, artifacts: DataFrame
) -> DataFrame:
    """Reproduce past predictions by scoring each request with the latest version as of the time it was sent."""
    versioned_requests = with_as_of_version(spread(requests), versions)
    error = col("error")
    outcome = (
        when(error.isNull(), "scored")
        .when(error == UNKNOWN_MODEL, "no_model")
        .otherwise("bad_request")
    )
    predictions = explode_class_ids(
        predict_by_model_uri(versioned_requests, SavedModels(artifacts))
    )
    return predictions.select(
        "request_id",
        "pos",
        "model_name",
        "version",
        outcome.alias("outcome"),
        "class_id",
    )


def with_reply_body(predictions: DataFrame, model_input: ModelInput) -> DataFrame:
    """Add the response ``body`` returned to the client."""
    return predictions.withColumn(
        "body",
        encode_response(col("class_ids"), col("error"), model_input.takes_batches),
    )


def predict_labels(images: DataFrame, served_model: ServedModel) -> DataFrame:
    """Predict each image's label end to end: encode the request, score it and decode the response."""
    requests = encode_requests(images).select(
        col("image_id").alias("request_id"),
        lit(served_model.name).alias("model_name"),
        "payload",
        when(col("payload").isNull(), BAD_IMAGE).alias("unsendable"),
    )
    responses = with_reply_body(
        predict_requests(requests, [served_model]), served_model.model.input
    )
    return decode_replies(responses.select("request_id", "unsendable", "body")).select(
        col("request_id").alias("image_id"),
        "class_id",
        col("label").alias("predicted_label"),
        coalesce("unsendable", "error").alias("error"),
    )
