"""Batch scoring jobs. A missing or unloadable model fails the job; an invalid request or file never does.

Pass ``SavedModels`` or ``NetworkFiles`` as the artifacts to score with saved networks. If inference fails for a
request, it is marked ``model_error`` and other requests are unaffected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from pixelyard.learning.models import ModelError, ServedModel
from pixelyard.operators import scoring
from pixelyard.operators.evaluation import classify_images
from pixelyard.operators.images import decode_images
from pixelyard.operators.partitioning import gathered, spread, deduplicate_wide_rows
from pixelyard.operators.requests import explode_class_ids
from pixelyard.schemas import BATCH_MODEL, SINGLE_MODEL
from pixelyard.session import StagingArea
from pixelyard.sources.registry import ArtifactSource, ModelRegistry, load_model
from pixelyard.sources.table import Table, overwrite_table


def score_images(
    requests_df: DataFrame,
    versions_df: DataFrame,
    artifacts: ArtifactSource,
    root: str,
    model_name: str = SINGLE_MODEL,
    version: int | None = None,
) -> DataFrame:
    """Score single-image requests into a table at ``root``, using the latest model version by default."""
    served_model = load_model(versions_df, artifacts, model_name, version)
    if served_model.model.input.takes_batches:
        raise ModelError(
            f"{model_name} takes several pictures per request; use score_batches"
        )
    predictions_df = explode_class_ids(
        scoring.predict_requests(requests_df, [served_model])
    )
    return overwrite_table(
        predictions_df.select("request_id", "version", "class_id", "label", "error"),
        root,
    )


def score_batches(
    requests_df: DataFrame,
    versions_df: DataFrame,
    artifacts: ArtifactSource,
    root: str,
    model_name: str = BATCH_MODEL,
    version: int | None = None,
) -> DataFrame:
    """Write one response per request (ordered class IDs or an error) to ``root``, and return one row per image."""
    served_model = load_model(versions_df, artifacts, model_name, version)
    predictions_df = scoring.with_reply_body(
        scoring.predict_requests(requests_df, [served_model]), served_model.model.input
    )
    responses_df = overwrite_table(
        predictions_df.select("request_id", "version", "class_ids", "error", "body"),
        root,
    )
    return explode_class_ids(responses_df).select(
        "request_id", "pos", "version", "class_id", "label", "error"
    )


def score_by_name(
    requests_df: DataFrame, registry: ModelRegistry, root: str
) -> DataFrame:
    """Score each request with the latest version of its named model (network or linear) into a table at ``root``."""
    predictions_df = explode_class_ids(
        scoring.predict_by_model_name(
            requests_df, registry.versions.read(), registry.saved()
        )
    )
    return overwrite_table(
        predictions_df.select(
            "request_id",
            "pos",
            "model_name",
            "version",
            "model_uri",
            "class_id",
            "error",
        ),
        root,
    )


def score_image_files(
    files_df: DataFrame, served_model: ServedModel, root: str
) -> DataFrame:
    """Decode, resize and classify every file into a table at ``root``. Invalid files produce error rows."""
    input_spec = served_model.model.input
    decoded_df = decode_images(
        spread(files_df), (input_spec.height, input_spec.width)
    ).select("path", "image", "error")
    error = coalesce("error", when(col("class_id").isNull(), scoring.MODEL_ERROR))
    predictions_df = classify_images(decoded_df, served_model.model)
    predictions_df = predictions_df.withColumns(
        {"version": lit(served_model.version), "error": error}
    )
    return overwrite_table(
        gathered(predictions_df.select("path", "version", "predicted_label", "error")),
        root,
    )


def quarantine_bad_requests(
    requests_df: DataFrame,
    versions_df: DataFrame,
    artifacts_df: DataFrame,
    quarantine_root: str,
    accepted_root: str,
) -> DataFrame:
    """Split requests into accepted and quarantine tables; return the quarantined rows with ``payload`` and ``error``.

    Each payload is parsed once, and only the payloads of duplicate requests are shuffled.
    """
    deduplicated_df = deduplicate_wide_rows(requests_df, "request_id")
    routed_df = scoring.route_to_latest(
        deduplicated_df, versions_df, artifacts_df
    ).withColumn("sent", col("payload"))
    validated_df = (
        scoring.validate_requests(routed_df)
        .withColumnRenamed("sent", "payload")
        .select(*requests_df.columns, "error")
    )
    with StagingArea(requests_df.sparkSession, "requests") as staging:
        validated_df = staging.write(validated_df)
        overwrite_table(
            validated_df.filter(col("error").isNull()).drop("error"), accepted_root
        )
        return overwrite_table(
            gathered(validated_df.filter(col("error").isNotNull())), quarantine_root
        )


def predictions_table(spark: SparkSession, root: str) -> Table:
    """Return the table storing the current predicted class and model version for each successfully scored image."""
    return Table(
        spark,
        root,
        "request_id bigint, pos int, version int, class_id int",
        key=["request_id", "pos"],
    )


def upsert_predictions(
    requests_df: DataFrame, served_model: ServedModel, target_table: Table
) -> DataFrame:
    """Score the requests and upsert the successful predictions in a single commit.

    Returns the upserted rows with their ``old_class_id`` and the ``action``: inserted, changed or unchanged.
    """
    existing_df = target_table.read().select(
        *target_table.key, col("class_id").alias("old_class_id")
    )
    predictions_df = scoring.predict_requests(requests_df, [served_model]).filter(
        col("error").isNull()
    )
    upserted_df = target_table.upsert(explode_class_ids(predictions_df))
    old_class_id = col("old_class_id")
    action = (
        when(old_class_id.isNull(), "inserted")
        .when(old_class_id != col("class_id"), "changed")
        .otherwise("unchanged")
    )
    return upserted_df.join(existing_df, list(target_table.key), "left").withColumn(
        "action", action
    )
