"""Serve models from a stream of requests.

A request can be redelivered arbitrarily late, so watermark-based deduplication is not enough. The streams are
stateless and deduplicate against the predictions table instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pixelyard.learning.models import ServedModel
from pixelyard.operators.requests import explode_class_ids
from pixelyard.operators.scoring import predict_requests
from pixelyard.sources.registry import ArtifactSource, load_model
from pixelyard.sources.table import Table
from pixelyard.streaming.triggers import for_each_batch, start


def served_predictions_table(spark: SparkSession, root: str) -> Table:
    """Return the append-only predictions table: one row per image in a valid request, and one per invalid request."""
    schema = "request_id bigint, pos int, model_name string, version int, class_id int, label string, error string"
    return Table(spark, f"{root}/predictions", schema, key=["request_id"])


def score_stream(
    requests: DataFrame,
    models: Sequence[ServedModel],
    root: str,
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Score requests for ``models``, writing results exactly once to ``served_predictions_table`` under ``root``."""
    predictions_table = served_predictions_table(requests.sparkSession, root)

    def score_batch(batch_df: DataFrame) -> None:
        predictions_df = explode_class_ids(
            predict_requests(batch_df, models).drop("scores", "n_images")
        )
        predictions_table.append(predictions_table.missing(predictions_df))

    model_requests_df = requests.filter(
        col("model_name").isin([model.name for model in models])
    )
    writer = for_each_batch(
        model_requests_df.select("request_id", "model_name", "payload"),
        score_batch,
        predictions_table,
    )
    return start(writer.queryName(name) if name else writer, root, interval)


def deploy(
    requests: DataFrame,
    versions: DataFrame,
    artifacts: ArtifactSource,
    model_name: str,
    deployment: str,
    root: str,
    version: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Deploy a model version (the latest by default), replacing this session's deployment of the same name.

    The model is loaded first, so a load failure leaves the old deployment running. The new query reuses the
    checkpoint and predictions under ``<root>/<deployment>``, so it resumes where the old one stopped.
    """
    model = load_model(versions, artifacts, model_name, version)
    for query in requests.sparkSession.streams.active:
        if query.name == deployment:
            query.stop()
    return score_stream(
        requests, [model], f"{root}/{deployment}", interval, name=deployment
    )
