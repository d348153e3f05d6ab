"""Monitor the scoring services from their request and reply streams.

Arbitrarily late rows must be counted, so state cannot be evicted by a watermark. To avoid unbounded streaming
state, each job appends narrow rows to a log table and recomputes only the keys affected by a micro-batch.
A replayed batch only adds duplicates, which the recomputation ignores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, array_size, col, count
from pyspark.sql.streaming import StreamingQuery

from pixelyard.functions.times import truncate_to_hour
from pixelyard.learning.models import ServedModel
from pixelyard.operators.monitoring import match_replies
from pixelyard.operators.requests import deduplicate_requests
from pixelyard.operators.scoring import predict_requests
from pixelyard.sources.table import Table
from pixelyard.streaming.triggers import for_each_batch, start

REPLY_TIMEOUT_SECONDS = 60


def hourly_counts(spark: SparkSession, root: str) -> Table:
    """Return the table of request, error, and Cat and Dog prediction counts per model and clock hour."""
    schema = "model_name string, window_start timestamp_ntz, n_requests bigint, n_errors bigint, n_cat bigint, n_dog bigint"
    return Table(
        spark, f"{root}/hourly_counts", schema, key=["window_start", "model_name"]
    )


def prediction_windows_stream(
    requests: DataFrame,
    models: Sequence[ServedModel],
    root: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``hourly_counts`` under ``root``. Late requests are counted in the hour they were sent."""
    spark = requests.sparkSession
    schema = "window_start timestamp_ntz, model_name string, request_id bigint, error string, n_cat int, n_dog int"
    counts_table = hourly_counts(spark, root)
    outcomes_table = Table(spark, f"{root}/outcomes", schema, key=counts_table.key)
    n_dog = array_size(array_remove("class_ids", 0))
    outcome_columns = {
        "window_start": truncate_to_hour(col("sent_at")),
        "n_cat": array_size("class_ids") - n_dog,
        "n_dog": n_dog,
    }

    def update_counts(batch_df: DataFrame) -> None:
        written_df = outcomes_table.append(
            predict_requests(batch_df, models).withColumns(outcome_columns)
        )
        hourly_groups = deduplicate_requests(
            outcomes_table.touched_by(written_df, *counts_table.key)
        ).groupBy(*counts_table.key)
        counts_df = hourly_groups.agg(
            count("*").alias("n_requests"),
            count("error").alias("n_errors"),
            F.sum("n_cat").alias("n_cat"),
            F.sum("n_dog").alias("n_dog"),
        )
        counts_table.upsert(counts_df.fillna(0))

    model_requests_df = requests.filter(
        col("model_name").isin([model.name for model in models])
    )
    model_requests_df = model_requests_df.select(
        "request_id", "model_name", "sent_at", "payload"
    )
    return start(
        for_each_batch(model_requests_df, update_counts, outcomes_table, counts_table),
        root,
        interval,
    )


def matched_replies_table(spark: SparkSession, root: str) -> Table:
    """Return the table of reply latency per request. A request is marked timed out until a timely reply is seen."""
    schema = (
        "request_id bigint, model_name string, sent_at timestamp_ntz, replied_at timestamp_ntz, "
        "latency_ms double, timed_out boolean"
    )
    return Table(spark, f"{root}/calls", schema, key=["request_id"])


def match_replies_stream(
    requests: DataFrame,
    replies: DataFrame,
    root: str,
    timeout_seconds: float = REPLY_TIMEOUT_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``matched_replies_table`` under ``root``. Requests and replies may arrive in any order."""
    spark = requests.sparkSession
    events_df = requests.select("request_id", "model_name", "sent_at").unionByName(
        replies.select("request_id", "replied_at"), allowMissingColumns=True
    )
    events_table = Table(spark, f"{root}/events", events_df.schema, key=["request_id"])
    matched_table = matched_replies_table(spark, root)

    def update_matches(batch_df: DataFrame) -> None:
        affected_df = events_table.touched_by(
            events_table.append(batch_df), "request_id"
        )
        is_reply = col("replied_at").isNotNull()
        matched_df = match_replies(
            affected_df.filter(~is_reply), affected_df.filter(is_reply), timeout_seconds
        )
        matched_table.upsert(
            matched_df.withColumn("timed_out", col("replied_at").isNull())
        )

    return start(
        for_each_batch(events_df, update_matches, events_table, matched_table),
        root,
        interval,
    )
