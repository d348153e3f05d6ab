"""Queries that run the streaming jobs over all available input and return their final output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from pixelyard.learning.models import ServedModel
from pixelyard.operators.manifest import get_labelled_files
from pixelyard.operators.run_records import FAILED, FINISHED, build_run_inventory
from pixelyard.schemas import DEPLOYED_MODELS
from pixelyard.session import new_scratch_folder
from pixelyard.sources.inputs import read_table, read_tables, stream_table
from pixelyard.sources.registry import load_models
from pixelyard.sources.tracking import TrackingStore
from pixelyard.streaming import monitoring, prepare, serving, tracking


def _load_deployed_models(spark: SparkSession, folder: str) -> list[ServedModel]:
    return load_models(
        *read_tables(spark, folder, "model_versions", "model_artifacts"),
        DEPLOYED_MODELS,
    )


def preprocess_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally write Cat and Dog files to their split folders and return a per-file report."""
    root = new_scratch_folder(spark, "incremental")
    labelled_files = get_labelled_files(stream_table(spark, folder, "image_files"))
    prepare.preprocess_incremental(
        labelled_files, root + "/images/{env}", root
    ).awaitTermination()
    return (
        prepare.preparation_report_table(spark, root)
        .read()
        .drop("size_bytes", "detail")
    )


def log_runs_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream training results into an empty tracking store, then count runs, params and metrics per experiment."""
    root = new_scratch_folder(spark, "logging")
    store = TrackingStore(spark, f"{root}/tracking")
    tracking.log_runs_stream(
        stream_table(spark, folder, "training_results"), store, root
    ).awaitTermination()
    return (
        build_run_inventory(
            store.experiments(), store.runs(), store.params(), store.metrics()
        )
        .groupBy("exp_name")
        .agg(
            count_if(col("status") == FINISHED).alias("n_finished"),
            count_if(col("status") == FAILED).alias("n_failed"),
            F.sum("n_params").alias("n_params"),
            F.sum("n_metrics").alias("n_metrics"),
        )
    )


def best_run_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Track each experiment's best run by validation accuracy as metrics arrive."""
    root = new_scratch_folder(spark, "leaders")
    metrics = stream_table(spark, folder, "run_metrics")
    runs = read_table(spark, folder, "runs")
    tracking.best_run_stream(metrics, runs, root).awaitTermination()
    return tracking.read_current_leaders(spark, root).withColumnRenamed(
        "metric_value", "val_acc"
    )


def score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Score the request stream for both deployed models, writing each prediction exactly once."""
    root = new_scratch_folder(spark, "serving")
    requests = stream_table(spark, folder, "score_requests")
    serving.score_stream(
        requests, _load_deployed_models(spark, folder), root
    ).awaitTermination()
    return serving.served_predictions_table(spark, root).read()


def prediction_windows_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests, errors and predicted labels per deployed model in hourly windows."""
    root = new_scratch_folder(spark, "hours")
    requests = stream_table(spark, folder, "score_requests")
    monitoring.prediction_windows_stream(
        requests, _load_deployed_models(spark, folder), root
    ).awaitTermination()
    return monitoring.hourly_counts(spark, root).read()


def match_replies_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Join the request and response streams and return each request's latency or timeout flag."""
    root = new_scratch_folder(spark, "calls")
    requests = stream_table(spark, folder, "score_requests")
    responses = stream_table(spark, folder, "score_replies")
    monitoring.match_replies_stream(requests, responses, root).awaitTermination()
    return monitoring.matched_replies_table(spark, root).read()
