"""Convert training results into tracking store records.

A training result contains a per-epoch metric history, a test accuracy, parameters and a model
URI. Results with the same ``run_id`` are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    explode,
    forall,
    lit,
    localtimestamp,
    map_concat,
    map_from_arrays,
    map_values,
    md5,
    posexplode,
    transform,
    when,
)

from pixelyard.operators.metrics import ACTIVE, aggregate_step_buckets
from pixelyard.operators.partitioning import skew_aware_join
from pixelyard.schemas import EPOCH_METRICS, PARAMS

FINISHED = "FINISHED"
FAILED = "FAILED"
RUNNING = "RUNNING"
DELETED = "deleted"
DEFAULT_FRAMEWORK = "pytorch"


def deduplicate_results(results: DataFrame) -> DataFrame:
    """Deduplicate training results by ``run_id``."""
    return results.dropDuplicates(["run_id"])


def has_experiment_name() -> Column:
    """Check that ``exp_name`` is neither null nor empty."""
    return col("exp_name").isNotNull() & (col("exp_name") != "")


def _has_params(keys: Sequence[str]) -> Column:
    return forall(lit(list(keys)), lambda key: col("params")[key].isNotNull())


def _epoch_metric_map() -> Column:
    """Map each epoch metric to its values, truncated to the epoch count (the length of ``accuracy``)."""
    histories = array(*(f"history.{name}" for name in EPOCH_METRICS.values()))
    truncated = transform(
        histories, lambda values: F.slice(values, 1, array_size("history.accuracy"))
    )
    return map_from_arrays(lit(list(EPOCH_METRICS)), truncated)


def _has_history() -> Column:
    n_epochs = array_size("history.accuracy")
    is_complete = forall(
        map_values(_epoch_metric_map()),
        lambda values: array_size(array_compact(values)) == n_epochs,
    )
    return coalesce(is_complete, lit(False))


def result_validation_error(keys: Sequence[str] = PARAMS) -> Column:
    """Return the first validation error that prevents a result from being fully logged, or null if it is valid."""
    return (
        when(~_has_params(keys), "missing_params")
        .when(~_has_history(), "incomplete_history")
        .when(col("test_acc").isNull(), "no_test_acc")
    )


def project_run_params(
    results: DataFrame, keys: Sequence[str] = PARAMS, framework: str = DEFAULT_FRAMEWORK
) -> DataFrame:
    """Return one record per parameter in ``keys``, plus the framework, for each result that has all the keys."""
    param_name = col("param_name")
    param_value = when(param_name == "framework", framework).otherwise(
        col("params")[param_name]
    )
    param_names = explode(lit(list(dict.fromkeys([*keys, "framework"]))))
    exploded = results.filter(_has_params(keys)).withColumn("param_name", param_names)
    return exploded.select("run_id", param_name, param_value.alias("param_value"))


def _filter_results_with_metrics(results: DataFrame) -> DataFrame:
    return results.filter(_has_history() & col("test_acc").isNotNull())


def build_metric_records(results: DataFrame) -> DataFrame:
    """Build four records per epoch from step 1, plus ``test_acc`` at step 0, for each result with complete metrics."""
    series = map_concat(
        _epoch_metric_map(), create_map(lit("test_acc"), array("test_acc"))
    )
    step = col("place").cast("bigint") + (col("metric_name") != "test_acc").cast("int")
    return (
        _filter_results_with_metrics(results)
        .select("run_id", explode(series).alias("metric_name", "values"))
        .select(
            "run_id", "metric_name", posexplode("values").alias("place", "metric_value")
        )
        .select("run_id", "metric_name", step.alias("step"), "metric_value")
    )


def append_test_metric(
    metrics: DataFrame, runs: DataFrame, results: DataFrame
) -> DataFrame:
    """Return the existing ``test_acc`` records plus those that logging the results would insert.

    A result adds a record only if it is valid, names an experiment, and neither its run nor its metric key exists yet.
    """
    key_columns = ["run_id", "metric_name", "step"]
    existing = metrics.filter(col("metric_name") == "test_acc").select(
        *key_columns, "metric_value"
    )
    metric_columns = {
        "metric_name": lit("test_acc"),
        "step": lit(0).cast("bigint"),
        "metric_value": col("test_acc"),
    }
    valid_results = results.filter(
        has_experiment_name() & result_validation_error().isNull()
    )
    new_records = deduplicate_results(
        valid_results.withColumns(metric_columns).select(*existing.columns)
    ).join(runs, "run_id", "left_anti")
    return existing.unionByName(
        new_records.join(
            existing.select(*key_columns).distinct(), key_columns, "left_anti"
        )
    )


def find_new_experiments(experiments: DataFrame, results: DataFrame) -> DataFrame:
    """Return experiments referenced by the results that do not exist yet. IDs are derived from the name alone."""
    exp_names = results.filter(has_experiment_name()).select("exp_name").distinct()
    return exp_names.join(experiments, "exp_name", "left_anti").select(
        md5(concat(lit("experiment:"), "exp_name")).alias("experiment_id"),
        "exp_name",
        localtimestamp().alias("created_at"),
    )


def build_run_records(results: DataFrame, experiments: DataFrame) -> DataFrame:
    """Build one active run record per result, with status ``FAILED`` if its ``problem`` is not null."""
    run_details = results.select(
        "run_id", "exp_name", "start_time", "model_uri", "problem"
    )
    return skew_aware_join(
        run_details, experiments.select("exp_name", "experiment_id"), ["exp_name"]
    ).select(
        "run_id",
        "experiment_id",
        "start_time",
        lit(None).cast("timestamp_ntz").alias("end_time"),
        when(col("problem").isNull(), FINISHED).otherwise(FAILED).alias("status"),
        lit(ACTIVE).alias("lifecycle_stage"),
        "model_uri",
    )


def plan_purge_actions(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Mark deleted runs ``protected`` if a version references their ID or model, else ``purged``; others ``kept``."""
    for join_key in ("run_id", "model_uri"):
        runs = skew_aware_join(
            runs,
            versions.select(join_key, lit(True).alias(f"by_{join_key}")).distinct(),
            [join_key],
            "left",
        )
    deleted_action = when(
        col("by_run_id") | col("by_model_uri"), "protected"
    ).otherwise("purged")
    return runs.select(
        "run_id",
        when(col("lifecycle_stage") == DELETED, deleted_action)
        .otherwise("kept")
        .alias("action"),
    )


def count_run_records(params: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return ``n_params`` and ``n_metrics`` for each run ID in either table. Counts include duplicate rows."""
    records = params.select("run_id", lit(True).alias("is_param")).union(
        metrics.select("run_id", lit(False))
    )
    counts = count_if("is_param").alias("n_params"), count_if(~col("is_param")).alias(
        "n_metrics"
    )
    return records.groupBy("run_id").agg(*counts)


def build_run_inventory(
    experiments: DataFrame, runs: DataFrame, params: DataFrame, metrics: DataFrame
) -> DataFrame:
    """List every run with its experiment name, status, parameter count and metric step count."""
    step_counts = aggregate_step_buckets(metrics).select(
        "run_id", lit(0).alias("n_params"), "n_steps"
    )
    records = step_counts.union(params.select("run_id", lit(1), lit(0)))
    counts = records.groupBy("run_id").agg(
        F.sum("n_params").alias("n_params"), F.sum("n_steps").alias("n_metrics")
    )
    exp_names = experiments.select("experiment_id", "exp_name")
    enriched_runs = skew_aware_join(
        runs.select("run_id", "experiment_id", "status"),
        exp_names,
        ["experiment_id"],
        "left",
    )
    return (
        enriched_runs.select("run_id", "exp_name", "status")
        .join(counts, "run_id", "left")
        .fillna(0)
    )
