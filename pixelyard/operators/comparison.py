"""Compare runs, hyperparameters and experiments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, grouping, when

from pixelyard.functions.times import seconds_between
from pixelyard.operators.metrics import (
    filter_active_runs,
    is_active,
    pivot_latest_metrics,
    get_scored_runs,
)
from pixelyard.operators.ordered import OrderedGroups, group_size, position
from pixelyard.operators.partitioning import skew_aware_join
from pixelyard.operators.ranking import best_run_agg
from pixelyard.operators.run_records import FAILED
from pixelyard.schemas import EPOCH_METRICS, PARAMS


def settings_by_run(params: DataFrame, param_names: Sequence[str]) -> DataFrame:
    """Pivot the given parameters into columns, with one row per ``run_id``."""
    name_col = col("param_name")
    pivot_cols = [
        F.max(when(name_col == name, col("param_value"))).alias(name)
        for name in param_names
    ]
    return params.filter(name_col.isin(*param_names)).groupBy("run_id").agg(*pivot_cols)


def experiment_runs(
    experiments: DataFrame,
    runs: DataFrame,
    params: DataFrame,
    metrics: DataFrame,
    exp_names: Sequence[str] | None = None,
) -> DataFrame:
    """Return active runs with their parameters and latest metrics, optionally filtered by experiment name."""
    if exp_names is not None:
        experiments = experiments.filter(col("exp_name").isin(list(exp_names)))
    active_runs = skew_aware_join(
        filter_active_runs(runs),
        experiments.select("experiment_id", "exp_name"),
        ["experiment_id"],
    )
    return (
        active_runs.select("run_id", "exp_name", "status", "start_time")
        .join(settings_by_run(params, ["framework", *PARAMS]), "run_id", "left")
        .join(
            pivot_latest_metrics(
                metrics, **{name: name for name in [*EPOCH_METRICS, "test_acc"]}
            ),
            "run_id",
            "left",
        )
    )


def experiment_summary(
    experiments: DataFrame, runs: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return each experiment's run counts, training time, and best and exact median test accuracy."""
    totals = runs.groupBy("experiment_id").agg(
        count("*").alias("n_runs"),
        count_if(is_active()).alias("n_active"),
        count_if(col("status") == FAILED).alias("n_failed"),
        F.sum(seconds_between(col("start_time"), col("end_time")))
        .cast("double")
        .alias("train_seconds"),
    )
    # Spark's built-in median would collect all of an experiment's values in a single task.
    scored_runs = get_scored_runs(runs, metrics).select(
        "experiment_id", "run_id", "test_acc"
    )
    by_accuracy = OrderedGroups.by_range(
        scored_runs, ["experiment_id"], ["test_acc", "run_id"]
    )
    is_median_row = F.abs(2 * col("place") - col("size") - 1) <= 1
    accuracy_stats = (
        by_accuracy.scan(place=position(), size=group_size())
        .rows.groupBy("experiment_id")
        .agg(
            count("*").alias("n_scored"),
            F.max("test_acc").alias("best_test_acc"),
            avg(when(is_median_row, col("test_acc"))).alias("median_test_acc"),
        )
    )
    return (
        experiments.select("experiment_id", "exp_name")
        .join(totals, "experiment_id", "left")
        .join(accuracy_stats, "experiment_id", "left")
        .fillna(0, ["n_runs", "n_active", "n_failed", "train_seconds", "n_scored"])
    )


def _accuracy_aggregates() -> list[Column]:
    return [
        count("*").alias("n_runs"),
        avg("test_acc").alias("mean_test_acc"),
        F.min("test_acc").alias("min_test_acc"),
        F.max("test_acc").alias("max_test_acc"),
    ]


def parameter_effects(
    runs: DataFrame,
    params: DataFrame,
    metrics: DataFrame,
    param_names: Sequence[str] = PARAMS,
) -> DataFrame:
    """Aggregate test accuracy by parameter name and value, both per experiment and across all experiments."""
    param_cols = ["param_name", "param_value"]
    scope = when(grouping("experiment_id") == 1, "all").otherwise("experiment")
    effects = (
        params.filter(col("param_name").isin(*param_names))
        .join(get_scored_runs(runs, metrics), "run_id")
        .groupingSets(
            [["experiment_id", *param_cols], param_cols], "experiment_id", *param_cols
        )
        .agg(*_accuracy_aggregates(), scope.alias("scope"))
    )
    return effects.select("scope", *effects.columns[:-1]).fillna("", ["experiment_id"])


def repeated_configurations(
    runs: DataFrame,
    params: DataFrame,
    metrics: DataFrame,
    param_names: Sequence[str] = PARAMS,
) -> DataFrame:
    """Summarize test accuracy for configurations repeated within an experiment, to show run-to-run variation."""
    return (
        get_scored_runs(runs, metrics)
        .join(settings_by_run(params, param_names).dropna(), "run_id")
        .groupBy("experiment_id", *param_names)
        .agg(
            *_accuracy_aggregates(),
            best_run_agg(col("run_id"), col("test_acc")).alias("best_run_id"),
        )
        .filter(col("n_runs") > 1)
    )
