"""Data quality checks for the tracking store and model registry, to run before model selection."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from pixelyard.functions.numbers import finite_or_null, is_finite
from pixelyard.operators.metrics import is_active, pivot_latest_metrics
from pixelyard.operators.partitioning import skew_aware_join
from pixelyard.operators.ranking import best_run_agg
from pixelyard.operators.run_records import RUNNING
from pixelyard.operators.versions import get_latest_versions
from pixelyard.schemas import EPOCH_METRICS, PARAMS


def tracking_store_audit(
    runs: DataFrame, params: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return one row per run and problem, covering orphaned records, incomplete runs and inconsistent metrics."""
    required = ["framework", *PARAMS]
    param_counts = params.groupBy("run_id").agg(
        count_if(F.col("param_name").isin(required)).alias("n_required")
    )
    run_details = (
        runs.select("run_id", "status", "model_uri")
        .join(param_counts, "run_id", "full")
        .join(_metric_findings(metrics), "run_id", "full")
    )
    has_ended = F.col("status") != RUNNING
    checks = {
        "unknown_run": F.col("status").isNull(),
        "missing_params": has_ended & (coalesce("n_required", lit(0)) < len(required)),
        "no_test_acc": has_ended & ~coalesce("tested", lit(False)),
        "no_model": has_ended & F.col("model_uri").isNull(),
        "uneven_epochs": F.col("uneven"),
        "conflicting_values": F.col("conflicting"),
        "non_finite": F.col("non_finite"),
    }
    problems = array_compact(
        array(*(when(condition, problem) for problem, condition in checks.items()))
    )
    return run_details.select("run_id", explode(problems).alias("problem"))


def _metric_findings(metrics: DataFrame) -> DataFrame:
    """Compute each run's metric audit flags in a single pass.

    The four epoch metrics of a step are grouped together; every other metric is grouped separately.
    """
    name = F.col("metric_name")
    value = F.col("metric_value")
    is_other = ~name.isin(*EPOCH_METRICS)
    epoch_values = [when(name == metric, value) for metric in EPOCH_METRICS]
    n_logged = sum(F.max(col).isNotNull().cast("int") for col in epoch_values)
    checks = {
        "uneven": n_logged.between(1, len(epoch_values) - 1),
        "conflicting": reduce(
            or_,
            (
                F.min(col) != F.max(col)
                for col in [*epoch_values, when(is_other, value)]
            ),
        ),
        "non_finite": bool_or(~is_finite(value)),
        "tested": bool_or(name == "test_acc"),
    }
    return (
        metrics.groupBy("run_id", "step", when(is_other, name).alias("other_metric"))
        .agg(*(condition.alias(column) for column, condition in checks.items()))
        .groupBy("run_id")
        .agg(*(bool_or(column).alias(column) for column in checks))
    )


def stale_models(versions: DataFrame, runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join each model's latest version to its source run and report whether it should still be served."""
    accuracy = F.col("test_acc")
    run_scores = runs.join(
        pivot_latest_metrics(metrics, test_acc="test_acc"), "run_id", "left"
    )
    run_scores = run_scores.withColumns(
        {"test_acc": finite_or_null(accuracy), "active": is_active()}
    )

    candidate = struct(
        F.col("run_id").alias("best_run_id"), accuracy.alias("best_test_acc")
    )
    best_runs = (
        run_scores.filter(
            F.col("active") & F.col("model_uri").isNotNull() & accuracy.isNotNull()
        )
        .groupBy("experiment_id")
        .agg(best_run_agg(candidate, accuracy).alias("best"))
    )
    latest = get_latest_versions(versions).select("model_name", "version", "run_id")
    source_runs = run_scores.select("run_id", "experiment_id", "active", "test_acc")
    joined = skew_aware_join(
        skew_aware_join(latest, source_runs, ["run_id"], "left"),
        best_runs,
        ["experiment_id"],
        "left",
    )

    verdict = (
        when(F.col("experiment_id").isNull(), "untraced")
        .when(~F.col("active"), "deleted")
        .when(accuracy.isNull(), "unscored")
        .when(F.col("best.best_test_acc") > accuracy, "stale")
        .otherwise("current")
    )
    return joined.select(
        "model_name",
        "version",
        "run_id",
        "test_acc",
        "best.*",
        verdict.alias("verdict"),
    )
