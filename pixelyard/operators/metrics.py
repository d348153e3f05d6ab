"""Queries over the metric log, in which a step may be logged more than once.

Rows are deduplicated by run, metric and step, keeping the most recently logged one. Ties go to the larger value,
with NaN largest. A run's *latest* value for a metric is the deduplicated value at its highest step. Both use
``max`` over a struct, so they are partially aggregated before the shuffle and high-volume runs cause no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, expr, shiftright, struct, when

from pixelyard.functions.numbers import is_finite

ACTIVE = "active"


def is_active() -> Column:
    """Return whether a run has not been deleted. Failed and in-progress runs also count as active."""
    return col("lifecycle_stage") == ACTIVE


def filter_active_runs(runs: DataFrame) -> DataFrame:
    """Keep runs that have not been deleted."""
    return runs.filter(is_active())


def _pivot_latest_values(
    metrics: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    columns: dict[str, str],
) -> DataFrame:
    metric_name = col("metric_name")
    record = struct(*order_cols, "metric_value")
    values = [
        F.max(when(metric_name == metric, record))["metric_value"].alias(column)
        for column, metric in columns.items()
    ]
    return (
        metrics.filter(metric_name.isin(*columns.values()))
        .groupBy(*group_cols)
        .agg(*values)
    )


def pivot_metrics_by_step(metrics: DataFrame, **columns: str) -> DataFrame:
    """Pivot to one row per ``run_id`` and ``step``, with the last logged value for each ``column=metric``."""
    return _pivot_latest_values(metrics, ["run_id", "step"], ["logged_at"], columns)


def pivot_latest_metrics(metrics: DataFrame, **columns: str) -> DataFrame:
    """Pivot to one row per ``run_id``, with the latest value for each ``column=metric``."""
    return _pivot_latest_values(metrics, ["run_id"], ["step", "logged_at"], columns)


def aggregate_step_buckets(metrics: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the distinct step count ``n_steps`` and any ``aggregates`` per run, metric and 64-step bucket.

    Each bucket's steps are encoded as a 64-bit bitmap, so counting shuffles one row per bucket instead of per step.
    """
    step_bitmap = bit_or(expr("shiftleft(1L, int(step & 63))"))
    buckets = metrics.groupBy("run_id", "metric_name", shiftright("step", 6))
    return buckets.agg(bit_count(step_bitmap).alias("n_steps"), *aggregates)


def get_latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest record for each run and metric, with the number of distinct steps in ``n_steps``."""
    return (
        aggregate_step_buckets(
            metrics, F.max(struct("step", "logged_at", "metric_value")).alias("latest")
        )
        .groupBy("run_id", "metric_name")
        .agg(F.max("latest").alias("latest"), F.sum("n_steps").alias("n_steps"))
        .select(
            "run_id",
            "metric_name",
            "latest.step",
            "latest.metric_value",
            "latest.logged_at",
            "n_steps",
        )
    )


def get_scored_runs(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the active runs whose latest test accuracy is finite, with that value in ``test_acc``."""
    scores = pivot_latest_metrics(metrics, test_acc="test_acc").filter(
        is_finite(col("test_acc"))
    )
    return filter_active_runs(runs).join(scores, "run_id")
