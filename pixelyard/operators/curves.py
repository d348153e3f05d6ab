"""Learning curve analysis based on per-epoch metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from pixelyard.functions.numbers import finite_or_null, is_finite
from pixelyard.operators.metrics import filter_active_runs, pivot_metrics_by_step
from pixelyard.operators.ordered import OrderedGroups, position, running_min
from pixelyard.operators.partitioning import skew_aware_join
from pixelyard.schemas import EPOCH_METRICS


def best_epoch(metrics: DataFrame) -> DataFrame:
    """Compare each run's best and final validation accuracy to detect overfitting that ranking alone would miss."""
    steps = pivot_metrics_by_step(
        metrics, val_acc="val_acc", train_acc="train_acc"
    ).filter(is_finite(col("val_acc")))
    run_summaries = steps.groupBy("run_id").agg(
        F.min(struct((-col("val_acc")).alias("rank"), "step", "val_acc")).alias("best"),
        F.max(struct("step", "val_acc", "train_acc")).alias("last"),
    )
    best, last = col("best"), col("last")
    return run_summaries.select(
        "run_id",
        best["step"].alias("best_step"),
        best["val_acc"].alias("best_val_acc"),
        last["step"].alias("last_step"),
        last["val_acc"].alias("last_val_acc"),
        (best["val_acc"] - last["val_acc"]).alias("val_drop"),
        (finite_or_null(last["train_acc"]) - last["val_acc"]).alias("train_gap"),
    )


def early_stopping_epochs(metrics: DataFrame, patience: int = 3) -> DataFrame:
    """Find each run's early stopping step, after ``patience`` consecutive validation losses without improvement."""
    losses = pivot_metrics_by_step(metrics, loss="val_loss")
    numbered = OrderedGroups.by_range(losses, ["run_id"], ["step"]).scan(nth=position())
    # The first occurrence of the running minimum loss marks the most recent improvement.
    candidate = when(is_finite(col("loss")), struct("loss", "nth", "step"))
    with_running_best = numbered.scan(best=running_min(candidate)).rows

    should_stop = col("nth") - coalesce("best.nth", lit(0)) == patience
    run_summaries = with_running_best.groupBy("run_id").agg(
        F.min(when(should_stop, struct("nth", "step", "best"))).alias("stop"),
        F.min("best").alias("overall"),
        count("*").alias("n_steps"),
    )
    best = when(col("stop").isNull(), col("overall")).otherwise(col("stop.best"))
    return run_summaries.select(
        "run_id",
        col("stop.step").alias("stop_step"),
        best["step"].alias("best_step"),
        best["loss"].alias("best_val_loss"),
        "n_steps",
        coalesce(col("n_steps") - col("stop.nth"), lit(0)).alias("n_after_stop"),
    )


def _active_run_experiments(runs: DataFrame) -> DataFrame:
    return filter_active_runs(runs).select("run_id", "experiment_id")


def learning_curves(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute the mean, min and max of each epoch metric per step across an experiment's active runs."""
    steps = pivot_metrics_by_step(metrics, **{name: name for name in EPOCH_METRICS})

    def summarize_metric(metric: str) -> Column:
        value = finite_or_null(col(metric))
        return struct(
            lit(metric).alias("metric_name"),
            "step",
            count(value).alias("n_runs"),
            avg(value).alias("mean_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    # Keep each step's four metrics in a single row through both shuffles.
    return (
        skew_aware_join(
            steps, _active_run_experiments(runs), ["run_id"], keys_like=metrics
        )
        .groupBy("experiment_id", "step")
        .agg(array(*map(summarize_metric, EPOCH_METRICS)).alias("summaries"))
        .select("experiment_id", inline("summaries"))
        .filter(col("n_runs") > 0)
    )


def metric_quantiles(
    runs: DataFrame, metrics: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Summarize the distribution of finite values logged by active runs, per experiment and metric.

    Quantiles are approximated with mergeable sketches, with a relative rank error of at most ``1 / accuracy``.
    """
    value = col("metric_value")
    finite_metrics = metrics.filter(is_finite(value)).select(
        "run_id", "metric_name", "metric_value"
    )
    quantiles = percentile_approx(value, [0.1, 0.5, 0.9], accuracy)
    return (
        skew_aware_join(finite_metrics, _active_run_experiments(runs), ["run_id"])
        .groupBy("experiment_id", "metric_name")
        .agg(
            count("*").alias("n_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))),
        )
    )
