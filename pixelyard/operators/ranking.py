"""Rank and select the runs of an experiment.

Runs are ranked by the latest value of a metric, not the best value ever logged. NaN and null values rank
last in either direction. Ties are broken by the later start time, then by the smaller ``run_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from pixelyard.functions.numbers import is_finite, nan_to_null
from pixelyard.functions.times import seconds_between
from pixelyard.operators.metrics import (
    filter_active_runs,
    pivot_latest_metrics,
    get_scored_runs,
    pivot_metrics_by_step,
)
from pixelyard.operators.ordered import (
    OrderedGroups,
    top_n_per_group,
    group_size,
    position,
    running_max,
)
from pixelyard.operators.run_records import FINISHED
from pixelyard.session import checkpoint

# An experiment with at most this many remaining candidates is ranked in a single task.
RUNS_PER_TASK = 16_384


def run_sort_keys(value: Column, ascending: bool = False) -> list[Column]:
    """Return ascending sort keys that put the best run first. NaN in ``value`` must already be replaced by null."""
    negated_start_time = lit("1970-01-01").cast("timestamp_ntz") - col("start_time")
    return [
        value.isNull(),
        value if ascending else -value,
        negated_start_time,
        col("run_id"),
    ]


def best_run_agg(fields: Column, value: Column, ascending: bool = False) -> Column:
    """Return an aggregate expression that selects ``fields`` from the best run in each group."""
    return F.min(struct(*run_sort_keys(value, ascending), fields.alias("fields")))[
        "fields"
    ]


def best_run(
    experiments: DataFrame,
    runs: DataFrame,
    metrics: DataFrame,
    metric: str | Sequence[str] = "test_acc",
    exp_names: Sequence[str] | None = None,
    ascending: bool = False,
) -> DataFrame:
    """Return the best active run per experiment and metric, optionally filtered to ``exp_names``.

    Unknown experiments and those with no active runs are omitted. Set ``ascending`` for loss metrics.
    """
    if exp_names is not None:
        experiments = experiments.filter(col("exp_name").isin(list(exp_names)))
        # Safe to broadcast: names are unique, so there is at most one row per requested name.
        runs = runs.join(
            broadcast(experiments.select("experiment_id")), "experiment_id", "left_semi"
        )
    metric_columns = {
        f"value_{i}": name
        for i, name in enumerate([metric] if isinstance(metric, str) else metric)
    }

    def best_run_for_metric(column: str, metric_name: str) -> Column:
        value = nan_to_null(col(column))
        fields = struct(
            lit(metric_name).alias("metric_name"),
            "run_id",
            value.alias("metric_value"),
            "model_uri",
        )
        return best_run_agg(fields, value, ascending)

    run_metrics = filter_active_runs(runs).join(
        pivot_latest_metrics(metrics, **metric_columns), "run_id", "left"
    )
    best_runs = run_metrics.groupBy("experiment_id").agg(
        array(*(best_run_for_metric(*item) for item in metric_columns.items())).alias(
            "best"
        )
    )
    return experiments.join(best_runs, "experiment_id").select(
        "experiment_id", "exp_name", inline("best")
    )


def build_run_leaderboard(
    experiments: DataFrame,
    runs: DataFrame,
    metrics: DataFrame,
    metric: str,
    places: int = 5,
    ascending: bool = False,
) -> DataFrame:
    """Return the top active runs per experiment by a metric, with their rank in ``place``."""
    latest_metrics = pivot_latest_metrics(metrics, value=metric).select(
        "run_id", nan_to_null(col("value")).alias("metric_value")
    )
    run_metrics = (
        filter_active_runs(runs)
        .select("run_id", "experiment_id", "start_time")
        .join(latest_metrics, "run_id", "left")
    )
    top_runs = top_n_per_group(
        run_metrics,
        ["experiment_id"],
        run_sort_keys(col("metric_value"), ascending),
        places,
    )
    return experiments.join(top_runs, "experiment_id").select(
        "experiment_id", "exp_name", "place", "run_id", "metric_value"
    )


def build_best_run_timeline(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each run that improved its experiment's best test accuracy, with the gain and validity interval."""
    accuracy = col("test_acc")
    ended_runs = get_scored_runs(runs.filter(col("end_time").isNotNull()), metrics)
    ended_runs = ended_runs.select(
        "experiment_id", "run_id", "test_acc", col("end_time").alias("held_from")
    )
    by_end_time = OrderedGroups.by_range(
        ended_runs, ["experiment_id"], ["held_from", accuracy.desc(), "run_id"]
    )
    best_runs = by_end_time.scan(previous=running_max(accuracy).before()).rows
    best_runs = best_runs.filter(
        col("previous").isNull() | (accuracy > col("previous"))
    )
    # The best accuracy is strictly increasing, so the self-join matches at most one successor per run.
    successors = best_runs.selectExpr(
        "experiment_id", "previous AS test_acc", "held_from AS held_until"
    )
    return best_runs.join(successors, ["experiment_id", "test_acc"], "left").select(
        "experiment_id",
        "run_id",
        "test_acc",
        "held_from",
        "held_until",
        (accuracy - col("previous")).alias("gain"),
    )


def get_pareto_optimal_runs(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the finished runs on each experiment's Pareto frontier of test accuracy and training time."""
    finished_runs = runs.filter(
        (col("status") == FINISHED) & col("end_time").isNotNull()
    )
    duration = seconds_between(col("start_time"), col("end_time")).cast("double")
    candidates = get_scored_runs(finished_runs, metrics).select(
        "experiment_id", "run_id", "test_acc", duration.alias("train_seconds")
    )
    # Sorted by duration, a run can only be dominated by a preceding row, which avoids pairwise comparisons.
    objectives = struct("test_acc", (-col("train_seconds")).alias("speed"))
    by_duration = OrderedGroups.by_range(
        candidates,
        ["experiment_id"],
        ["train_seconds", col("test_acc").desc(), "run_id"],
    )
    return (
        by_duration.scan(best=running_max(objectives))
        .rows.filter(col("best") == objectives)
        .drop("best")
    )


def successive_halving(
    runs: DataFrame, metrics: DataFrame, runs_per_task: int = RUNS_PER_TASK
) -> DataFrame:
    """Halve each experiment's runs until one remains, ranking round k by validation accuracy as of step 2^(k-1).

    Returns every candidate with its elimination round and its score in that round; both are null for the winner.
    """
    remaining = checkpoint(_get_halving_candidates(runs, metrics))
    max_group_size = (
        remaining.groupBy("experiment_id").count().agg(F.max("count")).first()[0] or 1
    )
    rounds = list(range(1, (max_group_size - 1).bit_length() + 1))

    eliminated_dfs = []
    while max_group_size > runs_per_task:
        round_num = rounds.pop(0)
        scored = remaining.withColumn("score", _halving_score(round_num))
        by_score = OrderedGroups.by_range(
            scored, ["experiment_id"], run_sort_keys(col("score"))
        )
        round_results = checkpoint(
            _mark_eliminated_runs(
                by_score.scan(place=position(), size=group_size()).rows, round_num
            )
        )
        eliminated_dfs.append(round_results.filter(col("dropped_round").isNotNull()))
        remaining = round_results.filter(col("dropped_round").isNull()).drop("size")
        max_group_size = (max_group_size + 1) // 2

    # Each experiment now fits in one task, so the remaining rounds share one shuffle. Eliminated runs sort last.
    experiment_window = Window.partitionBy("experiment_id")
    rank = row_number().over(experiment_window.orderBy(*run_sort_keys(col("score"))))
    remaining = remaining.withColumn("size", count("*").over(experiment_window))
    for round_num in rounds:
        scored = remaining.withColumn(
            "score", when(col("dropped_round").isNull(), _halving_score(round_num))
        )
        remaining = _mark_eliminated_runs(scored.withColumn("place", rank), round_num)

    return reduce(DataFrame.unionByName, eliminated_dfs, remaining).select(
        "experiment_id",
        "run_id",
        "dropped_round",
        "dropped_score",
        col("dropped_round").isNull().alias("is_winner"),
    )


def _get_halving_candidates(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return active runs with a value at step 1. ``rungs`` holds the last value per log2 step bucket (at most 64)."""
    step = col("step")
    accuracies = pivot_metrics_by_step(
        metrics.filter(step >= 1), value="val_acc"
    ).filter(is_finite(col("value")))
    first_round = when(step == 1, 1).otherwise(length(F.bin(step - 1)) + 1)
    rungs = (
        accuracies.groupBy("run_id", first_round.alias("halving"))
        .agg(max_by("value", "step").alias("value"))
        .groupBy("run_id")
        .agg(collect_list(struct("halving", "value")).alias("rungs"))
        .filter(array_contains("rungs.halving", 1))
    )
    elimination_columns = [
        lit(None).cast("int").alias("dropped_round"),
        lit(None).cast("double").alias("dropped_score"),
    ]
    return (
        filter_active_runs(runs)
        .select("experiment_id", "run_id", "start_time", *elimination_columns)
        .join(rungs, "run_id")
    )


def _halving_score(round_num: int) -> Column:
    return array_max(F.filter("rungs", lambda rung: rung["halving"] <= round_num))[
        "value"
    ]


def _mark_eliminated_runs(ranked: DataFrame, round_num: int) -> DataFrame:
    """Mark runs as eliminated if their ``place`` is in the bottom half of the ``size`` remaining candidates."""
    n_promoted = ceil(col("size") / 2)
    is_eliminated = col("place").between(n_promoted + 1, col("size"))
    updates = {
        "dropped_round": when(is_eliminated, round_num).otherwise(col("dropped_round")),
        "dropped_score": when(is_eliminated, col("score")).otherwise(
            col("dropped_score")
        ),
        "size": n_promoted,
    }
    return ranked.withColumns(updates).drop("place", "score")
