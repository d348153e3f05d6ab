"""Log training runs and track each experiment's best run from streams of results and metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from pixelyard.functions.numbers import nan_to_null
from pixelyard.operators.metrics import filter_active_runs
from pixelyard.operators.ranking import best_run_agg
from pixelyard.plans.release import log_runs
from pixelyard.session import StagingArea
from pixelyard.sources.table import UPSERT, Commit, Table
from pixelyard.sources.tracking import TrackingStore
from pixelyard.streaming.triggers import for_each_batch, start

_RUN_METRIC_SCHEMA = (
    "experiment_id string, run_id string, start_time timestamp_ntz, "
    "latest struct<step bigint, logged_at timestamp_ntz, metric_value double>"
)
_RUN_KEY = ["experiment_id", "run_id"]


def log_runs_stream(
    results: DataFrame, store: TrackingStore, root: str, interval: str | None = None
) -> StreamingQuery:
    """Log each batch of results in one commit. Runs are deduplicated against the store, however late they arrive."""
    return start(
        for_each_batch(results, lambda batch_df: log_runs(batch_df, store), store),
        root,
        interval,
    )


def _leaderboard_tables(spark: SparkSession, root: str) -> tuple[Table, Table]:
    """Return the tables of latest metric per run and best run per experiment, kept consistent by shared commits."""
    return (
        Table(spark, f"{root}/leaders", _RUN_METRIC_SCHEMA, _RUN_KEY, part="runs"),
        Table(
            spark,
            f"{root}/leaders",
            f"{_RUN_METRIC_SCHEMA}, n_runs bigint",
            ["experiment_id"],
            part="experiments",
        ),
    )


def _metric_value(struct_column: str = "latest") -> Column:
    return nan_to_null(col(struct_column)["metric_value"])


def read_current_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Return each experiment's best run and its count of runs with a metric value, omitting experiments with none."""
    leaders_df = _leaderboard_tables(spark, root)[1].read().filter(col("n_runs") > 0)
    return leaders_df.select(*_RUN_KEY, "latest.step", "latest.metric_value", "n_runs")


def best_run_stream(
    metrics: DataFrame,
    runs: DataFrame,
    root: str,
    metric: str = "val_acc",
    ascending: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the leaderboard returned by ``read_current_leaders``.

    The stream is stateless. Runs updated by a batch are compared with their experiment's stored leader. The
    experiment's other runs are read only when the leader's own metric regresses. Replaying a batch is idempotent.
    """
    spark = metrics.sparkSession
    run_metrics_table, leaders_table = _leaderboard_tables(spark, root)

    def update_leaderboard(batch_df: DataFrame) -> None:
        latest_df = batch_df.groupBy("run_id").agg(
            F.max(struct("step", "logged_at", "metric_value")).alias("latest")
        )
        with StagingArea(spark, "leaders") as staging:
            incoming_df = staging.write(
                latest_df.join(filter_active_runs(runs), "run_id").select(
                    *_RUN_KEY, "start_time", "latest"
                )
            )
            stored_df = run_metrics_table.matching(incoming_df.select(_RUN_KEY)).select(
                *_RUN_KEY, col("latest").alias("stored")
            )
            is_newer = col("stored").isNull() | (col("latest") > col("stored"))
            updates_df = staging.write(
                incoming_df.join(stored_df, _RUN_KEY, "left").filter(is_newer)
            )
            leaders_df = staging.write(
                leaders_table.matching(updates_df.select("experiment_id"))
            )

            is_no_worse = (
                _metric_value() <= _metric_value("stored")
                if ascending
                else _metric_value() >= _metric_value("stored")
            )
            regressed_df = updates_df.join(leaders_df, _RUN_KEY, "left_semi").filter(
                ~is_no_worse.eqNullSafe(True)
            )
            stored_candidates_df = run_metrics_table.matching(
                regressed_df.select("experiment_id")
            ).unionByName(leaders_df.drop("n_runs"))
            candidates_df = updates_df.drop("stored").unionByName(
                stored_candidates_df.join(updates_df, _RUN_KEY, "left_anti")
            )
            best_run = best_run_agg(
                struct("run_id", "start_time", "latest"), _metric_value(), ascending
            ).alias("best")

            count_delta = _metric_value().isNotNull().cast("bigint") - _metric_value(
                "stored"
            ).isNotNull().cast("bigint")
            counts_df = leaders_df.select("experiment_id", "n_runs").union(
                updates_df.select("experiment_id", count_delta)
            )
            counts_df = counts_df.groupBy("experiment_id").agg(
                F.sum("n_runs").alias("n_runs")
            )
            new_leaders_df = (
                candidates_df.groupBy("experiment_id")
                .agg(best_run)
                .join(counts_df, "experiment_id")
            )
            with leaders_table.commits.writing(UPSERT) as commit_folder:
                run_metrics_table.write_into(commit_folder, updates_df)
                leaders_table.write_into(
                    commit_folder,
                    new_leaders_df.select("experiment_id", "best.*", "n_runs"),
                )
        leaders_table.commits.merge_recent(write_compacted)

    def write_compacted(commit_folder: str, commits: Sequence[Commit]) -> None:
        for table in (run_metrics_table, leaders_table):
            table.merge_into(commit_folder, commits)

    return start(
        for_each_batch(
            metrics.filter(col("metric_name") == metric), update_leaderboard
        ),
        root,
        interval,
    )
