"""Queries for logging and comparing training runs, and for releasing models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from pixelyard.operators import (
    audit,
    comparison,
    curves,
    metrics,
    ranking,
    run_records,
    versions,
)
from pixelyard.plans import release
from pixelyard.schemas import TABLE_SCHEMAS
from pixelyard.session import new_scratch_folder
from pixelyard.sources.inputs import read_table, read_tables, table_path
from pixelyard.sources.registry import ModelRegistry
from pixelyard.sources.table import Table
from pixelyard.sources.tracking import TrackingStore
from pixelyard.sources.workspace import Workspace


def _flag_new_rows(after_df: DataFrame, before_df: DataFrame, *key: str) -> DataFrame:
    """Add an ``is_new`` column that is true for rows whose key is not in ``before_df``."""
    return after_df.join(
        before_df.select(*key, lit(False).alias("is_new")), list(key), "left"
    ).fillna(True, ["is_new"])


def _read_distinct_results(spark: SparkSession, folder: str) -> DataFrame:
    return run_records.deduplicate_results(
        read_table(spark, folder, "training_results")
    )


def project_run_params(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight parameter records for each training result with no missing parameters."""
    return run_records.project_run_params(_read_distinct_results(spark, folder))


def explode_epoch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each training history into metric records: four per epoch, plus one for test accuracy."""
    return run_records.build_metric_records(_read_distinct_results(spark, folder))


def append_test_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Combine logged test accuracies with those from pending training results."""
    return run_records.append_test_metric(
        *read_tables(spark, folder, "run_metrics", "runs", "training_results")
    )


def ensure_experiments(spark: SparkSession, folder: str) -> DataFrame:
    """Create missing experiments referenced by training results and list all experiments with result counts."""
    results, existing_experiments = read_tables(
        spark, folder, "training_results", "experiments"
    )
    experiments = Table(
        spark, new_scratch_folder(spark, "experiments"), TABLE_SCHEMAS["experiments"]
    )
    experiments.adopt(table_path(folder, "experiments"))
    release.ensure_experiments(results, experiments)

    result_counts = results.groupBy("exp_name").agg(
        count_distinct("run_id").alias("n_results")
    )
    flagged_experiments = _flag_new_rows(
        experiments.read().drop("created_at"), existing_experiments, "exp_name"
    )
    return flagged_experiments.join(result_counts, "exp_name", "left").fillna(
        0, ["n_results"]
    )


def log_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Log training results to the tracking store and list all runs with their parameter and metric counts."""
    results, existing_runs = read_tables(spark, folder, "training_results", "runs")
    store = TrackingStore(spark, new_scratch_folder(spark, "tracking")).adopt(folder)
    release.log_runs(results, store)

    runs = run_records.build_run_inventory(
        store.experiments(), store.runs(), store.params(), store.metrics()
    )
    return _flag_new_rows(runs, existing_runs, "run_id").select(
        "run_id", "exp_name", "status", "is_new", "n_params", "n_metrics"
    )


def purge_deleted_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Purge soft-deleted runs that no model version references, and count retained and removed records per run."""
    store = TrackingStore(spark, new_scratch_folder(spark, "tracking")).adopt(folder)
    counts_before = run_records.count_run_records(store.params(), store.metrics()).toDF(
        "run_id", "had_params", "had_metrics"
    )
    actions = release.purge_deleted_runs(
        store, read_table(spark, folder, "model_versions")
    )
    counts_after = run_records.count_run_records(store.params(), store.metrics())
    runs = (
        actions.join(counts_before, "run_id", "full")
        .join(counts_after, "run_id", "left")
        .fillna(0)
        .fillna("orphan", ["action"])
    )
    removed_counts = {
        f"n_{record_type}_removed": col(f"had_{record_type}") - col(f"n_{record_type}")
        for record_type in ("params", "metrics")
    }
    return runs.withColumns(removed_counts).drop("had_params", "had_metrics")


def register_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Register each training result as the next version of its model and list all registered versions."""
    results, existing_versions = read_tables(
        spark, folder, "training_results", "model_versions"
    )
    registry = ModelRegistry(spark, new_scratch_folder(spark, "registry")).adopt(
        folder, ["model_versions"]
    )
    release.register_results(results, registry)
    return _flag_new_rows(
        registry.versions.read().drop("registered_at"),
        existing_versions,
        "model_name",
        "version",
    )


def release_best_models(
    spark: SparkSession, folder: str, env: str = "dev", metric: str = "test_acc"
) -> DataFrame:
    """Log training results, register each experiment's best run and return the served version of each model."""
    results, existing_versions = read_tables(
        spark, folder, "training_results", "model_versions"
    )
    workspace = Workspace(spark, new_scratch_folder(spark, "release"), env)
    workspace.tracking.adopt(folder)
    workspace.registry.adopt(folder, ["model_versions"])
    served_versions = release.release_best_models(
        results, workspace.root, "1", env, metric
    )
    return _flag_new_rows(served_versions, existing_versions, "model_name", "version")


def resolve_model_version(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each registered or requested model name to its latest version and report whether it is servable."""
    tables = read_tables(
        spark, folder, "model_versions", "model_artifacts", "score_requests"
    )
    return versions.resolve_model_version(*tables)


def filter_active_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-deleted runs, which are eligible for model selection."""
    return metrics.filter_active_runs(read_table(spark, folder, "runs")).drop(
        "lifecycle_stage"
    )


def latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest value per run and metric, which is used to rank runs."""
    return metrics.get_latest_metrics(read_table(spark, folder, "run_metrics"))


def best_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return each experiment's best active run by test accuracy and by validation accuracy."""
    tables = read_tables(spark, folder, "experiments", "runs", "run_metrics")
    return ranking.best_run(*tables, metric=["test_acc", "val_acc"])


def run_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five active runs with the lowest validation loss in each experiment."""
    tables = read_tables(spark, folder, "experiments", "runs", "run_metrics")
    leaderboard = ranking.build_run_leaderboard(
        *tables, metric="val_loss", places=5, ascending=True
    )
    return leaderboard.withColumnRenamed("metric_value", "val_loss")


def best_run_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each experiment's best test accuracy over time, with the run that achieved each new best."""
    return ranking.build_best_run_timeline(
        *read_tables(spark, folder, "runs", "run_metrics")
    )


def pareto_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each experiment's Pareto-optimal runs by accuracy and training time."""
    return ranking.get_pareto_optimal_runs(
        *read_tables(spark, folder, "runs", "run_metrics")
    )


def successive_halving(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate successive halving on early validation accuracy and report which runs would be pruned, and when."""
    return ranking.successive_halving(
        *read_tables(spark, folder, "runs", "run_metrics")
    )


def experiment_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per active run with its experiment, parameters and latest metrics."""
    return comparison.experiment_runs(
        *read_tables(spark, folder, "experiments", "runs", "run_params", "run_metrics")
    )


def experiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each experiment's runs, training time and test accuracy distribution."""
    return comparison.experiment_summary(
        *read_tables(spark, folder, "experiments", "runs", "run_metrics")
    )


def parameter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compare test accuracy across the values of each parameter."""
    return comparison.parameter_effects(
        *read_tables(spark, folder, "runs", "run_params", "run_metrics")
    )


def repeated_configurations(spark: SparkSession, folder: str) -> DataFrame:
    """Find parameter configurations repeated within an experiment and report the variation in their results."""
    return comparison.repeated_configurations(
        *read_tables(spark, folder, "runs", "run_params", "run_metrics")
    )


def best_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each run's best epoch with its final epoch."""
    return curves.best_epoch(read_table(spark, folder, "run_metrics"))


def early_stopping_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the epoch at which each run's validation loss stopped improving and count the epochs after it."""
    return curves.early_stopping_epochs(read_table(spark, folder, "run_metrics"))


def learning_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each experiment's mean learning curves with their min/max range."""
    return curves.learning_curves(*read_tables(spark, folder, "runs", "run_metrics"))


def metric_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of each logged metric per experiment."""
    return curves.metric_quantiles(*read_tables(spark, folder, "runs", "run_metrics"))


def tracking_store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find partially logged, inconsistent and orphaned runs."""
    return audit.tracking_store_audit(
        *read_tables(spark, folder, "runs", "run_params", "run_metrics")
    )


def stale_models(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each model's latest version comes from a deleted run or is outperformed by another run."""
    return audit.stale_models(
        *read_tables(spark, folder, "model_versions", "runs", "run_metrics")
    )
