"""Tests for run logging, best-run selection and model registration, including idempotency and atomicity."""

from unittest import mock

import pytest
from pyspark.sql.functions import col

from pixelyard.operators.comparison import experiment_runs
from pixelyard.operators.ranking import best_run, successive_halving
from pixelyard.plans import release
from pixelyard.queries import tracking, tracking_sql
from pixelyard.schemas import EPOCH_METRICS, PARAMS, TABLE_SCHEMAS
from pixelyard.sources.inputs import read_table, read_tables
from pixelyard.sources.table import Table
from pixelyard.sources.tracking import RECORD_TABLES, TrackingStore
from pixelyard.sources.workspace import Workspace
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows,
    at,
    create_table_df,
    stopping_before_commit,
)


def result(
    run_id, exp_name="pets", test_acc=0.5, curve=(0.9, 0.1), params=PARAMS, start=0
):
    history = {name: list(curve) for name in EPOCH_METRICS.values()}
    return (
        run_id,
        exp_name,
        at(start),
        history,
        test_acc,
        [(name, "x") for name in params],
        f"runs/{run_id}",
    )


def results(spark, *rows):
    return create_table_df(spark, "training_results", rows)


def sizes(store):
    return [
        df.count()
        for df in (store.experiments(), store.runs(), store.params(), store.metrics())
    ]


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path))


def test_log_runs_records_failure_and_skip_reasons(spark, workspace):
    store = workspace.tracking
    incomplete_rows = [
        result("c", params=PARAMS[1:]),
        result("d", curve=[0.1, None]),
        result("e", test_acc=None),
    ]
    release.log_runs(
        results(
            spark, result("a", start=5), result("b", exp_name=""), *incomplete_rows
        ),
        store,
    )
    assert sizes(store) == [1, 4, 8, 9]
    finished_df = store.runs().filter(col("status") == "FINISHED")
    assert_rows(
        finished_df.select("run_id", "start_time", "model_uri"),
        [("a", at(5), "runs/a")],
    )
    assert_rows(
        store.problems(),
        [
            ("b", "skipped", "no_experiment_name"),
            ("c", "failed", "missing_params"),
            ("d", "failed", "incomplete_history"),
            ("e", "failed", "no_test_acc"),
        ],
    )


def test_log_runs_is_atomic_and_idempotent(spark, workspace):
    store = workspace.tracking
    batch_df = results(spark, result("a"), result("a"), result("b", "Pets"))
    with stopping_before_commit("tracking"):
        release.log_runs(batch_df, store)
    assert sizes(store) == [0, 0, 0, 0]
    for _ in range(2):
        release.log_runs(batch_df, store)
    store.compact()
    assert sizes(store) == [2, 2, 16, 18]


def test_log_runs_appends_test_accuracy_without_reading_stored_params_or_metrics(
    spark, workspace, odd_tables
):
    store = workspace.tracking.adopt(odd_tables)
    store.compact()
    with mock.patch.multiple(TrackingStore, params=None, metrics=None):
        release.log_runs(read_table(spark, odd_tables, "training_results"), store)
    logged_df = store.metrics().filter("metric_name = 'test_acc'").drop("logged_at")
    assert_rows(tracking.append_test_metric(spark, odd_tables), logged_df.collect())


def test_merging_commits_preserves_rows(spark, workspace):
    store = workspace.tracking
    for run_id in "abcd":
        release.log_runs(results(spark, result(run_id)), store)
        store.merge_recent()
    assert len(store.commits.live()) == 1 and sizes(store) == [1, 4, 32, 36]


def test_purge_deleted_runs_is_atomic_and_idempotent(spark, workspace, tables):
    store = workspace.tracking.adopt(tables)
    versions_df = read_table(spark, tables, "model_versions")
    initial_counts = sizes(store)
    with stopping_before_commit("tracking"):
        release.purge_deleted_runs(store, versions_df)
    assert sizes(store) == initial_counts
    n_purged = (
        release.purge_deleted_runs(store, versions_df)
        .filter("action = 'purged'")
        .count()
    )
    assert 0 < n_purged == initial_counts[1] - store.runs().count()
    commits = store.commits.finished()
    assert (
        release.purge_deleted_runs(store, versions_df)
        .filter("action = 'purged'")
        .isEmpty()
    )
    assert store.commits.finished() == commits


def test_ensure_experiments_preserves_ids_on_rerun(spark, tmp_path):
    experiments = Table(spark, str(tmp_path), TABLE_SCHEMAS["experiments"])
    batch_df = results(
        spark, result("a"), result("b"), result("c", "pets "), result("d", None)
    )
    release.ensure_experiments(batch_df, experiments)
    initial_rows = experiments.read().collect()
    release.ensure_experiments(batch_df, experiments)
    assert len(initial_rows) == 2
    assert_rows(experiments.read(), initial_rows)


def test_register_results_is_atomic_and_idempotent(spark, workspace):
    registry = workspace.registry
    second_batch_df = results(
        spark, result("a"), result("b", start=9), result("c", start=1)
    )
    release.register_results(results(spark, result("a")), registry)
    with stopping_before_commit("model_versions"):
        release.register_results(second_batch_df, registry)
    assert registry.versions.read().count() == 1
    for _ in range(2):
        release.register_results(second_batch_df, registry)
    assert_rows(
        registry.versions.read().select("version", "run_id"),
        [(1, "a"), (2, "c"), (3, "b")],
    )


def test_release_resumes_without_rerunning_completed_stages(spark, tmp_path):
    nan_result = result("c", "lost", curve=[NAN])
    batch_df = results(
        spark, result("a", curve=[0.1, 0.3]), result("b", curve=[0.9, 0.2]), nan_result
    )

    def run_release(job_id):
        return release.release_best_models(
            batch_df, str(tmp_path), job_id, "prod", "val_loss", ascending=True
        )

    prod_workspace = Workspace(spark, str(tmp_path), "prod")
    with stopping_before_commit("model_versions"):
        run_release("monday")
    assert_rows(run_release("monday"), [("pets-model", 1, "b", "runs/b")])
    assert len(prod_workspace.tracking.commits.finished()) == 1
    assert_rows(run_release("tuesday"), [("pets-model", 1, "b", "runs/b")])
    assert (
        prod_workspace.tracking.runs().count() == 3
        and Workspace(spark, str(tmp_path)).tracking.runs().isEmpty()
    )
    with pytest.raises(ValueError, match="environment"):
        release.release_best_models(batch_df, str(tmp_path), "monday", "staging")


def test_filters_experiments_by_name(spark, odd_tables):
    experiments_df, runs_df, params_df, metrics_df = read_tables(
        spark, odd_tables, *RECORD_TABLES
    )
    best_runs_df = best_run(
        experiments_df,
        runs_df,
        metrics_df,
        "val_acc",
        ["hot", "empty", "never heard of"],
    )
    expected_sql = f"FROM ({tracking_sql.BEST_RUNS}) WHERE exp_name = 'hot' AND metric_name = 'val_acc'"
    assert_matches_sql(best_runs_df, odd_tables, expected_sql)
    assert best_run(experiments_df, runs_df, metrics_df, exp_names=[]).isEmpty()
    comparison_df = experiment_runs(
        experiments_df, runs_df, params_df, metrics_df, ["Hot"]
    )
    assert_matches_sql(
        comparison_df,
        odd_tables,
        f"FROM ({tracking_sql.RUN_COMPARISON}) WHERE exp_name = 'Hot'",
    )


def test_successive_halving_handles_experiment_spanning_multiple_tasks(
    spark, odd_tables, as_if_large
):
    outcomes_df = successive_halving(
        *read_tables(spark, odd_tables, "runs", "run_metrics"), runs_per_task=4
    )
    assert_matches_sql(outcomes_df, odd_tables, tracking_sql.HALVING_OUTCOMES)
