"""Model release jobs: log training runs, select the best runs and register their models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, localtimestamp, when

from pixelyard.operators import run_records
from pixelyard.operators.partitioning import skew_aware_join
from pixelyard.operators.ranking import best_run
from pixelyard.operators.versions import get_latest_versions, model_name_for_experiment
from pixelyard.schemas import ENVIRONMENTS, PARAMS
from pixelyard.session import materialize
from pixelyard.sources.registry import ModelRegistry
from pixelyard.sources.table import Table, key_range_filter
from pixelyard.sources.tracking import TrackingStore
from pixelyard.sources.workspace import Workspace


def ensure_experiments(results_df: DataFrame, experiments_table: Table) -> None:
    """Create any experiments referenced by the results that do not exist yet."""
    experiments_table.append(
        run_records.find_new_experiments(experiments_table.read(), results_df)
    )


def log_runs(
    results_df: DataFrame,
    store: TrackingStore,
    param_names: Sequence[str] = PARAMS,
    framework: str = run_records.DEFAULT_FRAMEWORK,
    tag: str = "",
) -> None:
    """Log training results as runs in a single commit.

    All results are validated before anything is written. Results that have no experiment name or are already
    logged are skipped. Incomplete results are logged as failed runs without parameters or metrics.
    See ``store.problems()`` for the reasons. Existing records are preserved, so reruns add no duplicates.
    """
    experiments_df = store.experiments()
    orphans_df = store.orphans()
    run_id_filter = key_range_filter(results_df.select("run_id"))
    validated_df = materialize(
        _with_logging_outcome(
            run_records.deduplicate_results(results_df),
            store.runs().filter(run_id_filter),
            param_names,
        )
    )
    accepted_df = validated_df.filter(col("outcome") != "skipped")
    complete_df = validated_df.filter(col("outcome") == "logged")

    new_experiments_df = run_records.find_new_experiments(experiments_df, accepted_df)
    params_df = run_records.project_run_params(complete_df, param_names, framework)
    metrics_df = run_records.build_metric_records(complete_df).withColumn(
        "logged_at", localtimestamp()
    )
    problems_df = validated_df.filter(col("problem").isNotNull()).select(
        "run_id", "outcome", "problem"
    )

    def exclude_existing(df: DataFrame, *join_keys: str) -> DataFrame:
        """Drop already stored records. Only orphans can conflict and the store lists them, avoiding a log scan."""
        return (
            df
            if orphans_df is None
            else skew_aware_join(
                df, orphans_df.select(*join_keys).dropna(), join_keys, "left_anti"
            )
        )

    new_records = {
        "experiments": new_experiments_df,
        "runs": run_records.build_run_records(
            accepted_df, experiments_df.unionByName(new_experiments_df)
        ),
        "run_params": exclude_existing(params_df, "run_id", "param_name"),
        "run_metrics": exclude_existing(metrics_df, "run_id", "metric_name", "step"),
        "problems": problems_df.join(
            store.problems().filter(run_id_filter), ["run_id", "problem"], "left_anti"
        ),
    }
    store.append(new_records, tag)


def _with_logging_outcome(
    results_df: DataFrame, runs_df: DataFrame, param_names: Sequence[str]
) -> DataFrame:
    """Add each result's ``outcome`` (skipped, failed or logged) and any skip or failure reason as ``problem``."""
    joined_df = results_df.join(
        runs_df.select("run_id", lit(True).alias("known")), "run_id", "left"
    )
    skip_reason = when(col("known"), "already_logged").when(
        ~run_records.has_experiment_name(), "no_experiment_name"
    )
    problem = col("problem")
    outcome = (
        when(skip_reason.isNotNull(), "skipped")
        .when(problem.isNotNull(), "failed")
        .otherwise("logged")
    )
    validated_df = joined_df.withColumn(
        "problem",
        coalesce(skip_reason, run_records.result_validation_error(param_names)),
    )
    return validated_df.withColumn("outcome", outcome).drop("known")


def purge_deleted_runs(store: TrackingStore, versions_df: DataFrame) -> DataFrame:
    """Purge soft-deleted runs and their records in a single commit, except runs referenced by a model version.

    Returns ``run_id`` and ``action`` (purged, protected or kept) for every run present before the purge. Orphaned
    records are retained. Nothing is written when there is nothing to purge, so the operation is idempotent.
    """
    actions_df = materialize(run_records.plan_purge_actions(store.runs(), versions_df))
    purged_df = actions_df.filter(col("action") == "purged").select("run_id")
    if not purged_df.isEmpty():
        tables = {
            "runs": store.runs(),
            "run_params": store.params(),
            "run_metrics": store.metrics(),
        }
        store.replace(
            {
                name: skew_aware_join(df, purged_df, ["run_id"], "left_anti")
                for name, df in tables.items()
            }
        )
    return actions_df


def _get_registration_candidates(runs_df: DataFrame) -> DataFrame:
    return runs_df.filter(col("model_uri").isNotNull()).withColumn(
        "model_name", model_name_for_experiment(col("exp_name"))
    )


def register_results(
    results_df: DataFrame, registry: ModelRegistry, tag: str = ""
) -> None:
    """Register each result's model, if any, under its experiment's model name."""
    registry.register(
        _get_registration_candidates(
            results_df.filter(run_records.has_experiment_name())
        ),
        tag,
    )


def register_best_runs(
    workspace: Workspace,
    metric: str,
    exp_names: Sequence[str] | None = None,
    ascending: bool = False,
    tag: str = "",
) -> None:
    """Register each experiment's best run. If it lacks a metric value or a model, skip it with no fallback."""
    store = workspace.tracking
    best_runs_df = best_run(
        store.experiments(), store.runs(), store.metrics(), metric, exp_names, ascending
    )
    # There is only one candidate per model name, so start_time is not needed for ordering.
    candidates_df = best_runs_df.filter(col("metric_value").isNotNull()).withColumn(
        "start_time", lit(None).cast("timestamp_ntz")
    )
    workspace.registry.register(
        materialize(_get_registration_candidates(candidates_df)), tag
    )


def release_best_models(
    results_df: DataFrame,
    root: str,
    job_id: str,
    env: str = "dev",
    metric: str = "test_acc",
    ascending: bool = False,
) -> DataFrame:
    """Log the results, register each experiment's best run, and return the latest version of each model.

    Rerunning with the same ``job_id`` skips completed stages.
    """
    if env not in ENVIRONMENTS:
        raise ValueError(f"The environment must be one of {ENVIRONMENTS}, got {env!r}")
    workspace = Workspace(results_df.sparkSession, root, env)
    tag = f"release-{job_id}"
    if not workspace.tracking.commits.has(tag):
        log_runs(results_df, workspace.tracking, tag=tag)
    if not workspace.registry.versions.commits.has(tag):
        register_best_runs(workspace, metric, ascending=ascending, tag=tag)
    return get_latest_versions(workspace.registry.versions.read())
