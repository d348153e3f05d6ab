"""Check every query that can be expressed in SQL against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pixelyard.queries import (
    evaluation,
    evaluation_sql,
    images,
    images_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
    tracking,
    tracking_sql,
)
from tests.support import LARGE_DATA_CONF, assert_matches_sql

SQL_BY_QUERY = {
    images.scan_image_files: images_sql.MANIFEST,
    images.filter_image_names: images_sql.ACCEPTED_FILES,
    images.to_mount_path: images_sql.MOUNTED_PATHS,
    images.image_paths: images_sql.INCREMENTAL_PATHS,
    images.stratified_split: images_sql.DISJOINT_SPLITS,
    images.overlapping_split: images_sql.OVERLAPPING_SPLITS,
    images.split_counts: images_sql.SPLIT_SIZES,
    images.refresh_split_assignments: images_sql.SPLIT_CHANGES,
    images.sync_environments: images_sql.PROD_AFTER_MERGE,
    tracking.project_run_params: tracking_sql.RUN_PARAM_RECORDS,
    tracking.explode_epoch_metrics: tracking_sql.RUN_METRIC_RECORDS,
    tracking.append_test_metric: tracking_sql.ALL_TEST_ACCURACIES,
    tracking.ensure_experiments: tracking_sql.EXPERIMENTS_AFTER_RESULTS,
    tracking.log_runs: tracking_sql.RUNS_AFTER_LOGGING,
    tracking.purge_deleted_runs: tracking_sql.RUNS_AFTER_PURGE,
    tracking.register_model_versions: tracking_sql.REGISTRY_AFTER_RESULTS,
    tracking.release_best_models: tracking_sql.MODELS_AFTER_RELEASE,
    tracking.resolve_model_version: tracking_sql.RESOLVED_MODEL_VERSIONS,
    tracking.filter_active_runs: tracking_sql.ACTIVE_RUNS,
    tracking.latest_metrics: tracking_sql.LATEST_METRICS,
    tracking.best_run: tracking_sql.BEST_RUNS,
    tracking.run_leaderboard: tracking_sql.VALIDATION_LOSS_LEADERBOARD,
    tracking.best_run_timeline: tracking_sql.BEST_RUN_TIMELINE,
    tracking.pareto_runs: tracking_sql.PARETO_OPTIMAL_RUNS,
    tracking.successive_halving: tracking_sql.HALVING_OUTCOMES,
    tracking.experiment_runs: tracking_sql.RUN_COMPARISON,
    tracking.experiment_summary: tracking_sql.EXPERIMENT_SUMMARIES,
    tracking.parameter_effects: tracking_sql.ACCURACY_BY_PARAM,
    tracking.repeated_configurations: tracking_sql.DUPLICATE_PARAM_SETS,
    tracking.best_epoch: tracking_sql.BEST_AND_LAST_EPOCHS,
    tracking.early_stopping_epochs: tracking_sql.EARLY_STOPS,
    tracking.learning_curves: tracking_sql.MEAN_LEARNING_CURVES,
    tracking.tracking_store_audit: tracking_sql.STORE_INTEGRITY_ISSUES,
    tracking.stale_models: tracking_sql.MODEL_VERDICTS,
    serving.encode_request: serving_sql.SINGLE_REQUEST_BODIES,
    serving.encode_batch_requests: serving_sql.BATCH_REQUEST_BODIES,
    serving.decode_request: serving_sql.REQUEST_DESCRIPTIONS,
    serving.to_chw_tensor: serving_sql.TENSOR_CHECKSUMS,
    serving.decode_response: serving_sql.REPLY_LABELS,
    serving.class_label: serving_sql.REPLY_CLASS_COUNTS,
    serving.flag_bad_requests: serving_sql.BAD_REQUESTS,
    serving.score_images: serving_sql.SINGLE_PREDICTIONS,
    serving.score_batches: serving_sql.BATCH_PREDICTIONS,
    serving.score_routed_models: serving_sql.ROUTED_PREDICTIONS,
    serving.score_as_of_version: serving_sql.AS_OF_PREDICTIONS,
    serving.rescore_after_release: serving_sql.PREDICTION_CHANGES,
    serving.predict_labels: serving_sql.CALLER_LABELS,
    serving.caller_error_report: serving_sql.CALLER_ERRORS,
    serving.input_drift: serving_sql.WEEKLY_DRIFT,
    serving.replay_against_replies: serving_sql.REPLAY_OUTCOMES,
    evaluation.argmax_class: evaluation_sql.PREDICTED_CLASSES,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.worst_predictions: evaluation_sql.WORST_PREDICTIONS,
    evaluation.evaluate_model_versions: evaluation_sql.ACCURACY_BY_VERSION,
    streams.log_runs_stream: streams_sql.LOGGED_EXPERIMENTS,
    streams.best_run_stream: streams_sql.LEADING_RUNS,
    streams.score_stream: streams_sql.SERVED_PREDICTIONS,
    streams.prediction_windows_stream: streams_sql.HOURLY_COUNTS,
    streams.match_replies_stream: streams_sql.MATCHED_REPLIES,
}


@pytest.fixture(scope="module", params=["generated", "odd_and_planned_as_if_large"])
def comparisons(request, spark, tables, odd_tables):
    """Yield a comparison future per selected query. Queries on small tables mostly wait, so run them concurrently."""
    session, data_dir = spark.newSession(), tables
    if request.param != "generated":
        data_dir = odd_tables
        for key, value in LARGE_DATA_CONF.items():
            session.conf.set(key, value)

    def compare_with_sql(query):
        assert_matches_sql(query(session, data_dir), data_dir, SQL_BY_QUERY[query])

    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(compare_with_sql, query)
            for query in SQL_BY_QUERY
            if query in selected_queries
        }


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
