"""Tests that streaming output is independent of arrival order, batch boundaries, failures and restarts."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pixelyard.learning.models import ModelError
from pixelyard.operators.run_records import build_run_inventory
from pixelyard.queries import streams_sql
from pixelyard.schemas import DEPLOYED_MODELS, SINGLE_MODEL
from pixelyard.sources.inputs import read_table, read_tables, stream_table
from pixelyard.sources.registry import load_models
from pixelyard.sources.tracking import TrackingStore
from pixelyard.streaming import monitoring, prepare, serving, tracking
from tests.brute_force import noise, png
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows,
    at,
    create_table_df,
    read_rows,
    run_sql,
    stopping_before_commit,
    tree,
    write_arrow,
    write_rows,
    write_tree,
)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path)


@pytest.fixture
def replay(spark, odd_tables, root):
    """Replay the tables in three batches, restarting the stream each time. The second fails before its last commit."""

    def run_replay(start_query, last_table, *table_names):
        def process_available():
            start_query(
                *(stream_table(spark, root, name) for name in table_names)
            ).awaitTermination()

        for batch in range(3):
            for name in table_names:
                write_arrow(
                    root, name, pq.read_table(f"{odd_tables}/{name}.parquet")[batch::3]
                )
            if batch == 1:
                with stopping_before_commit(last_table):
                    process_available()
            else:
                process_available()

    return run_replay


@pytest.fixture(scope="module")
def registry(spark, odd_tables):
    return read_tables(spark, odd_tables, "model_versions", "model_artifacts")


@pytest.fixture(scope="module")
def models(registry):
    return load_models(*registry, DEPLOYED_MODELS)


def test_served_predictions_match_sql(spark, odd_tables, root, replay, models):
    replay(
        lambda requests_df: serving.score_stream(requests_df, models, root),
        "predictions",
        "score_requests",
    )
    assert_matches_sql(
        serving.served_predictions_table(spark, root).read(),
        odd_tables,
        streams_sql.SERVED_PREDICTIONS,
    )


def test_hourly_counts_match_sql(spark, odd_tables, root, replay, models):
    start_query = partial(
        monitoring.prediction_windows_stream, models=models, root=root
    )
    replay(start_query, "hourly_counts", "score_requests")
    assert_matches_sql(
        monitoring.hourly_counts(spark, root).read(),
        odd_tables,
        streams_sql.HOURLY_COUNTS,
    )


def test_request_reply_join_matches_sql(spark, odd_tables, root, replay):
    replay(
        lambda *streams: monitoring.match_replies_stream(*streams, root),
        "calls",
        "score_requests",
        "score_replies",
    )
    assert_matches_sql(
        monitoring.matched_replies_table(spark, root).read(),
        odd_tables,
        streams_sql.MATCHED_REPLIES,
    )


def test_stream_compacts_commits_across_many_batches(spark, odd_tables, root):
    for name in ("score_requests", "score_replies"):
        for batch in range(5):
            write_arrow(
                root, name, pq.read_table(f"{odd_tables}/{name}.parquet")[batch::5]
            )
    streams = (
        stream_table(spark, root, name, bytes_per_batch=1)
        for name in ("score_requests", "score_replies")
    )
    monitoring.match_replies_stream(*streams, root).awaitTermination()
    replies_table = monitoring.matched_replies_table(spark, root)
    assert len(replies_table.commits.live()) == 2
    assert_matches_sql(replies_table.read(), odd_tables, streams_sql.MATCHED_REPLIES)


def test_logged_run_totals_match_sql(spark, odd_tables, root, replay):
    store = TrackingStore(spark, f"{root}/store")
    replay(
        lambda results_df: tracking.log_runs_stream(results_df, store, root),
        "store",
        "training_results",
    )
    runs_df = build_run_inventory(
        store.experiments(), store.runs(), store.params(), store.metrics()
    )
    totals_df = runs_df.groupBy("exp_name").agg(
        count("*"), F.sum("n_params"), F.sum("n_metrics")
    )
    _, expected = run_sql(odd_tables, streams_sql.LOGGED_EXPERIMENTS)
    assert_rows(
        totals_df,
        [
            (name, finished + failed, *counts)
            for name, finished, failed, *counts in expected
        ],
    )
    assert store.metrics().count() == sum(row[-1] for row in expected)


def test_best_runs_match_sql(spark, odd_tables, root, replay):
    runs_df = read_table(spark, odd_tables, "runs")
    replay(
        lambda metrics_df: tracking.best_run_stream(metrics_df, runs_df, root),
        "leaders",
        "run_metrics",
    )
    leaders_df = tracking.read_current_leaders(spark, root).withColumnRenamed(
        "metric_value", "val_acc"
    )
    assert_matches_sql(leaders_df, odd_tables, streams_sql.LEADING_RUNS)


def test_best_run_is_demoted_when_its_latest_metric_worsens(spark, root):
    experiment_by_run = {"a": "e1", "b": "e1", "c": "e2"}
    runs_df = create_table_df(
        spark,
        "runs",
        [
            (*run, at(), None, "RUNNING", "active", None)
            for run in experiment_by_run.items()
        ],
    )

    def update_leaders(*metrics):
        write_rows(
            root,
            "run_metrics",
            [(run_id, "val_acc", step, value, at()) for run_id, step, value in metrics],
        )
        tracking.best_run_stream(
            stream_table(spark, root, "run_metrics"), runs_df, root
        ).awaitTermination()
        return tracking.read_current_leaders(spark, root)

    initial_df = update_leaders(("a", 1, 0.9), ("b", 2, 0.5), ("c", 1, 0.7))
    assert_rows(initial_df, [("e1", "a", 1, 0.9, 2), ("e2", "c", 1, 0.7, 1)])
    assert_rows(
        update_leaders(("a", 2, 0.4), ("b", 1, 0.1), ("c", 2, NAN)),
        [("e1", "b", 2, 0.5, 2)],
    )


def test_new_deployment_replaces_running_query(spark, odd_tables, root, registry):
    request_log = pq.read_table(f"{odd_tables}/score_requests.parquet")
    predictions = serving.served_predictions_table(spark, f"{root}/service")

    def deploy(version):
        requests_df = stream_table(spark, root, "score_requests")
        return serving.deploy(
            requests_df,
            *registry,
            SINGLE_MODEL,
            "service",
            root,
            version,
            interval="100 milliseconds",
        )

    write_arrow(root, "score_requests", request_log[:100])
    old_query = deploy(4)
    try:
        old_query.processAllAvailable()
        initial_predictions = predictions.read().collect()
        with pytest.raises(ModelError):
            deploy(3)
        assert old_query.isActive

        new_query = deploy(None)
        assert not old_query.isActive
        write_arrow(root, "score_requests", request_log)
        new_query.processAllAvailable()
    finally:
        for query in spark.streams.active:
            query.stop()

    scored_ids = {row.request_id for row in initial_predictions}
    request_ids = {
        row["request_id"]
        for row in read_rows(root, "score_requests")
        if row["model_name"] == SINGLE_MODEL
    }
    assert_rows(predictions.read().filter("version = 4"), initial_predictions)
    assert_rows(
        predictions.read().filter("version = 7").select("request_id"),
        [(request_id,) for request_id in request_ids - scored_ids],
    )


def test_restarted_preprocessing_handles_only_new_files(spark, tmp_path, root):
    def write_and_preprocess(files):
        write_tree(tmp_path / "dev", files)
        path_template = f"{root}/{{env}}"
        prepare.preprocess_new_files(
            spark, "dev", path_template, path_template, root, bytes_per_batch=200_000
        )

    image = png(noise(2, 2))
    output_dir = tmp_path / "dev/Preprocessed"
    write_and_preprocess({"Cat/a b%+é.jpg": image, "Cat/junk.jpg": b"junk"})
    [first_output] = output_dir.rglob("*.jpg")
    first_output.write_bytes(b"left alone")
    with stopping_before_commit("report"):
        write_and_preprocess({"Dog/1.jpg": image})
    write_and_preprocess(
        {
            "Dog/_b.jpg": image,
            "Dog/.c.jpg": image,
            "Dog/empty.jpg": b"",
            "Dog/3.png": image,
        }
    )
    write_and_preprocess({})
    assert len(prepare.preparation_report_table(spark, root).commits.finished()) == 3

    report_df = prepare.preparation_report_table(spark, root).read()
    expected_names = [
        ".c.jpg",
        "1.jpg",
        "_b.jpg",
        "a b%+é.jpg",
        "empty.jpg",
        "junk.jpg",
    ]
    assert sorted(row.name for row in report_df.collect()) == expected_names
    assert_rows(
        report_df.select("out_path").dropna(),
        [(f"Preprocessed/{path}",) for path in tree(output_dir)],
    )
    assert first_output.read_bytes() == b"left alone"
