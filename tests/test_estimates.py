"""Test that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from pixelyard.operators.evaluation import compute_sampled_accuracy
from pixelyard.queries import evaluation, serving, tracking
from pixelyard.queries.evaluation_sql import CONFUSION_MATRIX
from pixelyard.schemas import SINGLE_MODEL
from pixelyard.sources.inputs import read_tables
from pixelyard.sources.registry import load_model
from tests.support import assert_rows, run_sql


@pytest.fixture(params=["larger_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def pair_with_sql_rows(result_df, folder, sql):
    """Pair each result row with the matching SQL row's non-key values, using the first two columns as the join key."""
    exact_by_key = {row[:2]: row[2:] for row in run_sql(folder, sql)[1]}
    rows = result_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(exact_by_key)
    return [(row, *exact_by_key[row[:2]]) for row in rows]


def assert_quantiles(estimates, probabilities, values, relative_error):
    for estimate, probability in zip(estimates, probabilities, strict=True):
        if not values:
            assert estimate is None
        else:
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - probability * len(values))
                <= relative_error * len(values) + 1
                for rank in ranks
            )


def test_metric_quantiles(spark, folder):
    sql = """SELECT experiment_id, metric_name, list_sort(list(metric_value)) FROM run_metrics JOIN runs USING (run_id)
             WHERE isfinite(metric_value) AND lifecycle_stage = 'active' GROUP BY ALL"""
    for row, values in pair_with_sql_rows(
        tracking.metric_quantiles_approx(spark, folder), folder, sql
    ):
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert_quantiles(row[-3:], (0.1, 0.5, 0.9), values, 0.01)


def test_reply_latency(spark, folder):
    sql = """SELECT model_name, date_trunc('week', sent_at)::DATE, count(*), list_sort(list(wait) FILTER (wait >= 0))
             FROM (SELECT *, (SELECT (epoch_us(min(replied_at)) - epoch_us(sent_at)) / 1e3 FROM score_replies r
                              WHERE r.request_id = q.request_id AND replied_at >= sent_at) AS wait
                   FROM (SELECT DISTINCT request_id, model_name, sent_at FROM score_requests) q) GROUP BY ALL"""
    for row, n_requests, latencies in pair_with_sql_rows(
        serving.reply_latency_approx(spark, folder), folder, sql
    ):
        assert (row.n_requests, row.n_answered) == (n_requests, len(latencies or []))
        assert_quantiles(row[-3:], (0.5, 0.95, 0.99), latencies, 0.002)


def test_request_traffic(spark, folder):
    sql = """SELECT model_name, period, count(*), count(DISTINCT request_id), count(DISTINCT caller_id),
                    count(DISTINCT payload)
             FROM (SELECT *, unnest([strftime(sent_at, '%Y-%m'), 'all']) AS period FROM score_requests) GROUP BY ALL"""
    for row, n_rows, *distinct_counts in pair_with_sql_rows(
        serving.request_traffic_approx(spark, folder), folder, sql
    ):
        assert row.n_rows == n_rows
        assert list(row[-3:]) == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_sampled_accuracy(spark, folder):
    sql = f"""SELECT label, sum(n_images), sum(if(label = predicted_label, share_of_label, 0))
              FROM ({CONFUSION_MATRIX}) WHERE label IN ('Cat', 'Dog') GROUP BY label"""
    for row, accuracy in pair_with_sql_rows(
        evaluation.sampled_accuracy(spark, folder), folder, sql
    ):
        assert row.n_sampled == min(row.n_images, 1000)
        assert row.accuracy == pytest.approx(
            accuracy, abs=0.07 if row.n_sampled < row.n_images else 1e-12
        )


def test_sampling_is_independent_of_partitioning(spark, tables):
    images_df, *registry_dfs = read_tables(
        spark, tables, "image_arrays", "model_versions", "model_artifacts"
    )
    model = load_model(*registry_dfs, SINGLE_MODEL).model
    assert_rows(
        compute_sampled_accuracy(images_df.repartition(3), model, 50),
        compute_sampled_accuracy(images_df, model, 50).collect(),
    )
