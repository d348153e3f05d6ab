"""DuckDB reference SQL for the final output of the ``streams`` queries, computed in batch over the full logs."""

from pixelyard.queries.serving_sql import with_predictions
from pixelyard.queries.tracking_sql import WITH_TRACKING

_DEPLOYED_MODEL_FILTER = "model_name IN ('torch-catdog-model', 'tf-catdog-model')"

LOGGED_EXPERIMENTS = f"""{WITH_TRACKING}
SELECT exp_name, count(*) FILTER (complete) AS n_finished, count(*) FILTER (NOT complete) AS n_failed,
       8 * n_finished AS n_params, sum(if(complete, 4 * len(history.accuracy) + 1, 0))::BIGINT AS n_metrics
FROM named GROUP BY exp_name
"""

LEADING_RUNS = f"""{WITH_TRACKING}
SELECT experiment_id, run_id, step, metric_value AS val_acc, count(*) OVER (PARTITION BY experiment_id) AS n_runs
FROM active JOIN latest USING (run_id) WHERE metric_name = 'val_acc' AND NOT isnan(metric_value)
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY metric_value DESC, start_time DESC, run_id) = 1
"""

SERVED_PREDICTIONS = f"""{with_predictions()}
SELECT request_id, pos, model_name, version, class_id, label, error FROM predictions WHERE {_DEPLOYED_MODEL_FILTER}
"""

HOURLY_COUNTS = f"""{with_predictions()}
SELECT model_name, date_trunc('hour', sent_at) AS window_start, count(DISTINCT request_id) AS n_requests,
       count(error) AS n_errors, count(*) FILTER (label = 'Cat') AS n_cat, count(*) FILTER (label = 'Dog') AS n_dog
FROM predictions WHERE {_DEPLOYED_MODEL_FILTER} GROUP BY ALL
"""

MATCHED_REPLIES = """
SELECT q.request_id, model_name, sent_at, min(r.replied_at) AS replied_at,
       (epoch_us(min(r.replied_at)) - epoch_us(sent_at)) / 1e3 AS latency_ms, count(r.replied_at) = 0 AS timed_out
FROM score_requests q LEFT JOIN score_replies r
  ON r.request_id = q.request_id AND r.replied_at BETWEEN sent_at AND sent_at + INTERVAL 60 SECOND
GROUP BY q.request_id, model_name, sent_at
"""
