"""DuckDB SQL reference implementations of the ``tracking`` queries, written for clarity rather than scale."""

_PARAMS = "('model_type', 'img_size', 'augment', 'optimizer', 'dropout', 'dense_units', 'bath_norm')"
_EPOCH_METRICS = "('train_acc', 'val_acc', 'train_loss', 'val_loss')"

# Shared CTEs for deduplicated and latest metric values, and for the records derived from training results.
WITH_TRACKING = f"""
WITH standing AS (
    SELECT * FROM run_metrics
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_name, step ORDER BY logged_at DESC, metric_value DESC) = 1
), finite AS (
    SELECT * FROM standing WHERE isfinite(metric_value)
), latest AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, metric_name) AS n_steps FROM standing
    QUALIFY step = max(step) OVER (PARTITION BY run_id, metric_name)
), active AS (
    SELECT * FROM runs WHERE lifecycle_stage = 'active'
), tested AS (
    SELECT run_id, metric_value AS test_acc FROM latest WHERE metric_name = 'test_acc' AND isfinite(metric_value)
), scored AS (
    SELECT * FROM active JOIN tested USING (run_id)
), settings AS (
    SELECT run_id, map_from_entries(list((param_name, param_value))) AS setting FROM run_params GROUP BY run_id
), newest AS (
    SELECT * FROM model_versions QUALIFY version = max(version) OVER (PARTITION BY model_name)
), results AS (
    SELECT DISTINCT ON (run_id) * FROM training_results
), listed_params AS (
    SELECT run_id, entry.key AS param_name, entry.value AS param_value
    FROM (SELECT run_id, unnest(map_entries(params)) AS entry FROM results)
    WHERE entry.key IN {_PARAMS} AND entry.value IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY run_id) = 7
), result_params AS (
    SELECT * FROM listed_params UNION SELECT run_id, 'framework', 'pytorch' FROM listed_params
), histories AS (
    SELECT run_id, test_acc, history.* FROM results
    WHERE history.accuracy IS NOT NULL AND history.val_accuracy IS NOT NULL
      AND history.loss IS NOT NULL AND history.val_loss IS NOT NULL
), epochs AS (
    SELECT *, generate_subscripts(accuracy, 1)::BIGINT AS step FROM histories
), result_metrics AS (
    SELECT * FROM (
        SELECT run_id, 'train_acc' AS metric_name, step, accuracy[step] AS metric_value FROM epochs
        UNION ALL SELECT run_id, 'val_acc', step, val_accuracy[step] FROM epochs
        UNION ALL SELECT run_id, 'train_loss', step, loss[step] FROM epochs
        UNION ALL SELECT run_id, 'val_loss', step, val_loss[step] FROM epochs
        UNION ALL SELECT run_id, 'test_acc', 0, test_acc FROM histories
    )
    QUALIFY bool_and(metric_value IS NOT NULL) OVER (PARTITION BY run_id)
), named AS (
    SELECT *, run_id IN (SELECT run_id FROM result_params INTERSECT SELECT run_id FROM result_metrics) AS complete
    FROM results WHERE exp_name <> ''
), waiting AS (
    SELECT * FROM named ANTI JOIN runs USING (run_id)
)"""

RUN_PARAM_RECORDS = f"{WITH_TRACKING} SELECT * FROM result_params"

RUN_METRIC_RECORDS = f"{WITH_TRACKING} SELECT * FROM result_metrics"

ALL_TEST_ACCURACIES = f"""{WITH_TRACKING}
SELECT * EXCLUDE (logged_at) FROM run_metrics WHERE metric_name = 'test_acc'
UNION ALL
SELECT * FROM result_metrics
SEMI JOIN (FROM waiting WHERE complete) USING (run_id) ANTI JOIN run_metrics USING (run_id, metric_name, step)
WHERE metric_name = 'test_acc'
"""

RUNS_AFTER_PURGE = """
WITH actions AS (
    SELECT run_id, CASE WHEN lifecycle_stage <> 'deleted' THEN 'kept'
                        WHEN run_id IN (SELECT run_id FROM model_versions) THEN 'protected'
                        WHEN model_uri IN (SELECT model_uri FROM model_versions) THEN 'protected'
                        ELSE 'purged' END AS action
    FROM runs
), counted AS (
    SELECT run_id, coalesce(action, 'orphan') AS action, coalesce(params, 0) AS params, coalesce(metrics, 0) AS metrics
    FROM actions
    FULL JOIN (SELECT run_id, count(*) AS params FROM run_params GROUP BY run_id) USING (run_id)
    FULL JOIN (SELECT run_id, count(*) AS metrics FROM run_metrics GROUP BY run_id) USING (run_id)
)
SELECT run_id, action, if(action = 'purged', 0, params) AS n_params, if(action = 'purged', 0, metrics) AS n_metrics,
       params - n_params AS n_params_removed, metrics - n_metrics AS n_metrics_removed
FROM counted
"""

EXPERIMENTS_AFTER_RESULTS = f"""{WITH_TRACKING}, counts AS (
    SELECT exp_name, count(*) AS n FROM results GROUP BY exp_name
)
SELECT exp_name, coalesce(e.experiment_id, md5('experiment:' || exp_name)) AS experiment_id,
       e.experiment_id IS NULL AS is_new, coalesce(n, 0) AS n_results
FROM experiments e FULL JOIN counts USING (exp_name) WHERE NOT is_new OR exp_name <> ''
"""

RUNS_AFTER_LOGGING = f"""{WITH_TRACKING}, all_runs AS (
    SELECT run_id, exp_name, status, false AS is_new FROM runs LEFT JOIN experiments USING (experiment_id)
    UNION ALL SELECT run_id, exp_name, if(complete, 'FINISHED', 'FAILED'), true FROM waiting
), all_params AS (
    SELECT run_id, param_name FROM run_params
    UNION SELECT run_id, param_name FROM result_params JOIN waiting USING (run_id) WHERE complete
), all_metrics AS (
    SELECT run_id, metric_name, step FROM run_metrics
    UNION SELECT run_id, metric_name, step FROM result_metrics JOIN waiting USING (run_id) WHERE complete
)
SELECT *, (SELECT count(*) FROM all_params p WHERE p.run_id = r.run_id) AS n_params,
          (SELECT count(*) FROM all_metrics m WHERE m.run_id = r.run_id) AS n_metrics
FROM all_runs r
"""

_REGISTRY_AFTER_CANDIDATES = """, registry AS (
    SELECT model_name, version, run_id, model_uri, false AS is_new FROM model_versions
    UNION ALL
    SELECT model_name,
           (coalesce(n.version, 0) + row_number() OVER (PARTITION BY model_name ORDER BY start_time, c.run_id))::INT,
           c.run_id, c.model_uri, true
    FROM (FROM candidates ANTI JOIN model_versions USING (model_name, run_id)) c LEFT JOIN newest n USING (model_name)
    WHERE c.model_uri IS NOT NULL
)"""

REGISTRY_AFTER_RESULTS = f"""{WITH_TRACKING}, candidates AS (
    SELECT exp_name || '-model' AS model_name, run_id, model_uri, start_time FROM results WHERE exp_name <> ''
){_REGISTRY_AFTER_CANDIDATES}
SELECT * FROM registry
"""

MODELS_AFTER_RELEASE = f"""{WITH_TRACKING}, accuracies AS (
    SELECT run_id, arg_max(metric_value, step) AS accuracy FROM (
        SELECT run_id, metric_name, step, metric_value FROM standing
        UNION ALL
        SELECT run_id, metric_name, step, metric_value
        FROM (FROM result_metrics ANTI JOIN run_metrics USING (run_id, metric_name, step)) JOIN waiting USING (run_id)
        WHERE complete
    ) WHERE metric_name = 'test_acc' GROUP BY run_id
), candidates AS (
    SELECT exp_name || '-model' AS model_name, run_id, model_uri, start_time FROM (
        SELECT run_id, exp_name, start_time, model_uri FROM active JOIN experiments USING (experiment_id)
        UNION ALL SELECT run_id, exp_name, start_time, model_uri FROM waiting
    ) JOIN accuracies USING (run_id)
    WHERE NOT isnan(accuracy)
    QUALIFY row_number() OVER (PARTITION BY exp_name ORDER BY accuracy DESC, start_time DESC, run_id) = 1
){_REGISTRY_AFTER_CANDIDATES}
SELECT * FROM registry QUALIFY version = max(version) OVER (PARTITION BY model_name)
"""

RESOLVED_MODEL_VERSIONS = f"""{WITH_TRACKING}, demand AS (
    SELECT model_name, count(DISTINCT request_id) AS n FROM score_requests GROUP BY model_name
)
SELECT model_name, version, run_id, model_uri,
       CASE WHEN version IS NULL THEN 'unregistered'
            WHEN model_uri IN (SELECT model_uri FROM model_artifacts) THEN 'ready' ELSE 'no_artifact' END AS state,
       coalesce(n, 0) AS n_requests
FROM newest FULL JOIN demand USING (model_name)
"""

ACTIVE_RUNS = (
    "SELECT * EXCLUDE (lifecycle_stage) FROM runs WHERE lifecycle_stage = 'active'"
)

LATEST_METRICS = f"{WITH_TRACKING} SELECT run_id, metric_name, step, metric_value, logged_at, n_steps FROM latest"

BEST_RUNS = f"""{WITH_TRACKING}
SELECT experiment_id, exp_name, metric_name, run_id, metric_value, model_uri
FROM (SELECT *, unnest(['test_acc', 'val_acc']) AS metric_name FROM active)
JOIN experiments USING (experiment_id)
LEFT JOIN (FROM latest WHERE NOT isnan(metric_value)) USING (run_id, metric_name)
QUALIFY row_number() OVER (
    PARTITION BY experiment_id, metric_name ORDER BY metric_value DESC NULLS LAST, start_time DESC, run_id) = 1
"""

VALIDATION_LOSS_LEADERBOARD = f"""{WITH_TRACKING}
SELECT experiment_id, exp_name,
       row_number() OVER (
           PARTITION BY experiment_id ORDER BY metric_value NULLS LAST, start_time DESC, run_id)::INT AS place,
       run_id, metric_value AS val_loss
FROM active JOIN experiments USING (experiment_id)
LEFT JOIN (FROM latest WHERE metric_name = 'val_loss' AND NOT isnan(metric_value)) USING (run_id)
QUALIFY place <= 5
"""

BEST_RUN_TIMELINE = f"""{WITH_TRACKING}, records AS (
    SELECT *, max(test_acc) OVER (PARTITION BY experiment_id ORDER BY end_time, test_acc DESC, run_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
    FROM scored WHERE end_time IS NOT NULL
    QUALIFY previous IS NULL OR test_acc > previous
)
SELECT experiment_id, run_id, test_acc, end_time AS held_from,
       lead(end_time) OVER (PARTITION BY experiment_id ORDER BY end_time) AS held_until, test_acc - previous AS gain
FROM records
"""

PARETO_OPTIMAL_RUNS = f"""{WITH_TRACKING}, timed AS (
    SELECT experiment_id, run_id, test_acc, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS train_seconds
    FROM scored WHERE status = 'FINISHED' AND end_time IS NOT NULL
)
SELECT * FROM timed r WHERE NOT EXISTS (
    FROM timed o
    WHERE o.experiment_id = r.experiment_id AND o.test_acc >= r.test_acc AND o.train_seconds <= r.train_seconds
      AND (o.test_acc > r.test_acc OR o.train_seconds < r.train_seconds)
)
"""

HALVING_OUTCOMES = f"""{WITH_TRACKING.replace("WITH", "WITH RECURSIVE", 1)}, accuracies AS (
    SELECT * FROM finite WHERE metric_name = 'val_acc'
), halvings AS (
    SELECT experiment_id, run_id, start_time, 0 AS k, NULL::DOUBLE AS score, true AS stays, false AS alone
    FROM active SEMI JOIN (FROM accuracies WHERE step = 1) USING (run_id)
    UNION ALL
    SELECT *, row_number() OVER (experiment ORDER BY score DESC, start_time DESC, run_id)
              <= ceil(count(*) OVER experiment / 2), count(*) OVER experiment = 1
    FROM (
        SELECT experiment_id, run_id, start_time, k + 1, arg_max(metric_value, step) AS score
        FROM halvings JOIN accuracies USING (run_id) WHERE stays AND NOT alone AND step <= 2 ** k GROUP BY ALL
    )
    WINDOW experiment AS (PARTITION BY experiment_id)
)
SELECT experiment_id, run_id, if(alone, NULL, k) AS dropped_round, if(alone, NULL, score) AS dropped_score,
       alone AS is_winner
FROM halvings WHERE alone OR NOT stays
"""

_PARAM_COLUMNS = """setting['model_type'] AS model_type, setting['img_size'] AS img_size,
       setting['augment'] AS augment, setting['optimizer'] AS optimizer, setting['dropout'] AS dropout,
       setting['dense_units'] AS dense_units, setting['bath_norm'] AS bath_norm"""

RUN_COMPARISON = f"""{WITH_TRACKING}, measures AS (
    SELECT run_id, map_from_entries(list((metric_name, metric_value))) AS measure FROM latest GROUP BY run_id
)
SELECT run_id, exp_name, status, start_time, setting['framework'] AS framework, {_PARAM_COLUMNS},
       measure['train_acc'] AS train_acc, measure['val_acc'] AS val_acc, measure['train_loss'] AS train_loss,
       measure['val_loss'] AS val_loss, measure['test_acc'] AS test_acc
FROM active JOIN experiments USING (experiment_id) LEFT JOIN settings USING (run_id) LEFT JOIN measures USING (run_id)
"""

EXPERIMENT_SUMMARIES = f"""{WITH_TRACKING}
SELECT experiment_id, exp_name, count(run_id) AS n_runs,
       count(*) FILTER (lifecycle_stage = 'active') AS n_active, count(*) FILTER (status = 'FAILED') AS n_failed,
       coalesce(sum(epoch_us(end_time) - epoch_us(start_time)), 0) / 1e6 AS train_seconds,
       count(test_acc) AS n_scored, max(test_acc) AS best_test_acc, median(test_acc) AS median_test_acc
FROM experiments LEFT JOIN runs USING (experiment_id) LEFT JOIN (SELECT run_id, test_acc FROM scored) USING (run_id)
GROUP BY experiment_id, exp_name
"""

_ACCURACY_STATS = """count(*) AS n_runs, avg(test_acc) AS mean_test_acc,
       min(test_acc) AS min_test_acc, max(test_acc) AS max_test_acc"""

ACCURACY_BY_PARAM = f"""{WITH_TRACKING}, pairs AS (
    SELECT * FROM scored JOIN run_params USING (run_id) WHERE param_name IN {_PARAMS}
)
SELECT 'experiment' AS scope, experiment_id, param_name, param_value, {_ACCURACY_STATS} FROM pairs GROUP BY ALL
UNION ALL SELECT 'all', '', param_name, param_value, {_ACCURACY_STATS} FROM pairs GROUP BY ALL
"""

DUPLICATE_PARAM_SETS = f"""{WITH_TRACKING}
SELECT experiment_id, {_PARAM_COLUMNS}, {_ACCURACY_STATS},
       first(run_id ORDER BY test_acc DESC, start_time DESC, run_id) AS best_run_id
FROM scored JOIN settings USING (run_id)
WHERE run_id IN (SELECT run_id FROM run_params WHERE param_name IN {_PARAMS} GROUP BY run_id HAVING count(*) = 7)
GROUP BY ALL HAVING count(*) > 1
"""

BEST_AND_LAST_EPOCHS = f"""{WITH_TRACKING}, ends AS (
    SELECT run_id, first(step ORDER BY metric_value DESC, step) AS best_step, max(metric_value) AS best_val_acc,
           max(step) AS last_step, arg_max(metric_value, step) AS last_val_acc
    FROM finite WHERE metric_name = 'val_acc' GROUP BY run_id
)
SELECT e.*, best_val_acc - last_val_acc AS val_drop, t.metric_value - last_val_acc AS train_gap
FROM ends e LEFT JOIN finite t ON t.run_id = e.run_id AND t.step = last_step AND t.metric_name = 'train_acc'
"""

EARLY_STOPS = f"""{WITH_TRACKING}, losses AS (
    SELECT run_id, step, metric_value, isfinite(metric_value) AND metric_value < coalesce(
        min(metric_value) FILTER (isfinite(metric_value)) OVER (
            PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        'infinity'::DOUBLE) AS improves
    FROM standing WHERE metric_name = 'val_loss'
), waits AS (
    SELECT *, count(*) FILTER (NOT improves) OVER (PARTITION BY run_id ORDER BY step ROWS 2 PRECEDING) AS waited
    FROM losses
), stops AS (
    SELECT *, min(step) FILTER (waited = 3) OVER (PARTITION BY run_id) AS stop_step FROM waits
)
SELECT run_id, stop_step,
       max(step) FILTER (improves AND (stop_step IS NULL OR step < stop_step)) AS best_step,
       min(metric_value) FILTER (improves AND (stop_step IS NULL OR step < stop_step)) AS best_val_loss,
       count(*) AS n_steps, count(*) FILTER (step > stop_step) AS n_after_stop
FROM stops GROUP BY run_id, stop_step
"""

MEAN_LEARNING_CURVES = f"""{WITH_TRACKING}
SELECT experiment_id, metric_name, step, count(*) AS n_runs,
       avg(metric_value) AS mean_value, min(metric_value) AS min_value, max(metric_value) AS max_value
FROM finite JOIN active USING (run_id) WHERE metric_name IN {_EPOCH_METRICS} GROUP BY ALL
"""

STORE_INTEGRITY_ISSUES = f"""
WITH ended AS (SELECT * FROM runs WHERE status <> 'RUNNING')
SELECT run_id, 'unknown_run' AS problem
FROM (SELECT run_id FROM run_params UNION SELECT run_id FROM run_metrics) ANTI JOIN runs USING (run_id)
UNION SELECT run_id, 'missing_params' FROM ended r WHERE 8 > (
    SELECT count(*) FROM run_params p
    WHERE p.run_id = r.run_id AND (param_name IN {_PARAMS} OR param_name = 'framework'))
UNION SELECT run_id, 'no_test_acc' FROM ended ANTI JOIN (FROM run_metrics WHERE metric_name = 'test_acc') USING (run_id)
UNION SELECT run_id, 'no_model' FROM ended WHERE model_uri IS NULL
UNION SELECT run_id, 'uneven_epochs' FROM run_metrics WHERE metric_name IN {_EPOCH_METRICS}
      GROUP BY run_id, step HAVING count(DISTINCT metric_name) < 4
UNION SELECT run_id, 'conflicting_values' FROM run_metrics
      GROUP BY run_id, metric_name, step HAVING count(DISTINCT metric_value) > 1
UNION SELECT run_id, 'non_finite' FROM run_metrics WHERE NOT isfinite(metric_value)
"""

MODEL_VERDICTS = f"""{WITH_TRACKING}, best AS (
    SELECT experiment_id, run_id AS best_run_id, test_acc AS best_test_acc FROM scored WHERE model_uri IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY test_acc DESC, start_time DESC, run_id) = 1
), traced AS (
    SELECT run_id, experiment_id, lifecycle_stage, test_acc FROM runs LEFT JOIN tested USING (run_id)
)
SELECT model_name, version, run_id, test_acc, best_run_id, best_test_acc,
       CASE WHEN experiment_id IS NULL THEN 'untraced' WHEN lifecycle_stage <> 'active' THEN 'deleted'
            WHEN test_acc IS NULL THEN 'unscored' WHEN best_test_acc > test_acc THEN 'stale'
            ELSE 'current' END AS verdict
FROM newest LEFT JOIN traced USING (run_id) LEFT JOIN best USING (experiment_id)
"""
