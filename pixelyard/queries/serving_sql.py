"""DuckDB reference SQL for the ``serving`` queries, written for clarity rather than scale.

DuckDB's JSON parser is more lenient than the standard (e.g. it accepts trailing commas), so the tests
check such payloads against Python's parser instead.
"""

from pixelyard.queries.evaluation_sql import IMAGE_AND_MODEL_CTES

# Parse each request to get the nesting depths of its values and, if the array is rectangular, its shape.
_REQUEST_CTES = r"""
requests AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.data') END AS data
    FROM (SELECT DISTINCT * FROM score_requests)
), gaps AS (
    SELECT request_id, unnest(texts) AS gap, generate_subscripts(texts, 1) AS nth
    FROM (SELECT request_id, regexp_split_to_array(data, '[-+.0-9eE]+')[:-2] AS texts FROM requests)
), nesting AS (
    SELECT request_id, list(DISTINCT depth::INT) AS depths FROM (
        SELECT request_id, sum(length(replace(gap, ']', '')) - length(replace(gap, '[', '')))
                           OVER (PARTITION BY request_id ORDER BY nth) AS depth FROM gaps
    ) GROUP BY request_id
), parsed AS (
    SELECT * EXCLUDE (payload, data), regexp_full_match(data, '\[([-+.0-9eE,\[\]]|null)*') AS only_numbers,
           [json_array_length(data), json_array_length(data, '$[0]'), json_array_length(data, '$[0][0]'),
            json_array_length(data, '$[0][0][0]')][:depths[1]]::BIGINT[] AS lengths,
           CASE WHEN regexp_replace(data, '[-+.0-9eE]+', 'x', 'g') = list_reduce(
               list_reverse(lengths)::VARCHAR[],
               lambda item, n: '[' || repeat(item || ',', n::INT - 1) || item || ']', 'x') THEN lengths END AS shape,
           CASE WHEN shape IS NOT NULL THEN regexp_extract_all(data, '[-+.0-9eE]+')::DOUBLE[] END AS numbers
    FROM requests LEFT JOIN nesting USING (request_id)
)"""

# Validate each row of the ``routed`` CTE and score its images.
_SCORING_CTES = """
judged AS (
    SELECT *, framework <> 'keras' AND channels = 1 AS may_be_flat, CASE
        WHEN framework IS NULL THEN 'unknown_model'
        WHEN (only_numbers AND (depths IS NULL OR depths = [if(framework = 'keras', 4, 3)]
                                OR may_be_flat AND depths = [2])) IS NOT TRUE THEN 'bad_payload'
        WHEN (shape[-3:] = [height, width, channels] OR shape = [height, width]) IS NOT TRUE THEN 'bad_shape'
    END AS error
    FROM routed LEFT JOIN (SELECT model_name, version, model_uri, framework, height, width, channels FROM models)
    USING (model_name, version)
), sent_values AS (
    SELECT request_id, version, model_uri, unnest(numbers) AS v,
           (generate_subscripts(numbers, 1) - 1) // (height * width * channels) AS pos,
           (generate_subscripts(numbers, 1) - 1) % (height * width * channels) AS cell
    FROM judged WHERE error IS NULL
), predictions AS (
    SELECT request_id, coalesce(pos, 0)::INT AS pos, model_name, version, sent_at, error, scores,
           (list_position(scores, list_max(scores)) - 1)::INT AS class_id,
           CASE WHEN class_id = 0 THEN 'Cat' WHEN class_id > 0 THEN 'Dog' END AS label
    FROM judged LEFT JOIN (
        SELECT request_id, version, pos, list(score ORDER BY class_id) AS scores FROM (
            SELECT request_id, version, pos, class_id, sum(v * weight) AS score
            FROM sent_values JOIN weights USING (model_uri, cell) GROUP BY ALL
        ) GROUP BY ALL
    ) USING (request_id, version)
)"""

_REPLY_CTES = r"""
replies AS (
    SELECT *, CASE WHEN json_valid(body) THEN json(body) END AS value,
           CASE WHEN regexp_full_match(value, '-?\d+|\[-?\d+(,-?\d+)*\]')
                THEN try_cast(regexp_extract_all(value, '-?\d+') AS INT[]) END AS integers,
           CASE WHEN list_count(integers) = len(integers) THEN integers END AS classes
    FROM (SELECT DISTINCT * FROM score_replies)
), answers AS (
    SELECT request_id, replied_at, (generate_subscripts(coalesce(classes, [NULL]), 1) - 1)::INT AS pos,
           unnest(classes) AS class_id,
           CASE WHEN unnest(classes) = 0 THEN 'Cat' WHEN classes IS NOT NULL THEN 'Dog' END AS label,
           CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$' WHEN classes IS NULL THEN 'bad_body' END AS error
    FROM replies
)"""

_ROUTE_TO_LATEST = """
SELECT r.*, (SELECT max(version) FROM models m WHERE m.model_name = r.model_name) AS version FROM parsed r"""

# Route the single-image service's requests to the previous version (if any) before the latest release, else the latest.
ROUTE_AROUND_LAST_RELEASE = """
SELECT r.*, coalesce((SELECT max(version) FROM models m WHERE m.model_name = r.model_name
                      AND m.version < served.version AND r.sent_at < served.registered_at), served.version) AS version
FROM parsed r JOIN served USING (model_name)"""


def with_predictions(routing_sql: str = _ROUTE_TO_LATEST) -> str:
    """Build a WITH clause ending in a ``predictions`` CTE. ``routing_sql`` must select parsed requests with a version."""
    return f"WITH {IMAGE_AND_MODEL_CTES}, {_REPLY_CTES}, {_REQUEST_CTES}, routed AS ({routing_sql}), {_SCORING_CTES}"


_WITH_IMAGE_JSON = f"""WITH {IMAGE_AND_MODEL_CTES}, texts AS (
    SELECT image_id, list(line ORDER BY y)::VARCHAR AS picture FROM (
        SELECT image_id, y, list(pixel ORDER BY x) AS line FROM (
            SELECT image_id, i // channels // width AS y, i // channels % width AS x, list(v ORDER BY i) AS pixel
            FROM (SELECT image_id, width, channels, unnest(numbers) AS v, generate_subscripts(numbers, 1) - 1 AS i
                  FROM sound)
            GROUP BY ALL
        ) GROUP BY ALL
    ) GROUP BY ALL
)"""

SINGLE_REQUEST_BODIES = f"""{_WITH_IMAGE_JSON}
SELECT image_id, '{{"data": ' || picture || '}}' AS payload FROM image_arrays LEFT JOIN texts USING (image_id)
"""

BATCH_REQUEST_BODIES = f"""{_WITH_IMAGE_JSON}
SELECT min(image_id) AS request_id, height, width, channels, count(*)::INT AS n_images,
       string_agg(image_id, ',' ORDER BY image_id) AS image_ids,
       '{{"data": [' || string_agg(picture, ', ' ORDER BY image_id) || ']}}' AS payload
FROM (SELECT *, (row_number() OVER (PARTITION BY height, width, channels ORDER BY image_id) - 1) // 4 AS batch
      FROM sound JOIN texts USING (image_id))
GROUP BY height, width, channels, batch
"""

REQUEST_DESCRIPTIONS = f"""WITH {_REQUEST_CTES}
SELECT request_id, shape IS NOT NULL AS readable, array_to_string(shape, 'x') AS shape, len(numbers) AS n_values,
       list_min(numbers) AS min_value, list_max(numbers) AS max_value, list_sum(numbers) AS sum_value
FROM requests LEFT JOIN (FROM parsed WHERE len(shape) >= 2) USING (request_id)
"""

TENSOR_CHECKSUMS = f"""WITH {_REQUEST_CTES}
SELECT request_id, concat_ws('x', 1, c, h, w) AS shape, sum(v) AS sum_value,
       sum(v * (i % c * h * w + i // c + 1)) AS weighted_sum
FROM (SELECT request_id, shape[1] AS h, shape[2] AS w, coalesce(shape[3], 1) AS c,
             unnest(numbers)::FLOAT::DOUBLE AS v, generate_subscripts(numbers, 1) - 1 AS i
      FROM parsed WHERE len(shape) IN (2, 3))
GROUP BY ALL
"""

REPLY_LABELS = f"WITH {_REPLY_CTES} SELECT * FROM answers"

REPLY_CLASS_COUNTS = f"""WITH {_REPLY_CTES}
SELECT class_id, label, count(*) AS n_answers FROM answers WHERE class_id IS NOT NULL GROUP BY ALL
"""

BAD_REQUESTS = f"""{with_predictions()}
SELECT request_id, caller_id, model_name, error FROM judged WHERE error IS NOT NULL
"""

SINGLE_PREDICTIONS = f"""{with_predictions()}
SELECT request_id, version, class_id, label, error FROM predictions WHERE model_name = 'torch-catdog-model'
"""

BATCH_PREDICTIONS = f"""{with_predictions()}
SELECT request_id, pos, version, class_id, label, error FROM predictions WHERE model_name = 'tf-catdog-model'
"""

ROUTED_PREDICTIONS = f"""{with_predictions()}
SELECT request_id, pos, model_name, version, class_id, list_max(scores) AS top_score,
       top_score - list_reverse_sort(scores)[2] AS margin, error
FROM predictions
"""

_ROUTE_AS_OF_SENT_AT = """SELECT r.*, (SELECT max(version) FROM models m
    WHERE m.model_name = r.model_name AND m.registered_at <= r.sent_at) AS version FROM parsed r"""

AS_OF_PREDICTIONS = f"""{with_predictions(_ROUTE_AS_OF_SENT_AT)}
SELECT request_id, pos, model_name, version,
       CASE WHEN error = 'unknown_model' THEN 'no_model' WHEN error IS NULL THEN 'scored'
            ELSE 'bad_request' END AS outcome,
       class_id
FROM predictions
"""

_ROUTE_BEFORE_AND_AFTER_RELEASE = f"{ROUTE_AROUND_LAST_RELEASE} UNION SELECT r.*, version FROM parsed r JOIN served USING (model_name)"

PREDICTION_CHANGES = f"""{with_predictions(_ROUTE_BEFORE_AND_AFTER_RELEASE)}
SELECT new.request_id, new.version, new.class_id, old.class_id AS old_class_id,
       CASE WHEN old.class_id IS NULL THEN 'inserted' WHEN old.class_id = new.class_id THEN 'unchanged'
            ELSE 'changed' END AS action
FROM (FROM predictions SEMI JOIN served USING (version)) new
LEFT JOIN predictions old ON old.request_id = new.request_id AND old.version < new.version
WHERE new.error IS NULL
"""

CALLER_LABELS = f"""WITH {IMAGE_AND_MODEL_CTES}, fitting AS (
    SELECT image_id, class_id, predicted_label
    FROM sound JOIN served USING (height, width, channels) JOIN classified USING (image_id, model_uri)
)
SELECT image_id, class_id, predicted_label,
       CASE WHEN height IS NULL THEN 'bad_image' WHEN class_id IS NULL THEN 'bad_shape' END AS error
FROM image_arrays LEFT JOIN sound USING (image_id) LEFT JOIN fitting USING (image_id)
"""

CALLER_ERRORS = f"""{with_predictions()}
SELECT caller_id, count(*) AS n_requests, count(*) FILTER (error = 'unknown_model') AS n_unknown_model,
       count(*) FILTER (error = 'bad_payload') AS n_bad_payload, count(*) FILTER (error = 'bad_shape') AS n_bad_shape,
       sum(if(error IS NULL, len(numbers) // (height * width * channels), 0))::BIGINT AS n_images,
       length(list_max(string_split(string_agg(if(error IS NULL, ' ', 'x'), '' ORDER BY sent_at, request_id), ' ')))
           AS longest_bad_streak,
       max(sent_at) FILTER (error IS NOT NULL) AS last_bad_at
FROM judged WHERE caller_id IS NOT NULL GROUP BY caller_id
"""

WEEKLY_DRIFT = f"""{with_predictions()}, weeks AS (
    SELECT date_trunc('week', sent_at)::DATE AS week_start, (cell % 3)::INT AS channel, count(*) AS n,
           count(DISTINCT request_id) AS n_requests, avg(v) AS mean_value,
           histogram(least(greatest(floor(v / 32), 0), 7)::BIGINT) AS bins
    FROM sent_values JOIN requests USING (request_id) WHERE model_name = 'torch-catdog-model' GROUP BY ALL
), baseline AS (
    SELECT cell % 3 AS channel, count(*) AS base_n, histogram((v // 32)::BIGINT) AS base_bins
    FROM resized JOIN served USING (height, width) JOIN image_arrays USING (image_id)
    WHERE label IN ('Cat', 'Dog') GROUP BY ALL
)
SELECT week_start, channel, n_requests, mean_value, sum((p - q) * ln(p / q)) AS drift FROM (
    SELECT *, (coalesce(bins[bin], 0) + 1) / (n + 8) AS p,
           (coalesce(base_bins[bin], 0) + 1) / (coalesce(base_n, 0) + 8) AS q
    FROM (SELECT *, unnest(range(8)) AS bin FROM weeks LEFT JOIN baseline USING (channel))
) GROUP BY ALL
"""

REPLAY_OUTCOMES = f"""{with_predictions()}, replayed AS (
    SELECT request_id, model_name, sent_at, error, list(class_id = 0 ORDER BY pos) AS cats
    FROM predictions WHERE model_name IN ('torch-catdog-model', 'tf-catdog-model') GROUP BY ALL
), last_replies AS (
    SELECT * FROM replies
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY replied_at DESC, body DESC NULLS LAST) = 1
)
SELECT model_name, sent_at::DATE AS sent_date,
       CASE WHEN error IS NOT NULL THEN 'bad_request' WHEN replied_at IS NULL THEN 'no_reply'
            WHEN len(classes) IS DISTINCT FROM len(cats) THEN 'bad_reply'
            WHEN list_transform(classes, lambda c: c = 0) = cats THEN 'agree' ELSE 'differ' END AS outcome,
       count(*) AS n_requests
FROM replayed LEFT JOIN last_replies USING (request_id) GROUP BY ALL
"""
