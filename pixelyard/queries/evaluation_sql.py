"""Reference DuckDB SQL for the ``evaluation`` queries, with resizing and scoring expressed as weighted sums."""

# Shared CTEs for valid images, saved models, and each image resized and scored for each deployed model.
IMAGE_AND_MODEL_CTES = """
sound AS (
    SELECT image_id, label, height, width, channels,
           list_transform(regexp_extract_all(hex(data), '..'), lambda pair: ('0x' || pair)::INT) AS numbers
    FROM (SELECT image_id, label, image.* FROM image_arrays)
    WHERE height > 0 AND width > 0 AND channels IN (1, 3, 4) AND octet_length(data) = height::HUGEINT * width * channels
), models AS (
    SELECT *, version = max(version) OVER (PARTITION BY model_name) AS is_latest
    FROM model_versions LEFT JOIN (SELECT model_uri, framework, height, width, channels FROM model_artifacts)
    USING (model_uri)
), weights AS (
    SELECT model_uri, class_id, weight,
           if(framework = 'keras', i, i % (height * width) * channels + i // (height * width)) AS cell
    FROM (
        SELECT *, unnest(own)::DOUBLE AS weight, generate_subscripts(own, 1) - 1 AS i
        FROM (SELECT * EXCLUDE (weights), unnest(weights) AS own, generate_subscripts(weights, 1) - 1 AS class_id
              FROM model_artifacts)
    )
), deployed AS (
    SELECT * FROM models WHERE model_name IN ('torch-catdog-model', 'tf-catdog-model') AND framework IS NOT NULL
), pixels AS (
    SELECT *, i // channels // width AS y, i // channels % width AS x,
           unnest(if(channels = 1, [0, 1, 2], [i % channels])) AS channel
    FROM (SELECT * EXCLUDE (numbers, label), unnest(numbers) AS v, generate_subscripts(numbers, 1) - 1 AS i FROM sound)
), resized AS (
    SELECT image_id, h AS height, w AS width, (new_y * w + new_x) * 3 + channel AS cell,
           (2 * sum(v * (least((new_y + 1) * p.height, (y + 1) * h) - greatest(new_y * p.height, y * h))
                      * (least((new_x + 1) * p.width, (x + 1) * w) - greatest(new_x * p.width, x * w)))
            + max(p.height * p.width)) // max(2 * p.height * p.width) AS v
    FROM (
        SELECT *, unnest(generate_series(x * w // width, ((x + 1) * w - 1) // width)) AS new_x FROM (
            SELECT *, unnest(generate_series(y * h // height, ((y + 1) * h - 1) // height)) AS new_y FROM (
                SELECT *, unnest((SELECT list(DISTINCT {h: height, w: width}) FROM deployed), recursive := true)
                FROM pixels WHERE channel < 3))
    ) p GROUP BY 1, 2, 3, 4
), classified AS (
    SELECT image_id, label, model_uri, scores, (list_position(scores, list_max(scores)) - 1)::INT AS class_id,
           if(class_id = 0, 'Cat', 'Dog') AS predicted_label
    FROM (
        SELECT image_id, model_uri, list(score ORDER BY class_id) AS scores FROM (
            SELECT image_id, model_uri, class_id, sum(v * weight) AS score
            FROM resized JOIN (SELECT DISTINCT model_uri, height, width FROM deployed) USING (height, width)
            JOIN weights USING (model_uri, cell) GROUP BY ALL
        ) GROUP BY ALL
    ) JOIN sound USING (image_id)
), served AS (
    SELECT * FROM models WHERE is_latest AND model_name = 'torch-catdog-model'
)"""

PREDICTED_CLASSES = f"""WITH {IMAGE_AND_MODEL_CTES}
SELECT image_id, class_id, list_max(scores) AS top_score, top_score - list_reverse_sort(scores)[2] AS margin
FROM classified JOIN served USING (model_uri)
"""

CONFUSION_MATRIX = f"""WITH {IMAGE_AND_MODEL_CTES}
SELECT label, predicted_label, count(*) AS n_images,
       count(*) / sum(count(*)) OVER (PARTITION BY label) AS share_of_label,
       count(*) / sum(count(*)) OVER (PARTITION BY predicted_label) AS share_of_predicted
FROM classified JOIN served USING (model_uri) WHERE label IS NOT NULL GROUP BY label, predicted_label
"""

WORST_PREDICTIONS = f"""WITH {IMAGE_AND_MODEL_CTES}
SELECT label, row_number() OVER (PARTITION BY label ORDER BY margin DESC, image_id)::INT AS place, image_id, margin
FROM (SELECT *, abs(scores[1] - list_max(scores[2:])) AS margin FROM classified JOIN served USING (model_uri))
WHERE label IN ('Cat', 'Dog') AND label <> predicted_label QUALIFY place <= 20
"""

ACCURACY_BY_VERSION = f"""WITH {IMAGE_AND_MODEL_CTES}, splits AS (
    SELECT image_id, (count(*) OVER (PARTITION BY label) + 4) // 5 AS fifth,
           row_number() OVER (PARTITION BY label ORDER BY md5('7:' || label || '/' || image_id || '.jpg')) AS r,
           CASE WHEN r <= fifth THEN 'Test' WHEN r <= 2 * fifth THEN 'Validation' ELSE 'Train' END AS split
    FROM sound WHERE label IN ('Cat', 'Dog')
)
SELECT model_name, version, split, count(*) AS n_images, count(*) FILTER (label = predicted_label) AS n_correct,
       n_correct / n_images AS accuracy
FROM classified JOIN splits USING (image_id) JOIN deployed USING (model_uri) GROUP BY model_name, version, split
"""
