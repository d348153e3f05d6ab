"""DuckDB reference SQL for the ``images`` queries that do not require an image decoder."""

_WITH_IMAGE_FILES = """
WITH labelled AS (
    SELECT part[3] AS env, part[5] AS label, part[6] AS name, path, modified_at, content
    FROM (SELECT *, string_split(path, '/') AS part FROM image_files)
    WHERE len(part) = 6 AND part[1] = 'dbfs:' AND part[2] = 'mnt' AND part[4] = 'images' AND NOT list_contains(part, '')
), accepted AS (
    SELECT *, md5('7:' || label || '/' || name) AS hash FROM labelled WHERE contains(name, 'jpg')
), ranked AS (
    SELECT *, row_number() OVER (stratum ORDER BY hash, name) AS split_rank, count(*) OVER stratum AS n,
           CASE WHEN split_rank <= (n + 4) // 5 THEN 'Test' WHEN split_rank <= (n + 4) // 5 * 2 THEN 'Validation'
                ELSE 'Train' END AS split
    FROM (SELECT *, 'now' AS state FROM accepted
          UNION ALL SELECT *, 'earlier' FROM accepted WHERE modified_at < TIMESTAMP '2025-03-01')
    WINDOW stratum AS (PARTITION BY state, env, label)
), assigned AS (
    SELECT * FROM ranked WHERE state = 'now'
)"""

_PATH_COLUMNS = """concat_ws('/', '/dbfs/mnt', env, 'images', label, name) AS source_path,
       concat_ws('/', '/dbfs/mnt', env, 'images/Preprocessed', split, label, name) AS target_path"""

MANIFEST = f"""{_WITH_IMAGE_FILES}
SELECT env, label, name, octet_length(content) AS size_bytes, modified_at, contains(name, 'jpg') AS accepted,
       replace(path, 'dbfs:', '/dbfs') AS mount_path
FROM labelled
"""

ACCEPTED_FILES = f"{_WITH_IMAGE_FILES} SELECT env, label, name, path FROM accepted"

MOUNTED_PATHS = (
    "SELECT path, replace(path, 'dbfs:', '/dbfs') AS mount_path FROM image_files"
)

INCREMENTAL_PATHS = f"""{_WITH_IMAGE_FILES}
SELECT env, label, name, CASE WHEN u < 0.2 THEN 'Test' WHEN u < 0.4 THEN 'Validation' ELSE 'Train' END AS split,
       {_PATH_COLUMNS}
FROM (SELECT *, ('0x' || hash[:8])::BIGINT / 2 ** 32 AS u FROM accepted)
"""

DISJOINT_SPLITS = f"{_WITH_IMAGE_FILES} SELECT env, label, name, split_rank, split, {_PATH_COLUMNS} FROM assigned"

OVERLAPPING_SPLITS = f"""{_WITH_IMAGE_FILES}, settings AS (
    SELECT unnest([20, 40]) AS test_percent, env, label, name, split_rank, n FROM assigned
)
SELECT * EXCLUDE (split_rank, n), count(*) OVER (PARTITION BY test_percent, env, label, name) > 1 AS leaked FROM (
    SELECT *, 'Test' AS split FROM settings WHERE split_rank <= (n * test_percent + 99) // 100
    UNION ALL SELECT *, 'Validation' FROM settings WHERE split_rank <= (n + 4) // 5
    UNION ALL SELECT *, 'Train' FROM settings WHERE split_rank > (n + 4) // 5
)
"""

SPLIT_SIZES = f"""{_WITH_IMAGE_FILES}
SELECT env, label, count(*) AS n_total, count(*) FILTER (split = 'Train') AS n_train,
       count(*) FILTER (split = 'Validation') AS n_validation, count(*) FILTER (split = 'Test') AS n_test
FROM assigned GROUP BY env, label
"""

SPLIT_CHANGES = f"""{_WITH_IMAGE_FILES}
SELECT env, label, name, old.split AS old_split, assigned.split,
       CASE WHEN old.split IS NULL THEN 'added' WHEN old.split <> assigned.split THEN 'moved' ELSE 'kept' END AS action
FROM assigned LEFT JOIN (FROM ranked WHERE state = 'earlier') old USING (env, label, name)
"""

PROD_AFTER_MERGE = f"""{_WITH_IMAGE_FILES}, pairs AS (
    SELECT label, name,
           CASE WHEN prod.path IS NULL THEN 'inserted' WHEN dev.path IS NULL THEN 'prod_only'
                WHEN dev.content = prod.content THEN 'same' WHEN dev.modified_at > prod.modified_at THEN 'updated'
                ELSE 'conflict' END AS action,
           if(action IN ('inserted', 'updated'), 'dev', 'prod') AS env
    FROM (FROM labelled WHERE env = 'dev') dev FULL JOIN (FROM labelled WHERE env = 'prod') prod USING (label, name)
)
SELECT label, name, action, md5(content) AS content_md5, octet_length(content) AS size_bytes, modified_at
FROM pairs JOIN labelled USING (env, label, name)
"""
