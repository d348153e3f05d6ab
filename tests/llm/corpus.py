"""Small synthetic corpora for tests."""

import random

from pyspark.sql.functions import lit

from pixelyard.session import create_local_dataframe

# Null, empty and blank texts, a duplicate row, a duplicate ID, a null ID, and UTF-8 characters of one to four bytes.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n "),
    (9004, "Twice the same row"),
    (9004, "Twice the same row"),
    (9005, "one id"),
    (9005, "with two texts"),
    (None, "a row without an id"),
    (-9006, "Éa İ ß 日本語 😀\x00 \x0b end"),
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block cleaned fingerprint guess host kept key line node others result row score segment shard size spans term"
).split()


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame from the rows, adding columns whose names collide with those the operators create."""
    return create_local_dataframe(spark, rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("other"))
    )


def generate_random_words(n_words, seed, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)]


def generate_text(n_words, seed, alphabet="abcdefghijklmnopqrstuvwxyz"):
    return " ".join(generate_random_words(n_words, seed, alphabet))


def apply_random_edits(items, n_edits, rng, alphabet):
    """Return the items as a new list with random insertions, deletions and substitutions applied."""
    items = list(items)
    for _ in range(n_edits):
        pos = rng.randint(0, len(items))
        n_deleted, n_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[pos : pos + n_deleted] = rng.choices(alphabet, k=n_inserted)
    return items


def get_executed_plans(spark, after_id=0):
    """Return the physical plans of SQL executions after ``after_id`` (none if it is 0) and the latest execution ID."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    last_id = store.executionsList().last().executionId()
    execution_ids = range(after_id + 1, last_id + 1) if after_id else ()
    return [
        store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in execution_ids
    ], last_id


def assert_native_execution(spark, job):
    """Run a job, assert that its query plans contain no Python execution or cross joins, and return its result."""
    spark.range(1).collect()
    spark.range(1).collect()
    _, baseline_id = get_executed_plans(spark)
    result = job()
    plans, _ = get_executed_plans(spark, baseline_id)
    forbidden_operators = (
        "Python",
        "Pandas",
        "Arrow",
        "CartesianProduct",
        "NestedLoop",
    )
    assert plans and not [
        operator
        for plan in plans
        for operator in forbidden_operators
        if operator in plan
    ]
    return result
