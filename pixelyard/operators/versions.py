"""Assign and resolve model registry versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    lit,
    localtimestamp,
    struct,
    when,
)

from pixelyard.operators.ordered import OrderedGroups, position, running_max
from pixelyard.operators.partitioning import skew_aware_join, prune_lookup_table
from pixelyard.session import materialize

# Maximum number of versions per model to collect into a single array and search for each request row.
SHORT_HISTORY_THRESHOLD = 256


def model_name_for_experiment(exp_name: Column) -> Column:
    """Return the registered model name for an experiment."""
    return concat(exp_name, lit("-model"))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the highest version of each model, regardless of numbering gaps or registration times."""
    latest = F.max(struct("version", "run_id", "model_uri")).alias("latest")
    return versions.groupBy("model_name").agg(latest).select("model_name", "latest.*")


def assign_next_versions(
    versions: DataFrame, candidates: DataFrame, known_by: str = "run_id"
) -> DataFrame:
    """Build registry rows for the candidates (``model_name``, ``run_id``, ``model_uri``, ``start_time``).

    Candidates already registered with the same model name and ``known_by`` key (run ID or model URI) are skipped.
    The rest are numbered after the model's highest version, ordered by start time.
    """
    new_candidates = candidates.select(
        "model_name", "run_id", "model_uri", "start_time"
    ).distinct()
    registered_keys = versions.select("model_name", known_by).distinct()
    new_candidates = new_candidates.join(
        registered_keys, ["model_name", known_by], "left_anti"
    )
    by_start_time = OrderedGroups.by_range(
        new_candidates, ["model_name"], ["start_time", known_by]
    )
    max_versions = versions.groupBy("model_name").agg(F.max("version").alias("highest"))
    ranked = by_start_time.scan(nth=position()).rows
    return skew_aware_join(
        ranked, max_versions, ["model_name"], "left", keys_like=by_start_time.rows
    ).select(
        "model_name",
        (coalesce("highest", lit(0)) + col("nth")).cast("int").alias("version"),
        "run_id",
        "model_uri",
        localtimestamp().alias("registered_at"),
    )


def resolve_model_version(
    versions: DataFrame, artifacts: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each registered or requested model with its latest version, serving state and request count."""
    saved_uris = artifacts.select("model_uri", lit(True).alias("saved"))
    resolved = skew_aware_join(
        get_latest_versions(versions), saved_uris, ["model_uri"], "left"
    )
    request_counts = requests.groupBy("model_name").agg(
        count_distinct("request_id").alias("n_requests")
    )
    state = (
        when(col("version").isNull(), "unregistered")
        .when(col("saved"), "ready")
        .otherwise("no_artifact")
    )
    return (
        resolved.join(request_counts, "model_name", "full")
        .select(
            "model_name",
            "version",
            "run_id",
            "model_uri",
            state.alias("state"),
            "n_requests",
        )
        .fillna(0, ["n_requests"])
    )


def with_latest_version(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the latest ``version`` and ``model_uri`` of each request's model, or nulls if it is unregistered."""
    latest_versions = prune_lookup_table(
        get_latest_versions(versions).drop("run_id"), requests, "model_name"
    )
    return skew_aware_join(requests, latest_versions, ["model_name"], "left")


def with_as_of_version(
    requests: DataFrame,
    versions: DataFrame,
    short_history: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Add the highest ``version`` registered as of each request's ``sent_at``, along with its ``model_uri``."""
    requested_versions = materialize(
        skew_aware_join(
            versions,
            requests.select("model_name").distinct(),
            ["model_name"],
            "left_semi",
        )
    )
    version_info = struct("version", "model_uri", "registered_at")

    if (
        requested_versions.groupBy("model_name")
        .count()
        .filter(col("count") > short_history)
        .isEmpty()
    ):
        histories = requested_versions.groupBy("model_name").agg(
            collect_list(version_info).alias("history")
        )
        eligible_versions = F.filter(
            "history", lambda entry: entry["registered_at"] <= col("sent_at")
        )
        versioned_requests = skew_aware_join(
            requests, histories, ["model_name"], "left"
        ).withColumn("current", array_max(eligible_versions))
    else:
        # Union registrations and requests into one timeline, then forward-fill the highest version.
        request_times = requests.select("model_name", "sent_at").distinct()
        registrations = requested_versions.select(
            "model_name",
            col("registered_at").alias("sent_at"),
            version_info.alias("release"),
        )
        events = request_times.unionByName(registrations, allowMissingColumns=True)
        timeline = OrderedGroups.by_range(
            events, ["model_name"], ["sent_at", col("release").asc_nulls_last()]
        )
        as_of_versions = timeline.scan(current=running_max(col("release"))).rows.filter(
            col("release").isNull()
        )
        versioned_requests = skew_aware_join(
            requests, as_of_versions.drop("release"), ["model_name", "sent_at"]
        )
    return versioned_requests.select(
        *requests.columns, "current.version", "current.model_uri"
    )
