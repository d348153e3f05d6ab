"""Monitoring reports built from the scoring services' request and reply logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    count_if,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log,
    percentile_approx,
    posexplode_outer,
    spark_partition_id,
    struct,
    transform,
    trunc,
    when,
    xxhash64,
    zip_with,
)

from pixelyard.functions.arrays import array_sum
from pixelyard.functions.inference import channel_histograms
from pixelyard.functions.replies import parse_response_classes
from pixelyard.functions.scores import class_label
from pixelyard.functions.times import millis_between, seconds_between, week_start
from pixelyard.learning.models import ModelError, ServedModel
from pixelyard.operators import scoring
from pixelyard.operators.evaluation import resize_to_model_input
from pixelyard.operators.images import filter_valid_images
from pixelyard.operators.ordered import OrderedGroups, running_sum
from pixelyard.operators.partitioning import skew_aware_join, spread
from pixelyard.operators.requests import deduplicate_requests
from pixelyard.schemas import LABELS

DRIFT_BINS = 8
# HyperLogLog sketches with 2^14 registers have a standard error under 1%.
SKETCH_BITS = 14
SKETCH_MERGE_BUCKETS = 256


def build_caller_error_report(
    requests: DataFrame, versions: DataFrame, artifacts: DataFrame
) -> DataFrame:
    """Report each known caller's request counts by error code and longest streak of invalid requests."""
    error = col("error")
    routed = scoring.route_to_latest(
        requests.filter(col("caller_id").isNotNull()), versions, artifacts
    )
    validated = (
        scoring.validate_requests(routed)
        .select("request_id", "caller_id", "sent_at", "error", "n_images")
        .distinct()
    )
    # Gaps and islands: consecutive invalid requests share the same running count of valid requests.
    ordered = OrderedGroups.by_range(
        validated, ["caller_id"], ["sent_at", "request_id"]
    )
    with_streak_ids = ordered.scan(streak=running_sum(error.isNull().cast("int"))).rows

    error_codes = (scoring.UNKNOWN_MODEL, scoring.BAD_PAYLOAD, scoring.BAD_SHAPE)
    count_aggs = {
        "n_requests": F.count("*"),
        **{f"n_{code}": count_if(error == code) for code in error_codes},
        "n_images": F.sum(coalesce("n_images", lit(0))),
    }
    max_aggs = {
        "longest_bad_streak": F.count(error),
        "last_bad_at": F.max(when(error.isNotNull(), col("sent_at"))),
    }
    return (
        with_streak_ids.groupBy("caller_id", "streak")
        .agg(*(column.alias(name) for name, column in (count_aggs | max_aggs).items()))
        .groupBy("caller_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_aggs),
            *(F.max(name).alias(name) for name in max_aggs),
        )
    )


def _sum_channel_histograms(df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``histograms`` by group and channel into per-bin ``counts`` and the ``sum`` of values."""
    histogram = col("histogram")
    return (
        df.select(
            *group_cols, posexplode_outer("histograms").alias("channel", "histogram")
        )
        .filter(histogram.isNotNull())
        .groupBy(*group_cols, "channel")
        .agg(
            F.count("*").alias("n_pictures"),
            array(*(F.sum(histogram[i]) for i in range(DRIFT_BINS))).alias("counts"),
            F.sum(histogram[DRIFT_BINS]).alias("sum"),
        )
    )


def _population_stability_index(actual: Column, expected: Column) -> Column:
    """Compute the PSI of two histograms, with add-one smoothing to keep it finite when a bin is empty."""

    def to_proportions(bins: Column) -> Column:
        return transform(
            bins, lambda count: (count + 1) / (array_sum(bins) + DRIFT_BINS)
        )

    return array_sum(
        zip_with(
            to_proportions(actual),
            to_proportions(expected),
            lambda p, q: (p - q) * log(p / q),
        )
    )


def compute_input_drift(
    requests: DataFrame, images: DataFrame, served_model: ServedModel
) -> DataFrame:
    """Compute the population stability index of request inputs against the labelled images, per week and channel."""
    input_shape = served_model.model.input
    if input_shape.takes_batches:
        raise ModelError(
            f"Drift is measured on single-picture requests, but {served_model.name} takes batches"
        )
    request_histograms = scoring.validate_requests(
        scoring.route_to_models(requests, [served_model])
    ).select(
        "request_id",
        week_start(col("sent_at")).alias("week_start"),
        channel_histograms(col("values"), input_shape, DRIFT_BINS).alias("histograms"),
    )
    reference = spread(filter_valid_images(images, LABELS))
    reference = reference.select(
        channel_histograms(
            resize_to_model_input(reference, input_shape), input_shape, DRIFT_BINS
        ).alias("histograms")
    )
    # The baseline is safe to broadcast: it has one row for each of the three channels.
    baseline = broadcast(
        _sum_channel_histograms(reference).select(
            "channel", col("counts").alias("baseline")
        )
    )

    weekly_histograms = _sum_channel_histograms(
        deduplicate_requests(request_histograms), "week_start"
    )
    return weekly_histograms.join(baseline, "channel", "left").select(
        "week_start",
        "channel",
        col("n_pictures").alias("n_requests"),
        (col("sum") / array_sum(col("counts"))).alias("mean_value"),
        _population_stability_index(
            col("counts"), coalesce("baseline", lit([0.0] * DRIFT_BINS))
        ).alias("drift"),
    )


def replay_against_replies(
    requests: DataFrame, replies: DataFrame, models: Sequence[ServedModel]
) -> DataFrame:
    """Re-score each request, compare the labels with its latest reply, and count the outcomes per model and day."""
    latest_replies = replies.groupBy("request_id").agg(
        F.max(struct("replied_at", "body")).alias("reply")
    )
    logged_predictions = latest_replies.select(
        "request_id",
        "reply.replied_at",
        parse_response_classes(col("reply.body")).alias("logged"),
    )

    def to_labels(class_ids_col: str) -> Column:
        return transform(class_ids_col, lambda class_id: class_label(class_id))

    outcome = (
        when(col("error").isNotNull(), "bad_request")
        .when(col("replied_at").isNull(), "no_reply")
        .when(~array_size("logged").eqNullSafe(array_size("class_ids")), "bad_reply")
        .when(to_labels("logged") == to_labels("class_ids"), "agree")
        .otherwise("differ")
    )
    return (
        scoring.predict_requests(requests, models)
        .join(logged_predictions, "request_id", "left")
        .groupBy(
            "model_name",
            col("sent_at").cast("date").alias("sent_date"),
            outcome.alias("outcome"),
        )
        .agg(F.count("*").alias("n_requests"))
    )


def match_replies(
    requests: DataFrame, replies: DataFrame, timeout_seconds: float | None = None
) -> DataFrame:
    """Return each distinct request with its earliest reply at or after ``sent_at``, within the timeout if given."""
    distinct_requests = requests.select(
        "request_id", "model_name", "sent_at"
    ).distinct()
    latency_seconds = seconds_between(col("sent_at"), col("replied_at"))
    is_in_window = (
        latency_seconds >= 0
        if timeout_seconds is None
        else latency_seconds.between(0, timeout_seconds)
    )
    matches = skew_aware_join(
        replies.select("request_id", "replied_at"), distinct_requests, ["request_id"]
    ).filter(is_in_window)
    return (
        matches.unionByName(distinct_requests, allowMissingColumns=True)
        .groupBy(*distinct_requests.columns)
        .agg(F.min("replied_at").alias("replied_at"))
        .withColumn("latency_ms", millis_between(col("sent_at"), col("replied_at")))
    )


def estimate_reply_latency(
    requests: DataFrame, replies: DataFrame, accuracy: int = 5000
) -> DataFrame:
    """Estimate p50, p95 and p99 latency per service and week, with a relative rank error of ``1 / accuracy``."""
    quantiles = percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        match_replies(requests, replies)
        .groupBy("model_name", week_start(col("sent_at")).alias("week_start"))
        .agg(
            F.count("*").alias("n_requests"),
            F.count("latency_ms").alias("n_answered"),
            *(
                quantiles[i].alias(name)
                for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
            ),
        )
    )


def estimate_request_traffic(requests: DataFrame) -> DataFrame:
    """Estimate distinct requests, callers and payloads per service, by month and over all time.

    The log is scanned once; the all-time estimates come from merging the monthly HyperLogLog sketches.
    """
    sketch_inputs = {
        "approx_requests": col("request_id"),
        "approx_callers": col("caller_id"),
        # Hash the payload because sketches ignore empty strings, which must still count as a payload.
        "approx_payloads": when(col("payload").isNotNull(), xxhash64("payload")),
    }
    month = trunc(col("sent_at").cast("date"), "month").alias("month")
    # Each map task emits a sketch per service and month; salting prevents a single task from merging them all.
    salted = requests.withColumn("salt", spark_partition_id() % SKETCH_MERGE_BUCKETS)
    monthly_sketches = salted.groupBy("model_name", month, "salt").agg(
        F.count("*").alias("n_rows"),
        *(
            hll_sketch_agg(value, SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_inputs
    )
    return (
        monthly_sketches.withColumn(
            "period", explode(array(date_format("month", "yyyy-MM"), lit("all")))
        )
        .groupBy("model_name", "period")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )
