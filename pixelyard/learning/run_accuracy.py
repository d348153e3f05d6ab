"""Ridge regression that predicts a run's final test accuracy from its hyperparameters and early-epoch metrics."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    greatest,
    least,
    lit,
    md5,
    percentile_approx,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from pixelyard.functions.numbers import finite_or_null
from pixelyard.operators.metrics import filter_active_runs
from pixelyard.schemas import EPOCH_METRICS, PARAMS
from pixelyard.session import checkpoint

EARLY_EPOCHS = 3
SETTINGS = (*PARAMS, "lr", "framework")
# Every hyperparameter value, however rare, is hashed to two buckets, so two values are unlikely to collide in both.
NUM_HASHED_FEATURES = 1024
RIDGE_PENALTY = 1e-4
# A run is held out if the MD5 hash of its ID starts with one of these digits.
HELD_OUT_DIGITS = ("0", "1", "2")

_EARLY_METRICS = {
    f"{name}_{step}": (name, step)
    for name in EPOCH_METRICS
    for step in range(1, EARLY_EPOCHS + 1)
}


def build_run_features(
    runs: DataFrame, params: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return each active run's finite ``test_acc``, one column per early metric and one token per hyperparameter."""
    name, step = F.col("metric_name"), F.col("step")

    def get_latest(condition: Column) -> Column:
        return finite_or_null(
            F.max(when(condition, struct("step", "logged_at", "metric_value")))[
                "metric_value"
            ]
        )

    early_aggs = (
        get_latest((name == metric) & (step == i)).alias(col)
        for col, (metric, i) in _EARLY_METRICS.items()
    )
    run_metrics = (
        metrics.filter((name == "test_acc") | step.between(1, EARLY_EPOCHS))
        .groupBy("run_id")
        .agg(get_latest(name == "test_acc").alias("test_acc"), *early_aggs)
    )
    token = concat_ws("=", "param_name", xxhash64("param_value"))
    hyperparams = params.filter(F.col("param_name").isin(*SETTINGS))
    return (
        filter_active_runs(runs)
        .select("run_id")
        .join(run_metrics, "run_id", "left")
        .join(
            hyperparams.groupBy("run_id").agg(collect_list(token).alias("tokens")),
            "run_id",
            "left",
        )
        .withColumn("tokens", coalesce("tokens", array()))
    )


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _encode(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the ``features`` vector, using statistics from the training rows only.

    Outliers are clipped so that a diverged run cannot skew the fit. Missing metrics are imputed with the median.
    """
    stats_df = train_df.agg(
        *(
            percentile_approx(column, [0.005, 0.5, 0.995], 1000)
            for column in _EARLY_METRICS
        )
    )
    cleaned_cols = {}
    for column, quantiles in zip(_EARLY_METRICS, stats_df.first()):
        if quantiles is not None:
            low, median, high = quantiles
            cleaned_cols[column] = _clip(coalesce(column, lit(median)), low, high)

    doubled_tokens = concat(
        "tokens", transform("tokens", lambda token: concat(token, lit("'")))
    )
    hashing_tf = HashingTF(
        numFeatures=NUM_HASHED_FEATURES, inputCol="tokens", outputCol="settings"
    )
    assembler = VectorAssembler(
        inputCols=[*cleaned_cols, "settings"], outputCol="features"
    )
    return assembler.transform(
        hashing_tf.transform(df.withColumns({**cleaned_cols, "tokens": doubled_tokens}))
    )


def predict_run_accuracy(
    runs: DataFrame, params: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Fit on active runs that have a ``test_acc`` and are not held out, then predict it for the other active runs."""
    features_df = checkpoint(build_run_features(runs, params, metrics))
    is_training = F.col("test_acc").isNotNull() & ~substring(md5("run_id"), 1, 1).isin(
        *HELD_OUT_DIGITS
    )
    if features_df.filter(is_training).isEmpty():
        predictions_df = features_df.withColumn("prediction", lit(0.5))
    else:
        encoded_df = _encode(features_df, features_df.filter(is_training))
        train_df = encoded_df.filter(is_training).withColumn(
            "label", _clip(F.col("test_acc"), 0.0, 1.0)
        )
        predictions_df = (
            LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
            .fit(train_df)
            .transform(encoded_df)
        )
    prediction = _clip(F.col("prediction"), 0.0, 1.0).alias("predicted_test_acc")
    return predictions_df.filter(~is_training).select("run_id", "test_acc", prediction)
