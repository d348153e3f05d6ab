"""Image classification and model evaluation against ground-truth labels."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    avg,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    inline,
    lit,
    md5,
    struct,
)

from pixelyard.functions.inference import model_scores
from pixelyard.functions.pictures import ImageFunctions
from pixelyard.functions.scores import argmax_class, class_label
from pixelyard.learning.models import Model, ModelError, ModelInput
from pixelyard.operators.images import filter_valid_images, assign_image_splits
from pixelyard.operators.ordered import (
    OrderedGroups,
    top_n_per_group,
    group_size,
    position,
)
from pixelyard.operators.partitioning import (
    gathered,
    skew_aware_join,
    spread,
    with_column_computed_once,
)
from pixelyard.schemas import LABELS
from pixelyard.session import checkpoint, materialize
from pixelyard.sources.saved_models import SavedModels, load_model_file


def resize_to_model_input(images: DataFrame, input_shape: ModelInput) -> Column:
    """Return the bytes of ``image``, converted to three channels and resized to the model's input shape."""
    if input_shape.channels != 3:
        raise ModelError(
            f"Pictures are scored with three channels, but the model takes {input_shape.channels}"
        )
    return ImageFunctions(images.sparkSession).model_input(
        col("image"), input_shape.height, input_shape.width
    )


def _with_predictions(
    inputs: DataFrame, model_key: Column, load_model: Callable[[str], Model]
) -> DataFrame:
    """Replace ``values`` with the model's ``scores``, ``class_id`` and ``predicted_label``."""
    scored = with_column_computed_once(
        inputs, "scores", model_scores(col("values"), model_key, load_model)[0]
    ).drop("values")
    class_id = argmax_class(col("scores"))
    return scored.withColumns(
        {"class_id": class_id, "predicted_label": class_label(class_id)}
    )


def classify_images(images: DataFrame, model: Model) -> DataFrame:
    """Classify valid images of any size, replacing ``image`` with ``scores``, ``class_id`` and ``predicted_label``."""
    # Drop the image first so that full-size pixels are not buffered while rows wait for the Python UDF.
    inputs = with_column_computed_once(
        images, "values", resize_to_model_input(images, model.input)
    ).drop("image")
    return _with_predictions(inputs, lit(""), lambda _: model)


def _is_correct() -> Column:
    return col("predicted_label") == col("label")


def confusion_matrix(images: DataFrame, model: Model) -> DataFrame:
    """Count images by true and predicted label, including true labels that are unknown to the model.

    On the diagonal, ``share_of_label`` is recall and ``share_of_predicted`` is precision.
    """
    labelled = filter_valid_images(images).filter(col("label").isNotNull())
    predictions = classify_images(spread(labelled), model)
    cells = checkpoint(
        predictions.groupBy("label", "predicted_label").agg(
            F.count("*").alias("n_images")
        )
    )
    # A label has at most one cell per class, but cells per class are unbounded, so class totals avoid a window.
    class_totals = cells.groupBy("predicted_label").agg(
        F.sum("n_images").alias("n_predicted")
    )
    count = col("n_images")
    return skew_aware_join(cells, class_totals, ["predicted_label"]).select(
        "label",
        "predicted_label",
        count,
        (count / F.sum(count).over(Window.partitionBy("label"))).alias(
            "share_of_label"
        ),
        (count / col("n_predicted")).alias("share_of_predicted"),
    )


def get_worst_predictions(
    images: DataFrame, model: Model, top_n: int = 20
) -> DataFrame:
    """Return the misclassified images with the largest score margin per label. These are often mislabelled."""
    scores = col("scores")
    margin = F.abs(scores[0] - array_max(F.slice(scores, 2, array_size(scores))))
    misclassified = classify_images(
        spread(filter_valid_images(images, LABELS)), model
    ).filter(~_is_correct())
    margins = misclassified.select("label", "image_id", margin.alias("margin"))
    worst = top_n_per_group(margins, ["label"], [desc("margin"), "image_id"], top_n)
    return worst.select("label", "place", "image_id", "margin")


def compute_sampled_accuracy(
    images: DataFrame, model: Model, sample_size: int = 1000, seed: int = 7
) -> DataFrame:
    """Compute accuracy per label on a uniform sample of exact size, taking the images with the lowest ID hashes."""
    candidates = checkpoint(
        gathered(filter_valid_images(images, LABELS).select("label", "image_id"))
    )
    hash_ordered = OrderedGroups.by_hash(
        candidates, ["label"], md5(concat_ws(":", lit(seed), "image_id")), "image_id"
    )
    sampled_ids = hash_ordered.scan(nth=position(), n_images=group_size()).rows.filter(
        col("nth") <= sample_size
    )
    sample = skew_aware_join(
        images, materialize(sampled_ids.select("image_id", "n_images")), ["image_id"]
    )
    return (
        classify_images(sample, model)
        .groupBy("label", "n_images")
        .agg(
            F.count("*").alias("n_sampled"),
            avg(_is_correct().cast("int")).alias("accuracy"),
        )
    )


def evaluate_model_versions(
    images: DataFrame,
    versions: DataFrame,
    artifacts: DataFrame,
    model_names: Sequence[str],
) -> DataFrame:
    """Compute the accuracy of every saved version of the given models on each split of the labelled images.

    All versions share one scan. Each image is resized once per input size, and tasks load the models from files.
    """
    selected_versions = versions.filter(
        col("model_name").isin(list(model_names))
    ).select("model_name", "version", "model_uri")
    exported = SavedModels(artifacts).export(selected_versions)
    if invalid := exported.filter(
        col("problem").isNotNull() | (col("channels") != 3)
    ).first():
        raise ModelError(
            invalid.problem
            or f"Pictures have three channels, but {invalid.model_uri} takes {invalid.channels}"
        )
    sizes = exported.groupBy("height", "width").agg(
        collect_list("model_file").alias("files")
    )
    sizes = sizes.agg(collect_list(struct("height", "width", "files"))).scalar()

    values = ImageFunctions(images.sparkSession).model_input(
        col("image"), col("height"), col("width")
    )
    with_sizes = (
        assign_image_splits(images)
        .withColumn("sizes", sizes)
        .select("split", "label", "image", inline("sizes"))
    )
    inputs = with_column_computed_once(with_sizes, "values", values)
    inputs = inputs.select(
        "split", "label", "values", explode("files").alias("model_file")
    )
    counts = (
        _with_predictions(inputs, col("model_file"), load_model_file)
        .groupBy("model_file", "split")
        .agg(F.count("*").alias("n_images"), count_if(_is_correct()).alias("n_correct"))
    )
    accuracy = (col("n_correct") / col("n_images")).alias("accuracy")
    by_version = skew_aware_join(
        selected_versions, counts.join(exported, "model_file"), ["model_uri"]
    )
    return by_version.select("model_name", "version", *counts.columns[1:], accuracy)
