"""Image decoding and resizing. Invalid rows pass through with an ``error`` instead of failing the job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    least,
    lit,
    md5,
    octet_length,
    struct,
    when,
)

from pixelyard.functions.paths import is_accepted_name
from pixelyard.functions.pictures import ImageFunctions, content_format, is_valid_image
from pixelyard.operators.manifest import FILE_KEY, filter_image_names
from pixelyard.operators.partitioning import gathered, spread, with_column_computed_once
from pixelyard.operators.splits import DEFAULT_SPLIT_RULE, SplitRule, assign_splits
from pixelyard.schemas import LABELS
from pixelyard.session import checkpoint

UNREADABLE = "unreadable"
UNDECODABLE = "undecodable"
BAD_IMAGE = "bad_image"
PREPARED_IMAGE_SIDE = 200


def _with_format_and_error(decoded: DataFrame) -> DataFrame:
    decode_failed = col("image").isNull()
    content = col("content")
    error = when(content.isNull(), UNREADABLE).when(decode_failed, UNDECODABLE)
    return decoded.withColumns(
        {"format": when(~decode_failed, content_format(content)), "error": error}
    )


def decode_images(
    files: DataFrame, size: tuple[int, int] | None = None, upright: bool = False
) -> DataFrame:
    """Add each file's ``format`` and decoded BGR ``image``, resized to ``size`` if given, or an ``error`` on failure.

    ``upright`` applies a JPEG's EXIF orientation. Files whose ``content`` could not be read are marked ``unreadable``.
    """
    image = ImageFunctions(files.sparkSession).decode(col("content"), size, upright)
    return _with_format_and_error(with_column_computed_once(files, "image", image))


def measure_images(files: DataFrame) -> DataFrame:
    """Like ``decode_images``, but ``image`` holds only the dimensions, so there is no limit on pixel count."""
    image = ImageFunctions(files.sparkSession).measure(col("content"))
    return _with_format_and_error(with_column_computed_once(files, "image", image))


def decode_images_sorted(
    files: DataFrame, size: tuple[int, int], sort_cols: Sequence[str]
) -> DataFrame:
    """Like ``decode_images``, for writers that need rows sorted within partitions. Do not filter the result.

    Files are sorted while still compressed. Only projections follow, so Spark preserves the output ordering
    and does not re-sort the raw pixels.
    """
    image = ImageFunctions(files.sparkSession).decode(col("content"), size)
    return _with_format_and_error(
        files.sortWithinPartitions(*sort_cols).withColumn("image", image)
    )


def flag_bad_images(files: DataFrame) -> DataFrame:
    """Return undecodable files with a ``reason``: ``unreadable``, ``empty``, ``not_an_image`` or ``damaged``."""
    content = col("content")
    size = octet_length(content).cast("bigint")
    content_error = (
        when(size == 0, "empty")
        .when(content_format(content).isNull(), "not_an_image")
        .otherwise("damaged")
    )
    reason = when(content.isNull(), UNREADABLE).otherwise(content_error)
    invalid_files = measure_images(spread(files)).filter(col("error").isNotNull())
    return invalid_files.select(
        "path", size.alias("size_bytes"), reason.alias("reason")
    )


def with_pixel_checksums(images: DataFrame) -> DataFrame:
    """Add ``pixel_md5`` and ``channel_sums`` for ``image``. Storing them lets later queries skip the pixel data."""
    sums = ImageFunctions(images.sparkSession).channel_sums(col("image"))
    return images.withColumns({"pixel_md5": md5("image.data"), "channel_sums": sums})


def resize_images(
    images: DataFrame,
    sizes: Sequence[tuple[int, int]] = ((PREPARED_IMAGE_SIDE, PREPARED_IMAGE_SIDE),),
) -> DataFrame:
    """Return one row per image and (``height``, ``width``), resizing ``image`` without preserving aspect ratio."""
    if min(map(min, sizes)) < 1:
        raise ValueError(f"A picture needs a positive size, got {list(sizes)}")
    image = col("image")
    target_sizes = array(
        *(
            struct(lit(height).alias("height"), lit(width).alias("width"))
            for height, width in sizes
        )
    )
    resize = ImageFunctions(images.sparkSession).resize
    resized_image = resize(
        when(is_valid_image(image), image), col("height"), col("width")
    )
    resized = with_column_computed_once(
        images.select("*", inline(target_sizes)), "image", resized_image
    )
    return resized.withColumn("error", when(image.isNull(), BAD_IMAGE))


def filter_valid_images(
    images: DataFrame, labels: Sequence[str] | None = None
) -> DataFrame:
    """Keep images whose byte length matches their dimensions, optionally restricted to ``labels``."""
    valid_images = images.filter(is_valid_image(col("image")))
    return (
        valid_images
        if labels is None
        else valid_images.filter(col("label").isin(list(labels)))
    )


def assign_file_splits(
    labelled_files: DataFrame,
    env: str | None = None,
    labels: Sequence[str] = LABELS,
    rule: SplitRule = DEFAULT_SPLIT_RULE,
) -> DataFrame:
    """Return the accepted files for ``labels`` with their ``content`` and ``split``, optionally for one environment."""
    accepted_files = filter_image_names(labelled_files, env, labels).select(
        *FILE_KEY, "content"
    )
    return assign_splits(spread(accepted_files), accepted_files, rule)


def assign_image_splits(
    images: DataFrame,
    labels: Sequence[str] = LABELS,
    rule: SplitRule = DEFAULT_SPLIT_RULE,
    extension: str = "jpg",
) -> DataFrame:
    """Return the valid images for ``labels`` with the ``name`` and ``split`` they would have as files."""
    named_images = filter_valid_images(images, labels).withColumn(
        "name", concat_ws(".", "image_id", lit(extension))
    )
    # Validation scans the pixel data, so checkpoint the names instead of recomputing them for each ranking step.
    return assign_splits(
        spread(named_images),
        checkpoint(gathered(named_images.select("label", "name"))),
        rule,
        ["label"],
    )


def build_corpus_health_report(
    labelled_files: DataFrame, target_side: int = PREPARED_IMAGE_SIDE
) -> DataFrame:
    """Count the files that preparation would use, fail on, skip or upscale, per environment and label."""
    is_accepted = is_accepted_name(col("name"))
    is_decodable = col("error").isNull()
    is_usable = is_accepted & is_decodable
    height = col("image.height")
    width = col("image.width")
    return (
        measure_images(spread(labelled_files))
        .groupBy("env", "label")
        .agg(
            count("*").alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
            count_if(is_usable).alias("n_usable"),
            count_if(is_accepted & ~is_decodable).alias("n_broken"),
            count_if(~is_accepted & is_decodable).alias("n_missed"),
            count_if(~is_accepted & ~is_decodable).alias("n_other"),
            count_if(is_usable & (col("format") != "jpeg")).alias("n_not_jpeg"),
            count_if(is_usable & (least(height, width) < target_side)).alias("n_small"),
            F.max(when(is_usable, height.cast("bigint") * width)).alias("max_pixels"),
        )
    )
