"""Normalize image files to upright orientation, three channels and the format that matches their extension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    element_at,
    lit,
    regexp_replace,
    when,
)

from pixelyard.functions.arrays import array_sum
from pixelyard.functions.pictures import ImageFunctions, extension_format
from pixelyard.operators.images import decode_images
from pixelyard.operators.partitioning import gathered, spread, with_column_computed_once
from pixelyard.plans.prepare import (
    WRITTEN,
    read_written_images,
    write_files_with_status,
)
from pixelyard.sources.file_tree import absolute, read_tree
from pixelyard.sources.table import overwrite_table

UNKNOWN_EXTENSION = "unknown_extension"
REPORT_FOLDER = "_normalization"


def normalize_image_files(
    files: DataFrame, input_root: str, output_root: str
) -> DataFrame:
    """Normalize files into ``output_root``, preserving paths relative to ``input_root``, and return a status report.

    Output files have no EXIF tag, so they are not rotated again. Files with status ``undecodable`` or
    ``unknown_extension`` are reported and skipped. Reruns write the same files.
    """
    spark, path = files.sparkSession, col("path")
    udfs = ImageFunctions(spark)
    file_format = extension_format(path)
    error = coalesce("error", when(file_format.isNull(), UNKNOWN_EXTENSION))
    decoded = decode_images(spread(files.select("path", "content")), upright=True)
    decoded = decoded.select(
        "path",
        "image",
        error.alias("error"),
        udfs.orientation(col("content")).alias("tag"),
    )
    encoded = with_column_computed_once(
        decoded, "content", udfs.encode(col("image"), file_format)
    ).drop("image")

    relative_path = regexp_replace(path, rf"\A\Q{input_root}\E/*", "")
    report = write_files_with_status(
        encoded, lit(absolute(spark, output_root)), relative_path
    )
    orientation = when(col("status") == WRITTEN, col("tag")).alias("orientation")
    report = report.select(
        "path", "status", orientation, "out_path", "size_bytes", "detail"
    )
    return overwrite_table(gathered(report), f"{output_root}/{REPORT_FOLDER}")


def normalize_folder(
    spark: SparkSession, input_root: str, output_root: str
) -> DataFrame:
    """Normalize every file under ``input_root`` into ``output_root``, which must be outside ``input_root``."""
    input_root = absolute(spark, input_root)
    if f"{absolute(spark, output_root)}/".startswith(f"{input_root}/"):
        raise ValueError(
            "The output would be read again as input; choose a folder outside the input"
        )
    return normalize_image_files(read_tree(spark, input_root), input_root, output_root)


def measure_normalized(report: DataFrame, output_root: str) -> DataFrame:
    """Read back each written file and add its format, dimensions, mean red value and quadrant means to the report."""
    udfs = ImageFunctions(report.sparkSession)
    image = col("image")
    crop_height = ceil(image["height"] / 2)
    crop_width = ceil(image["width"] / 2)

    def quadrant_mean(name: str, top: Column, left: Column) -> Column:
        channel_sums = udfs.channel_sums(
            udfs.crop(image, top, left, crop_height, crop_width)
        )
        return (
            array_sum(channel_sums) / (crop_height * crop_width * image["channels"])
        ).alias(name)

    image_stats = read_written_images(
        report.withColumnRenamed("path", "source"), output_root
    ).select(
        col("source").alias("path"),
        "status",
        "orientation",
        "format",
        "image.height",
        "image.width",
        "image.channels",
        (
            element_at(udfs.channel_sums(image), -1) / image["height"] / image["width"]
        ).alias("mean_red"),
        quadrant_mean("top_left", lit(0), lit(0)),
        quadrant_mean("top_right", lit(0), image["width"] - crop_width),
        quadrant_mean("bottom_left", image["height"] - crop_height, lit(0)),
    )
    skipped = report.filter(col("status") != WRITTEN).select("path", "status")
    return image_stats.unionByName(skipped, allowMissingColumns=True)
