"""Queries for listing, splitting, decoding, resizing and writing images."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit, when

from pixelyard.functions import paths
from pixelyard.operators import images, manifest, splits
from pixelyard.operators.manifest import FILE_KEY
from pixelyard.operators.partitioning import spread
from pixelyard.plans import prepare, sync
from pixelyard.session import new_scratch_folder
from pixelyard.sources.inputs import read_table, table_path
from pixelyard.sources.table import overwrite_table

BLUE, GREEN, RED = range(3)


def _read_labelled_files(spark: SparkSession, folder: str) -> DataFrame:
    return manifest.get_labelled_files(read_table(spark, folder, "image_files"))


def _read_accepted_file_keys(spark: SparkSession, folder: str) -> DataFrame:
    return manifest.filter_image_names(_read_labelled_files(spark, folder)).select(
        *FILE_KEY
    )


def _with_mounted_paths(files: DataFrame) -> DataFrame:
    root = paths.environment_root(
        paths.to_mount_path(lit(paths.IMAGE_ROOT)), col("env")
    )
    return files.withColumns(
        paths.image_paths(root, col("split"), col("label"), col("name"))
    )


def _channel_mean(channel: int) -> Column:
    return col("channel_sums")[channel] / col("image.height") / col("image.width")


def _lossless_md5() -> Column:
    """Return the pixel checksum for non-JPEG images only, since JPEG decoders are not bit-exact."""
    return when(col("format") != "jpeg", col("pixel_md5")).alias("pixel_md5")


def scan_image_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest of the label folders, flagging file names accepted for preprocessing."""
    return manifest.scan_image_files(_read_labelled_files(spark, folder))


def filter_image_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labelled files accepted for preprocessing."""
    return manifest.filter_image_names(_read_labelled_files(spark, folder)).select(
        *FILE_KEY, "path"
    )


def to_mount_path(spark: SparkSession, folder: str) -> DataFrame:
    """Map each file's DBFS path to its local mount path."""
    files = read_table(spark, folder, "image_files")
    return files.select("path", paths.to_mount_path(col("path")).alias("mount_path"))


def image_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each accepted file's source and target paths for incremental preprocessing."""
    return _with_mounted_paths(
        _read_accepted_file_keys(spark, folder).withColumn(
            "split", splits.threshold_split()
        )
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign accepted files to disjoint, exact-size splits and add their source and target paths."""
    return _with_mounted_paths(
        splits.stratified_split(_read_accepted_file_keys(spark, folder))
    )


def overlapping_split(spark: SparkSession, folder: str) -> DataFrame:
    """Flag files that leak across splits when both holdout sets are sampled from the full dataset."""
    return splits.overlapping_split(
        _read_accepted_file_keys(spark, folder), test_percents=(20, 40)
    )


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the Train, Validation and Test files for each label."""
    return splits.split_counts(_read_accepted_file_keys(spark, folder))


def refresh_split_assignments(
    spark: SparkSession, folder: str, since: str = "2025-03-01"
) -> DataFrame:
    """Write split assignments for files modified before ``since``, merge in newer files and report the changes."""
    labelled_files = _read_labelled_files(spark, folder)
    initial_files = manifest.filter_image_names(labelled_files).filter(
        col("modified_at") < lit(since).cast("timestamp_ntz")
    )
    assignments = prepare.assignments_table(
        spark, new_scratch_folder(spark, "assignments")
    )
    assignments.replace(splits.stratified_split(initial_files.select(*FILE_KEY)))
    return prepare.refresh_split_assignments(labelled_files, assignments)


def sync_environments(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert dev files into prod and return the merge action for each file."""
    file_table = sync.file_table(spark, new_scratch_folder(spark, "collection"))
    file_table.adopt(table_path(folder, "image_files"))
    return sync.sync_table(file_table)


def corpus_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize, per label, the files that preprocessing would skip, fail on or upscale."""
    return images.build_corpus_health_report(_read_labelled_files(spark, folder))


def flag_bad_images(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that fail to decode, with the failure reason."""
    return images.flag_bad_images(read_table(spark, folder, "image_files"))


def decode_images(spark: SparkSession, folder: str) -> DataFrame:
    """Write decoded pixels to a table, quarantine undecodable files and return per-file statistics."""
    output_dir = new_scratch_folder(spark, "decoded")
    files = read_table(spark, folder, "image_files")
    return prepare.decode_to_table(
        files, f"{output_dir}/pixels", f"{output_dir}/quarantine"
    ).select(
        "path",
        "format",
        "image.height",
        "image.width",
        _lossless_md5(),
        _channel_mean(BLUE).alias("mean_blue"),
        _channel_mean(GREEN).alias("mean_green"),
        _channel_mean(RED).alias("mean_red"),
        "error",
    )


def resize_images(spark: SparkSession, folder: str) -> DataFrame:
    """Write each image at the preprocessing and model input sizes, and return shapes and checksums."""
    image_arrays = spread(read_table(spark, folder, "image_arrays"))
    resized = images.with_pixel_checksums(
        images.resize_images(image_arrays, [(200, 200), (6, 8)])
    )
    pixel_sum = aggregate("channel_sums", lit(0).cast("bigint"), lambda acc, x: acc + x)
    return overwrite_table(
        resized, new_scratch_folder(spark, "resized"), wide=True
    ).select(
        "image_id",
        "height",
        "width",
        "image.channels",
        "pixel_md5",
        pixel_sum.alias("pixel_sum"),
        "error",
    )


def preprocess_images(spark: SparkSession, folder: str) -> DataFrame:
    """Write each environment's Cat and Dog files to their split folders and return a per-file report."""
    output_dir = new_scratch_folder(spark, "prepared")
    result = prepare.preprocess_images(
        _read_labelled_files(spark, folder),
        output_dir + "/images/{env}",
        f"{output_dir}/report",
    )
    return result.files.drop("size_bytes", "detail")


def preprocess_images_resized(spark: SparkSession, folder: str) -> DataFrame:
    """Write Cat and Dog images to a table at 200 x 200 by split and label, and return a per-file report."""
    preprocessed = prepare.preprocess_to_table(
        _read_labelled_files(spark, folder), new_scratch_folder(spark, "prepared")
    )
    mean_value = (sum(map(_channel_mean, (BLUE, GREEN, RED))) / 3).alias("mean_value")
    return preprocessed.select(
        *FILE_KEY,
        "split",
        "status",
        "image.height",
        "image.width",
        _lossless_md5(),
        mean_value,
    )


def write_split_images(spark: SparkSession, folder: str) -> DataFrame:
    """Export Cat and Dog pixel arrays as JPEGs by split, then read them back and return per-image statistics."""
    output_dir = new_scratch_folder(spark, "exported")
    report = prepare.write_split_images(
        read_table(spark, folder, "image_arrays"), output_dir
    )
    return images.with_pixel_checksums(
        prepare.read_written_images(report, output_dir)
    ).select(
        "image_id",
        "label",
        "split",
        "out_path",
        "image.height",
        "image.width",
        _channel_mean(BLUE).alias("mean_blue"),
        _channel_mean(RED).alias("mean_red"),
    )
