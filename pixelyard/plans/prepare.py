"""Image preprocessing jobs that prepare datasets for training.

The jobs take labelled files from ``file_tree.read_label_folders`` or ``manifest.get_labelled_files``. Split
assignment ranks file names only; each file's content is read, processed and written within a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, octet_length, when

from pixelyard.functions.paths import environment_root, prepared_path
from pixelyard.functions.pictures import JPEG_QUALITY, ImageFunctions, extension_format
from pixelyard.operators.images import (
    PREPARED_IMAGE_SIDE,
    decode_images,
    decode_images_sorted,
    measure_images,
    assign_file_splits,
    assign_image_splits,
    with_pixel_checksums,
)
from pixelyard.operators.manifest import FILE_KEY, filter_image_names
from pixelyard.operators.partitioning import gathered, spread, with_column_computed_once
from pixelyard.operators.splits import (
    DEFAULT_SPLIT_RULE,
    SplitRule,
    apply_splits,
    split_counts,
    stratified_split,
)
from pixelyard.schemas import LABELS, IMAGE_STRUCT
from pixelyard.session import checkpoint
from pixelyard.sources.file_tree import (
    absolute,
    read_label_folders,
    with_content,
    write_file,
)
from pixelyard.sources.table import Table, overwrite_table

WRITTEN, WRITE_FAILED = "written", "write_failed"
REPORT_FOLDER = "_preparation"
REPORT_SCHEMA = (
    "env string, label string, name string, split string, status string, height int, width int, "
    "out_path string, size_bytes int, detail string"
)


class Rewriting(NamedTuple):
    """Options to apply EXIF orientation to JPEGs and to re-encode files that are otherwise unchanged."""

    upright: bool = False
    reencode: bool = False


NO_REWRITE = Rewriting()


class PreparationResult(NamedTuple):
    """The split and status of each file, the split counts for each label, and the output root."""

    files: DataFrame
    counts: DataFrame
    root: str


def _split_path() -> Column:
    return prepared_path(col("split"), col("label"), col("name"))


def write_files_with_status(df: DataFrame, root: Column, out_path: Column) -> DataFrame:
    """Write ``content`` for rows with no ``error``. Adds ``status``, ``out_path``, ``size_bytes`` and ``detail``."""
    encode_error = when(
        col("error").isNull() & col("content").isNull(),
        "The format cannot hold this picture",
    )
    attempted_df = df.withColumn(
        "detail", coalesce(encode_error, write_file(root, out_path, col("content")))
    )
    status = coalesce(
        "error", when(col("detail").isNull(), WRITTEN).otherwise(WRITE_FAILED)
    )
    output_cols = {"out_path": out_path, "size_bytes": octet_length("content")}
    output_cols = {
        name: when(status == WRITTEN, value) for name, value in output_cols.items()
    }
    return attempted_df.withColumns({"status": status, **output_cols})


def write_prepared_files(
    files_df: DataFrame,
    output_root: str,
    size: tuple[int, int] | None = None,
    rewriting: Rewriting = NO_REWRITE,
) -> DataFrame:
    """A report row per file; computing it writes each decodable file to ``Preprocessed/<split>/<label>``.

    By default the file's own bytes are written, which loses nothing to a second compression. With a ``size`` or any
    ``rewriting``, it is encoded with three channels as its extension says, or else in its own format.
    """
    spark = files_df.sparkSession
    if size is None and rewriting == NO_REWRITE:
        decoded_df = measure_images(files_df)
        content = when(col("error").isNull(), col("content"))
    else:
        decoded_df = decode_images(files_df, size, rewriting.upright)
        content = ImageFunctions(spark).encode(
            col("image"), coalesce(extension_format(col("name")), "format")
        )
    prepared_df = with_column_computed_once(decoded_df, "content", content)
    prepared_df = prepared_df.select(
        *FILE_KEY, "split", "image.height", "image.width", "error", "content"
    )
    report_df = write_files_with_status(
        prepared_df,
        environment_root(lit(absolute(spark, output_root)), col("env")),
        _split_path(),
    )
    return gathered(
        report_df.select(
            *FILE_KEY,
            "split",
            "status",
            "height",
            "width",
            "out_path",
            "size_bytes",
            "detail",
        )
    )


def preprocess_images(
    labelled_df: DataFrame,
    output_root: str,
    report_root: str,
    env: str | None = None,
    labels: Sequence[str] = LABELS,
    rule: SplitRule = DEFAULT_SPLIT_RULE,
    size: tuple[int, int] | None = None,
    rewriting: Rewriting = NO_REWRITE,
) -> PreparationResult:
    """Split, decode and write the files of one or all environments; ``output_root`` may contain ``{env}``.

    Invalid files keep their split assignment. Results go to the ``files`` and ``counts`` tables under ``report_root``.

    Splits have exact sizes, so adding files can reassign existing ones. If a file was reassigned or removed, the run
    leaves the previous directory tree intact and writes to ``<output_root>/tree-<number>``. Each run commits its plan
    before writing, so no tree ever contains a file in two splits, even after an interrupted run.
    """
    if env is None and "{env}" not in output_root:
        raise ValueError(
            "Environments would overwrite each other's files; put {env} in the output root"
        )
    spark = labelled_df.sparkSession
    filtered_df = filter_image_names(labelled_df, env, labels)
    splits_df = stratified_split(filtered_df.select(*FILE_KEY), rule)
    plan_table = assignments_table(spark, f"{report_root}/plan")
    tree_number = _select_tree_number(splits_df, plan_table)
    plan_df = plan_table.replace(splits_df, tag=str(tree_number))

    root = _tree_root(spark, output_root, tree_number)
    assigned_df = apply_splits(
        spread(filtered_df.select(*FILE_KEY, "content")), plan_df, rule
    )
    files_df = overwrite_table(
        write_prepared_files(assigned_df, root, size, rewriting), f"{report_root}/files"
    )
    return PreparationResult(
        files_df,
        overwrite_table(split_counts(files_df, rule), f"{report_root}/counts"),
        root,
    )


def load_finished_preparation(
    spark: SparkSession, output_root: str, report_root: str
) -> PreparationResult | None:
    """Return the ``preprocess_images`` result, or None if unfinished. Assumes a single run wrote to these roots."""
    schema = "env string, label string, n_total bigint, n_train bigint, n_validation bigint, n_test bigint"
    counts_table = Table(spark, f"{report_root}/counts", schema)
    if not counts_table.commits.live():
        return None
    [plan_commit] = assignments_table(spark, f"{report_root}/plan").commits.live()
    files_df = Table(spark, f"{report_root}/files", REPORT_SCHEMA).read()
    return PreparationResult(
        files_df,
        counts_table.read(),
        _tree_root(spark, output_root, int(plan_commit.tag)),
    )


def _tree_root(spark: SparkSession, output_root: str, tree_number: int) -> str:
    return absolute(spark, output_root) + (
        "" if tree_number == 1 else f"/tree-{tree_number}"
    )


def _select_tree_number(splits_df: DataFrame, plan_table: Table) -> int:
    """Return the latest tree number, incremented if any previously planned file was reassigned or removed."""
    if not (live_commits := plan_table.commits.live()):
        return 1
    stale_df = plan_table.read().join(splits_df, [*FILE_KEY, "split"], "left_anti")
    return int(live_commits[-1].tag) + (not stale_df.isEmpty())


def preprocess_folders(
    spark: SparkSession,
    env: str,
    input_root: str,
    output_root: str | None = None,
    labels: Sequence[str] = LABELS,
    rule: SplitRule = DEFAULT_SPLIT_RULE,
    size: tuple[int, int] | None = None,
    rewriting: Rewriting = NO_REWRITE,
) -> PreparationResult:
    """Preprocess the label folders under ``input_root``, by default into a sibling ``Preprocessed`` folder."""
    resolved_root = (output_root or input_root).replace("{env}", env)
    labelled_df = read_label_folders(spark, input_root, env, labels)
    return preprocess_images(
        labelled_df,
        resolved_root,
        f"{resolved_root}/{REPORT_FOLDER}",
        env,
        labels,
        rule,
        size,
        rewriting,
    )


def prepared_table(spark: SparkSession, root: str) -> Table:
    """Return the resized image table, partitioned by split and label. Undecodable files have rows without pixels."""
    schema = (
        "env string, label string, name string, split string, status string, format string, "
        f"image {IMAGE_STRUCT}, pixel_md5 string, channel_sums array<bigint>"
    )
    return Table(spark, root, schema, partition_by=["split", "label"], wide=True)


def preprocess_to_table(
    labelled_df: DataFrame,
    root: str,
    env: str | None = None,
    labels: Sequence[str] = LABELS,
    height: int = PREPARED_IMAGE_SIDE,
    width: int = PREPARED_IMAGE_SIDE,
    rule: SplitRule = DEFAULT_SPLIT_RULE,
    tag: str = "",
) -> DataFrame:
    """Split, decode and resize the files, and overwrite the ``prepared_table`` at ``root`` with the result."""
    table = prepared_table(labelled_df.sparkSession, root)
    decoded_df = decode_images_sorted(
        assign_file_splits(labelled_df, env, labels, rule),
        (height, width),
        table.partition_by,
    )
    return table.replace(
        with_pixel_checksums(decoded_df).withColumn(
            "status", coalesce("error", lit(WRITTEN))
        ),
        tag,
    )


def decode_to_table(files_df: DataFrame, root: str, quarantine_root: str) -> DataFrame:
    """Decode all files into a table at ``root``, and record the undecodable files at ``quarantine_root``."""
    decoded_df = decode_images(spread(files_df)).select(
        "path", "format", "image", "error"
    )
    stored_df = overwrite_table(with_pixel_checksums(decoded_df), root, wide=True)
    overwrite_table(
        gathered(stored_df.filter(col("error").isNotNull()).select("path", "error")),
        quarantine_root,
    )
    return stored_df


def write_split_images(
    images_df: DataFrame,
    output_root: str,
    labels: Sequence[str] = LABELS,
    rule: SplitRule = DEFAULT_SPLIT_RULE,
    extension: str = "jpg",
    quality: int = JPEG_QUALITY,
) -> DataFrame:
    """Write labelled pixel arrays as image files in the training directory layout, and return a per-image report."""
    split_df = assign_image_splits(images_df, labels, rule, extension).withColumn(
        "error", lit(None).cast("string")
    )
    content = ImageFunctions(images_df.sparkSession).encode(
        col("image"), extension_format(col("name")), quality
    )
    root = lit(absolute(images_df.sparkSession, output_root))
    report_df = write_files_with_status(
        with_column_computed_once(split_df, "content", content), root, _split_path()
    )
    report_df = report_df.select(
        "image_id", "label", "split", "status", "out_path", "size_bytes", "detail"
    )
    return overwrite_table(
        gathered(report_df), f"{output_root}/{REPORT_FOLDER}/pictures"
    )


def read_written_images(
    report_df: DataFrame, output_root: str, size: tuple[int, int] | None = None
) -> DataFrame:
    """Read and decode the files reported as written under ``output_root``, resizing to ``size`` if given."""
    path = concat_ws(
        "/", lit(absolute(report_df.sparkSession, output_root)), "out_path"
    )
    written_df = report_df.filter(col("status") == WRITTEN).withColumn("path", path)
    return decode_images(with_content(written_df), size)


def assignments_table(spark: SparkSession, root: str) -> Table:
    """Return the split assignments table, with one row per file."""
    return Table(
        spark, root, "env string, label string, name string, split string", key=FILE_KEY
    )


def refresh_split_assignments(
    labelled_df: DataFrame, target_table: Table, rule: SplitRule = DEFAULT_SPLIT_RULE
) -> DataFrame:
    """Recompute the splits for all files and upsert only the new and changed assignments.

    Returns each file with its ``old_split``, its ``split`` and the ``action``: added, moved or kept.
    """
    key_cols = list(FILE_KEY)
    current_df = stratified_split(
        filter_image_names(labelled_df).select(key_cols), rule
    )
    existing_df = target_table.read().withColumnRenamed("split", "old_split")
    old_split = col("old_split")
    action = (
        when(old_split.isNull(), "added")
        .when(old_split != col("split"), "moved")
        .otherwise("kept")
    )
    merged_df = checkpoint(
        current_df.join(existing_df, key_cols, "left").select(
            *key_cols, old_split, "split", action.alias("action")
        )
    )
    target_table.upsert(merged_df.filter(col("action") != "kept"))
    return merged_df
