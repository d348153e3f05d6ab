"""Incremental preprocessing of image files."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from pixelyard.functions.pictures import install_udfs
from pixelyard.operators.images import UNREADABLE
from pixelyard.operators.manifest import FILE_KEY, filter_image_names
from pixelyard.operators.partitioning import spread
from pixelyard.operators.splits import DEFAULT_SPLIT_RULE, SplitRule, threshold_split
from pixelyard.plans.prepare import (
    NO_REWRITE,
    REPORT_SCHEMA,
    Rewriting,
    write_prepared_files,
)
from pixelyard.schemas import LABELS
from pixelyard.session import StagingArea
from pixelyard.sources.file_tree import (
    FILE_OPEN_COST_BYTES,
    list_label_folders,
    with_content,
)
from pixelyard.sources.inputs import BYTES_PER_BATCH
from pixelyard.sources.table import Table
from pixelyard.streaming.triggers import for_each_batch, start


def preparation_report_table(spark: SparkSession, root: str) -> Table:
    """Return the report table, with one row per processed file, including invalid files."""
    return Table(spark, f"{root}/report", REPORT_SCHEMA, key=FILE_KEY)


def preprocess_incremental(
    labelled_files: DataFrame,
    output_root: str,
    root: str,
    labels: Sequence[str] = LABELS,
    rule: SplitRule = DEFAULT_SPLIT_RULE,
    size: tuple[int, int] | None = None,
    rewrite_options: Rewriting = NO_REWRITE,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each new file under its split and record it in ``preparation_report_table`` under ``root``.

    A file's split depends only on its name, so later arrivals never change it. ``output_root`` may contain ``{env}``.
    """
    # Install up front: a dependency first added inside a micro-batch would be scoped to that stream only.
    install_udfs(labelled_files.sparkSession)
    report_table = preparation_report_table(labelled_files.sparkSession, root)
    images_df = filter_image_names(labelled_files, labels=labels)
    files_df = images_df.select(
        *FILE_KEY, threshold_split(rule).alias("split"), "content"
    )

    def write_batch(batch_df: DataFrame) -> None:
        report_table.upsert(
            write_prepared_files(spread(batch_df), output_root, size, rewrite_options)
        )

    return start(for_each_batch(files_df, write_batch, report_table), root, interval)


def preprocess_new_files(
    spark: SparkSession,
    env: str,
    input_root: str,
    output_root: str,
    root: str,
    labels: Sequence[str] = LABELS,
    rule: SplitRule = DEFAULT_SPLIT_RULE,
    size: tuple[int, int] | None = None,
    rewrite_options: Rewriting = NO_REWRITE,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Process files in label folders that are not yet in the report, and return it. See ``preprocess_incremental``.

    Spark's file stream source skips empty files and names starting with ``_`` or ``.``, so the folders are listed on
    executors and progress is tracked only in the report. A backlog is committed in batches of about
    ``bytes_per_batch``. Previously unreadable files are retried.
    """
    report_table = preparation_report_table(spark, root)
    images_df = filter_image_names(list_label_folders(spark, input_root, env, labels))
    processed_df = report_table.read().filter(col("status") != UNREADABLE)
    with StagingArea(spark, "new-files") as staging:
        pending_df = staging.write(
            images_df.join(processed_df, list(FILE_KEY), "left_anti")
        )
        cost_bytes = (
            pending_df.agg(
                F.sum(coalesce("size_bytes", lit(0)) + FILE_OPEN_COST_BYTES)
            ).first()[0]
            or 0
        )
        n_batches = math.ceil(cost_bytes / bytes_per_batch)
        for batch_index in range(n_batches):
            batch_df = with_content(
                pending_df.filter(pmod(xxhash64("path"), lit(n_batches)) == batch_index)
            )
            files_df = batch_df.select(
                *FILE_KEY, threshold_split(rule).alias("split"), "content"
            )
            report_table.upsert(
                write_prepared_files(files_df, output_root, size, rewrite_options)
            )
            report_table.merge_recent()
    return report_table.read()
