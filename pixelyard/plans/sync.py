"""Sync the image dataset from dev to prod. New and updated files are copied; nothing is deleted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from pixelyard.functions.paths import IMAGE_ROOT
from pixelyard.operators.manifest import compare_environments, get_labelled_files
from pixelyard.operators.partitioning import skew_aware_join
from pixelyard.schemas import TABLE_SCHEMAS
from pixelyard.session import materialize
from pixelyard.sources.file_tree import (
    absolute,
    read_label_folders,
    with_content,
    write_file,
)
from pixelyard.sources.table import Table


def file_table(spark: SparkSession, root: str) -> Table:
    """Return the image files table, with one row per path."""
    return Table(spark, root, TABLE_SCHEMAS["image_files"], key=["path"], wide=True)


def _get_files_to_copy(labelled_df: DataFrame, actions_df: DataFrame) -> DataFrame:
    changed_df = actions_df.filter(col("action").isin("inserted", "updated")).select(
        "label", "name"
    )
    return skew_aware_join(
        labelled_df.filter(col("env") == "dev"),
        changed_df,
        ["label", "name"],
        "left_semi",
    )


def sync_table(table: Table, root: str = IMAGE_ROOT) -> DataFrame:
    """Sync dev to prod within a ``file_table`` in a single commit. Returns the action for each label and name."""
    labelled_df = get_labelled_files(table.read(), root)
    actions_df = materialize(compare_environments(labelled_df))
    prod_path = concat_ws("/", lit(root.replace("{env}", "prod")), "label", "name")
    table.upsert(
        _get_files_to_copy(labelled_df, actions_df).withColumn("path", prod_path)
    )
    return actions_df


def sync_folders(spark: SparkSession, root: str, labels: Sequence[str]) -> DataFrame:
    """Sync the dev folders to prod; ``root`` must contain ``{env}``. Failed copies have a ``write_error``."""
    labelled_df = read_label_folders(spark, root, "dev", labels).union(
        read_label_folders(spark, root, "prod", labels)
    )
    actions_df = materialize(compare_environments(labelled_df))
    content = col("content")
    prod_root = lit(absolute(spark, root).replace("{env}", "prod"))
    write_error = write_file(prod_root, concat_ws("/", "label", "name"), content)
    error = when(content.isNull(), "The file could not be read").otherwise(write_error)
    copies_df = with_content(
        _get_files_to_copy(labelled_df.drop("content"), actions_df)
    ).withColumn("write_error", error)
    return actions_df.join(
        materialize(copies_df.select("label", "name", "write_error")),
        ["label", "name"],
        "left",
    )
