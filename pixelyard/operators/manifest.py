"""Image file manifests and the selection of files for preparation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    md5,
    octet_length,
    struct,
    substring_index,
    when,
    xxhash64,
)

from pixelyard.functions.paths import (
    IMAGE_ROOT,
    NAME_TOKEN,
    is_accepted_name,
    to_mount_path,
)

FILE_KEY = ("env", "label", "name")
# Column metadata key on ``path`` that records the root used to parse the file key.
_ROOT_METADATA_KEY = "pixelyard.root"


def get_labelled_files(files: DataFrame, root: str = IMAGE_ROOT) -> DataFrame:
    """Return the files whose path exactly matches ``<root>/<label>/<name>``, for any ``{env}`` in the root."""
    root_segments = root.rstrip("/").split("/")
    if root_segments.count("{env}") != 1:
        raise ValueError(f"One folder of the root must be {{env}}, got {root!r}")
    prefix, suffix = root.rstrip("/").split("{env}")
    path_pattern = rf"\A\Q{prefix}\E[^/]+\Q{suffix}\E/[^/]+/[^/]+\z"

    def get_path_segment(from_end: int) -> Column:
        return substring_index(substring_index("path", "/", -from_end), "/", 1)

    return files.filter(
        col("path").startswith(prefix) & col("path").rlike(path_pattern)
    ).select(
        get_path_segment(len(root_segments) - root_segments.index("{env}") + 2).alias(
            "env"
        ),
        get_path_segment(2).alias("label"),
        get_path_segment(1).alias("name"),
        col("path").alias("path", metadata={_ROOT_METADATA_KEY: root.rstrip("/")}),
        octet_length("content").cast("bigint").alias("size_bytes"),
        "modified_at",
        "content",
    )


def scan_image_files(labelled_files: DataFrame) -> DataFrame:
    """Build the manifest of labelled files, with each file's mount path and whether preparation accepts its name."""
    return labelled_files.select(
        *FILE_KEY,
        "size_bytes",
        "modified_at",
        is_accepted_name(col("name")).alias("accepted"),
        to_mount_path(col("path")).alias("mount_path"),
    )


def filter_image_names(
    labelled_files: DataFrame,
    env: str | None = None,
    labels: Sequence[str] | None = None,
    token: str = NAME_TOKEN,
) -> DataFrame:
    """Keep files with an accepted name, optionally restricted to ``env`` and ``labels``."""
    accepted_files = labelled_files.filter(
        (col("label") != "") & is_accepted_name(col("name"), token)
    )
    if env is not None:
        accepted_files = accepted_files.filter(
            (col("env") == env) & _path_prefix_filter(labelled_files, env, labels)
        )
    return (
        accepted_files
        if labels is None
        else accepted_files.filter(col("label").isin(list(labels)))
    )


def _path_prefix_filter(
    labelled_files: DataFrame, env: str, labels: Sequence[str] | None
) -> Column:
    """Match ``env`` and ``labels`` by path prefix, which, unlike parsed segments, pushes down to skip row groups."""
    root = (
        labelled_files.schema["path"].metadata.get(_ROOT_METADATA_KEY)
        if "path" in labelled_files.columns
        else None
    )
    if root is None:
        return lit(True)
    folders = [""] if labels is None else [f"{label}/" for label in labels]
    prefixes = (f"{root.replace('{env}', env)}/{folder}" for folder in folders)
    return reduce(or_, map(col("path").startswith, prefixes), lit(False))


def compare_environments(labelled_files: DataFrame) -> DataFrame:
    """Return the dev-to-prod merge action and the resulting prod file's metadata for each label and name.

    Files are compared using two independent hashes, so their contents are never shuffled.
    """
    fingerprints = labelled_files.filter(col("env").isin("dev", "prod")).select(
        *FILE_KEY,
        struct(
            md5("content").alias("content_md5"),
            xxhash64("content").alias("check"),
            "size_bytes",
            "modified_at",
        ).alias("file"),
    )
    pairs = fingerprints.groupBy("label", "name").agg(
        *(
            F.max(when(col("env") == env, col("file"))).alias(env)
            for env in ("dev", "prod")
        )
    )
    dev, prod = col("dev"), col("prod")
    action = (
        when(prod.isNull(), "inserted")
        .when(dev.isNull(), "prod_only")
        .when(
            (dev["content_md5"] == prod["content_md5"])
            & (dev["check"] == prod["check"]),
            "same",
        )
        .when(dev["modified_at"] > prod["modified_at"], "updated")
        .otherwise("conflict")
    )
    merged_file = when(action.isin("inserted", "updated"), dev).otherwise(prod)
    fields = (
        merged_file[name].alias(name)
        for name in ("content_md5", "size_bytes", "modified_at")
    )
    return pairs.select("label", "name", action.alias("action"), *fields)
