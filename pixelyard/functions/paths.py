"""Image path helpers. Raw files are at ``<root>/<label>/<name>``; preprocessed files are under ``Preprocessed``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, replace

# URI scheme of the storage that is also mounted at /<scheme> on every node.
MOUNT_SCHEME = "dbfs"
# A root path may contain an "{env}" placeholder for the environment name.
IMAGE_ROOT = "dbfs:/mnt/{env}/images"
PREPARED_FOLDER = "Preprocessed"
# Only files whose name contains this substring are preprocessed.
NAME_TOKEN = "jpg"


def to_mount_path(path: Column, scheme: str = MOUNT_SCHEME) -> Column:
    """Convert a URI to its local mount path by replacing every ``scheme:`` with ``/scheme``."""
    return replace(path, lit(f"{scheme}:"), lit(f"/{scheme}"))


def is_accepted_name(name: Column, token: str = NAME_TOKEN) -> Column:
    """Check whether a file name qualifies for preprocessing. ``a.jpg.bak`` does; ``a.JPG`` and ``a.jpeg`` do not."""
    return name.contains(token)


def environment_root(root: Column, env: Column) -> Column:
    """Replace the ``{env}`` placeholder in the root path with the environment name."""
    return replace(root, lit("{env}"), env)


def prepared_path(split: Column, label: Column, name: Column) -> Column:
    """Build the path of a preprocessed file, relative to the output root."""
    return concat_ws("/", lit(PREPARED_FOLDER), split, label, name)


def image_paths(
    root: Column, split: Column, label: Column, name: Column
) -> dict[str, Column]:
    """Build a file's ``source_path`` and ``target_path`` under the same root, for use with ``withColumns``."""
    return {
        "source_path": concat_ws("/", root, label, name),
        "target_path": concat_ws("/", root, prepared_path(split, label, name)),
    }
