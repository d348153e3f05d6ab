"""Plain Parquet output tables with atomic commits, so failed or retried jobs cannot corrupt them.

Each write goes to a new numbered folder, ``<root>/commit=<number>-<kind>-<tag>``, and becomes visible only once
its marker file exists. Readers never see a partial write, and nothing is overwritten. A table supports one
writer at a time. Streaming writers compact their small commits incrementally and are the only writers that
delete data: they remove their own folders a grace period after compaction has superseded them.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, max_by, sort_array, struct
from pyspark.sql.types import StructType

from pixelyard.operators.partitioning import gathered, skew_aware_join
from pixelyard.session import create_local_dataframe, materialize
from pixelyard.sources import hadoop

APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"
ADOPT = "adopt"

# Compact recent commits once this many of similar size accumulate, so the live commit count grows logarithmically.
COMPACTION_FAN_IN = 4
# How long commits superseded by compaction remain available to readers.
GRACE_SECONDS = 3600
# Number of lowest lookup keys matched by equality, so that a few late rows do not widen the range filter.
STRAGGLERS = 16

_COMPACTED_PREFIX = "merged."
_COMMIT_MARKER = "_COMMITTED"
_SOURCE_PATH_FILE = "_SOURCE"
_TAG_PATTERN = r"[A-Za-z0-9_.-]*"
_COMMIT_FOLDER_PATTERN = re.compile(rf".*/commit=(\d+)-([a-z]+)-({_TAG_PATTERN})")

# Spark reads up to 4,096 rows of a row group at once, which is too many when each row holds an image.
WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.row.count.limit": "128",
    "parquet.page.size.row.check.min": "4",
}


class Commit(NamedTuple):
    """Metadata for a single commit."""

    folder: str
    number: int
    kind: str
    tag: str

    @classmethod
    def at(cls, folder: str) -> Commit:
        number, kind, tag = _COMMIT_FOLDER_PATTERN.fullmatch(folder).groups()
        return cls(folder, int(number), kind, tag)

    @property
    def first(self) -> int:
        """The earliest commit number that this commit covers."""
        if self.kind in (REPLACE, ADOPT):
            return 0
        return (
            int(self.tag.removeprefix(_COMPACTED_PREFIX))
            if self.tag.startswith(_COMPACTED_PREFIX)
            else self.number
        )


def _has_upserts(commits: Sequence[Commit]) -> bool:
    """Return whether any commit after the first is an upsert, and so may supersede earlier rows."""
    return any(commit.kind == UPSERT for commit in commits[1:])


def key_range_filter(keys: DataFrame) -> Column:
    """Build a filter on the first key column. Bounds are collected because Parquet pushdown requires literals."""
    key_field = keys.schema[0]
    key = col(key_field.name)
    values_df = keys.select(key_field.name).dropna()
    bounds_df = (
        values_df.distinct()
        .orderBy(key)
        .limit(STRAGGLERS + 1)
        .union(values_df.agg(F.max(key)))
    )
    [bounds] = bounds_df.agg(
        sort_array(collect_list(key)).cast("array<string>")
    ).first()
    if not bounds:
        return lit(False)
    *lowest_keys, low, high = (lit(bound).cast(key_field.dataType) for bound in bounds)
    return reduce(or_, (key == value for value in lowest_keys), key.between(low, high))


@dataclass(frozen=True)
class CommitLog:
    """The commit log for one root. Tables that share a root are committed together."""

    spark: SparkSession
    root: str
    # Keyed by commit number: the folders this instance wrote and may delete, and when compaction superseded them.
    _own: dict[int, str] = field(default_factory=dict)
    _superseded_at: dict[int, float] = field(default_factory=dict)

    def finished(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        return list(filter(self._is_finished, self._begun()))

    def live(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first, without opening superseded folders."""
        live_commits = []
        for commit in reversed(self._begun()):
            if (
                not live_commits or commit.number < live_commits[-1].first
            ) and self._is_finished(commit):
                live_commits.append(commit)
        return live_commits[::-1]

    def superseded(self) -> list[str]:
        """Return folders unused by the current snapshot. They can expire once no reader or resumed job needs them."""
        live_commits = self.live()
        return [
            commit.folder
            for commit in self._begun()
            if live_commits
            and commit.number < live_commits[-1].number
            and commit not in live_commits
        ]

    def has(self, tag: str) -> bool:
        """Return whether a commit with this tag completed, so a resumed job can skip that stage."""
        return bool(tag) and any(
            commit.tag == tag and self._is_finished(commit) for commit in self._begun()
        )

    @contextmanager
    def writing(self, kind: str, tag: str = "") -> Iterator[str]:
        """Yield a new commit folder, which becomes visible when the block exits without an error."""
        if not re.fullmatch(_TAG_PATTERN, tag):
            raise ValueError(
                f"A tag may hold letters, digits, '_', '.' and '-', got {tag!r}"
            )
        number = max((commit.number for commit in self._begun()), default=0) + 1
        folder = f"{self.root}/commit={number:09d}-{kind}-{tag}"
        yield folder
        hadoop.write_bytes(self.spark, f"{folder}/{_COMMIT_MARKER}", b"")
        if not tag or tag.startswith(_COMPACTED_PREFIX):
            self._own[number] = folder

    def merge_recent(
        self, write_compacted: Callable[[str, Sequence[Commit]], None]
    ) -> None:
        """Compact recent commits into one folder when enough are each no larger than all later commits combined."""
        while len(recent_commits := self._recent()) >= COMPACTION_FAN_IN:
            kind = (
                UPSERT
                if any(commit.kind == UPSERT for commit in recent_commits)
                else APPEND
            )
            with self.writing(
                kind, f"{_COMPACTED_PREFIX}{recent_commits[0].first}"
            ) as folder:
                write_compacted(folder, recent_commits)
            self._superseded_at.update(
                (commit.number, time.monotonic())
                for commit in recent_commits
                if commit.number in self._own
            )
        self._expire_own()

    def _recent(self) -> list[Commit]:
        recent_commits = []
        for commit in reversed(self.live()):
            if commit.first == 0 or (
                recent_commits
                and commit.number - commit.first
                >= recent_commits[-1].number - commit.number
            ):
                break
            recent_commits.insert(0, commit)
        return recent_commits

    def _expire_own(self) -> None:
        for number, superseded_at in list(self._superseded_at.items()):
            if time.monotonic() - superseded_at >= GRACE_SECONDS:
                filesystem, path = hadoop.locate(self.spark, self._own.pop(number))
                filesystem.delete(path, True)
                del self._superseded_at[number]

    def _begun(self) -> list[Commit]:
        return list(map(Commit.at, hadoop.glob(self.spark, f"{self.root}/commit=*")))

    def _is_finished(self, commit: Commit) -> bool:
        return hadoop.exists(self.spark, f"{commit.folder}/{_COMMIT_MARKER}")


@dataclass(frozen=True)
class Table:
    """A Parquet table stored under ``root``.

    ``key`` lists the columns used for upserts and lookups. Set ``wide`` for rows that hold images or
    file contents. ``part`` is the table's subfolder when several tables share a commit log.
    """

    spark: SparkSession
    root: str
    schema: str | StructType
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    wide: bool = False
    part: str = ""

    @cached_property
    def commits(self) -> CommitLog:
        return CommitLog(self.spark, self.root)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        live_commits = self.commits.live()
        if not _has_upserts(live_commits):
            return self._scan(live_commits).drop("commit")
        # Only rows written after the first commit are deduplicated; the base data just needs an anti join.
        base_df = self._scan(live_commits[:1]).drop("commit")
        changes_df = self._scan(live_commits[1:])
        unchanged_df = base_df.join(
            changes_df.select(*self.key), list(self.key), "left_anti"
        )
        return self._newest(changes_df).unionByName(unchanged_df)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return rows matching ``keys`` on some or all key columns, skipping row groups outside the key range."""
        if not (live_commits := self.commits.live()):
            return self._scan([]).drop("commit")
        matched_df = skew_aware_join(
            self._scan(live_commits).filter(key_range_filter(keys)),
            keys.distinct(),
            keys.columns,
            "left_semi",
        )
        return (
            self._newest(matched_df)
            if _has_upserts(live_commits)
            else matched_df.select(*self._struct().names)
        )

    def touched_by(self, written_df: DataFrame, *key: str) -> DataFrame:
        """Return all rows that match ``written_df``, the result of the latest write, on the ``key`` columns."""
        return (
            written_df
            if len(self.commits.live()) == 1
            else self.matching(written_df.select(*key))
        )

    def missing(self, rows: DataFrame) -> DataFrame:
        """Return the input rows whose key is not yet in the table."""
        if not self.commits.live():
            return rows
        rows = materialize(rows)
        existing_keys_df = (
            self.matching(rows.select(*self.key)).select(*self.key).distinct()
        )
        return skew_aware_join(rows, existing_keys_df, self.key, "left_anti")

    def append(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Append rows. Like the other writes, this returns them read back from storage to avoid recomputation."""
        return self._commit(APPEND, rows, tag)

    def upsert(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Insert rows, replacing existing rows with the same key. The input must have one row per key."""
        if not self.key:
            raise ValueError("Only a table with a key can be upserted")
        return self._commit(UPSERT, rows, tag)

    def replace(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Replace the table's contents with ``rows``."""
        return self._commit(REPLACE, rows, tag)

    def compact(self) -> None:
        """Rewrite the table as a single commit, sorted by key, to keep reads fast after many small writes."""
        df = self.read()
        self.replace(df.orderBy(*self.key) if self.key else gathered(df))

    def merge_recent(self) -> None:
        """Compact recent commits if enough have accumulated. Call after each write when making many small commits."""
        self.commits.merge_recent(self.merge_into)

    def merge_into(self, folder: str, commits: Sequence[Commit]) -> None:
        """Compact this table's rows from ``commits`` into ``folder``, sorted by key so lookups can skip row groups."""
        df = (
            self._newest(self._scan(commits))
            if _has_upserts(commits)
            else self._scan(commits)
        )
        self.write_into(folder, df.orderBy(*self.key) if self.key else gathered(df))

    def adopt(self, path: str) -> None:
        """Initialize from an existing Parquet table without copying or modifying it."""
        with self.commits.writing(ADOPT) as folder:
            self.adopt_into(folder, path)

    def adopt_into(self, folder: str, path: str) -> None:
        """Record this table's source path in an ``adopt`` commit opened by the caller."""
        source_path = hadoop.qualify_path(self.spark, path)
        hadoop.write_bytes(
            self.spark,
            f"{self._inside(folder)}/{_SOURCE_PATH_FILE}",
            source_path.encode(),
        )

    def write_into(self, folder: str, rows: DataFrame) -> None:
        """Write this table's rows into a commit opened by the caller."""
        writer = rows.to(self._struct()).write.partitionBy(*self.partition_by)
        writer.options(**(WIDE_ROW_OPTIONS if self.wide else {})).parquet(
            self._inside(folder)
        )

    def _commit(self, kind: str, rows: DataFrame, tag: str) -> DataFrame:
        with self.commits.writing(kind, tag) as folder:
            self.write_into(folder, rows)
        return self._scan([Commit.at(folder)]).drop("commit")

    def _inside(self, folder: str) -> str:
        return f"{folder}/{self.part}" if self.part else folder

    def _struct(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        ).toNullable()

    def _newest(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row from the latest commit."""
        columns = self._struct().names
        values = struct(*(name for name in columns if name not in self.key))
        latest_df = df.groupBy(*self.key).agg(max_by(values, "commit").alias("newest"))
        return latest_df.select(*self.key, "newest.*").select(*columns)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits, including the ``commit`` partition column from their folder names."""
        schema = self._struct().add("commit", "string")
        scans = [
            self.spark.read.schema(schema).parquet(
                hadoop.read_bytes(self.spark, pointer_file).decode()
            )
            for commit in commits
            if commit.kind == ADOPT
            for pointer_file in hadoop.glob(
                self.spark, f"{self._inside(commit.folder)}/{_SOURCE_PATH_FILE}"
            )
        ]
        data_paths = [
            self._inside(commit.folder) for commit in commits if commit.kind != ADOPT
        ]
        if data_paths:
            scans.append(
                self.spark.read.schema(schema)
                .option("basePath", self.root)
                .parquet(*data_paths)
            )
        if not scans:
            return create_local_dataframe(self.spark, [], schema)
        return reduce(DataFrame.unionByName, scans).select(*schema.names)


def overwrite_table(
    rows: DataFrame, root: str, partition_by: Sequence[str] = (), wide: bool = False
) -> DataFrame:
    """Replace the table at ``root`` with ``rows`` and return them read back from storage."""
    return Table(
        rows.sparkSession, root, rows.schema, partition_by=partition_by, wide=wide
    ).replace(rows)
