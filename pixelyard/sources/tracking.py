"""Tracking store for experiments, runs, and run parameters and metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from pixelyard.operators.partitioning import gathered, skew_aware_join
from pixelyard.schemas import TABLE_SCHEMAS
from pixelyard.session import run_concurrently
from pixelyard.sources import hadoop
from pixelyard.sources.inputs import read_tables, table_path
from pixelyard.sources.table import ADOPT, APPEND, REPLACE, Commit, CommitLog, Table

RECORD_TABLES = ("experiments", "runs", "run_params", "run_metrics")
_SCHEMAS = {
    **{name: TABLE_SCHEMAS[name] for name in RECORD_TABLES},
    "problems": "run_id string, outcome string, problem string",
}
# Logging queries these tables by run ID, so compaction keeps them sorted by it.
_KEYS = {"runs": ["run_id"], "problems": ["run_id"]}
# Only the store's base commit can contain records without a run, so only that commit has this table.
_ORPHANS = "orphans"
_ORPHAN_SCHEMA = "run_id string, param_name string, metric_name string, step bigint"


@dataclass(frozen=True)
class TrackingStore:
    """Five tables that share a commit log, so a run and all its records become visible atomically."""

    spark: SparkSession
    root: str

    @cached_property
    def commits(self) -> CommitLog:
        return CommitLog(self.spark, self.root)

    def experiments(self) -> DataFrame:
        return self._table("experiments").read()

    def runs(self) -> DataFrame:
        return self._table("runs").read()

    def params(self) -> DataFrame:
        return self._table("run_params").read()

    def metrics(self) -> DataFrame:
        return self._table("run_metrics").read()

    def problems(self) -> DataFrame:
        """Return the reasons that training results were ``skipped`` or logged as ``failed``."""
        return self._table("problems").read()

    def adopt(self, folder: str) -> TrackingStore:
        """Initialize an empty store from the tables in ``folder`` without copying them, recording orphans once."""
        if not self.commits.live():
            with self.commits.writing(ADOPT) as commit_folder:
                for name in RECORD_TABLES:
                    self._table(name).adopt_into(
                        commit_folder, table_path(folder, name)
                    )
                runs, params, metrics = read_tables(
                    self.spark, folder, "runs", "run_params", "run_metrics"
                )
                keys_df = params.select("run_id", "param_name").unionByName(
                    metrics.select("run_id", "metric_name", "step"),
                    allowMissingColumns=True,
                )
                orphans_df = skew_aware_join(
                    keys_df, runs.select("run_id"), ["run_id"], "left_anti"
                ).distinct()
                orphans_df.write.parquet(f"{commit_folder}/{_ORPHANS}")
        return self

    def orphans(self) -> DataFrame | None:
        """Return the keys of parameters and metrics that had no run at ``adopt`` time, or None if never adopted."""
        folders = [f"{commit.folder}/{_ORPHANS}" for commit in self.commits.live()[:1]]
        if folders and hadoop.exists(self.spark, folders[0]):
            return self.spark.read.schema(_ORPHAN_SCHEMA).parquet(folders[0])
        return None

    def append(self, rows_by_table: Mapping[str, DataFrame], tag: str = "") -> None:
        """Append rows, keyed by table name, to all five tables in a single commit."""
        with self.commits.writing(APPEND, tag) as commit_folder:
            self._write_all(commit_folder, rows_by_table)

    def replace(self, replacements: Mapping[str, DataFrame]) -> None:
        """Rewrite the store as a single commit, replacing the contents of the tables named in ``replacements``."""
        unchanged_tables = {
            name: gathered(self._table(name).read())
            for name in _SCHEMAS
            if name not in replacements
        }
        orphans_df = self.orphans()
        with self.commits.writing(REPLACE) as commit_folder:
            self._write_all(commit_folder, {**unchanged_tables, **replacements})
            if orphans_df is not None:
                orphans_df.write.parquet(f"{commit_folder}/{_ORPHANS}")

    def compact(self) -> None:
        """Rewrite the store as a single commit."""
        self.replace({})

    def merge_recent(self) -> None:
        """Compact recent commits if enough have accumulated. Call after each write when making many small commits."""

        def write_compacted(commit_folder: str, commits: Sequence[Commit]) -> None:
            run_concurrently(
                self.spark,
                [
                    partial(self._table(name).merge_into, commit_folder, commits)
                    for name in _SCHEMAS
                ],
            )

        self.commits.merge_recent(write_compacted)

    def _write_all(
        self, commit_folder: str, rows_by_table: Mapping[str, DataFrame]
    ) -> None:
        run_concurrently(
            self.spark,
            [
                partial(
                    self._table(name).write_into, commit_folder, rows_by_table[name]
                )
                for name in _SCHEMAS
            ],
        )

    def _table(self, name: str) -> Table:
        return Table(
            self.spark, self.root, _SCHEMAS[name], _KEYS.get(name, ()), part=name
        )
