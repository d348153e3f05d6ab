"""Storage layout for an environment's state."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import SparkSession

from pixelyard.schemas import TABLE_SCHEMAS
from pixelyard.sources.registry import ModelRegistry
from pixelyard.sources.table import Table
from pixelyard.sources.tracking import TrackingStore


@dataclass(frozen=True)
class Workspace:
    """The ``<root>/env-<env>`` folder, containing a tracking store, a model registry and job outputs."""

    spark: SparkSession
    root: str
    env: str = "dev"

    def folder(self, name: str) -> str:
        return f"{self.root}/env-{quote(self.env, safe='')}/{name}"

    @property
    def tracking(self) -> TrackingStore:
        return TrackingStore(self.spark, self.folder("tracking"))

    @property
    def registry(self) -> ModelRegistry:
        return ModelRegistry(self.spark, self.folder("registry"))

    @property
    def results(self) -> Table:
        """The training results table for this workspace."""
        return Table(
            self.spark,
            self.folder("training_results"),
            TABLE_SCHEMAS["training_results"],
        )
