"""Model registry: numbered versions per model name, and the artifacts they reference."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, desc, lit, lower, md5, when

from pixelyard.learning.loaders import (
    NETWORK_FILE,
    parse_onnx_network,
    read_native_network,
)
from pixelyard.learning.models import (
    LinearModel,
    Loader,
    Model,
    ModelError,
    ModelInput,
    SavedNetwork,
    ServedModel,
)
from pixelyard.operators.versions import assign_next_versions
from pixelyard.schemas import TABLE_SCHEMAS
from pixelyard.session import create_local_dataframe, materialize, run_concurrently
from pixelyard.sources.file_tree import read_tree
from pixelyard.sources.inputs import table_path
from pixelyard.sources.saved_models import SavedModels, describe_networks
from pixelyard.sources.table import Table


@dataclass(frozen=True)
class NetworkFiles:
    """Network files read by a loader; see ``learning.loaders``. A relative ``model_uri`` resolves against ``root``."""

    loader: Loader
    input: ModelInput
    root: str = ""


# Sources for resolving model URIs: ``model_artifacts`` rows, those rows plus saved networks, or user-provided files.
ArtifactSource = DataFrame | SavedModels | NetworkFiles


def find_version(versions: DataFrame, name: str, version: int | None = None) -> Row:
    """Return the registry row for a model version, defaulting to the latest."""
    matching_df = versions.filter(col("model_name") == name)
    if version is not None:
        matching_df = matching_df.filter(col("version") == version)
    version_row = matching_df.orderBy(desc("version")).first()
    if version_row is None:
        raise ModelError(
            f"{name} is not registered"
            + ("" if version is None else f" at version {version}")
        )
    return version_row


def get_last_release(versions: DataFrame, name: str) -> tuple[int | None, Column]:
    """Return the model's previous version number, if any, and the registration time of its latest version."""
    latest = find_version(versions, name)
    older_df = versions.filter(
        (col("model_name") == name) & (col("version") < latest.version)
    )
    return older_df.agg(F.max("version")).first()[0], lit(
        latest.registered_at.isoformat()
    ).cast("timestamp_ntz")


def load_artifact(artifacts: ArtifactSource, model_uri: str) -> Model:
    """Load the model stored at ``model_uri``."""
    if isinstance(artifacts, NetworkFiles):
        location = (
            model_uri
            if ":/" in model_uri
            else posixpath.join(artifacts.root, model_uri)
        )
        return SavedNetwork(artifacts.input, location, artifacts.loader)
    if isinstance(artifacts, SavedModels):
        networks = artifacts.networks
        if networks is not None and (
            network_row := networks.filter(col("model_uri") == model_uri).first()
        ):
            return parse_onnx_network(
                bytes(network_row.content), network_row.framework, model_uri
            )
        if model_uri.endswith(f"/{NETWORK_FILE}"):
            return read_native_network(model_uri)
        artifacts = artifacts.artifacts
    artifact = artifacts.filter(col("model_uri") == model_uri).first()
    if artifact is None:
        raise ModelError(f"No model is saved at {model_uri}")
    return LinearModel.from_artifact(artifact)


def load_model(
    versions: DataFrame,
    artifacts: ArtifactSource,
    name: str,
    version: int | None = None,
) -> ServedModel:
    """Load a model version, defaulting to the latest. Never falls back to an older version."""
    version_row = find_version(versions, name, version)
    return ServedModel(
        name,
        version_row.version,
        version_row.model_uri,
        load_artifact(artifacts, version_row.model_uri),
    )


def load_models(
    versions: DataFrame, artifacts: ArtifactSource, names: Sequence[str]
) -> list[ServedModel]:
    """Load the latest version of each named model."""
    return run_concurrently(
        versions.sparkSession,
        [partial(load_model, versions, artifacts, name) for name in names],
    )


@dataclass(frozen=True)
class ModelRegistry:
    """A writable model registry."""

    spark: SparkSession
    root: str

    @property
    def versions(self) -> Table:
        return self._table("model_versions")

    @property
    def artifacts(self) -> Table:
        return self._table("model_artifacts", key=["model_uri"])

    @property
    def networks(self) -> Table:
        return Table(
            self.spark,
            f"{self.root}/saved_networks",
            TABLE_SCHEMAS["saved_networks"],
            ["model_uri"],
            wide=True,
        )

    def saved(self) -> SavedModels:
        """Return all linear models and networks stored in the registry."""
        return SavedModels(
            self.artifacts.read(),
            self.networks.read() if self.networks.commits.live() else None,
        )

    def adopt(
        self, folder: str, names: Sequence[str] = ("model_versions", "model_artifacts")
    ) -> ModelRegistry:
        """Initialize empty tables from the existing tables in ``folder``, without copying data."""
        for name in names:
            table = self._table(name)
            if not table.commits.live():
                table.adopt(table_path(folder, name))
        return self

    def save(self, models: Mapping[str, LinearModel]) -> None:
        """Upsert model artifacts by URI."""
        rows = [model.to_artifact(uri) for uri, model in models.items()]
        self.artifacts.upsert(
            create_local_dataframe(self.spark, rows, TABLE_SCHEMAS["model_artifacts"])
        )

    def register(self, candidates: DataFrame, tag: str = "") -> None:
        """Register each candidate as its model's next version, in one atomic commit. See ``assign_next_versions``."""
        self.versions.append(
            assign_next_versions(self.versions.read(), candidates), tag
        )

    def register_networks(self, networks: DataFrame) -> DataFrame:
        """Store ``saved_networks`` rows and register each under its ``model_name``, in ``saved_at`` order.

        Returns ``model_uri``, ``model_name`` and ``problem`` for networks that are unnamed or fail to load. Existing
        URIs are not overwritten, and no version is added if the URI is already registered under that name.
        """
        self.networks.append(self.networks.missing(networks))
        name_error = when(
            coalesce("model_name", lit("")) == "", "The network has no name"
        )
        validated_df = describe_networks(networks).withColumn(
            "problem", coalesce("problem", name_error)
        )
        validated_df = materialize(
            validated_df.select("model_uri", "model_name", "problem", "saved_at")
        )
        run_columns = {
            "run_id": lit(None).cast("string"),
            "start_time": col("saved_at"),
        }
        candidates_df = validated_df.filter(col("problem").isNull()).withColumns(
            run_columns
        )
        self.versions.append(
            assign_next_versions(
                self.versions.read(), candidates_df, known_by="model_uri"
            )
        )
        return validated_df.filter(col("problem").isNotNull()).drop("saved_at")

    def register_folder(
        self, folder: str, name: str, framework: str = "pytorch"
    ) -> DataFrame:
        """Find ONNX files recursively under ``folder`` and pass them to ``register_networks``. No run is required.

        Each URI combines the file's path and content hash, so overwriting a file does not affect earlier versions.
        """
        files_df = read_tree(self.spark, folder).filter(lower("path").endswith(".onnx"))
        if files_df.drop("content").isEmpty():
            raise ModelError(f"There is no .onnx file in {folder}")
        columns = (
            concat_ws("#", "path", md5("content")),
            lit(name),
            lit(framework),
            "modified_at",
            "content",
        )
        return self.register_networks(
            materialize(files_df.select(*columns).toDF(*self.networks.read().columns))
        )

    def load(self, name: str, version: int | None = None) -> ServedModel:
        """Load a model version, defaulting to the latest."""
        return load_model(self.versions.read(), self.saved(), name, version)

    def _table(self, name: str, key: Sequence[str] = ()) -> Table:
        return Table(self.spark, f"{self.root}/{name}", TABLE_SCHEMAS[name], key)
