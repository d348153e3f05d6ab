"""Look up saved linear models and networks by URI, and distribute them to scoring tasks, bypassing the driver."""

from __future__ import annotations

import json
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    format_string,
    inline,
    lit,
    md5,
    struct,
    to_json,
    when,
)

from pixelyard.learning.loaders import parse_onnx_network
from pixelyard.learning.models import LinearModel, Model, ModelError
from pixelyard.operators.partitioning import skew_aware_join
from pixelyard.schemas import BATCH_FRAMEWORK
from pixelyard.session import materialize, new_scratch_folder
from pixelyard.sources.file_tree import FileSystemClient, write_file

# Model metadata needed for routing. ``problem`` holds the load error, or null if the model can be loaded.
DESCRIPTION_COLUMNS = (
    "model_uri",
    "framework",
    "height",
    "width",
    "channels",
    "problem",
)

_LINEAR = ".json"
_CHANNELS_LAST = ".nhwc.onnx"
_CHANNELS_FIRST = ".nchw.onnx"


def describe_artifacts(artifacts: DataFrame) -> DataFrame:
    """Add a ``problem`` column that flags linear models whose weights do not match their input size."""
    input_size = col("height").cast("bigint") * col("width") * col("channels")
    is_valid = (array_size("weights") > 0) & forall(
        "weights", lambda row: array_size(array_compact(row)) == input_size
    )
    error_message = format_string(
        "The weights of %s do not match its input size", "model_uri"
    )
    return artifacts.withColumn(
        "problem", when(~is_valid.eqNullSafe(True), error_message)
    )


def describe_networks(networks: DataFrame) -> DataFrame:
    """Parse each ONNX ``content`` and add its input ``height``, ``width`` and ``channels``, or ``problem`` on error."""
    result_type = pa.struct(
        {
            "height": pa.int32(),
            "width": pa.int32(),
            "channels": pa.int32(),
            "problem": pa.string(),
        }
    )

    def parse_input_shape(content: bytes | None, framework: str) -> tuple:
        try:
            return (
                *astuple(parse_onnx_network(content or b"", framework, "").input)[1:],
                None,
            )
        except ModelError as error:
            return None, None, None, str(error)

    @arrow_udf("height int, width int, channels int, problem string")
    def describe(contents: pa.Array, frameworks: pa.Array) -> pa.Array:
        return pa.array(
            list(map(parse_input_shape, contents.to_pylist(), frameworks.to_pylist())),
            result_type,
        )

    return networks.select("*", inline(array(describe("content", "framework"))))


@dataclass(frozen=True)
class SavedModels:
    """Rows of ``model_artifacts`` and ``saved_networks``. If a URI is in both, the network takes precedence."""

    artifacts: DataFrame
    networks: DataFrame | None = None

    def export(self, uris: DataFrame) -> DataFrame:
        """Have tasks write the models with these ``model_uri`` to the shared folder, each as a ``model_file``.

        Returns that column with the ``DESCRIPTION``. Models that nobody asks for are never opened.
        """
        folder = new_scratch_folder(uris.sparkSession, "models")
        uris = uris.select("model_uri").distinct()

        def write_model_files(
            models_df: DataFrame, suffix: Column, content: Column
        ) -> DataFrame:
            file_name = concat(md5("model_uri"), suffix)
            written_df = models_df.withColumn(
                "problem",
                coalesce("problem", write_file(lit(folder), file_name, content)),
            )
            return written_df.select(
                *DESCRIPTION_COLUMNS,
                concat_ws("/", lit(folder), file_name).alias("model_file"),
            )

        linear_df = describe_artifacts(
            skew_aware_join(self.artifacts, uris, ["model_uri"], "left_semi")
        )
        double_casts = {
            "weights": col("weights").cast("array<array<double>>"),
            "bias": col("bias").cast("array<double>"),
        }
        json_content = to_json(
            struct(*self.artifacts.columns), {"ignoreNullFields": "false"}
        ).cast("binary")
        if self.networks is None:
            return materialize(
                write_model_files(
                    linear_df.withColumns(double_casts), lit(_LINEAR), json_content
                )
            )
        networks_df = skew_aware_join(self.networks, uris, ["model_uri"], "left_semi")
        linear_df = linear_df.join(
            networks_df.select("model_uri"), "model_uri", "left_anti"
        )
        suffix = when(col("framework") == BATCH_FRAMEWORK, _CHANNELS_LAST).otherwise(
            _CHANNELS_FIRST
        )
        exported_df = write_model_files(
            describe_networks(networks_df), suffix, col("content")
        )
        return materialize(
            exported_df.union(
                write_model_files(
                    linear_df.withColumns(double_casts), lit(_LINEAR), json_content
                )
            )
        )


def load_model_file(location: str) -> Model:
    """Load an exported ``model_file`` on an executor."""
    content = FileSystemClient().read(location)
    if location.endswith(_LINEAR):
        return LinearModel.from_artifact(Row(**json.loads(content)))
    return parse_onnx_network(
        content,
        BATCH_FRAMEWORK if location.endswith(_CHANNELS_LAST) else "pytorch",
        location,
    )
