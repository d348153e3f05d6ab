"""Models used by scoring jobs: linear models from the registry table and networks saved as files.

Both types provide a ``scorer``: a function that maps a matrix of flattened images (one per row, in height, width,
channel order) to a matrix with one score per class. Every scoring job accepts either type.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import Row

from pixelyard.schemas import BATCH_FRAMEWORK

Predictor = Callable[[np.ndarray], np.ndarray]
# A loader takes a saved network's location and returns a predictor that outputs one row of scores per image.
Loader = Callable[[str], Predictor]

# Infrastructure errors. They do not indicate a bad request, and must fail the task so that Spark retries it.
RESOURCE_ERRORS = (MemoryError, OSError)


class ModelError(RuntimeError):
    """A model is missing or cannot be loaded. Unlike a bad request, this fails the job."""


@dataclass(frozen=True)
class ModelInput:
    """A model's input spec: fixed image dimensions and the framework that determines their layout."""

    framework: str
    height: int
    width: int
    channels: int

    @property
    def takes_batches(self) -> bool:
        return self.framework == BATCH_FRAMEWORK

    @property
    def size(self) -> int:
        return self.height * self.width * self.channels


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear classifier. Each class score is the dot product of its weights and the raw pixels, plus its bias.

    ``weights`` has one row per class in height, width, channel order, regardless of framework. Transposing the
    weights once avoids transposing every image.
    """

    input: ModelInput
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def from_artifact(cls, artifact: Row) -> LinearModel:
        """Load a model from a ``model_artifacts`` row."""
        shape = ModelInput(
            artifact.framework, artifact.height, artifact.width, artifact.channels
        )
        n_classes = len(artifact.weights)
        bias = artifact.bias or [0.0] * n_classes
        has_valid_dims = (
            min(shape.height, shape.width, shape.channels, n_classes) > 0
            and len(bias) == n_classes
        )
        if not has_valid_dims or any(
            row is None or len(row) != shape.size or None in row
            for row in artifact.weights
        ):
            raise ModelError(
                f"The weights of {artifact.model_uri} do not match its input size"
            )
        weights = np.array(artifact.weights, dtype=np.float64)
        if not shape.takes_batches:
            weights = (
                weights.reshape(n_classes, shape.channels, -1)
                .transpose(0, 2, 1)
                .reshape(n_classes, -1)
            )
        return cls(shape, weights, np.array(bias, dtype=np.float64))

    def to_artifact(self, model_uri: str) -> tuple:
        """Convert the model to a ``model_artifacts`` row."""
        shape, weights = self.input, self.weights
        if not shape.takes_batches:
            weights = (
                weights.reshape(len(weights), -1, shape.channels)
                .transpose(0, 2, 1)
                .reshape(weights.shape)
            )
        return model_uri, *astuple(shape), weights.tolist(), self.bias.tolist()

    def scorer(self) -> Predictor:
        # Unlike a BLAS product, einsum sums every row in the same order, so identical images get identical scores.
        return (
            lambda images: np.einsum(
                "pv,cv->pc", np.asarray(images, np.float64), self.weights
            )
            + self.bias
        )


@dataclass(frozen=True)
class SavedNetwork:
    """A user-supplied model. It receives unscaled float32 batches in its framework's layout."""

    input: ModelInput
    location: str
    loader: Loader
    batch_size: int = 64

    def scorer(self) -> Predictor:
        """Load and smoke-test the network. Raises ``ModelError`` if the black, grey and noise test images all fail."""
        predict = self.loader(self.location)
        shape = self.input

        def score_batch(images: np.ndarray) -> np.ndarray:
            batch = images.reshape(-1, shape.height, shape.width, shape.channels)
            batch = batch if shape.takes_batches else batch.transpose(0, 3, 1, 2)
            scores = np.asarray(
                predict(np.ascontiguousarray(batch, np.float32)), np.float64
            )
            if (
                scores.ndim != 2
                or len(scores) != len(batch)
                or not scores.size
                or not np.isfinite(scores).all()
            ):
                raise ValueError(
                    "The model did not give a row of finite scores per picture"
                )
            return scores

        def score(images: np.ndarray) -> np.ndarray:
            starts = range(0, len(images), self.batch_size)
            return np.concatenate(
                [
                    score_batch(images[start : start + self.batch_size])
                    for start in starts
                ]
            )

        noise = np.random.default_rng(0).integers(0, 256, (3, shape.size))
        for test_image in (np.zeros(shape.size), np.full(shape.size, 128), *noise):
            try:
                score_batch(test_image)
                return score
            except RESOURCE_ERRORS:
                raise
            except Exception as error:
                last_error = error
        raise ModelError(
            f"The network at {self.location} fails on every trial picture"
        ) from last_error


Model = LinearModel | SavedNetwork


@dataclass(frozen=True)
class ServedModel:
    """A specific version of a registered model."""

    name: str
    version: int
    uri: str
    model: Model
