"""Loaders for saved neural networks.

A loader takes a model's location and returns a function that maps a batch of images to one row of class scores
per image. Any function with that signature can be used as a loader. Each loader imports its runtime lazily.
"""

from __future__ import annotations

import io
import json
from dataclasses import asdict

import numpy as np

from pixelyard.learning.models import (
    RESOURCE_ERRORS,
    ModelError,
    ModelInput,
    Predictor,
    SavedNetwork,
)
from pixelyard.learning.network import NetworkSettings, ForwardPass, Weights
from pixelyard.schemas import BATCH_FRAMEWORK
from pixelyard.sources.file_tree import FileSystemClient

NETWORK_FILE = "network.npz"


def serialize_network(settings: NetworkSettings, weights: Weights) -> bytes:
    """Serialize a network's settings and weights to the ``.npz`` format read by ``load_network``."""
    buffer = io.BytesIO()
    np.savez(buffer, settings=json.dumps(asdict(settings)), **weights)
    return buffer.getvalue()


def _read_network(location: str) -> tuple[NetworkSettings, Weights]:
    weights = dict(np.load(io.BytesIO(FileSystemClient().read(location))))
    return NetworkSettings(**json.loads(str(weights.pop("settings")))), weights


def load_network(location: str) -> Predictor:
    """Load a network trained by this library. It expects channels-first images of its ``img_size``."""
    settings, weights = _read_network(location)

    def predict(images: np.ndarray) -> np.ndarray:
        logits = ForwardPass(settings, weights, images.transpose(0, 2, 3, 1)).logits
        return np.column_stack([np.zeros_like(logits), logits])

    return predict


def read_native_network(location: str) -> SavedNetwork:
    """Return a ``SavedNetwork`` for a network trained by this library, reading the input shape from its file."""
    img_size = _read_network(location)[0].img_size
    return SavedNetwork(
        ModelInput("numpy", img_size, img_size, 3), location, load_network
    )


def _create_onnx_session(content: bytes):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Use one thread because Spark already runs one task per core. Errors are raised, so skip logging them.
    options.intra_op_num_threads, options.log_severity_level = 1, 4
    try:
        return onnxruntime.InferenceSession(
            content, options, providers=["CPUExecutionProvider"]
        )
    except Exception as error:
        _raise_if_out_of_resources(error)
        raise ModelError(f"Not a complete ONNX network: {error}") from error


def _raise_if_out_of_resources(error: Exception) -> None:
    """Re-raise resource errors, converting ONNX Runtime's own out-of-memory exceptions to ``MemoryError``."""
    if isinstance(error, RESOURCE_ERRORS):
        raise error
    if "bad_alloc" in str(error) or "Failed to allocate" in str(error):
        raise MemoryError(str(error)) from error


def _create_onnx_predictor(content: bytes) -> Predictor:
    session = _create_onnx_session(content)

    def predict(images: np.ndarray) -> np.ndarray:
        try:
            return session.run(None, {session.get_inputs()[0].name: images})[0]
        except Exception as error:
            _raise_if_out_of_resources(error)
            raise

    return predict


def load_onnx(location: str) -> Predictor:
    """Load a single-input ONNX model, as exported by common training frameworks. Requires ``onnxruntime``."""
    return _create_onnx_predictor(FileSystemClient().read(location))


def parse_onnx_network(content: bytes, framework: str, model_uri: str) -> SavedNetwork:
    """Parse an ONNX model and its declared input shape. Raises ``ModelError`` unless it maps images to scores."""
    session = _create_onnx_session(content)
    io_specs = [*session.get_inputs(), *session.get_outputs()]
    if [(spec.type, len(spec.shape)) for spec in io_specs] != [
        ("tensor(float)", 4),
        ("tensor(float)", 2),
    ]:
        raise ModelError(
            "The network must have one input of pictures and one output of scores, at single precision"
        )
    dims = io_specs[0].shape[1:]
    if not all(isinstance(dim, int) and dim > 0 for dim in dims):
        raise ModelError("The network does not declare the size of its pictures")
    shape = ModelInput(
        framework, *(dims if framework == BATCH_FRAMEWORK else [*dims[1:], dims[0]])
    )
    return SavedNetwork(shape, model_uri, lambda _: _create_onnx_predictor(content))


def load_torchscript(location: str) -> Predictor:
    """Load a model saved with ``torch.jit.save``. Requires ``torch``."""
    import torch

    network = torch.jit.load(
        io.BytesIO(FileSystemClient().read(location)), map_location="cpu"
    ).eval()

    def predict(images: np.ndarray) -> np.ndarray:
        with torch.inference_mode():
            return network(torch.from_numpy(images)).numpy()

    return predict


def load_keras(location: str) -> Predictor:
    """Load a model saved with ``keras.Model.save``. Requires ``keras`` and a path mounted on every executor."""
    import keras

    return keras.models.load_model(location, compile=False).predict_on_batch


LOADERS = {
    "network": load_network,
    "onnx": load_onnx,
    "torchscript": load_torchscript,
    "keras": load_keras,
}
