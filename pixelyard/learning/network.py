"""Forward pass and backpropagation over one batch for a small network defined by a run's hyperparameters.

A strided convolution with ReLU downsamples the whole image to a feature map. It is followed by convolution blocks
(3 x 3, ReLU, 2 x 2 average pooling), one dense layer with optional batch normalisation and dropout, and a single
output: the Dog logit.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, fields

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pixelyard.learning.history import sigmoid

# Number of convolution blocks per model type. A residual block adds its input to its output.
BLOCKS = {"mlp": 0, "cnn": 1, "cnn_deep": 2, "residual": 2}
OPTIMIZERS = ("adam", "rmsprop", "sgd")
FILTERS = 12

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters logged with a run. ``grid_size`` is the side length of the first layer's feature map, and
    ``shard_rows`` is the number of images per shard. Each shard trains a local model before model averaging.
    """

    model_type: str = "cnn"
    img_size: int = 200
    augment: bool = True
    optimizer: str = "adam"
    dropout: float = 0.2
    dense_units: int = 64
    bath_norm: bool = True
    lr: float = 0.003
    grid_size: int = 20
    shard_rows: int = 512

    def __post_init__(self) -> None:
        if self.model_type not in BLOCKS or self.optimizer not in OPTIMIZERS:
            raise ValueError(
                f"The model type must be one of {list(BLOCKS)} and the optimizer one of {OPTIMIZERS}"
            )
        if not 0 <= self.dropout < 1:
            raise ValueError("Dropout must lie in [0, 1)")
        if self.grid_size % 2 ** BLOCKS[self.model_type]:
            raise ValueError("grid_size must halve once per convolution block")

    @property
    def stride(self) -> int:
        """The stride and kernel size of the first layer. Images are padded to a multiple of the stride."""
        return -(-self.img_size // self.grid_size)

    @classmethod
    def from_params(cls, params: Mapping[str, str]) -> NetworkSettings:
        """Parse logged run parameters, such as ``Adam`` or ``128.0``. Empty or missing values use the defaults."""
        parsers = {
            "str": str,
            "float": float,
            "int": lambda text: int(float(text)),
            "bool": "true".__eq__,
        }
        cleaned = {name: value.strip().lower() for name, value in params.items()}
        return cls(
            **{
                f.name: parsers[f.type](cleaned[f.name])
                for f in fields(cls)
                if cleaned.get(f.name)
            }
        )


def initialize_weights(settings: NetworkSettings, seed: int) -> Weights:
    """Create the initial weights using He initialisation."""
    n_blocks = BLOCKS[settings.model_type]
    units = settings.dense_units
    layer_shapes = {"strided": (3 * settings.stride**2, FILTERS)}
    layer_shapes |= {
        f"conv{block}": (9 * FILTERS, FILTERS) for block in range(n_blocks)
    }
    layer_shapes |= {
        "dense": (settings.grid_size**2 // 4**n_blocks * FILTERS, units),
        "output": (units, 1),
    }
    rng = np.random.default_rng(seed)
    weights = {
        name: rng.normal(0, np.sqrt(2 / shape[0]), shape)
        for name, shape in layer_shapes.items()
    }
    weights["strided"] *= settings.stride
    weights |= {
        f"{name}_bias": np.zeros(shape[1]) for name, shape in layer_shapes.items()
    }
    if settings.bath_norm:
        weights |= {"scale": np.ones(units), "shift": np.zeros(units)}
        weights |= {"mean": np.zeros(units), "variance": np.ones(units)}
    return {name: array.astype(np.float32) for name, array in weights.items()}


class ForwardPass:
    """A forward pass over one batch. Passing ``rng`` enables training mode and gradient computation."""

    def __init__(
        self,
        settings: NetworkSettings,
        weights: Weights,
        images: np.ndarray,
        rng: np.random.Generator | None = None,
    ):
        self._weights, self._random = weights, rng
        self._backward: list[Callable[[np.ndarray], np.ndarray]] = []
        self._gradients: Weights = {}
        self.statistics: Weights = {}

        x = self._relu(
            self._convolve_strided(images, settings.grid_size, settings.stride)
        )
        for block in range(BLOCKS[settings.model_type]):
            is_residual = settings.model_type == "residual" and block > 0
            x = self._pool(self._relu(self._convolve(x, f"conv{block}", is_residual)))
        x = self._dense(x, "dense")
        x = self._relu(self._normalise(x) if settings.bath_norm else x)
        if rng is not None:
            x = self._mask(
                x, (rng.random(x.shape) >= settings.dropout) / (1 - settings.dropout)
            )
        self.logits = self._dense(x, "output")[:, 0]
        if rng is None:
            # The backward closures form a reference cycle that would keep all activations alive until the GC runs.
            self._backward.clear()

    def gradients(self, is_dog: np.ndarray) -> Weights:
        """Backpropagate the batch's mean log loss and return the weight gradients."""
        grad = ((sigmoid(self.logits) - is_dog) / len(is_dog))[:, None]
        while self._backward:
            grad = self._backward.pop()(grad)
        return self._gradients

    def _record(self, name: str, inputs: np.ndarray, grad: np.ndarray) -> None:
        self._gradients |= {name: inputs.T @ grad, f"{name}_bias": grad.sum(axis=0)}

    def _dense(self, x: np.ndarray, name: str) -> np.ndarray:
        inputs = x.reshape(len(x), -1)
        kernel = self._weights[name]

        def backward(grad: np.ndarray) -> np.ndarray:
            self._record(name, inputs, grad)
            return (grad @ kernel.T).reshape(x.shape)

        self._backward.append(backward)
        return inputs @ kernel + self._weights[f"{name}_bias"]

    def _convolve_strided(
        self, images: np.ndarray, grid_size: int, stride: int
    ) -> np.ndarray:
        """Convolve one image at a time for CPU cache locality. Only training mode buffers the whole batch's inputs."""
        kernel = self._weights["strided"]
        n_buffers = 1 if self._random is None else len(images)
        inputs = np.empty((n_buffers, grid_size * grid_size, len(kernel)), kernel.dtype)
        outputs = np.empty((len(images), grid_size * grid_size, FILTERS), kernel.dtype)
        for i, image in enumerate(images):
            cells = inputs[i % n_buffers]
            cells[:] = _extract_grid_cells(image, grid_size, stride)
            cells -= 127.5
            # Divide by the stride to keep the effective step size comparable to layers with a smaller fan-in.
            cells /= 255 * stride
            np.matmul(cells, kernel, out=outputs[i])
        inputs = inputs.reshape(-1, len(kernel))
        self._backward.append(
            lambda grad: self._record("strided", inputs, grad.reshape(-1, FILTERS))
        )
        return (outputs + self._weights["strided_bias"]).reshape(
            -1, grid_size, grid_size, FILTERS
        )

    def _convolve(self, x: np.ndarray, name: str, is_residual: bool) -> np.ndarray:
        inputs = _extract_patches(x)
        kernel = self._weights[name]

        def backward(grad: np.ndarray) -> np.ndarray:
            self._record(name, inputs, grad.reshape(-1, FILTERS))
            flipped_kernel = (
                kernel.reshape(9, -1, FILTERS)[::-1]
                .transpose(0, 2, 1)
                .reshape(9 * FILTERS, -1)
            )
            return (_extract_patches(grad) @ flipped_kernel).reshape(x.shape) + (
                grad if is_residual else 0
            )

        self._backward.append(backward)
        outputs = (inputs @ kernel + self._weights[f"{name}_bias"]).reshape(
            *x.shape[:3], FILTERS
        )
        return outputs + x if is_residual else outputs

    def _pool(self, x: np.ndarray) -> np.ndarray:
        self._backward.append(
            lambda grad: (grad / 4).repeat(2, axis=1).repeat(2, axis=2)
        )
        row_sums = x[:, ::2] + x[:, 1::2]
        return (row_sums[:, :, ::2] + row_sums[:, :, 1::2]) / 4

    def _relu(self, x: np.ndarray) -> np.ndarray:
        return self._mask(x, x > 0)

    def _mask(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        mask = mask.astype(x.dtype)
        self._backward.append(lambda grad: grad * mask)
        return x * mask

    def _normalise(self, x: np.ndarray) -> np.ndarray:
        if self._random is not None:
            self.statistics = {"mean": x.mean(axis=0), "variance": x.var(axis=0)}
        stats = self.statistics or self._weights
        std = np.sqrt(stats["variance"] + 1e-5)
        x_norm = (x - stats["mean"]) / std

        def backward(grad: np.ndarray) -> np.ndarray:
            self._gradients |= {
                "scale": (grad * x_norm).sum(axis=0),
                "shift": grad.sum(axis=0),
            }
            centred_grad = (
                grad - grad.mean(axis=0) - x_norm * (grad * x_norm).mean(axis=0)
            )
            return centred_grad * self._weights["scale"] / std

        self._backward.append(backward)
        return x_norm * self._weights["scale"] + self._weights["shift"]


def _extract_grid_cells(image: np.ndarray, grid_size: int, stride: int) -> np.ndarray:
    """Return one row per grid cell, containing its ``stride`` x ``stride`` pixels."""
    if total_padding := grid_size * stride - len(image):
        padding = (total_padding // 2, total_padding - total_padding // 2)
        image = np.pad(image, [padding, padding, (0, 0)], "edge")
    # Copying each cell row as a single void element is much faster than copying its individual values.
    cell_rows = (
        image.ravel()
        .view(f"V{stride * 3 * image.itemsize}")
        .reshape(grid_size, stride, grid_size)
    )
    return (
        cell_rows.swapaxes(1, 2)
        .ravel()
        .view(image.dtype)
        .reshape(grid_size * grid_size, -1)
    )


def _extract_patches(x: np.ndarray) -> np.ndarray:
    """Return one row per pixel, containing its 3 x 3 neighbourhood (im2col)."""
    windows = sliding_window_view(
        np.pad(x, [(0, 0), (1, 1), (1, 1), (0, 0)]), (3, 3), axis=(1, 2)
    )
    return windows.transpose(0, 1, 2, 4, 5, 3).reshape(-1, 9 * x.shape[3])
