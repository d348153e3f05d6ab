"""Model inference and channel histograms over Arrow batches.

``values`` is a numeric array or binary column with one or more complete images per row in HWC (height,
width, channel) order. Scores are returned as one array per image, with one score per class.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from pixelyard.learning.models import RESOURCE_ERRORS, Model, ModelInput, Predictor

# Maximum number of loaded models cached per task.
MODELS_PER_TASK = 32

# Row indices within a batch, paired with the scores for those rows.
ScoredRows = tuple[np.ndarray, pa.Array]


def to_image_matrix(values: pa.Array, image_size: int) -> np.ndarray:
    """Stack the images from all non-null rows into a matrix with one flattened image per row."""
    if pa.types.is_binary(values.type) or pa.types.is_large_binary(values.type):
        return np.frombuffer(
            b"".join(values.drop_null().to_pylist()), np.uint8
        ).reshape(-1, image_size)
    return values.flatten().to_numpy().reshape(-1, image_size)


def _image_offsets(values: pa.Array, image_size: int) -> np.ndarray:
    """Return each row's start offset in the ``to_image_matrix`` output, followed by the final end offset."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return np.concatenate(
        [[0], np.cumsum(lengths.fill_null(0).to_numpy() // image_size)]
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _score_rows(
    predict: Predictor, size: int, values: pa.Array, indices: np.ndarray
) -> list[ScoredRows]:
    """Score the given rows as one batch. On a model error, bisect the batch to isolate and skip the failing rows."""
    batch = values.take(indices)
    images = to_image_matrix(batch, size)
    try:
        scores = predict(images)
    except RESOURCE_ERRORS:
        raise
    except Exception as error:
        if len(indices) > 1:
            return [
                part
                for half in np.array_split(indices, 2)
                for part in _score_rows(predict, size, values, half)
            ]
        logging.getLogger(__name__).warning("The model failed on a row: %r", error)
        return []
    return [
        (
            indices,
            pa.ListArray.from_arrays(
                _image_offsets(batch, size), _matrix_to_list_array(scores)
            ),
        )
    ]


def _merge_in_row_order(parts: list[ScoredRows], num_rows: int) -> pa.Array:
    """Merge partial results into the original row order, with null for unscored rows."""
    if not parts:
        return pa.nulls(num_rows, pa.list_(pa.list_(pa.float64())))
    row_indices = np.concatenate([indices for indices, _ in parts])
    take_indices = np.full(num_rows, -1)
    take_indices[row_indices] = np.arange(len(row_indices))
    return pa.concat_arrays([scores for _, scores in parts]).take(
        pa.array(take_indices, mask=take_indices < 0)
    )


def model_scores(
    values: Column, model_key: Column, load_model: Callable[[str], Model]
) -> Column:
    """Score each row's images with the model identified by ``model_key``; return null where inference fails.

    Models are loaded lazily in each task. A load failure or out-of-memory error fails the task.
    """

    @arrow_udf("array<array<double>>")
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        @lru_cache(MODELS_PER_TASK)
        def get_predictor_and_size(key: str) -> tuple[Predictor, int]:
            model = load_model(key)
            return model.scorer(), model.input.size

        for values, keys in batches:
            parts = []
            for key in keys.filter(values.is_valid()).unique().to_pylist():
                indices = pc.indices_nonzero(
                    pc.and_(values.is_valid(), pc.equal(keys, key))
                ).to_numpy()
                parts += _score_rows(*get_predictor_and_size(key), values, indices)
            yield _merge_in_row_order(parts, len(values))

    return score(values, model_key)


def channel_histograms(values: Column, shape: ModelInput, bins: int) -> Column:
    """Compute per-channel histograms for a column with one image per row.

    Each channel's array holds its counts in equal-width bins from 0 to 256, followed by the sum of its values.
    """

    @arrow_udf("array<array<double>>")
    def compute_histograms(values: pa.Array) -> pa.Array:
        planes = to_image_matrix(values, shape.size).reshape(
            -1, shape.height * shape.width, shape.channels
        )
        planes = (
            planes.transpose(0, 2, 1)
            .reshape(-1, shape.height * shape.width)
            .astype(np.float64)
        )
        bin_ids = (
            np.clip(planes * (bins / 256), 0, bins - 1).astype(np.int64)
            + bins * np.arange(len(planes))[:, None]
        )
        counts = np.bincount(bin_ids.ravel(), minlength=len(planes) * bins).reshape(
            -1, bins
        )
        histograms = _matrix_to_list_array(
            np.column_stack([counts, planes.sum(axis=1)])
        )
        return pa.ListArray.from_arrays(
            _image_offsets(values, shape.size) * shape.channels, histograms
        )

    return compute_histograms(values)
