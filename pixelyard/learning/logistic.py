"""Dog vs. Cat logistic regression on pixel values, using exact full-batch gradients over the Train split.

Spark ML's estimator records no validation curve and fits one configuration at a time. Here a single pass per
epoch covers every trial in a hyperparameter sweep and also evaluates the previous epoch's weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np

from pixelyard.learning.examples import Examples, Shard, Sums
from pixelyard.learning.history import History, measure, sigmoid
from pixelyard.learning.models import LinearModel, ModelInput
from pixelyard.schemas import TRAIN

FRAMEWORK = "numpy"
GRADIENT_DESCENT = "gradient_descent"
NEWTON = "newton"


@dataclass(frozen=True)
class LogisticSettings:
    """Trial hyperparameters. Newton's method needs few passes but builds the full Hessian, so use it on small images."""

    optimizer: str = NEWTON
    lr: float = 1.0
    l2: float = 1e-3

    def __post_init__(self) -> None:
        if self.optimizer not in (GRADIENT_DESCENT, NEWTON):
            raise ValueError(f"Unknown optimizer {self.optimizer!r}")
        if self.optimizer == NEWTON and self.l2 <= 0:
            raise ValueError("Newton's method needs a positive l2 penalty")

    def __str__(self) -> str:
        return f"logistic, optimizer={self.optimizer}, lr={self.lr}, l2={self.l2}"


class FitResult(NamedTuple):
    """A trained model, its training history and the parameters to log with it."""

    model: LinearModel
    history: History
    params: dict[str, object]


def _build_features(pixels: np.ndarray) -> np.ndarray:
    return np.column_stack([pixels / 255 - 0.5, np.ones(len(pixels))])


def _compute_shard_sums(
    trials: Sequence[LogisticSettings], weights: np.ndarray, learn: bool, shard: Shard
) -> Sums:
    shard = replace(shard, pixels=_build_features(shard.pixels))
    features, is_dog = shard.of(TRAIN)
    sums = {}
    for i, (settings, trial_weights) in enumerate(zip(trials, weights)):
        sums[f"measures{i}"] = measure(shard, partial(np.inner, trial_weights))
        if learn:
            p_dog = sigmoid(features @ trial_weights)
            sums[f"gradient{i}"] = (p_dog - is_dog) @ features
            if settings.optimizer == NEWTON:
                sums[f"curvature{i}"] = (features.T * (p_dog * (1 - p_dog))) @ features
    return sums


def fit_logistic(
    examples: Examples, trials: Sequence[LogisticSettings], epochs: int
) -> list[FitResult]:
    """Fit one model per trial, starting from zero weights. All trials share ``epochs + 1`` passes over the data."""
    shape = ModelInput(FRAMEWORK, examples.height, examples.width, 3)
    weights = np.zeros((len(trials), shape.size + 1))
    histories = [History() for _ in trials]
    n_train = max(1, examples.count(TRAIN))

    sums = examples.total(partial(_compute_shard_sums, trials, weights, True))
    for epoch in range(1, epochs + 1):
        for i, settings in enumerate(trials):
            step = sums[f"gradient{i}"] / n_train + settings.l2 * weights[i]
            if settings.optimizer == NEWTON:
                hessian = sums[f"curvature{i}"].reshape(len(step), -1) / n_train
                step = np.linalg.solve(hessian + settings.l2 * np.eye(len(step)), step)
            weights[i] -= settings.lr * step
        sums = examples.total(
            partial(_compute_shard_sums, trials, weights, epoch < epochs)
        )
        for i, history in enumerate(histories):
            history.add_epoch(sums[f"measures{i}"])
    return [
        FitResult(
            _to_linear_model(shape, trial_weights),
            history,
            _build_run_params(shape, settings),
        )
        for trial_weights, history, settings in zip(weights, histories, trials)
    ]


def _to_linear_model(shape: ModelInput, weights: np.ndarray) -> LinearModel:
    """Build a model with feature scaling folded into its weights. The Cat score is 0; the Dog score is the logit."""
    coefs, intercept = weights[:-1], weights[-1]
    return LinearModel(
        shape,
        np.stack([0 * coefs, coefs / 255]),
        np.array([0, intercept - coefs.sum() / 2]),
    )


def _build_run_params(
    shape: ModelInput, settings: LogisticSettings
) -> dict[str, object]:
    network_params = {
        "augment": False,
        "dropout": 0.0,
        "dense_units": 0,
        "bath_norm": False,
    }
    return {
        "model_type": "logistic",
        "img_size": f"{shape.height}x{shape.width}",
        **network_params,
        **asdict(settings),
    }
