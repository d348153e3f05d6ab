"""Per-epoch classifier metrics and their conversion to a loggable training result."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

import numpy as np

from pixelyard.learning.examples import Shard
from pixelyard.schemas import EPOCH_METRICS, SPLITS


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def measure(
    shard: Shard, predict_logits: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the shard's image count, correct prediction count and total log loss for each split."""
    split_metrics = []
    for split in SPLITS:
        pixels, is_dog = shard.of(split)
        logits = predict_logits(pixels) if len(pixels) else np.empty(0)
        losses = np.logaddexp(0, np.where(is_dog, -logits, logits))
        split_metrics.append(
            [len(pixels), np.sum((logits > 0) == is_dog), losses.sum()]
        )
    return np.array(split_metrics)


@dataclass
class History:
    """Per-epoch training and validation metrics, plus the final test accuracy. Metrics of an empty split are NaN."""

    accuracy: list[float] = field(default_factory=list)
    val_accuracy: list[float] = field(default_factory=list)
    loss: list[float] = field(default_factory=list)
    val_loss: list[float] = field(default_factory=list)
    test_acc: float = np.nan
    start_time: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )

    def add_epoch(self, metric_sums: np.ndarray) -> None:
        """Record one epoch's metrics from the output of ``measure`` summed over all shards."""
        counts, correct, losses = metric_sums.reshape(len(SPLITS), 3).T
        counts = np.where(counts > 0, counts, np.nan)
        train_acc, val_acc, self.test_acc = (correct / counts).tolist()
        train_loss, val_loss, _ = (losses / counts).tolist()
        self.accuracy.append(train_acc)
        self.val_accuracy.append(val_acc)
        self.loss.append(train_loss)
        self.val_loss.append(val_loss)

    def to_result(
        self, run_id: str, exp_name: str, params: Mapping[str, object], model_uri: str
    ) -> tuple:
        """Convert the history to a ``training_results`` row."""
        curves = {name: getattr(self, name) for name in EPOCH_METRICS.values()}
        param_pairs = [(name, str(value)) for name, value in params.items()]
        return (
            run_id,
            exp_name,
            self.start_time,
            curves,
            self.test_acc,
            param_pairs,
            model_uri,
        )
