"""Distributed neural network training by model averaging.

In each epoch, every shard trains a local model on its own Train images, and the models are averaged, weighted by
image count (McMahan et al., 2017, "Communication-Efficient Learning of Deep Networks from
Decentralized Data"). This takes one pass and one weight exchange per epoch. Each shard's RNG is seeded from the
seed, epoch and shard number, so the weights are reproducible across task retries and cluster sizes.
"""

from __future__ import annotations

from functools import partial

import numpy as np

from pixelyard.learning.examples import Examples, Shard, Sums
from pixelyard.learning.history import History, measure
from pixelyard.learning.network import (
    NetworkSettings,
    ForwardPass,
    Weights,
    initialize_weights,
)
from pixelyard.schemas import TRAIN

BATCH_SIZE = 32
# Decay rates of each optimizer's first and second moment estimates. None disables adaptive scaling.
DECAYS = {"adam": (0.9, 0.999), "rmsprop": (0.0, 0.9), "sgd": (0.0, None)}


def train_on_shard(
    settings: NetworkSettings,
    init_weights: Weights,
    images: np.ndarray,
    is_dog: np.ndarray,
    rng: np.random.Generator,
) -> Weights:
    """Run one epoch of mini-batch training on the images and return the updated weights."""
    weights = dict(init_weights)
    first_moment = {}
    second_moment = {}
    beta1, beta2 = DECAYS[settings.optimizer]
    batches = np.array_split(
        rng.permutation(len(images)), max(1, len(images) // BATCH_SIZE)
    )
    for step, indices in enumerate(batches, 1):
        batch = images[indices]
        if settings.augment:
            for i in np.flatnonzero(rng.random(len(indices)) < 0.5):
                _flip_horizontal(images[indices[i]], batch[i])
        forward = ForwardPass(settings, weights, batch, rng)
        for name, gradient in forward.gradients(is_dog[indices]).items():
            first_moment[name] = (
                beta1 * first_moment.get(name, 0) + (1 - beta1) * gradient
            )
            update = first_moment[name] / (1 - beta1**step)
            if beta2 is not None:
                second_moment[name] = (
                    beta2 * second_moment.get(name, 0) + (1 - beta2) * gradient**2
                )
                update /= np.sqrt(second_moment[name] / (1 - beta2**step)) + 1e-7
            weights[name] = weights[name] - settings.lr * update
        for name, batch_stat in forward.statistics.items():
            weights[name] = weights[name] + max(0.1, 2 / (step + 1)) * (
                batch_stat - weights[name]
            )
    return weights


def _flip_horizontal(image: np.ndarray, out: np.ndarray) -> None:
    """Write the flipped image to ``out`` one channel at a time, as NumPy is slow on inner loops of three values."""
    for channel in range(image.shape[2]):
        out[:, :, channel] = image[:, ::-1, channel]


def _compute_shard_sums(
    settings: NetworkSettings,
    weights: Weights,
    draw: tuple[int, int] | None,
    shard: Shard,
) -> Sums:
    """Evaluate the weights on a shard. If ``draw`` is a (seed, epoch) pair, also train them for one epoch."""
    shape = (-1, settings.img_size, settings.img_size, 3)

    def predict_logits(pixels: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            pixels.reshape(shape), max(1, len(pixels) // BATCH_SIZE)
        )
        return np.concatenate(
            [ForwardPass(settings, weights, batch).logits for batch in batches]
        )

    sums = {"measures": measure(shard, predict_logits)}
    pixels, is_dog = shard.of(TRAIN)
    if draw is not None and len(pixels):
        rng = np.random.default_rng([*draw, shard.number])
        local_weights = train_on_shard(
            settings, weights, pixels.reshape(shape), is_dog, rng
        )
        sums |= {name: array * len(pixels) for name, array in local_weights.items()}
    return sums


def fit_network(
    examples: Examples, settings: NetworkSettings, epochs: int, seed: int = 7
) -> tuple[Weights, History]:
    """Train a network. The examples must match ``settings.img_size`` and have a non-empty Train split."""
    weights, history = initialize_weights(settings, seed), History()
    sums = examples.total(partial(_compute_shard_sums, settings, weights, (seed, 0)))
    for epoch in range(1, epochs + 1):
        weights = {
            name: (sums[name] / examples.count(TRAIN))
            .astype(np.float32)
            .reshape(array.shape)
            for name, array in weights.items()
        }
        sums = examples.total(
            partial(
                _compute_shard_sums,
                settings,
                weights,
                (seed, epoch) if epoch < epochs else None,
            )
        )
        history.add_epoch(sums["measures"])
    return weights, history
