"""NumPy forward and backward passes that a task runs on one batch of windows.

The network is two GRU layers (Cho et al., 2014), two ReLU layers and a linear output.
Batches are laid out as (step, feature, window), which keeps every gate contiguous in memory.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from ebbcast.model.recurrence import (
    SIGNAL_SCALE,
    ForwardRunner,
    UnrolledLayers,
    sample_dropout_mask,
)

DENSE_LAYERS = ("dense_1", "dense_2", "output")

# Scale factors for the initial input weights of the target and of all other features, tuned on validation loss.
TARGET_GAIN, OTHER_GAIN = 3.0, 0.1


def tensor_shapes(
    feature_count: int, widths: Sequence[int]
) -> dict[str, tuple[int, ...]]:
    """Return the shapes of a network's twelve tensors. GRU columns are split in thirds: update, reset, candidate."""
    gru_1_units, gru_2_units, dense_1_units, dense_2_units = widths
    return {
        "gru_1/kernel": (feature_count, 3 * gru_1_units),
        "gru_1/recurrent": (gru_1_units, 3 * gru_1_units),
        "gru_1/bias": (2, 3 * gru_1_units),
        "gru_2/kernel": (gru_1_units, 3 * gru_2_units),
        "gru_2/recurrent": (gru_2_units, 3 * gru_2_units),
        "gru_2/bias": (2, 3 * gru_2_units),
        "dense_1/kernel": (gru_2_units, dense_1_units),
        "dense_1/bias": (dense_1_units,),
        "dense_2/kernel": (dense_1_units, dense_2_units),
        "dense_2/bias": (dense_2_units,),
        "output/kernel": (dense_2_units, 1),
        "output/bias": (1,),
    }


class Network:
    """Layer widths and one flat vector of weights, in the order of ``tensor_shapes``."""

    def __init__(self, feature_count: int, widths: Sequence[int], weights: np.ndarray):
        self.feature_count = feature_count
        self.widths = tuple(widths)
        self.weights = weights

    @classmethod
    def fresh(
        cls,
        feature_count: int,
        widths: Sequence[int],
        seed: int,
        level: float = 0.0,
        target_no: int | None = None,
    ) -> Network:
        """Initialise a network with Glorot-uniform kernels, orthogonal recurrent weights and output bias ``level``.

        If ``target_no`` is given, the input weights are scaled up for the target and down for the other features,
        so that a short training run does not first have to learn to ignore their noise.
        """
        rng = np.random.default_rng(seed)
        tensors = {}
        for name, shape in tensor_shapes(feature_count, widths).items():
            if name.endswith("kernel"):
                tensors[name] = rng.uniform(-1, 1, shape) * math.sqrt(6 / sum(shape))
            elif name.endswith("recurrent"):
                tensors[name] = np.linalg.svd(
                    rng.normal(size=shape), full_matrices=False
                )[2]
            else:
                tensors[name] = np.full(shape, level if name == "output/bias" else 0.0)
        if target_no is not None:
            gains = np.where(
                np.arange(feature_count) == target_no, TARGET_GAIN, OTHER_GAIN
            )
            tensors["gru_1/kernel"] *= gains[:, None]
        return cls.from_tensors(tensors)

    @classmethod
    def from_tensors(cls, tensors: Mapping[str, np.ndarray]) -> Network:
        feature_count = len(tensors["gru_1/kernel"])
        widths = [len(tensors[f"{layer}/kernel"]) for layer in ("gru_2", *DENSE_LAYERS)]
        shapes = tensor_shapes(feature_count, widths)
        for name, shape in shapes.items():
            if tensors[name].shape != shape or not np.isfinite(tensors[name]).all():
                raise ValueError(
                    f"Tensor {name} must hold finite weights of shape {shape}"
                )
        return cls(
            feature_count,
            widths,
            np.concatenate([tensors[name] for name in shapes], None, dtype=np.float32),
        )

    def with_weights(self, weights: np.ndarray) -> Network:
        return Network(self.feature_count, self.widths, weights)

    def tensors(self) -> dict[str, np.ndarray]:
        """Return views into the flat weight vector, keyed by tensor name."""
        views, offset = {}, 0
        for name, shape in tensor_shapes(self.feature_count, self.widths).items():
            views[name] = self.weights[offset : offset + math.prod(shape)].reshape(
                shape
            )
            offset += math.prod(shape)
        return views

    def predict(self, batch: np.ndarray) -> np.ndarray:
        """Return one forecast per window, computed in the dtype of the weights."""
        runner = ForwardRunner(self.tensors(), batch.shape[2])
        runner.read(batch)
        return self.conclude(runner)

    def conclude(self, runner: ForwardRunner) -> np.ndarray:
        """Apply the dense layers to the final hidden state of ``runner`` and return one forecast per window."""
        return _dense_activations(self.tensors(), runner.finish().T)[-1][:, 0]

    def gradient(
        self,
        batch: np.ndarray,
        targets: np.ndarray,
        dropout: float,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the prediction errors of a batch with dropout applied, and the gradient of the MSE loss."""
        unrolled = UnrolledLayers(self.tensors(), len(batch), len(targets))
        return gradients([TrainingBatch(self, batch, targets, rng)], dropout, unrolled)[
            0
        ]


class TrainingBatch(NamedTuple):
    """A network, one batch of inputs and targets, and the random generator for its dropout masks."""

    network: Network
    batch: np.ndarray
    targets: np.ndarray
    random: np.random.Generator


def gradients(
    lessons: Sequence[TrainingBatch], dropout: float, unrolled: UnrolledLayers
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compute ``Network.gradient`` for each batch. ``unrolled`` must be sized for exactly ``len(lessons)`` networks."""
    tensors = [batch.network.tensors() for batch in lessons]
    dtype = lessons[0].network.weights.dtype.type
    for network_no, batch in enumerate(lessons):
        unrolled.load(network_no, batch.batch, dropout, batch.random)

    results = []
    state_grads = []
    all_weight_grads = []
    for (network, _, targets, rng), network_tensors, states in zip(
        lessons, tensors, unrolled.run(tensors)
    ):
        upper_mask = sample_dropout_mask(
            np.empty((len(states), len(targets)), dtype), dropout, rng
        )
        *inputs, outputs = _dense_activations(
            network_tensors, (states[:, : len(targets)] * upper_mask).T
        )
        errors = outputs[:, 0] - targets

        gradient = np.zeros_like(network.weights)
        weight_grads = network.with_weights(gradient).tensors()
        delta = errors[:, None] * dtype(2 * SIGNAL_SCALE / len(errors))
        for layer, layer_input in zip(reversed(DENSE_LAYERS), reversed(inputs)):
            weight_grads[f"{layer}/kernel"][:] = layer_input.T @ delta
            weight_grads[f"{layer}/bias"][:] = delta.sum(0)
            delta = delta @ network_tensors[f"{layer}/kernel"].T
            if layer != DENSE_LAYERS[0]:
                delta *= layer_input > 0
        results.append((errors, gradient))
        state_grads.append(delta.T * upper_mask)
        all_weight_grads.append(weight_grads)

    unrolled.flow_back(state_grads, all_weight_grads)
    return [(errors, gradient / dtype(SIGNAL_SCALE)) for errors, gradient in results]


def _dense_activations(
    tensors: Mapping[str, np.ndarray], state: np.ndarray
) -> list[np.ndarray]:
    activations = [state]
    for layer in DENSE_LAYERS:
        pre_activation = (
            activations[-1] @ tensors[f"{layer}/kernel"] + tensors[f"{layer}/bias"]
        )
        activations.append(
            pre_activation
            if layer == DENSE_LAYERS[-1]
            else np.maximum(pre_activation, 0)
        )
    return activations
