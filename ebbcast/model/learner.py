"""Task-local training and scoring on blocks of rows: batch sliding windows, score them and apply Adam updates."""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import groupby

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from ebbcast.model.network import TrainingBatch, Network, gradients
from ebbcast.model.recurrence import UnrolledLayers
from ebbcast.model.settings import TrainingSettings

# Adam's decay rates for the first and second moment, and its guard against division by zero.
MOMENTUM = 0.9
SCALE_MOMENTUM = 0.999
EPSILON = 1e-7

SCORING_BATCH = 256

# Maximum state values per step for a group of small networks trained together. More would not fit in the CPU cache.
TEAM_STATE_VALUES = 4608


class BlockWindows:
    """Sliding windows over blocks of rows. Only one batch of windows is materialised at a time."""

    def __init__(
        self, blocks: Iterable[pa.ListScalar], feature_count: int, look_back: int
    ):
        matrices = [
            block.values.to_numpy(zero_copy_only=False).reshape(-1, feature_count)
            for block in blocks
        ]
        self.rows = np.concatenate(
            [np.empty((0, feature_count), np.float32), *matrices]
        )
        index_in_block = np.concatenate(
            [[], *(np.arange(len(matrix)) for matrix in matrices)]
        )
        self.targets = np.flatnonzero(index_in_block >= look_back)
        self.look_back = look_back

    def __len__(self) -> int:
        return len(self.targets)

    def narrow(self, row_mask: np.ndarray) -> None:
        """Keep only the windows whose targets are selected by ``row_mask``, which has one boolean per row."""
        self.targets = self.targets[row_mask[self.targets]]

    def batch(self, targets: np.ndarray) -> np.ndarray:
        """Return the windows for ``targets``, shaped (step, feature, window). Consecutive windows share one buffer."""
        if len(targets) and (np.diff(targets) == 1).all():
            columns = self.rows[targets[0] - self.look_back : targets[-1]].T.copy()
            return sliding_window_view(columns, len(targets), axis=1).swapaxes(0, 1)
        windows = sliding_window_view(self.rows, (self.look_back, self.rows.shape[1]))[
            :, 0
        ]
        return windows[targets - self.look_back].transpose(1, 2, 0)

    def predict(self, network: Network) -> np.ndarray:
        predictions = np.empty(len(self))
        for start in range(0, len(self), SCORING_BATCH):
            batch_slice = slice(start, start + SCORING_BATCH)
            predictions[batch_slice] = network.predict(
                self.batch(self.targets[batch_slice])
            )
        return predictions

    def errors(self, network: Network, target_no: int) -> np.ndarray:
        return self.predict(network) - self.rows[self.targets, target_no]


class Learner:
    """A network with the state of its Adam optimiser (Kingma and Ba, 2015)."""

    def __init__(
        self, network: Network, moments: np.ndarray | None = None, steps: float = 0
    ):
        self.network = network
        self.moments = (
            np.zeros((2, len(network.weights)), np.float32)
            if moments is None
            else moments
        )
        self.steps = steps

    def as_vector(self) -> np.ndarray:
        """Flatten the full state into a float64 vector that can be averaged across shards."""
        return np.concatenate(
            [[self.steps], self.network.weights, *self.moments], dtype=np.float64
        )

    def with_vector(self, vector: np.ndarray) -> Learner:
        state = vector[1:].astype(np.float32).reshape(3, -1)
        return Learner(self.network.with_weights(state[0]), state[1:], float(vector[0]))

    def after_pass(
        self,
        windows: BlockWindows,
        target_no: int,
        learning_rate: float,
        settings: TrainingSettings,
        seed: list[int],
    ) -> tuple[Learner, np.ndarray]:
        """Train a copy for one shuffled pass over ``windows`` and return it with its training errors."""
        training_pass = TrainingPass(
            self, windows, target_no, learning_rate, settings, seed
        )
        run_training_passes([training_pass])
        return training_pass.learner, training_pass.errors

    def descend(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one Adam update in place."""
        first_moment, second_moment = self.moments
        self.steps += 1
        first_moment += (1 - MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - SCALE_MOMENTUM) * (gradient * gradient - second_moment)
        step_size = (
            learning_rate
            * math.sqrt(1 - SCALE_MOMENTUM**self.steps)
            / (1 - MOMENTUM**self.steps)
        )
        self.network.weights -= (
            step_size * first_moment / (np.sqrt(second_moment) + EPSILON)
        )


class TrainingPass:
    """One shuffled pass over ``windows``. ``run_training_passes`` trains ``learner`` (a copy) and fills ``errors``."""

    def __init__(
        self,
        learner: Learner,
        windows: BlockWindows,
        target_no: int,
        learning_rate: float,
        settings: TrainingSettings,
        seed: list[int],
    ):
        network = learner.network
        self.learner = Learner(
            network.with_weights(network.weights.copy()),
            learner.moments.copy(),
            learner.steps,
        )
        self.errors = np.empty(len(windows))
        self._windows = windows
        self._target_no = target_no
        self._rate = learning_rate
        self._random = np.random.default_rng([settings.seed, *seed])
        self.waiting = self._random.permutation(windows.targets)
        # Round up the capacity when there is less than a full batch, so short series produce few distinct shapes.
        self._room = min(settings.batch_size, 32 * (len(windows) // 32 + 1))
        self.shape = (
            windows.look_back,
            self._room,
            settings.dropout,
            network.feature_count,
            network.widths,
        )

    def lesson(self) -> TrainingBatch:
        targets = self.waiting[: self._room]
        windows = self._windows
        return TrainingBatch(
            self.learner.network,
            windows.batch(targets),
            windows.rows[targets, self._target_no],
            self._random,
        )

    def learn(self, errors: np.ndarray, gradient: np.ndarray) -> None:
        offset = len(self.errors) - len(self.waiting)
        self.errors[offset : offset + len(errors)] = errors
        self.waiting = self.waiting[len(errors) :]
        self.learner.descend(gradient, self._rate)


def run_training_passes(passes: Iterable[TrainingPass]) -> None:
    """Run all passes to completion. Passes of the same shape share NumPy calls without affecting their results."""
    sorted_passes = sorted(passes, key=lambda p: (p.shape, -len(p.waiting)))
    for (look_back, batch_capacity, dropout, _, widths), same_shape in groupby(
        sorted_passes, lambda p: p.shape
    ):
        pending = [p for p in same_shape if len(p.waiting)]
        unrolled = None
        group_size = max(TEAM_STATE_VALUES // (sum(widths[:2]) * batch_capacity), 1)
        while group := pending[:group_size]:
            if unrolled is None or unrolled.networks != len(group):
                unrolled = UnrolledLayers(
                    group[0].learner.network.tensors(),
                    look_back,
                    batch_capacity,
                    len(group),
                )
            for training_pass, result in zip(
                group, gradients([p.lesson() for p in group], dropout, unrolled)
            ):
                training_pass.learn(*result)
            pending[:group_size] = [p for p in group if len(p.waiting)]
