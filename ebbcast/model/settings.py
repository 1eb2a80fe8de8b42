"""Model hyperparameters and training schedules."""

from __future__ import annotations

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class TrainingProgress:
    """Learning rate and early stopping state tracked between epochs."""

    learning_rate: float
    epoch_no: int = 0
    best_loss: float = math.inf
    epochs_since_best: int = 0
    plateau_loss: float = math.inf
    epochs_on_plateau: int = 0


@dataclass(frozen=True)
class Schedule:
    """Early stopping and learning rate decay, both driven by the validation loss.

    Training stops after ``stop_patience`` epochs without a new best loss. The learning rate is multiplied by
    ``decay`` after every ``decay_patience`` consecutive epochs that fail to improve by more than ``min_gain``.
    """

    learning_rate: float = 0.001
    stop_patience: int = 15
    decay_patience: int = 5
    decay: float = 0.5
    min_gain: float = 0.0001
    min_rate: float = 0.000001

    def start(self) -> TrainingProgress:
        return TrainingProgress(self.learning_rate)

    def advance(self, progress: TrainingProgress, val_loss: float) -> TrainingProgress:
        loss = val_loss if math.isfinite(val_loss) else math.inf
        improved = loss < progress.plateau_loss - self.min_gain
        plateau_epochs = 0 if improved else progress.epochs_on_plateau + 1
        should_decay = plateau_epochs > 0 and plateau_epochs % self.decay_patience == 0
        return TrainingProgress(
            learning_rate=(
                max(progress.learning_rate * self.decay, self.min_rate)
                if should_decay
                else progress.learning_rate
            ),
            epoch_no=progress.epoch_no + 1,
            best_loss=min(loss, progress.best_loss),
            epochs_since_best=(
                0 if loss < progress.best_loss else progress.epochs_since_best + 1
            ),
            plateau_loss=loss if improved else progress.plateau_loss,
            epochs_on_plateau=plateau_epochs,
        )

    def goes_on(self, progress: TrainingProgress, epoch_limit: int) -> bool:
        return (
            progress.epoch_no < epoch_limit
            and progress.epochs_since_best < self.stop_patience
        )


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters, defaulting to the full network and schedule.

    An epoch is always a pass over all training windows, and the epoch limits apply regardless of dataset size.
    ``shards`` fixes the number of tasks per epoch, which makes the weights independent of cluster size.
    """

    widths: tuple[int, int, int, int] = (128, 64, 64, 32)
    max_epochs: int = 100
    max_tuning_epochs: int = 20
    batch_size: int = 128
    dropout: float = 0.2
    seed: int = 42
    schedule: Schedule = Schedule()
    shards: int | None = None

    def epoch_limit(self, fine_tuning: bool) -> int:
        return self.max_tuning_epochs if fine_tuning else self.max_epochs


FULL = TrainingSettings()

# Narrow recurrent layers, at about a twentieth of the cost per window, and a short schedule.
COMPACT = TrainingSettings(widths=(8, 8, 64, 32), max_epochs=5, max_tuning_epochs=3)

# One model per series. Most series have only a few hundred windows, so use few steps and a high learning rate.
PER_SERIES = TrainingSettings(
    widths=(8, 4, 16, 16),
    max_epochs=6,
    batch_size=32,
    dropout=0.0,
    schedule=Schedule(learning_rate=0.02),
)

# Fine-tuning starts from pretrained weights, so it uses a lower learning rate.
PER_SERIES_TUNING = TrainingSettings(max_tuning_epochs=3, batch_size=32, dropout=0.0)
