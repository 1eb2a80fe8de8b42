from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from ebbcast.model import learner
from ebbcast.model.learner import (
    BlockWindows,
    Learner,
    TrainingPass,
    run_training_passes,
)
from ebbcast.model.network import Network
from ebbcast.model.settings import PER_SERIES
from tests.test_network import measure_peak_bytes


@pytest.mark.parametrize("dropout", [0.0, 0.2])
def test_grouped_training_of_small_networks_matches_individual_training(
    monkeypatch, dropout
):
    settings = replace(PER_SERIES, dropout=dropout)
    rng = np.random.default_rng(0)
    pass_args = []
    for seed, (n_windows, n_features) in enumerate(
        [(70, 1), (1, 1), (32, 1), (0, 1), (33, 1), (96, 1), (40, 2), (9, 2)]
    ):
        windows = BlockWindows(
            pa.array([rng.random((n_windows + 20) * n_features, np.float32)]),
            n_features,
            20,
        )
        initial_learner = Learner(Network.fresh(n_features, settings.widths, seed))
        pass_args.append(
            (
                initial_learner,
                windows,
                n_features - 1,
                0.01 * (seed + 1),
                settings,
                [seed],
            )
        )
    # Deliberately corrupt one series; its NaNs must not affect the other networks in the group.
    pass_args[2][1].rows[:] = np.nan
    individual_results = [Learner.after_pass(*args) for args in pass_args]
    group_sizes = []

    def gradients_spy(batches, *args, gradients=learner.gradients):
        group_sizes.append(len(batches))
        return gradients(batches, *args)

    monkeypatch.setattr(learner, "gradients", gradients_spy)
    passes = [TrainingPass(*args) for args in pass_args]
    run_training_passes(passes)
    assert group_sizes == [5, 3, 2, 2, 1]
    for grouped_pass, (expected_learner, expected_errors) in zip(
        passes, individual_results
    ):
        np.testing.assert_array_equal(
            grouped_pass.learner.as_vector(), expected_learner.as_vector()
        )
        np.testing.assert_array_equal(grouped_pass.errors, expected_errors)


@pytest.fixture
def two_blocks():
    return BlockWindows(
        pa.array(list(np.random.default_rng(0).random((2, 400 * 3), np.float32))),
        3,
        128,
    )


def reference_batch(windows, targets):
    return np.stack(
        [windows.rows[target - windows.look_back : target] for target in targets],
        axis=2,
    )


def test_consecutive_windows_share_memory(two_blocks):
    consecutive = two_blocks.targets[:256]
    across_blocks = two_blocks.targets[256:512]
    for targets in (
        consecutive,
        across_blocks,
        consecutive[-1:],
        consecutive[[0, 2, 1, 3]],
    ):
        np.testing.assert_array_equal(
            two_blocks.batch(targets), reference_batch(two_blocks, targets)
        )
    assert (
        measure_peak_bytes(lambda: two_blocks.batch(consecutive))
        < two_blocks.batch(consecutive).nbytes / 10
    )


def test_shuffled_windows_are_copied_without_allocating_row_indices(two_blocks):
    targets = np.random.default_rng(1).permutation(two_blocks.targets)
    expected = reference_batch(two_blocks, targets)
    np.testing.assert_array_equal(two_blocks.batch(targets), expected)
    assert measure_peak_bytes(lambda: two_blocks.batch(targets)) < 1.1 * expected.nbytes
