import tracemalloc

import numpy as np
import pytest

from ebbcast.model import recurrence
from ebbcast.model.network import TrainingBatch, Network, gradients
from ebbcast.model.recurrence import UnrolledLayers
from ebbcast.model.settings import COMPACT, FULL
from tests.samples import reference_forecasts


@pytest.fixture
def network():
    initial = Network.fresh(3, (5, 4, 6, 3), seed=1)
    return initial.with_weights(
        initial.weights + np.random.default_rng(0).normal(0, 0.2, len(initial.weights))
    )


def test_full_network_has_documented_parameter_count():
    assert len(Network.fresh(3, FULL.widths, seed=0).weights) == 94_593


def test_forecasts_match_reference_implementation(network):
    windows = np.random.default_rng(2).random((9, 40, 3))
    expected = reference_forecasts(network.tensors(), windows)
    np.testing.assert_allclose(
        network.predict(windows.transpose(1, 2, 0)), expected, rtol=1e-12
    )


@pytest.mark.parametrize("widths, products", [(COMPACT.widths, 1), (FULL.widths, 2)])
def test_only_narrow_layers_are_fused_into_one_matmul_per_step(
    monkeypatch, widths, products
):
    initial = Network.fresh(3, widths, seed=0)
    rng = np.random.default_rng(2)
    network = initial.with_weights(
        initial.weights + rng.normal(0, 0.1, len(initial.weights))
    )
    windows, calls = rng.random((9, 40, 3)), []
    batch = windows.transpose(1, 2, 0)
    expected = reference_forecasts(network.tensors(), windows)
    monkeypatch.setattr(
        np, "matmul", lambda *arrays, matmul=np.matmul: calls.append(matmul(*arrays))
    )
    np.testing.assert_allclose(network.predict(batch), expected, rtol=1e-10)
    assert len(calls) == 41 * products
    np.testing.assert_allclose(
        network.gradient(batch, np.zeros(9), 0.0, rng)[0], expected, rtol=1e-10
    )


def test_saturated_gates_stay_finite(network):
    batch = np.random.default_rng(2).choice([-1e6, 1e6], (20, 3, 4))
    errors, gradient = network.gradient(
        batch, np.zeros(4), 0.0, np.random.default_rng(0)
    )
    assert np.isfinite(errors).all() and np.isfinite(gradient).all()


@pytest.mark.parametrize("steps, dropout", [(1, 0.0), (21, 0.3), (128, 0.0)])
def test_gradient_matches_finite_differences(network, steps, dropout):
    rng = np.random.default_rng(3)
    batch = rng.random((steps, 3, 5))
    targets = rng.random(5)

    def evaluate(weights):
        return network.with_weights(weights).gradient(
            batch, targets, dropout, np.random.default_rng(0)
        )

    gradient = evaluate(network.weights)[1]
    for name in network.tensors():
        delta = np.zeros_like(network.weights)
        tensor = network.with_weights(delta).tensors()[name]
        tensor[:] = rng.normal(0, 1e-6, tensor.shape)
        loss_plus, loss_minus = (
            np.mean(evaluate(network.weights + sign * delta)[0] ** 2)
            for sign in (1, -1)
        )
        assert gradient @ delta == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5, abs=1e-15
        ), name


def test_float32_gradients_propagate_to_first_timestep():
    network = Network.fresh(2, COMPACT.widths, seed=42)
    batch = np.random.default_rng(0).random((128, 2, 4), np.float32)
    # Zero the first feature after the first timestep, so only that step contributes to its weight gradients.
    batch[1:, 0] = 0

    def compute_grads(dtype):
        cast_network = network.with_weights(network.weights.astype(dtype))
        gradient = cast_network.gradient(
            batch, np.ones(4, dtype), 0.0, np.random.default_rng(0)
        )[1]
        return network.with_weights(gradient).tensors()["gru_1/kernel"][0]

    assert (
        np.abs(compute_grads(np.float32) - compute_grads(np.float64)).max()
        < 1e-3 * np.abs(compute_grads(np.float64)).max()
    )


def measure_peak_bytes(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_training_reuses_buffers_across_batches(network):
    rng = np.random.default_rng(4)
    unrolled = UnrolledLayers(network.tensors(), 128, 64)
    for batch_size in (64, 5, 64):
        batch = rng.random((128, 3, batch_size))
        targets = rng.random(batch_size)
        training_batch = TrainingBatch(
            network, batch, targets, np.random.default_rng(0)
        )
        reference = network.gradient(batch, targets, 0.2, np.random.default_rng(0))
        for actual, expected in zip(
            gradients([training_batch], 0.2, unrolled)[0], reference
        ):
            np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-15)
    assert (
        measure_peak_bytes(lambda: gradients([training_batch], 0.0, unrolled))
        < batch.nbytes
    )


def test_backpropagation_avoids_per_step_allocations():
    network = Network.fresh(3, (16, 8, 4, 4), seed=0)
    tensors = network.tensors()
    rng = np.random.default_rng(4)
    unrolled = UnrolledLayers(tensors, 128, 32)
    grads = network.with_weights(np.zeros_like(network.weights)).tensors()
    unrolled.load(0, rng.random((128, 3, 32)), 0.2, rng)
    output_grads = unrolled.run([tensors]) * 2.0**60
    assert (
        measure_peak_bytes(lambda: unrolled.flow_back(output_grads, [grads]))
        < 4 * network.weights.nbytes
    )
    assert grads["gru_1/kernel"].all()


def test_weight_layout_is_cached_across_weight_updates(network):
    rng = np.random.default_rng(4)
    windows = rng.random((6, 20, 3))
    recurrence._places.cache_clear()
    for _ in range(3):
        network = network.with_weights(
            network.weights + rng.normal(0, 0.1, len(network.weights))
        )
        errors, _ = network.gradient(windows.transpose(1, 2, 0), np.zeros(6), 0.0, rng)
        np.testing.assert_allclose(
            errors, reference_forecasts(network.tensors(), windows), rtol=1e-12
        )
    assert recurrence._places.cache_info().misses == 1


def test_dropout_masks_are_generated_in_place():
    network = Network.fresh(3, COMPACT.widths, seed=0)
    unrolled = UnrolledLayers(network.tensors(), 128, 128)
    rng = np.random.default_rng(4)
    batch = rng.random((128, 3, 128), np.float32)
    assert (
        measure_peak_bytes(lambda: unrolled.load(0, batch, 0.2, rng)) < batch.nbytes / 4
    )


def test_inference_does_not_retain_intermediate_states(network):
    batch = np.random.default_rng(4).random((128, 3, 256))
    assert measure_peak_bytes(lambda: network.predict(batch)) < batch.nbytes


def test_vanishing_gradients_do_not_underflow_to_subnormals():
    network = Network.fresh(3, COMPACT.widths, seed=42)
    for layer in ("gru_1", "gru_2"):
        network.tensors()[f"{layer}/bias"][0, :16] = -2
    batch = np.random.default_rng(0).random((256, 3, 16), np.float32)

    def compute_grads(dtype):
        cast_network = network.with_weights(network.weights.astype(dtype))
        return cast_network.gradient(
            batch, np.ones(16, dtype), 0.2, np.random.default_rng(0)
        )[1]

    with np.errstate(under="raise"):
        actual = compute_grads(np.float32)
    np.testing.assert_allclose(actual, compute_grads(np.float64), rtol=1e-4, atol=1e-7)


@pytest.mark.parametrize("widths", [FULL.widths, (64, 5, 4, 4), (5, 64, 4, 4)])
def test_wide_layer_path_computes_same_gradients_with_less_memory(monkeypatch, widths):
    rng = np.random.default_rng(5)
    initial = Network.fresh(3, widths, seed=0)
    networks = [
        initial.with_weights(initial.weights + rng.normal(0, 0.1, len(initial.weights)))
        for _ in range(2)
    ]
    batch = rng.random((21, 3, 4))
    targets = rng.random(4)
    results = []

    def record_grads():
        batches = [
            TrainingBatch(network, batch, targets, np.random.default_rng(0))
            for network in networks
        ]
        results.append(
            [
                grads
                for _, grads in gradients(
                    batches, 0.2, UnrolledLayers(networks[0].tensors(), 21, 4, 2)
                )
            ]
        )

    wide_peak_bytes = measure_peak_bytes(record_grads)
    monkeypatch.setattr(recurrence, "WIDE_LAYER", 1000)
    assert wide_peak_bytes < 0.8 * measure_peak_bytes(record_grads)
    np.testing.assert_allclose(*results, rtol=1e-9, atol=1e-14)
