"""Forward and backward passes of the two GRU layers (Cho et al., 2014) over a batch of windows.

On narrow layers, NumPy call overhead outweighs the arithmetic. The upper layer therefore runs one step behind the
lower so that both can share each call, and all arrays and views are preallocated outside the loops.

Each step multiplies a layer's weights by a stack of its input, a bias row of ones and its hidden state. The result has
four bands (row blocks): the candidate's input term, the update gate, the reset gate and the candidate's recurrent
term. The upper layer's bias row is zero in the first step, which keeps its state at zero until it has an input.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache, partial

import numpy as np

Tensors = Mapping[str, np.ndarray]

# A function with its array arguments already bound.
Call = Callable[[], object]

# Backpropagate this many steps at a time to keep the working set in the CPU cache.
BACKWARD_STEPS = 8

# Loss scaling factor that avoids slow arithmetic on subnormal floats. It is a power of two, so scaling is exact.
SIGNAL_SCALE = 2.0**60

# Interval, in steps, at which weight gradients are accumulated and state gradients that would underflow are zeroed.
STRETCH_STEPS = 16

# Up to this size (weight bytes times windows), one matmul for both layers is faster than one per layer and band.
ONE_PRODUCT_BYTES = 1 << 21

# From this width on, arithmetic outweighs call overhead, so the backward pass skips multiplying by zeros and ones.
WIDE_LAYER = 64

# SIMD instructions are fastest on cache-line-aligned arrays.
_CACHE_LINE_BYTES = 64

# NumPy copies strided operands whose contiguous runs are shorter than its buffer, which here costs more than it saves.
_UFUNC_BUFFER = 16


class ForwardRunner:
    """In-place forward pass of both layers. Restore a copy of ``state`` to resume from where it was taken."""

    def __init__(self, tensors: Tensors, windows: int):
        features, lower, upper = _get_layer_sizes(tensors)
        dtype = tensors["gru_1/kernel"].dtype
        weights = _PackedWeights(tensors, networks=1, with_dropout=False)
        weights.adopt([tensors])

        # Stack layout: [input; ones; lower state; upper state; ones].
        stack = _aligned_zeros((features + lower + upper + 2, 1, windows), dtype)
        stack[features] = 1
        self._inputs = stack[:features, 0]
        self.state = stack[features + 1 :, 0]
        bands = _aligned_zeros((4, lower + upper, 1, windows), dtype)
        states = stack[features + 1 : -1]
        self._step, self._upper_state = (
            weights.step(stack, bands, states, states),
            self.state[lower:-1],
        )

    def read(self, steps: np.ndarray) -> None:
        """Advance the hidden states over inputs shaped (step, feature, window)."""
        upper_bias_row = self.state[-1]
        with np.errstate(over="ignore"):
            for row in steps:
                self._inputs[:] = row
                _call_all(self._step)
                upper_bias_row.fill(1)

    def finish(self) -> np.ndarray:
        """Run the upper layer's last step and return its hidden state. This invalidates ``state``."""
        with np.errstate(over="ignore"):
            _call_all(self._step)
        return self._upper_state


class UnrolledLayers:
    """Preallocated buffers for every time step of both layers, reused across batches.

    Runs several networks of the same shape at once, each on its own windows. The trailing axes of the buffers are
    (row, network, window), and the networks are fully isolated from each other.
    """

    def __init__(self, tensors: Tensors, steps: int, windows: int, networks: int = 1):
        features, lower, upper = _get_layer_sizes(tensors)
        dtype = tensors["gru_1/kernel"].dtype
        total_units = lower + upper

        def zeros(*shape: int) -> np.ndarray:
            return _aligned_zeros((*shape, networks, windows), dtype)

        # Stack layout per step: [input; ones; lower state; upper state; ones; lower state after dropout].
        stacks = zeros(steps + 2, features + total_units + lower + 2)
        upper_start = features + 1 + lower
        stacks[:, features] = stacks[1:, upper_start + upper] = 1
        self.networks = networks
        self._one = np.array(1, dtype)
        self._inputs = stacks[:steps, :features]
        self._states = stacks[1:, features + 1 : upper_start + upper]
        self._bands = zeros(steps + 1, 4, total_units)
        self._masks = zeros(steps + 2, lower)
        self._factors = zeros(5, BACKWARD_STEPS, total_units)
        self._signal = zeros(total_units)
        lower_rows = (slice(features + 1), slice(features, None))
        upper_rows = (slice(upper, None), slice(upper + 1))
        self._lower = _LayerBackprop(
            stacks[:, :upper_start],
            *lower_rows,
            self._factors[:, :, :lower],
            self._signal[:lower],
            2,
        )
        self._upper = _LayerBackprop(
            stacks[:, upper_start:],
            *upper_rows,
            self._factors[:, :, lower:],
            self._signal[lower:],
            1,
        )
        self._downward = np.zeros((networks, lower, 3 * upper), dtype)
        self._stretches = [
            list(self._way_back(segment))
            for segment in _reverse_chunks(slice(0, steps + 1), STRETCH_STEPS)
        ]

        self._weights = _PackedWeights(tensors, networks, with_dropout=True)
        self._forward = []
        for stack, next_stack, bands, state, mask in zip(
            stacks, stacks[1:], self._bands, self._states, self._masks[1:]
        ):
            self._forward += self._weights.step(
                stack, bands, stack[features + 1 : upper_start + upper], state
            )
            self._forward.append(
                partial(np.multiply, state[:lower], mask, next_stack[-lower:])
            )

    def load(
        self,
        network_no: int,
        batch: np.ndarray,
        dropout: float,
        rng: np.random.Generator,
    ) -> None:
        """Load a network's batch, zero-padded to the buffer size, and sample the dropout mask between its layers."""
        windows = batch.shape[2]
        self._inputs[:, :, network_no, :windows] = batch
        self._inputs[:, :, network_no, windows:] = 0
        sample_dropout_mask(self._masks[1:-1, :, network_no, :windows], dropout, rng)

    def run(self, tensors: Sequence[Tensors]) -> np.ndarray:
        """Run the forward pass and return the upper layer's final hidden states, shaped (network, unit, window)."""
        lower_weights, upper_weights = self._weights.adopt(tensors)
        self._lower.begin(lower_weights[..., -self._lower.width :])
        self._upper.begin(upper_weights[..., : self._upper.width])
        self._downward[:] = _transpose_weights(
            upper_weights[:, :3, :, -self._lower.width :]
        )
        with np.errstate(over="ignore"):
            _call_all(self._forward)
        return _swap_network_axis(self._states[-1, self._lower.width :])

    def flow_back(
        self, state_grads: Sequence[np.ndarray], weight_grads: Sequence[Tensors]
    ) -> None:
        """Backpropagate the scaled gradients of the last ``run``'s output into each network's GRU ``weight_grads``."""
        self._signal[:] = 0
        for network_no, state_grad in enumerate(state_grads):
            self._signal[self._lower.width :, network_no, : state_grad.shape[1]] = (
                state_grad
            )
        # Smaller gradients would underflow once unscaled, and would slow down every multiplication if left to decay.
        underflow_threshold = np.finfo(self._signal.dtype).tiny * SIGNAL_SCALE
        with np.errstate():
            np.setbufsize(_UFUNC_BUFFER)
            for segment_calls in self._stretches:
                _call_all(segment_calls)
                self._signal[np.abs(self._signal) < underflow_threshold] = 0
                if not self._signal.any():
                    break
        self._weights.store([self._lower.slope, self._upper.slope], weight_grads)

    def _way_back(self, segment: slice) -> Iterator[Call]:
        lower, upper = self._lower, self._upper
        for steps in _reverse_chunks(segment, BACKWARD_STEPS):
            count = steps.stop - steps.start
            views = (
                self._states[steps],
                *self._bands[steps].swapaxes(0, 1),
                *self._factors[:, :count],
            )
            upstream_grads = lower.signals[:count, -lower.width :]
            input_band_grads = upper.signals[:count, : 3 * upper.width]
            yield partial(
                _compute_state_derivatives,
                self._one,
                *(view.reshape(count, -1) for view in views),
            )
            yield from upper.way_back(steps, segment)
            yield partial(
                np.matmul,
                self._downward,
                _swap_network_axis(input_band_grads),
                _swap_network_axis(upstream_grads),
            )
            yield partial(
                np.multiply, upstream_grads, self._masks[steps], upstream_grads
            )
            yield from lower.way_back(steps, segment)
        yield from (
            partial(layer.add_slopes, segment.stop - segment.start)
            for layer in (lower, upper)
        )


class _PackedWeights:
    """One matrix per network that maps a step's stack to its bands, with a block per layer and zeros elsewhere."""

    def __init__(self, tensors: Tensors, networks: int, with_dropout: bool):
        features, lower, upper = _get_layer_sizes(tensors)
        dtype = tensors["gru_1/kernel"].dtype
        total_units = lower + upper
        upper_start = features + 1 + lower
        self._exponents = np.zeros(
            (networks, 4, total_units, upper_start + upper + 1 + lower * with_dropout),
            dtype,
        )
        self._blocks = (slice(lower), slice(upper_start)), (
            slice(lower, None),
            slice(-total_units - 1, None),
        )
        self._one = np.array(1, dtype)
        self._places = _places(features, lower, upper, with_dropout)

    def adopt(self, tensors: Sequence[Tensors]) -> list[np.ndarray]:
        """Pack each network's weights and return the two layers' blocks, shaped (network, band, unit, row)."""
        indices = np.concatenate(list(self._places.values()), None)
        shape = self._exponents.shape
        flat_weights = (
            np.concatenate([network_tensors[name] for name in self._places], None)
            for network_tensors in tensors
        )
        sums = [
            np.bincount(indices, weights, math.prod(shape[1:]))
            for weights in flat_weights
        ]
        matrices = np.array(sums, self._exponents.dtype).reshape(shape)
        # Scale the gate weights so that exp2 of the matmul output equals exp(-u), where u is the pre-activation.
        self._exponents[:] = matrices
        self._exponents[:, 1:3] *= -math.log2(math.e)
        return [matrices[..., units, rows] for units, rows in self._blocks]

    def store(
        self, blocks: Sequence[np.ndarray], weight_grads: Sequence[Tensors]
    ) -> None:
        """Unpack the two layers' gradient ``blocks`` into each network's ``weight_grads``."""
        matrices = np.empty_like(self._exponents)
        for (units, rows), block in zip(self._blocks, blocks):
            matrices[..., units, rows] = block.reshape(
                len(block), 4, -1, block.shape[-1]
            )
        for matrix, network_grads in zip(matrices, weight_grads):
            for name, indices in self._places.items():
                network_grads[name][:] = matrix.take(indices)

    def step(
        self,
        stack: np.ndarray,
        bands: np.ndarray,
        previous: np.ndarray,
        state: np.ndarray,
    ) -> list[Call]:
        """Return the calls that advance both layers one step, for arrays with trailing axes (row, network, window)."""
        height, networks, windows = stack.shape
        if self._exponents[0].nbytes * windows <= ONE_PRODUCT_BYTES:
            operands = [
                (
                    self._exponents.reshape(networks, -1, height),
                    stack,
                    bands.reshape(-1, networks, windows),
                )
            ]
        else:
            by_band = self._exponents.swapaxes(0, 1)
            operands = [
                (by_band[..., units, rows], stack[rows], bands[:, units])
                for units, rows in self._blocks
            ]
        calls = [
            partial(
                np.matmul, matrix, _swap_network_axis(rows), _swap_network_axis(out)
            )
            for matrix, rows, out in operands
        ]
        return [
            *calls,
            partial(_update_states, self._one, bands[1:3], *bands, previous, state),
        ]


class _LayerBackprop:
    """Backpropagation through time for one layer.

    For each step, ``signals`` holds the gradients of the four bands, then one for each of the ``direct_paths`` from the
    previous state: to the next state, and to the layer above. In a narrow layer, a single matmul sums them all.
    The first band reads only a stack's ``input_rows`` and the last only its ``state_rows``; both include the bias row.
    """

    def __init__(
        self,
        stacks: np.ndarray,
        input_rows: slice,
        state_rows: slice,
        derivatives: np.ndarray,
        state_grad: np.ndarray,
        direct_paths: int,
    ):
        width, networks, windows = state_grad.shape
        self.width = width
        self._signal = state_grad
        self._stacks = _swap_network_axis(stacks).swapaxes(2, 3)
        self.slope = np.zeros((networks, 4 * width, stacks.shape[1]), state_grad.dtype)
        self._step_slopes = (
            _aligned_zeros((STRETCH_STEPS, *self.slope.shape), state_grad.dtype)
            if width < WIDE_LAYER
            else None
        )
        self._used = (
            (slice(width), input_rows),
            (slice(width, -width), slice(None)),
            (slice(-width, None), state_rows),
        )
        self.signals = _aligned_zeros(
            (BACKWARD_STEPS, (4 + direct_paths) * width, networks, windows),
            state_grad.dtype,
        )
        matmul_blocks = 3 + direct_paths if width < WIDE_LAYER else 3
        self._weights = np.tile(
            np.eye(width, dtype=state_grad.dtype), (networks, 1, matmul_blocks)
        )
        # A single network only needs a 2-D dot, which has less call overhead than a batched matmul.
        network_index, matmul = (
            (0, np.ndarray.dot) if networks == 1 else (slice(None), np.matmul)
        )
        flat_grad = state_grad.reshape(-1)
        prev_state_grad = _swap_network_axis(state_grad)[network_index]
        self._calls = []
        for step, grads in enumerate(self.signals):
            apply_chain_rule = partial(
                np.multiply,
                derivatives[:, step].reshape(5, -1),
                flat_grad,
                grads[: 5 * width].reshape(5, -1),
            )
            matmul_terms, direct_terms = (
                grads[width : (1 + matmul_blocks) * width],
                grads[(1 + matmul_blocks) * width :],
            )
            propagate = partial(
                matmul,
                self._weights[network_index],
                _swap_network_axis(matmul_terms)[network_index],
                prev_state_grad,
            )
            add_direct_terms = (
                partial(np.add, flat_grad, term, flat_grad)
                for term in direct_terms.reshape(-1, len(flat_grad))
            )
            self._calls.append((apply_chain_rule, propagate, *add_direct_terms))

    def begin(self, recurrent_weights: np.ndarray) -> None:
        self._weights[:, :, : 3 * self.width] = _transpose_weights(
            recurrent_weights[:, 1:]
        )
        self.slope[:] = 0

    def way_back(self, steps: slice, segment: slice) -> Iterator[Call]:
        count = steps.stop - steps.start
        for calls in reversed(self._calls[:count]):
            yield from calls
        band_grads = _swap_network_axis(self.signals[:count, : 4 * self.width])
        if self._step_slopes is None:
            yield partial(
                self._add_lined_up,
                band_grads.transpose(1, 2, 0, 3),
                self._stacks[steps].transpose(1, 3, 0, 2),
            )
        else:
            weight_grads = self._step_slopes[
                steps.start - segment.start : steps.stop - segment.start
            ]
            yield partial(np.matmul, band_grads, self._stacks[steps], weight_grads)

    def add_slopes(self, count: int) -> None:
        if self._step_slopes is not None:
            self.slope += self._step_slopes[:count].sum(0)

    def _add_lined_up(self, band_grads: np.ndarray, stacks: np.ndarray) -> None:
        """Accumulate the weight gradients of several steps from arrays shaped (network, row, step, window)."""
        band_grads, stacks = (
            values.reshape(*values.shape[:2], -1) for values in (band_grads, stacks)
        )
        for bands, rows in self._used:
            self.slope[:, bands, rows] += band_grads[:, bands] @ stacks[
                :, rows
            ].swapaxes(1, 2)


def sample_dropout_mask(
    mask: np.ndarray, dropout: float, rng: np.random.Generator
) -> np.ndarray:
    """Fill ``mask`` with inverted dropout factors. Nothing is allocated if it is a C-contiguous float32 array."""
    if not dropout:
        mask.fill(1)
        return mask
    out = mask if mask.flags.c_contiguous and mask.dtype == np.float32 else None
    np.greater_equal(rng.random(mask.shape, np.float32, out), dropout, mask)
    mask *= 1 / (1 - dropout)
    return mask


def _update_states(one: np.ndarray, gates: np.ndarray, *views: np.ndarray) -> None:
    """Compute a step's states from its bands in place. Gates are left as reciprocals, 1 + exp(-u), to save a division."""
    candidate, inverse_update, inverse_reset, recurrent_term, previous, state = views
    np.exp2(gates, gates)
    gates += one
    recurrent_term /= inverse_reset
    candidate += recurrent_term
    np.tanh(candidate, candidate)
    np.subtract(previous, candidate, state)
    state /= inverse_update
    state += candidate


def _compute_state_derivatives(
    one: np.ndarray, state: np.ndarray, *views: np.ndarray
) -> None:
    """Fill the last five views with the derivatives of ``state`` w.r.t. its four bands and the previous state."""
    (
        candidate,
        inverse_update,
        inverse_reset,
        recurrent_term,
        d_candidate,
        d_update,
        d_reset,
        d_recurrent,
        update,
    ) = views
    np.divide(one, inverse_update, update)
    one_minus_update = np.subtract(one, update, d_reset)
    np.subtract(state, candidate, d_update)
    d_update *= one_minus_update
    np.subtract(one, np.square(candidate, d_candidate), d_candidate)
    d_candidate *= one_minus_update
    np.divide(d_candidate, inverse_reset, d_recurrent)
    np.subtract(d_candidate, d_recurrent, d_reset)
    d_reset *= recurrent_term


def _call_all(calls: Sequence[Call]) -> None:
    for call in calls:
        call()


def _reverse_chunks(steps: slice, size: int) -> list[slice]:
    return [
        slice(max(stop - size, steps.start), stop)
        for stop in range(steps.stop, steps.start, -size)
    ]


def _get_layer_sizes(tensors: Tensors) -> list[int]:
    """Return the number of features and the widths of the lower and upper layers."""
    return [
        len(tensors[name])
        for name in ("gru_1/kernel", "gru_1/recurrent", "gru_2/recurrent")
    ]


@lru_cache(maxsize=16)
def _places(features: int, lower: int, upper: int, with_dropout: bool) -> Tensors:
    """Return the index of each GRU weight in the flattened packed matrix. The two biases of a gate share an index."""
    upper_start = features + 1 + lower
    upper_stop = features + 1 + lower + upper
    height = upper_stop + 1 + lower * with_dropout
    lower_state_rows = slice(features + 1, upper_start)
    index_grid = np.arange(4 * (lower + upper) * height).reshape(4, -1, height)
    indices = {}
    for layer, layer_grid, input_rows, bias_row, state_rows in (
        ("gru_1", index_grid[:, :lower], slice(features), features, lower_state_rows),
        (
            "gru_2",
            index_grid[:, lower:],
            slice(upper_stop + 1, None) if with_dropout else lower_state_rows,
            upper_stop,
            slice(upper_start, upper_stop),
        ),
    ):
        input_grid, state_grid = (
            layer_grid[bands].reshape(-1, height).T for bands in ([1, 2, 0], [1, 2, 3])
        )
        indices[f"{layer}/kernel"], indices[f"{layer}/recurrent"] = (
            input_grid[input_rows].copy(),
            state_grid[state_rows].copy(),
        )
        indices[f"{layer}/bias"] = np.stack(
            [input_grid[bias_row], state_grid[bias_row]]
        )
    return indices


def _transpose_weights(bands: np.ndarray) -> np.ndarray:
    """Transpose weights from (network, band, unit, row) to (network, row, band * unit) for the backward pass."""
    return bands.reshape(len(bands), -1, bands.shape[3]).swapaxes(1, 2)


def _swap_network_axis(values: np.ndarray) -> np.ndarray:
    return values.swapaxes(-3, -2)


def _aligned_zeros(shape: Sequence[int], dtype: np.dtype) -> np.ndarray:
    nbytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(nbytes + _CACHE_LINE_BYTES, np.uint8)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[offset : offset + nbytes].view(dtype).reshape(shape)
