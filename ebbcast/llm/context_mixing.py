"""Numerical core of a byte-level context-mixing model: events, bit predictors, a gated mixer and its refiner.

Predictors are conditioned on the previous zero to four bytes, packed directly without collisions, and on a hash of
the current word prefix. A *key* packs a context (bits 8 and above) with the byte that followed it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ebbcast.llm.arrays import offsets_from_lengths, run_start_mask

# Masks that select the current byte and its context for orders 0 to 4. The word predictor comes after these five.
ORDER_MASKS = np.array([0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF, 0xFFFFFFFFFF], np.uint64)
NUM_PREDICTORS = len(ORDER_MASKS) + 1

COUNT_PRIOR = 0.3
MAX_LOGIT = 12
EVIDENCE_LEVELS = 8
REFINER_KNOTS = 25

# A counter state stores its counts of zeros and ones in one byte each. Large counts are quantised in 6% steps.
EXACT_COUNTS = 32
QUANTISED_COUNTS = np.concatenate(
    [np.arange(EXACT_COUNTS), EXACT_COUNTS * 1.06 ** np.arange(256 - EXACT_COUNTS)]
)


def order_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return one row of keys per context order."""
    return (
        ngrams & ORDER_MASKS[:, None]
        | np.arange(len(ORDER_MASKS), dtype=np.uint64)[:, None] << 40
    )


def bit_paths(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each bit's prefix (with a leading 1) and value, one row per bit position, most significant first."""
    prefixes = (keys & 0xFF | 0x100).astype(np.uint32) >> np.arange(
        7, -1, -1, dtype=np.uint32
    )[:, None]
    return prefixes >> 1, prefixes & 1


def counter_states(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Encode each pair of counts as a state. If either is out of range, scale both down to preserve their ratio."""
    states = zeros << 8 | ones
    large_idx = np.flatnonzero(np.maximum(zeros, ones) > EXACT_COUNTS)
    counts = np.stack([zeros[large_idx], ones[large_idx]])
    quantised = np.searchsorted(
        (QUANTISED_COUNTS[:-1] + QUANTISED_COUNTS[1:]) / 2,
        counts / np.maximum(counts.max(0) / QUANTISED_COUNTS[-1], 1),
    )
    states[large_idx] = quantised[0] << 8 | quantised[1]
    return states.astype(np.uint16)


@dataclass(frozen=True)
class Counters:
    """Lookup table from sorted (context, byte) ``keys`` to the counter ``states`` for the byte's eight bits."""

    keys: np.ndarray
    states: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> Counters:
        """Build counters from per-key counts. ``keys`` must be sorted and unique."""
        states = np.zeros((len(keys), 8), np.uint16)
        cumulative_counts = offsets_from_lengths(counts)
        for depth in range(8):
            starts = np.flatnonzero(run_start_mask(keys >> 8 - depth))
            ones = counts * (keys >> 7 - depth & 1).astype(np.int64)
            bounds = np.append(starts, len(keys))
            totals = np.diff(cumulative_counts[bounds])
            ones = np.diff(offsets_from_lengths(ones)[bounds])
            states[:, depth] = np.repeat(
                counter_states(totals - ones, ones), np.diff(bounds)
            )
        return cls(keys, states)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the eight states for each key. Every key must be in the table, even if its count is 0."""
        return self.states[np.searchsorted(self.keys, keys)]


@dataclass(frozen=True)
class MixerInputs:
    """Per-bit mixer inputs: predictor log odds, the gate that selects their weights, the partial byte and the target bit."""

    inputs: np.ndarray
    gates: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray


class Predictors:
    """Converts counter states into mixer inputs."""

    def __init__(self):
        zeros = QUANTISED_COUNTS[:, None]
        ones = QUANTISED_COUNTS
        self._log_odds = np.log((ones + COUNT_PRIOR) / (zeros + COUNT_PRIOR)).astype(
            np.float32
        )
        self._levels = np.minimum(np.log1p(zeros + ones), EVIDENCE_LEVELS - 1).astype(
            np.uint8
        )

    def evidence(
        self, states: np.ndarray, keys: np.ndarray, counted: bool = False
    ) -> MixerInputs:
        """Build mixer inputs from ``states``, which holds eight states per byte and predictor.

        Set ``counted`` if the counts already include these bytes. One occurrence is then subtracted (leave-one-out)
        so that they are scored as unseen text.
        """
        states, (nodes, bits) = states.transpose(1, 2, 0).copy(), bit_paths(keys)
        if counted:
            step = np.where(bits, 1, 256).astype(np.uint16)
            observed_counts = states & 255 * step
            states -= step * (
                (0 < observed_counts) & (observed_counts <= EXACT_COUNTS * step)
            )
        # Select weights by the frequency of the two longest contexts and by which nibble is being predicted.
        top_order_level, word_level = self._levels.take(states[-2:])
        gates = (
            (top_order_level * EVIDENCE_LEVELS + word_level) * 2 + (nodes >= 16)
        ).astype(np.int64)
        inputs = self._log_odds.take(states).reshape(NUM_PREDICTORS, -1)
        return MixerInputs(
            inputs, gates.ravel(), nodes.ravel(), bits.ravel().astype(np.float32)
        )


@dataclass(frozen=True)
class Mixer:
    """Gated logistic mixer. ``weights`` has one row per predictor plus a bias row, and one column per gate.

    ``refiner`` calibrates the mixed log odds with a piecewise linear correction for each partial byte.
    """

    weights: np.ndarray
    refiner: np.ndarray

    @classmethod
    def untrained(cls) -> Mixer:
        weights = np.full(
            (NUM_PREDICTORS + 1, 2 * EVIDENCE_LEVELS**2), 0.25, np.float32
        )
        weights[[0, 1, -1]] = 0
        return cls(weights, np.zeros(256 * REFINER_KNOTS + 1, np.float32))

    def code_lengths(self, batch: MixerInputs) -> np.ndarray:
        """Return the code length of each byte, in bits."""
        refined, _, _ = self._refine(self._mix(batch), batch.nodes)
        return np.log1p(np.exp(refined * (1 - 2 * batch.bits))).reshape(8, -1).sum(
            0, np.float64
        ) / np.log(2)

    def gradients(
        self, batch: MixerInputs, occurrences: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-loss gradients for the weights (mixed output) and the refiner (refined output)."""
        mixed = self._mix(batch)
        sample_weight = np.tile(occurrences, 8).astype(np.float32)
        refined, knot, fraction = self._refine(mixed, batch.nodes)
        mixer_error, refiner_error = (
            sample_weight * (batch.bits - 1 / (1 + np.exp(-logit)))
            for logit in (mixed, refined)
        )
        weight_grads = [
            np.bincount(batch.gates, mixer_error * row, self.weights.shape[1])
            for row in (*batch.inputs, 1)
        ]
        knots = np.concatenate([knot, knot + 1])
        knot_grads = np.concatenate(
            [refiner_error * (1 - fraction), refiner_error * fraction]
        )
        return np.stack(weight_grads), np.bincount(knots, knot_grads, len(self.refiner))

    def _mix(self, batch: MixerInputs) -> np.ndarray:
        mixed = self.weights[-1].take(batch.gates)
        for weights, log_odds in zip(self.weights, batch.inputs):
            mixed += weights.take(batch.gates) * log_odds
        return mixed.clip(-MAX_LOGIT, MAX_LOGIT)

    def _refine(
        self, mixed: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        position = (mixed + MAX_LOGIT) * ((REFINER_KNOTS - 1) / (2 * MAX_LOGIT))
        knot = nodes * REFINER_KNOTS + position.astype(np.int64)
        fraction = position - np.floor(position)
        return (
            mixed
            + self.refiner[knot] * (1 - fraction)
            + self.refiner[knot + 1] * fraction,
            knot,
            fraction,
        )


class OnlineLearner:
    """Trains the mixer online, one batch of events at a time, with per-parameter learning rates (Adagrad)."""

    def __init__(self, learning_rate: float):
        self.mixer = Mixer.untrained()
        self.rate = learning_rate
        self._squares = [
            np.ones(parameter.shape)
            for parameter in (self.mixer.weights, self.mixer.refiner)
        ]

    def learn(self, batch: MixerInputs, occurrences: np.ndarray) -> None:
        gradients = self.mixer.gradients(batch, occurrences)
        for parameter, sum_squares, gradient in zip(
            (self.mixer.weights, self.mixer.refiner), self._squares, gradients
        ):
            sum_squares += gradient**2
            parameter += self.rate * gradient / np.sqrt(sum_squares)

    def evidence(self) -> np.ndarray:
        """Return the L2 norm of each parameter's gradient history, for the weights followed by the refiner."""
        return np.sqrt(np.append(*self._squares) - 1)
