"""Batched exact inference for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ebbcast.llm.arrays import offsets_from_lengths, ranges

# Longer sequences are split into blocks of this many words, which are processed as one batch.
BLOCK_WORDS = 512

# A block's transfer matrix costs one pass per label. Above this many labels, it is cheaper not to split sequences.
MAX_BLOCK_LABELS = 16


@dataclass(frozen=True)
class Lattice:
    """Rescaled forward and backward messages, with one row per word and one column per label."""

    forward: np.ndarray
    backward: np.ndarray
    evidence: np.ndarray
    moves: np.ndarray
    steps: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each word, given the full sequence."""
        joint = self.forward * self.backward
        return joint / joint.sum(1, keepdims=True)

    def expected_moves(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels, summed over all sequences."""
        non_initial_idx = np.flatnonzero(self.steps)
        prev_forward = self.forward[non_initial_idx - 1]
        next_backward = (self.evidence * self.backward)[non_initial_idx]
        next_backward /= (prev_forward @ self.moves * next_backward).sum(
            1, keepdims=True
        )
        return self.moves * (prev_forward.T @ next_backward)


def forward_backward(
    scores: np.ndarray, log_transitions: np.ndarray, lengths: np.ndarray
) -> Lattice:
    """Run forward-backward on concatenated sequences of the given lengths. Scores and transitions are log potentials."""
    emissions = np.exp(scores - scores.max(1, keepdims=True))
    transitions = np.exp(log_transitions)
    forward = _forward_messages(emissions, transitions, lengths) * emissions
    backward = _forward_messages(emissions[::-1], transitions.T, lengths[::-1])[::-1]
    return Lattice(forward, backward, emissions, transitions, ranges(0, lengths))


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute each word's incoming message from all preceding words in its sequence."""
    block_size = (
        BLOCK_WORDS if len(transitions) <= MAX_BLOCK_LABELS else lengths.max(initial=1)
    )
    block_counts = -(-lengths // block_size)
    block_no = ranges(0, block_counts)
    block_lengths = np.minimum(
        np.repeat(lengths, block_counts) - block_no * block_size, block_size
    )
    initial_messages = np.ones((len(block_lengths), len(transitions)))
    continuation_idx = np.flatnonzero(block_no)
    if len(continuation_idx):
        for block, transfer in zip(
            continuation_idx,
            _transfer_matrices(
                emissions,
                transitions,
                offsets_from_lengths(block_lengths)[continuation_idx - 1],
                block_size,
            ),
        ):
            message = initial_messages[block - 1] @ transfer
            initial_messages[block] = message / message.sum()
    return _propagate_messages(emissions, transitions, block_lengths, initial_messages)


def _transfer_matrices(
    emissions: np.ndarray, transitions: np.ndarray, starts: np.ndarray, block_size: int
) -> np.ndarray:
    """Compute the rescaled matrices that propagate a message across ``block_size`` words from each start offset."""
    transfers = np.tile(np.eye(len(transitions)), (len(starts), 1, 1))
    for step in range(block_size):
        weighted = transfers * emissions[starts + step, None]
        transfers = (weighted.reshape(-1, len(transitions)) @ transitions).reshape(
            weighted.shape
        )
        transfers /= transfers.sum((1, 2), keepdims=True)
    return transfers


def _propagate_messages(
    emissions: np.ndarray,
    transitions: np.ndarray,
    lengths: np.ndarray,
    initial_messages: np.ndarray,
) -> np.ndarray:
    """Propagate each non-empty block's initial message through its words."""
    # Use a time-major layout, longest block first, so each step across all blocks is one contiguous slice.
    steps = ranges(0, lengths)
    order = np.argsort(-lengths, kind="stable")
    step_offsets = offsets_from_lengths(np.bincount(steps))
    packed_idx = step_offsets[steps] + np.repeat(np.argsort(order), lengths)
    packed_emissions = np.empty(emissions.shape)
    incoming = np.empty(emissions.shape)
    packed_emissions[packed_idx], incoming[: len(order)] = (
        emissions,
        initial_messages[order],
    )
    bounds = step_offsets.tolist()
    ones = np.ones((len(transitions), 1))
    for prev_start, start, stop in zip(bounds, bounds[1:], bounds[2:]):
        prev_step = slice(prev_start, prev_start + stop - start)
        message = (incoming[prev_step] * packed_emissions[prev_step]) @ transitions
        incoming[start:stop] = message / (message @ ones)
    return incoming.take(packed_idx, 0)
