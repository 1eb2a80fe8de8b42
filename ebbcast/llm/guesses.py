"""An adaptive match model that predicts the next token from earlier occurrences of its context in the same text.

If the last one to four tokens occurred earlier in the text, the model predicts the token that followed the latest
occurrence of the longest match. A binary flag encodes hit or miss, and a correctly predicted token costs no further
bits. The hit probability starts at the training rate for its *gate* (context bucket) and adapts within each text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ebbcast.llm.arrays import run_start_mask
from ebbcast.llm.repetition import HASH_BASE, find_repeated_ngrams

LONGEST_MATCH = 4

# A gate combines the match length with a bucketed count of consecutive hits. These are the buckets' lower bounds.
STREAK_THRESHOLDS = (0, 1, 4, 12)
NUM_GATES = LONGEST_MATCH * len(STREAK_THRESHOLDS)

# Prior strength: the training hit rate has the weight of this many predictions in the current text.
PRIOR_PREDICTIONS = 32


@dataclass(frozen=True)
class TokenPredictions:
    """The position (``places``), text index (``text``), gate and hit flag of each token that has a prediction."""

    places: np.ndarray
    text: np.ndarray
    gates: np.ndarray
    hits: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, text_ids: np.ndarray) -> TokenPredictions:
        """Compute the predictions for ``tokens``. Each text must end with a token that is unique within it."""
        match_lengths = np.zeros(len(tokens), np.int64)
        is_hit = np.zeros(len(tokens), bool)
        for repeats in find_repeated_ngrams(
            text_ids << 32 | tokens, text_ids, LONGEST_MATCH, HASH_BASE
        ):
            repeat_indices = np.flatnonzero(~repeats.firsts)
            target_pos = repeats.starts[repeat_indices] + repeats.n
            source_pos = repeats.starts[repeat_indices - 1] + repeats.n
            match_lengths[target_pos], is_hit[target_pos] = (
                repeats.n,
                tokens[target_pos] == tokens[source_pos],
            )
        positions = np.flatnonzero(match_lengths)
        last_miss = np.maximum.accumulate(np.where(is_hit, 0, np.arange(len(tokens))))
        streak_buckets = (
            np.searchsorted(
                STREAK_THRESHOLDS, positions - 1 - last_miss[positions - 1], "right"
            )
            - 1
        )
        return cls(
            positions,
            text_ids[positions],
            (match_lengths[positions] - 1) * len(STREAK_THRESHOLDS) + streak_buckets,
            is_hit[positions],
        )

    def tally(self, text_mask: np.ndarray) -> np.ndarray:
        """Return interleaved miss and hit counts per gate for the texts selected by ``text_mask``."""
        return np.bincount(
            (2 * self.gates + self.hits)[text_mask[self.text]], minlength=2 * NUM_GATES
        )

    def code_lengths(self, rates: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each hit flag, conditioned only on earlier predictions."""
        order = np.argsort(self.gates.astype(np.uint8), kind="stable")
        gates = self.gates[order]
        hits = self.hits[order]
        indices = np.arange(len(order))
        run_starts = np.maximum.accumulate(
            indices * run_start_mask(gates, self.text[order])
        )
        hits_before = np.cumsum(hits) - hits
        hit_prob = (
            hits_before - hits_before[run_starts] + PRIOR_PREDICTIONS * rates[gates]
        ) / (indices - run_starts + PRIOR_PREDICTIONS)
        lengths = np.empty(len(order))
        lengths[order] = -np.log2(np.where(hits, hit_prob, 1 - hit_prob))
        return lengths
