"""Polynomial prefix hashes over a batch of texts, for hashing any substring in constant time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ebbcast.llm.arrays import offsets_from_lengths

PRIME = 2**31 - 1

# Two primitive roots modulo PRIME, both larger than any code point. Together they give a 62-bit hash.
BASES = (742_938_285, 950_706_376)


class PowerCache:
    """A cache of the powers of both bases, extended on demand so each task computes them only once."""

    def __init__(self):
        self._table = np.ones((len(BASES), 1), np.uint64)

    def first(self, count: int) -> np.ndarray:
        while (num_cached := self._table.shape[1]) < count:
            multiplier = np.array(
                [[pow(base, num_cached, PRIME)] for base in BASES], np.uint64
            )
            self._table = np.hstack(
                [self._table, self._table[:, : count - num_cached] * multiplier % PRIME]
            )
        return self._table[:, :count]


class PrefixHashes:
    """Hashes spans given as arrays of text indices, zero-based starts and lengths in code points. Null counts as empty."""

    def __init__(self, texts: pa.Array, power_cache: PowerCache):
        strings = [text or "" for text in texts.to_pylist()]
        self.lengths = np.array([len(text) for text in strings], np.int64)
        self._origins = offsets_from_lengths(self.lengths)
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32) + 1
        self._powers = power_cache.first(len(code_points) + 1)
        self._unshift = np.array(
            [[pow(base, -len(code_points), PRIME)] for base in BASES], np.uint64
        )
        self._sums = np.zeros_like(self._powers)
        for prefix_sums, base_powers in zip(self._sums, self._powers):
            terms = code_points * base_powers[:-1]
            # Partial Mersenne reduction preserves the residue and lets four billion terms be summed without overflow.
            np.cumsum((terms & PRIME) + (terms >> 31), out=prefix_sums[1:])

    def span(
        self, text_idx: np.ndarray, start: np.ndarray | int, length: np.ndarray
    ) -> np.ndarray:
        """Return each span's hash, which depends only on its content and not on its position."""
        offset = self._origins[text_idx] + start
        shifted = (self._sums[:, offset + length] - self._sums[:, offset]) % PRIME
        high, low = (
            shifted * self._powers[:, -1 - offset] % PRIME * self._unshift % PRIME
        )
        return high << 31 | low

    def spans_equal(
        self,
        start: np.ndarray,
        other: PrefixHashes,
        other_start: np.ndarray,
        length: np.ndarray,
    ) -> np.ndarray:
        """Compare each text's span with its counterpart in ``other`` by hash. Out-of-bounds spans are never equal."""
        is_equal = (length >= 0) & (length <= self._room(start, other, other_start))
        idx = np.flatnonzero(is_equal)
        is_equal[idx] = self.span(idx, start[idx], length[idx]) == other.span(
            idx, other_start[idx], length[idx]
        )
        return is_equal

    def common_extension(
        self, start: np.ndarray, other: PrefixHashes, other_start: np.ndarray
    ) -> np.ndarray:
        """Binary-search each text pair's longest common extension from the given offsets, in code points."""
        low = np.zeros_like(self.lengths)
        high = self._room(start, other, other_start)
        while (low < high).any():
            middle = np.maximum((low + high + 1) // 2, low)
            is_equal = self.spans_equal(start, other, other_start, middle)
            low = np.where(is_equal, middle, low)
            high = np.where(is_equal, high, middle - 1)
        return low

    def _room(
        self, start: np.ndarray, other: PrefixHashes, other_start: np.ndarray
    ) -> np.ndarray:
        """Return the shorter remaining length of each text pair; negative if either offset is out of bounds."""
        remaining = np.minimum(self.lengths - start, other.lengths - other_start)
        return np.where((start < 0) | (other_start < 0), -1, remaining)
