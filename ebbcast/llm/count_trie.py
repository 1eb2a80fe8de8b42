"""A letter-count trie for finding pairs of words at edit distance one.

Letters are bucketed into groups by code point. Level ``g`` of the trie branches on a word's count of letters in group
``g``, so anagrams share a leaf. One edit removes at most one letter from a group and adds at most one to another.
Each search therefore has a mismatch budget of one *surplus* (the word has a letter that the branch lacks) and one
*deficit* (the reverse), and prunes branches that exceed it.

If one word reaches another by using its deficit first, the reverse search reaches it by using its surplus first.
Searches only follow the surplus-first order, so each such pair is found once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbcast.llm.arrays import (
    offsets_from_lengths,
    element_row_indices,
    split_by_weight,
    ranges,
    run_start_mask,
    splitmix64,
)

LETTER_GROUPS = 13

# A search state records the mismatch budget used so far. Each state maps to its allowed (count delta, next state) pairs.
NOTHING, SURPLUS, BOTH = range(3)
STATE_TRANSITIONS = {
    NOTHING: ((0, NOTHING), (-1, SURPLUS)),
    SURPLUS: ((0, SURPLUS), (1, BOTH)),
    BOTH: ((0, BOTH),),
}

LETTERS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class PackedWords:
    """Words packed into a flat array of code points. Word ``i`` has offset ``starts[i]`` and length ``lengths[i]``."""

    points: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array | pa.ChunkedArray) -> PackedWords:
        code_points = np.frombuffer(
            "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        return cls(code_points, offsets_from_lengths(lengths)[:-1], lengths)

    def vectors(self) -> np.ndarray:
        """Return letter counts with one row per word and one column per letter group."""
        bins = (
            element_row_indices(self.lengths) * LETTER_GROUPS
            + self.points % LETTER_GROUPS
        )
        return np.bincount(bins, minlength=len(self.lengths) * LETTER_GROUPS).reshape(
            -1, LETTER_GROUPS
        )

    def half_hashes(self, gap: int) -> np.ndarray:
        """Return a row of prefix hashes and a row of suffix hashes, skipping ``gap`` letters in the middle of each word."""
        hashed_len = np.maximum(self.lengths - gap, 0)
        prefix_len = hashed_len // 2
        suffix_len = hashed_len - hashed_len // 2
        return np.stack(
            [
                self._hashes(self.starts, prefix_len),
                ~self._hashes(self.starts + self.lengths - suffix_len, suffix_len),
            ]
        )

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        terms = splitmix64(
            ranges(0, lengths) << 32 | self.points[ranges(starts, lengths)]
        )
        return np.diff(
            np.append(np.uint64(0), np.cumsum(terms))[offsets_from_lengths(lengths)]
        )


@dataclass(frozen=True)
class Trie:
    """``levels`` holds each level's sorted nodes as packed (parent, count) integers. ``leaves`` holds each word's leaf."""

    levels: list[np.ndarray]
    leaves: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Trie:
        levels = []
        nodes = np.zeros(len(vectors), np.int64)
        for counts in vectors.T:
            level, nodes = np.unique((nodes << 32) + counts, return_inverse=True)
            levels.append(level)
        return cls(levels, nodes)

    def search(
        self, vectors: np.ndarray, initial_states: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Search depth-first and yield (final state, query indices, leaves reached).

        Queries that take the same transitions are processed as one batch. The stack holds at most one batch per level.
        """
        batches = (
            (state, np.flatnonzero(initial_states == state))
            for state in STATE_TRANSITIONS
        )
        stack = [
            (0, state, query_idx, np.zeros_like(query_idx))
            for state, query_idx in batches
        ]
        counts_by_level = np.ascontiguousarray(vectors.T)
        while stack:
            depth, state, query_idx, nodes = stack.pop()
            if depth == len(self.levels):
                yield state, query_idx, nodes
                continue
            level = self.levels[depth]
            keys = (nodes << 32) + counts_by_level[depth, query_idx]
            for delta, next_state in STATE_TRANSITIONS[state]:
                children = np.searchsorted(level, keys + delta)
                exists = level.take(children, mode="clip") == keys + delta
                if exists.any():
                    stack.append(
                        (depth + 1, next_state, query_idx[exists], children[exists])
                    )


def find_one_edit_pairs(
    queries: PackedWords,
    initial_states: np.ndarray,
    candidates: PackedWords,
    depth: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield bounded batches of (final state, query indices, candidate indices) for pairs at edit distance one.

    ``candidates`` form a subtrie at ``depth``, which ``queries`` enter in ``initial_states``.
    A pair is found in both directions only if its words share a leaf and so use none of the mismatch budget.
    """
    trie = Trie.of(candidates.vectors()[:, depth:])
    # One edit leaves either the prefix or the suffix intact, so indexing both avoids comparing a query with a whole leaf.
    half_hash_index = _KeyIndex(
        (candidates.half_hashes(0) + splitmix64(trie.leaves)).ravel()
    )
    query_hashes = [queries.half_hashes(gap) for gap in (0, 1)]

    # Deduplicate queries by count vector and state so that each group is searched once.
    vectors = queries.vectors()[:, depth:]
    order = np.lexsort([*vectors.T[::-1], initial_states])
    group_starts = np.flatnonzero(
        run_start_mask(initial_states[order], *vectors[order].T)
    )
    group_sizes = np.diff(group_starts, append=len(order))
    for state, groups, leaves in trie.search(
        vectors[order[group_starts]], initial_states[order[group_starts]]
    ):
        leaf_queries = order[ranges(group_starts[groups], group_sizes[groups])]
        keys = query_hashes[state == SURPLUS][:, leaf_queries] + np.repeat(
            splitmix64(leaves), group_sizes[groups]
        )
        probe_queries = np.tile(leaf_queries, 2)
        for probe_idx, match_idx in half_hash_index.matches(
            keys.ravel(), queries.lengths[probe_queries] + 1
        ):
            query_idx, (is_suffix_match, candidate_idx) = probe_queries[
                probe_idx
            ], np.divmod(match_idx, len(trie.leaves))
            edit_pos = find_edit_positions(
                queries, query_idx, candidates, candidate_idx
            )
            # If both halves match, keep only the prefix match to avoid duplicate pairs.
            is_match = (edit_pos >= 0) & (
                is_suffix_match == (edit_pos < candidates.lengths[candidate_idx] // 2)
            )
            yield state, query_idx[is_match], candidate_idx[is_match]


def find_edit_positions(
    longer: PackedWords,
    longer_idx: np.ndarray,
    shorter: PackedWords,
    shorter_idx: np.ndarray,
) -> np.ndarray:
    """Return, per pair, the last position where one deletion or substitution turns ``longer`` into ``shorter``, or -1."""
    lengths = shorter.lengths[shorter_idx]
    length_diff = longer.lengths[longer_idx] - shorter.lengths[shorter_idx]
    compare_lengths = np.where((length_diff == 0) | (length_diff == 1), lengths, 0)
    pair_idx = element_row_indices(compare_lengths)
    pos = ranges(0, compare_lengths)
    shorter_chars = shorter.points[shorter.starts[shorter_idx][pair_idx] + pos]
    longer_offsets = longer.starts[longer_idx][pair_idx] + pos
    prefix_len = lengths.copy()
    suffix_len = lengths.copy()
    mismatch = longer.points[longer_offsets] != shorter_chars
    np.minimum.at(prefix_len, pair_idx[mismatch], pos[mismatch])
    mismatch = longer.points[longer_offsets + length_diff[pair_idx]] != shorter_chars
    np.minimum.at(
        suffix_len, pair_idx[mismatch], lengths[pair_idx[mismatch]] - 1 - pos[mismatch]
    )
    common_len = prefix_len + suffix_len
    return np.where(
        ((length_diff == 0) & (common_len == lengths - 1))
        | ((length_diff == 1) & (common_len >= lengths)),
        prefix_len,
        -1,
    )


class _KeyIndex:
    """Sorted index of non-unique keys. A bitmap filter rejects most missing keys without a binary search."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._shift = 64 - (16 * len(keys)).bit_length()
        self._is_used = np.zeros(1 << 64 - self._shift, bool)
        self._is_used[keys >> self._shift] = True

    def matches(
        self, keys: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions of matches in ``keys`` and in the indexed keys, in batches of bounded total weight."""
        probe_idx = np.flatnonzero(self._is_used[(keys >> self._shift).view(np.int64)])
        starts, stops = (
            np.searchsorted(self._keys, keys[probe_idx], side)
            for side in ("left", "right")
        )
        counts = stops - starts
        for batch in split_by_weight(counts * weights[probe_idx], LETTERS_PER_BATCH):
            yield np.repeat(probe_idx[batch], counts[batch]), self._order[
                ranges(starts[batch], counts[batch])
            ]
