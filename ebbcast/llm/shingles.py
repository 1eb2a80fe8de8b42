"""Task-local operations on word n-gram sets: MinHash LSH banding and exact Jaccard similarity between two blocks."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from ebbcast.llm.arrays import (
    offsets_from_lengths,
    element_row_indices,
    split_by_weight,
    ranges,
    run_start_mask,
    splitmix64,
)
from ebbcast.llm.words import tokenize

# N-grams shared by more than this fraction of a tile's pairs are cheaper to count with a matrix product.
DENSE_FRACTION = 1 / 256
DENSE_COLUMNS = 2048
SPARSE_PAIRS = 1 << 20


@dataclass(frozen=True)
class LshBanding:
    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Choose the banding with the most rows (fewest false positives) that reaches ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity collide in at least one band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def keys(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one row of band hashes per set. The sets are concatenated in ``hashes`` and must be non-empty."""
        values = (hashes >> 32).astype(np.uint32)
        starts = offsets_from_lengths(counts)[:-1]
        multipliers = (
            splitmix64(np.arange(1, self.bands * self.rows + 1)).astype(np.uint32) | 1
        )
        permuted = np.empty_like(values)
        minhashes = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
            for factor in multipliers
        ]
        keys = splitmix64(np.arange(1, self.bands + 1))[:, None]
        for row in np.reshape(minhashes, (self.rows, self.bands, len(counts))):
            keys = splitmix64(keys + row)
        return keys.T.astype(np.int64)


def ngram_hashes(
    texts: pa.Array | pa.ChunkedArray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all word n-grams, in order and including duplicates, and the count per text.

    A text with at least one word but fewer than ``size`` yields a single n-gram.
    """
    tokens = tokenize(texts)
    vocabulary = tokens.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    padded_offsets = offsets_from_lengths(np.maximum(tokens.counts, size))
    padded = np.zeros(padded_offsets[-1] + size, np.uint64)
    padded[ranges(padded_offsets[:-1], tokens.counts)] = word_hashes[tokens.codes]
    combined = np.zeros(padded_offsets[-1], np.uint64)
    for offset in range(size):
        combined = splitmix64(combined + padded[offset : offset + padded_offsets[-1]])
    counts = np.where(tokens.counts > 0, np.diff(padded_offsets) - size + 1, 0)
    return combined[ranges(padded_offsets[:-1], counts)], counts


def jaccard_matrix(
    texts: pa.ChunkedArray, size: int, left: slice, right: slice
) -> np.ndarray:
    """Compute the exact pairwise n-gram Jaccard similarity between ``texts[left]`` and ``texts[right]``."""
    hashes, counts = ngram_hashes(texts, size)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_ids = element_row_indices(counts)[order]
    is_first = run_start_mask(hashes, text_ids)
    text_ids = text_ids[is_first]
    ngram_ids = np.cumsum(run_start_mask(hashes[is_first])) - 1
    set_sizes = np.bincount(text_ids)
    overlap = _intersection_sizes(
        _Postings.of(text_ids, ngram_ids, left),
        _Postings.of(text_ids, ngram_ids, right),
    )
    return overlap / (set_sizes[left, None] + set_sizes[right] - overlap)


@dataclass(frozen=True)
class _Postings:
    """Inverted index for one side of a tile: n-gram ``g`` occurs in ``texts[starts[g]:starts[g] + counts[g]]``."""

    texts: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    width: int

    @classmethod
    def of(cls, text_ids: np.ndarray, ngram_ids: np.ndarray, side: slice) -> _Postings:
        in_range = (side.start <= text_ids) & (text_ids < side.stop)
        counts = np.bincount(ngram_ids[in_range], minlength=ngram_ids[-1] + 1)
        return cls(
            text_ids[in_range] - side.start,
            offsets_from_lengths(counts),
            counts,
            side.stop - side.start,
        )

    def holders(self, ngrams: np.ndarray) -> np.ndarray:
        return self.texts[ranges(self.starts[ngrams], self.counts[ngrams])]

    def matrix(self, ngrams: np.ndarray) -> np.ndarray:
        incidence = np.zeros((self.width, len(ngrams)), np.float32)
        incidence[self.holders(ngrams), element_row_indices(self.counts[ngrams])] = 1
        return incidence


def _intersection_sizes(left: _Postings, right: _Postings) -> np.ndarray:
    overlap = np.zeros((left.width, right.width))
    pair_counts = left.counts * right.counts
    is_dense = pair_counts > DENSE_FRACTION * overlap.size
    dense = np.flatnonzero(is_dense)
    sparse = np.flatnonzero(~is_dense & (pair_counts > 0))
    for start in range(0, len(dense), DENSE_COLUMNS):
        ngrams = dense[start : start + DENSE_COLUMNS]
        overlap += left.matrix(ngrams) @ right.matrix(ngrams).T
    for chunk in split_by_weight(pair_counts[sparse], SPARSE_PAIRS):
        posting_ngrams = np.repeat(sparse[chunk], left.counts[sparse[chunk]])
        rows = np.repeat(left.holders(sparse[chunk]), right.counts[posting_ngrams])
        flat_indices = rows * right.width + right.holders(posting_ngrams)
        overlap += np.bincount(flat_indices, minlength=overlap.size).reshape(
            overlap.shape
        )
    return overlap
