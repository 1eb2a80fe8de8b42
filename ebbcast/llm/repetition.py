"""Within-document repetition metrics: characters covered by duplicate word n-grams and lines.

Each n-gram's polynomial rolling hash extends the hash of its (n-1)-gram prefix. An n-gram can only repeat if both
of its (n-1)-grams do, so most candidates are pruned after the first few sizes. Hash matches are verified exactly,
so collisions do not affect results. No shuffle is needed, and task memory scales with ``CHUNK_BYTES`` or the
longest text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from ebbcast.llm.arrays import (
    offsets_from_lengths,
    byte_sizes,
    element_row_indices,
    split_by_weight,
    release_memory,
    run_start_mask,
    splitmix64,
)
from ebbcast.llm.words import tokenize, utf8_texts

SYMBOLS = b"#*$%&|<>"
LONGEST_NGRAM = 10
HASH_BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 19

METRICS_SCHEMA = """struct<
    n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, dup_line_chars bigint,
    ngrams array<struct<n int, dup_words bigint, dup_chars bigint, top_chars bigint>>>"""


def repetition_metrics(
    text: Column | str, max_n: int = LONGEST_NGRAM, hash_base: int = HASH_BASE
) -> Column:
    """Return a struct of metrics for the whole text. Words are case-sensitive and split on ASCII whitespace.

    - ``n_words``, ``word_chars``, ``n_symbols``: the number of words, and of code points and symbols in them.
    - ``n_lines``: non-blank lines. ``n_dup_lines`` of these duplicate an earlier line, totalling ``dup_line_chars``.
    - ``ngrams``, for each ``n`` from 1 to ``max_n``: ``dup_words`` and ``dup_chars`` count the words and characters
      covered by any repeated n-gram, including its first occurrence. ``top_chars`` counts the characters covered
      by the most frequent repeated n-gram, with ties broken by highest coverage.

    Only characters within words are counted, and only once where n-grams overlap. N-grams can cross line breaks.
    All metrics are 0 for a null, empty or blank text.
    """
    if max_n < 1:
        raise ValueError("The longest n-gram needs at least one word")

    @arrow_udf(METRICS_SCHEMA)
    def measure_repetition(texts: pa.Array) -> pa.Array:
        metrics = [
            _compute_metrics(texts[chunk], max_n, hash_base)
            for chunk in split_by_weight(byte_sizes(texts), CHUNK_BYTES)
        ]
        release_memory()
        return pa.concat_arrays(metrics)

    return measure_repetition(
        col(text).cast("string") if isinstance(text, str) else text
    )


@dataclass(frozen=True)
class RepeatedNgrams:
    """Occurrences of the ``n``-grams that repeat within their text, grouped by n-gram and ordered by position.

    ``starts`` holds each occurrence's first word index, and ``firsts`` flags the first occurrence of each n-gram.
    """

    n: int
    starts: np.ndarray
    firsts: np.ndarray

    def covered(
        self, cum_weights: np.ndarray, text_idx: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Sum the weights of covered words per text, clipping each occurrence at the next to avoid double counting."""
        starts = np.sort(self.starts)
        stops = np.minimum(starts + self.n, np.append(starts[1:], len(text_idx)))
        return _sum_by_text(
            text_idx[starts], cum_weights[stops] - cum_weights[starts], num_texts
        )

    def covered_by_commonest(
        self, cum_weights: np.ndarray, text_idx: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Sum the weights of the words covered by each text's most frequent repeated n-gram."""
        group_starts = np.flatnonzero(self.firsts)
        next_starts = np.where(
            np.roll(self.firsts, -1), len(text_idx), np.roll(self.starts, -1)
        )
        stops = np.minimum(self.starts + self.n, next_starts)
        weights = np.add.reduceat(
            cum_weights[stops] - cum_weights[self.starts], group_starts
        )
        best = np.zeros(num_texts, np.int64)
        np.maximum.at(
            best,
            text_idx[self.starts[group_starts]],
            np.diff(group_starts, append=len(stops)) << 32 | weights,
        )
        return best & 0xFFFFFFFF


def find_repeated_ngrams(
    word_ids: np.ndarray, text_idx: np.ndarray, max_n: int, hash_base: int
) -> Iterator[RepeatedNgrams]:
    """Yield the repeated n-grams for each n from 1 to ``max_n``. ``word_ids`` must not be shared between texts."""
    word_hashes = splitmix64(word_ids)
    starts = np.arange(len(word_ids))
    hashes = np.zeros_like(word_hashes)
    prefix_ids = np.zeros_like(word_ids)
    for n in range(1, max_n + 1):
        hashes = hashes * np.uint64(hash_base) + word_hashes[starts + n - 1]
        last_words = word_ids[starts + n - 1]
        order, is_first = _group_equal_ngrams(hashes, prefix_ids, last_words)
        is_repeated = ~(is_first & np.roll(is_first, -1))
        yield RepeatedNgrams(n, starts[order[is_repeated]], is_first[is_repeated])

        ngram_ids = np.zeros_like(starts)
        ngram_ids[order] = np.cumsum(is_first) * is_repeated
        both_repeat = (ngram_ids[:-1] > 0) & (ngram_ids[1:] > 0)
        extendable = np.flatnonzero(
            both_repeat & (np.diff(starts) == 1) & (np.diff(text_idx[starts]) == 0)
        )
        starts = starts[extendable]
        hashes = hashes[extendable]
        prefix_ids = ngram_ids[extendable]


def _group_equal_ngrams(
    hashes: np.ndarray, prefix_ids: np.ndarray, last_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable sort order that groups equal n-grams, and a mask flagging the start of each group.

    An n-gram is uniquely identified by its prefix ID and last word, which are used to resolve hash collisions.
    """
    # Packing each n-gram's index into the low bits of its hash avoids a much slower stable sort.
    index_bits = len(hashes).bit_length()
    packed = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    is_first = run_start_mask(packed >> index_bits)
    if np.array_equal(is_first, run_start_mask(prefix_ids[order], last_words[order])):
        return order, is_first
    order = np.lexsort((last_words, prefix_ids))
    return order, run_start_mask(prefix_ids[order], last_words[order])


def _compute_metrics(texts: pa.Array, max_n: int, hash_base: int) -> pa.StructArray:
    words = tokenize(texts, keep_case=True)
    num_texts = len(texts)
    text_idx = element_row_indices(words.counts)
    is_char_start = (words.utf8 != ord(" ")) & (words.utf8 & 0xC0 != 0x80)
    cum_chars = offsets_from_lengths(
        np.add.reduceat(is_char_start, words.word_starts, dtype=np.int64)
    )
    cum_words = np.arange(len(cum_chars))
    metrics_by_n = [
        (
            np.full(num_texts, repeats.n, np.int32),
            repeats.covered(cum_words, text_idx, num_texts),
            repeats.covered(cum_chars, text_idx, num_texts),
            repeats.covered_by_commonest(cum_chars, text_idx, num_texts),
        )
        for repeats in find_repeated_ngrams(
            text_idx << 32 | words.codes, text_idx, max_n, hash_base
        )
    ]
    ngrams = pa.StructArray.from_arrays(
        [np.stack(metric, 1).ravel() for metric in zip(*metrics_by_n)],
        ["n", "dup_words", "dup_chars", "top_chars"],
    )
    raw_texts = utf8_texts(texts)
    metrics = {
        "n_words": words.counts,
        "word_chars": np.diff(cum_chars[words.bounds]),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts]
        ),
        **_compute_line_metrics(raw_texts, words.word_starts, cum_chars),
        "ngrams": pa.ListArray.from_arrays(
            np.arange(num_texts + 1, dtype=np.int32) * max_n, ngrams
        ),
    }
    return pa.StructArray.from_arrays(list(metrics.values()), list(metrics))


def _compute_line_metrics(
    raw_texts: list[bytes], word_starts: np.ndarray, cum_chars: np.ndarray
) -> dict[str, np.ndarray]:
    """Count lines and exact duplicates, whitespace included. ``word_starts`` assumes one separator byte per text."""
    joined = b"\n".join([*raw_texts, b""])
    offsets = np.append(
        0, np.flatnonzero(np.frombuffer(joined, np.uint8) == ord("\n")) + 1
    )
    lines = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(joined)],
    )
    text_idx = element_row_indices(
        np.array([text.count(b"\n") + 1 for text in raw_texts])
    )
    first_words = np.searchsorted(word_starts, offsets)
    has_words = np.diff(first_words) > 0
    is_duplicate = has_words.copy()
    is_duplicate[
        np.unique(
            text_idx << 32 | lines.dictionary_encode().indices.to_numpy(),
            return_index=True,
        )[1]
    ] = False
    return {
        "n_lines": _sum_by_text(text_idx, has_words, len(raw_texts)),
        "n_dup_lines": _sum_by_text(text_idx, is_duplicate, len(raw_texts)),
        "dup_line_chars": _sum_by_text(
            text_idx, is_duplicate * np.diff(cum_chars[first_words]), len(raw_texts)
        ),
    }


def _sum_by_text(
    text_idx: np.ndarray, weights: np.ndarray, num_texts: int
) -> np.ndarray:
    return np.bincount(text_idx, weights, num_texts).astype(np.int64)
