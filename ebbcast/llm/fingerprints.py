"""Column functions for document fingerprinting and span comparison, based on polynomial prefix hashes.

A fingerprint contains a text's length, its full hash, and short hashes of spans whose boundary offsets grow by 25%
at each step, measured from both the start and the end. It takes a few hundred characters for any text, and comparing
two shows which spans match without reading the texts. If the texts are available, ``common_extension`` gives the
exact match length.

All functions operate row by row, without a shuffle. Offsets are zero-based, and offsets and lengths are in code
points. Null text is treated as empty, and equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, lit, sha2

from ebbcast.llm.arrays import (
    offsets_from_lengths,
    byte_sizes,
    element_row_indices,
    split_by_weight,
    ranges,
    splitmix64,
)
from ebbcast.llm.prefix_hashes import PowerCache, PrefixHashes

SPAN_BOUNDARIES = np.array(
    list(
        accumulate(
            range(96), lambda boundary, _: boundary + max(boundary // 4, 1), initial=1
        )
    )
)
SPAN_HASH_DIGITS = 6

# Shorter spans often match by chance, so they only count as part of a common prefix or suffix.
MIN_INNER_SPAN = 8

CHUNK_BYTES = 1 << 18


def fingerprint(text: Column | str) -> Column:
    """Fingerprint a text as ``length:full hash:span hashes from start:span hashes from end``, with hashes in hex."""

    @arrow_udf("string")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        powers = PowerCache()
        chunks = split_by_weight(byte_sizes(texts), CHUNK_BYTES)
        return pa.array(
            [
                result
                for chunk in chunks
                for result in _build_fingerprints(PrefixHashes(texts[chunk], powers))
            ]
        )

    return compute_fingerprints(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the shared fraction of the longer text from two fingerprints. Equal texts score 1.

    A span counts if it has the same offset from the start, or from the end, in both texts. This covers at least 80%
    of a common prefix or suffix, and a length-preserving edit only affects its own span. Returns null if either
    fingerprint is null.
    """

    @arrow_udf("double")
    def compute_similarities(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            [None if None in pair else _pair_similarity(*pair) for pair in pairs],
            pa.float64(),
        )

    return compute_similarities(left, right)


def spans_equal(
    left: Column | str,
    left_start: Column,
    right: Column | str,
    right_start: Column,
    length: Column,
) -> Column:
    """Test whether two texts match for ``length`` code points from the given offsets. False if a span is out of bounds."""
    return _compare(
        PrefixHashes.spans_equal,
        "boolean",
        left,
        right,
        left_start,
        right_start,
        length,
    )


def common_extension(
    left: Column | str, left_start: Column, right: Column | str, right_start: Column
) -> Column:
    """Return the length of the longest common span starting at two offsets, or 0 if either is null or out of bounds."""
    return _compare(
        PrefixHashes.common_extension, "long", left, right, left_start, right_start
    )


def compare_versions(texts: DataFrame) -> DataFrame:
    """For each ``doc_id``, score the similarity of ``text`` to its ``edited`` version and, as a baseline, to ``next_text``.

    Also returns the text length, the edited version's digest, both fingerprints, and the exact common prefix length.
    """
    fingerprinted = texts.fillna("", ["text", "edited"]).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        fingerprint("text").alias("fingerprint"),
        fingerprint("edited").alias("edited_fingerprint"),
        fingerprint("next_text").alias("next_fingerprint"),
        common_extension("text", lit(0), "edited", lit(0)).alias("common_start"),
    )
    return fingerprinted.select(
        *("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint"),
        fingerprint_similarity("fingerprint", "edited_fingerprint").alias(
            "near_edited"
        ),
        fingerprint_similarity("fingerprint", "next_fingerprint").alias("near_next"),
        "common_start",
    )


def _compare(
    method: Callable,
    return_type: str,
    left: Column | str,
    right: Column | str,
    *span_args: Column,
) -> Column:
    @arrow_udf(return_type)
    def compare_spans(
        left_batch: pa.Array, right_batch: pa.Array, args_batch: pa.Array
    ) -> pa.Array:
        powers, results = PowerCache(), []
        args_matrix = (
            args_batch.flatten().fill_null(-1).to_numpy().reshape(len(left_batch), -1)
        )
        for chunk in split_by_weight(
            byte_sizes(left_batch) + byte_sizes(right_batch), 4 * CHUNK_BYTES
        ):
            left_start, *rest = args_matrix[chunk].T
            results.append(
                method(
                    PrefixHashes(left_batch[chunk], powers),
                    left_start,
                    PrefixHashes(right_batch[chunk], powers),
                    *rest,
                )
            )
        return pa.array(np.concatenate(results))

    return compare_spans(left, right, array(*span_args).cast("array<long>"))


def _build_fingerprints(hashes: PrefixHashes) -> Iterator[str]:
    span_counts = np.searchsorted(SPAN_BOUNDARIES, hashes.lengths, "right")
    text_idx = element_row_indices(span_counts)
    span_idx = ranges(0, span_counts)
    boundary = SPAN_BOUNDARIES[span_idx]
    width = np.diff(SPAN_BOUNDARIES, prepend=0)[span_idx]
    start_hashes, end_hashes = (
        _short_hex(hashes.span(text_idx, offset, width))
        for offset in (boundary - width, hashes.lengths[text_idx] - boundary)
    )
    full_hashes = hashes.span(np.arange(len(span_counts)), 0, hashes.lengths)
    for length, full_hash, (start, stop) in zip(
        hashes.lengths,
        full_hashes,
        pairwise(SPAN_HASH_DIGITS * offsets_from_lengths(span_counts)),
    ):
        yield f"{length}:{full_hash:016x}:{start_hashes[start:stop]}:{end_hashes[start:stop]}"


def _short_hex(hashes: np.ndarray) -> str:
    return (
        splitmix64(hashes)
        .astype(">u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, : SPAN_HASH_DIGITS // 2]
        .tobytes()
        .hex()
    )


def _pair_similarity(left: str, right: str) -> float:
    if left == right:
        return 1.0
    lengths, _, start_hashes, end_hashes = zip(left.split(":"), right.split(":"))
    from_start = _common_spans(*start_hashes)
    from_end = _common_spans(*end_hashes)

    def count_overlap(length: int) -> int:
        pairs = product(from_start, from_end)
        return sum(
            max(min(stop, length - rev_start) - max(start, length - rev_stop), 0)
            for (start, stop), (rev_start, rev_stop) in pairs
        )

    min_length, max_length = sorted(map(int, lengths))
    matched_length = sum(stop - start for start, stop in (*from_start, *from_end))
    return (
        matched_length - max(count_overlap(min_length), count_overlap(max_length))
    ) / max_length


def _common_spans(left_hashes: str, right_hashes: str) -> list[list[int]]:
    """Return the ``[start, stop]`` boundaries of each run of consecutive spans with equal hashes."""
    intervals = [[0, 0]]
    for offset, (start, stop) in zip(
        range(0, min(len(left_hashes), len(right_hashes)), SPAN_HASH_DIGITS),
        pairwise([0, *SPAN_BOUNDARIES.tolist()]),
    ):
        if (
            left_hashes[offset : offset + SPAN_HASH_DIGITS]
            != right_hashes[offset : offset + SPAN_HASH_DIGITS]
        ):
            continue
        if start == intervals[-1][1]:
            intervals[-1][1] = stop
        elif stop - start >= MIN_INNER_SPAN:
            intervals.append([start, stop])
    return intervals
