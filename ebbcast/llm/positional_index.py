"""A positional inverted index with phrase and proximity search.

The index is a document-partitioned Parquet table: each *segment* covers a few megabytes of whole documents and has
one posting list per term. Posting lists are bounded by the segment size, even for frequent terms, and building the
index needs no shuffle. A search shuffles only the posting lists of its query terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from ebbcast.llm.arrays import (
    offsets_from_lengths,
    element_row_indices,
    split_by_weight,
    ranges,
    run_start_mask,
    split_text_batches,
)
from ebbcast.llm.corpus import select_texts_with_id, small_batches
from ebbcast.llm.words import NOT_ALPHANUMERIC, tokenize
from ebbcast.sources.scratch import stage

# ``gaps`` holds a term's delta-encoded positions within the segment, as little-endian 32-bit integers.
# The empty term is a sentinel for the directory row, which lists the segment's document IDs and word counts.
POSTINGS_SCHEMA = (
    "segment long, term string, gaps binary, doc_ids array<long>, lengths array<long>"
)
MATCHES_SCHEMA = "doc_id long, item_id string, start long, stop long, exact boolean"
DIRECTORY_TERM = ""

SEGMENT_BYTES = 4 << 20
QUERY_BLOCK_BYTES = 16 << 20
WINDOWS_PER_BATCH = 1 << 16
CANDIDATES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class PositionalIndex:
    """An index of word positions. Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters.

    Null texts have no words. Rows with a null ``doc_id`` are skipped.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PositionalIndex:
        """Build the index in the new directory ``path``, or by default in an application-scoped staging table."""
        postings = select_texts_with_id(documents).mapInArrow(
            lambda batches: _build_segments(batches, segment_bytes), POSTINGS_SCHEMA
        )
        with small_batches(documents.sparkSession):
            if path is None:
                return cls(stage(postings))
            postings.write.parquet(path)
        return cls.load(documents.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.schema(POSTINGS_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every indexed row."""
        directories = self.postings.where(col("term") == DIRECTORY_TERM)
        return directories.selectExpr(
            "inline(arrays_zip(doc_ids, lengths)) as (doc_id, n_words)"
        )

    def search(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Search for each ``window``-word phrase of ``items`` (``item_id``, ``text``); a shorter item is one phrase.

        The words must occur in order within one document, with at most ``slop`` intervening words. Overlapping
        matches are merged into zero-based, half-open word spans [``start``, ``stop``). A span is ``exact`` if none
        of its matches used any slop. Items are broadcast in blocks of about ``block_bytes``.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive and slop must not be negative")
        items = stage(
            items.selectExpr(
                "string(item_id) as item_id", "string(text) as text"
            ).distinct()
        )
        total_bytes = items.selectExpr(
            "sum(octet_length(concat_ws(' ', item_id, text)))"
        ).first()[0]
        num_blocks = math.ceil((total_bytes or 1) / block_bytes)
        blocks = (
            items.where(f"pmod(xxhash64(item_id, text), {num_blocks}) = {i}")
            for i in range(num_blocks)
        )
        return reduce(
            DataFrame.unionByName,
            (stage(self._search(block.toArrow(), window, slop)) for block in blocks),
        )

    def _search(self, items: pa.Table, window: int, slop: int) -> DataFrame:
        spark = self.postings.sparkSession
        words = tokenize(items["text"], NOT_ALPHANUMERIC)
        terms = pa.concat_arrays(
            [pa.array([DIRECTORY_TERM]), words.vocabulary.cast(pa.string())]
        )
        query_terms = spark.createDataFrame(
            pa.table({"term": terms, "code": np.arange(-1, len(words.vocabulary))})
        )
        query_broadcast = spark.sparkContext.broadcast(
            (items["item_id"], words.codes, words.counts)
        )
        postings = self.postings.join(broadcast(query_terms), "term").drop("term")
        return postings.groupBy("segment").applyInArrow(
            lambda rows: _Segment.of(rows).search(*query_broadcast.value, window, slop),
            MATCHES_SCHEMA,
        )


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    for segment_id, chunk in enumerate(
        split_text_batches(batches, segment_bytes),
        TaskContext.get().partitionId() << 32,
    ):
        words = tokenize(chunk["text"], NOT_ALPHANUMERIC)
        positions = np.sort(
            words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
        ).astype("<u4")
        offsets = offsets_from_lengths(np.bincount(words.codes))
        gaps = np.diff(positions, prepend=np.uint32(0))
        gaps[offsets[:-1]] = positions[offsets[:-1]]
        buffers = [
            None,
            pa.py_buffer(np.append(0, 4 * offsets).astype(np.int32)),
            pa.py_buffer(gaps),
        ]
        null_lists = pa.nulls(len(words.vocabulary), pa.list_(pa.int64()))
        yield pa.record_batch(
            {
                "segment": np.full(len(offsets), segment_id),
                "term": pa.concat_arrays(
                    [pa.array([DIRECTORY_TERM]), words.vocabulary.cast(pa.string())]
                ),
                "gaps": pa.Array.from_buffers(pa.binary(), len(offsets), buffers),
                "doc_ids": pa.concat_arrays(
                    [pa.array([chunk["doc_id"].to_numpy()]), null_lists]
                ),
                "lengths": pa.concat_arrays([pa.array([words.counts]), null_lists]),
            }
        )


@dataclass(frozen=True)
class _Segment:
    """One segment's query-term postings, as a sorted array of ``term << 32 | position`` with a sentinel at each end."""

    keys: np.ndarray
    doc_ids: np.ndarray
    doc_starts: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _Segment:
        rows = rows.sort_by("code")
        postings = rows[1:]
        counts = pc.binary_length(postings["gaps"]).to_numpy() // 4
        gap_sums = offsets_from_lengths(
            np.frombuffer(b"".join(postings["gaps"].to_pylist()), "<u4")
        )
        keys = gap_sums[1:] + np.repeat(
            (postings["code"].to_numpy() << 32)
            - gap_sums[offsets_from_lengths(counts)[:-1]],
            counts,
        )
        doc_ids, lengths = (
            rows[name][0].values.to_numpy() for name in ("doc_ids", "lengths")
        )
        return cls(
            np.concatenate(([-1 << 62], keys, [1 << 62])),
            doc_ids,
            offsets_from_lengths(lengths),
        )

    def search(
        self,
        item_ids: pa.Array,
        terms: np.ndarray,
        lengths: np.ndarray,
        window: int,
        slop: int,
    ) -> pa.Table:
        """Return matching spans, given the items' concatenated term codes (``terms``) and word counts (``lengths``)."""
        window_counts = np.where(lengths > 0, np.maximum(lengths - window + 1, 1), 0)
        window_items = element_row_indices(window_counts)
        starts = ranges(offsets_from_lengths(lengths)[:-1], window_counts)
        widths = np.minimum(lengths[window_items], window)
        posting_offsets = np.searchsorted(
            self.keys, np.arange(terms.max(initial=0) + 2) << 32
        )
        cumulative_missing = offsets_from_lengths(np.diff(posting_offsets)[terms] == 0)
        candidates = np.flatnonzero(
            cumulative_missing[starts] == cumulative_missing[starts + widths]
        )

        spans = np.empty((4, 0), np.int64)
        for batch in split_by_weight(np.ones_like(candidates), WINDOWS_PER_BATCH):
            window_idx = candidates[batch]
            # Pad short windows by repeating the last word, which does not affect matching.
            offsets = np.minimum(np.arange(window), widths[window_idx, None] - 1)
            phrases = terms[starts[window_idx, None] + offsets].astype(np.int64)
            for phrase_idx, first, last in self._occurrences(
                phrases, offsets, posting_offsets, slop
            ):
                slop_used = last + 1 - first - widths[window_idx[phrase_idx]]
                spans = _merge_overlapping_spans(
                    np.hstack(
                        [
                            spans,
                            [
                                window_items[window_idx[phrase_idx]],
                                first,
                                last,
                                slop_used,
                            ],
                        ]
                    )
                )
        item_idx, first, last, slop_used = spans
        doc_idx = self._document_at(first)
        doc_start = self.doc_starts[doc_idx]
        columns = [
            self.doc_ids[doc_idx],
            item_ids.take(item_idx),
            first - doc_start,
            last + 1 - doc_start,
            slop_used == 0,
        ]
        return pa.table(columns, ["doc_id", "item_id", "start", "stop", "exact"])

    def _occurrences(
        self,
        phrases: np.ndarray,
        offsets: np.ndarray,
        posting_offsets: np.ndarray,
        slop: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Intersect each phrase's posting lists, shifted by term offset, in order of increasing term frequency."""
        freqs = np.diff(posting_offsets)[phrases]
        order = np.argsort(freqs, axis=1, kind="stable")
        sorted_terms, shifts, freqs = (
            np.take_along_axis(matrix, order, 1) for matrix in (phrases, offsets, freqs)
        )
        for batch in split_by_weight(freqs[:, 0], CANDIDATES_PER_BATCH):
            phrase_idx = element_row_indices(freqs[batch, 0]) + batch.start
            start = (
                self.keys[
                    ranges(posting_offsets[sorted_terms[batch, 0]], freqs[batch, 0])
                ]
                & 0xFFFFFFFF
            ) - shifts[phrase_idx, 0]
            for rank in range(1, phrases.shape[1]):
                target_keys = (
                    (sorted_terms[phrase_idx, rank] << 32)
                    + start
                    + shifts[phrase_idx, rank]
                )
                is_near = (
                    self.keys[np.searchsorted(self.keys, target_keys - slop)]
                    <= target_keys + slop
                )
                phrase_idx = phrase_idx[is_near]
                start = start[is_near]
            first = start
            last = start + offsets[phrase_idx, -1]
            if slop:
                first, last = self._tightest(
                    phrases[phrase_idx],
                    offsets[phrase_idx, -1],
                    shifts[phrase_idx, 0],
                    start,
                )
            within_slop = last - first <= offsets[phrase_idx, -1] + slop
            is_match = within_slop & (
                self._document_at(first) == self._document_at(last)
            )
            yield phrase_idx[is_match], first[is_match], last[is_match]

    def _tightest(
        self,
        phrases: np.ndarray,
        last_offsets: np.ndarray,
        anchor_offsets: np.ndarray,
        start: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest in-order phrase match around each anchor word, or an oversized span if none exists."""
        first = start + anchor_offsets
        last = start + anchor_offsets
        for offset in range(phrases.shape[1]):
            after_anchor = (anchor_offsets < offset) & (offset <= last_offsets)
            term_base = phrases[after_anchor, offset] << 32
            next_keys = self.keys[
                np.searchsorted(self.keys, term_base + last[after_anchor], "right")
            ]
            last[after_anchor] = np.minimum(next_keys - term_base, 1 << 32)
        for offset in reversed(range(phrases.shape[1])):
            before_anchor = offset < anchor_offsets
            term_base = phrases[before_anchor, offset] << 32
            prev_keys = self.keys[
                np.searchsorted(self.keys, term_base + first[before_anchor]) - 1
            ]
            first[before_anchor] = np.maximum(prev_keys - term_base, -1 << 32)
        return first, last

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_starts, positions, "right") - 1


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans per item. The array rows are item index, first position, last position and slop used."""
    item_idx, first, last, slop_used = spans[:, np.lexsort(spans[1::-1])]
    running_end = np.maximum.accumulate(item_idx << 32 | last)
    starts = np.flatnonzero(
        run_start_mask(item_idx) | (item_idx << 32 | first > np.roll(running_end, 1))
    )
    return np.stack(
        [
            item_idx[starts],
            first[starts],
            *np.maximum.reduceat([last, slop_used], starts, axis=1),
        ]
    )
