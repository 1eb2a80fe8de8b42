"""Split texts into *pieces* whose cost under the byte model is independent of their position.

A text is normalised into *tokens*: each word, ASCII-lower-cased with a trailing space, then a single space as an
end marker. Predictors use at most the previous four bytes or the current word prefix as context. From its fourth
byte on, a token therefore has a fixed cost, and forms one kind of piece. The other is a *prefix piece*: one of a token's
first three bytes, plus the four before it. Pieces repeat heavily, so a corpus is counted and scored by piece.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbcast.llm.arrays import (
    offsets_from_lengths,
    element_row_indices,
    ranges,
    splitmix64,
)
from ebbcast.llm.context_mixing import ORDER_MASKS
from ebbcast.llm.words import utf8_texts

PREFIX_BYTES = 3

# A prefix piece is encoded as its eight-byte event key, with this marker in the first byte. Words never contain tabs.
PREFIX_MARKER = ord("\t")

LONG_WORD_FLAG = 1 << 63
_GRAM_MASK = (1 << 40) - 1


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded pieces: ``spellings`` holds the distinct values and ``codes`` the index of each occurrence.

    Token occurrences come first, in order. ``text`` maps each token to its text, and ``token`` each occurrence to its token.
    """

    spellings: pa.Array
    codes: np.ndarray
    token: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Pieces:
        """Split texts into pieces. Nulls are treated as empty, and each text's initial context is padded with spaces."""
        normalised = [
            b" ".join([*text.lower().split(), b" "]) for text in utf8_texts(texts)
        ]
        stream = b"".join([b"    ", *normalised, b"    "])
        offsets = np.flatnonzero(np.frombuffer(stream, np.uint8)[3:-4] == ord(" "))
        first_tokens = np.searchsorted(
            offsets, offsets_from_lengths([len(text) for text in normalised])
        )
        sizes = np.diff(offsets)
        start_windows = _windows(stream)[offsets[:-1]].astype(np.uint64)
        start_windows[first_tokens[:-1]] = (
            start_windows[first_tokens[:-1]] & 0xFFFFFFFF | 0x20202020 << 32
        )

        prefix_tokens = [
            np.flatnonzero(sizes > pos).astype(np.int32) for pos in range(PREFIX_BYTES)
        ]
        events = [
            start_windows[tokens] >> 24 - 8 * pos & _GRAM_MASK
            | (pos + 1 << 40 | PREFIX_MARKER << 56)
            for pos, tokens in enumerate(prefix_tokens)
        ]
        words = _to_binary_array(offsets + 4, stream).dictionary_encode()
        prefixes = pa.array(np.concatenate(events)).dictionary_encode()
        prefix_keys = prefixes.dictionary.to_numpy().astype(">u8")
        return cls(
            pa.concat_arrays(
                [
                    words.dictionary,
                    _to_binary_array(
                        8 * np.arange(len(prefix_keys) + 1), prefix_keys.tobytes()
                    ),
                ]
            ),
            np.concatenate(
                [
                    words.indices.to_numpy(),
                    prefixes.indices.to_numpy() + len(words.dictionary),
                ]
            ),
            np.concatenate([prefix_tokens[0], *prefix_tokens]),
            element_row_indices(np.diff(first_tokens)),
        )

    @property
    def tokens(self) -> np.ndarray:
        return self.codes[: len(self.text)]


class PieceIndex:
    """Hash index over ``vocabulary``. Pieces with equal length and first and last 8 bytes collide; only one is found."""

    def __init__(self, vocabulary: pa.Array):
        hashes = self._hashes(vocabulary)
        self._listed = vocabulary
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]

    def find(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's index in the vocabulary, or -1 if not found."""
        if not len(self._listed):
            return np.full(len(pieces), -1)
        hashes = self._hashes(pieces)
        indices = np.empty(len(pieces), np.int64)
        order = np.argsort(hashes)
        indices[order] = self._order.take(
            np.searchsorted(self._sorted, hashes[order]), mode="clip"
        )
        return np.where(
            pc.equal(self._listed.take(indices), pieces).to_numpy(zero_copy_only=False),
            indices,
            -1,
        )

    @staticmethod
    def _hashes(pieces: pa.Array) -> np.ndarray:
        _, offset_buffer, data = pa.concat_arrays(
            [pieces, pa.array([bytes(8)])]
        ).buffers()
        offsets = np.frombuffer(offset_buffer, np.int32, len(pieces) + 1)
        windows = _windows(data.to_pybytes())
        sizes = np.diff(offsets).astype(np.uint64)
        shift = 64 - 8 * np.minimum(sizes, 8)
        head = windows[offsets[:-1]] >> shift
        tail = windows[np.maximum(offsets[1:] - 8, offsets[:-1])] >> shift
        return splitmix64(splitmix64(head) + sizes) + tail


@dataclass(frozen=True)
class Events:
    """The distinct *events* in a batch of pieces: single bytes, each with the full context available to the model.

    An event's *gram* is the 5-gram ending in its byte; ``gram`` holds its index into the distinct ``grams``.
    After the first four bytes of a word, the key packs ``LONG_WORD_FLAG``, a hash of the word prefix, and the byte.
    Before that, the word prefix with its separator is one of the gram's orders, and the key packs that order and the gram.

    ``keys`` is sorted ascending. ``on_edge`` flags events whose long word prefix occurs in the smallest or largest
    piece. ``event`` and ``piece`` are parallel arrays recording which event occurs in which piece.
    """

    keys: np.ndarray
    counts: np.ndarray
    gram: np.ndarray
    grams: np.ndarray
    on_edge: np.ndarray
    event: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, pieces: pa.Array | pa.ChunkedArray, counts: np.ndarray) -> Events:
        raw = pieces.to_numpy(zero_copy_only=False).tolist()
        byte_keys, byte_grams, piece_ids = _extract_byte_events(raw)
        keys, event_ids = np.unique(byte_keys, return_inverse=True)
        event_grams = np.empty_like(keys)
        event_grams[event_ids] = byte_grams
        grams = pa.array(event_grams).dictionary_encode()
        is_boundary = np.isin(piece_ids, [raw.index(min(raw)), raw.index(max(raw))]) & (
            byte_keys >= LONG_WORD_FLAG
        )
        on_edge = pc.is_in(keys >> 8, pa.array(byte_keys[is_boundary] >> 8)).to_numpy(
            zero_copy_only=False
        )
        totals = np.bincount(event_ids, counts[piece_ids], len(keys)).astype(np.int64)
        return cls(
            keys,
            totals,
            grams.indices.to_numpy(),
            grams.dictionary.to_numpy(),
            on_edge,
            event_ids,
            piece_ids,
        )

    def word_keys(self) -> np.ndarray:
        """Return each event's key into the word-prefix counters."""
        order = np.minimum(self.keys >> 40, len(ORDER_MASKS) - 1)
        return np.where(
            self.keys < LONG_WORD_FLAG,
            self.keys & ORDER_MASKS[order] | order << 40,
            self.keys,
        )


def _extract_byte_events(
    pieces: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the event key, gram and piece index of each byte that the pieces represent."""
    sizes = np.fromiter(map(len, pieces), np.int64)
    piece_ids = element_row_indices(sizes)
    pos = ranges(0, sizes).astype(np.uint64)
    starts = offsets_from_lengths(sizes)[:-1]
    windows = _windows(b" ".join([b" " * 6, *pieces]))[
        np.arange(len(piece_ids)) + piece_ids
    ].astype(np.uint64)
    hash_sums = np.cumsum(splitmix64(pos << 8 | windows >> 8 & 0xFF))
    long_word_keys = (
        (hash_sums - hash_sums[starts][piece_ids]) << 8
        | windows & 0xFF
        | LONG_WORD_FLAG
    )
    token_keys = np.where(
        pos > PREFIX_BYTES, long_word_keys, windows & _GRAM_MASK | pos + 1 << 40
    )
    is_prefix = (windows[starts] & 0xFF == PREFIX_MARKER)[piece_ids]
    is_event = np.where(is_prefix, pos == 7, pos >= PREFIX_BYTES)
    keys = np.where(is_prefix, windows << 8 >> 8, token_keys)
    return keys[is_event], windows[is_event] & _GRAM_MASK, piece_ids[is_event]


def _windows(stream: bytes) -> np.ndarray:
    """Return a view of the stream's sliding eight-byte windows as big-endian uint64 values."""
    return np.ndarray(max(len(stream) - 7, 0), ">u8", stream, strides=1)


def _to_binary_array(offsets: np.ndarray, data: bytes) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
