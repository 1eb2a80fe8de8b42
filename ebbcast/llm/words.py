"""Tokenize a batch of texts into words without allocating a Python object per word."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col, translate, when

from ebbcast.llm.arrays import offsets_from_lengths

# Word separator patterns. Only ASCII characters can be separators.
WHITE_SPACE = rb"[\x20\x09-\x0D]"
NOT_ALPHANUMERIC = rb"[^0-9a-z\x80-\xFF]"
NOT_LETTER = rb"[^a-z\x80-\xFF]"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    utf8: np.ndarray
    word_starts: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def characters_before(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the offset of each given word within its text, in code points."""
        continuations = np.flatnonzero(self.utf8 & 0xC0 == 0x80)
        start = self.text_starts[self.text_of(word_indices)]
        stop = self.word_starts[word_indices]
        return (
            stop
            - start
            - (
                np.searchsorted(continuations, stop)
                - np.searchsorted(continuations, start)
            )
        )


def ascii_lower(column_name: str) -> Column:
    """Lower-case only A-Z in the named column. Most words contain none of these, so they skip ``translate``."""
    lowered = translate(column_name, string.ascii_uppercase, string.ascii_lowercase)
    return when(col(column_name).rlike("[A-Z]"), lowered).otherwise(col(column_name))


def utf8_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def tokenize(
    texts: pa.Array | pa.ChunkedArray,
    separators: bytes = WHITE_SPACE,
    keep_case: bool = False,
) -> TokenizedTexts:
    """Lower-case A-Z unless ``keep_case`` is set, then split on ``separators``. Null text yields no words."""
    raw_texts = utf8_texts(texts)
    all_bytes = bytes(range(256))
    translation_table = re.sub(
        separators, b" ", all_bytes if keep_case else all_bytes.lower()
    )
    utf8 = np.frombuffer(
        b" ".join([*raw_texts, b""]).translate(translation_table), np.uint8
    )
    in_word = utf8 != ord(" ")
    starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    buffers = [
        None,
        pa.py_buffer(offsets_from_lengths(stops - starts)),
        pa.py_buffer(utf8[in_word]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_string(), len(starts), buffers
    ).dictionary_encode()
    text_starts = offsets_from_lengths([len(text) + 1 for text in raw_texts])
    bounds = np.searchsorted(starts, text_starts)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        bounds,
        utf8,
        starts,
        text_starts,
    )
