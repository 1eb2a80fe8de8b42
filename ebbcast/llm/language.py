"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are its affixes, character n-grams and lexicon memberships. Learned transition weights let an
ambiguous word take the language of its context while still detecting real language switches. Labels exist only at
the document level, so the CRF learns switches from synthetic sequences that concatenate runs of their words.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    col,
    expr,
    lit,
    struct,
)

from ebbcast.llm.arrays import (
    offsets_from_lengths,
    byte_sizes,
    element_row_indices,
    split_by_weight,
    ranges,
    release_memory,
    run_start_mask,
    splitmix64,
)
from ebbcast.llm.crf import forward_backward
from ebbcast.llm.words import NOT_LETTER, TokenizedTexts, tokenize
from ebbcast.operators.groups import top_n_per_group
from ebbcast.operators.joins import LookupTable

UNDETERMINED = "und"
PREDICTION_SCHEMA = "struct<lang string, score double, spans array<struct<lang string, start bigint, n_words bigint>>>"

LONGEST_NGRAM = 3
LONGEST_AFFIX = 4
FEATURE_BITS = 17

# Memory use scales with words times languages, so the chunk size in bytes is this divided by the number of languages.
CHUNK_CELLS = 4_400_000
CHUNK_BYTES = 1_100_000


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling and training settings for the CRF.

    Training samples up to ``excerpts`` excerpts of ``excerpt_chars`` characters per language, capped at
    ``total_excerpts`` overall. A word is added to a language's lexicon if it appears in at least ``lexicon_excerpts``
    of its excerpts. Training sequences switch to another excerpt after ``mean_run_words`` words on average.
    """

    total_excerpts: int = 20_000
    excerpts: int = 300
    excerpt_chars: int = 1200
    lexicon_excerpts: int = 3
    mean_run_words: int = 24
    sequence_words: int = 48
    batch_sequences: int = 64
    updates: int = 200
    rate: float = 0.15
    seed: int = 42


@dataclass(frozen=True)
class PaddedWords:
    """Distinct words stored as code points, each padded with a space on both sides."""

    points: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> PaddedWords:
        joined = "".join(
            [f" {word} " for word in vocabulary.to_numpy(zero_copy_only=False)]
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        return cls(code_points, pc.utf8_length(vocabulary).to_numpy() + 2)

    def word_hashes(self) -> np.ndarray:
        positional_hashes = splitmix64(
            self.points | ranges(0, self.lengths).astype(np.uint64) << 32
        )
        return np.add.reduceat(
            positional_hashes, offsets_from_lengths(self.lengths)[:-1]
        )

    def share_among(self, letters: np.ndarray) -> np.ndarray:
        """Return the fraction of each word's letters that appear in ``letters``."""
        is_known = np.isin(self.points, letters, kind="table") & (
            self.points != ord(" ")
        )
        return np.add.reduceat(
            is_known, offsets_from_lengths(self.lengths)[:-1], dtype=np.int64
        ) / (self.lengths - 2)

    def part_hashes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, hashes) for n-grams, prefixes and suffixes, one feature type and size at a time."""
        word_indices = element_row_indices(self.lengths)
        positions = ranges(0, self.lengths)
        offsets = offsets_from_lengths(self.lengths)
        ngram_hashes = np.zeros_like(self.points)
        for size in range(1, LONGEST_AFFIX + 1):
            ngram_hashes = splitmix64(np.roll(ngram_hashes, 1) + self.points)
            if size <= LONGEST_NGRAM:
                is_complete = positions >= size - 1
                yield word_indices[is_complete], ngram_hashes[is_complete]
            eligible_words = np.flatnonzero(self.lengths - 2 >= size)
            yield eligible_words, splitmix64(
                ngram_hashes[offsets[eligible_words] + size] + 1
            )
            yield eligible_words, splitmix64(
                ngram_hashes[offsets[eligible_words + 1] - 2] + 2
            )


@dataclass(frozen=True)
class LanguageModel:
    """CRF model for language identification.

    ``weights`` has one row per language: the hashed features first, then one feature per lexicon.
    ``letters`` holds the code points seen in training.
    """

    languages: tuple[str, ...]
    letters: np.ndarray
    lexicons: tuple[np.ndarray, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct column with the text's dominant ``lang``, its ``score`` and the per-language ``spans``.

        The score is the expected fraction of words in the dominant language. Each word is weighted by the fraction
        of its letters seen in training, so text in an unknown script scores 0. Ties go to the first language in
        code-point order. Span starts are zero-based code point offsets. The result is ``und`` with score 0 if the
        text is null or has no letters, or if the model has no languages.
        """

        @arrow_udf(PREDICTION_SCHEMA)
        def identify_language(texts: pa.Array) -> pa.Array:
            chunks = split_by_weight(
                byte_sizes(texts), min(CHUNK_BYTES, CHUNK_CELLS // len(self.languages))
            )
            predictions = [self._verdicts(texts[chunk]) for chunk in chunks]
            release_memory()
            return pa.concat_arrays(predictions)

        if not self.languages:
            return struct(lit(UNDETERMINED), lit(0.0), array()).cast(PREDICTION_SCHEMA)
        return identify_language(
            col(text).cast("string") if isinstance(text, str) else text
        )

    def _features(self, padded_words: PaddedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse feature matrix of the distinct words as (word indices, feature indices)."""
        pairs = [
            (word_indices, (subword_hashes >> 64 - FEATURE_BITS).view(np.int64))
            for word_indices, subword_hashes in padded_words.part_hashes()
        ]
        hashes = padded_words.word_hashes()
        for feature_index, lexicon in enumerate(self.lexicons, 1 << FEATURE_BITS):
            matched_indices = np.flatnonzero(pc.is_in(hashes, pa.array(lexicon)))
            pairs.append(
                (matched_indices, np.full_like(matched_indices, feature_index))
            )
        return tuple(map(np.concatenate, zip(*pairs)))

    def _scores(
        self, word_indices: np.ndarray, feature_indices: np.ndarray
    ) -> np.ndarray:
        return np.stack(
            [
                np.bincount(word_indices, weights[feature_indices])
                for weights in self.weights
            ],
            1,
        )

    def _verdicts(self, texts: pa.Array) -> pa.StructArray:
        words = split_letter_words(texts)
        padded_words = PaddedWords.of(words.vocabulary)
        emission_scores = self._scores(*self._features(padded_words))[words.codes]
        letter_coverage = padded_words.share_among(self.letters)[words.codes]
        marginals = forward_backward(
            emission_scores, self.transitions, words.counts
        ).marginals()
        text_indices = element_row_indices(words.counts)
        language_names = pa.array([*self.languages, UNDETERMINED])
        expected_counts = np.stack(
            [
                np.bincount(text_indices, column * letter_coverage, len(texts))
                for column in marginals.T
            ],
            1,
        )
        dominant_labels = np.where(
            words.counts > 0, expected_counts.argmax(1), len(self.languages)
        )
        scores = np.minimum(expected_counts.max(1) / np.maximum(words.counts, 1), 1.0)

        labels = marginals.argmax(1)
        span_starts = np.flatnonzero(run_start_mask(text_indices, labels))
        spans = pa.StructArray.from_arrays(
            [
                language_names.take(labels[span_starts]),
                words.characters_before(span_starts),
                np.diff(span_starts, append=len(labels)),
            ],
            ["lang", "start", "n_words"],
        )
        spans_per_text = pa.ListArray.from_arrays(
            np.searchsorted(span_starts, words.bounds).astype(np.int32), spans
        )
        return pa.StructArray.from_arrays(
            [language_names.take(dominant_labels), scores, spans_per_text],
            ["lang", "score", "spans"],
        )

    def train(
        self, words: TokenizedTexts, labels: np.ndarray, config: LanguageTrainingConfig
    ) -> None:
        """Maximise the conditional likelihood of synthetic mixed-language sequences with Adagrad."""
        rng = np.random.default_rng(config.seed)
        lengths = np.full(config.batch_sequences, config.sequence_words)
        parameters = self.weights, self.transitions
        squared_grad_sums = [np.ones_like(parameter) for parameter in parameters]
        for _ in range(config.updates):
            run_lengths = rng.geometric(1 / config.mean_run_words, lengths.sum())
            batch_indices = ranges(
                rng.integers(len(labels), size=len(run_lengths)), run_lengths
            )[: lengths.sum()] % len(labels)
            active_features, *gradients = self._gradients(
                words.vocabulary,
                words.codes[batch_indices],
                labels[batch_indices],
                lengths,
            )
            for parameter, squared_grad_sum, gradient, columns in zip(
                parameters, squared_grad_sums, gradients, (active_features, slice(None))
            ):
                squared_grad_sum[:, columns] += gradient**2
                parameter[:, columns] += (
                    config.rate * gradient / np.sqrt(squared_grad_sum[:, columns])
                )

    def _gradients(
        self,
        vocabulary: pa.Array,
        codes: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active features, their gradients and the transition gradients (observed minus expected counts)."""
        unique_codes, codes = np.unique(codes, return_inverse=True)
        word_indices, feature_indices = self._features(
            PaddedWords.of(vocabulary.take(unique_codes))
        )
        lattice = forward_backward(
            self._scores(word_indices, feature_indices)[codes],
            self.transitions,
            lengths,
        )
        observed = np.eye(len(self.languages))[labels]
        residuals = [
            np.bincount(codes, column) for column in (observed - lattice.marginals()).T
        ]
        transition_ends = np.flatnonzero(lattice.steps)
        active_features, inverse_indices = np.unique(
            feature_indices, return_inverse=True
        )
        return (
            active_features,
            np.stack(
                [
                    np.bincount(inverse_indices, word_residuals[word_indices])
                    for word_residuals in residuals
                ]
            ),
            observed[transition_ends - 1].T @ observed[transition_ends]
            - lattice.expected_moves(),
        )


def fit_languages(
    documents: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows missing either. If none remain, it has no languages."""
    sample = _sample_excerpts(documents, config)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    words = split_letter_words(sample["excerpt"])
    n_languages = len(languages)
    model = LanguageModel(
        tuple(languages),
        np.unique(PaddedWords.of(words.vocabulary).points),
        _build_lexicons(words, labels, config.lexicon_excerpts),
        np.zeros((n_languages, (1 << FEATURE_BITS) + n_languages), np.float32),
        np.zeros((n_languages, n_languages)),
    )
    if n_languages:
        model.train(words, np.repeat(labels, words.counts), config)
    return model


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, whose ``text`` has a dominant language scoring at least ``min_score``.

    The default is below 0.5 so that a text split evenly between two languages is kept. If the model has no
    languages, warn and keep every text that contains a letter.
    """
    if not model.languages:
        warnings.warn(
            "No language was learned, as no text was labelled; keeping all with a letter",
            stacklevel=2,
        )
        return documents.where(col("text").rlike(r"\p{L}"))
    prediction = model.identify("text")
    return documents.where(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def split_letter_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Tokenise texts into lowercase runs of letters and combining marks, in any script."""
    # Arrow's ``if_else`` misreads sliced string arrays, so null out texts without letters via their indices instead.
    texts_with_letters = texts.take(
        pc.if_else(
            pc.match_substring_regex(texts, r"\p{L}"), np.arange(len(texts)), None
        )
    )
    cleaned_texts = pc.replace_substring_regex(
        texts_with_letters, r"[^\p{L}\p{M}\x00-\x7F]", " "
    )
    return tokenize(pc.utf8_lower(cleaned_texts), NOT_LETTER)


def _sample_excerpts(documents: DataFrame, config: LanguageTrainingConfig) -> pa.Table:
    """Sample excerpts at random offsets of distinct texts. Deterministic for the same texts, labels and config."""
    labelled = documents.selectExpr(
        "string(lang) as lang", "string(text) as text"
    ).where("lang is not null")
    labelled = labelled.where(col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumn(
        "draw", expr(f"shiftrightunsigned(xxhash64(text, {config.seed}), 1)")
    )
    text_counts = LookupTable.of(
        labelled.groupBy("lang").agg(approx_count_distinct("draw").alias("texts")),
        ["lang"],
    )
    excerpts_per_language = min(
        config.excerpts, config.total_excerpts // max(text_counts.table.count(), 1)
    )
    if not excerpts_per_language:
        raise ValueError(
            f"total_excerpts = {config.total_excerpts} does not allow one for each labelled language"
        )

    # Downsample to twice the target size before ranking, so a large language does not all go through one task.
    candidates = text_counts.join(labelled).where(
        f"draw / pow(2, 63) < {2 * excerpts_per_language} / texts"
    )
    start_expr = f"1 + draw % greatest(length(text) - {config.excerpt_chars} + 1, 1)"
    excerpts = candidates.selectExpr(
        "lang", "draw", f"substr(text, {start_expr}, {config.excerpt_chars}) as excerpt"
    )
    excerpts = excerpts.distinct().where(col("excerpt").rlike(r"\p{L}"))
    sample = top_n_per_group(
        excerpts, ["lang"], ["draw"], excerpts_per_language, "rank"
    ).toArrow()
    return sample.sort_by([("lang", "ascending"), ("rank", "ascending")])


def _build_lexicons(
    words: TokenizedTexts, labels: np.ndarray, min_excerpts: int
) -> tuple[np.ndarray, ...]:
    """Return, for each language, the hashes of words that appear in at least ``min_excerpts`` of its excerpts."""
    hashes = PaddedWords.of(words.vocabulary).word_hashes()
    excerpt_indices, codes = np.divmod(
        np.unique(element_row_indices(words.counts) << 32 | words.codes), 1 << 32
    )
    excerpt_counts = (
        np.bincount(codes[labels[excerpt_indices] == label], minlength=len(hashes))
        for label in np.unique(labels)
    )
    return tuple(hashes[counts >= min_excerpts] for counts in excerpt_counts)
