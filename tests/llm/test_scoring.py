import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ebbcast.limits import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from ebbcast.llm import jobs
from ebbcast.llm.context_mixing import QUANTISED_COUNTS, Counters, Mixer, Predictors
from ebbcast.llm.corpus import read_corpus
from ebbcast.llm.scoring import TextModel
from tests.llm.samples import (
    create_edge_case_documents,
    index_by_id,
    generate_text,
    create_texts_df,
)

TRAINING_TEXTS = [generate_text(seed, 300) for seed in range(60)]
TEXTS_TO_SCORE = [
    *(
        TRAINING_TEXTS[0],
        None,
        generate_text(1000, 100),
        "日本語 \x00",
        "kalomine " * 300,
        "a b I\tka É é a b I ka " + "x" * 70,
    ),
    *(
        generate_text(5, 30) + " " + generate_text(5, 40),
        generate_text(1, 200, "0123456789"),
    ),
]


def split_tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def unigram_scorer(training_texts):
    counts = Counter(token for text in training_texts for token in split_tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def score(text):
        freqs = [counts[token] for token in split_tokens(text)]
        return (
            len(freqs),
            np.count_nonzero(freqs),
            sum(math.log10((count + 0.1) / smoothed_total) for count in freqs),
        )

    return score, counts.total()


def reference_bit_contexts(text):
    """Yield (token index, six contexts, partial byte, bit) for each bit of the text."""
    history = b"    "
    for token_idx, token in enumerate(split_tokens(text)):
        for pos, byte in enumerate(token + b" "):
            contexts = [history[4 - order :] for order in range(5)] + [
                ("word", token[:pos])
            ]
            for shift in range(7, -1, -1):
                yield token_idx, contexts, (256 | byte) >> shift + 1, byte >> shift & 1
            history = history[1:] + bytes([byte])


def reference_token_predictions(text):
    """Yield (token index, gate, whether the prediction is correct) for each token that has a prediction."""
    tokens, successors, streak = split_tokens(text), {}, 0
    for token_idx, token in enumerate(tokens):
        contexts = [
            tuple(tokens[token_idx - length : token_idx])
            for length in (4, 3, 2, 1)
            if length <= token_idx
        ]
        match = next((context for context in contexts if context in successors), None)
        is_hit = successors.get(match) == token
        if match:
            yield token_idx, 4 * (len(match) - 1) + sum(
                streak >= threshold for threshold in (1, 4, 12)
            ), is_hit
        streak = streak + 1 if is_hit else 0
        successors.update(dict.fromkeys(contexts, token))


@pytest.fixture(scope="module")
def plain_score():
    """Return a bit-by-bit reference scorer built on count dictionaries. It reuses only the model's learned weights."""
    training_bits = (
        bit for text in TRAINING_TEXTS for bit in reference_bit_contexts(text)
    )
    counts = Counter(
        (context, node, bit)
        for _, contexts, node, bit in training_bits
        for context in contexts
    )
    outcomes = Counter(
        (gate, is_hit)
        for text in TRAINING_TEXTS
        for _, gate, is_hit in reference_token_predictions(text)
    )

    def quantise(count):
        return QUANTISED_COUNTS[np.abs(QUANTISED_COUNTS - count).argmin()]

    def score(text, mixer):
        total_bits, doc_outcomes, hit_indices = 0, Counter(), set()
        for token_idx, gate, is_hit in reference_token_predictions(text):
            prior = (outcomes[gate, is_hit] + 1) / (
                outcomes[gate, True] + outcomes[gate, False] + 2
            )
            total_bits -= math.log2(
                (doc_outcomes[gate, is_hit] + 32 * prior)
                / (doc_outcomes[gate, True] + doc_outcomes[gate, False] + 32)
            )
            doc_outcomes[gate, is_hit] += 1
            hit_indices |= {token_idx} if is_hit else set()
        for _, contexts, node, bit in (
            step for step in reference_bit_contexts(text) if step[0] not in hit_indices
        ):
            bit_counts = [
                (quantise(counts[context, node, 0]), quantise(counts[context, node, 1]))
                for context in contexts
            ]
            order4_bucket, word_bucket = (
                min(int(math.log1p(sum(pair))), 7) for pair in bit_counts[-2:]
            )
            inputs = [
                *(math.log((ones + 0.3) / (zeros + 0.3)) for zeros, ones in bit_counts),
                1,
            ]
            logit = min(
                max(
                    mixer.weights[
                        :, (8 * order4_bucket + word_bucket) * 2 + (node >= 16)
                    ]
                    @ inputs,
                    -12,
                ),
                12,
            )
            refined_logit = logit + np.interp(
                logit, range(-12, 13), mixer.refiner[25 * node : 25 * node + 25]
            )
            total_bits += math.log2(
                1 + math.exp(-refined_logit if bit else refined_logit)
            )
        return total_bits

    return score


@pytest.fixture(scope="module")
def model(spark):
    return TextModel.fit(create_texts_df(spark, TRAINING_TEXTS))


@pytest.mark.parametrize(
    "bound, slice_bytes", [(0, 5000), (20_000, 30_000), (1 << 25, 1 << 20)]
)
def test_scores_match_reference_across_broadcast_limits_and_slice_sizes(
    spark, model, plain_score, configure, bound, slice_bytes
):
    configure(
        {
            MAX_BROADCAST_BYTES: bound,
            MAX_GROUP_ROWS: 50,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 700,
        }
    )
    df, (score_unigrams, train_tokens) = create_texts_df(
        spark, TEXTS_TO_SCORE
    ), unigram_scorer(TRAINING_TEXTS)
    scores = sorted(model.applied_to(df.unionAll(df), slice_bytes).scores().collect())
    assert [row.bits for row in scores[::2]] == [row.bits for row in scores[1::2]]
    for row, text in zip(scores[::2], TEXTS_TO_SCORE, strict=True):
        assert row.bits == pytest.approx(plain_score(text, model.mixer), rel=1e-5)
        assert (row.n_bytes, row.train_tokens) == (
            sum(len(token) + 1 for token in split_tokens(text)),
            train_tokens,
        )
        assert (
            row.n_tokens,
            row.n_known,
            row.unigram_log10_probability,
        ) == pytest.approx(score_unigrams(text))


def test_minimal_slice_size_does_not_change_scores(spark):
    df = create_texts_df(spark, ["abcde abcdef abcdeg é", "z"])
    baseline_model = TextModel.fit(df)
    assert index_by_id(
        baseline_model.applied_to(df, slice_bytes=2).scores()
    ) == index_by_id(baseline_model.scores())


def test_model_depends_only_on_training_rows(spark, model, no_broadcasts):
    refitted = TextModel.fit(
        create_texts_df(spark, TRAINING_TEXTS[::-1] * 2, 5),
        learns=col("doc_id") < len(TRAINING_TEXTS),
    )
    assert refitted.mixer.weights == pytest.approx(model.mixer.weights, abs=2e-5)
    assert refitted.guess_rates.tolist() == model.guess_rates.tolist()


def test_next_byte_probabilities_sum_to_one(model):
    rng = np.random.default_rng(0)
    byte_values = np.arange(256, dtype=np.uint64)
    for count_limit in (1, 2, 50, 10**9):
        counters = [
            Counters.of(
                byte_values, rng.integers(0, count_limit, 256) * (byte_values % 3 > 0)
            )
            for _ in range(6)
        ]
        evidence = Predictors().evidence(
            np.stack([counter.states for counter in counters], 1), byte_values
        )
        assert (2.0 ** -model.mixer.code_lengths(evidence)).sum() == pytest.approx(
            1, abs=1e-4
        )


def test_trained_model_compresses_unseen_text_to_near_entropy(
    spark, model, plain_score
):
    text = generate_text(1000, 2000)
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    scores = index_by_id(
        model.applied_to(create_texts_df(spark, [text, shuffled])).scores()
    )
    entropy = 2000 * (math.log2(3) + 3 * math.log2(10))
    assert (
        0.97 * entropy
        < scores[0].bits
        < min(1.1 * entropy, plain_score(text, Mixer.untrained()))
    )
    assert scores[1].bits > 2 * scores[0].bits and model.mixer.refiner.any()


def test_model_adaptation_is_isolated_per_document(spark, model):
    phrase = "quartz jackdaws vex "
    texts = [
        phrase * 2,
        phrase * 1000,
        None,
        "",
        generate_text(2, 100_000),
        phrase.upper() * 2,
    ]
    scores = index_by_id(model.applied_to(create_texts_df(spark, texts, 1)).scores())
    assert scores[1].bits_per_byte < scores[0].bits_per_byte / 100
    assert (
        scores[0].bits == scores[5].bits
        and scores[2][1:] == scores[3][1:]
        and scores[2].n_bytes == 1
    )


def test_corpus_matches_unigram_reference_and_held_out_text_compresses(spark, tables):
    texts = dict(read_corpus(spark, tables).select("doc_id", "text").collect())
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 10 == 0}
    score_unigrams, train_tokens = unigram_scorer(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    scores = index_by_id(jobs.score_documents(spark, tables))
    assert scores.keys() == texts.keys()
    for doc_id, row in scores.items():
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            score_unigrams(texts[doc_id])
        )
        assert (row.held_out, row.train_tokens) == (
            doc_id in held_out_ids,
            train_tokens,
        ) and row.score < 0
    assert np.median([scores[doc_id].bits_per_byte for doc_id in held_out_ids]) < 2.5


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    documents_df = create_edge_case_documents(spark)
    scores = TextModel.fit(documents_df, learns=lit(False)).scores().collect()
    assert sorted((row.doc_id or 0, row.n_tokens, row.n_known) for row in scores) == [
        (doc_id, n_tokens, 0)
        for doc_id, n_tokens in zip(
            [0, 1, 1, 2, 3, 4, 5, 6], [71, 81, 81, 1, 1, 1, 60_001, 91]
        )
    ]
    assert [row.bits for row in scores if row.n_tokens == 1] == pytest.approx([8] * 3)
    documents_df.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.score_documents(spark, str(tmp_path)).count() == 0
