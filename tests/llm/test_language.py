import re
import zlib
from functools import cache, reduce
from itertools import pairwise, product

import numpy as np
import pytest

from ebbcast.llm import jobs
from ebbcast.llm.corpus import read_corpus
from ebbcast.llm.crf import forward_backward
from ebbcast.llm.language import (
    LanguageTrainingConfig,
    fit_languages,
    filter_by_language_score,
)
from ebbcast.sources.tables import create_small_dataframe
from tests.llm.samples import (
    create_edge_case_documents,
    index_by_id,
    generate_text,
    create_texts_df,
)

# Synthetic languages that all share the word "oo".
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne"),
    "bb": ("schü", "pf", "ung", "ßt"),
    "cc": ("да", "не", "ко", "ры"),
}


def generate_language_text(lang, seed, n_words):
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (
            f"{generate_language_text(lang, n, 20)} oo {generate_language_text(lang, -n, 20)}",
            lang,
        )
        for lang in SYLLABLES
        for n in range(30)
    ]
    return create_small_dataframe(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_languages(labelled, LanguageTrainingConfig(updates=60))


@pytest.mark.parametrize("block_words", [1, 2, 3, 512])
def test_forward_backward_matches_brute_force_enumeration(monkeypatch, block_words):
    monkeypatch.setattr("ebbcast.llm.crf.BLOCK_WORDS", block_words)
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 4, 1, 3])
    transitions = rng.normal(size=(3, 3))
    scores = rng.normal(size=(lengths.sum(), 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, length in zip(np.cumsum(lengths) - lengths, lengths):
        positions, paths = np.arange(start, start + length), [
            list(path) for path in product(range(3), repeat=length)
        ]
        weights = np.exp(
            [
                scores[positions, path].sum()
                + sum(transitions[edge] for edge in pairwise(path))
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            for edge in pairwise(path):
                transition_counts[edge] += probability
    lattice = forward_backward(scores, transitions, lengths)
    np.testing.assert_allclose(lattice.marginals(), marginals)
    np.testing.assert_allclose(lattice.expected_moves(), transition_counts)


@pytest.mark.parametrize("sharpness", [0.001, 1, 2000])
def test_blockwise_marginals_match_sequential_across_score_scales(
    monkeypatch, sharpness
):
    lengths = np.array([5000, 0, 512, 513, 1])
    transitions = 12 * np.eye(4)
    scores = sharpness * np.random.default_rng(0).normal(size=(lengths.sum(), 4))
    blockwise = forward_backward(scores, transitions, lengths).marginals()
    monkeypatch.setattr("ebbcast.llm.crf.MAX_BLOCK_LABELS", 0)
    sequential = forward_backward(scores, transitions, lengths).marginals()
    np.testing.assert_allclose(blockwise, sequential, atol=1e-12, equal_nan=False)


def test_detects_language_switches_and_labels_shared_word_from_context(spark, model):
    sizes = {"bb": 5, "cc": 12, "aa": 4}
    segments = [
        f"{generate_language_text(lang, 100, size)} oo {generate_language_text(lang, 101, size)} — "
        for lang, size in sizes.items()
    ]
    (prediction,) = (
        create_texts_df(spark, ["".join(segments)])
        .select(model.identify("text"))
        .first()
    )
    starts = [0, len(segments[0]), len(segments[0] + segments[1])]
    assert [tuple(span) for span in prediction.spans] == list(
        zip(["bb", "cc", "aa"], starts, [11, 25, 9])
    )
    assert prediction.lang == "cc" and prediction.score == pytest.approx(
        25 / 45, abs=0.02
    )
    assert (np.diag(model.transitions) > 0).all()


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [
        None,
        "",
        "12 + 7 €",
        "́",
        generate_language_text("cc", 1, 3).upper(),
        generate_language_text("aa", 1, 100)
        + " "
        + generate_language_text("bb", 1, 50_000),
    ]
    results = index_by_id(
        create_texts_df(spark, texts, 6).select(
            "doc_id", model.identify("text").alias("verdict")
        )
    )
    assert [results[doc_id].verdict.lang for doc_id in range(6)] == ["und"] * 4 + [
        "cc",
        "bb",
    ]
    assert all(
        results[doc_id].verdict.score == 0 and not results[doc_id].verdict.spans
        for doc_id in range(4)
    )


def test_chunked_batch_preserves_document_boundaries(spark, model, monkeypatch):
    monkeypatch.setattr("ebbcast.llm.language.CHUNK_BYTES", 1000)
    langs = [*SYLLABLES] * 20
    texts_df = create_texts_df(
        spark,
        [generate_language_text(lang, i, 10 + i) for i, lang in enumerate(langs)],
        1,
    )
    assert dict(
        texts_df.select("doc_id", model.identify("text")["lang"]).collect()
    ) == dict(enumerate(langs))


def test_filter_keeps_bilingual_text_and_drops_trilingual_text(spark, model):
    segments = [generate_language_text(lang, 7, 40) for lang in SYLLABLES]
    filtered_df = filter_by_language_score(
        create_texts_df(spark, [" ".join(segments[:2]), " ".join(segments)]), model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [0]


def test_model_is_invariant_to_partitioning_and_duplicates(labelled, model):
    retrained = fit_languages(
        labelled.unionAll(labelled).repartition(5), LanguageTrainingConfig(updates=60)
    )
    np.testing.assert_array_equal(retrained.weights, model.weights)


def test_excerpt_limit_is_shared_across_many_languages(spark):
    # Synthetic languages with disjoint four-letter alphabets.
    alphabets = {
        f"l{i}": [chr(0x4E00 + 4 * i + offset) for offset in range(4)]
        for i in range(100)
    }
    rows = [
        (generate_text(seed, 30, letters), lang, seed)
        for lang, letters in alphabets.items()
        for seed in range(6)
    ]
    df = create_small_dataframe(spark, rows, "text string, lang string, seed int")
    model = fit_languages(
        df.where("seed > 0"), LanguageTrainingConfig(total_excerpts=300, updates=20)
    )
    assert len(model.languages) == 100 and model.weights.nbytes < 64 << 20
    assert df.where(model.identify("text")["lang"] != df.lang).isEmpty()
    with pytest.raises(ValueError, match="total_excerpts"):
        fit_languages(df, LanguageTrainingConfig(total_excerpts=99))


def test_unknown_script_scores_zero_and_tie_resolves_to_first_language(spark, model):
    greek_df = create_texts_df(spark, [generate_text(0, 30, ("κα", "λο", "μι"))])
    assert greek_df.select(model.identify("text")).first()[0][:2] == ("aa", 0)
    assert filter_by_language_score(greek_df, model).isEmpty()


def test_handles_edge_cases_and_empty_input(spark, model):
    documents = create_edge_case_documents(spark)
    filtered_df = filter_by_language_score(documents, model)
    assert filtered_df.columns == documents.columns
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [0, 1, 1, 5, 6]
    assert filter_by_language_score(documents.limit(0), model).count() == 0
    with pytest.warns(UserWarning, match="No language was learned"):
        assert (
            filter_by_language_score(
                documents, fit_languages(documents.limit(0))
            ).count()
            == filtered_df.count()
        )


def test_identifies_language_of_held_out_documents(spark, tables):
    held_out_df = jobs.identify_languages(spark, tables).where("held_out")
    results = held_out_df.join(read_corpus(spark, tables), "doc_id").collect()
    assert len(results) > 30 and all(0 <= row.score <= 1 for row in results)
    assert np.mean([row.lang_pred == row.lang for row in results]) > 0.95


def reference_language_identifier(model):
    """Return a function that computes a text's language and score from the model weights, word by word in log space."""

    def mix64(value):
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value %= 2**64
            value = (value ^ value >> shift) * factor
        return value

    def hash_ngram(ngram):
        return reduce(lambda acc, char: mix64(acc + ord(char)), ngram, 0)

    @cache
    def compute_potentials(word):
        padded = f" {word} "
        affix_sizes = range(1, min(len(word), 4) + 1)
        feature_hashes = [
            hash_ngram(padded[i : i + size])
            for size in (1, 2, 3)
            for i in range(len(padded) - size + 1)
        ]
        feature_hashes += [
            mix64(hash_ngram(affix) + salt)
            for size in affix_sizes
            for salt, affix in ((1, word[:size]), (2, word[-size:]))
        ]
        word_hash = np.uint64(
            sum(mix64(ord(char) | i << 32) for i, char in enumerate(padded)) % 2**64
        )
        lexicon_features = [
            2**17 + i
            for i, lexicon in enumerate(model.lexicons)
            if word_hash in lexicon
        ]
        return model.weights[
            :,
            [feature_hash >> 47 for feature_hash in feature_hashes] + lexicon_features,
        ].sum(1, float)

    def iter_messages(words, transitions):
        message = np.zeros(len(transitions))
        for word in words:
            yield message
            message = np.logaddexp.reduce(
                (message + compute_potentials(word))[:, None] + transitions
            )

    def identify(text):
        words = re.findall(r"[^\W\d_]+", text.lower())
        known_letters = set(map(chr, model.letters.tolist()))
        backward_messages = list(iter_messages(words[::-1], model.transitions.T))
        expected_counts = 0
        for word, forward_message in zip(
            words, iter_messages(words, model.transitions)
        ):
            joint = forward_message + compute_potentials(word) + backward_messages.pop()
            expected_counts += (
                np.exp(joint - np.logaddexp.reduce(joint))
                * sum(map(known_letters.__contains__, word))
                / len(word)
            )
        return model.languages[expected_counts.argmax()], expected_counts.max() / len(
            words
        )

    return identify


def test_job_matches_reference_implementation(spark, tables):
    documents = read_corpus(spark, tables)
    texts = dict(documents.select("doc_id", "text").collect())
    train_ids = [doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 4 != 2]
    identify = reference_language_identifier(
        fit_languages(documents.where(documents.doc_id.isin(train_ids)))
    )
    results = index_by_id(jobs.identify_languages(spark, tables))
    assert results.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert results[doc_id][1:4] == pytest.approx(
            (doc_id not in train_ids, *identify(text))
        )
