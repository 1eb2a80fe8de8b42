import hashlib
import random
import re
from itertools import combinations

import pytest

from ebbcast.llm import jobs
from ebbcast.llm.corpus import read_corpus
from ebbcast.llm.decontamination import measure_contamination, drop_contaminated
from ebbcast.llm.positional_index import PositionalIndex
from ebbcast.sources.tables import create_small_dataframe
from tests.llm.samples import (
    create_edge_case_documents,
    index_by_id,
    generate_text,
    create_texts_df,
)

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(texts, items, window=10):
    items_by_ngram = {}
    for item_id, words in (
        (str(item_id), split_words(text))
        for item_id, text in items
        if split_words(text)
    ):
        for start in range(max(len(words) - window + 1, 1)):
            items_by_ngram.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    ngram_sizes = {len(ngram) for ngram in items_by_ngram}
    for doc_id, words in (
        (doc_id, split_words(text)) for doc_id, text in texts.items()
    ):
        spans = [
            range(start, start + size)
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
        ]
        matches = {
            span: items_by_ngram[ngram]
            for span in spans
            if (ngram := tuple(words[span.start : span.stop])) in items_by_ngram
        }
        yield doc_id, len(words), len(set().union(*matches)), sorted(
            set().union(*matches.values())
        )


def generate_random_text(rng, max_words):
    return " ".join(
        rng.choices(
            ["a", "B,", "ç", "d-1", "É"], [6, 3, 2, 1, 1], k=rng.randint(0, max_words)
        )
    )


def test_hits_match_brute_force_across_segments_and_query_blocks(spark, tmp_path):
    rng = random.Random(0)
    texts = dict(
        enumerate(
            [
                None,
                "",
                "?!",
                "a " * 300,
                *(generate_random_text(rng, 60) for _ in range(80)),
            ]
        )
    )
    items = [
        *enumerate(
            [
                None,
                "...",
                "a a a a a a a",
                "never seen",
                *(generate_random_text(rng, 12) for _ in range(20)),
            ]
        )
    ] * 2
    PositionalIndex.build(
        create_texts_df(spark, texts), f"{tmp_path}/index", segment_bytes=700
    )
    index = PositionalIndex.load(spark, f"{tmp_path}/index")
    items_df = create_small_dataframe(spark, items, ITEMS_SCHEMA)
    assert sorted(
        map(tuple, measure_contamination(index, items_df, window=6).collect())
    ) == list(brute_force_contamination(texts, items, 6))
    assert sorted(index.search(items_df, 6, block_bytes=150).collect()) == sorted(
        index.search(items_df, 6).collect()
    )


@pytest.mark.parametrize("slop", [1, 3])
def test_proximity_search_matches_ordered_words_within_slop(spark, slop):
    rng = random.Random(slop)
    texts = dict(enumerate(" ".join(rng.choices("abcdef", k=12)) for _ in range(60)))
    items = list(
        enumerate(
            " ".join(rng.choices("abcdef", k=rng.randint(2, 4))) for _ in range(25)
        )
    )

    def matches_within_slop(phrase, words):
        candidates = combinations(range(len(words)), len(phrase))
        return any(
            positions[-1] - positions[0] < len(phrase) + slop
            and [words[i] for i in positions] == phrase
            for positions in candidates
        )

    hits = (
        PositionalIndex.build(create_texts_df(spark, texts))
        .search(create_small_dataframe(spark, items, ITEMS_SCHEMA), 4, slop)
        .collect()
    )
    expected = {
        (doc_id, str(item_id))
        for doc_id in texts
        for item_id, text in items
        if matches_within_slop(text.split(), texts[doc_id].split())
    }
    assert {(row.doc_id, row.item_id) for row in hits} == expected
    assert {row.exact for row in hits} == {True, False}
    assert all(
        items[int(row.item_id)][1] in texts[row.doc_id] for row in hits if row.exact
    )


def test_sample_corpus_contamination_matches_brute_force(spark, tables):
    texts = dict(read_corpus(spark, tables).select("doc_id", "text").collect())
    actual = index_by_id(jobs.find_benchmark_passages(spark, tables))
    assert len(actual) == len(texts) and any(
        row.contaminated for row in actual.values()
    )
    for doc_id, n_words, n_hit, item_ids in brute_force_contamination(
        texts, read_corpus(spark, tables, "benchmark").collect()
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert tuple(actual[doc_id]) == (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0,
        )


def test_handles_edge_cases_and_empty_input(spark):
    documents_df = create_edge_case_documents(spark)
    items_df = create_small_dataframe(
        spark, [(None, " ".join(generate_text(5, 60_000).split()[-10:]))], ITEMS_SCHEMA
    )
    clean_df = drop_contaminated(documents_df, items_df)
    assert clean_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 1, 2, 3, 4, 6]
    assert drop_contaminated(documents_df, items_df.limit(0)).count() == 7
    assert drop_contaminated(documents_df.limit(0), items_df).count() == 0
    assert drop_contaminated(documents_df.where("doc_id = 2"), items_df).count() == 1
