import random
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbcast.limits import MAX_GROUP_ROWS
from ebbcast.llm.count_trie import NOTHING, PackedWords, find_one_edit_pairs
from ebbcast.llm.variants import VariantRules
from ebbcast.sources.tables import create_small_dataframe
from tests.llm.samples import (
    create_edge_case_documents,
    index_by_id,
    strings,
    create_texts_df,
)


def is_within_one_edit(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return len(longer) - len(shorter) == 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_variant_groups(counts, min_length=7):
    """Group spelling variants by brute-force comparison of all word pairs."""
    counts = {
        word: n for word, n in counts.items() if len(word) >= min_length and n >= 2
    }
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbours[word]
    }
    parents = {
        word: parent
        for word, parent in top_neighbour.items()
        if counts[parent] >= 10 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return {
        word: (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    }


def collect_variant_groups(spark, counts, min_length=7):
    words_df = create_small_dataframe(
        spark, counts.items(), "word string, n int"
    ).selectExpr("explode(array_repeat(word, n)) as word")
    return {
        word: tuple(row)
        for word, row in index_by_id(
            VariantRules(min_length).group(words_df), "word"
        ).items()
    }


# "a" and "n" map to the same letter group, as do "b" and "o".
@settings(deadline=None)
@given(
    st.sets(st.text("abnoé😀", min_size=1, max_size=5), min_size=1, max_size=60).map(
        sorted
    )
)
def test_finds_each_one_edit_pair_exactly_once(words):
    packed_words = PackedWords.of(strings(words))
    actual = []
    for edit_state, left_ids, right_ids in find_one_edit_pairs(
        packed_words, np.full(len(words), NOTHING), packed_words, 0
    ):
        pairs = [
            (words[left], words[right]) for left, right in zip(left_ids, right_ids)
        ]
        actual += (
            pairs
            if edit_state == NOTHING
            else [*pairs, *(pair[::-1] for pair in pairs)]
        )
    assert sorted(actual) == [
        (left, right)
        for left in words
        for right in words
        if is_within_one_edit(left, right)
    ]


def test_resolves_canonical_forms_with_ties_and_chains(spark):
    chain = {
        "separate": 20_000,
        "seperate": 2000,
        "seperete": 200,
        "sepperete": 20,
        "sepperet": 2,
    }
    ties = {
        "anagramé": 50,
        "anagramz": 50,
        "anagram": 5,
        "naagram": 2,
        "anagrams": 6,
        "anagra": 900,
        "anagramy": 1,
    }
    actual = collect_variant_groups(
        spark, {**chain, **ties, "x" * 3000: 30, "x" * 3001: 3, None: 5}
    )
    assert actual["sepperet"] == ("sepperet", "sepperete", "separate", 2, 1, 20)
    assert (
        actual["anagram"][1:] == ("anagramz", "anagramz", 5, 3, 50)
        and actual["anagrams"][1] is None
    )
    assert actual == reference_variant_groups(
        {**chain, **ties, "x" * 3000: 30, "x" * 3001: 3}
    )


@pytest.fixture(scope="module")
def dense_counts():
    """Return counts for synthetic words, a third of which are anagrams of each other."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcnop", k=rng.randint(4, 6))) for _ in range(240)]
    return {
        word: rng.choice([2, 3, 30, 400])
        for word in [*words, *map("".join, permutations("abcno"))]
    }


def test_splitting_oversized_trie_and_leaf_preserves_results(
    spark, configure, dense_counts
):
    configure({MAX_GROUP_ROWS: 40})
    assert collect_variant_groups(spark, dense_counts, 4) == reference_variant_groups(
        dense_counts, 4
    )


def test_groups_variants_with_broadcasts_disabled(spark, no_broadcasts):
    # "h" and "u" map to the first letter group, and "i" to the second.
    counts = {
        "h" * h + "u" * u + "i" * i + "x": 2 * 10**u
        for h in range(5)
        for u in range(4)
        for i in range(6)
    }
    assert collect_variant_groups(spark, counts, 1) == reference_variant_groups(
        counts, 1
    )


def test_extracts_words_as_maximal_letter_sequences(spark):
    df = create_texts_df(spark, ["ÉCLAIRS, Éclairs2go short abcdefgāhijklmn a×b÷cdef"])
    assert [row.word for row in VariantRules().words(df).collect()] == [
        *("Éclairs", "Éclairs", "abcdefg", "hijklmn", "a×b÷cdef")
    ]


def test_handles_edge_cases_and_empty_input(spark):
    rules = VariantRules()
    documents_df = create_edge_case_documents(spark).selectExpr(
        "*", "'extra' as word", "'extra' as n"
    )
    words = [
        word
        for (text,) in documents_df.select("text").collect()
        for word in (text or "").split()
        if len(word) > 6
    ]
    actual = index_by_id(rules.group(rules.words(documents_df)), "word")
    assert {word: row.n for word, row in actual.items()} == {
        word: n for word, n in zip(*np.unique(words, return_counts=True)) if n > 1
    }
    assert rules.group(rules.words(documents_df.limit(0))).count() == 0
