from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ebbcast.llm.fingerprints import (
    common_extension,
    compare_versions,
    fingerprint,
    fingerprint_similarity,
    spans_equal,
)
from ebbcast.llm.neighbours import with_next_text
from ebbcast.llm.prefix_hashes import BASES, PRIME, PowerCache, PrefixHashes
from ebbcast.sources.tables import create_small_dataframe
from tests.llm.samples import create_edge_case_documents, generate_text, strings

TEXTS = st.text("a\0\U0010ffff", max_size=12)
POSITIONS = st.integers(-1, 13)


@settings(deadline=None)
@given(st.lists(st.tuples(TEXTS, POSITIONS, TEXTS, POSITIONS), min_size=1, max_size=6))
def test_common_extension_matches_character_comparison(pairs):
    left_texts, left_starts, right_texts, right_starts = zip(*pairs)
    left = PrefixHashes(strings(left_texts), PowerCache())
    right = PrefixHashes(strings(right_texts), PowerCache())
    actual = left.common_extension(np.array(left_starts), right, np.array(right_starts))
    assert actual.tolist() == [
        len(commonprefix([a[i:], b[j:]])) if min(i, j) >= 0 else 0
        for a, i, b, j in pairs
    ]


def test_span_hash_matches_polynomial_hash_of_code_points():
    text = "\U0010ffff" * 9000 + generate_text(0, 50)
    high, low = (
        sum((ord(c) + 1) * pow(base, i, PRIME) for i, c in enumerate(text[7:])) % PRIME
        for base in BASES
    )
    actual = PrefixHashes(strings(["before", text]), PowerCache()).span(
        np.array([1]), 7, np.array([len(text) - 7])
    )
    assert actual.tolist() == [high << 31 | low]


def test_similarity_is_close_lower_bound_on_prefix_and_suffix_overlap(spark):
    text = generate_text(1, 40_000)
    pairs = [
        (text, text),
        (None, ""),
        (text, None),
        (text, "#" + generate_text(2, 100) + "#"),
        ("ab", "ba"),
        ("aaaa", "aaa"),
    ]
    pairs += [
        (text, text[:pos] + "#" + text[pos + 1 :]) for pos in (0, 5000, len(text) - 1)
    ] + [(text, text[:99_999])]
    df = create_small_dataframe(spark, pairs, "a string, b string")
    similarities = [
        row[0]
        for row in df.select(
            fingerprint_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]
    assert similarities[:6] == [1, 1, 0, 0, 0, 0.75]
    for similarity, (a, b) in zip(similarities[6:], pairs[6:]):
        exact_overlap = (
            len(commonprefix([a, b])) + len(commonprefix([a[::-1], b[::-1]]))
        ) / len(a)
        assert 0.8 * exact_overlap <= similarity <= exact_overlap < 1


def test_similarity_is_high_when_only_first_and_last_characters_differ(spark):
    pairs = [
        (f"a{generate_text(1, n_words)}b", f"c{generate_text(1, n_words)}d")
        for n_words in (100, 40_000)
    ]
    df = create_small_dataframe(spark, pairs, "a string, b string")
    assert all(
        0.85 < row[0] < 1
        for row in df.select(
            fingerprint_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    )


def test_compares_each_document_with_its_predecessor_by_id(spark):
    extra_df = create_small_dataframe(
        spark,
        [(6, "another text"), (2**60, "x"), (2**60 + 1, "xy")],
        "doc_id long, text string",
    )
    documents = (
        create_edge_case_documents(spark)
        .unionByName(extra_df, allowMissingColumns=True)
        .repartition(3)
    )
    texts = sorted(
        (row.doc_id, row.text or "")
        for row in documents.where("doc_id is not null").collect()
    )
    paired_df = with_next_text(documents)
    assert sorted(paired_df.collect()) == sorted(
        (*current, prev_text)
        for current, (_, prev_text) in zip(texts, texts[-1:] + texts)
    )
    comparisons = compare_versions(
        paired_df.withColumn("edited", col("text"))
    ).collect()
    assert all(
        row.near_edited == 1 and row.common_start == row.n_chars for row in comparisons
    )
    assert sorted(row.doc_id for row in comparisons if row.near_next == 1) == [1, 3]
    assert with_next_text(documents.limit(0)).count() == 0


def test_span_functions_on_columns(spark):
    rows = [
        ("x😀abcd", 2, "abcx", 0, 3),
        ("abcd", 0, "abcx", 0, 4),
        ("ab", 0, "ab", 0, 3),
        (None, None, "a", 0, 0),
    ]
    df = create_small_dataframe(spark, rows, "a string, i int, b string, j int, n int")
    span_args = "a", col("i"), "b", col("j")
    actual = df.select(
        spans_equal(*span_args, col("n")), common_extension(*span_args)
    ).collect()
    assert [tuple(row) for row in actual] == [
        (True, 3),
        (False, 3),
        (False, 2),
        (False, 0),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    documents = create_edge_case_documents(spark)
    actual = {
        (row[0] or "", row[1])
        for row in documents.select("text", fingerprint("text")).collect()
    }
    assert (
        len(actual) == len({fp for _, fp in actual}) == 6
        and max(len(fp) for _, fp in actual) < 800
    )
    assert documents.limit(0).select(fingerprint("text")).collect() == []
