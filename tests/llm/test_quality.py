import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbcast.llm import jobs
from ebbcast.llm.corpus import read_corpus
from ebbcast.llm.quality import QualityRules
from ebbcast.llm.repetition import HASH_BASE, find_repeated_ngrams, repetition_metrics
from tests.llm.samples import (
    create_edge_case_documents,
    index_by_id,
    generate_text,
    create_texts_df,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_repeated_ngrams(words, n):
    starts = defaultdict(list)
    for start in range(len(words) - n + 1):
        starts[tuple(words[start : start + n])].append(start)
    return [group for group in starts.values() if len(group) > 1]


def plain_measures(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]

    def compute_coverage(starts, n):
        positions = {start + offset for start in starts for offset in range(n)}
        return len(positions), sum(len(words[pos]) for pos in positions)

    def compute_ngram_metrics(n):
        groups = reference_repeated_ngrams(words, n)
        _, top_chars = max(
            ((len(group), compute_coverage(group, n)[1]) for group in groups),
            default=(0, 0),
        )
        return (
            n,
            *compute_coverage([start for group in groups for start in group], n),
            top_chars,
        )

    return (
        *(
            len(words),
            len("".join(words)),
            len(re.findall("[#*$%&|<>]", text or "")),
            len(lines),
            len(duplicate_lines),
        ),
        len("".join(WORD.findall(" ".join(duplicate_lines)))),
        [compute_ngram_metrics(n) for n in range(1, 11)],
    )


@pytest.mark.parametrize("hash_base", [HASH_BASE, 0, 1])
@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=30), max_size=4))
def test_repeated_ngrams_are_exact_despite_hash_collisions(hash_base, docs):
    doc_ids = np.repeat(np.arange(len(docs)), [len(doc) for doc in docs])
    word_ids = doc_ids << 32 | np.array(
        [word for doc in docs for word in doc], np.int64
    )
    offsets = np.cumsum([0, *map(len, docs)])
    for repeats in find_repeated_ngrams(word_ids, doc_ids, 8, hash_base):
        actual = [
            group.tolist()
            for group in np.split(repeats.starts, np.flatnonzero(repeats.firsts))[1:]
        ]
        expected = [
            [offset + start for start in group]
            for offset, doc in zip(offsets, docs)
            for group in reference_repeated_ngrams(doc, repeats.n)
        ]
        assert sorted(actual) == sorted(expected)


def test_repetition_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "A ",
        "é😀 ",
        "#<\t",
        "\n",
        "\r\n",
        "\x0b",
        "b c ",
        "a a a a\n",
        "\x00 ",
        "x y z\n",
    ]
    texts = [
        None,
        "",
        "\n\n",
        "a",
        "a " * 9,
        "a\na",
        "a\na ",
        *[generate_text(1, 40_000) + "\n" + generate_text(1, 50)] * 3,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(200)]
    actual = index_by_id(
        create_texts_df(spark, texts, 1).select(
            "doc_id", repetition_metrics("text").alias("measures")
        )
    )
    assert [tuple(actual[doc_id].measures) for doc_id in range(len(texts))] == list(
        map(plain_measures, texts)
    )


def test_each_quality_rule_flags_expected_documents(spark):
    def make_unique_words(start, count):
        return " ".join(f"w{i:03}" for i in range(start, start + count))

    cases = {
        make_unique_words(0, 20): [],
        make_unique_words(0, 19): ["too_short"],
        make_unique_words(0, 40)
        .replace("w00", "w#")
        .replace("w01", "w|1"): ["symbols"],
        make_unique_words(0, 200) + "\nok\nok\nok": ["dup_lines"],
        " ".join(f"to be {make_unique_words(i, 1)}" for i in range(20)): [
            "top_2gram_chars"
        ],
        f"{make_unique_words(0, 10)} {make_unique_words(100, 180)} {make_unique_words(0, 10)}": [],
        f"{make_unique_words(0, 10)} {make_unique_words(100, 179)} {make_unique_words(0, 10)}": [
            "dup_10gram_chars"
        ],
    }
    df = create_texts_df(spark, list(cases))
    assert (
        dict(QualityRules().judge(df).select("text", "quality.failed_rules").collect())
        == cases
    )
    assert {row.text for row in QualityRules().keep(df).collect()} == {
        text for text in cases if not cases[text]
    }

    lenient_rules = QualityRules(max_top_ngram_chars={}, max_dup_ngram_chars={})
    at_limit, over_limit = (
        f"{make_unique_words(0, 15)} {make_unique_words(100, count)} {make_unique_words(0, 15)}"
        for count in (70, 69)
    )
    assert [
        row.text
        for row in lenient_rules.keep(
            create_texts_df(spark, [at_limit, over_limit])
        ).collect()
    ] == [at_limit]


def test_keeps_documents_labelled_high_quality(spark, tables):
    labelled_df = jobs.judge_quality(spark, tables).join(
        read_corpus(spark, tables, "labels"), "doc_id"
    )
    eligible_df = labelled_df.where("n_words >= 20").selectExpr("quality", "int(kept)")
    keep_rates = dict(eligible_df.groupBy("quality").avg("kept").collect())
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.5


def test_handles_edge_cases_and_empty_input(spark):
    documents_df = create_edge_case_documents(spark).selectExpr(
        "*", "'extra' as quality"
    )
    filtered_df = QualityRules().keep(documents_df)
    assert (
        filtered_df.columns == documents_df.columns
        and filtered_df.exceptAll(documents_df).isEmpty()
    )
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [0, 1, 1, 5, 6]
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    blank_failures = (
        QualityRules()
        .judge(documents_df.where("doc_id in (2, 3, 4)"))
        .select("quality.failed_rules")
        .collect()
    )
    assert blank_failures == [(["too_short"],)] * 3
    assert QualityRules().keep(documents_df.limit(0)).count() == 0
