import random
from collections import Counter
from fractions import Fraction
from itertools import islice

import pytest
import xxhash

from ebbcast.llm import jobs
from ebbcast.llm.mixing import (
    MixPlan,
    MixConfig,
    apportion,
    named_weights,
    round_robin_weights,
)
from ebbcast.sources.tables import create_small_dataframe
from tests.llm.samples import create_edge_case_documents, index_by_id

# Documents per source. Null sorts last, and the second source with weight 5 is too small to fill its quota.
COUNTS = {"B": 60, "a": 25, "b": 40, "é": 2, None: 20}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = Counter(COUNTS).elements()
    rows = [
        (
            doc_id,
            "\t".join(f"{doc_id}.{pos}" for pos in range(rng.randint(0, 90))),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]
    return create_small_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )


def test_quotas_match_sequential_block_allocation(spark):
    targets = {
        "a": 5300,
        "b": 2400,
        "c": 2400,
        "d": 800,
        "e": 7,
        **{f"f{n}": 60 for n in range(9)},
    }
    allocated, expected = Counter(), Counter()
    for block in range(333):
        next_source = max(
            targets,
            key=lambda source: Fraction(targets[source], 2 * allocated[source] + 1),
        )
        allocated[next_source] += 1
        expected[block // 25, next_source] += 1
    targets_df = create_small_dataframe(
        spark, [*targets.items(), ("idle", 0)], "source string, target double"
    )
    assert {
        (row.shard, row.source): row.blocks
        for row in apportion(targets_df, 333, 25).collect()
    } == expected


def test_mix_meets_capped_targets_and_upsamples_words_evenly(corpus):
    config = MixConfig(block_words=8, shard_blocks=50)
    mix = MixPlan.plan(corpus, round_robin_weights([5, 2, 1]), config)
    report = mix.report().collect()
    pieces = mix.apply(corpus).collect()
    sizes = {row.source: row.source_size for row in report}
    words_per_weight = (sum(sizes.values()) - 3 * sizes["é"]) / 10
    targets = {
        "B": 5 * words_per_weight,
        "a": 2 * words_per_weight,
        "b": words_per_weight,
        "é": 3 * sizes["é"],
        None: 2 * words_per_weight,
    }
    assert {row.source: row.target for row in report} == pytest.approx(targets)

    word_counts = Counter(word for piece in pieces for word in piece.text.split())
    assert all(
        row.taken == sum(word_counts[f"{row.doc_id}.{pos}"] for pos in range(row.size))
        for row in report
    )
    for source, target in targets.items():
        counts = [
            word_counts[f"{row.doc_id}.{pos}"]
            for row in report
            if row.source == source
            for pos in range(row.size)
        ]
        assert (
            abs(sum(counts) - target) <= 8
            and max(counts) - min(counts) <= 1
            and max(counts) <= 3
        )
    for quota in mix.quotas.where("source is distinct from 'é'").collect():
        assert (
            sum(row.taken for row in pieces if (row.shard, row.source) == quota[:2])
            == 8 * quota.blocks
        )

    repartitioned_mix = MixPlan.plan(
        corpus.repartition(7), round_robin_weights([5, 2, 1]), config
    )
    assert index_by_id(repartitioned_mix.report()) == index_by_id(mix.report())


def test_mix_matches_word_level_cyclic_sampling(corpus):
    def seeded_hash(content):
        content_hash = (
            xxhash.xxh64(content, 42).intdigest() if content is not None else 42
        )
        return int.from_bytes(
            xxhash.xxh64(config.seed.to_bytes(4, "little"), content_hash).digest(),
            signed=True,
        )

    config = MixConfig(block_words=8, shard_blocks=50, seed=7)
    words_by_source = {}
    expected = Counter()
    for doc_id, text, source in sorted(
        corpus.collect(), key=lambda row: seeded_hash(row.doc_id.to_bytes(8, "little"))
    ):
        words_by_source.setdefault(source, []).extend(text.split())
    for source, words in words_by_source.items():
        start = 8 * (seeded_hash(source and source.encode()) % -(-len(words) // 8))
        words_by_source[source] = iter(
            (words[start:] + words[:start]) * config.max_epochs
        )
    mix = MixPlan.plan(corpus, round_robin_weights([5, 2, 1]), config)
    for quota in mix.quotas.orderBy("shard").collect():
        expected.update(
            (quota.shard, word)
            for word in islice(words_by_source[quota.source], 8 * quota.blocks)
        )
    assert (
        Counter(
            (row.shard, word)
            for row in mix.apply(corpus).collect()
            for word in row.text.split()
        )
        == expected
    )


def test_unweighted_sources_are_excluded_and_sample_depends_on_seed(corpus):
    configs = [MixConfig(share=0.1, seed=seed) for seed in (1, 2)]
    mixes = [
        MixPlan.plan(corpus, named_weights({"B": 1}), config).pieces.collect()
        for config in configs
    ]
    assert {piece.source for pieces in mixes for piece in pieces} == {"B"}
    assert {piece.doc_id for piece in mixes[0]} != {piece.doc_id for piece in mixes[1]}


def test_sample_corpus_sources_are_within_one_block_of_targets(spark, tables):
    report = jobs.mix_sources(spark, tables).toPandas()
    source_totals = report.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "max")
    )
    assert (
        source_totals.taken - source_totals.target
    ).abs().max() <= MixConfig().block_words
    assert (
        source_totals.target.sum() == pytest.approx(report["size"].sum())
        and (report.taken <= 3 * report["size"]).all()
    )


def test_handles_edge_cases_and_empty_input(spark):
    documents = create_edge_case_documents(spark)
    mix = MixPlan.plan(documents, round_robin_weights([5, 2, 1]))
    sampled_counts = {
        doc_id: row.taken for doc_id, row in index_by_id(mix.report()).items()
    }
    assert sampled_counts == pytest.approx(
        {1: 240, 2: 0, 3: 0, 4: 0, 5: 59_660, 6: 270}, abs=16
    )
    assert sum(len(row.text.split()) for row in mix.apply(documents).collect()) == sum(
        sampled_counts.values()
    )
    assert (
        MixPlan.plan(documents.limit(0), round_robin_weights([1])).report().count() == 0
    )
