import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from ebbcast.llm import jobs
from ebbcast.llm.components import component_roots
from ebbcast.llm.corpus import read_corpus
from ebbcast.llm.jaccard_join import JaccardJoin, SimilarityConfig, drop_near_duplicates
from ebbcast.llm.shingles import LshBanding, jaccard_matrix, ngram_hashes
from ebbcast.sources.tables import create_small_dataframe
from tests.llm.samples import (
    create_edge_case_documents,
    generate_text,
    strings,
    create_texts_df,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_links(texts):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items() if shingles(text)}
    similarities = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
    }
    return {pair: jaccard for pair, jaccard in similarities.items() if jaccard >= 0.8}


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts):
    links = brute_force_links(texts)
    roots = connected_components(texts, links)
    return sorted(
        (doc_id, roots[doc_id], sum(doc_id in pair for pair in links))
        for doc_id in texts
    )


def make_near_duplicate_texts():
    """Return texts by ID: exact and near duplicates, a transitive chain, partial overlaps, and short and empty texts."""
    base = generate_text(0, 120).split()
    chain = generate_text(1, 400).split()
    passage = generate_text(2, 60)
    texts = [" ".join([*base[:pos], "x", *base[pos + 1 :]]) for pos in range(0, 120, 3)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{passage} {generate_text(seed, 15)}" for seed in range(10, 40)]
    texts += [texts[0]] * 30 + [
        texts[50].upper(),
        "two words",
        "Two\n words",
        "two",
        None,
        None,
        "",
        " ",
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts, -5))


def test_clusters_and_pairs_match_brute_force_across_many_tiles(spark):
    texts = make_near_duplicate_texts()
    joined = JaccardJoin.of(
        create_texts_df(spark, texts), SimilarityConfig(block_texts=7)
    )
    assert sorted(map(tuple, joined.classes().collect())) == brute_force_clusters(texts)
    distinct_texts = {
        row.text_id: texts[row.text_id] for row in joined.membership.collect()
    }
    expected = [
        (*pair, jaccard) for pair, jaccard in brute_force_links(distinct_texts).items()
    ]
    assert sorted(map(tuple, joined.pairs().collect())) == expected


def test_dense_cluster_is_linked_without_pairwise_comparisons(spark):
    page = generate_text(0, 200)
    joined = JaccardJoin.of(
        create_texts_df(spark, [f"{page} {suffix}" for suffix in range(600)]),
        SimilarityConfig(block_texts=50),
    )
    assert sorted(map(tuple, joined.classes().collect())) == [
        (doc_id, 0, 599) for doc_id in range(600)
    ]
    assert (
        joined.tiles().count() == 0
        and joined.tiles(within_cores=True).count() == 600 * 12
    )


def test_core_non_core_and_duplicate_texts_match_brute_force_without_broadcasts(
    spark, no_broadcasts
):
    rng = random.Random(0)
    words = generate_text(0, 250).split()
    edit_positions = [rng.sample(range(250), i % 6) for i in range(90)]
    edited = [
        " ".join("x" if pos in positions else word for pos, word in enumerate(words))
        for positions in edit_positions
    ]
    texts = dict(enumerate([*edited, *edited[:10]]))
    documents = create_texts_df(spark, texts)
    joined = JaccardJoin.of(
        documents.union(documents.where("doc_id < 3")), SimilarityConfig(block_texts=10)
    )
    assert sorted(map(tuple, joined.classes().collect())) == brute_force_clusters(texts)
    assert 0 < joined.tiles().count() < joined.tiles(within_cores=True).count()


def test_sample_corpus_clusters_match_brute_force_without_broadcasts(
    spark, tables, no_broadcasts
):
    texts = dict(read_corpus(spark, tables).select("doc_id", "text").collect())
    assert sorted(
        map(tuple, jobs.link_similar_documents(spark, tables).collect())
    ) == brute_force_clusters(texts)


def test_lsh_bands_collide_at_expected_rate():
    banding = LshBanding.for_recall(0.8, 0.9999, 192)
    assert banding == LshBanding(31, 6)
    texts = [generate_text(seed, 104) for seed in range(500)]
    prefixes = [" ".join(text.split()[:84]) for text in texts]
    collisions = banding.keys(*ngram_hashes(strings(texts), 5)) == banding.keys(
        *ngram_hashes(strings(prefixes), 5)
    )
    assert collisions.any(1).all() and collisions.mean() == pytest.approx(
        0.8**6, abs=0.015
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.for_recall(0.1, 0.9999, 8)


def test_jaccard_matrix_is_exact_for_dense_and_sparse_overlaps():
    texts = [text for text in make_near_duplicate_texts().values() if shingles(text)]
    actual = jaccard_matrix(strings(texts), 5, slice(0, 60), slice(60, len(texts)))
    sets = [shingles(text) for text in texts]
    assert actual.tolist() == [
        [len(a & b) / len(a | b) for b in sets[60:]] for a in sets[:60]
    ]


def test_connected_components_of_long_shuffled_paths(spark):
    nodes = random.Random(1).sample(range(1000), 60)
    edges = [pair for i, pair in enumerate(zip(nodes, nodes[1:])) if i != 40]
    roots_df = component_roots(
        create_small_dataframe(spark, edges, "node long, other long")
    )
    expected_roots = connected_components(nodes, edges)
    assert dict(roots_df.collect()) == {
        node: root for node, root in expected_roots.items() if node != root
    }


def test_handles_edge_cases_and_empty_input(spark):
    documents = create_edge_case_documents(spark)
    duplicate_df = documents.where("doc_id = 5").withColumn(
        "doc_id", documents.doc_id + 100
    )
    null_text_df = duplicate_df.withColumn("text", lit(None).cast("string"))
    deduplicated_df = drop_near_duplicates(
        documents.unionByName(duplicate_df).unionByName(null_text_df)
    )
    assert deduplicated_df.columns == documents.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        1,
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert drop_near_duplicates(documents.limit(0)).count() == 0
