import hashlib
from collections import Counter
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql.functions import col, reverse, when

from ebbcast.limits import MAX_BROADCAST_BYTES
from ebbcast.llm.__main__ import main
from ebbcast.llm.corpus import read_corpus
from ebbcast.llm.manifest import FIELDS, Manifest, proof_siblings
from ebbcast.sources.saved_table import Output
from ebbcast.sources.tables import create_small_dataframe
from tests.llm.samples import create_edge_case_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"

# Row counts per source cover an exactly full Merkle tree, one leaf over capacity, and a single leaf.
SOURCE_SIZES = {None: 4, "": 1, "Z": 3, "a": 9, "é": 10, "￿": 2, "😀": 28}
ROWS = [
    (7 * i - 20, source, None if i % 3 else "-", i, None if i == 1 else f"Text é {i}")
    for source, size in SOURCE_SIZES.items()
    for i in range(size)
]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, fan_out):
    """Return the Merkle root and each leaf's proof, as (left siblings, right siblings) per level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, (group_index, offset) in zip(
            proofs, (divmod(pos, fan_out) for pos in positions)
        ):
            proof.append(
                (groups[group_index][:offset], groups[group_index][offset + 1 :])
            )
        nodes, positions = [digest(*group) for group in groups], [
            pos // fan_out for pos in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, fan_out=16):
    """Return the manifest root and a (row, leaf, subroot, proof) entry for each row."""

    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            plain_leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    trees = [
        reference_merkle_tree([plain_leaf(row) for row in source_rows], fan_out)
        for source_rows in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return root, [
        (row, plain_leaf(row), subroot, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def assert_matches_reference_manifest(documents, fan_out, manifest=None):
    manifest = manifest or Manifest.build(documents, fan_out=fan_out)
    root, expected = reference_manifest(documents.select(*FIELDS).collect(), fan_out)
    results = manifest.verify(documents).collect()
    assert manifest.root == root and {
        (row.status, row.folded_root) for row in results
    } == {("intact", root)}
    assert sorted((row.leaf, row.subroot, row.proof) for row in results) == sorted(
        entry[1:] for entry in expected
    )


@pytest.fixture(scope="module")
def manifest(spark):
    return Manifest.build(create_small_dataframe(spark, ROWS, SCHEMA), fan_out=8)


@pytest.mark.parametrize("rows, fan_out", [(ROWS, 3), (ROWS[:1], 16), (ROWS[-17:], 16)])
def test_roots_and_proofs_match_reference_merkle_tree(spark, rows, fan_out):
    assert_matches_reference_manifest(
        create_small_dataframe(spark, rows[::-1], SCHEMA).repartition(3), fan_out
    )


def test_heavily_duplicated_row_matches_reference_without_broadcasts(
    spark, no_broadcasts
):
    assert_matches_reference_manifest(
        create_small_dataframe(
            spark, [*ROWS[:6], *[ROWS[0]] * 400], SCHEMA
        ).repartition(3),
        16,
    )


def test_verify_detects_altered_unlisted_and_missing_rows(spark, manifest):
    doc_id, source, lang, n_chars, text = ROWS[0]
    altered = [
        (doc_id, source, None, n_chars, text),
        (*ROWS[1][:4], ""),
        (*ROWS[2][:4], ROWS[2][4].lower()),
    ]
    unlisted = [
        ROWS[5],
        (10**6, source, lang, n_chars, text),
        (doc_id, "new", lang, n_chars, text),
    ]
    results = manifest.verify(
        create_small_dataframe(spark, [*altered, *unlisted, *ROWS[4:]], SCHEMA)
    ).collect()
    status_counts = Counter(row.status for row in results)
    assert status_counts == {
        "intact": len(ROWS) - 4,
        "altered": 3,
        "unlisted": 3,
        "missing": 1,
    }
    assert {row.doc_id for row in results if row.status == "altered"} == {
        row[0] for row in altered
    }
    assert all((row.proof is None) == (row.status == "unlisted") for row in results)


def test_altering_one_row_leaves_others_with_same_id_intact(spark, any_group_size):
    rows = sorted(
        [(None, "a", "en", 1, f"text {i % 15}") for i in range(30)], key=plain_leaf
    )
    manifest = Manifest.build(create_small_dataframe(spark, rows, SCHEMA))
    results = manifest.verify(
        create_small_dataframe(
            spark, [(None, "a", "en", 1, "edited"), *rows[3:]], SCHEMA
        )
    ).collect()
    assert Counter(row.status for row in results) == {
        "intact": 27,
        "altered": 1,
        "missing": 2,
    }
    assert sorted(row.leaf for row in results if row.status != "intact") == [
        plain_leaf(row) for row in rows[:3]
    ]


def test_corrupt_manifest_marks_affected_documents_unproven(spark, manifest):
    subroots = dict(manifest.sources.select("source", "subroot").collect())
    corrupt_children = when(
        col("digest") == subroots["Z"], reverse("children")
    ).otherwise(col("children"))
    records = manifest.records.where(col("digest") != subroots["a"]).withColumn(
        "children", corrupt_children
    )
    results = (
        replace(manifest, records=records)
        .verify(create_small_dataframe(spark, ROWS, SCHEMA))
        .collect()
    )
    assert len(results) == len(ROWS)
    assert all(
        row.status == ("unproven" if row.source in ("Z", "a") else "intact")
        for row in results
    )


def test_diffs_manifest_versions_without_document_text(spark, manifest):
    edited = (*ROWS[0][:4], "edited")
    moved = (ROWS[1][0], "new", *ROWS[1][2:])
    inserted = (-99, *ROWS[-1][1:])
    new_manifest = Manifest.build(
        create_small_dataframe(spark, [edited, moved, inserted, *ROWS[2:]], SCHEMA),
        fan_out=8,
    )
    expected = zip(
        [edited, ROWS[1], moved, inserted], ["altered", "removed", "added", "added"]
    )
    actual = (
        new_manifest.changes_since(manifest)
        .select("doc_id", "source", "change")
        .collect()
    )
    assert Counter(map(tuple, actual)) == {
        (*row[:2], change): 1 for row, change in expected
    }
    assert manifest.changes_since(manifest).isEmpty()
    with pytest.raises(ValueError, match="same fields"):
        new_manifest.changes_since(replace(manifest, fields=["text"]))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_incremental_update_matches_reference_rebuild(
    spark, manifest, configure, broadcast_bytes
):
    edited = (*ROWS[0][:4], "edited")
    duplicate = (None, "a", "en", 1, "no id")
    upserts = [
        edited,
        duplicate,
        duplicate,
        (-99, *ROWS[-1][1:]),
        (1, "new", None, None, None),
    ]
    removed_keys = [row[:2] for row in ROWS if row[1] == "Z"] + [
        ROWS[0][:2],
        ROWS[1][:2],
        (5, "unlisted"),
    ]
    configure({MAX_BROADCAST_BYTES: broadcast_bytes})
    updated = manifest.updated(
        create_small_dataframe(spark, upserts, SCHEMA).selectExpr(
            "*", "'extra' as leaf"
        ),
        create_small_dataframe(spark, removed_keys, "doc_id long, source string"),
    )
    configure({MAX_BROADCAST_BYTES: 1 << 20})
    corpus = upserts + [row for row in ROWS if row[:2] not in removed_keys]
    assert_matches_reference_manifest(
        create_small_dataframe(spark, corpus, SCHEMA), 8, updated
    )


def test_empty_update_is_noop_and_all_rows_can_be_removed(spark, manifest):
    empty_df = create_small_dataframe(spark, [], SCHEMA)
    assert manifest.updated(empty_df).root == manifest.root
    assert manifest.updated(empty_df, manifest.leaves).root is None


def test_cli_updates_saved_manifest(spark, manifest, tmp_path):
    manifest_path = f"{tmp_path}/manifest"
    new_row = (10**6, "a", "en", 3, "new")
    manifest.save(manifest_path)
    create_small_dataframe(spark, [new_row], SCHEMA).write.parquet(
        f"{tmp_path}/delivery/documents.parquet"
    )
    create_small_dataframe(spark, ROWS[:1], SCHEMA).write.parquet(f"{tmp_path}/removed")
    options = [
        "--manifest",
        manifest_path,
        "--removed",
        f"{tmp_path}/removed",
        "--output",
        f"{tmp_path}/roots",
    ]
    main(["update_manifest", f"{tmp_path}/delivery", *options])
    assert (
        Manifest.load(spark, manifest_path).root
        == reference_manifest([*ROWS[1:], new_row], 8)[0]
    )


def test_proof_requires_only_records_on_path_to_root(manifest):
    root, entries = reference_manifest(ROWS, 8)
    _, node, _, proof = entries[-1]
    leaf_df = manifest.leaves.where(col("leaf") == node)
    path = []
    for left, right in proof:
        path.append(node := digest(*left, node, *right))
    assert node == root
    pruned_manifest = replace(
        manifest, records=manifest.records.where(col("digest").isin(path))
    )
    (actual,) = (
        pruned_manifest.proofs(leaf_df).select(proof_siblings(col("proof"))).collect()
    )
    assert actual[0] == [sibling for left, right in proof for sibling in left + right]
    broken_manifest = replace(
        pruned_manifest, records=pruned_manifest.records.where(col("digest") != path[1])
    )
    assert broken_manifest.proofs(leaf_df).first().proof is None


def test_cli_verifies_against_saved_manifest(spark, tables, tmp_path):
    for job in ("write_manifest", "verify_documents"):
        main(
            [
                job,
                tables,
                "--output",
                f"{tmp_path}/{job}",
                "--manifest",
                f"{tmp_path}/manifest",
            ]
        )
    rows = read_corpus(spark, tables).select(*FIELDS).collect()
    root = reference_manifest(rows)[0]
    manifest_path = f"{tmp_path}/manifest"
    assert (
        Manifest.load(spark, manifest_path).root
        == Manifest.load(spark, manifest_path, root).root
        == root
    )
    with pytest.raises(ValueError, match=f"has the root {root}"):
        main(
            [
                "verify_documents",
                tables,
                "--output",
                f"{tmp_path}/none",
                "--manifest",
                manifest_path,
                "--root",
                digest(""),
            ]
        )
    status_counts_df = (
        Output(spark, f"{tmp_path}/verify_documents")
        .table("result")
        .read()
        .groupBy("status")
        .count()
    )
    assert status_counts_df.collect() == [("intact", len(rows))]


def test_handles_edge_cases_and_empty_input(spark):
    documents = create_edge_case_documents(spark).selectExpr(
        "*", "'extra' as leaf", "'extra' as rank"
    )
    assert_matches_reference_manifest(documents, 16)
    empty_manifest = Manifest.build(documents.limit(0))
    assert empty_manifest.root is None and empty_manifest.proofs().count() == 0
    assert empty_manifest.verify(documents).groupBy("status").count().collect() == [
        ("unlisted", 8)
    ]
