"""A self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. A single scan sketches every text. Texts with identical words are deduplicated to one representative.
2. A shuffle on band hashes finds the LSH buckets that contain more than one text.
3. Candidate pairs are never materialized. Each text is assigned to a *home* group, keyed by the smallest id in its
   largest bucket. Home groups are split into blocks of bounded size, and a text is replicated once to each block
   of the groups it shares a bucket with. A *tile* is a pair of blocks, so two texts are compared in a single tile
   regardless of how many bands they collide in.
4. Each tile verifies its pairs on the full n-gram sets, and emits only link counts and a spanning forest.

Buckets are never truncated, and no task is larger than two blocks. In a multi-block home group, each text is first
compared with the group's pivot, the text whose id keys the group. Texts within half the maximum distance form the
*core*. Jaccard distance satisfies the triangle inequality, so the core is a clique and its links are counted
without pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, expr, lit
from xxhash import xxh3_128_digest

from ebbcast.functions.sql import aggregate
from ebbcast.llm.arrays import offsets_from_lengths, split_text_batches
from ebbcast.llm.components import component_roots
from ebbcast.llm.corpus import select_texts_with_id, small_batches, exclude_documents
from ebbcast.llm.shingles import LshBanding, jaccard_matrix, ngram_hashes
from ebbcast.operators.joins import LookupTable
from ebbcast.sources.scratch import stage

CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Documents are linked if the Jaccard similarity of their n-gram sets is at least ``threshold``.

    An n-gram has ``ngram_words`` words, split on whitespace with A-Z lowercased. A pair exactly at the threshold is
    found with probability ``recall``, and more similar pairs with higher probability. A block holds about
    ``block_texts`` texts or ``block_ngrams`` n-grams, whichever limit is reached first.
    """

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_texts: int = 1000
    block_ngrams: int = 500_000

    @property
    def banding(self) -> LshBanding:
        return LshBanding.for_recall(self.threshold, self.recall, self.max_hashes)


@dataclass(frozen=True)
class JaccardJoin:
    """The near-duplicate candidates of a corpus, ready for verification.

    ``membership`` has one row per document: ``doc_id``, the smallest id among its exact duplicates (``text_id``),
    and their count (``copies``). A text shorter than an n-gram counts as one n-gram. Null or blank texts match
    nothing. Rows sharing a ``doc_id`` count as one document with any one of their texts, and null ids are dropped.
    """

    membership: DataFrame
    routes: LookupTable
    candidates: DataFrame
    similarity: SimilarityConfig

    @classmethod
    def of(
        cls, documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ) -> JaccardJoin:
        texts = select_texts_with_id(documents)
        sketch_fn = partial(
            _sketch, ngram_words=similarity.ngram_words, banding=similarity.banding
        )
        sketches = texts.mapInArrow(
            sketch_fn, "doc_id long, digest binary, ngrams long, bands array<long>"
        )
        longest_per_doc = aggregate(
            sketches, ["doc_id"], sketch="max(struct(ngrams, digest, bands))"
        )
        with small_batches(documents.sparkSession):
            sketches = stage(longest_per_doc.select("doc_id", "sketch.*"))
        digest_groups = aggregate(
            sketches.where("ngrams > 0"),
            ["digest"],
            text_id="min(doc_id)",
            copies="count(*)",
        )
        membership = LookupTable.of(digest_groups.where("copies > 1"), ["digest"]).join(
            sketches, "left"
        )
        membership = membership.withColumns(
            {"text_id": coalesce("text_id", "doc_id"), "copies": expr("nvl(copies, 1)")}
        )
        non_blank_texts = texts.where(col("text").rlike(r"[^\x20\x09-\x0D]"))
        routes = _assign_blocks(
            membership.where("doc_id = text_id and ngrams > 0"),
            non_blank_texts,
            similarity,
        )
        candidates = routes.join(non_blank_texts, rows_per_key="1")
        return cls(
            membership.select("doc_id", "text_id", "copies"),
            routes,
            candidates,
            similarity,
        )

    def tiles(self, within_cores: bool = False) -> DataFrame:
        """Replicate each candidate's text to every tile (``low``, ``high`` block pair) in which it is compared."""
        homes_sql = (
            "homes"
            if within_cores
            else "filter(homes, other -> not (home.is_core and other = home))"
        )
        candidate_homes = self.candidates.withColumn(
            "other", expr(f"explode({homes_sql})")
        )
        replicated = candidate_homes.withColumn(
            "part", expr("explode(sequence(0L, other.parts - 1))")
        )
        return replicated.withColumn(
            "partner", expr(_block_sql("other", "part"))
        ).selectExpr(
            "least(block, partner) as low",
            "greatest(block, partner) as high",
            "block",
            "doc_id",
            "copies",
            "text",
        )

    def pairs(self) -> DataFrame:
        """Return each linked pair of distinct texts once (``text_id < other_id``), with its ``jaccard`` similarity."""
        return self._verify(
            self.tiles(within_cores=True),
            _VerifiedPairs.pairs,
            "text_id long, other_id long, jaccard double",
        )

    def classes(self) -> DataFrame:
        """Return each document's ``class_id`` (the smallest id in its connected component) and ``n_links``.

        ``n_links`` counts the other documents that meet the similarity threshold, including exact duplicates.
        """
        verified_links = self._verify(
            self.tiles(),
            _VerifiedPairs.summary,
            "text_id long, links long, leader long",
        )
        core_links = self.routes.table.where("home.is_core").selectExpr(
            "doc_id", "home_copies - copies", "home.id"
        )
        all_links = stage(verified_links.union(core_links))
        roots = component_roots(
            all_links.selectExpr("text_id as node", "leader as other")
        )
        link_counts = aggregate(all_links, ["text_id"], links="sum(links)")
        link_counts = link_counts.join(
            roots.withColumnRenamed("node", "text_id"), "text_id", "left"
        )
        return (
            LookupTable.of(link_counts, ["text_id"])
            .join(self.membership, "left")
            .selectExpr(
                "doc_id",
                "nvl(root, text_id) as class_id",
                "copies - 1 + nvl(links, 0) as n_links",
            )
        )

    def _verify(
        self,
        tiles: DataFrame,
        to_table: Callable[[_VerifiedPairs], pa.Table],
        schema: str,
    ) -> DataFrame:
        similarity = self.similarity
        return _repartition_and_group(tiles, "low", "high").applyInArrow(
            lambda tile: to_table(_VerifiedPairs.of(tile, similarity)), schema
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows with the smallest ``doc_id`` in each near-duplicate cluster, unchanged."""
    return exclude_documents(
        documents,
        JaccardJoin.of(documents, similarity).classes().where("doc_id != class_id"),
    )


def _sketch(
    batches: Iterator[pa.RecordBatch], ngram_words: int, banding: LshBanding
) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches, CHUNK_BYTES):
        hashes, counts = ngram_hashes(chunk["text"], ngram_words)
        digests = [
            xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(offsets_from_lengths(counts))
        ]
        keys = banding.keys(hashes, counts[counts > 0])
        bands = pa.ListArray.from_arrays(
            offsets_from_lengths((counts > 0) * banding.bands).astype(np.int32),
            keys.ravel(),
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "digest": digests,
                "ngrams": counts,
                "bands": bands,
            }
        )


def _assign_blocks(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> LookupTable:
    """Assign each text that shares a bucket its ``home`` group, ``block``, and candidate groups (``homes``)."""
    bucket_entries = sketches.selectExpr("doc_id", "explode(bands) as bucket")
    buckets = aggregate(
        bucket_entries, ["bucket"], size="count(*)", leader="min(doc_id)"
    ).where("size > 1")
    members = LookupTable.of(buckets, ["bucket"]).join(
        bucket_entries, rows_per_key="size"
    )
    assignments = aggregate(
        members,
        ["doc_id"],
        home="min(struct(-size, leader)).leader",
        buckets="collect_list(bucket)",
    )
    assignments = stage(
        assignments.join(sketches.select("doc_id", "copies", "ngrams"), "doc_id")
    )

    num_blocks_sql = f"ceil(greatest(count(*) / {similarity.block_texts}, sum(ngrams) / {similarity.block_ngrams}))"
    multi_block_homes = LookupTable.of(
        aggregate(assignments, ["home"], parts=num_blocks_sql, size="count(*)").where(
            "parts > 1"
        ),
        ["home"],
    )
    assignments = _with_core_flag(assignments, multi_block_homes, texts, similarity)
    group_keys = ["home", "is_core"]
    home_stats = LookupTable.of(
        aggregate(
            assignments,
            group_keys,
            parts=num_blocks_sql,
            size="count(*)",
            home_copies="sum(copies)",
        ),
        group_keys,
    )
    doc_homes = home_stats.join(assignments, rows_per_key="size").withColumn(
        "home", expr("struct(home as id, is_core, parts)")
    )

    # A bucket's home groups all come from buckets at least as large, so even a huge bucket has few of them.
    doc_buckets = doc_homes.selectExpr("doc_id", "home", "explode(buckets) as bucket")
    multi_home_buckets = aggregate(
        doc_buckets, ["bucket"], homes="collect_set(home)", size="count(*)"
    ).where("size(homes) > 1")
    candidate_homes = LookupTable.of(multi_home_buckets, ["bucket"]).join(
        doc_buckets, rows_per_key="size"
    )
    candidate_homes = aggregate(
        candidate_homes, ["doc_id"], homes="array_distinct(flatten(collect_set(homes)))"
    )
    block_id_sql = _block_sql("home", "pmod(xxhash64(doc_id), home.parts)")
    routes = doc_homes.join(candidate_homes, "doc_id", "left").selectExpr(
        "doc_id",
        "copies",
        "home",
        "home_copies",
        f"{block_id_sql} as block",
        "nvl(homes, array(home)) as homes",
    )
    return LookupTable.of(routes, ["doc_id"])


def _with_core_flag(
    assignments: DataFrame,
    multi_block_homes: LookupTable,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Add ``is_core``. Each text in a multi-block home group is shuffled once, and the pivot once per block."""
    if not multi_block_homes.size_bytes:
        return assignments.withColumn("is_core", lit(False))
    members = multi_block_homes.join(assignments, rows_per_key="size").selectExpr(
        "doc_id", "home", "pmod(xxhash64(doc_id), parts) as part", "false as is_centre"
    )
    pivots = multi_block_homes.table.selectExpr(
        "home as doc_id", "home", "explode(sequence(0L, parts - 1))", "true"
    )
    block_rows = LookupTable.of(members.union(pivots), ["doc_id"]).join(
        texts, rows_per_key="1"
    )

    def select_core_members(block: pa.Table) -> pa.Table:
        pivot = block.filter(block["is_centre"]).sort_by("text")[:1]
        _, unique_indices = np.unique(block["doc_id"].to_numpy(), return_index=True)
        block = pa.concat_tables([pivot, block.take(unique_indices)])
        (jaccard,) = jaccard_matrix(
            block["text"], similarity.ngram_words, slice(0, 1), slice(1, len(block))
        )
        # The epsilon prevents rounding error from admitting a text just beyond half the maximum distance.
        return (
            block[1:]
            .select(["doc_id", "home"])
            .filter(jaccard > (1 + similarity.threshold) / 2 + 1e-12)
        )

    core_members = (
        _repartition_and_group(block_rows, "home", "part")
        .applyInArrow(select_core_members, "doc_id long, home long")
        .distinct()
    )
    flagged = assignments.join(
        core_members.withColumn("is_core", lit(True)), ["doc_id", "home"], "left"
    )
    return stage(flagged.fillna({"is_core": False}))


def _block_sql(home_col: str, part_sql: str) -> str:
    return f"concat({home_col}.id, if({home_col}.is_core, '/core/', '/'), {part_sql})"


def _repartition_and_group(texts: DataFrame, *keys: str) -> GroupedData:
    # Duplicate texts compress so well that AQE would coalesce too much work into a few partitions.
    return texts.repartition(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    ).groupBy(*keys)


@dataclass(frozen=True)
class _VerifiedPairs:
    """The verified pairs of one tile. ``first`` and ``second`` are indices into ``ids`` and ``copies``."""

    ids: np.ndarray
    copies: np.ndarray
    first: np.ndarray
    second: np.ndarray
    jaccard: np.ndarray

    @classmethod
    def of(cls, tile: pa.Table, similarity: SimilarityConfig) -> _VerifiedPairs:
        """Compare one block with the other, or with itself if the tile has only one."""
        _, unique_indices = np.unique(tile["doc_id"].to_numpy(), return_index=True)
        tile = tile.take(unique_indices).sort_by("block")
        split_index = tile["block"].to_pylist().count(tile["low"][0].as_py())
        left = slice(0, split_index)
        right = (
            left if tile["low"][0] == tile["high"][0] else slice(split_index, len(tile))
        )
        jaccard = jaccard_matrix(tile["text"], similarity.ngram_words, left, right)
        rows, columns = np.nonzero(
            np.triu(jaccard >= similarity.threshold, 1 - right.start)
        )
        ids = tile["doc_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        return cls(ids, copies, rows, columns + right.start, jaccard[rows, columns])

    def pairs(self) -> pa.Table:
        low, high = np.sort([self.ids[self.first], self.ids[self.second]], axis=0)
        return pa.table({"text_id": low, "other_id": high, "jaccard": self.jaccard})

    def summary(self) -> pa.Table:
        """Return each linked text's count of linked documents in this tile and its component representative."""
        src = np.concatenate([self.first, self.second])
        dst = np.concatenate([self.second, self.first])
        link_counts = np.bincount(src, self.copies[dst], len(self.ids)).astype(np.int64)
        labels = np.arange(len(self.ids))
        while (labels[src] != labels[dst]).any():
            np.minimum.at(labels, src, labels[dst])
            labels = labels[labels]
        return pa.table(
            {"text_id": self.ids, "links": link_counts, "leader": self.ids[labels]}
        ).filter(link_counts > 0)
