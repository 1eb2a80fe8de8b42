"""A Merkle manifest of a corpus, with an inclusion proof for every document.

Each source's documents form one tree, and the source subroots form a top-level tree. Nodes are content-addressed:
each is stored as a record mapping its digest to its child digests, so two versions of a corpus share the records
of their common subtrees.

A document's source rank and leaf rank, written in base ``fan_out``, give its path from the root. Proof requests
traverse the tree top-down, collecting the sibling digests at each node; reversed, those segments are the proof.
Requests are deduplicated by path prefix, so even the root is fetched only once, and proofs are never shuffled.
Texts are hashed map-side. Everything runs in Spark SQL.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    expr,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    reverse,
    sha2,
    size,
    struct,
    transform,
    when,
)

from ebbcast.functions.sql import aggregate, quoted
from ebbcast.operators.groups import Groups
from ebbcast.operators.joins import LookupTable
from ebbcast.operators.ordering import add_long_series_index, add_row_index
from ebbcast.sources.saved_table import Output
from ebbcast.sources.scratch import stage, staging_scope

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16

# Upper bound on the size of one digest stored in an array.
DIGEST_BYTES = 128

_TABLE_NAMES = ("records", "sources", "leaves")
_KEY_COLUMNS = ("source", "doc_id")


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    values = [col(quoted(name)).cast("string") for name in fields]
    encoded = [
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    ]
    return sha2(concat(*encoded), 256)


def node_digest(children: Column) -> Column:
    """Return the SHA-256 of the concatenated child hex digests."""
    return sha2(array_join(children, ""), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. Does not require access to the manifest."""

    def hash_parent(digest: Column, segment: Column) -> Column:
        return sha2(concat_ws("", segment["before"], digest, segment["after"]), 256)

    return when(leaf.isNotNull(), F.aggregate(proof, leaf, hash_parent))


def proof_siblings(proof: Column) -> Column:
    """Flatten a proof into its sibling digests, ordered bottom-up and left to right within each level."""
    return flatten(
        transform(proof, lambda segment: concat(segment["before"], segment["after"]))
    )


@dataclass(frozen=True)
class Manifest:
    """The Merkle tree of a corpus. ``root`` is null for an empty corpus.

    - ``records``: each node's ``digest`` and its ``children``.
    - ``sources``: each ``source`` with its ``rank``, its number of ``documents``, its ``subroot`` and ``height``.
    - ``leaves``: each row's ``source``, ``doc_id``, ``leaf`` and ``rank``. ``copy`` disambiguates duplicate ids.
    """

    root: str | None
    top_height: int
    fields: Sequence[str]
    fan_out: int
    records: DataFrame
    sources: DataFrame
    leaves: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        fields: Sequence[str] = FIELDS,
        fan_out: int = FAN_OUT,
    ) -> Manifest:
        """Build a manifest with one leaf per row. Only the columns in ``fields`` are hashed.

        Leaves are sorted by ``doc_id`` and sources by their UTF-8 bytes, both ascending with nulls first. Rows with
        duplicate ids get separate leaves, ordered by digest. A single leaf is its own subroot, and a single subroot
        is the root. The result does not depend on input order or partitioning.
        """
        if fan_out < 2:
            raise ValueError("A node needs room for two children")
        with staging_scope() as retain:
            leaves = retain(_rank_leaves(_build_leaves(documents, fields)))
            return cls._under_one_root(
                leaves, *_build_source_trees(leaves, fan_out), fields, fan_out, retain
            )

    def updated(self, upserts: DataFrame, deletes: DataFrame | None = None) -> Manifest:
        """Apply upserts and deletes incrementally, giving the same root and proofs as a full rebuild.

        A row in ``upserts`` replaces all existing rows with the same source and id (null-safe), or is inserted if
        there are none. Rows whose ``source`` and ``doc_id`` are in ``deletes`` are removed unless also upserted;
        unknown keys are ignored. Only upserted texts are read, and only affected sources are re-sorted and rebuilt.
        All previous node records are retained, and existing leaves are not re-verified.
        """
        with staging_scope() as retain:
            new_leaves = _build_leaves(upserts, self.fields)
            keys = new_leaves.select(*_KEY_COLUMNS)
            if deletes is not None:
                keys = keys.union(
                    deletes.select(col("source").cast("string"), "doc_id")
                )
            changed_keys = LookupTable.of(keys.distinct(), _KEY_COLUMNS)
            changed_sources = LookupTable.of(
                changed_keys.table.select("source").distinct(), ["source"]
            )
            unchanged = changed_keys.join(
                changed_sources.join(self.leaves, "left_semi"), "left_anti"
            ).drop("rank")
            reranked = stage(_rank_leaves(unchanged.unionByName(new_leaves)))
            records, subroots = _build_source_trees(reranked, self.fan_out)
            leaves = retain(
                reranked.unionByName(changed_sources.join(self.leaves, "left_anti"))
            )
            subroots = subroots.unionByName(
                changed_sources.join(self.sources, "left_anti").drop("rank")
            )
            return self._under_one_root(
                leaves,
                records.union(self.records),
                subroots,
                self.fields,
                self.fan_out,
                retain,
            )

    @classmethod
    def _under_one_root(
        cls,
        leaves: DataFrame,
        source_records: DataFrame,
        subroots: DataFrame,
        fields: Sequence[str],
        fan_out: int,
        retain: Callable[[DataFrame], DataFrame],
    ) -> Manifest:
        sources, count = add_row_index(subroots, ["source"], "rank")
        sources = retain(sources)
        top_records, roots = _build_merkle_trees(
            sources.withColumns({"source": lit(""), "leaves": lit(count)}),
            "subroot",
            fan_out,
        )
        _, root, top_height, _ = roots.first() or (None, None, 0, 0)
        records = retain(
            source_records.unionByName(top_records).dropDuplicates(["digest"])
        )
        return cls(root, top_height, list(fields), fan_out, records, sources, leaves)

    def save(self, path: str) -> None:
        """Write the tables, then commit them with a report. An interrupted save leaves the previous version intact."""
        output = Output(self.records.sparkSession, path)
        report = {
            "root": self.root,
            "top_height": self.top_height,
            "fields": self.fields,
            "fan_out": self.fan_out,
        }
        for name in _TABLE_NAMES:
            output.table(name).replace(getattr(self, name))
            report[name] = output.table(name).folders()[0].removeprefix(output.path)
        output.reports.add(report)

    @classmethod
    def load(cls, spark: SparkSession, path: str, root: str | None = None) -> Manifest:
        """Load a manifest. Pass a trusted ``root``, as anyone who can alter the corpus might also rewrite its manifest."""
        output = Output(spark, path)
        report = output.reports.latest()
        if report is None:
            raise FileNotFoundError(f"There is no manifest in {path}")
        if root is not None and root.lower() != report["root"]:
            raise ValueError(
                f"The manifest in {path} has the root {report['root']}, not {root}"
            )
        return cls(
            **report
            | {
                name: spark.read.parquet(output.path + report[name])
                for name in _TABLE_NAMES
            }
        )

    def proofs(self, requests: DataFrame | None = None) -> DataFrame:
        """Add ``subroot`` and ``proof`` columns to the requested rows of ``leaves`` (all rows by default).

        A proof has one segment per level, bottom-up, holding the siblings ``before`` and ``after`` the path.
        It is null if a record on the path is missing or the request has no ``rank``. Extra columns pass through.
        """
        requests = self.leaves if requests is None else requests
        top_path = self._digits("rank", lit(self.top_height)).alias("top_path")
        trees = LookupTable.of(
            self.sources.select("source", "subroot", "height", top_path), ["source"]
        )
        with_paths = trees.join(
            requests.select("source", "rank", struct("*").alias("row")), "left"
        ).select(
            "row",
            "subroot",
            concat("top_path", self._digits("rank", col("height"))).alias("path"),
        )
        parent = when(size("path") > 0, F.slice("path", 1, size("path") - 1))
        ancestors = self._descend(with_paths.select(parent.alias("node")))
        # Salt the join key of requests without a parent, which would otherwise all land in one task.
        with_paths = with_paths.withColumn(
            "node", coalesce(parent, array(lit(-1), F.hash("row.doc_id")))
        )
        leaf_segment = _proof_segment(element_at("path", -1))
        proof = when(size("path") == 0, array()).otherwise(
            reverse(array_append("segments", leaf_segment))
        )
        # Force a sort-merge join: segments compress so well that their on-disk size would trigger a broadcast.
        return with_paths.join(ancestors.hint("merge"), "node", "left").select(
            "row.*", "subroot", proof.alias("proof")
        )

    def verify(self, documents: DataFrame) -> DataFrame:
        """Verify a copy of the corpus, returning one row per input row and one per missing leaf.

        The output has ``source``, ``doc_id``, the expected ``leaf``, the ``presented_leaf``, ``subroot``, ``proof``,
        the ``folded_root`` recomputed from the presented leaf, and a ``status``: 'intact' if that matches the root,
        otherwise 'altered', 'unlisted' or 'missing'. A row is 'unproven' if it matches its expected leaf but its
        proof does not reproduce the root, which means that the manifest itself is corrupt.

        Rows with the same source and id are matched to an identical leaf first, so changing one duplicate leaves
        the others intact. The remaining rows are matched in digest order.
        """
        matched = _match_leaves(self.leaves, _hash_documents(documents, self.fields))
        with_roots = self.proofs(matched).withColumn(
            "folded_root", root_from_proof(col("presented_leaf"), col("proof"))
        )
        status = (
            when(isnull("leaf"), "unlisted")
            .when(isnull("presented_leaf"), "missing")
            .when(col("folded_root") == self.root, "intact")
            .when(col("presented_leaf") == col("leaf"), "unproven")
            .otherwise("altered")
        )
        return with_roots.withColumn("status", status).drop("rank")

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return the ``source``, ``doc_id`` and ``change`` of each row that was 'added', 'removed' or 'altered'.

        No text is read, and sources with an unchanged subroot are skipped. A row that moved between sources is
        reported as removed from one and added to the other.
        """
        if list(previous.fields) != list(self.fields):
            raise ValueError(
                "Only manifests that cover the same fields can be compared"
            )
        subroots = [
            version.sources.select("source", "subroot") for version in (previous, self)
        ]
        unchanged = LookupTable.of(
            subroots[0].intersect(subroots[1]).select("source"), ["source"]
        )
        matched = _match_leaves(
            *(
                unchanged.join(version.leaves, "left_anti")
                for version in (previous, self)
            )
        )
        change = "case when leaf is null then 'added' when presented_leaf is null then 'removed' else 'altered' end"
        return matched.where("leaf is distinct from presented_leaf").selectExpr(
            *_KEY_COLUMNS, f"{change} as change"
        )

    def _digits(self, rank_col: str, height: Column) -> Column:
        """Convert a rank to base-``fan_out`` digits, most significant first."""
        powers = lit(
            [
                self.fan_out**level
                for level in range(63)
                if self.fan_out**level < 1 << 63
            ]
        ).cast("array<long>")

        def extract_digit(power: Column) -> Column:
            return (call_function("div", col(rank_col), power) % self.fan_out).cast(
                "int"
            )

        return when(
            isnotnull(rank_col),
            transform(reverse(F.slice(powers, 1, height)), extract_digit),
        )

    def _descend(self, targets: DataFrame) -> DataFrame:
        """Return every node on the path to a target ``node``, with its ``children`` and accumulated ``segments``."""
        path_digits = targets.distinct().select(
            "node", posexplode("node").alias("depth", "digit")
        )
        edges = stage(
            path_digits.withColumn("node", expr("slice(node, 1, depth)")).distinct()
        )
        root_node = self.records.where(col("digest") == self.root).select(
            array().cast("array<int>").alias("node"),
            "children",
            array()
            .cast("array<struct<before array<string>, after array<string>>>")
            .alias("segments"),
        )
        levels = [stage(root_node)]
        for depth, num_nodes in sorted(edges.groupBy("depth").count().collect()):
            traversed = levels[-1].join(
                edges.where(f"depth = {depth}").hint("merge"), "node"
            )
            frontier = traversed.select(
                array_append("node", col("digit")).alias("node"),
                get("children", "digit").alias("digest"),
                array_append("segments", _proof_segment(col("digit"))).alias(
                    "segments"
                ),
            )
            levels.append(self._open(frontier, num_nodes, depth + 1))
        return reduce(DataFrame.unionByName, levels)

    def _open(self, frontier: DataFrame, num_nodes: int, depth: int) -> DataFrame:
        """Fetch the frontier's node records. Duplicate rows produce identical nodes, so the join key may be skewed."""
        requests = LookupTable(
            frontier, ["digest"], num_nodes * (depth + 1) * self.fan_out * DIGEST_BYTES
        )
        node_store = LookupTable(self.records, ["digest"], sys.maxsize)
        fetched = (
            requests.join(self.records)
            if requests.may_broadcast
            else node_store.join(frontier.hint("merge"))
        )
        return stage(fetched.select("node", "children", "segments"))


def _hash_documents(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    return stage(
        documents.select(
            col("source").cast("string"), "doc_id", leaf_digest(fields).alias("leaf")
        )
    )


def _build_leaves(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute each row's ``leaf`` digest and its ``copy`` number among rows with the same source and id."""
    return _with_copy_number(_hash_documents(documents, fields), _KEY_COLUMNS, ["leaf"])


def _rank_leaves(leaves: DataFrame) -> DataFrame:
    return add_long_series_index(leaves, ["source"], ["doc_id", "copy"], "rank")


def _build_source_trees(leaves: DataFrame, fan_out: int) -> tuple[DataFrame, DataFrame]:
    """Return the node records over ranked leaves, and each source's ``subroot``, ``height`` and ``documents`` count."""
    leaf_counts = LookupTable.of(
        aggregate(leaves, ["source"], leaves="count(*)"), ["source"]
    )
    records, subroots = _build_merkle_trees(
        leaf_counts.join(leaves, rows_per_key="leaves"), "leaf", fan_out
    )
    return records, subroots.toDF("source", "subroot", "height", "documents")


def _with_copy_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    numbered = Groups.measure(df, keys).apply(
        df, lambda subset, ops: ops.with_position(subset, order_by)
    )
    return numbered.withColumnRenamed("pos", "copy")


def _match_leaves(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Match expected and actual leaves one-to-one within each source and id, identical digests first.

    Returns the expected ``leaf`` with its ``rank``, and the actual ``presented_leaf``. A missing side is null.
    """

    def match_on(unmatched: DataFrame, keys: Sequence[str]) -> DataFrame:
        tagged = unmatched.selectExpr(
            "*", "leaf is null as side", "nvl(leaf, presented_leaf) as digest"
        )
        numbered = _with_copy_number(
            tagged, [*keys, "side"], ["rank", "presented_leaf"]
        )
        agg_exprs = {
            name: f"max({name})" for name in ("rank", "leaf", "presented_leaf")
        }
        return stage(
            aggregate(numbered, [*keys, "copy"], **agg_exprs).select(
                *_KEY_COLUMNS, *agg_exprs
            )
        )

    actual = actual.selectExpr(*_KEY_COLUMNS, "leaf as presented_leaf")
    combined = expected.select(*_KEY_COLUMNS, "rank", "leaf").unionByName(
        actual, allowMissingColumns=True
    )
    by_digest = match_on(combined, [*_KEY_COLUMNS, "digest"])
    is_equal = expr("leaf <=> presented_leaf")
    return by_digest.where(is_equal).unionByName(
        match_on(by_digest.where(~is_equal), _KEY_COLUMNS)
    )


def _build_merkle_trees(
    nodes: DataFrame, digest_col: str, fan_out: int
) -> tuple[DataFrame, DataFrame]:
    """Build a tree per ``source`` over its ``leaves`` digests, in ``rank`` order. No group exceeds ``fan_out`` rows.

    Returns the node records, and each tree's ``source``, root digest, height and leaf count.
    """
    max_leaves = nodes.selectExpr("nvl(max(leaves), 0)").first()[0]
    null_children = "cast(null as array<string>) as children"
    levels = [
        nodes.selectExpr(
            "source", "leaves", "rank", f"{digest_col} as digest", null_children
        )
    ]
    while (span := fan_out ** (len(levels) - 1)) < max_leaves:
        child_nodes = (
            levels[-1]
            .where(f"leaves > {span}")
            .withColumn("parent", expr(f"rank div {fan_out}"))
        )
        ordered_digests = "sort_array(collect_list(struct(rank, digest))).digest"
        parents = aggregate(
            child_nodes, ["source", "leaves", "parent"], children=ordered_digests
        )
        hashed = parents.withColumn("digest", node_digest(col("children")))
        levels.append(stage(hashed.withColumnRenamed("parent", "rank")))
    roots = (
        level.where(f"leaves <= {fan_out**height}").select(
            "source", "digest", lit(height), "leaves"
        )
        for height, level in enumerate(levels)
    )
    records = reduce(DataFrame.unionByName, levels).where("children is not null")
    return records.select("digest", "children"), reduce(DataFrame.union, roots)


def _proof_segment(child_index: Column) -> Column:
    """Split ``children`` into the siblings before and after the zero-based ``child_index``."""
    before = F.slice("children", 1, child_index)
    after = F.slice("children", child_index + 2, size("children"))
    return struct(before.alias("before"), after.alias("after"))
