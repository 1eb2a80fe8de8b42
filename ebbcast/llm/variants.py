"""Group rare spelling variants under frequent words at edit distance one.

The vocabulary is indexed by the trie in ``count_trie``. Spark traverses the oversized top nodes and routes each word
to the subtries within its edit budget, which tasks then search. The fan-out per word is bounded regardless of
vocabulary size. A task processes one *tile* of at most about ``TILE_WORDS`` indexed words and as many query words, so
a hot subtrie or a large leaf of anagrams is split across many tasks. Tasks return per-word aggregates, never pairs.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    explode_outer,
    expr,
    from_json,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    when,
)

from ebbcast.functions.sql import aggregate
from ebbcast.limits import max_group_rows, task_count
from ebbcast.llm.arrays import release_memory
from ebbcast.llm.count_trie import (
    LETTER_GROUPS,
    STATE_TRANSITIONS,
    NOTHING,
    PackedWords,
    find_one_edit_pairs,
)
from ebbcast.llm.words import ascii_lower
from ebbcast.operators.joins import LookupTable
from ebbcast.sources.scratch import stage, staging_scope

# Java regex character class for ASCII and Latin-1 letters.
LATIN_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

TILE_WORDS = 100_000

_NEIGHBOURS_SCHEMA = "word string, n long, n_near long, best_n long, best string"


@dataclass(frozen=True)
class VariantRules:
    """Thresholds for detecting spelling variants.

    A word is eligible if it has at least ``min_length`` code points and ``min_count`` occurrences.
    It is a variant of a word one edit away that is at least ``ratio`` times as frequent.
    """

    min_length: int = 7
    min_count: int = 2
    ratio: int = 10
    letter: str = LATIN_LETTER_PATTERN

    def __post_init__(self):
        if self.ratio <= 1 or self.min_length < 1:
            raise ValueError(
                "A form must be commoner than its variants, and a word needs a letter"
            )

    def words(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``word`` for each run of ``min_length`` or more letters in ``text``, lower-casing A-Z.

        Null text yields no words. Rows with null or duplicate ids are processed like any other.
        """
        tokens = regexp_extract_all(
            col("text").cast("string"), lit(f"{self.letter}{{{self.min_length},}}+"), 0
        )
        return documents.select("doc_id", explode(tokens).alias("word")).withColumn(
            "word", ascii_lower("word")
        )

    def group(self, words: DataFrame) -> DataFrame:
        """Aggregate ``word`` occurrences into one row per distinct eligible word. Null words are dropped.

        ``n`` counts occurrences, and ``n_near`` the words that differ by one inserted, deleted or replaced code point.
        The most frequent neighbour (ties broken by code-point order) is the word's ``form``, with count ``form_n``, if
        it meets ``ratio``; otherwise both are null. ``root`` is the last word in the chain of ``form`` links.
        """
        word_counts = aggregate(
            words.where(length("word") >= self.min_length), ["word"], n="count(*)"
        )
        with staging_scope() as stage_result:
            neighbours = find_one_edit_neighbours(
                word_counts.where(col("n") >= self.min_count)
            )
            is_variant = col("best_n") >= self.ratio * col("n")
            form, form_n = (when(is_variant, col(name)) for name in ("best", "best_n"))
            forms = stage_result(
                neighbours.select(
                    "word", form.alias("form"), "n", "n_near", form_n.alias("form_n")
                )
            )
        with_roots = _resolve_roots(
            forms.where(col("n") >= self.ratio * self.min_count)
        ).join(forms, "left")
        return with_roots.selectExpr(
            "word",
            "form",
            "coalesce(root, form, word) as root",
            "n",
            "n_near",
            "form_n",
        )


def find_one_edit_neighbours(vocabulary: DataFrame) -> DataFrame:
    """Summarise the one-edit neighbours of each distinct ``word`` with count ``n``.

    ``n_near`` is the number of neighbours, ``best`` the most frequent one and ``best_n`` its count.
    """
    spark = vocabulary.sparkSession
    limit = min(TILE_WORDS, max_group_rows(spark))
    words = stage(vocabulary.select("word", "n", _count_vector("word").alias("vector")))
    routed = _route_to_subtries(words, limit)
    tiling = aggregate(
        routed,
        ["path"],
        visits="count(*)",
        blocks=f"ceil(count_if(spent = {NOTHING}) / {limit})",
        lanes=f"ceil(count(*) / {limit})",
    )
    tiling = LookupTable.of(tiling.where("blocks > 0"), ["path"])
    # Indexed words are bucketed by block and replicated to every lane; query words the other way round.
    replicate_expr = f"""inline(concat(
        transform(sequence(0, blocks - 1), block -> struct(
            block as block, pmod(hash(word), lanes) as lane, false as resides)),
        if(spent = {NOTHING}, transform(sequence(0, lanes - 1), lane -> struct(
            pmod(hash(word), blocks) as block, lane as lane, true as resides)), array())))"""
    replicated = tiling.join(routed, rows_per_key="visits").selectExpr(
        "word", "n", "path", "spent", replicate_expr
    )
    row_count = tiling.table.selectExpr("nvl(sum(visits * blocks), 0)").first()[0]
    tile_keys = "path", "block", "lane"
    tiles = replicated.repartition(
        task_count(spark, row_count, TILE_WORDS // 20, TILE_WORDS), *tile_keys
    ).groupBy(*tile_keys)
    partials = tiles.applyInArrow(_search_tile, _NEIGHBOURS_SCHEMA).unionByName(
        words.drop("vector"), allowMissingColumns=True
    )
    best_expr = "min(if(n_near > 0, struct(-best_n as rank, best as word), null))"
    totals = aggregate(
        partials, ["word", "n"], n_near="nvl(sum(n_near), 0)", best=best_expr
    )
    return totals.selectExpr(
        "word", "n", "n_near", "-best.rank as best_n", "best.word as best"
    )


def _count_vector(column_name: str) -> Column:
    @arrow_udf("array<int>")
    def count_letters(words: pa.Array) -> pa.Array:
        offsets = np.arange(len(words) + 1, dtype=np.int32) * LETTER_GROUPS
        return pa.ListArray.from_arrays(
            offsets, PackedWords.of(words).vectors().astype(np.int32).ravel()
        )

    return count_letters(column_name)


def _route_to_subtries(words: DataFrame, limit: int) -> DataFrame:
    """Route each word through nodes with more than ``limit`` words to the ``path`` of every subtrie it must search."""
    leaves = aggregate(words, ["vector"], words="count(*)")
    levels = leaves.withColumn(
        "depth", expr(f"explode(sequence(0, {LETTER_GROUPS - 1}))")
    )
    paths = levels.withColumn(
        "path",
        expr("concat_ws('.', '', cast(slice(vector, 1, depth) as array<string>))"),
    )
    nodes = aggregate(paths, ["path", "depth"], words="sum(words)")
    oversized = LookupTable.of(nodes.where(f"words > {limit}").drop("words"), ["path"])

    transitions_json = json.dumps(
        [
            [
                {"step": step, "spent": next_state}
                for step, next_state in STATE_TRANSITIONS[state]
            ]
            for state in sorted(STATE_TRANSITIONS)
        ]
    )
    transitions = from_json(
        lit(transitions_json), "array<array<struct<step int, spent int>>>"
    )[col("spent")]
    routed = words.selectExpr("*", "'' as path", f"{NOTHING} as spent")
    for level in range(oversized.table.selectExpr("nvl(max(depth) + 1, 0)").first()[0]):
        with_depth = (
            oversized.join(routed, "left")
            if level
            else routed.withColumn("depth", lit(0))
        )
        expanded = with_depth.withColumn(
            "move", explode_outer(when(isnotnull("depth"), transitions))
        )
        routed = expanded.selectExpr(
            *words.columns,
            "concat_ws('.', path, vector[depth] + move.step) as path",
            "nvl(move.spent, spent) as spent",
        )
        if not oversized.may_broadcast:
            routed = stage(routed)
    return routed.drop("vector")


def _search_tile(tile: pa.Table) -> pa.Table:
    """Return the neighbour count and most frequent neighbour of each word that has a neighbour in the tile."""
    # Sort so that the best neighbour is always the one with the lowest index.
    words = tile.group_by(["word", "n"], use_threads=False).aggregate([])
    words = words.sort_by([("n", "descending"), ("word", "ascending")])
    queries = tile.filter(pc.invert(tile["resides"]))
    indexed = tile.filter(tile["resides"])
    n_near = np.zeros(len(words), np.int64)
    best = np.full(len(words), len(words))
    if len(queries) and len(indexed):
        query_ids, indexed_ids = (
            pc.index_in(side["word"], words["word"]).to_numpy()
            for side in (queries, indexed)
        )
        depth = tile["path"][0].as_py().count(".")
        packed = [PackedWords.of(side["word"]) for side in (queries, indexed)]
        for state, query_rows, indexed_rows in find_one_edit_pairs(
            packed[0], queries["spent"].to_numpy(), packed[1], depth
        ):
            pair = query_ids[query_rows].astype(np.int64), indexed_ids[
                indexed_rows
            ].astype(np.int64)
            for word_ids, neighbour_ids in (
                [pair] if state == NOTHING else [pair, pair[::-1]]
            ):
                np.add.at(n_near, word_ids, 1)
                np.minimum.at(best, word_ids, neighbour_ids)
    matched = np.flatnonzero(n_near)
    columns = [
        *words.take(matched).columns,
        n_near[matched],
        *words.take(best[matched]).columns[::-1],
    ]
    release_memory()
    return pa.table(columns, ["word", "n", "n_near", "best_n", "best"])


def _resolve_roots(forms: DataFrame) -> LookupTable:
    """Resolve the ``root`` of each ``form`` that is itself a variant, using pointer jumping.

    Counts increase along every chain, so there are no cycles.
    """
    links = LookupTable.of(
        forms.where("form is not null").selectExpr("word as form", "form as root"),
        ["form"],
    )
    while True:
        next_hops = LookupTable(
            links.table.toDF("root", "further"), ["root"], links.size_bytes
        ).join(links.table, "left")
        if next_hops.where("further is not null").isEmpty():
            return links
        links = LookupTable.of(
            next_hops.selectExpr("form", "nvl(further, root) as root"), ["form"]
        )
