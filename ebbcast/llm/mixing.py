"""Mix sources to target weights using Sainte-Laguë apportionment, in pure Spark SQL.

The mix is a sequence of blocks with a fixed word count, split into shards. Blocks (the method's "seats") are
allocated to sources by the highest quotients target / 1, target / 3, target / 5 and so on. The method is house
monotone, so cumulative allocations give integer quotas per shard, and every prefix of the shards is proportional.

Each source's documents form a ring in seeded random order. The seed also selects the starting block, from which
quotas consume consecutive blocks. No word is repeated until all have been used once, and only documents at quota
boundaries are split.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lag,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    struct,
    when,
)

from ebbcast.functions.sql import aggregate, sql_double
from ebbcast.operators.joins import LookupTable, null_safe_join
from ebbcast.operators.ordering import preceding_rows_window, add_row_index
from ebbcast.sources.scratch import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]*"

# Ring offsets use a bucketed prefix sum, so that a source of any size is spread over many tasks.
MIN_RING_BUCKETS = 256
DOCUMENTS_PER_BUCKET = 50_000

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. The mix has ``share`` times the corpus word count and uses each word at most ``max_epochs`` times."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 16
    shard_blocks: int = 1 << 22
    seed: int = 42


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", coalesce(*cases, lit(float(default_weight)))
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked, _ = add_row_index(
            sources.withColumn("unnamed", isnull("source")), ["unnamed", "source"]
        )
        weight = get(
            lit([float(weight) for weight in weights]),
            (col("pos") % len(weights)).cast("int"),
        )
        return ranked.withColumn("weight", weight).drop("unnamed", "pos")

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix, made up of these tables:

    - ``sizes``: each document's ``doc_id``, ``source`` and ``size`` in words.
    - ``targets``: each source's ``source_size`` and ``target``.
    - ``quotas``: the number of ``blocks`` per ``source`` and ``shard``.
    - ``pieces``: document slices of ``taken`` words from ``first_word``, each assigned a ``shard`` and an ``epoch``.

    Null texts have no words and are never sampled. A null source is treated like any other. Rows are deduplicated
    by ``doc_id``, and those with a null id are dropped. The plan depends only on the input rows and the config.
    """

    sizes: DataFrame
    targets: LookupTable
    quotas: DataFrame
    pieces: DataFrame

    @classmethod
    def plan(
        cls, documents: DataFrame, weighting: Weighting, config: MixConfig = MixConfig()
    ) -> MixPlan:
        size = coalesce(
            regexp_count(col("text").cast("string"), lit(WORD_PATTERN)), lit(0)
        ).cast("long")
        rows = documents.select(
            "doc_id", col("source").cast("string").alias("source"), size.alias("size")
        )
        sizes = stage(
            aggregate(
                rows.where("doc_id is not null"),
                ["doc_id"],
                source="min(source)",
                size="min(size)",
            )
        )
        sources = stage(
            weighting(
                aggregate(
                    sizes, ["source"], source_size="sum(size)", documents="count(*)"
                )
            )
        )
        targets = LookupTable.of(capped_targets(sources, config), ["source"])
        num_words, num_docs = targets.table.selectExpr(
            "nvl(sum(target), 0)", "nvl(sum(documents), 0)"
        ).first()
        # Round to whole words first so that the block count does not depend on floating-point summation order.
        quotas = stage(
            apportion(
                targets.table,
                math.ceil(round(num_words) / config.block_words),
                config.shard_blocks,
            )
        )
        doc_offsets = targets.join(
            _ring_offsets(sizes, num_docs, config.seed), rows_per_key="documents"
        )
        return cls(
            sizes,
            targets,
            quotas,
            _select_blocks(doc_offsets, targets.join(quotas), round(num_words), config),
        )

    def report(self) -> DataFrame:
        """Return every document with its source's statistics and the number of words ``taken``, including repeats."""
        words_taken = aggregate(self.pieces, ["doc_id"], taken="sum(taken)")
        return (
            self.targets.join(self.sizes, rows_per_key="documents")
            .join(words_taken, "doc_id", "left")
            .selectExpr(
                "doc_id",
                "size",
                "source_size",
                "target",
                "nvl(taken, 0) as taken",
                "source",
            )
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Build the mix: one row of ``documents`` per piece, with ``text`` sliced to the piece's words.

        Adds ``shard``, ``epoch`` and ``taken``, overwriting any existing columns with those names.
        """
        piece = "struct(shard, epoch, first_word, taken, size)"
        pieces_by_doc = aggregate(
            self.pieces, ["doc_id"], pieces=f"collect_list({piece})"
        )
        unique_docs = documents.select(
            "doc_id", struct("*").alias("row")
        ).dropDuplicates(["doc_id"])
        pieces = unique_docs.join(pieces_by_doc, "doc_id").selectExpr(
            "row", "inline(pieces)"
        )
        words = regexp_extract_all("row.text", lit(WORD_PATTERN + SPACE_PATTERN), 0)
        text_slice = array_join(
            F.slice(words, col("first_word").cast("int") + 1, col("taken").cast("int")),
            "",
        )
        row = col("row").withField(
            "text", when(expr("taken = size"), col("row.text")).otherwise(text_slice)
        )
        for name in ("shard", "epoch", "taken"):
            row = row.withField(name, col(name))
        return pieces.select(row.alias("row")).select("row.*")


def capped_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by ``weight``, capping each source at ``max_epochs`` and redistributing the excess."""
    budget = config.share * sources.selectExpr("nvl(sum(source_size), 0)").first()[0]
    cap = f"double(source_size * {config.max_epochs})"
    scale = 0.0
    while True:
        is_capped = f"weight * {sql_double(scale)} >= {cap}"
        used, weight = sources.selectExpr(
            f"sum(if({is_capped}, {cap}, 0))", f"sum(if({is_capped}, 0, weight))"
        ).first()
        if not weight or (budget - used) / weight <= scale:
            return sources.withColumn(
                "target", expr(f"least(weight * {sql_double(scale)}, {cap})")
            )
        scale = (budget - used) / weight


def apportion(targets: DataFrame, num_blocks: int, shard_blocks: int) -> DataFrame:
    """Compute Sainte-Laguë quotas: ``blocks`` and cumulative ``earlier_blocks`` per ``shard`` and ``source``.

    With n sources and h blocks, a source's allocation lies between its rounded shares of h - n/2 and h + n/2. Only
    quotients in that range are ranked, so the cost does not grow with the block count. Ties go to the first source.
    """
    active_sources = targets.where("target > 0").select("source", "target")
    num_sources, total_target = active_sources.selectExpr(
        "count(*)", "nvl(sum(target), 1)"
    ).first()
    last_shard = max(math.ceil(num_blocks / shard_blocks) - 1, 0)
    share = f"target / {sql_double(total_target)}"
    candidates = (
        active_sources.withColumn(
            "shard", expr(f"explode(sequence(0L, {last_shard}L))")
        )
        .repartition("shard")
        .withColumn("house", expr(f"least((shard + 1) * {shard_blocks}, {num_blocks})"))
        .withColumn(
            "safe",
            expr(f"greatest(floor({share} * (house - {num_sources} / 2)) - 1, 0)"),
        )
        .withColumn(
            "seat",
            expr(
                f"explode(sequence(safe + 1, ceil({share} * (house + {num_sources} / 2)) + 1))"
            ),
        )
    )
    by_shard = Window.partitionBy("shard")
    rank = row_number().over(
        by_shard.orderBy(
            expr("target / (2 * seat - 1)").desc(), asc_nulls_last("source")
        )
    )
    remaining_blocks = col("house") - F.sum(expr("if(seat = safe + 1, safe, 0)")).over(
        by_shard
    )
    ranked = candidates.withColumn("won", rank <= remaining_blocks)
    allocations = aggregate(
        ranked, ["shard", "source"], seats="max(safe) + count_if(won)"
    )
    earlier_blocks = lag("seats", default=0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    quotas = allocations.withColumn("earlier_blocks", earlier_blocks)
    return (
        quotas.withColumn("blocks", expr("seats - earlier_blocks"))
        .drop("seats")
        .where("blocks > 0")
    )


def _ring_offsets(sizes: DataFrame, num_docs: int, seed: int) -> DataFrame:
    """Add each non-empty document's ``offset``: the number of words before it in its source's seeded order."""
    num_buckets = max(MIN_RING_BUCKETS, num_docs // DOCUMENTS_PER_BUCKET)
    hashed = sizes.where("size > 0").withColumn(
        "draw", expr(f"struct(xxhash64(doc_id, {seed}) as hash, doc_id)")
    )
    hashed = hashed.withColumn("arc", expr(f"draw.hash div {2**64 // num_buckets}"))
    bucket_totals = aggregate(hashed, ["source", "arc"], size="sum(size)")
    # Each bucket's starting offset is unioned in as an extra row, which sorts first because its ``draw`` is null.
    bucket_offsets = bucket_totals.withColumn(
        "size", F.sum("size").over(preceding_rows_window(["source"], "arc"))
    )
    offset = coalesce(
        F.sum("size").over(preceding_rows_window(["source", "arc"], "draw")), lit(0)
    )
    doc_offsets = hashed.unionByName(
        bucket_offsets, allowMissingColumns=True
    ).withColumn("offset", offset)
    return doc_offsets.where("draw is not null").select(
        "doc_id", "source", "size", "offset"
    )


def _select_blocks(
    doc_offsets: DataFrame, quotas: DataFrame, num_words: int, config: MixConfig
) -> DataFrame:
    """Intersect document and quota word ranges, both measured around the ring from the seeded starting block.

    The range join uses bins about one quota long, so no join key holds more than a shard.
    """
    first_block = f"pmod(xxhash64(source, {config.seed}), ceil(source_size / {config.block_words}))"
    doc_ranges = (
        doc_offsets.withColumn(
            "start",
            expr(f"pmod(offset - {first_block} * {config.block_words}, source_size)"),
        )
        .withColumn("epoch", expr(f"explode(sequence(0, {config.max_epochs - 1}))"))
        # The document split by the starting block wraps around, so its tail falls at the start of each epoch.
        .withColumn(
            "start",
            expr(
                "explode(filter(array(start, start - source_size), at -> at + size > 0))"
            ),
        )
        .selectExpr(
            *("doc_id", "source", "target", "size", "epoch"),
            "epoch * source_size + start as origin",
            "epoch * source_size + greatest(start, 0) as low",
            "epoch * source_size + least(start + size, source_size) as high",
        )
    )
    quota_ranges = quotas.selectExpr(
        *("source", "target", "shard"),
        f"earlier_blocks * {config.block_words} as quota_low",
        f"(earlier_blocks + blocks) * {config.block_words} as quota_high",
    )
    bin_size = f"ceil(target * {sql_double(config.shard_blocks / max(num_words, 1))} + 1) * {config.block_words}"

    def explode_bins(ranges: DataFrame, low_col: str, high_col: str) -> DataFrame:
        bins = (
            f"sequence({low_col} div ({bin_size}), ({high_col} - 1) div ({bin_size}))"
        )
        return ranges.where("target > 0").withColumn("stretch", explode(expr(bins)))

    binned_quotas = explode_bins(quota_ranges, "quota_low", "quota_high").drop("target")
    joined = null_safe_join(
        explode_bins(doc_ranges, "low", "high"), binned_quotas, ["source", "stretch"]
    )
    overlaps = joined.withColumns(
        {"low": greatest("low", "quota_low"), "high": least("high", "quota_high")}
    )
    return overlaps.where(f"low < high and low div ({bin_size}) = stretch").selectExpr(
        "doc_id",
        "source",
        "size",
        "shard",
        "epoch",
        "low - origin as first_word",
        "high - low as taken",
    )
