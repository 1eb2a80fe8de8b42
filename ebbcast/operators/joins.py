"""Skew-aware joins between a DataFrame and its per-group aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    lit,
    octet_length,
    struct,
    to_json,
)

from ebbcast.limits import max_broadcast_bytes, max_group_rows
from ebbcast.sources.scratch import stage

# Estimated hash table overhead per broadcast row.
ROW_OVERHEAD_BYTES = 64

# Lookup tables known to have at most this many rows are inlined in the query plan.
TINY_TABLE_ROWS = 256

# Number of buckets used to group IDs, and the maximum number of ranges they are merged into.
ID_CELLS, ID_RANGES = 4096, 32


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null join keys as equal, as ``groupBy`` does."""
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    join_condition = expr(
        " and ".join(f"`{key}` <=> {alias}" for key, alias in aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def build_id_range_filter(df: DataFrame, id_col: str) -> Column:
    """Build a predicate that covers all IDs with a few ranges, so scans can skip the files between them."""
    min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return lit(False)
    buckets_df = df.groupBy(
        expr(f"{id_col} div {(max_id - min_id) // ID_CELLS + 1}")
    ).agg(F.min(id_col), F.max(id_col))
    id_ranges = sorted(row[1:] for row in buckets_df.collect())
    gaps = [
        (prev_range[1], next_range[0]) for prev_range, next_range in pairwise(id_ranges)
    ]
    largest_gaps = sorted(
        nlargest(ID_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [min_id, *(bound for gap in largest_gaps for bound in gap), max_id]
    return expr(
        " or ".join(
            f"{id_col} >= {low} and {id_col} <= {high}"
            for low, high in zip(bounds[::2], bounds[1::2])
        )
    )


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table with its join keys and estimated size."""

    table: DataFrame
    keys: Sequence[str]
    size_bytes: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], max_rows: int | None = None
    ) -> LookupTable:
        """Materialize ``df`` and estimate its size. Inline it if ``max_rows`` is small enough; otherwise stage it."""
        if max_rows is not None and max_rows <= TINY_TABLE_ROWS:
            arrow_table = df.toArrow()
            local_df = df.sparkSession.createDataFrame(arrow_table, df.schema)
            return cls(
                local_df,
                keys,
                arrow_table.nbytes + arrow_table.num_rows * ROW_OVERHEAD_BYTES,
            )
        staged_df = stage(df)
        size_bytes = staged_df.agg(
            F.sum(octet_length(to_json(struct("*"))) + ROW_OVERHEAD_BYTES)
        ).first()[0]
        return cls(staged_df, keys, size_bytes or 0)

    def where(self, condition: str) -> LookupTable:
        return replace(self, table=self.table.where(condition))

    @property
    def may_broadcast(self) -> bool:
        return self.size_bytes <= max_broadcast_bytes(self.table.sparkSession)

    def join(
        self, df: DataFrame, how: str = "inner", rows_per_key: str | None = None
    ) -> DataFrame:
        """Use a broadcast join if the table is small enough; otherwise use a shuffle join, salting only skewed keys.

        Skew is detected from ``rows_per_key``, a SQL expression over the lookup table, or else by counting ``df``.
        """
        if self.may_broadcast:
            return null_safe_join(df, broadcast(self.table), self.keys, how)
        skewed_keys = self._large_keys(df, rows_per_key)
        if not skewed_keys.size_bytes:
            return null_safe_join(df, self.table, self.keys, how)
        salt_counts_df = (
            broadcast(skewed_keys.table)
            if skewed_keys.may_broadcast
            else skewed_keys.table
        )
        # Salt by partition ID because, unlike a random salt, it is stable across task retries.
        salted_df = null_safe_join(df, salt_counts_df, self.keys, "left").withColumn(
            "_salt", expr("spark_partition_id() % coalesce(_salt, 1)")
        )
        replicated_df = null_safe_join(
            self.table, salt_counts_df, self.keys, "left"
        ).withColumn("_salt", expr("explode(sequence(0L, coalesce(_salt, 1) - 1))"))
        return null_safe_join(
            salted_df, replicated_df, [*self.keys, "_salt"], how
        ).drop("_salt")

    def _large_keys(self, df: DataFrame, rows_per_key: str | None) -> LookupTable:
        """Return the keys that exceed the per-task row limit, with the number of salts for each."""
        limit = max_group_rows(df.sparkSession)
        if rows_per_key is None:
            counts_df = df.groupBy(*self.keys).agg(count("*").alias("_rows"))
        else:
            counts_df = self.table.select(*self.keys, expr(rows_per_key).alias("_rows"))
        skewed_df = counts_df.where(f"_rows > {limit}").select(
            *self.keys, expr(f"ceil(_rows / {limit}) as _salt")
        )
        return LookupTable.of(skewed_df, self.keys)
