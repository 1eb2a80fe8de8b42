"""Per-group operations on heavily skewed data, such as packets grouped by source.

Most groups are small and best handled with one shuffle and window functions. A few may be too large for a
single task. ``Groups`` detects those and applies the same transformation to both kinds: ``SmallGroups`` uses
window functions, while ``LargeGroups`` uses partial aggregates, histograms and range sorts. The results are equal.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    dense_rank,
    expr,
    isnotnull,
    lit,
    mode,
    percentile,
    struct,
    when,
)

from ebbcast.limits import max_group_rows
from ebbcast.operators.joins import LookupTable
from ebbcast.operators.ordering import (
    RunningAggregate,
    add_running_aggregates,
    preceding_rows_window,
    add_long_series_index,
)
from ebbcast.operators.quantiles import large_group_quantiles, small_group_quantiles
from ebbcast.sources.scratch import stage

# Aggregate (text, count) rows to the most frequent text, breaking ties by the smallest value.
TEXT_MODE_SQL = "min(if(text is null, null, struct(-count, text))).text"


@dataclass(frozen=True)
class GroupSteps(ABC):
    """Interface for operations that add columns computed over each row's group."""

    keys: Sequence[str]
    max_groups: int | None = None

    def within(self, *keys: str) -> GroupSteps:
        """Return the same operations for subgroups defined by the additional ``keys``."""
        return type(self)([*self.keys, *keys])

    @abstractmethod
    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates such as ``min`` or ``avg``."""

    @abstractmethod
    def with_quantiles(
        self,
        rows: DataFrame,
        output_col: str,
        value: Column,
        probabilities: Sequence[float],
    ) -> DataFrame:
        """Add an array of exact quantiles, or null if the group has no values."""

    @abstractmethod
    def with_mode(self, rows: DataFrame, output_col: str, text_col: str) -> DataFrame:
        """Add the most frequent non-null text, breaking ties by the smallest value."""

    @abstractmethod
    def with_code(self, rows: DataFrame, output_col: str, label_col: str) -> DataFrame:
        """Encode each label as its zero-based dense rank within the group. Null labels stay null."""

    @abstractmethod
    def with_position(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """Add ``pos``, a consecutive zero-based row index within the group."""

    @abstractmethod
    def with_earlier(
        self, rows: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add running sums, minima or maxima over rows with a smaller ``pos``. The first row gets null."""


class SmallGroups(GroupSteps):
    """Window-based operations for groups that fit in one task. A whole transformation needs only one shuffle."""

    def with_totals(self, rows, **aggregates):
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def with_quantiles(self, rows, output_col, value, probabilities):
        return self.with_totals(
            rows, **{output_col: percentile(value, list(probabilities))}
        )

    def with_mode(self, rows, output_col, text_col):
        return self.with_totals(
            rows, **{output_col: mode(text_col, deterministic=True)}
        )

    def with_code(self, rows, output_col, label_col):
        rank = dense_rank().over(
            Window.partitionBy(*self.keys).orderBy(asc_nulls_last(label_col))
        )
        return rows.withColumn(
            output_col, when(isnotnull(label_col), rank.cast("bigint") - 1)
        )

    def with_position(self, rows, order):
        row_number = F.row_number().over(Window.partitionBy(*self.keys).orderBy(*order))
        return rows.withColumn("pos", row_number.cast("bigint") - 1)

    def with_earlier(self, rows, **aggregates):
        window = preceding_rows_window(self.keys, "pos")
        return rows.withColumns(
            {
                name: agg_func(value).over(window)
                for name, (agg_func, value) in aggregates.items()
            }
        )


class LargeGroups(GroupSteps):
    """Operations for groups of any size. Rows stay distributed, and only aggregates are joined back to them."""

    def with_totals(self, rows, **aggregates):
        return self._attach(rows, _aggregate_groups(rows, self.keys, aggregates))

    def with_quantiles(self, rows, output_col, value, probabilities):
        values_df = rows.select(*self.keys, value.alias("number"))
        quantiles_df = large_group_quantiles(
            values_df, self.keys, probabilities, self.max_groups
        )
        return self._attach(
            rows, quantiles_df.selectExpr(*self.keys, f"quantiles as {output_col}")
        )

    def with_mode(self, rows, output_col, text_col):
        counts_df = rows.groupBy(*self.keys, col(text_col).alias("text")).count()
        return self._attach(
            rows,
            _aggregate_groups(counts_df, self.keys, {output_col: expr(TEXT_MODE_SQL)}),
        )

    def with_code(self, rows, output_col, label_col):
        labels_df = (
            rows.where(isnotnull(label_col)).select(*self.keys, label_col).distinct()
        )
        indexed_df = add_long_series_index(
            labels_df, self.keys, [label_col], output_col, self.max_groups
        )
        # Wrap the join keys in a struct to make the join null-safe.
        join_key = struct(*self.keys, label_col).alias("_entry")
        lookup = LookupTable.of(indexed_df.select(join_key, output_col), ["_entry"])
        return _stage_if_shuffled(
            join_dictionary(rows.select("*", join_key), lookup).drop("_entry"), lookup
        )

    def with_position(self, rows, order):
        return add_long_series_index(rows, self.keys, order, max_series=self.max_groups)

    def with_earlier(self, rows, **aggregates):
        return stage(add_running_aggregates(rows, self.keys, aggregates))

    def _attach(self, rows: DataFrame, summary_df: DataFrame) -> DataFrame:
        lookup = LookupTable.of(summary_df, self.keys, self.max_groups)
        return _stage_if_shuffled(lookup.join(rows, "left"), lookup)


def _stage_if_shuffled(joined_df: DataFrame, lookup: LookupTable) -> DataFrame:
    """Stage the join result if the join requires a shuffle, since later steps rescan it."""
    return joined_df if lookup.may_broadcast else stage(joined_df)


@dataclass(frozen=True)
class Groups:
    """A table's groups, classified by size. The classification stays valid for any subset of its rows."""

    keys: Sequence[str]
    row_count: int
    large_count: int
    large: LookupTable | None

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], max_rows: int | None = None
    ) -> Groups:
        return cls.of_sizes(
            rows.groupBy(*keys).agg(count("*").alias("row_count")), keys, max_rows
        )

    @classmethod
    def of_sizes(
        cls, sizes_df: DataFrame, keys: Sequence[str], max_rows: int | None = None
    ) -> Groups:
        """Build from one row per group with its ``row_count``. A group is large if it exceeds ``max_rows``."""
        max_rows = max_rows or max_group_rows(sizes_df.sparkSession)
        row_count, large_count = sizes_df.selectExpr(
            "sum(row_count)", f"count_if(row_count > {max_rows})"
        ).first()
        if not large_count:
            return cls(keys, row_count or 0, 0, None)
        salt_counts_df = sizes_df.where(f"row_count > {max_rows}").selectExpr(
            *keys, f"ceil(row_count / {max_rows}) as _shares"
        )
        return cls(
            keys,
            row_count,
            large_count,
            LookupTable.of(salt_counts_df, keys, large_count),
        )

    def apply(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame, GroupSteps], DataFrame],
        prepare: Callable[[DataFrame, Groups], DataFrame] = lambda df, _: df,
    ) -> DataFrame:
        """Run ``transform`` on the small and large groups separately and union the results.

        Rows of large groups are staged because they are read several times. Pass only the required columns.
        ``rows`` is evaluated once per size class, so expensive per-row work belongs in ``prepare``, which runs
        before ``transform`` and receives the rows and groups of one size class.
        """
        if self.large is None:
            return transform(prepare(rows, self), SmallGroups(self.keys))
        small_result_df = replace(self, large_count=0, large=None).apply(
            self.large.join(rows, "left_anti"), transform, prepare
        )
        large_df = stage(prepare(self.large.join(rows, "left_semi"), self))
        return small_result_df.unionByName(
            transform(large_df, LargeGroups(self.keys, self.large_count))
        )

    def with_is_large(self, rows: DataFrame) -> DataFrame:
        """Add an ``is_large`` flag indicating whether ``apply`` would route the row to ``LargeGroups``."""
        if self.large is None:
            return rows.withColumn("is_large", lit(False))
        return (
            self.large.join(rows, "left")
            .withColumn("is_large", isnotnull("_shares"))
            .drop("_shares")
        )

    def join(
        self, rows: DataFrame, per_group_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a table of any size with at most one row per group, salting only the large groups."""
        if self.large is None:
            return rows.join(per_group_df, list(self.keys), how)
        salted_df = self.large.join(rows, "left").withColumn(
            "_shares", expr("spark_partition_id() % coalesce(_shares, 1)")
        )
        replicated_df = self.large.join(per_group_df, "left").withColumn(
            "_shares", expr("explode(sequence(0L, coalesce(_shares, 1) - 1))")
        )
        return salted_df.join(replicated_df, [*self.keys, "_shares"], how).drop(
            "_shares"
        )

    def quantiles(
        self, df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
    ) -> DataFrame:
        """Compute ``quantiles`` of the ``number`` column per group, or per subgroup if ``keys`` has extra columns."""
        if self.large is None:
            return small_group_quantiles(df, keys, probabilities)
        small_result_df = small_group_quantiles(
            self.large.join(df, "left_anti"), keys, probabilities
        )
        return small_result_df.unionByName(
            large_group_quantiles(self.large.join(df, "left_semi"), keys, probabilities)
        )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Rows are not shuffled if the aggregates can be broadcast."""
    totals = LookupTable.of(
        _aggregate_groups(rows, keys, {**aggregates, "_size": count("*")}), keys
    )
    if totals.may_broadcast:
        return totals.join(rows).drop("_size")
    groups = Groups.of_sizes(totals.table.selectExpr(*keys, "_size as row_count"), keys)
    return groups.apply(rows, lambda df, steps: steps.with_totals(df, **aggregates))


def join_dictionary(rows: DataFrame, lookup: LookupTable) -> DataFrame:
    """Left-join a lookup table that may have nearly as many rows as the input."""
    if lookup.may_broadcast:
        return rows.join(broadcast(lookup.table), list(lookup.keys), "left")
    return Groups.measure(rows, lookup.keys).join(rows, lookup.table, "left")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a large group shuffles at most ``n`` rows per task.
    This holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, which is 1000 by default.
    """
    ranked_df = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(f"{rank_col} <= {n}")


def _aggregate_groups(
    rows: DataFrame, keys: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
