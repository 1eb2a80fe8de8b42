"""Row indexes and running aggregates for series of any length.

A window function processes each series in a single task. These operators instead split the series into sorted
slices, process the slices in parallel, and exchange only one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from ebbcast.limits import max_group_rows, task_count
from ebbcast.operators.joins import ROW_OVERHEAD_BYTES, LookupTable
from ebbcast.sources.scratch import stage
from ebbcast.sources.tables import create_small_dataframe

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
RunningAggregate = tuple[Callable[[Column | str], Column], Column]

# Bounds on the target number of rows per sort task.
MIN_SORT_ROWS, MAX_SORT_ROWS = 50_000, 2_000_000


def add_row_index(
    df: DataFrame,
    order_by: Sequence[str],
    index_col: str = "pos",
    row_count: int | None = None,
) -> tuple[DataFrame, int]:
    """Add a contiguous, zero-based row index and return the result with its row count.

    Rows that tie on ``order_by`` get consecutive indexes. The sorted rows are staged so the indexes stay
    stable if an executor is lost. ``row_count`` determines the number of sort partitions and may be an estimate.
    """
    partition_args = (
        []
        if row_count is None
        else [task_count(df.sparkSession, row_count, MIN_SORT_ROWS, MAX_SORT_ROWS)]
    )
    # Include the input partition ID in the range key so that a large run of ties can span many partitions.
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *partition_args, *order_by, "_origin"
    )
    sorted_df = (
        partitioned_df.drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumn("_slice", spark_partition_id())
    )
    return add_presorted_row_index(sorted_df, ["_slice"], index_col)


def add_presorted_row_index(
    df: DataFrame, slice_keys: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Index rows like ``add_row_index``, without sorting. Each slice must be presorted and read by a single task.

    ``slice_keys`` identify and order the slices, and are dropped from the result. A slice is a partition or a file
    split, so collecting one row per slice needs no more driver memory than planning the tasks did.
    """
    staged_df = stage(df.withColumn("_serial", monotonically_increasing_id()))
    slice_stats = sorted(
        staged_df.groupBy(*slice_keys).agg(count("*"), F.min("_serial")).collect()
    )
    *start_indexes, row_count = accumulate(
        (size for *_, size, _ in slice_stats), initial=0
    )
    offsets = [
        (*key, start - min_serial)
        for (*key, _, min_serial), start in zip(slice_stats, start_indexes)
    ]
    schema = StructType([staged_df.schema[key] for key in slice_keys]).add(
        "_shift", "long"
    )
    size_bytes = sum(len(repr(offset)) + ROW_OVERHEAD_BYTES for offset in offsets)
    joined_df = LookupTable(
        create_small_dataframe(df.sparkSession, offsets, schema), slice_keys, size_bytes
    ).join(staged_df)
    return (
        joined_df.withColumn(index_col, expr("_serial + _shift")).drop(
            *slice_keys, "_serial", "_shift"
        ),
        row_count,
    )


def add_long_series_index(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    index_col: str = "pos",
    max_series: int | None = None,
) -> DataFrame:
    """Add a zero-based row index within each series. ``max_series`` is an optional upper bound on the series count."""
    indexed_df, _ = add_row_index(df, [*keys, *order_by], index_col)
    series_offsets = LookupTable.of(
        indexed_df.groupBy(*keys).agg(F.min(index_col).alias("_first")),
        keys,
        max_series,
    )
    return (
        series_offsets.join(indexed_df)
        .withColumn(index_col, col(index_col) - col("_first"))
        .drop("_first")
    )


def preceding_rows_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def add_running_aggregates(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Add running aggregates over the rows with a smaller ``pos`` in each series. The first row gets null."""
    rows_per_slice = max_group_rows(df.sparkSession)
    sliced_df = df.withColumns(
        {
            "_slice": expr(f"pos div {rows_per_slice}"),
            **{name: value for name, (_, value) in aggs.items()},
        }
    )

    def build_window_exprs(window: WindowSpec) -> dict[str, Column]:
        return {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}

    totals_df = sliced_df.groupBy(*keys, "_slice").agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items())
    )
    # Seed each slice with an extra row that aggregates all earlier slices. It sorts first because its pos is null.
    prefix_df = stage(
        totals_df.withColumns(build_window_exprs(preceding_rows_window(keys, "_slice")))
    )
    return (
        sliced_df.unionByName(prefix_df, allowMissingColumns=True)
        .withColumns(
            build_window_exprs(preceding_rows_window([*keys, "_slice"], "pos"))
        )
        .where("pos is not null")
        .drop("_slice")
    )
