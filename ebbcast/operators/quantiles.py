"""Exact, linearly interpolated quantiles for datasets of any size, without a global sort.

Spark's ``percentile`` merges all distinct values in one task. Here, each scan instead builds a histogram of
bounded size with the count, min and max of each bucket, which identifies the bucket containing a target rank.
If that bucket has a single distinct value, as it does for most counters, one scan is enough. Otherwise the next
scan subdivides only that bucket; three scans can resolve on the order of a hundred billion distinct values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ebbcast.functions.numbers import finite_sql
from ebbcast.functions.sql import aggregate, sql_double
from ebbcast.operators.joins import LookupTable

# Accuracy of approximate quantiles: the relative rank error is 1 / ESTIMATE_ACCURACY.
ESTIMATE_ACCURACY = 10_000

# Together, these limit the size of the histograms collected to the driver per scan.
FINE_BUCKETS = 1 << 14
COLUMNS_PER_SCAN = 64

# Coarse buckets keep a value's sign, exponent and 11 most significant bits, using Veltkamp splitting.
_CLAMPED = "double(float(if(abs(number) > 1e38D, signum(number) * 1e38D, number)))"
_SPLIT = f"{_CLAMPED} * {sql_double(2**42 + 1)}"
_COARSE_BUCKET = f"{_SPLIT} - ({_SPLIT} - {_CLAMPED})"
_FINE_BUCKET = f"if(count <= {FINE_BUCKETS}, number, floor((number - low) / (high - low) * {FINE_BUCKETS}))"


class Quantiles(NamedTuple):
    value_count: int
    missing_count: int
    values: Sequence[float | None]


class _Bucket(NamedTuple):
    """A histogram bucket of ``size`` values from ``low`` to ``high``. ``before`` counts the values below it."""

    column: str
    before: int
    size: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        if self.low == self.high or rank == self.before:
            return self.low
        return self.high if rank == self.before + self.size - 1 else None


def compute_column_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    exact: bool = True,
) -> dict[str, Quantiles]:
    """Compute the quantiles of each column's finite values. Quantiles are ``None`` if there are no such values.

    With ``exact=False``, a sketch estimates them with a relative rank error of at most 1/10,000, always in one scan.
    """
    compute_fn = _compute_exact_quantiles if exact else _compute_approx_quantiles
    quantiles = {}
    for start in range(0, len(columns), COLUMNS_PER_SCAN):
        quantiles.update(
            compute_fn(rows, columns[start : start + COLUMNS_PER_SCAN], probabilities)
        )
    return quantiles


def small_group_quantiles(
    cells: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute ``quantiles`` of ``number`` for each group with a non-null value. Each group must fit in one task."""
    values_df = cells.where("number is not null")
    sorted_df = aggregate(
        values_df,
        keys,
        value_count="count(*)",
        by_rank="sort_array(collect_list(number))",
    )
    return _interpolate_quantiles(sorted_df, keys, probabilities, rank_type="int")


def large_group_quantiles(
    cells: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    max_groups: int | None = None,
) -> DataFrame:
    """Compute ``quantiles`` of ``number`` for any size and number of groups. Unresolved buckets stay in a DataFrame."""
    values_df = cells.where("number is not null").select(*keys, "number")
    max_ranks = max_groups and max_groups * 2 * len(probabilities)
    ranks_sql = ", ".join(
        f"{round_fn}({pos})"
        for pos in _places(probabilities)
        for round_fn in ("floor", "ceil")
    )

    def preceding_count_sql(partition_cols: Sequence[str]) -> str:
        return f"sum(count) over (partition by {', '.join(partition_cols)} order by low) - count"

    buckets_df = (
        _build_histogram(values_df, keys, _COARSE_BUCKET)
        .selectExpr(
            "*",
            f"{preceding_count_sql(keys)} as before",
            f"sum(count) over (partition by {', '.join(keys)}) value_count",
        )
        .selectExpr("*", f"explode(array_distinct(array({ranks_sql}))) as _rank")
    )
    value_sql = "case when low = high or _rank = before then low when _rank = before + count - 1 then high end"
    search_keys = [*keys, "value_count", "_rank", "before"]
    resolved_dfs = []
    while True:
        matched_df = buckets_df.where(
            "_rank >= before and _rank < before + count"
        ).selectExpr("*", f"{value_sql} as value")
        rank_buckets = LookupTable.of(matched_df, keys, max_ranks)
        resolved_dfs.append(rank_buckets.table.where("value is not null"))
        unresolved = rank_buckets.where("value is null")
        if unresolved.table.isEmpty():
            break
        refined_df = _build_histogram(
            unresolved.join(values_df).where("number between low and high"),
            search_keys,
            _FINE_BUCKET,
        )
        buckets_df = refined_df.selectExpr(
            "* except (before)",
            f"before + {preceding_count_sql(search_keys)} as before",
        )

    ranked_df = reduce(DataFrame.unionByName, resolved_dfs)
    by_rank_df = aggregate(
        ranked_df,
        [*keys, "value_count"],
        by_rank="map_from_entries(collect_list(struct(_rank, value)))",
    )
    return _interpolate_quantiles(by_rank_df, keys, probabilities, rank_type="bigint")


def _build_histogram(
    values_df: DataFrame, keys: Sequence[str], bucket_sql: str
) -> DataFrame:
    bucketed_df = values_df.selectExpr(*keys, "number", f"{bucket_sql} as bucket")
    return aggregate(
        bucketed_df,
        [*keys, "bucket"],
        count="count(*)",
        low="min(number)",
        high="max(number)",
    )


def _places(probabilities: Sequence[float]) -> list[str]:
    return [
        f"(value_count - 1) * {sql_double(probability)}"
        for probability in probabilities
    ]


def _interpolate_quantiles(
    groups_df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    rank_type: str,
) -> DataFrame:
    """Linearly interpolate each quantile between adjacent ``by_rank`` values, matching Spark's ``percentile``."""
    lower_sql, upper_sql = (
        f"by_rank[{rank_type}({round_fn}(at))]" for round_fn in ("floor", "ceil")
    )
    interpolation_sql = f"if({lower_sql} = {upper_sql}, {lower_sql}, (ceil(at) - at) * {lower_sql} + (at - floor(at)) * {upper_sql})"
    positions_sql = ", ".join(_places(probabilities))
    return groups_df.selectExpr(
        *keys,
        f"transform(array({positions_sql}), at -> {interpolation_sql}) as quantiles",
    )


def _compute_approx_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Quantiles]:
    probabilities_sql = f"array({', '.join(map(sql_double, probabilities))})"
    agg_exprs = (
        f"struct(count({expr}), count(*) - count({expr}), percentile_approx({expr}, {probabilities_sql}, {ESTIMATE_ACCURACY}))"
        for expr in map(finite_sql, columns)
    )
    return {
        name: Quantiles(
            value_count, missing_count, values or [None] * len(probabilities)
        )
        for name, (value_count, missing_count, values) in zip(
            columns, rows.selectExpr(*agg_exprs).collect()[0]
        )
    }


def _compute_exact_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Quantiles]:
    counts, positions, rank_buckets = {}, {}, {}
    cells = _stack_cells(rows, [finite_sql(name) for name in columns], "number")
    for name, histogram in zip(
        columns, _fetch_histograms(cells, _COARSE_BUCKET, len(columns))
    ):
        non_null_buckets = histogram.drop_null()
        value_count, row_count = (
            pc.sum(table["count"], min_count=0).as_py()
            for table in (non_null_buckets, histogram)
        )
        counts[name] = value_count, row_count - value_count
        positions[name] = (
            [(value_count - 1) * probability for probability in probabilities]
            if value_count
            else []
        )
        for rank in {
            round_fn(pos)
            for pos in positions[name]
            for round_fn in (math.floor, math.ceil)
        }:
            rank_buckets[name, rank] = _find_rank_bucket(
                non_null_buckets, name, 0, rank
            )
    rank_values = _resolve_rank_values(rows, rank_buckets)

    def interpolate(name: str, pos: float) -> float:
        lower_rank = math.floor(pos)
        upper_rank = math.ceil(pos)
        lower = rank_values[name, lower_rank]
        upper = rank_values[name, upper_rank]
        return (
            lower
            if lower == upper
            else (upper_rank - pos) * lower + (pos - lower_rank) * upper
        )

    null_quantiles = [None] * len(probabilities)
    return {
        name: Quantiles(
            *counts[name],
            [interpolate(name, pos) for pos in positions[name]] or null_quantiles,
        )
        for name in columns
    }


def _resolve_rank_values(
    rows: DataFrame, rank_buckets: dict[tuple[str, int], _Bucket]
) -> dict[tuple[str, int], float]:
    """Recursively refine the bucket for each (column, rank) until its value is known. All buckets share each scan."""
    rank_values = {
        (name, rank): bucket.value_at(rank)
        for (name, rank), bucket in rank_buckets.items()
    }
    unresolved = {
        key: rank_buckets[key] for key, value in rank_values.items() if value is None
    }
    if not unresolved:
        return rank_values
    buckets = sorted(set(unresolved.values()))
    bucket_exprs = [
        f"{finite_sql(b.column)}, {b.size}L, {sql_double(b.low)}, {sql_double(b.high)}"
        for b in buckets
    ]
    cells = _stack_cells(rows, bucket_exprs, "number, count, low, high").where(
        "number >= low and number <= high"
    )
    histograms = dict(
        zip(buckets, _fetch_histograms(cells, _FINE_BUCKET, len(buckets)))
    )
    refined_buckets = {
        (name, rank): _find_rank_bucket(histograms[b], name, b.before, rank)
        for (name, rank), b in unresolved.items()
    }
    return rank_values | _resolve_rank_values(rows, refined_buckets)


def _stack_cells(rows: DataFrame, cells: Sequence[str], fields: str) -> DataFrame:
    stack_args = ", ".join(f"{i}, {cell}" for i, cell in enumerate(cells))
    return rows.selectExpr(
        f"stack({len(cells)}, {stack_args}) as (histogram_no, {fields})"
    )


def _fetch_histograms(
    cells: DataFrame, bucket_sql: str, num_histograms: int
) -> list[pa.Table]:
    buckets = (
        _build_histogram(cells, ["histogram_no"], bucket_sql).toArrow().sort_by("low")
    )
    return [
        buckets.filter(pc.equal(buckets["histogram_no"], i))
        for i in range(num_histograms)
    ]


def _find_rank_bucket(
    histogram: pa.Table, column: str, rank_offset: int, rank: int
) -> _Bucket:
    """Find the bucket containing ``rank``. ``rank_offset`` is the number of values below the histogram's range."""
    cumulative_counts = rank_offset + np.cumsum(histogram["count"].to_numpy())
    index = int(np.searchsorted(cumulative_counts, rank, side="right"))
    size, low, high = (
        histogram[field][index].as_py() for field in ("count", "low", "high")
    )
    return _Bucket(column, int(cumulative_counts[index]) - size, size, low, high)
