"""Autocorrelation and naive forecast error of a time series at each lag."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ebbcast.functions.sql import aggregate, quoted, sql_double
from ebbcast.limits import task_count
from ebbcast.operators.windows import (
    BLOCK_ROWS,
    LOOK_BACK,
    MAX_TASK_WINDOWS,
    repartition_round_robin,
)


def compute_lag_profile(
    df: DataFrame, value_col: str, max_lag: int = LOOK_BACK
) -> DataFrame:
    """Return one row for each ``lag_no`` up to ``max_lag`` that has at least one pair of values.

    ``df`` must have a contiguous, zero-based ``pos`` and no nulls in ``value_col``. ``autocorrelation`` is the sum of
    lagged products of the mean-centered values divided by their total sum of squares; it is null for a constant
    series. ``repeat_mae`` is the mean absolute error of a naive forecast that predicts the lagged value.

    Values are shuffled once, into overlapping blocks. Pairs are aggregated within each task and never materialized.
    """
    series_df = df.selectExpr("pos", f"double({quoted(value_col)}) as value")
    sum_squares_sql = "if(min(value) < max(value), var_pop(value) * count(*), 0)"
    row_count, mean, sum_squares = series_df.selectExpr(
        "count(*)", "nvl(avg(value), 0)", sum_squares_sql
    ).first()

    block_size = max(BLOCK_ROWS, max_lag)
    num_tasks = task_count(df.sparkSession, row_count, BLOCK_ROWS, MAX_TASK_WINDOWS)
    replicated_df = series_df.selectExpr(
        f"struct(pos, value - {sql_double(mean)} as deviation) as step",
        f"explode(sequence(pos div {block_size}, (pos + {max_lag}) div {block_size})) as block",
    )
    partitioned_df = repartition_round_robin(replicated_df, [], "block", num_tasks)
    blocks_df = aggregate(
        partitioned_df,
        ["_task", "block"],
        run="sort_array(collect_list(step)).deviation",
    )
    targets_df = blocks_df.selectExpr("*", "posexplode(run) as (place, later)").where(
        f"place >= if(block = 0, 1, {max_lag})"
    )
    return aggregate(
        targets_df.selectExpr(
            "*", f"explode(sequence(1, least(place, {max_lag}))) as lag_no"
        ),
        ["lag_no"],
        pair_count="count(*)",
        autocorrelation=f"try_divide(sum(later * run[place - lag_no]), {sql_double(sum_squares)})",
        repeat_mae="avg(abs(later - run[place - lag_no]))",
    )
