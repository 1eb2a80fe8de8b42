"""Look-back windows and chronological splits.

A window is many times larger than its source row, so windows are built last. Rows are shuffled once into
blocks of consecutive positions, each prefixed with a copy of its look-back rows. Windows are then slices
of a block, and a long series is distributed across tasks as multiple blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from ebbcast.functions.sql import quoted
from ebbcast.limits import task_count
from ebbcast.operators.groups import Groups, GroupSteps, top_n_per_group

LOOK_BACK = 128
BLOCK_ROWS = 1024

# One window each for training, validation and test.
MIN_WINDOWS = 3

MAX_TASK_WINDOWS = 500_000


class Split(NamedTuple):
    """The ranges of window positions in the train, validation and test sets."""

    train: range
    validation: range
    test: range

    @property
    def windows(self) -> range:
        return range(self.train.start, self.test.stop)


@dataclass(frozen=True)
class Windowing:
    """Window and split settings. The test set is held out from the end, then validation from the end of the rest."""

    look_back: int = LOOK_BACK
    test_pct: int = 20
    validation_pct: int = 10

    def __post_init__(self):
        if self.look_back < 1 or not (
            0 < self.test_pct <= 33 and 0 < self.validation_pct <= 50
        ):
            raise ValueError(
                f"{self} would leave a split of {MIN_WINDOWS} windows empty"
            )

    @property
    def min_rows(self) -> int:
        """The minimum series length required for a split."""
        return self.look_back + MIN_WINDOWS

    def too_short(self, row_counts_df: DataFrame) -> DataFrame:
        """Filter the output of ``count_series_rows`` to the series that are too short to split."""
        return row_counts_df.where(f"row_count < {self.min_rows}")

    def split(self, series_rows: int) -> Split:
        if series_rows < self.min_rows:
            raise ValueError(
                f"A series of {series_rows} rows is too short: {self.min_rows} are needed"
            )
        train_validation, test = split_holdout(
            range(self.look_back, series_rows), self.test_pct
        )
        return Split(*split_holdout(train_validation, self.validation_pct), test)

    def with_split_starts(self, df: DataFrame) -> DataFrame:
        """Keep the series that can be split, and add the ``validation_start`` and ``test_start`` of each."""

        def holdout_start(stop_col: str, pct: int) -> Column:
            return expr(
                f"{stop_col} - (({stop_col} - {self.look_back}) * {pct} + 99) div 100"
            )

        return (
            df.where(f"series_rows >= {self.min_rows}")
            .withColumn("test_start", holdout_start("series_rows", self.test_pct))
            .withColumn(
                "validation_start", holdout_start("test_start", self.validation_pct)
            )
        )

    def with_split_name(self, df: DataFrame) -> DataFrame:
        """Keep the rows that are window targets, and add their ``split_name``."""
        split_name = expr(
            "case when pos >= test_start then 'test' when pos >= validation_start then 'validation' end"
        )
        targets_df = self.with_split_starts(df).where(f"pos >= {self.look_back}")
        return targets_df.withColumn(
            "split_name", coalesce(split_name, lit("train"))
        ).drop("test_start", "validation_start")


def split_holdout(positions: range, pct: int) -> tuple[range, range]:
    """Split off the last ``pct`` percent of a range as a holdout, rounded up to a whole number of windows."""
    holdout_start = positions.stop - (len(positions) * pct + 99) // 100
    return range(positions.start, holdout_start), range(holdout_start, positions.stop)


def feature_vector(features: Sequence[str]) -> Column:
    """Combine the feature columns into one array of 32-bit floats."""
    return expr(f"cast(array({', '.join(map(quoted, features))}) as array<float>)")


def add_series_index(
    df: DataFrame, steps: GroupSteps, order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's ``pos`` within its series, and the length of the series as ``series_rows``."""
    return steps.with_totals(
        steps.with_position(df, order_cols), series_rows=count("*")
    )


def index_series_of_any_length(
    df: DataFrame, series_groups: Groups, order_cols: Sequence[str]
) -> DataFrame:
    """Apply ``add_series_index`` to series of any length."""
    return series_groups.apply(
        df, lambda subset_df, steps: add_series_index(subset_df, steps, order_cols)
    )


def count_series_rows(
    df: DataFrame, keys: Sequence[str], count_col: str = "*"
) -> DataFrame:
    """Count the non-null values of ``count_col`` in each series as ``row_count``, which may be 0."""
    return df.groupBy(*keys).agg(count(count_col).alias("row_count"))


def repartition_round_robin(
    df: DataFrame, keys: Sequence[str], chunk_expr: str, num_partitions: int
) -> DataFrame:
    """Repartition by a new ``_task`` column that assigns the numbered chunks of each series round-robin.

    Hash partitioning a few dozen expensive chunks would cause skew, giving some tasks twice the work of others.
    """
    offset_expr = (
        f"pmod(xxhash64({', '.join(keys)}), {num_partitions})" if keys else "0"
    )
    return df.withColumn(
        "_task", expr(f"int(({offset_expr} + {chunk_expr}) % {num_partitions})")
    ).repartitionById(num_partitions, "_task")


def build_overlapping_blocks(
    df: DataFrame, keys: Sequence[str], look_back: int, num_partitions: int
) -> DataFrame:
    """Collect rows with consecutive ``pos`` into ``steps`` arrays, distributed evenly over ``num_partitions``.

    In every block, each step after the first ``look_back`` is the target of one window, and no target is
    in two blocks. A step is a struct of all columns other than ``keys``.
    """
    block_size = max(BLOCK_ROWS, look_back)
    step_struct = struct(
        "pos", *(quoted(name) for name in df.columns if name not in (*keys, "pos"))
    )
    replicated_df = df.selectExpr(
        "*",
        f"explode(sequence(pos div {block_size}, (pos + {look_back}) div {block_size})) as block",
    )
    return (
        repartition_round_robin(replicated_df, keys, "block", num_partitions)
        .groupBy("_task", *keys, "block")
        .agg(
            sort_array(collect_list(step_struct)).alias("steps"),
            count("*").alias("_step_count"),
        )
        .where(f"_step_count > {look_back}")
        .drop("_task", "_step_count")
    )


def build_sliding_windows(
    df: DataFrame, keys: Sequence[str], value_col: str, look_back: int, row_count: int
) -> DataFrame:
    """Return each row that has ``look_back`` preceding rows, with their ``value_col`` in array ``x``, oldest first.

    ``df`` must have consecutive ``pos`` within each series. ``row_count`` sizes the tasks and may be an estimate.
    """
    num_partitions = task_count(
        df.sparkSession, row_count, BLOCK_ROWS, MAX_TASK_WINDOWS
    )
    blocks_df = build_overlapping_blocks(
        df, keys, look_back, num_partitions
    ).withColumn("_values", col("steps")[value_col])
    return blocks_df.select(*keys, "_values", explode_block_targets(look_back)).select(
        *keys, "target.*", expr(f"slice(_values, window_no + 1, {look_back}) as x")
    )


def explode_block_targets(look_back: int) -> Column:
    """Return a generator expression that emits each ``target`` step of a block with its zero-based ``window_no``."""
    return posexplode(expr(f"slice(steps, {look_back + 1}, size(steps))")).alias(
        "window_no", "target"
    )


def get_latest_steps(
    df: DataFrame, keys: Sequence[str], order_col: str, look_back: int
) -> DataFrame:
    """Return one row per series, with up to ``look_back`` of its latest rows as ``steps``, oldest first."""
    step_struct = struct(
        order_col,
        *(quoted(name) for name in df.columns if name not in (*keys, order_col)),
    )
    latest_df = top_n_per_group(df, keys, [desc(order_col)], look_back, "_age")
    return latest_df.groupBy(*keys).agg(
        sort_array(collect_list(step_struct)).alias("steps")
    )


def forecast_moving_average(
    df: DataFrame, value_col: str, look_back: int, row_count: int
) -> DataFrame:
    """Compute a baseline forecast for one series: ``predicted`` is the mean of the previous ``look_back`` values."""
    windows_df = build_sliding_windows(df, [], value_col, look_back, row_count)
    mean = expr(f"aggregate(x, 0D, (total, value) -> total + value) / {look_back}")
    return windows_df.withColumn("predicted", mean).drop("x")
