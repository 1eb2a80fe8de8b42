"""Min-max scaling of numeric columns to the range [0, 1]."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from ebbcast.functions.numbers import finite_sql, min_max_scale_sql
from ebbcast.functions.sql import replace_columns, sql_double


@dataclass(frozen=True)
class ColumnRange:
    """A column's minimum and maximum. Both are ``None`` if the column has no values."""

    column: str
    low: float | None
    high: float | None

    def scale_sql(self, value_sql: str) -> str:
        return min_max_scale_sql(
            value_sql, sql_double(self.low or 0), sql_double(self.high or 0)
        )

    def unscale(self, scaled: Column) -> Column:
        """Convert scaled values back to the column's original units."""
        low, high = self.low or 0.0, self.high or 0.0
        return scaled * (high - low) + low


def fit_ranges(df: DataFrame, columns: Sequence[str]) -> tuple[list[ColumnRange], int]:
    """Return the range of each column's finite values, along with the total row count."""
    min_max_exprs = (
        f"array(min({expr}), max({expr}))" for expr in map(finite_sql, columns)
    )
    row_count, *column_bounds = df.selectExpr("count(*)", *min_max_exprs).collect()[0]
    return [
        ColumnRange(name, *bounds) for name, bounds in zip(columns, column_bounds)
    ], row_count


def scale_columns(df: DataFrame, ranges: Iterable[ColumnRange]) -> DataFrame:
    """Replace each column with its scaled values. NaN and infinite values become null."""
    return replace_columns(
        df,
        {
            col_range.column: col_range.scale_sql(finite_sql(col_range.column))
            for col_range in ranges
        },
    )
