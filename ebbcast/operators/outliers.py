"""Outlier removal using interquartile range (IQR) fences, applied sequentially by column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ebbcast.functions.numbers import IQR_MULTIPLIER, OUTER_QUARTILES, fences
from ebbcast.functions.sql import quoted, sql_double, sql_string
from ebbcast.operators.imputation import FillValue, fill_missing
from ebbcast.operators.quantiles import compute_column_quantiles
from ebbcast.sources.tables import create_small_dataframe

REPORT_SCHEMA = """
    step_no int, column_name string, rows_before bigint, q1 double, q3 double,
    lower_fence double, upper_fence double, removed bigint, total_removed_pct double"""


@dataclass(frozen=True)
class Fence:
    """A column's quartiles and outlier bounds. The bounds are ``None`` if the IQR is zero or there are no values.

    A missing value is an outlier if its fill value is one, so rows can be filtered before imputation.
    """

    column: str
    q1: float | None
    q3: float | None
    lower: float | None = None
    upper: float | None = None
    rejects_missing: bool = False

    @property
    def rejects_sql(self) -> str:
        """SQL predicate that is true for outliers and never null. Values equal to a bound are not outliers."""
        if self.lower is None:
            return "false"
        value_sql = f"double({quoted(self.column)})"
        out_of_bounds_sql = f"{value_sql} < {sql_double(self.lower)} or {value_sql} > {sql_double(self.upper)}"
        if self.rejects_missing:
            return f"coalesce({out_of_bounds_sql}, true)"
        return f"if({out_of_bounds_sql}, abs({value_sql}) < double('inf'), false)"


def fit_fences(
    df: DataFrame,
    columns: Sequence[str],
    fill_values: Sequence[FillValue] = (),
    iqr_multiplier: float = IQR_MULTIPLIER,
    exact: bool = True,
) -> list[Fence]:
    """Fit each column's fence on the rows that remain after applying the previous fences.

    Missing values are imputed with their column's fill value; without one they are ignored and their rows kept.
    Each step depends on the previous ones, so there is one aggregation per column. Fences are passed to the next
    step as literals, which keeps each query plan flat and limits its scan to the columns processed so far.
    """
    fitted_fences = []
    for name in columns:
        column_fills = [fill for fill in fill_values if fill.column == name]
        imputed_df = fill_missing(
            drop_outliers(df, fitted_fences).selectExpr(quoted(name)), column_fills
        )
        q1, q3 = compute_column_quantiles(imputed_df, [name], OUTER_QUARTILES, exact)[
            name
        ].values
        if q1 == q3:
            fitted_fences.append(Fence(name, q1, q3))
        else:
            lower, upper = fences(q1, q3, iqr_multiplier)
            fitted_fences.append(
                Fence(
                    name,
                    q1,
                    q3,
                    lower,
                    upper,
                    any(not lower <= fill.value <= upper for fill in column_fills),
                )
            )
    return fitted_fences


def drop_outliers(df: DataFrame, fitted_fences: Sequence[Fence]) -> DataFrame:
    return (
        df.where(" and ".join(f"not {fence.rejects_sql}" for fence in fitted_fences))
        if fitted_fences
        else df
    )


def outlier_column(fitted_fences: Sequence[Fence]) -> Column:
    """Build an expression for the name of the first column whose fence rejects the row, or null if none does."""
    name_exprs = [
        f"if({fence.rejects_sql}, {sql_string(fence.column)}, null)"
        for fence in fitted_fences
    ]
    return expr(f"coalesce({', '.join([*name_exprs, 'string(null)'])})")


def report_outliers(df: DataFrame, fitted_fences: Sequence[Fence]) -> DataFrame:
    """Report input and removed row counts per fence. Each outlier is attributed to the first fence that rejects it."""
    counts_by_column = dict(df.groupBy(outlier_column(fitted_fences)).count().collect())
    total = remaining = sum(counts_by_column.values())
    steps = []
    for step_no, fence in enumerate(fitted_fences, start=1):
        removed = counts_by_column.get(fence.column, 0)
        total_removed_pct = (
            100 * (total - remaining + removed) / total if total else None
        )
        steps.append(
            (
                step_no,
                fence.column,
                remaining,
                fence.q1,
                fence.q3,
                fence.lower,
                fence.upper,
                removed,
                total_removed_pct,
            )
        )
        remaining -= removed
    return create_small_dataframe(df.sparkSession, steps, REPORT_SCHEMA)
