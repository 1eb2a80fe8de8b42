"""Impute missing values with the median for numeric columns and the mode for text columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import IntegralType

from ebbcast.functions.numbers import MEDIAN, finite_sql
from ebbcast.functions.roles import columns_of_type, text_sql
from ebbcast.functions.sql import quoted, replace_columns, sql_double, sql_string
from ebbcast.operators.profiling import profile_labels
from ebbcast.operators.quantiles import compute_column_quantiles

# Fallback fill values for columns in which every value is missing.
DEFAULT_NUMERIC_FILL = 0.0
DEFAULT_TEXT_FILL = "Unknown"


@dataclass(frozen=True)
class FillValue:
    column: str
    value: float | str
    value_count: int
    filled_count: int

    @classmethod
    def of_text(cls, column: str, profile: Row | None) -> FillValue:
        """Build a fill value from a text column's profile, which is ``None`` for an empty table."""
        if profile is None:
            return cls(column, DEFAULT_TEXT_FILL, 0, 0)
        value = DEFAULT_TEXT_FILL if profile.commonest is None else profile.commonest
        return cls(
            column, value, profile.row_count - profile.null_count, profile.null_count
        )


def fit_medians(
    df: DataFrame, columns: Sequence[str], exact: bool = True
) -> list[FillValue]:
    """Compute each column's median fill value, treating null, NaN and infinite values as missing."""
    return [
        FillValue(
            name,
            stats.values[0] if stats.value_count else DEFAULT_NUMERIC_FILL,
            stats.value_count,
            stats.missing_count,
        )
        for name, stats in compute_column_quantiles(df, columns, MEDIAN, exact).items()
    ]


def fit_modes(df: DataFrame, columns: Sequence[str]) -> list[FillValue]:
    """Compute each column's mode, treating only null as missing. Ties go to the smallest value in code-point order."""
    profiles = profile_labels(df, columns)
    return [FillValue.of_text(name, profiles.get(name)) for name in columns]


def fill_missing(
    df: DataFrame, fills: Iterable[FillValue], keep_integers: bool = False
) -> DataFrame:
    """Replace missing values in the given columns, casting numeric columns to double and text columns to string.

    With ``keep_integers``, an integer column keeps its type if its fill value is a whole number.
    """
    integer_cols = columns_of_type(df, IntegralType) if keep_integers else []
    fill_exprs = {}
    for fill in fills:
        if isinstance(fill.value, str):
            fill_exprs[fill.column] = (
                f"coalesce({text_sql(df, fill.column)}, {sql_string(fill.value)})"
            )
        elif fill.column in integer_cols and fill.value.is_integer():
            data_type = df.schema[fill.column].dataType.simpleString()
            fill_exprs[fill.column] = (
                f"coalesce({quoted(fill.column)}, cast({sql_double(fill.value)} as {data_type}))"
            )
        else:
            fill_exprs[fill.column] = (
                f"coalesce({finite_sql(fill.column)}, {sql_double(fill.value)})"
            )
    return replace_columns(df, fill_exprs)
