"""Numeric helpers shared by cleaning and evaluation."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ebbcast.functions.sql import quoted, sql_double

Number = TypeVar("Number", float, Column)

OUTER_QUARTILES = (0.25, 0.75)
QUARTILES = (0.25, 0.5, 0.75)
MEDIAN = (0.5,)

# Outlier bounds (Tukey's fences) are this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def finite_sql(name: str) -> str:
    """Return SQL that casts a column to double, replacing NaN and infinite values with null."""
    value = f"double({quoted(name)})"
    return f"if(abs({value}) < double('inf'), {value}, null)"


def finite(name: str) -> Column:
    return expr(finite_sql(name))


def fences(
    q1: Number, q3: Number, multiplier: float = IQR_MULTIPLIER
) -> tuple[Number, Number]:
    margin = (q3 - q1) * multiplier
    return q1 - margin, q3 + margin


def within_iqr_bounds_sql(
    value: str, quartiles: str, multiplier: float = IQR_MULTIPLIER
) -> str:
    """Return SQL that checks a value against the inclusive IQR bounds of [q1, q3]. All values pass if q1 = q3."""
    q1, q3 = f"{quartiles}[0]", f"{quartiles}[1]"
    margin = f"({q3} - {q1}) * {sql_double(multiplier)}"
    return f"{q1} = {q3} or ({value} >= {q1} - {margin} and {value} <= {q3} + {margin})"


def min_max_scale_sql(value: str, low: str, high: str) -> str:
    """Return SQL that scales [low, high] to [0, 1] without clipping. Constant columns yield 0; nulls stay null."""
    return f"case when {high} > {low} then ({value} - {low}) / ({high} - {low}) when {value} is not null then 0D end"
