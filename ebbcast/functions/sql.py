"""Helpers for rendering SQL identifiers and literals.

Every ``Column`` operation is a call into the JVM, so an expression over many columns or keywords is much
faster to build as a single SQL string.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    return f"double('{float(value)!r}')"


def sql_string(text: str) -> str:
    """Return a SQL string literal. Text with special characters is hex-encoded to avoid quoting and escaping issues."""
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w .#/<>-]*", text)
        else f"string(X'{text.encode().hex()}')"
    )


def sql_strings(values: Iterable[str]) -> str:
    return f"cast(array({', '.join(map(sql_string, values))}) as array<string>)"


def replace_columns(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace the given columns with SQL expressions, preserving column order."""
    return rows.selectExpr(
        *(
            f"{expressions.get(name, quoted(name))} as {quoted(name)}"
            for name in rows.columns
        )
    )


def aggregate(rows: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute named SQL aggregates."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{expr} as {quoted(name)}") for name, expr in agg_exprs.items())
    )
