"""Infer the timestamp formats of exports that do not declare one."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ebbcast.functions.sql import aggregate
from ebbcast.functions.times import (
    TIME_FORMATS,
    calendar_column_names,
    calendar_sql,
    parse_time_with_format_sql,
)
from ebbcast.operators.joins import LookupTable


@dataclass(frozen=True)
class TimestampFormats:
    """The format index (``spelling_no``) that parses ``time_text`` for each export column, identified by the keys.

    The first format in ``spellings`` that parses all of a column's values is used, so a column of only ambiguous
    dates is parsed month first. The index is null if the column has no values or no format parses every value.
    """

    columns: LookupTable
    spellings: Sequence[str]

    @classmethod
    def fit(
        cls,
        cells_df: DataFrame,
        keys: Sequence[str],
        formats: Sequence[str] = TIME_FORMATS,
    ) -> TimestampFormats:
        """Infer the formats in a single scan that shuffles only a few counts per column and no text."""
        when_clauses = " ".join(
            f"when count({parse_time_with_format_sql('time_text', time_format)}) then {index}"
            for index, time_format in enumerate(formats)
        )
        column_formats_df = aggregate(
            cells_df,
            keys,
            spelling_no=f"case count(time_text) when 0 then null {when_clauses} end",
            value_count="count(time_text)",
            row_count="count(*)",
        )
        return cls(LookupTable.of(column_formats_df, keys), formats)

    def dropped(self) -> DataFrame:
        """Return the columns that produce no calendar features, each with a ``reason``."""
        reason_expr = (
            "if(value_count = 0, 'no_values', 'no_fitting_spelling') as reason"
        )
        return self.columns.table.where("spelling_no is null").selectExpr(
            *self.columns.keys, "value_count", reason_expr
        )

    def transform(self, cells_df: DataFrame) -> DataFrame:
        """Add ``spelling_no``, ``parsed_at`` and the five calendar features, which are prefixed with ``time``."""
        when_clauses = " ".join(
            f"when {index} then {parse_time_with_format_sql('time_text', time_format)}"
            for index, time_format in enumerate(self.spellings)
        )
        joined_df = self.columns.join(
            cells_df, "left", rows_per_key="row_count"
        ).select(*cells_df.columns, "spelling_no")
        parsed_df = joined_df.withColumn(
            "parsed_at", expr(f"case spelling_no {when_clauses} end")
        )
        return parsed_df.withColumns(
            dict(
                zip(calendar_column_names("time"), map(expr, calendar_sql("parsed_at")))
            )
        )
