"""Label encoding for categorical columns and calendar feature extraction for time columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from ebbcast.functions.roles import column, text_sql
from ebbcast.functions.sql import quoted, replace_columns
from ebbcast.functions.times import calendar_column_names, calendar_sql, parse_time_sql
from ebbcast.operators.groups import Groups, join_dictionary
from ebbcast.operators.joins import ROW_OVERHEAD_BYTES, LookupTable
from ebbcast.operators.profiling import unpivot_text_columns
from ebbcast.sources.saved_table import SavedTable
from ebbcast.sources.scratch import stage


@dataclass(frozen=True)
class LabelDictionary:
    """An arbitrarily large lookup table of ``column_name``, ``label`` and ``code``.

    Each column's labels are indexed from 0 in code-point order. ``label_counts`` holds each column's cardinality
    and ``sizes`` its size in bytes, which determines whether its entries can be broadcast.
    """

    table: DataFrame
    label_counts: dict[str, int]
    sizes: dict[str, int]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], save_to: SavedTable | None = None
    ) -> LabelDictionary:
        labels_df = stage(
            unpivot_text_columns(df, columns)
            .selectExpr("column_name", "text as label")
            .dropna()
            .distinct()
        )
        indexed_df = Groups.measure(labels_df, ["column_name"]).apply(
            labels_df,
            lambda subset_df, steps: steps.with_position(subset_df, ["label"]),
        )
        dictionary_df = indexed_df.selectExpr("column_name", "label", "pos as code")
        return cls.of(
            save_to.replace(dictionary_df) if save_to else stage(dictionary_df)
        )

    @classmethod
    def of(cls, dictionary_df: DataFrame) -> LabelDictionary:
        size_bytes = F.sum(octet_length("label") + ROW_OVERHEAD_BYTES)
        stats = (
            dictionary_df.groupBy("column_name").agg(F.count("*"), size_bytes).collect()
        )
        return cls(
            dictionary_df,
            {name: count for name, count, _ in stats},
            {name: size for name, _, size in stats},
        )

    def encode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace labels with codes, preserving nulls. In a column with k known labels, unseen labels get code k."""
        df = replace_columns(df, {name: text_sql(df, name) for name in columns})
        for name in columns:
            default_sql = (
                f"if({quoted(name)} is null, null, {self.label_counts.get(name, 0)})"
            )
            df = self._replace(df, name, "label", "code", default_sql)
        return df

    def decode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace codes with their labels."""
        for name in columns:
            df = self._replace(df, name, "code", "label", "null")
        return df

    def _replace(
        self,
        df: DataFrame,
        name: str,
        key_column: str,
        value_column: str,
        default_sql: str,
    ) -> DataFrame:
        entries_df = self.table.where(col("column_name") == name).selectExpr(
            f"{key_column} as _given", f"{value_column} as _found"
        )
        lookup = LookupTable(entries_df, ["_given"], self.sizes.get(name, 0))
        joined_df = join_dictionary(df.withColumn("_given", column(name)), lookup)
        return replace_columns(
            joined_df, {name: f"coalesce(_found, {default_sql})"}
        ).drop("_given", "_found")


def expand_times(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each time column with its five calendar features, which are null for unparseable values."""
    feature_exprs = {}
    for name in columns:
        feature_exprs.update(
            zip(calendar_column_names(name), calendar_sql(quoted(name)))
        )
    conflicts = sorted(
        set(map(str.lower, feature_exprs)) & set(map(str.lower, df.columns))
    )
    if conflicts:
        raise ValueError(
            f"Calendar features would replace the existing columns {conflicts}; rename those first"
        )
    parsed_df = replace_columns(
        df, {name: parse_time_sql(text_sql(df, name)) for name in columns}
    )
    other_columns = (quoted(name) for name in df.columns if name not in columns)
    return parsed_df.selectExpr(
        *other_columns,
        *(f"{expr} as {quoted(name)}" for name, expr in feature_exprs.items()),
    )
