"""Automatically clean a table and convert it to numeric features scaled between 0 and 1.

Six stages run in order, each fitted on the previous stage's output: prune columns, impute missing values,
drop outliers, expand time columns, encode labels, scale. Fitting runs aggregations and stores a few statistics
per column. Transforming is a lazy projection and filter, so it also works on later batches and streams.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from ebbcast.concurrency import run_concurrently
from ebbcast.functions.numbers import IQR_MULTIPLIER
from ebbcast.functions.roles import numeric_columns, text_columns, time_columns
from ebbcast.functions.sql import aggregate, quoted, replace_columns, sql_strings
from ebbcast.functions.times import (
    CALENDAR_PARTS,
    calendar_column_names,
    calendar_sql,
    parse_time_sql,
)
from ebbcast.operators.encoding import LabelDictionary, expand_times
from ebbcast.operators.imputation import FillValue, fill_missing, fit_medians
from ebbcast.operators.outliers import Fence, drop_outliers, fit_fences, outlier_column
from ebbcast.operators.profiling import (
    HIGH_MISSING_PCT,
    profile_labels,
    unpivot_text_columns,
    count_text_values,
)
from ebbcast.operators.pruning import (
    PruningRules,
    PruningDecision,
    evaluate_pruning_rules,
)
from ebbcast.operators.scaling import ColumnRange, fit_ranges
from ebbcast.sources.files import Journal
from ebbcast.sources.saved_table import SavedTable

# A label dictionary within both limits is inlined in the query plan as a literal. Larger ones are joined as tables.
MAX_INLINE_LABELS = 256
MAX_INLINE_LABEL_BYTES = 64 << 10


@dataclass(frozen=True)
class CleaningModel:
    """The fitted state of all six cleaning stages.

    ``expanded`` lists the time columns that become calendar features. ``labels`` holds the inlined dictionaries
    and ``dictionary`` the table-backed ones. ``ranges`` has one entry per feature, in feature order.
    """

    input_rows: int
    clean_rows: int
    verdicts: list[PruningDecision]
    fills: list[FillValue]
    fences: list[Fence]
    expanded: list[str]
    labels: dict[str, list[str]]
    dictionary: LabelDictionary | None
    ranges: list[ColumnRange]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        rules: PruningRules = PruningRules(),
        iqr_multiplier: float = IQR_MULTIPLIER,
        exact: bool = True,
    ) -> CleaningModel:
        """Fit on ``columns`` of ``df``, which is scanned several times; stage it first if it is expensive to compute.

        ``exact=False`` uses approximate medians and quartiles, with one scan for each.
        """
        # Outlier detection does not depend on text columns, so numeric and text columns can be fitted concurrently.
        numeric_fit, text_fit = run_concurrently(
            df.sparkSession,
            lambda: _fit_numeric_columns(
                df, numeric_columns(df, columns), rules, iqr_multiplier, exact
            ),
            lambda: _fit_text_columns(df, text_columns(df, columns), rules),
        )
        decisions = {
            decision.column: decision
            for decision in numeric_fit.verdicts + text_fit.verdicts
        }
        fills = numeric_fit.fills + text_fit.fills

        clean_df = fill_missing(drop_outliers(df, numeric_fit.fences), fills)
        (numeric_ranges, clean_row_count), (labels, calendar_ranges), dictionary = (
            run_concurrently(
                df.sparkSession,
                lambda: fit_ranges(
                    clean_df, [fill.column for fill in numeric_fit.fills]
                ),
                lambda: _fit_labels_and_times(
                    clean_df, text_fit.with_few_labels, text_fit.times
                ),
                lambda: (
                    LabelDictionary.fit(clean_df, text_fit.with_many_labels)
                    if text_fit.with_many_labels
                    else None
                ),
            )
        )
        label_counts = {name: len(values) for name, values in labels.items()} | (
            dictionary.label_counts if dictionary else {}
        )
        code_ranges = [
            ColumnRange(name, 0.0, max(count - 1.0, 0.0))
            for name, count in label_counts.items()
        ]
        column_ranges = sorted(
            numeric_ranges + code_ranges,
            key=lambda col_range: columns.index(col_range.column),
        )
        return cls(
            input_rows=(
                fills[0].value_count + fills[0].filled_count
                if fills
                else clean_row_count
            ),
            clean_rows=clean_row_count,
            verdicts=[decisions.get(name) or PruningDecision(name) for name in columns],
            fills=fills,
            fences=numeric_fit.fences,
            expanded=list(calendar_ranges),
            labels=labels,
            dictionary=dictionary,
            ranges=column_ranges
            + [
                col_range for ranges in calendar_ranges.values() for col_range in ranges
            ],
        )

    @property
    def feature_names(self) -> list[str]:
        """Retained columns in table order, followed by the calendar features of each expanded time column."""
        return [col_range.column for col_range in self.ranges]

    @property
    def target_candidates(self) -> list[str]:
        """Feature names, excluding calendar features."""
        return self.feature_names[
            : len(self.ranges) - len(CALENDAR_PARTS) * len(self.expanded)
        ]

    @property
    def high_missing(self) -> list[str]:
        """Retained columns whose percentage of imputed values exceeds the ``HIGH_MISSING_PCT`` warning threshold."""
        return [
            fill.column
            for fill in self.fills
            if 100 * fill.filled_count > HIGH_MISSING_PCT * self.input_rows
        ]

    def range_of(self, feature: str) -> ColumnRange:
        return self.ranges[self.feature_names.index(feature)]

    def transform(self, df: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
        """Drop outliers and return the unchanged ``passthrough`` columns followed by the cleaned features."""
        return self._features(drop_outliers(df, self.fences), passthrough)

    def transform_all(
        self, df: DataFrame, passthrough: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``transform``, but keep outliers and record their first out-of-bounds column in ``outlier_column``."""
        return self._features(
            df.withColumn("outlier_column", outlier_column(self.fences)),
            [*passthrough, "outlier_column"],
        )

    def _features(self, df: DataFrame, passthrough: Sequence[str]) -> DataFrame:
        # A passthrough column may also be a feature input, so preserve its original value under a temporary alias.
        aliases = {
            f"_kept_{index}": quoted(name) for index, name in enumerate(passthrough)
        }
        source_columns = (quoted(fill.column) for fill in self.fills)
        projected_df = df.selectExpr(
            *(f"{name} as {alias}" for alias, name in aliases.items()), *source_columns
        )
        # array_position returns 0 for an unseen label, so pmod assigns it the code after the last known one.
        code_exprs = {
            name: f"pmod(array_position({sql_strings(labels)}, {quoted(name)}) - 1, {len(labels) + 1})"
            for name, labels in self.labels.items()
        }
        encoded_df = replace_columns(fill_missing(projected_df, self.fills), code_exprs)
        if self.expanded:
            encoded_df = expand_times(encoded_df, self.expanded)
        if self.dictionary:
            encoded_df = self.dictionary.encode(
                encoded_df, sorted(self.dictionary.label_counts)
            )
        scale_exprs = (
            f"{col_range.scale_sql(quoted(col_range.column))} as {quoted(col_range.column)}"
            for col_range in self.ranges
        )
        return encoded_df.selectExpr(
            *(f"{alias} as {name}" for alias, name in aliases.items()), *scale_exprs
        )

    def shapes(self) -> list[tuple[str, int, int]]:
        """Return the stage name, row count and column count for each stage."""
        return [
            ("loaded", self.input_rows, len(self.verdicts)),
            ("pruned", self.input_rows, len(self.fills)),
            ("filtered", self.clean_rows, len(self.fills)),
            ("final", self.clean_rows, len(self.ranges)),
        ]

    def report(self) -> dict[str, Any]:
        """Summarize how cleaning changed the table that the model was fitted on."""
        drop_reasons = {
            decision.column: decision.reason
            for decision in self.verdicts
            if not decision.kept
        }
        used_columns = {*self.feature_names, *self.expanded}
        drop_reasons.update(
            {
                fill.column: "unparsed_time"
                for fill in self.fills
                if fill.column not in used_columns
            }
        )
        return {
            "shapes": {
                stage: {"rows": num_rows, "columns": num_cols}
                for stage, num_rows, num_cols in self.shapes()
            },
            "dropped_columns": drop_reasons,
            "filled_values": {
                fill.column: fill.filled_count
                for fill in self.fills
                if fill.filled_count
            },
            "high_missing": self.high_missing,
            "removed_rows": self.input_rows - self.clean_rows,
            "features": self.feature_names,
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted state under ``path``, superseding any earlier version."""
        journal = Journal(spark, path)
        version = journal.next_number()
        state = {name: getattr(self, name) for name in _PLAIN_FIELDS}
        state.update(
            {
                name: [asdict(item) for item in getattr(self, name)]
                for name in _RECORD_FIELDS
            }
        )
        state["dictionary"] = f"dictionary-{version}" if self.dictionary else None
        if self.dictionary:
            SavedTable(spark, f"{path}/{state['dictionary']}").replace(
                self.dictionary.table
            )
        journal.add(state, version)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CleaningModel:
        state = Journal(spark, path).latest()
        if state is None:
            raise FileNotFoundError(f"No fitted cleaning has been saved at {path}")
        fields = {name: state[name] for name in _PLAIN_FIELDS}
        fields.update(
            {
                name: [record_cls(**item) for item in state[name]]
                for name, record_cls in _RECORD_FIELDS.items()
            }
        )
        dictionary_df = (
            state["dictionary"]
            and SavedTable(spark, f"{path}/{state['dictionary']}").read()
        )
        return cls(
            dictionary=dictionary_df and LabelDictionary.of(dictionary_df), **fields
        )


_PLAIN_FIELDS = ("input_rows", "clean_rows", "expanded", "labels")
_RECORD_FIELDS = {
    "verdicts": PruningDecision,
    "fills": FillValue,
    "fences": Fence,
    "ranges": ColumnRange,
}


class _NumericFit(NamedTuple):
    verdicts: list[PruningDecision]
    fills: list[FillValue]
    fences: list[Fence]


class _TextFit(NamedTuple):
    verdicts: list[PruningDecision]
    fills: list[FillValue]
    times: list[str]
    with_few_labels: list[str]
    with_many_labels: list[str]


def _fit_numeric_columns(
    df: DataFrame,
    columns: Sequence[str],
    rules: PruningRules,
    iqr_multiplier: float,
    exact: bool,
) -> _NumericFit:
    decisions = evaluate_pruning_rules(df, columns, rules)
    retained_columns = [decision.column for decision in decisions if decision.kept]
    fills = fit_medians(df, retained_columns, exact)
    return _NumericFit(
        decisions, fills, fit_fences(df, retained_columns, fills, iqr_multiplier, exact)
    )


def _fit_text_columns(
    df: DataFrame, columns: Sequence[str], rules: PruningRules
) -> _TextFit:
    decisions = evaluate_pruning_rules(df, columns, rules)
    retained_columns = [decision.column for decision in decisions if decision.kept]
    profiles = profile_labels(df, retained_columns)
    datetime_columns = time_columns(df, retained_columns)
    categorical_columns = [
        name for name in retained_columns if name not in datetime_columns
    ]
    inline_columns = [
        name
        for name in categorical_columns
        if name not in profiles or _can_inline_labels(profiles[name])
    ]
    fills = [FillValue.of_text(name, profiles.get(name)) for name in retained_columns]
    return _TextFit(
        decisions,
        fills,
        datetime_columns,
        inline_columns,
        [name for name in categorical_columns if name not in inline_columns],
    )


def _can_inline_labels(profile: Row) -> bool:
    return (
        profile.distinct_count <= MAX_INLINE_LABELS
        and profile.label_bytes <= MAX_INLINE_LABEL_BYTES
    )


def _fit_labels_and_times(
    clean_df: DataFrame,
    categorical_columns: Sequence[str],
    datetime_columns: Sequence[str],
) -> tuple[dict[str, list[str]], dict[str, list[ColumnRange]]]:
    """Return sorted labels for low-cardinality columns and calendar feature ranges for fully parseable time columns."""
    is_time = f"array_contains({sql_strings(datetime_columns)}, column_name)"
    values_df = count_text_values(
        unpivot_text_columns(clean_df, [*categorical_columns, *datetime_columns])
    ).selectExpr(
        "column_name",
        f"if({is_time}, null, text) as label",
        f"{parse_time_sql('text')} as time",
    )
    agg_exprs = {"labels": "sort_array(collect_list(label))"}
    if datetime_columns:
        ranges_sql = ", ".join(
            f"array(min({part}), max({part}))" for part in calendar_sql("time")
        )
        agg_exprs.update(
            all_parse="count(time) = count(*)", spans=f"array({ranges_sql})"
        )
    stats = {
        row.column_name: row
        for row in aggregate(values_df, ["column_name"], **agg_exprs).collect()
    }
    calendar_ranges = {
        name: [
            ColumnRange(feature, *bounds)
            for feature, bounds in zip(calendar_column_names(name), stats[name].spans)
        ]
        for name in datetime_columns
        if name in stats and stats[name].all_parse
    }
    return {
        name: stats[name].labels if name in stats else []
        for name in categorical_columns
    }, calendar_ranges
