"""Rule-based feature selection for forecasting, using column names, types and statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from ebbcast.functions.roles import (
    STATUS_KEYWORDS,
    TARGET_KEYWORD_SCORES,
    TIME_KEYWORDS,
    contains_keyword,
    contains_keyword_sql,
    numeric_columns,
    text_columns,
    time_columns,
)
from ebbcast.functions.sql import sql_double, sql_strings
from ebbcast.operators.profiling import (
    ID_LIKE_RATIO,
    profile_cells,
    unpivot_numeric_columns,
    unpivot_text_columns,
)

KEEP_REASONS = ("requested", "time_name", "traffic_name", "status_name", "default")


@dataclass(frozen=True)
class PruningDecision:
    """Whether a column is kept, and why. The defaults describe an unsupported type, such as an array."""

    column: str
    kind: str = "other"
    kept: bool = False
    reason: str = "unsupported_type"


@dataclass(frozen=True)
class PruningRules:
    """Pruning keywords and thresholds. Columns matched by name are always kept; others must pass all content checks."""

    keep: Sequence[str] = ()
    traffic_words: Sequence[str] = tuple(TARGET_KEYWORD_SCORES)
    status_words: Sequence[str] = STATUS_KEYWORDS
    unique_label_words: Sequence[str] = ("class",)
    max_null_ratio: float = 0.7
    min_std_over_range: float = 0.0001
    max_distinct_ratio: float = ID_LIKE_RATIO
    max_mean_length: float = 200
    # The match rate at which a sample of ten values has a 50% chance of containing a pattern match.
    structured_share: float = 0.067

    def keeping(self, *names: str | None) -> PruningRules:
        """Return a copy of the rules that also exempts the given columns from pruning."""
        return replace(
            self, keep=(*self.keep, *(name for name in names if name is not None))
        )

    def reason_by_name(self, name: str, kind: str, is_time: bool) -> str | None:
        """Return the first reason to keep a column without profiling it, or ``None`` if there is none."""
        rule_matches = {
            "requested": name in self.keep,
            "time_name": is_time or contains_keyword(name, TIME_KEYWORDS),
            "traffic_name": kind == "numeric"
            and contains_keyword(name, self.traffic_words),
            "status_name": contains_keyword(name, self.status_words),
        }
        return next(filter(rule_matches.get, rule_matches), None)

    def judge(self, profile_df: DataFrame) -> DataFrame:
        """Add ``kept`` and ``reason`` to each column profile, based on the first matching rule."""

        def name_matches_sql(keywords: Sequence[str]) -> str:
            return contains_keyword_sql("column_name", keywords)

        reason_sql = f"""case
            when array_contains({sql_strings(self.keep)}, column_name) then 'requested'
            when {name_matches_sql(TIME_KEYWORDS)} then 'time_name'
            when column_kind = 'numeric' and {name_matches_sql(self.traffic_words)} then 'traffic_name'
            when {name_matches_sql(self.status_words)} then 'status_name'
            when distinct_count <= 1 then 'constant'
            when null_ratio > {sql_double(self.max_null_ratio)} then 'mostly_null'
            when std_over_range < {sql_double(self.min_std_over_range)} then 'low_variation'
            when distinct_ratio > {sql_double(self.max_distinct_ratio)}
                and not {name_matches_sql(self.unique_label_words)} then 'id_like'
            when mean_length > {sql_double(self.max_mean_length)} then 'long_text'
            when structured_share >= {sql_double(self.structured_share)} then 'structured_text'
            else 'default' end"""
        evaluated_df = profile_df.selectExpr("*", f"{reason_sql} as reason")
        return evaluated_df.selectExpr(
            "*", f"array_contains({sql_strings(KEEP_REASONS)}, reason) as kept"
        )


def evaluate_pruning_rules(
    df: DataFrame, columns: Sequence[str], rules: PruningRules = PruningRules()
) -> list[PruningDecision]:
    """Return a pruning decision for each column. Only columns not already kept by name are profiled."""
    kinds = {name: "numeric" for name in numeric_columns(df, columns)}
    kinds.update({name: "text" for name in text_columns(df, columns)})
    time_cols = time_columns(df, columns)
    reasons = {
        name: rules.reason_by_name(name, kind, name in time_cols)
        for name, kind in kinds.items()
    }
    if cols_to_profile := [name for name, reason in reasons.items() if reason is None]:
        cell_dfs = unpivot_numeric_columns(
            df, numeric_columns(df, cols_to_profile)
        ), unpivot_text_columns(df, text_columns(df, cols_to_profile))
        reasons.update(
            rules.judge(profile_cells(*cell_dfs, ["column_name"]))
            .select("column_name", "reason")
            .collect()
        )

    def build_decision(name: str) -> PruningDecision:
        # An empty table produces no profiles, so treat its columns as constant.
        reason = reasons[name] or "constant"
        return PruningDecision(name, kinds[name], reason in KEEP_REASONS, reason)

    return [
        build_decision(name) if name in kinds else PruningDecision(name)
        for name in columns
    ]
