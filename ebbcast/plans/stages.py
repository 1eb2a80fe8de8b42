"""Standalone jobs for inspecting or running individual stages of the automatic cleaning pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, astuple

from pyspark.sql import DataFrame, SparkSession

from ebbcast.functions.roles import columns_with_roles, numeric_columns
from ebbcast.functions.sql import quoted
from ebbcast.operators.encoding import LabelDictionary, expand_times
from ebbcast.operators.imputation import fill_missing, fit_medians, fit_modes
from ebbcast.operators.outliers import drop_outliers, fit_fences, report_outliers
from ebbcast.operators.pruning import (
    PruningRules,
    PruningDecision,
    evaluate_pruning_rules,
)
from ebbcast.operators.scaling import fit_ranges, scale_columns
from ebbcast.sources.saved_table import Output
from ebbcast.sources.tables import (
    READING_KEYS,
    read_readings,
    read_table,
    create_small_dataframe,
)

TEXT_TO_FILL = (
    "reading_time",
    "connection_status",
    "device_type",
    "service",
    "peer_zone",
    "remark",
)
TEXT_TO_ENCODE = ("connection_status", "device_type", "peer_zone", "remark")

VERDICT_SCHEMA = "column_name string, column_kind string, kept boolean, reason string"


def select_by_role(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = ("time", "traffic")
) -> DataFrame:
    """Select the data columns that match any of ``roles``, inferred from column type and name only.

    The roles are 'numeric', 'text', 'categorical', 'time', 'traffic' and 'status'.
    """
    readings, columns = read_readings(spark, data_dir)
    return readings.select(
        *READING_KEYS, *map(quoted, columns_with_roles(readings, roles, columns))
    )


def prune_columns(
    spark: SparkSession, data_dir: str, rules: PruningRules = PruningRules()
) -> DataFrame:
    """Drop data columns that are not useful for forecasting, preserving the order of the rest."""
    return _prune_readings(spark, data_dir, rules)[0]


def column_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: PruningRules = PruningRules(),
) -> DataFrame:
    """Return the pruning decision and reason for each data column, and save the pruned readings as ``pruned``."""
    pruned_df, decisions = _prune_readings(spark, data_dir, rules)
    Output(spark, output_dir).table("pruned").replace(pruned_df)
    return create_small_dataframe(spark, map(astuple, decisions), VERDICT_SCHEMA)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in every numeric data column with its exact median."""
    numeric_df, numeric_cols = _read_numeric_columns(spark, data_dir)
    return fill_missing(numeric_df, fit_medians(numeric_df, numeric_cols))


def approx_impute_median(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute numeric columns with approximate medians, save the table as ``filled``, and return imputation stats."""
    readings, columns = read_readings(spark, data_dir)
    fills = fit_medians(readings, numeric_columns(readings, columns), exact=False)
    Output(spark, output_dir).table("filled").replace(
        fill_missing(readings, fills, keep_integers=True)
    )
    report = [
        (fill.column, fill.value_count, fill.filled_count, fill.value) for fill in fills
    ]
    return create_small_dataframe(
        spark,
        report,
        "column_name string, value_count bigint, filled_count bigint, fill_value double",
    )


def impute_mode(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = TEXT_TO_FILL
) -> DataFrame:
    """Impute nulls in text columns with each column's mode."""
    readings = read_table(spark, data_dir, "link_readings").select(
        "reading_id", *map(quoted, columns)
    )
    return fill_missing(readings, fit_modes(readings, columns))


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the numeric data columns, then drop IQR outliers one column at a time."""
    numeric_df, numeric_cols = _read_numeric_columns(spark, data_dir)
    fills = fit_medians(numeric_df, numeric_cols)
    return fill_missing(
        drop_outliers(numeric_df, fit_fences(numeric_df, numeric_cols, fills)), fills
    )


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the IQR fences and the number of rows removed for each column."""
    numeric_df, numeric_cols = _read_numeric_columns(spark, data_dir)
    return report_outliers(
        numeric_df,
        fit_fences(numeric_df, numeric_cols, fit_medians(numeric_df, numeric_cols)),
    )


def approx_iqr_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop outliers using approximate quartiles, save the remaining rows as ``survivors``, and report each step.

    Missing values are not imputed and are never treated as outliers.
    """
    readings, columns = read_readings(spark, data_dir)
    fences = fit_fences(readings, numeric_columns(readings, columns), exact=False)
    Output(spark, output_dir).table("survivors").replace(
        drop_outliers(readings, fences)
    )
    return report_outliers(readings, fences).select(
        "step_no", "column_name", "rows_before", "q1", "q3", "removed"
    )


def time_features(
    spark: SparkSession, data_dir: str, time_column: str = "reading_time"
) -> DataFrame:
    """Replace a timestamp string column with hour, weekday, weekend, month and day features."""
    readings = read_table(spark, data_dir, "link_readings")
    return expand_times(
        readings.select("reading_id", quoted(time_column)), [time_column]
    )


def label_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = TEXT_TO_ENCODE,
) -> DataFrame:
    """Label-encode categorical columns in sorted value order, and save the mapping as ``dictionary``."""
    readings = read_table(spark, data_dir, "link_readings").select(
        "reading_id", *map(quoted, columns)
    )
    dictionary = LabelDictionary.fit(
        readings, columns, Output(spark, output_dir).table("dictionary")
    )
    return dictionary.encode(readings, columns)


def label_encode_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode packet addresses in sorted order, at any cardinality, and save the mappings as ``dictionary``."""
    code_columns = {"src_addr": "src_code", "dst_addr": "dst_code"}
    packets = read_table(spark, data_dir, "packets").select("frame_no", *code_columns)
    dictionary = LabelDictionary.fit(
        packets, list(code_columns), Output(spark, output_dir).table("dictionary")
    )
    return dictionary.encode(packets, list(code_columns)).withColumnsRenamed(
        code_columns
    )


def minmax_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale every numeric data column to the range 0 to 1, and save the ranges in the report."""
    numeric_df, numeric_cols = _read_numeric_columns(spark, data_dir)
    ranges, _ = fit_ranges(numeric_df, numeric_cols)
    Output(spark, output_dir).reports.add(
        {"ranges": [asdict(column_range) for column_range in ranges]}
    )
    return scale_columns(numeric_df, ranges)


def _prune_readings(
    spark: SparkSession, data_dir: str, rules: PruningRules
) -> tuple[DataFrame, list[PruningDecision]]:
    readings, columns = read_readings(spark, data_dir)
    decisions = evaluate_pruning_rules(readings, columns, rules)
    return (
        readings.drop(
            *(decision.column for decision in decisions if not decision.kept)
        ),
        decisions,
    )


def _read_numeric_columns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    readings, columns = read_readings(spark, data_dir)
    numeric_cols = numeric_columns(readings, columns)
    return readings.select("reading_id", *map(quoted, numeric_cols)), numeric_cols
