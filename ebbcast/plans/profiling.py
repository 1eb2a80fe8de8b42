"""Column profiling reports for traffic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbcast.functions.roles import (
    categorical_columns,
    numeric_columns,
    string_columns,
    time_columns,
)
from ebbcast.operators import profiling
from ebbcast.sources.tables import read_readings, read_table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the statistics used to decide whether to prune each data column of the link readings."""
    return profiling.profile_columns(*read_readings(spark, data_dir)).select(
        "column_name",
        "column_kind",
        "distinct_count",
        "null_ratio",
        "distinct_ratio",
        "value_range",
        "std_over_range",
        "mean_length",
    )


def pattern_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each string column's match rate for URL, address, markup, date and time patterns."""
    readings, columns = read_readings(spark, data_dir)
    return profiling.scan_patterns(readings, string_columns(readings, columns))


def sampled_pattern_check(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 42
) -> DataFrame:
    """Flag structured text columns from a small sample of each. May give false negatives, but no false positives."""
    readings, columns = read_readings(spark, data_dir)
    sample_results = profiling.sample_patterns(
        readings, string_columns(readings, columns), "reading_id", size, seed
    )
    return sample_results.withColumnRenamed("row_ids", "reading_ids")


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's missing values, and flag columns with more than 10% missing."""
    return profiling.report_missing(*read_readings(spark, data_dir))


def cardinality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values of each categorical column, and flag those with too many for label encoding."""
    readings, columns = read_readings(spark, data_dir)
    return profiling.report_cardinality(
        readings, categorical_columns(readings, columns)
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect constant and ID-like columns in a packet capture that is too large for exact distinct counts."""
    packets = read_table(spark, data_dir, "packets")
    return profiling.estimate_cardinality(packets, packets.columns)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of every numeric data column."""
    readings, columns = read_readings(spark, data_dir)
    return profiling.summarize_numeric_columns(
        readings, numeric_columns(readings, columns)
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which string columns with date or time names parse fully as timestamps.

    Cleaning drops such a column if even one value fails to parse.
    """
    readings, columns = read_readings(spark, data_dir)
    return profiling.report_time_parsing(
        readings, time_columns(readings, string_columns(readings, columns))
    )
