"""Jobs that transform raw traffic tables into clean, all-numeric tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ebbcast.concurrency import run_concurrently
from ebbcast.operators.cleaning import CleaningModel
from ebbcast.operators.grouped_cleaning import clean_groups
from ebbcast.operators.ordering import add_row_index
from ebbcast.operators.profiling import (
    unpivot_numeric_columns,
    summarize_numeric_columns,
)
from ebbcast.plans.capture import PACKET_SERIES
from ebbcast.sources.saved_table import Output
from ebbcast.sources.tables import read_readings, read_table, create_small_dataframe


def clean_packet_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform a raw packet capture into the indexed, all-numeric input table for forecasting.

    Saves the table as CSV with a header in ``clean_packets`` and the fitted state in ``cleaning``. The report
    contains the table's size and summary statistics.
    """
    output = Output(spark, output_dir)
    packets_df = read_table(spark, data_dir, "packets")
    cleaning = PACKET_SERIES.fit_cleaning(packets_df)
    features = cleaning.feature_names
    indexed_df, _ = add_row_index(
        cleaning.transform(packets_df, ["frame_no"]),
        ["frame_no"],
        row_count=cleaning.clean_rows,
    )
    saved_df, statistics = run_concurrently(
        spark,
        lambda: output.table("clean_packets").replace(
            indexed_df.select("pos", "frame_no", *features), "csv"
        ),
        lambda: summarize_numeric_columns(indexed_df, features).collect(),
    )
    cleaning.save(spark, output.folder("cleaning"))
    output.reports.add(
        {**cleaning.report(), "statistics": [row.asDict() for row in statistics]}
    )
    return saved_df


def clean_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the packets of each source address as a separate dataset, handling skew between sources."""
    packets_df = read_table(spark, data_dir, "packets").where("src_addr is not null")
    return clean_groups(packets_df, ["src_addr"], ["frame_no"], PACKET_SERIES.features)


def clean_traffic_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the link readings automatically, and return one row per retained reading and feature.

    Saves the wide table as ``clean_readings``, the fitted state in ``cleaning``, and a report of what was
    dropped, imputed and removed.
    """
    output = Output(spark, output_dir)
    readings_df, columns = read_readings(spark, data_dir)
    cleaning = CleaningModel.fit(readings_df, columns)
    clean_df = output.table("clean_readings").replace(
        cleaning.transform(readings_df, ["reading_id", "link_id"])
    )
    cleaning.save(spark, output.folder("cleaning"))
    output.reports.add(cleaning.report())
    return _unpivot_features(clean_df, cleaning)


def apply_saved_preprocessing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fit_before: str = "2025-03-05",
) -> DataFrame:
    """Fit the cleaning model on readings that arrived before ``fit_before``, and apply it unchanged to later ones.

    Later rows do not leak into the fit. None of them is dropped, and their scaled values may fall outside [0, 1].
    """
    model_dir = Output(spark, output_dir).folder("cleaning")
    readings_df, columns = read_readings(spark, data_dir)
    is_before_cutoff = col("arrived_at") < lit(fit_before).cast("timestamp_ntz")
    CleaningModel.fit(readings_df.where(is_before_cutoff), columns).save(
        spark, model_dir
    )

    cleaning = CleaningModel.load(spark, model_dir)
    holdout_df = readings_df.where(~is_before_cutoff & lit(cleaning.input_rows > 0))
    return _unpivot_features(
        cleaning.transform_all(holdout_df, ["reading_id"]), cleaning
    )


def shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts after each stage of cleaning the link readings."""
    shapes = CleaningModel.fit(*read_readings(spark, data_dir)).shapes()
    stages = [(stage_no, *shape) for stage_no, shape in enumerate(shapes, start=1)]
    return create_small_dataframe(
        spark,
        stages,
        "stage_no int, stage_name string, row_count bigint, column_count int",
    )


def _unpivot_features(clean_df: DataFrame, cleaning: CleaningModel) -> DataFrame:
    cells_df = unpivot_numeric_columns(clean_df, cleaning.feature_names, ["reading_id"])
    return cells_df.selectExpr(
        "reading_id", "column_name as feature_name", "number as scaled"
    )
