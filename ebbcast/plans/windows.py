"""Jobs that order series, build look-back windows and split them chronologically."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbcast.concurrency import run_concurrently
from ebbcast.functions.numbers import finite
from ebbcast.operators.cleaning import CleaningModel
from ebbcast.operators.evaluation import build_scorecard
from ebbcast.operators.groups import Groups
from ebbcast.operators.ordering import add_row_index
from ebbcast.operators.outliers import drop_outliers, fit_fences
from ebbcast.operators.scaling import fit_ranges, scale_columns
from ebbcast.operators.windows import (
    LOOK_BACK,
    Windowing,
    feature_vector,
    split_holdout,
    index_series_of_any_length,
    count_series_rows,
    build_sliding_windows,
    forecast_moving_average,
)
from ebbcast.plans.capture import PACKET_SERIES, load_capture_series
from ebbcast.sources.saved_table import Output
from ebbcast.sources.scratch import stage
from ebbcast.sources.tables import read_readings, read_table, create_small_dataframe

SPLIT_SUMMARY_SCHEMA = """
    split_name string, window_count bigint, share_pct double, first_pos bigint, last_pos bigint,
    look_back int, feature_count int"""

# Adjacent windows are nearly identical, so they compress better without dictionary encoding. Queries never filter on
# values inside a window, so Parquet statistics for them would only add overhead.
WINDOW_FILE_OPTIONS = {
    f"parquet.{option}#x.list.element.list.element": False
    for option in (
        "enable.dictionary",
        "column.statistics.enabled",
        "size.statistics.enabled",
    )
}


def row_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each packet a contiguous, zero-based row index in capture order."""
    indexed_df, _ = add_row_index(
        read_table(spark, data_dir, "packets").select("frame_no", "rel_time"),
        ["frame_no"],
    )
    return indexed_df.select("pos", "frame_no", "rel_time")


def assemble_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble each cleaned reading into a float32 feature vector. The report lists the features in vector order."""
    readings, columns = read_readings(spark, data_dir)
    cleaning_model = CleaningModel.fit(readings, columns)
    Output(spark, output_dir).reports.add(cleaning_model.report())
    cleaned_df = cleaning_model.transform(readings, ["reading_id", "link_id"])
    vectors = cleaned_df.select(
        "reading_id",
        "link_id",
        feature_vector(cleaning_model.feature_names).alias("features"),
    )
    indexed_df = index_series_of_any_length(
        vectors, Groups.measure(readings, ["link_id"]), ["reading_id"]
    )
    return indexed_df.select("reading_id", "link_id", "pos", "features")


def prepare_training_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize windows from a raw capture and save them as ``train``, ``validation`` and ``test`` for other tools.

    The built-in trainer does not need these tables: it builds windows from the rows on the fly.
    """
    output = Output(spark, output_dir)
    series = load_capture_series(spark, data_dir)
    signature = series.signature
    splits = series.split._asdict()

    def save_split(name: str) -> DataFrame:
        vectors = series.windows(splits[name]).rows.select("pos", "features")
        windows = build_sliding_windows(
            vectors, [], "features", signature.look_back, len(splits[name])
        )
        labelled_df = windows.selectExpr(
            "pos",
            f"'{name}' as split_name",
            "x",
            f"features[{signature.target_no}] as y",
        )
        return output.table(name, options=WINDOW_FILE_OPTIONS).replace(labelled_df)

    split_dfs = run_concurrently(spark, *(partial(save_split, name) for name in splits))
    shape = [signature.look_back, len(signature.features)]
    output.reports.add(
        {
            "window_shape": shape,
            "windows": {name: len(positions) for name, positions in splits.items()},
        }
    )
    return reduce(DataFrame.unionByName, split_dfs)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the window shape and each split's size, percentage and position range, without materializing windows."""
    cleaning_model = PACKET_SERIES.fit_cleaning(read_table(spark, data_dir, "packets"))
    split = PACKET_SERIES.windowing.split(cleaning_model.clean_rows)
    shape = (PACKET_SERIES.windowing.look_back, len(cleaning_model.feature_names))
    summary = [
        (
            name,
            len(positions),
            100 * len(positions) / len(split.windows),
            positions[0],
            positions[-1],
            *shape,
        )
        for name, positions in split._asdict().items()
    ]
    return create_small_dataframe(spark, summary, SPLIT_SUMMARY_SCHEMA)


def sliding_windows_per_source(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    look_back: int = LOOK_BACK,
) -> DataFrame:
    """Build sliding windows of packet sizes per source. Sources with too few rows are saved as ``short_sources``."""
    packets = read_table(spark, data_dir, "packets").selectExpr(
        "src_addr", "frame_no", "frame_length as y"
    )
    packets = packets.where("src_addr is not null")
    row_counts = stage(count_series_rows(packets, ["src_addr"], "y"))
    Output(spark, output_dir).table("short_sources").replace(
        row_counts.where(f"row_count <= {look_back}")
    )
    valid_df = packets.where("y is not null")
    source_groups = Groups.of_sizes(row_counts, ["src_addr"])
    indexed_df = (
        index_series_of_any_length(valid_df, source_groups, ["frame_no"])
        .where(f"series_rows > {look_back}")
        .drop("series_rows")
    )
    windows = build_sliding_windows(
        indexed_df, ["src_addr"], "y", look_back, source_groups.row_count
    )
    return windows.select("src_addr", "pos", "frame_no", "x", "y")


def chronological_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Split each link's windows into train, validation and test. Links with too few are saved as ``short_links``."""
    readings = read_table(spark, data_dir, "link_readings").select(
        "reading_id", "link_id"
    )
    row_counts = stage(count_series_rows(readings, ["link_id"]))
    Output(spark, output_dir).table("short_links").replace(
        windowing.too_short(row_counts)
    )
    indexed_df = index_series_of_any_length(
        readings, Groups.of_sizes(row_counts, ["link_id"]), ["reading_id"]
    )
    return windowing.with_split_name(indexed_df).select(
        "reading_id", "link_id", "pos", "split_name"
    )


def window_mean_backtest(
    spark: SparkSession, data_dir: str, windowing: Windowing = Windowing()
) -> DataFrame:
    """Backtest a moving-average forecast of the next event value, as a baseline for trained models."""
    events = read_table(spark, data_dir, "events").where("ts is not null")
    valid_df = events.select("ts", "event_id", finite("value").alias("actual")).where(
        "actual is not null"
    )
    inliers = drop_outliers(valid_df, fit_fences(valid_df, ["actual"]))
    indexed_df, row_count = add_row_index(inliers, ["ts", "event_id", "actual"])
    ranges, _ = fit_ranges(inliers, ["actual"])
    scaled_df = scale_columns(indexed_df.select("pos", "actual"), ranges)

    _, test_positions = split_holdout(
        range(windowing.look_back, row_count), windowing.test_pct
    )
    test_input_df = scaled_df.where(
        col("pos") >= test_positions.start - windowing.look_back
    )
    forecasts = stage(
        forecast_moving_average(
            test_input_df, "actual", windowing.look_back, len(test_positions)
        )
    )
    return build_scorecard(forecasts).select(
        "sample_count", "mse", "mae", "r2", "baseline_mae", "within_pct"
    )
