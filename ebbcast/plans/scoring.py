"""Inference jobs that run stored models on a packet capture without training.

Unless noted otherwise, each job uses the loadable model with the highest ID and returns no rows if none exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    bitwise_not,
    col,
    count,
    expr,
    flatten,
    lit,
    posexplode,
    posexplode_outer,
    size,
)

from ebbcast.model.network import Network
from ebbcast.model.outlook import LEVEL, error_margins, horizon_errors, with_interval
from ebbcast.model.scoring import forecast, forecast_ahead
from ebbcast.model.tensors import load_networks, get_loadable_model_ids, validate_models
from ebbcast.operators.evaluation import summarize_errors, build_scorecard
from ebbcast.operators.imputation import fill_missing
from ebbcast.operators.ordering import add_row_index
from ebbcast.operators.windows import get_latest_steps
from ebbcast.plans.capture import (
    PACKET_SERIES,
    PACKET_SIGNATURE,
    load_capture_series,
    load_latest_packet_model,
    build_packet_vectors,
)
from ebbcast.sources.saved_table import Output
from ebbcast.sources.scratch import stage, create_temporary_folder
from ebbcast.sources.tables import read_table, create_small_dataframe

FEATURE_COUNT = len(PACKET_SIGNATURE.features)

# Maximum number of models scored in one pass over the windows. Limits the size of the weights sent to each task.
MODELS_PER_PASS = 16

EVALUATION_SCHEMA = """
    model_id bigint, sample_count bigint, mse double, mae double, r2 double, grade string, baseline_mae double,
    improvement_pct double, residual_mean double, residual_std double, within_pct double"""
PROTOCOL_ERRORS_SCHEMA = """
    protocol string, sample_count bigint, mean_actual_bytes double, mean_predicted_bytes double, mae_bytes double"""
MODEL_SCORES_SCHEMA = (
    "model_id bigint, sample_count bigint, val_mse double, val_mae double"
)
INTERVALS_SCHEMA = """
    pos bigint, frame_no bigint, actual double, predicted double, lower double, upper double, is_unusual boolean"""
HORIZONS_SCHEMA = """
    step_no int, sample_count bigint, mae double, last_value_mae double, margin double, coverage_pct double"""


def validate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which stored models can be loaded, and report the failure reason for the rest."""
    return validate_models(read_table(spark, data_dir, "model_tensors"), FEATURE_COUNT)


def predict_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every window of the capture, in scaled units."""
    stored_model = load_latest_packet_model(spark, data_dir)
    if stored_model is None:
        return create_small_dataframe(
            spark, [], "pos bigint, model_id bigint, actual double, predicted double"
        )
    model_id, network = stored_model
    series = load_capture_series(spark, data_dir)
    forecasts = forecast(
        series.windows(series.split.windows), {"predicted": network}, ["actual"]
    )
    # A window's label is a 32-bit float, like its features.
    return forecasts.selectExpr(
        "pos",
        f"{model_id}L as model_id",
        "double(float(actual)) as actual",
        "predicted",
    )


def forecast_with_stored_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the stored model on the capture's test split, and save the predictions as ``test_forecasts``."""
    empty_df = create_small_dataframe(spark, [], EVALUATION_SCHEMA)
    stored_model = load_latest_packet_model(spark, data_dir)
    if stored_model is None:
        return empty_df
    model_id, network = stored_model
    series = load_capture_series(spark, data_dir)
    forecasts = forecast(
        series.windows(series.split.test),
        {"predicted": network},
        ["frame_no", "actual"],
    )
    saved_df = Output(spark, output_dir).table("test_forecasts").replace(forecasts)
    return (
        build_scorecard(saved_df)
        .withColumn("model_id", lit(model_id).cast("bigint"))
        .select(*empty_df.columns)
    )


def errors_by_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's error in bytes for each protocol in the test split."""
    stored_model = load_latest_packet_model(spark, data_dir)
    if stored_model is None:
        return create_small_dataframe(spark, [], PROTOCOL_ERRORS_SCHEMA)
    packets = read_table(spark, data_dir, "packets")
    cleaning_model = PACKET_SERIES.fit_cleaning(packets)
    labelled_df = fill_missing(packets, cleaning_model.fills).withColumn(
        "label", col("protocol")
    )
    series = PACKET_SERIES.prepare(labelled_df, ["label"], cleaning_model)
    forecasts = forecast(
        series.windows(series.split.test),
        {"predicted": stored_model[1]},
        ["label", "actual"],
    )

    length_range = cleaning_model.range_of("frame_length")
    actual = length_range.unscale(col("actual"))
    predicted = length_range.unscale(col("predicted"))
    return forecasts.groupBy(col("label").alias("protocol")).agg(
        count("*").alias("sample_count"),
        avg(actual).alias("mean_actual_bytes"),
        avg(predicted).alias("mean_predicted_bytes"),
        avg(F.abs(actual - predicted)).alias("mae_bytes"),
    )


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every loadable model by MSE on the capture's validation windows, breaking ties by highest model ID."""
    tensors = read_table(spark, data_dir, "model_tensors")
    series = load_capture_series(spark, data_dir)
    windows = series.windows(series.split.validation)
    loadable_df = pending_df = stage(get_loadable_model_ids(tensors, FEATURE_COUNT))
    scores_dir = create_temporary_folder(spark, "scores")
    while model_ids := [
        row.model_id for row in pending_df.orderBy("model_id").take(MODELS_PER_PASS)
    ]:
        networks_by_id = load_networks(tensors, model_ids)
        networks = {
            f"model_{index}": networks_by_id[model_id]
            for index, model_id in enumerate(model_ids)
        }
        forecasts = forecast(windows, networks, ["actual"]).select(
            "actual", posexplode(array(*networks)).alias("place", "predicted")
        )
        summarize_errors(forecasts, ["place"]).select(
            lit(model_ids).cast("array<bigint>")[col("place")].alias("model_id"),
            *map(expr, ("sample_count", "mse as val_mse", "mae as val_mae")),
        ).write.mode("append").parquet(scores_dir)
        pending_df = loadable_df.where(col("model_id") > model_ids[-1])
    scores = (
        spark.read.schema(MODEL_SCORES_SCHEMA)
        .parquet(scores_dir)
        .withColumn("age", bitwise_not("model_id"))
    )
    ranked_df, _ = add_row_index(scores, ["val_mse", "age"])
    return ranked_df.selectExpr("* except (age, pos)", "int(pos + 1) as rank_no")


def forecast_next_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next packet size for each source that has a full look-back window."""
    stored_model = load_latest_packet_model(spark, data_dir)
    if stored_model is None:
        return create_small_dataframe(
            spark,
            [],
            "src_addr string, last_frame_no bigint, predicted double, predicted_bytes double",
        )
    return _forecast_sources_ahead(spark, data_dir, stored_model[1], 1).drop("step_no")


def recursive_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 12
) -> DataFrame:
    """Forecast ``horizon`` packets ahead for each source, feeding each prediction back in as input."""
    stored_model = load_latest_packet_model(spark, data_dir)
    if stored_model is None:
        return create_small_dataframe(
            spark, [], "src_addr string, step_no int, predicted double"
        )
    return _forecast_sources_ahead(spark, data_dir, stored_model[1], horizon).select(
        "src_addr", "step_no", "predicted"
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, level: float = LEVEL
) -> DataFrame:
    """Compute a prediction interval in bytes for each test packet's size, and flag packets outside it.

    The interval width is calibrated to cover the fraction ``level`` of the validation packets.
    """
    stored_model = load_latest_packet_model(spark, data_dir)
    if stored_model is None:
        return create_small_dataframe(spark, [], INTERVALS_SCHEMA)
    series = load_capture_series(spark, data_dir)
    (margin,) = error_margins(
        series, series.split.validation, stored_model[1], 1, level
    )
    forecasts = forecast(
        series.windows(series.split.test),
        {"predicted": stored_model[1]},
        ["frame_no", "actual"],
    )
    length_range = series.cleaning.range_of("frame_length")
    intervals = with_interval(forecasts, lit(margin), length_range).withColumn(
        "actual", length_range.unscale(col("actual"))
    )
    return intervals.withColumn(
        "is_unusual", expr("actual not between lower and upper")
    )


def horizon_backtest(
    spark: SparkSession, data_dir: str, horizon: int = 12, level: float = LEVEL
) -> DataFrame:
    """Backtest the stored model by running a multi-step forecast from every test packet.

    For each step, report the MAE in bytes of the model and of a last-value baseline, the interval margin calibrated
    on the validation split, and the interval's observed coverage on the test split.
    """
    stored_model = load_latest_packet_model(spark, data_dir)
    if stored_model is None:
        return create_small_dataframe(spark, [], HORIZONS_SCHEMA)
    return horizon_errors(
        load_capture_series(spark, data_dir), stored_model[1], horizon, level
    )


def _forecast_sources_ahead(
    spark: SparkSession, data_dir: str, network: Network, horizon: int
) -> DataFrame:
    packets = read_table(spark, data_dir, "packets")
    cleaning_model = PACKET_SERIES.fit_cleaning(packets)
    vectors = build_packet_vectors(
        packets.where("src_addr is not null"), cleaning_model, ["src_addr"]
    )
    look_back = PACKET_SIGNATURE.look_back
    latest_windows = get_latest_steps(
        vectors, ["src_addr"], "frame_no", look_back
    ).where(size("steps") == look_back)
    forecast_col = forecast_ahead(
        flatten("steps.features"), network, PACKET_SIGNATURE, horizon
    )
    forecasts = latest_windows.select(
        "src_addr",
        array_max("steps.frame_no").alias("last_frame_no"),
        forecast_col.alias("ahead"),
    ).select(
        "src_addr",
        "last_frame_no",
        posexplode_outer("ahead").alias("step_no", "predicted"),
    )
    predicted_bytes = cleaning_model.range_of("frame_length").unscale(col("predicted"))
    return forecasts.withColumns(
        {"step_no": col("step_no") + 1, "predicted_bytes": predicted_bytes}
    )
