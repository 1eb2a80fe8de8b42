"""Evaluation reports on the forecasts and training history logged by each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from ebbcast.operators import evaluation
from ebbcast.operators.groups import Groups
from ebbcast.operators.history import replay_schedule, summarize_epochs
from ebbcast.sources.saved_table import Output
from ebbcast.sources.tables import read_table

RUN = ["run_id"]


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE, MAE, R-squared and quality grade of each run."""
    summary = evaluation.summarize_errors(_read_forecast_points(spark, data_dir), RUN)
    return summary.select("run_id", "sample_count", "mse", "mae", "r2", "grade")


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's MAE with a baseline that always predicts the mean."""
    scores = evaluation.build_scorecard(_read_forecast_points(spark, data_dir), RUN)
    return scores.selectExpr(
        "run_id", "mean_actual", "baseline_mae", "mae as model_mae", "improvement_pct"
    )


def residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min and max of each run's residuals."""
    summary = evaluation.summarize_errors(_read_forecast_points(spark, data_dir), RUN)
    return summary.select(
        "run_id",
        "sample_count",
        "residual_mean",
        "residual_std",
        "residual_min",
        "residual_max",
    )


def tolerance_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's percentage of forecasts with absolute error below 10% of the target's standard deviation."""
    scores = evaluation.build_scorecard(_read_forecast_points(spark, data_dir), RUN)
    return scores.select(
        "run_id", "sample_count", "allowed_error", "within_count", "within_pct"
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's first 100 actual/predicted pairs for a line chart, with the axis range of the whole run."""
    return evaluation.leading_pairs(
        _read_forecast_points(spark, data_dir), RUN, "sample_no"
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each run's residuals into 50 equal-width bins."""
    return evaluation.bin_residuals(_read_forecast_points(spark, data_dir), RUN)


def error_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier count of each run's absolute errors."""
    return evaluation.box_statistics(_read_forecast_points(spark, data_dir), RUN)


def approx_error_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each run's absolute errors in a single scan."""
    return evaluation.estimate_error_quartiles(
        _read_forecast_points(spark, data_dir), RUN
    )


def training_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's loss and MAE curves, annotated with checkpoints, learning rate and early-stopping point."""
    return replay_schedule(read_table(spark, data_dir, "epoch_logs"))


def publish_evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the final ``report`` for every run, and save the source tables for its six charts.

    The chart tables are ``pairs`` (scatter), ``first_pairs`` (lines), ``residual_histogram``, ``error_box``, and
    ``curves`` (loss and MAE). Log rows with an unknown ``run_id`` are ignored.
    """
    runs = read_table(spark, data_dir, "forecast_runs")

    def read_known_run_logs(table_name: str) -> DataFrame:
        log_df = read_table(spark, data_dir, table_name)
        return Groups.measure(log_df, RUN).join(
            log_df, runs.select("run_id"), "left_semi"
        )

    output = Output(spark, output_dir)
    logs = output.replace_tables(
        pairs=lambda: evaluation.with_residuals(
            read_known_run_logs("forecast_points")
        ).drop("logged_at", "residual"),
        curves=lambda: read_known_run_logs("epoch_logs").dropDuplicates(
            ["run_id", "epoch_no"]
        ),
    )
    summaries = output.replace_tables(
        report=lambda: _build_run_report(runs, logs["pairs"], logs["curves"]),
        **evaluation.get_error_chart_builders(logs["pairs"], RUN, "sample_no"),
    )
    return summaries["report"]


def _read_forecast_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_points")


def _build_run_report(
    runs: DataFrame, forecast_points: DataFrame, epochs: DataFrame
) -> DataFrame:
    return (
        runs.join(evaluation.build_scorecard(forecast_points, RUN), RUN, "left")
        .join(summarize_epochs(epochs), RUN, "left")
        .select(
            "run_id",
            "target_name",
            coalesce("sample_count", lit(0)).alias("sample_count"),
            "mse",
            "mae",
            "r2",
            "grade",
            "improvement_pct",
            "residual_std",
            "within_pct",
            coalesce("epoch_count", lit(0)).alias("epoch_count"),
            "best_epoch",
        )
    )
