"""Jobs that select and profile the forecast target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbcast.functions.roles import numeric_columns
from ebbcast.operators.cleaning import CleaningModel
from ebbcast.operators.lags import compute_lag_profile
from ebbcast.operators.ordering import add_row_index
from ebbcast.operators.pruning import PruningRules
from ebbcast.operators.targets import choose_target, rank_targets, score_targets
from ebbcast.plans.capture import PACKET_SERIES
from ebbcast.sources.saved_table import Output
from ebbcast.sources.tables import read_readings, read_table


def target_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every numeric column of the raw link readings, including IDs, as a forecast target."""
    readings = read_table(spark, data_dir, "link_readings")
    return score_targets(readings, numeric_columns(readings)).drop("column_no")


def choose_forecast_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Clean the link readings, rank their features as targets, and select ``target`` or the top-ranked feature.

    The report lists the top ten candidates. Calendar features are never candidates.
    """
    readings, columns = read_readings(spark, data_dir)
    cleaning_model = CleaningModel.fit(
        readings, columns, PruningRules().keeping(target)
    )
    selection = choose_target(
        cleaning_model.transform(readings), cleaning_model.target_candidates, target
    )
    Output(spark, output_dir).reports.add(selection.report())
    return selection.table(spark)


def select_target_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist and select a target for each link, since links differ in which counters they report."""
    readings, columns = read_readings(spark, data_dir)
    scores = score_targets(readings, numeric_columns(readings, columns), ["link_id"])
    shortlist = rank_targets(scores, ["link_id"]).where("shortlisted")
    return shortlist.select(
        "link_id", "column_name", "distinct_count", "score", "rank_no", "selected"
    )


def publish_target_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the lag profile of a capture's target to identify periodicity and predictive lags before training.

    The capture is cleaned as for training, and lags are measured in rows. The table is saved as ``target_analysis``.
    """
    packets = read_table(spark, data_dir, "packets")
    series = PACKET_SERIES
    cleaning_model = series.fit_cleaning(packets)
    cleaned_df = cleaning_model.transform(packets, [series.order]).select(
        series.order, series.target
    )
    indexed_df, _ = add_row_index(
        cleaned_df, [series.order], row_count=cleaning_model.clean_rows
    )
    profile = compute_lag_profile(indexed_df, series.target, series.windowing.look_back)
    return Output(spark, output_dir).table("target_analysis").replace(profile)
