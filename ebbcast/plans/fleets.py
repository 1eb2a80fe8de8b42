"""Multi-link forecasting jobs, using either one global model or one model per link."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr, lit, stddev_pop

from ebbcast.functions.roles import column
from ebbcast.model.per_series import SeriesSet
from ebbcast.model.runs import ForecastHome
from ebbcast.model.scoring import forecast
from ebbcast.model.series import ModelSignature, split_series
from ebbcast.model.settings import COMPACT, PER_SERIES, TrainingSettings
from ebbcast.operators.cleaning import CleaningModel
from ebbcast.operators.groups import Groups, GroupSteps
from ebbcast.operators.pruning import PruningRules
from ebbcast.operators.targets import choose_target
from ebbcast.operators.windows import (
    Windowing,
    feature_vector,
    index_series_of_any_length,
    add_series_index,
    count_series_rows,
)
from ebbcast.sources.saved_table import Output
from ebbcast.sources.scratch import stage
from ebbcast.sources.tables import read_readings, read_table, create_small_dataframe

# A wide table needs more epochs than a packet capture because most of its features are weak predictors of the target.
ALL_LINKS = replace(COMPACT, max_epochs=10)

LINK_FORECAST_SCHEMA = "reading_id bigint, link_id bigint, target_name string, actual double, predicted double"


def forecast_traffic_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = ALL_LINKS,
    windowing: Windowing = Windowing(),
    target: str | None = None,
) -> DataFrame:
    """Clean the link readings, choose a target, train one model on all links, and forecast their test splits.

    Saves the model, its training history and report, and the ``target_ranking`` and ``short_links`` tables.
    """
    output = ForecastHome(spark, output_dir)
    readings, columns = read_readings(spark, data_dir)
    cleaning_model = CleaningModel.fit(
        readings, columns, PruningRules().keeping(target)
    )
    cleaned = cleaning_model.transform(readings, ["reading_id", "link_id"])
    indexed = stage(
        index_series_of_any_length(
            cleaned, Groups.measure(readings, ["link_id"]), ["reading_id"]
        )
    )
    selection = choose_target(indexed, cleaning_model.target_candidates, target)
    # Links whose readings were all removed as outliers must also be reported as too short.
    all_link_rows = indexed.select("link_id", "pos").unionByName(
        readings.select("link_id"), allowMissingColumns=True
    )
    output.replace_tables(
        target_ranking=lambda: selection.table(spark).coalesce(1),
        short_links=lambda: windowing.too_short(
            count_series_rows(all_link_rows, ["link_id"], "pos")
        ),
    )

    signature = ModelSignature(
        tuple(cleaning_model.feature_names), selection.target, windowing.look_back
    )
    vectors = indexed.withColumns(
        {
            "features": feature_vector(signature.features),
            "actual": column(selection.target),
        }
    )
    training, validation, test = split_series(
        vectors, ["link_id"], signature, windowing
    )
    empty_df = create_small_dataframe(spark, [], LINK_FORECAST_SCHEMA)
    if not test.count:
        return empty_df
    version, trained_model = output.train(
        training, validation, cleaning_model, settings
    )
    forecasts = forecast(
        test, {"predicted": trained_model.network}, ["reading_id", "actual"]
    )
    saved_forecasts, _ = output.evaluate(
        forecasts,
        model_version=version,
        **selection.report(),
        cleaning=cleaning_model.report(),
    )
    return saved_forecasts.withColumn("target_name", lit(selection.target)).select(
        *empty_df.columns
    )


def train_per_link(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = PER_SERIES,
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Train one model of website visits per link, and forecast its test split in the original units.

    Visits are asinh-transformed to dampen spikes, then standardized using the link's training split.
    ``models`` stores the mean (``center``) and standard deviation (``spread``) with the weights.
    Links with too few readings are saved to ``short_links``.
    """
    output = Output(spark, output_dir)
    readings = read_table(spark, data_dir, "link_readings")
    row_counts = stage(count_series_rows(readings, ["link_id"], "website_visits"))
    output.table("short_links").replace(windowing.too_short(row_counts))

    def standardize(df: DataFrame, group_ops: GroupSteps) -> DataFrame:
        df = windowing.with_split_starts(
            add_series_index(df, group_ops, ["reading_id"])
        )
        training_value = expr("if(pos < validation_start, asinh(actual), null)")
        with_stats = group_ops.with_totals(
            df, center=avg(training_value), spread=stddev_pop(training_value)
        )
        features_expr = (
            "array(float(coalesce(try_divide(asinh(actual) - center, spread), 0)))"
        )
        return with_stats.withColumns(
            {"features": expr(features_expr), "target_no": lit(0)}
        )

    visits = readings.selectExpr(
        "link_id", "reading_id", "website_visits as actual"
    ).where("actual is not null")
    series = SeriesSet.of(
        Groups.of_sizes(row_counts, ["link_id"]).apply(visits, standardize),
        ["link_id"],
        windowing,
    )
    scaling_params = series.rows.where("pos = 0").select("link_id", "center", "spread")
    models = output.table("models").replace(
        series.train(settings).join(scaling_params, "link_id")
    )
    forecasts = series.forecast(models, ["reading_id", "actual", "center", "spread"])
    return forecasts.selectExpr(
        "reading_id",
        "link_id",
        "actual",
        "sinh(center + predicted * spread) as predicted",
    )
