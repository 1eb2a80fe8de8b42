"""Forecast evaluation metrics for a single set of forecasts or for many runs at once.

Every function takes rows with ``actual`` and ``predicted`` and uses those where both are finite. A residual
is actual minus predicted. ``keys`` names the columns that identify a run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    percentile_approx,
    stddev_pop,
    when,
)

from ebbcast.functions.numbers import QUARTILES, fences, finite
from ebbcast.operators.groups import (
    Groups,
    GroupSteps,
    top_n_per_group,
    with_group_totals,
)

# A run is assigned the first grade whose R-squared threshold it exceeds.
GRADES = {"EXCELLENT": 0.8, "GOOD": 0.6, "FAIR": 0.4, "POOR": 0.0}
LOWEST_GRADE = "VERY POOR"

# A forecast is accurate if its absolute error is below this fraction of the standard deviation of the actual values.
TOLERANCE = 0.1

# Accuracy for percentile_approx: the rank error is at most 0.1% of a run's row count.
SKETCH_ACCURACY = 1000

# Detect a constant series with min = max, since its computed variance may not be exactly zero.
_IS_CONSTANT_SQL = "min(actual) = max(actual)"
_ERROR_METRICS = (
    "count(*) as sample_count",
    "avg(residual * residual) as mse",
    "avg(abs(residual)) as mae",
    f"""case when count(*) < 2 then null
             when {_IS_CONSTANT_SQL} then if(avg(residual * residual) = 0, 1D, 0D)
             else 1 - try_divide(avg(residual * residual), var_pop(actual)) end as r2""",
    "avg(residual) as residual_mean",
    "stddev_pop(residual) as residual_std",
    "min(residual) as residual_min",
    "max(residual) as residual_max",
)
_BASELINE_METRICS = (
    "min(mean_actual) as mean_actual",
    f"if({_IS_CONSTANT_SQL}, 0D, avg(abs(actual - mean_actual))) as baseline_mae",
    f"if({_IS_CONSTANT_SQL}, 0D, min(allowed_error)) as allowed_error",
    f"if({_IS_CONSTANT_SQL}, 0L, count_if(abs(residual) < allowed_error)) as within_count",
)


def with_residuals(points: DataFrame) -> DataFrame:
    """Filter to rows with finite ``actual`` and ``predicted`` values and add a ``residual`` column."""
    valid_df = points.where(
        finite("actual").isNotNull() & finite("predicted").isNotNull()
    )
    return valid_df.withColumn("residual", expr("double(actual) - double(predicted)"))


def grade(r2: Column) -> Column:
    grade_exprs = (when(r2 > threshold, name) for name, threshold in GRADES.items())
    return coalesce(*grade_exprs, when(r2.isNotNull(), LOWEST_GRADE))


def summarize_errors(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute MSE, MAE, R-squared, its grade, and the residual mean, standard deviation, min and max in one scan."""
    return _compute_metrics(with_residuals(points), keys, _ERROR_METRICS)


def build_scorecard(
    points: DataFrame, keys: Sequence[str] = (), tolerance: float = TOLERANCE
) -> DataFrame:
    """Extend ``summarize_errors`` with the improvement over a mean baseline and the percentage within tolerance."""
    df = with_residuals(points).select(*keys, "actual", "residual")
    df = _with_totals(df, keys, mean_actual=avg("actual"), spread=stddev_pop("actual"))
    df = df.withColumn("allowed_error", col("spread") * tolerance)
    return _compute_metrics(df, keys, _ERROR_METRICS + _BASELINE_METRICS).selectExpr(
        "*",
        "try_divide(100 * (baseline_mae - mae), baseline_mae) as improvement_pct",
        "100D * within_count / sample_count as within_pct",
    )


def _compute_metrics(
    df: DataFrame, keys: Sequence[str], metric_exprs: Sequence[str]
) -> DataFrame:
    metrics_df = (
        df.groupBy(*keys).agg(*map(expr, metric_exprs)).where("sample_count > 0")
    )
    return metrics_df.withColumn("grade", grade(col("r2")))


def _with_totals(df: DataFrame, keys: Sequence[str], **aggregates: Column) -> DataFrame:
    if keys:
        return with_group_totals(df, keys, **aggregates)
    totals = df.agg(*aggregates.values()).first()
    return df.withColumns(
        {name: lit(total).cast("double") for name, total in zip(aggregates, totals)}
    )


def leading_pairs(
    points: DataFrame, keys: Sequence[str], order: str, count: int = 100
) -> DataFrame:
    """Return each run's first ``count`` actual/predicted pairs, indexed from 0, with the whole run's axis range."""
    df = with_residuals(points).select(*keys, order, "actual", "predicted")
    axis_ranges_df = df.groupBy(*keys).agg(
        expr("least(min(actual), min(predicted)) as axis_min"),
        expr("greatest(max(actual), max(predicted)) as axis_max"),
    )
    first_pairs_df = top_n_per_group(
        df, keys, [order, "actual", "predicted"], count, "place"
    )
    return first_pairs_df.join(axis_ranges_df, list(keys)).selectExpr(
        *keys,
        "place - 1 as point_no",
        order,
        "actual",
        "predicted",
        "axis_min",
        "axis_max",
    )


def bin_residuals(
    points: DataFrame, keys: Sequence[str] = (), bins: int = 50
) -> DataFrame:
    """Build an equal-width histogram from each run's min to max residual, including empty bins.

    The last bin includes its upper bound. If all residuals are equal, the range has width 1, centered on that value.
    """
    df = with_residuals(points).select(*keys, "residual")
    bin_counts_df = (
        _with_totals(df, keys, least=F.min("residual"), most=F.max("residual"))
        .selectExpr(
            *keys,
            "residual",
            "if(least = most, least - 0.5D, least) as low",
            "if(least = most, most + 0.5D, most) as high",
        )
        .selectExpr(
            "*",
            f"int(least(floor(try_divide({bins} * (residual - low), high - low)), {bins - 1})) as bin_no",
        )
        .groupBy(*keys, "low", "high", "bin_no")
        .count()
    )
    histograms_df = bin_counts_df.groupBy(*keys, "low", "high").agg(
        expr("map_from_entries(collect_list(struct(bin_no, count))) as counts")
    )
    return histograms_df.withColumn(
        "bin_no", expr(f"explode(sequence(0, {bins - 1}))")
    ).selectExpr(
        *keys,
        "bin_no",
        f"low + bin_no * (high - low) / {bins} as bin_low",
        f"low + (bin_no + 1) * (high - low) / {bins} as bin_high",
        "coalesce(try_element_at(counts, bin_no), 0L) as sample_count",
    )


def box_statistics(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers within the IQR bounds and the outlier count of each run's absolute errors."""

    def compute_box_stats(errors_df: DataFrame, steps: GroupSteps) -> DataFrame:
        error = col("error")
        quartiles_df = steps.with_quantiles(
            errors_df, "box", error, QUARTILES
        ).selectExpr(*keys, "error", "box[0] as q1", "box[1] as q2", "box[2] as q3")
        within_bounds = error.between(*fences(col("q1"), col("q3")))
        return quartiles_df.groupBy(*keys, "q1", "q2", "q3").agg(
            F.min(when(within_bounds, error)).alias("whisker_low"),
            F.max(when(within_bounds, error)).alias("whisker_high"),
            count_if(~within_bounds).alias("outlier_count"),
        )

    return Groups.measure(points, keys).apply(
        _compute_absolute_errors(points, keys), compute_box_stats
    )


def get_error_chart_builders(
    points: DataFrame, keys: Sequence[str], order: str
) -> dict[str, Callable[[], DataFrame]]:
    """Return builders for a run's line chart, histogram and box plot tables, keyed by table name."""
    return {
        "first_pairs": partial(leading_pairs, points, keys, order),
        "residual_histogram": partial(bin_residuals, points, keys),
        "error_box": partial(box_statistics, points, keys),
    }


def estimate_error_quartiles(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute approximate quartiles and the exact min and max of each run's absolute errors in one scan."""
    stats_df = (
        _compute_absolute_errors(points, keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("sample_count"),
            F.min("error").alias("min_error"),
            percentile_approx("error", list(QUARTILES), SKETCH_ACCURACY).alias("box"),
            F.max("error").alias("max_error"),
        )
    )
    return stats_df.selectExpr(
        *keys,
        "sample_count",
        "min_error",
        "box[0] as q1",
        "box[1] as q2",
        "box[2] as q3",
        "max_error",
    )


def _compute_absolute_errors(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_residuals(points).select(*keys, F.abs("residual").alias("error"))
