"""Run the automatic cleaning stages on a batch of datasets, treating each dataset independently."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from ebbcast.functions.numbers import (
    MEDIAN,
    OUTER_QUARTILES,
    finite_sql,
    min_max_scale_sql,
    within_iqr_bounds_sql,
)
from ebbcast.functions.roles import numeric_columns, text_sql
from ebbcast.functions.sql import quoted, sql_double, sql_string
from ebbcast.operators.groups import Groups, GroupSteps
from ebbcast.operators.imputation import DEFAULT_NUMERIC_FILL, DEFAULT_TEXT_FILL
from ebbcast.sources.scratch import stage

# Stage intermediate results after this many outlier steps to limit query plan depth on very wide datasets.
STEPS_PER_PLAN = 16


def clean_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Impute, remove outliers, encode and scale ``features`` per group, and index the remaining rows in ``pos``."""
    alias_to_name = {f"_feature_{index}": name for index, name in enumerate(features)}
    numeric_cols = [
        col
        for col, name in alias_to_name.items()
        if name in numeric_columns(df, features)
    ]
    text_cols = [col for col in alias_to_name if col not in numeric_cols]

    def clean(subset_df: DataFrame, steps: GroupSteps) -> DataFrame:
        for col in numeric_cols:
            subset_df = steps.with_quantiles(
                subset_df, f"{col}_fill", F.col(col), MEDIAN
            )
        for col in text_cols:
            subset_df = steps.with_mode(subset_df, f"{col}_fill", col)
        subset_df = subset_df.selectExpr(
            *keys,
            *order,
            *(
                f"coalesce({col}, {col}_fill[0], {sql_double(DEFAULT_NUMERIC_FILL)}) as {col}"
                for col in numeric_cols
            ),
            *(
                f"coalesce({col}, {col}_fill, {sql_string(DEFAULT_TEXT_FILL)}) as {col}"
                for col in text_cols
            ),
        )
        subset_df = with_first_outlier_step(subset_df, steps, numeric_cols).where(
            "failed_step is null"
        )
        for col in text_cols:
            subset_df = (
                steps.with_code(subset_df, "_code", col)
                .drop(col)
                .withColumnRenamed("_code", col)
            )
        min_max_aggs = {
            f"{col}_{agg}": expr(f"{agg}({col})")
            for col in alias_to_name
            for agg in ("min", "max")
        }
        subset_df = steps.with_totals(
            steps.with_position(subset_df, order), **min_max_aggs
        )
        scaled_exprs = (
            f"{min_max_scale_sql(col, f'{col}_min', f'{col}_max')} as {quoted(alias_to_name[col])}"
            for col in alias_to_name
        )
        return subset_df.selectExpr(*keys, "pos", *order, *scaled_exprs)

    value_exprs = (
        finite_sql(name) if col in numeric_cols else text_sql(df, name)
        for col, name in alias_to_name.items()
    )
    projected_df = df.selectExpr(*keys, *order, *value_exprs).toDF(
        *keys, *order, *alias_to_name
    )
    return Groups.measure(projected_df, keys).apply(projected_df, clean)


def with_first_outlier_step(
    df: DataFrame, steps: GroupSteps, value_exprs: Sequence[str]
) -> DataFrame:
    """Add ``failed_step``, the index of the first value outside IQR bounds fitted on rows that passed earlier steps.

    A group with fewer values has nulls for the remaining steps. Its rows leave the loop at the next staging, as do
    rows flagged as outliers, so one very wide group does not cause all the others to be rewritten repeatedly.
    """
    df = df.withColumn("failed_step", lit(None).cast("int"))
    finished_dfs = []
    for step, value_sql in enumerate(value_exprs):
        candidate = expr(f"nvl2(failed_step, null, {value_sql})")
        if step and step % STEPS_PER_PLAN == 0:
            staged_df = stage(df)
            finished_dfs.append(staged_df.where(candidate.isNull()))
            df = staged_df.where(candidate.isNotNull())
        quartiles_df = steps.with_quantiles(
            df, "_quartiles", candidate, OUTER_QUARTILES
        )
        failed_step = expr(
            f"nvl(failed_step, if(not ({within_iqr_bounds_sql(value_sql, '_quartiles')}), {step}, null))"
        )
        df = quartiles_df.withColumn("failed_step", failed_step).drop("_quartiles")
    return reduce(DataFrame.unionByName, finished_dfs, df)
