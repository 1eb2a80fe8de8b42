"""Daily and hourly running aggregates. Late-arriving rows count toward their event-time period."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date

from ebbcast.functions.roles import numeric_columns
from ebbcast.functions.times import hour_start_sql
from ebbcast.operators.evaluation import with_residuals
from ebbcast.operators.profiling import is_high_missing, unpivot_numeric_columns
from ebbcast.sources.saved_table import SavedTable, partition_by_id_range
from ebbcast.sources.tables import READING_KEYS
from ebbcast.streaming.job import StreamJob


class RunningTotals(StreamJob):
    """Maintains mergeable aggregates in the ``totals`` table. Each batch rewrites only the affected partitions."""

    keys: ClassVar[Sequence[str]]
    totals: ClassVar[Mapping[str, Callable[[str], Column]]]
    period: ClassVar[str]
    days_per_part: ClassVar[int]

    @abstractmethod
    def contributions(self, batch_df: DataFrame) -> DataFrame:
        """Return each row's grouping ``keys`` and its input value for each aggregate in ``totals``."""

    @property
    def table(self) -> SavedTable:
        return self.output.table(
            "totals",
            partition_by_id_range(
                f"unix_date(date({self.period}))", self.days_per_part
            ),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_aggregates(
            existing_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            agg_exprs = (
                agg_fn(name).alias(name) for name, agg_fn in self.totals.items()
            )
            return (
                existing_df.unionByName(incoming_df).groupBy(*self.keys).agg(*agg_exprs)
            )

        self.table.merge(self.contributions(batch_df), merge_aggregates, batch_id)


class MissingValueMonitor(RunningTotals):
    """Tracks null counts and value ranges for each numeric non-key column, by arrival day."""

    source = "link_readings"
    keys = ("arrival_day", "column_name")
    totals = {
        "row_count": F.sum,
        "null_count": F.sum,
        "min_value": F.min,
        "max_value": F.max,
        "value_sum": F.sum,
    }
    period = "arrival_day"
    days_per_part = 128

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        columns = [
            name for name in numeric_columns(batch_df) if name not in READING_KEYS
        ]
        readings_df = batch_df.withColumn("arrival_day", to_date("arrived_at"))
        return unpivot_numeric_columns(
            readings_df, columns, ["arrival_day"]
        ).selectExpr(
            *self.keys,
            "1L as row_count",
            "bigint(number is null) as null_count",
            "number as min_value",
            "number as max_value",
            "number as value_sum",
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            *self.keys,
            "row_count",
            "null_count",
            is_high_missing().alias("high_missing"),
            "min_value",
            "max_value",
            expr("try_divide(value_sum, row_count - null_count) as mean_value"),
        )


class ErrorMonitor(RunningTotals):
    """Tracks forecast error for each run, by the clock hour in which the actuals were logged."""

    source = "forecast_points"
    keys = ("run_id", "hour_start")
    totals = {
        "sample_count": F.sum,
        "squared_error": F.sum,
        "absolute_error": F.sum,
        "max_error": F.max,
    }
    period = "hour_start"
    days_per_part = 8

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        return with_residuals(batch_df).selectExpr(
            "run_id",
            f"{hour_start_sql('logged_at')} as hour_start",
            "1L as sample_count",
            "residual * residual as squared_error",
            "abs(residual) as absolute_error",
            "abs(residual) as max_error",
        )

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            *self.keys,
            "sample_count",
            "squared_error / sample_count as mse",
            "absolute_error / sample_count as mae",
            "max_error",
        )
