"""A persistent table that stores the latest forecast for each run and sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from ebbcast.sources.saved_table import Output

# A partition holds consecutive run IDs, and a very long run extends into the following partitions.
RUNS_PER_PART = 1 << 10
SAMPLES_PER_PART = 1 << 22
PARTS = 4096


class ForecastTable:
    """The ``forecast_points`` table in an output directory. An upsert rewrites only the affected partitions."""

    def __init__(self, output: Output):
        partition_expr = expr(
            f"pmod(run_id div {RUNS_PER_PART} + sample_no div {SAMPLES_PER_PART}, {PARTS})"
        )
        self._table = output.table("forecast_points", partition_expr)

    def read(self) -> DataFrame:
        return self._table.read()

    def upsert(self, points: DataFrame) -> None:
        """Merge a batch of forecasts. The merge is idempotent and independent of batch order."""
        self._table.merge(
            points,
            lambda existing_df, new_df: deduplicate_forecasts(
                existing_df.unionByName(new_df)
            ),
        )


def deduplicate_forecasts(points: DataFrame) -> DataFrame:
    """Keep the latest row per run and sample by ``logged_at``, breaking ties by highest ``predicted``, then ``actual``.

    Null sorts lowest and NaN sorts highest.
    """
    latest_df = points.groupBy("run_id", "sample_no").agg(
        F.max(struct("logged_at", "predicted", "actual")).alias("row")
    )
    return latest_df.select(
        "run_id", "sample_no", "row.actual", "row.predicted", "row.logged_at"
    )
