"""Look-back windows over streaming link readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbcast.operators.window_table import WindowTable
from ebbcast.operators.windows import LOOK_BACK
from ebbcast.streaming.job import StreamJob


class LinkWindows(StreamJob):
    """Maintains each link's look-back windows over one counter column, recomputing them for late-arriving readings."""

    source = "link_readings"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        counter_col: str = "website_visits",
        look_back: int = LOOK_BACK,
    ):
        super().__init__(spark, output_dir)
        self.windows = WindowTable(
            self.output, "link_id", "reading_id", counter_col, look_back
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.merge(batch_df)

    def result(self) -> DataFrame:
        return self.windows.read()
