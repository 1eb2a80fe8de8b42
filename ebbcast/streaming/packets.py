"""Streaming packet ingestion and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbcast.concurrency import run_concurrently
from ebbcast.operators.cleaning import CleaningModel
from ebbcast.operators.outliers import outlier_column
from ebbcast.sources.saved_table import partition_by_id_range
from ebbcast.streaming.job import StreamJob

# Packets are partitioned by ranges of this many consecutive frame numbers.
FRAMES_PER_PARTITION = 1 << 22


class PacketIngest(StreamJob):
    """Appends incoming frames to the ``packets`` table, dropping duplicates no matter how late they arrive.

    Each batch reads existing frame numbers only from the partitions that its own frames map to.
    """

    source = "packets"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.packets = self.output.table(
            "packets", partition_by_id_range("frame_no", FRAMES_PER_PARTITION)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Rows with the same frame number are exact duplicates.
        frames_df = batch_df.dropDuplicates(["frame_no"])
        if self.packets.exists():
            frames_df = frames_df.join(
                self.packets.read_parts_of(batch_df).select("frame_no"),
                "frame_no",
                "left_anti",
            )
        self.packets.append(frames_df, batch_id)

    def result(self) -> DataFrame:
        return self.packets.read()


class PacketCleaning(StreamJob):
    """Applies the cleaning model saved in ``cleaning_dir``, appending to the ``clean`` and ``outliers`` tables.

    Outliers are stored untransformed, along with the name of the column that is out of bounds.
    """

    source = "packets"

    def __init__(self, spark: SparkSession, output_dir: str, cleaning_dir: str):
        super().__init__(spark, output_dir)
        self.cleaning = CleaningModel.load(spark, cleaning_dir)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        clean_df = self.cleaning.transform(batch_df, ["frame_no"])
        flagged_df = batch_df.withColumn(
            "outlier_column", outlier_column(self.cleaning.fences)
        )
        outliers_df = flagged_df.where("outlier_column is not null")
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.output.table("clean").append(clean_df, batch_id),
            lambda: self.output.table("outliers").append(outliers_df, batch_id),
        )

    def result(self) -> DataFrame:
        """Return all processed packets: clean ones with their features, outliers with only ``outlier_column``."""
        outliers_df = (
            self.output.table("outliers").read().select("frame_no", "outlier_column")
        )
        return outliers_df.unionByName(
            self.output.table("clean").read(), allowMissingColumns=True
        )
