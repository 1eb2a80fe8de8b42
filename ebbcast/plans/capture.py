"""Shared helpers for loading a packet capture as a series, along with its stored forecasting model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbcast.model.network import Network
from ebbcast.model.series import Series, SeriesSpec, ModelSignature
from ebbcast.model.tensors import load_latest_network
from ebbcast.operators.cleaning import CleaningModel
from ebbcast.operators.windows import LOOK_BACK, feature_vector
from ebbcast.sources.tables import read_table

# Capture timestamps have jitter, so frames are ordered by frame number. Addresses and details are not features.
PACKET_SIGNATURE = ModelSignature(
    ("rel_time", "protocol", "frame_length"), "frame_length", LOOK_BACK
)
PACKET_SERIES = SeriesSpec(
    "frame_no", PACKET_SIGNATURE.features, PACKET_SIGNATURE.target
)


def load_capture_series(spark: SparkSession, data_dir: str) -> Series:
    return PACKET_SERIES.prepare(read_table(spark, data_dir, "packets"))


def load_latest_packet_model(
    spark: SparkSession, data_dir: str
) -> tuple[int, Network] | None:
    return load_latest_network(
        read_table(spark, data_dir, "model_tensors"), len(PACKET_SIGNATURE.features)
    )


def build_packet_vectors(
    packets_df: DataFrame, cleaning: CleaningModel, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``passthrough_cols``, ``frame_no`` and the ``features`` vector for each non-outlier packet."""
    clean_df = cleaning.transform(packets_df, [*passthrough_cols, "frame_no"])
    return clean_df.select(
        *passthrough_cols,
        "frame_no",
        feature_vector(cleaning.feature_names).alias("features"),
    )
